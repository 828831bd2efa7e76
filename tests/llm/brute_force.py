"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from hashlib import sha256
from itertools import combinations, groupby
from string import ascii_lowercase, ascii_uppercase

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def sha256_hex(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def get_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def compute_quality_counts(text: str | None) -> tuple:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngram_counts = Counter(get_ngrams(words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(get_ngrams(words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def match_base_phrases(text: str | None) -> tuple:
    words = plain_words(text)
    phrase_labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    matches = [
        (start, label)
        for phrase, label in phrase_labels.items()
        for start, ngram in enumerate(get_ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def near_duplicate_classes(texts: Mapping[int, str | None]) -> dict[int, tuple]:
    words_by_doc = {
        doc_id: spaced_words((text or "").translate(_ASCII_LOWERCASE_TABLE))
        for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: set(get_ngrams(words, min(5, len(words)))) if words else set()
        for doc_id, words in words_by_doc.items()
    }
    roots = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        n_shared = len(shingles[left_id] & shingles[right_id])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_shared
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = (
                roots
                if min_root == max_root
                else {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in roots.items()
                }
            )
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def remove_repeated_spans(
    texts: Mapping[int, str | None], window: int = 100
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = ([(span[0], span[-1] + 1) for span in spans], remaining_bytes)
    return results


def compute_contamination(
    texts: Mapping[int, str | None], items: Iterable[tuple]
) -> dict[int, tuple]:
    """Return the word count, matched word positions and matched benchmark item IDs for each document."""
    item_ids_by_ngram: dict[tuple, set[str]] = {}
    for item_id, text in items:
        words = plain_words(text)
        for ngram in get_ngrams(words, min(10, len(words))) if words else []:
            item_ids_by_ngram.setdefault(ngram, set()).add(
                "" if item_id is None else str(item_id)
            )
    results = {}
    for doc_id, text in texts.items():
        words = plain_words(text)
        hit_positions = set()
        item_ids = set()
        for n in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(get_ngrams(words, n)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + n))
                    item_ids.update(item_ids_by_ngram[ngram])
        results[doc_id] = (len(words), sorted(hit_positions), sorted(item_ids))
    return results
