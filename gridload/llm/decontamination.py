"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional word shingles. A document span that matches at least `m`
of a window's `n` shingles must match one of any `n - m + 1` of them (Chaudhuri, Ganti and Kaushik, "A Primitive
Operator for Similarity Joins in Data Cleaning", 2006). The join therefore uses only the window's *prefix*: the
`n - m + 1` shingles that are rarest in the corpus. Length and position filters then prune most candidates, and the
rest are verified by comparing words.

The corpus is scanned twice, to count and to probe, and is never shuffled. Tasks prefilter its shingles with a Bloom
filter of bounded size. A larger benchmark only increases the number of candidates that reach the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.frames import aggregate
from gridload.llm.runtime import (
    Columns,
    select_keyed_texts,
    map_batches,
    stage_result,
    iter_text_blocks,
    text_or_empty,
    utf8_bytes,
    exclude_documents,
    workspace,
)
from gridload.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from gridload.operators.joins import lookup_join

_DOCUMENT_KEYS = ["doc_id", "variant"]
_PROBE_SCHEMA = (
    "doc_id long, variant long, n_words long, token long, position int, context string"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark windows against documents.

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter. It matches a
    document span of equal length that has at least `min_percent` percent of its shingles at the same offsets.
    A value of 100 requires an exact word sequence match.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.window_words and 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "A shingle must fit into a window, and min_percent must lie between 1 and 100."
            )


class _ShingleBloomFilter:
    """A Bloom filter of shingle hashes, capped at 32 MB, that also records the shingle widths in words."""

    _BITS_PER_TOKEN = 128
    _MOST_BITS = 1 << 28
    _SHIFTS = (0, 18, 36)

    def __init__(self, shingles: DataFrame) -> None:
        count, self.widths = shingles.selectExpr(
            "count(*)", "collect_set(width)"
        ).first()
        n_bits = min(
            self._MOST_BITS, 1 << (self._BITS_PER_TOKEN * (count + 1)).bit_length()
        )
        bit_exprs = ", ".join(
            f"shiftrightunsigned(token, {shift}) & {n_bits - 1}"
            for shift in self._SHIFTS
        )
        set_bits = shingles.selectExpr(
            f"explode(array({bit_exprs})) AS bit"
        ).selectExpr("bit DIV 64 AS word", "bit")
        bitset_words = aggregate(
            set_bits, ["word"], "bit_or(shiftleft(1L, CAST(bit % 64 AS int))) AS bits"
        ).toArrow()
        self._words = np.zeros(n_bits // 64, np.int64)
        self._words[bitset_words["word"].to_numpy()] = bitset_words["bits"].to_numpy()

    def sift(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each width, yield the starting word indices and hashes of the shingles that may be in the filter."""
        for width in self.widths:
            starts, hashes = words.ngrams(width)
            for shift in self._SHIFTS:
                bit_idx = (hashes >> np.uint64(shift)).view(np.int64) & (
                    64 * len(self._words) - 1
                )
                hit_idx = np.flatnonzero(
                    self._words[bit_idx >> 6] >> (bit_idx & 63) & 1
                )
                starts, hashes = starts[hit_idx], hashes[hit_idx]
            yield starts, hashes.view(np.int64)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find occurrences of windows from `benchmark` (`item_id`, `text`) in `docs` (`doc_id`, `text`).

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Returns one row per document:
    `doc_id`, `variant`, `n_words`, `hit_words` (zero-based positions of the words inside an occurrence),
    `item_ids` (as sorted strings) and `contaminated`.

    Null text has no words, and an item with no words produces no windows. A null item id is treated as an empty
    string. Rows are deduplicated on id (including null) and text; `variant` distinguishes texts that share an id.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    with workspace(spark) as work:
        items = benchmark.select(
            text_or_empty("item_id").alias("item_id"), utf8_bytes().alias("text")
        )
        window_schema = "item_id string, phrase string, width int, tokens array<long>"
        windows = work.stage(
            map_batches(
                items, partial(_generate_window_rows, overlap=overlap), window_schema
            )
        )
        prefixes = work.stage(_build_prefix_index(windows, texts, overlap))

        bloom_filter = spark.sparkContext.broadcast(_ShingleBloomFilter(prefixes))
        probes = work.stage(
            map_batches(
                texts,
                partial(_generate_probe_rows, sieve=bloom_filter, overlap=overlap),
                _PROBE_SCHEMA,
            )
        )
        occurrences = work.stage(_find_occurrences(probes, prefixes, overlap))
        return stage_result(
            _aggregate_by_document(probes.filter("token IS NULL"), occurrences, windows)
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows of `docs` that contain a benchmark window, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, overlap).filter("contaminated")
    return exclude_documents(docs, stage_result(contaminated.select(*_DOCUMENT_KEYS)))


def _generate_window_rows(
    batch: pa.RecordBatch, overlap: OverlapConfig
) -> Iterator[Columns]:
    for rows, texts in iter_text_blocks(batch["text"]):
        columns = {"item_id": [], "phrase": [], "width": [], "tokens": []}
        for item_id, text in zip(
            batch["item_id"][rows].to_pylist(), texts, strict=True
        ):
            words = text.translate(ALPHANUMERIC_TABLE).split()
            length = min(len(words), overlap.window_words)
            width = min(length, overlap.shingle_words)
            if not words:
                continue
            tokens = (
                TokenizedTexts([text], ALPHANUMERIC_TABLE)
                .ngrams(width)[1]
                .view(np.int64)
            )
            for start in range(len(words) - length + 1):
                columns["item_id"].append(item_id)
                columns["phrase"].append(
                    b" ".join(words[start : start + length]).decode(errors="replace")
                )
                columns["width"].append(width)
                columns["tokens"].append(tokens[start : start + length - width + 1])
        yield columns


def _build_prefix_index(
    windows: DataFrame, texts: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return each distinct window's prefix: a row per `token`, with its `offset` and the `required` shingle count."""
    shingles = (
        windows.drop("item_id")
        .distinct()
        .selectExpr(
            "phrase",
            "width",
            "size(tokens) AS shingles",
            f"(size(tokens) * {overlap.min_percent} + 99) DIV 100 AS required",
            "posexplode(tokens) AS (offset, token)",
        )
    )
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _ShingleBloomFilter(windows.selectExpr("width", "explode(tokens) AS token"))
    )
    counts = map_batches(
        texts.select("text"),
        partial(_count_candidate_shingles, sieve=bloom_filter),
        "token long, count long",
    )
    frequencies = aggregate(counts, ["token"], "sum(count) AS frequency")
    rank_expr = "row_number() OVER (PARTITION BY phrase ORDER BY frequency NULLS FIRST, token, offset) AS rarity"
    ranked = lookup_join(shingles, frequencies, "token").selectExpr("*", rank_expr)
    return ranked.filter("rarity <= shingles - required + 1").drop(
        "rarity", "frequency"
    )


def _count_candidate_shingles(
    batch: pa.RecordBatch, sieve: Broadcast[_ShingleBloomFilter]
) -> Iterator[Columns]:
    blocks = (
        TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        for _, texts in iter_text_blocks(batch["text"])
    )
    if candidates := [
        tokens for words in blocks for _, tokens in sieve.value.sift(words)
    ]:
        tokens, counts = np.unique(np.concatenate(candidates), return_counts=True)
        yield {"token": tokens, "count": counts}


def _generate_probe_rows(
    batch: pa.RecordBatch, sieve: Broadcast[_ShingleBloomFilter], overlap: OverlapConfig
) -> Iterator[Columns]:
    """Emit one null-token row per document and one row per shingle that may be in a prefix.

    A shingle's `context` holds every word that a window containing the shingle could cover.
    """
    n_words = []
    source_rows = []
    tokens = []
    positions = []
    contexts = []
    for rows, texts in iter_text_blocks(batch["text"]):
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        n_words += words.counts.tolist()
        for starts, candidates in sieve.value.sift(words):
            text_idx = words.text_of(starts)
            context_starts = np.maximum(
                starts - overlap.window_words + 1, words.bounds[text_idx]
            )
            context_ends = np.minimum(
                starts + overlap.window_words, words.bounds[text_idx + 1]
            )
            source_rows += (rows.start + text_idx).tolist()
            tokens += candidates.tolist()
            positions += (starts - words.bounds[text_idx]).tolist()
            contexts += [
                words.between(*span).decode(errors="replace")
                for span in zip(context_starts, context_ends, strict=True)
            ]
    rows, nulls = [*range(len(batch)), *source_rows], [None] * len(batch)
    yield {
        **{name: batch[name].take(rows) for name in _DOCUMENT_KEYS},
        "n_words": np.take(n_words, rows),
        "token": nulls + tokens,
        "position": nulls + positions,
        "context": nulls + contexts,
    }


def _find_occurrences(
    probes: DataFrame, prefixes: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Join on prefix tokens, drop windows that exceed the document bounds, and verify the remaining candidates."""
    context_start = f"greatest(position - {overlap.window_words - 1}, 0)"
    match_count = "size(filter(sequence(1, shingles), i -> slice(found, i, width) = slice(wanted, i, width)))"
    return (
        probes.join(prefixes, "token")
        .selectExpr("*", "position - offset AS start", "shingles + width - 1 AS length")
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .selectExpr(
            "*",
            "split(phrase, ' ') AS wanted",
            f"slice(split(context, ' +'), greatest(start - {context_start}, 0) + 1, length) AS found",
        )
        .filter(f"found = wanted OR required < shingles AND {match_count} >= required")
        .select(*_DOCUMENT_KEYS, "phrase", "start", "length")
    )


def _aggregate_by_document(
    docs: DataFrame, occurrences: DataFrame, windows: DataFrame
) -> DataFrame:
    hit_words = occurrences.selectExpr(
        *_DOCUMENT_KEYS, "explode(sequence(start, start + length - 1)) AS word"
    )
    hit_items = (
        occurrences.select(*_DOCUMENT_KEYS, "phrase").distinct().join(windows, "phrase")
    )
    combined = (
        docs.select(*_DOCUMENT_KEYS, "n_words")
        .unionByName(hit_words, allowMissingColumns=True)
        .unionByName(
            hit_items.select(*_DOCUMENT_KEYS, "item_id"), allowMissingColumns=True
        )
    )
    return aggregate(
        combined,
        _DOCUMENT_KEYS,
        "max(n_words) AS n_words",
        "sort_array(collect_set(word)) AS hit_words",
        "sort_array(collect_set(item_id)) AS item_ids",
    ).withColumn("contaminated", F.size("hit_words") > 0)
