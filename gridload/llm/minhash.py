"""Compute MinHash signatures, and prune and verify candidate pairs within a bounded tile of documents.

Pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012):
signatures are compared in batches, and a pair is pruned as soon as its posterior probability of reaching the
threshold is too low. The remaining pairs are verified using the exact Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from gridload.llm.arrays import GOLDEN_RATIO_64, run_start_mask, mix64
from gridload.llm.runtime import Columns
from gridload.llm.words import LOWERCASE_TABLE, TokenizedTexts

# Each band holds four 16-bit hashes, so it fits in one 64-bit integer.
HASHES_PER_BAND = 4
BAND_BYTES = 8
MAX_BANDS = 63

_SHINGLES_PER_BATCH = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Documents match at `min_percent` Jaccard similarity of `shingle_words`-word shingles.

    False negatives have two causes. A pair may collide in none of the `bands`; with the defaults, the probability is
    5e-6 at exactly the threshold and 5e-8 at 80 percent similarity. A pair may also be pruned, with a posterior risk
    of `miss_probability` across all batches. There are no false positives.
    """

    min_percent: int = 75
    shingle_words: int = 5
    hashes: int = 256
    bands: int = 32
    batch_hashes: int = 32
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100.")
        if not 0 < self.bands <= min(MAX_BANDS, self.hashes // HASHES_PER_BAND):
            raise ValueError(
                f"There can be {MAX_BANDS} bands at most, and each needs {HASHES_PER_BAND} hashes."
            )
        if self.hashes % self.batch_hashes:
            raise ValueError("The hashes must divide into whole batches.")

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum number of matching hashes a pair needs after each batch to avoid being pruned.

        With a uniform prior and m matches in n hashes, the posterior of the similarity is Beta(m + 1, n - m + 1).
        Its mass above a threshold t equals P(X <= m) for X ~ Binomial(n + 1, t).
        """
        threshold = self.min_percent
        num_batches = self.hashes // self.batch_hashes

        def get_min_matches(trials: int) -> int:
            scaled_cdf = accumulate(
                comb(trials, m) * threshold**m * (100 - threshold) ** (trials - m)
                for m in range(trials)
            )
            passing_counts = (
                m
                for m, mass in enumerate(scaled_cdf)
                if mass / 100**trials >= self.miss_probability / num_batches
            )
            return next(passing_counts, trials - 1)

        return [
            get_min_matches(batch * self.batch_hashes + 1)
            for batch in range(1, num_batches + 1)
        ]


def sketch(texts: Sequence[bytes], similarity: SimilarityConfig) -> Columns:
    """Compute `n_shingles`, a 128-bit `digest` of the shingle set, and the MinHash `signature` for each text."""
    multipliers = (
        mix64(
            np.arange(1, similarity.hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).astype(np.uint32)
        | 1
    )
    shingle_sets = hash_shingles(texts, similarity.shingle_words)
    return {
        "n_shingles": [len(hashes) for hashes in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
        "signature": [
            _compute_signature(hashes, multipliers) for hashes in shingle_sets
        ],
    }


def hash_shingles(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's `shingle_set` as sorted 64-bit hashes."""
    words = TokenizedTexts(texts, LOWERCASE_TABLE)
    hashes_per_text = np.split(
        words.ngrams(width)[1], np.cumsum(words.ngram_counts(width))[:-1]
    )
    shingle_sets = []
    for text, word_count, hashes in zip(
        texts, words.counts, hashes_per_text, strict=True
    ):
        if 0 < word_count < width:
            hashes = np.array(
                [xxhash.xxh3_64_intdigest(b" ".join(text.lower().split()))], np.uint64
            )
        hashes.sort()
        shingle_sets.append(hashes[run_start_mask(hashes)])
    return shingle_sets


def _compute_signature(hashes: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute a MinHash signature.

    Each odd multiplier permutes the odd 32-bit integers. The minimum under each permutation is hashed to 16 bits.
    """
    values = hashes.astype(np.uint32) | 1
    minima = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_BATCH):
        np.minimum(
            minima,
            (values[start : start + _SHINGLES_PER_BATCH, None] * multipliers).min(
                axis=0
            ),
            out=minima,
        )
    return (minima * GOLDEN_RATIO_64 >> np.uint64(48)).astype("<u2").tobytes()


def shingle_set(text: bytes, width: int) -> frozenset[tuple[bytes, ...]]:
    """Return the distinct shingles of `width` lowercased words. A shorter, non-blank text forms a single shingle."""
    words = text.lower().split()
    return frozenset(
        zip(*(words[offset:] for offset in range(min(width, len(words)))), strict=False)
    )


class Tile:
    """Documents that one task compares pairwise, either within one block or across two blocks.

    Each row has `doc_id`, `block`, `n_shingles`, `signature`, its current `component`, and a bitmask of the `bands`
    in which it shares a bucket with the tile's pivot. To avoid duplicate comparisons, a pair belongs to the tile only
    if its first band collision is in one of those buckets.
    """

    def __init__(self, rows: pa.RecordBatch, similarity: SimilarityConfig) -> None:
        self._rows, self._similarity = rows, similarity
        self._sizes = rows["n_shingles"].to_numpy()
        self._bands = rows["bands"].to_numpy()
        self._components = rows["component"].to_numpy().copy()
        self._signatures = np.frombuffer(
            b"".join(rows["signature"].to_pylist()), "<u2"
        ).reshape(len(rows), -1)
        self._band_keys = (
            self._signatures[:, : similarity.bands * HASHES_PER_BAND]
            .copy()
            .view(np.uint64)
        )
        self._blocks = rows["block"].to_numpy()
        self._is_one_block = self._blocks.min() == self._blocks.max()

    def contenders(self) -> np.ndarray:
        """Return a mask of rows that are still in a candidate pair after pruning. Only these need their text."""
        mask = np.zeros(len(self._rows), bool)
        for row in range(len(mask) - 1):
            candidates = self._open_pairs(row)
            unpruned = self._survivors(
                row, candidates[~mask[candidates]] if mask[row] else candidates
            )
            mask[unpruned] = True
            mask[row] |= len(unpruned) > 0
        return mask

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield verified edges between components, forming a spanning forest of the tile's matching pairs."""
        get_shingles = cache(
            lambda row: shingle_set(
                self._rows["text"][row].as_py(), self._similarity.shingle_words
            )
        )
        components = self._components
        for row in range(len(components) - 1):
            for other in self._survivors(row, self._open_pairs(row)).tolist():
                if components[other] != components[row] and self._are_similar(
                    get_shingles(row), get_shingles(other)
                ):
                    root, node = sorted((int(components[row]), int(components[other])))
                    components[components == node] = root
                    yield node, root

    def _are_similar(self, left: frozenset, right: frozenset) -> bool:
        overlap = len(left & right)
        return 100 * overlap >= self._similarity.min_percent * (
            len(left) + len(right) - overlap
        )

    def _open_pairs(self, row: int) -> np.ndarray:
        """Return later rows that share a bucket with `row`, pass the size filter and are in a different component."""
        later = slice(row + 1, None)
        size = self._sizes[row]
        smaller = np.minimum(self._sizes[later], size)
        larger = np.maximum(self._sizes[later], size)
        is_candidate = (
            (self._components[later] != self._components[row])
            & (self._bands[later] & self._bands[row] != 0)
            & (self._is_one_block | (self._blocks[later] != self._blocks[row]))
            & (100 * smaller >= self._similarity.min_percent * larger)
        )
        return row + 1 + is_candidate.nonzero()[0]

    def _survivors(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose pair with `row` belongs to this tile and passes pruning, best match first."""
        if not len(candidates):
            return candidates
        first_shared_band = (
            self._band_keys[candidates] == self._band_keys[row]
        ).argmax(axis=1)
        candidates = candidates[self._bands[row] >> first_shared_band & 1 == 1]
        matches = np.zeros(len(candidates), np.int64)
        batch_size = self._similarity.batch_hashes
        for batch, min_matches in enumerate(self._similarity.least_matches):
            if not len(candidates):
                break
            hash_slice = slice(batch * batch_size, (batch + 1) * batch_size)
            matches += (
                self._signatures[candidates, hash_slice]
                == self._signatures[row, hash_slice]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates[np.argsort(-matches)]
