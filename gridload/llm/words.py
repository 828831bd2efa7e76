"""Tokenize a batch of UTF-8 texts into arrays of 64-bit word and word n-gram hashes.

Text is normalized with a byte translation table that maps every separator to a space. Non-ASCII bytes are always
treated as word characters and are never case-folded.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

from gridload.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    concat_ranges,
    mix64,
)

SPACE = ord(" ")

WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

# Longer words are rare, so they are hashed individually.
_MAX_SHORT_WORD_BYTES = 64
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """Word offsets and hashes for a batch of texts, in input order.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte `offsets[t]` and contains `counts[t]` words,
    indexed from `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        in_word = np.frombuffer(self.data, np.uint8) != SPACE
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        uint64_view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _PREFIX_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] * GOLDEN_RATIO_64 + chunks)
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = np.array(
            [xxhash.xxh3_64_intdigest(self.between(i, i + 1)) for i in pending],
            np.uint64,
        )
        return mix64(hashes)

    def between(self, start: int, stop: int) -> bytes:
        """Return the normalized text of words `start` to `stop` (exclusive), separated by one or more spaces."""
        return self.data[self.starts[start] : self.ends[stop - 1]]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def ngram_counts(self, n: int) -> np.ndarray:
        """Return the number of word n-grams in each text."""
        return np.maximum(self.counts - n + 1, 0)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every n-gram. N-grams never cross text boundaries."""
        start_indices = concat_ranges(self.bounds[:-1], self.ngram_counts(n))
        rolling_hashes = self.hashes[: max(len(self.hashes) - n + 1, 0)].copy()
        for offset in range(1, n):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += self.hashes[offset : offset + len(rolling_hashes)]
        return start_indices, mix64(rolling_hashes[start_indices])
