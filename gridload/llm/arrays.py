"""NumPy array utilities."""

from __future__ import annotations

import numpy as np

# Odd constants with well-distributed bits: the golden ratio and the SplitMix64 multiplier.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values in place. The mapping is bijective, so it introduces no collisions."""
    values ^= values >> np.uint64(32)
    values *= _MIX_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def sliding_uint64_view(data: bytes | memoryview | np.ndarray) -> np.ndarray:
    """Return a view whose element `i` is bytes `i` to `i + 7` read as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each item's start offset after concatenation (the exclusive prefix sum of `lengths`)."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most `max_length`. Return each chunk's source range index, start and length."""
    chunk_counts = -(-lengths // max_length)
    range_idx = np.repeat(np.arange(len(starts)), chunk_counts)
    offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_length
    return (
        range_idx,
        starts[range_idx] + offsets,
        np.minimum(lengths[range_idx] - offsets, max_length),
    )
