"""Suffix array and longest common prefix (LCP) construction for a single shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting", 2009). LCP values are in text order (Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array", 2009).
"""

from __future__ import annotations

import numpy as np

from gridload.llm.arrays import (
    sliding_uint64_view,
    run_start_mask,
    concat_ranges,
    start_offsets,
)

_EMPTY = -1
# Shorter runs of filled slots aren't worth the numpy call overhead, so the scan temporarily uses a scalar loop.
_MIN_BLOCK_SIZE = 96
_SCALAR_STEPS = 384
_MAX_BLOCK_SIZE = 1 << 15


def build_suffix_array(text: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of `text`, in lexicographic suffix order."""
    symbols = np.zeros(len(text) + 1, np.int32)
    symbols[:-1] = np.frombuffer(text, np.uint8)
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of `symbols`, which must end with a unique zero sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(symbols, is_s_type)

    substring_order = buckets.induce(
        lms_positions[_stable_argsort(symbols[lms_positions])]
    )
    sorted_lms = substring_order[is_lms[substring_order]]
    ranks = _rank_lms_substrings(symbols, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return buckets.induce(sorted_lms)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols takes its last symbol's type."""
    run_starts = np.flatnonzero(run_start_mask(symbols))
    runs = symbols[run_starts]
    return np.repeat(
        np.append(runs[:-1] < runs[1:], True), np.diff(run_starts, append=len(symbols))
    )


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort. Sorting packed (key, index) pairs is several times faster than numpy's version."""
    packed = keys.astype(np.int64) << 32
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & 0xFFFFFFFF


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, in text order."""
    lms_indices = np.empty(len(symbols), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    sorted_indices = lms_indices[sorted_lms]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[sorted_indices]

    is_new_rank = run_start_mask(lengths, symbols[sorted_lms])
    ties = np.flatnonzero(~is_new_rank)
    tail_lengths = lengths[ties] - 1
    positions = concat_ranges(sorted_lms[ties] + 1, tail_lengths)
    mismatches = (
        symbols[positions]
        != symbols[
            positions + np.repeat(sorted_lms[ties - 1] - sorted_lms[ties], tail_lengths)
        ]
    )
    is_new_rank[
        ties[
            np.searchsorted(
                np.cumsum(tail_lengths), np.flatnonzero(mismatches), "right"
            )
        ]
    ] = True

    ranks = np.empty(len(lms_positions), np.int32)
    ranks[sorted_indices] = np.cumsum(is_new_rank) - 1
    return ranks


class _Buckets:
    """Induced-sorting buckets, one per symbol, each holding its L-type suffixes followed by its S-type suffixes."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray) -> None:
        self._symbols = symbols
        self._sizes = np.bincount(symbols)
        self._larger_sizes = np.bincount(
            symbols[~is_s_type], minlength=len(self._sizes)
        )
        # For each suffix i, the bucket of suffix i - 1 if it is L-type (larger) or S-type (smaller), respectively.
        self._larger_before = np.append(
            np.int32(_EMPTY), np.where(is_s_type, _EMPTY, symbols)[:-1]
        )
        self._smaller_before = np.append(
            np.int32(_EMPTY), np.where(is_s_type, symbols, _EMPTY)[:-1]
        )

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the L-type suffixes from the sorted LMS suffixes, then the S-type suffixes from the L-type ones."""
        lms_counts = np.bincount(self._symbols[sorted_lms], minlength=len(self._sizes))
        is_l_type = self._larger_slots(lms_counts)
        forward = np.full(len(is_l_type), _EMPTY)
        forward[~is_l_type] = sorted_lms
        _scan(
            forward, start_offsets(self._larger_sizes + lms_counts), self._larger_before
        )

        size = len(self._symbols)
        backward = np.full(size, _EMPTY)
        backward[::-1][self._larger_slots(self._sizes - self._larger_sizes)] = forward[
            is_l_type
        ]
        backward[-1] = size - 1
        _scan(backward, size - np.cumsum(self._sizes), self._smaller_before)
        return backward[::-1].copy()

    def _larger_slots(self, s_type_counts: np.ndarray) -> np.ndarray:
        sizes = np.column_stack([self._larger_sizes, s_type_counts]).ravel()
        return np.repeat(np.tile([True, False], len(s_type_counts)), sizes)


def _scan(slots: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray) -> None:
    """Scan `slots` once, inserting each suffix's predecessor at the head of its bucket.

    Suffixes are always inserted ahead of the scan, so all slots up to the next empty one can be processed as a batch.
    """
    slots_view = memoryview(slots)
    heads_view = memoryview(heads)
    buckets_view = memoryview(prev_buckets)
    offset, window_size = 0, _SCALAR_STEPS
    while offset < len(slots):
        window = slots[offset : offset + window_size]
        min_index = int(window.argmin())
        block_size = min_index if window[min_index] == _EMPTY else len(window)
        if block_size >= _MIN_BLOCK_SIZE:
            _induce_predecessors(window[:block_size], slots, heads, prev_buckets)
        else:
            block_size = _SCALAR_STEPS
            for suffix in slots_view[offset : offset + block_size]:
                bucket = buckets_view[suffix]
                if bucket >= 0:
                    head = heads_view[bucket]
                    slots_view[head] = suffix - 1
                    heads_view[bucket] = head + 1
        offset += block_size
        window_size = min(8 * block_size, _MAX_BLOCK_SIZE)


def _induce_predecessors(
    suffixes: np.ndarray, slots: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    buckets = prev_buckets[suffixes]
    active_indices = (buckets >= 0).nonzero()[0]
    active_indices = active_indices[_stable_argsort(buckets[active_indices])]
    buckets = buckets[active_indices].astype(np.int64)
    indices = np.arange(len(buckets))
    target_slots = (
        heads[buckets]
        + indices
        - np.maximum.accumulate(indices * run_start_mask(buckets))
    )
    slots[target_slots] = suffixes[active_indices] - 1
    np.add.at(heads, buckets, 1)


def compute_permuted_lcp(text: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length in bytes with the preceding suffix in `suffix_array`, in text order.

    When both suffixes of a pair just advance by one byte, the LCP decreases by one. Only the remaining
    (irreducible) pairs are compared.
    """
    size = len(text)
    previous = np.empty(size, np.int64)
    previous[suffix_array] = np.append(size, suffix_array)[:-1]
    symbols = np.frombuffer(text + b"\0", np.uint8)
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (previous[1:] == previous[:-1] + 1) & (
        symbols[: size - 1] == symbols[previous[:-1]]
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = irreducible + _compute_lcp_lengths(
        text, irreducible, previous[irreducible]
    )
    return np.repeat(match_ends, np.diff(irreducible, append=size)) - np.arange(size)


def _compute_lcp_lengths(
    text: bytes, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, doubling the compared length for pairs that still match."""
    uint64_view = sliding_uint64_view(text + bytes(8))
    max_lengths = len(text) - np.maximum(left, right)
    lengths = _count_trailing_zero_bytes(uint64_view[left] ^ uint64_view[right])
    matching, offset = np.flatnonzero(lengths == 8), 8
    while len(matching := matching[max_lengths[matching] > offset]):
        chunk_offsets = np.minimum(
            np.arange(offset, 2 * offset, 8), max_lengths[matching, None]
        )
        diffs = (
            uint64_view[left[matching, None] + chunk_offsets]
            ^ uint64_view[right[matching, None] + chunk_offsets]
        )
        first_mismatch = (diffs != 0).argmax(axis=1)
        diff = diffs[np.arange(len(matching)), first_mismatch]
        lengths[matching] = np.where(
            diff == 0,
            2 * offset,
            offset + 8 * first_mismatch + _count_trailing_zero_bytes(diff),
        )
        matching, offset = matching[diff == 0], 2 * offset
    return np.minimum(lengths, max_lengths)


def _count_trailing_zero_bytes(values: np.ndarray) -> np.ndarray:
    """Count the trailing (least significant) zero bytes of each value."""
    return (np.bitwise_count(~values & (values - np.uint64(1))) >> 3).astype(np.int64)
