"""Compute anchors (minimizers): per-window keys that match for equal windows and rarely change between adjacent ones.

A window's anchor is the minimum hash of its fixed-length substrings (Schleimer, Wilkerson and Aiken, "Winnowing",
2003). It depends only on the window's bytes, so partitioning by anchor always co-locates duplicate windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from gridload.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    run_start_mask,
    mix64,
    start_offsets,
)

MIN_ANCHOR_BYTES = 8

_WINDOWS_PER_BATCH = 1 << 15


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor. Each window belongs to exactly one segment."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    # Whether the anchor repeats within the segment. If not, all windows in the segment are distinct.
    echoes: np.ndarray


def split_segments(texts: Sequence[bytes], window: int, anchor_bytes: int) -> Segments:
    """Segment each text's sliding windows of `window` bytes by anchor, hashing substrings of `anchor_bytes` bytes."""
    lengths = np.array([len(text) for text in texts], np.int64)
    text_starts = start_offsets(lengths)
    window_ends = text_starts + np.maximum(lengths - window + 1, 0)
    data = memoryview(b"".join([*texts, bytes(window)]))
    is_boundary = np.zeros(lengths.sum() + 1, bool)
    is_boundary[text_starts] = is_boundary[window_ends] = True

    changes = [
        _find_anchor_changes(data, is_boundary, offset, window, anchor_bytes)
        for offset in range(0, len(is_boundary), _WINDOWS_PER_BATCH)
    ]
    starts, anchors, ties = (
        np.concatenate(arrays) for arrays in zip(*changes, strict=True)
    )
    has_repeat = np.zeros(len(starts), bool)
    has_repeat[np.searchsorted(starts, ties, "right") - 1] = True
    text_idx = np.searchsorted(text_starts, starts, "right") - 1
    valid_idx = np.flatnonzero(starts < window_ends[text_idx])
    text_idx = text_idx[valid_idx]
    valid_starts = starts[valid_idx]
    return Segments(
        text_idx,
        valid_starts - text_starts[text_idx],
        starts[valid_idx + 1] - valid_starts,
        anchors[valid_idx],
        has_repeat[valid_idx],
    )


def _find_anchor_changes(
    data: memoryview,
    is_boundary: np.ndarray,
    start: int,
    window: int,
    anchor_bytes: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment starts, their anchors and the positions of anchor repeats for one batch of windows."""
    scan_start = max(start - 1, 0)
    stop = min(start + _WINDOWS_PER_BATCH, len(is_boundary))
    hashes = _hash_substrings(data[scan_start : stop + window - 1], anchor_bytes)
    hashes_per_window = window - anchor_bytes + 1
    min_hashes = _sliding_minimum(hashes, hashes_per_window)
    is_segment_start = run_start_mask(min_hashes) | is_boundary[scan_start:stop]
    is_segment_start[: start - scan_start] = False
    segment_starts = np.flatnonzero(is_segment_start)
    ties = np.flatnonzero(hashes[hashes_per_window:] == min_hashes[:-1]) + 1
    return (
        scan_start + segment_starts,
        min_hashes[segment_starts].view(np.int64),
        scan_start + ties,
    )


def _hash_substrings(data: memoryview, length: int) -> np.ndarray:
    hashes = mix64(sliding_uint64_view(data) ^ GOLDEN_RATIO_64)
    span = MIN_ANCHOR_BYTES
    while span < length:
        step = min(span, length - span)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        span = span + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
