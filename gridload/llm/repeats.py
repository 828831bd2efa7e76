"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A suffix array over the whole corpus does not fit on one machine, and arbitrary sharding misses cross-shard
duplicates. The data is therefore partitioned so that all occurrences of a window land in the same shard:

1. Group windows into segments by anchor. A segment whose anchor occurs only once contains no duplicates.
2. Assign each anchor to a bucket (the `home` column) based on the text range where it first occurs. Adjacent
   segments usually share a bucket and are shuffled as a single passage.
3. Split skewed buckets. Identical passages are deduplicated, keeping the first. If a bucket is still too large, its
   passages are repartitioned by progressively longer anchors, and finally by individual window.
4. Pack buckets into shards, and find equal windows with each shard's suffix array and longest common prefix (LCP)
   array.

Hashes are used only for partitioning. Window equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.llm import anchors
from gridload.llm.arrays import (
    split_ranges,
    run_start_mask,
    concat_ranges,
    start_offsets,
)
from gridload.llm.runtime import (
    Columns,
    Workspace,
    map_batches,
    map_partitions,
    stage_result,
    iter_text_blocks,
    get_unique_column_name,
    utf8_bytes,
    rebatch_by_key,
    flatten_struct,
    workspace,
)
from gridload.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from gridload.operators.joins import lookup_join, union_all

_DOCUMENT_KEYS = ["doc_id", "variant"]
_SEGMENT_SCHEMA = (
    "anchor long, doc_id long, variant int, start int, windows int, seen tinyint"
)
_PASSAGE_SCHEMA = "home long, doc_id long, variant int, start int, data binary"
_SPAN_SCHEMA = "doc_id long, variant int, start int, stop int"

# Occurrence status of a segment's anchor within the task's current text block.
_ONCE, _FIRST_OF_SEVERAL, _AGAIN = range(3)
_ANCHOR_BLOCK_BYTES = 1 << 23
_BUCKET_SPAN_BYTES = 1 << 12
_NO_WINDOW = np.iinfo(np.int64).max


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for removing duplicate spans of at least `window` bytes. The other settings affect only performance.

    Longer anchors produce fewer chance matches, but more segments. A task sorts about `shard_bytes` at a time, and
    buckets larger than `home_bytes` are treated as skewed and split.
    """

    window: int = 100
    anchor_bytes: int = 32
    shard_bytes: int = 1 << 20
    home_bytes: int = 1 << 18

    def __post_init__(self) -> None:
        if not anchors.MIN_ANCHOR_BYTES <= self.anchor_bytes <= self.window:
            raise ValueError(
                f"anchor_bytes must lie between {anchors.MIN_ANCHOR_BYTES} and the window."
            )

    @property
    def relief_anchors(self) -> list[int]:
        """Increasing anchor lengths used to split skewed buckets.

        Passages that share a line move to separate buckets once the anchor is longer than that line.
        """
        length_gap = self.window - self.anchor_bytes
        return sorted(
            {
                self.anchor_bytes,
                self.window - length_gap // 2,
                self.window - length_gap // 6,
                self.window,
            }
        )


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Find every UTF-8 byte in the documents (`doc_id`, `text`) covered by a window that also occurs earlier.

    Occurrences are ordered by document id, then start offset. Windows are compared on the original input and never
    cross document boundaries. All rows are returned with these columns added, replacing any of the same name:

    - `removed_spans`: the maximal removed spans, as `start` and `stop` byte offsets;
    - `kept_bytes`: the remaining bytes, concatenated;
    - `kept_text`: the remaining text, excluding any character split by a span boundary.

    Null text is treated as empty. Rows with a null id are excluded from the search and have nothing removed. Rows
    with the same id and text count as one document and get the same result; different texts with the same id are
    ordered by hash.
    """
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.hash(utf8_bytes())
    texts = docs.select(
        doc_id.alias("doc_id"), text_hash.alias("variant"), utf8_bytes().alias("text")
    )
    spans = _find_repeated_spans(texts.filter("doc_id IS NOT NULL"), search)

    temp_cols = id_col, hash_col, spans_col = [
        get_unique_column_name(docs, f"found_{name}") for name in spans.columns
    ]
    joined = docs.join(
        spans.toDF(*temp_cols),
        (doc_id == F.col(id_col)) & (text_hash == F.col(hash_col)),
        "left",
    )
    remove_udf = F.arrow_udf(
        _remove_spans,
        "removed_spans array<struct<start:int,stop:int>>, kept_bytes binary, kept_text string",
    )
    return flatten_struct(joined, remove_udf(utf8_bytes(), spans_col)).drop(*temp_cols)


def strip_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Replace `text` with the deduplicated text from `remove_repeats`, updating `n_chars` if present.

    Documents left blank by deduplication are dropped. Documents without duplicate spans are returned unchanged.
    """
    row_col = get_unique_column_name(docs, "row")
    deduplicated = remove_repeats(
        docs.select("doc_id", "text", F.struct("*").alias(row_col)), search
    )
    updated_row = F.col(row_col).withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast("long")
        )
    is_unchanged = F.size("removed_spans") == 0
    has_text = F.col("kept_text").rlike(r"\S")
    output_rows = F.when(is_unchanged, F.array(row_col)).when(
        has_text, F.array(updated_row)
    )
    # Avoid a filter here: it would be pushed below the projection and evaluate the span removal UDF a second time.
    return deduplicated.select(F.inline(output_rows))


def _find_repeated_spans(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return one row per document that contains duplicates, with their possibly overlapping `spans`."""
    with workspace(texts.sparkSession) as scratch:
        shared_segments = scratch.stage(_find_shared_segments(texts, search))
        passages = scratch.stage(_extract_passages(texts, shared_segments, search))
        scratch.release(shared_segments)
        candidates, duplicate_dfs = _split_skewed_buckets(passages, search, scratch)
        by_bucket = candidates.repartition("home").sortWithinPartitions("home")
        spans = union_all(
            [
                map_partitions(
                    by_bucket, partial(_search_shards, search=search), _SPAN_SCHEMA
                ),
                *duplicate_dfs,
            ]
        )
        return stage_result(
            spans.groupBy(*_DOCUMENT_KEYS).agg(
                F.collect_set(F.struct("start", "stop")).alias("spans")
            )
        )


def _find_shared_segments(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return the segments whose anchor occurs more than once.

    Only an anchor's first segment in each text block is included in the cross-block count. The rest are already
    known to be shared, so their partition key is salted to spread them across tasks.
    """
    segments = map_batches(
        texts, partial(_generate_segment_rows, search=search), _SEGMENT_SCHEMA
    )
    count_expr = f"count(*) OVER (PARTITION BY anchor, IF(seen = {_AGAIN}, hash(doc_id, start), 0)) AS meetings"
    return (
        segments.selectExpr("*", count_expr)
        .filter(f"meetings > 1 OR seen <> {_ONCE}")
        .drop("meetings", "seen")
    )


def _generate_segment_rows(
    batch: pa.RecordBatch, search: RepeatSearchConfig
) -> Iterator[Columns]:
    for row_slice, texts in iter_text_blocks(batch["text"], _ANCHOR_BLOCK_BYTES):
        segments = anchors.split_segments(texts, search.window, search.anchor_bytes)
        order = np.argsort(segments.anchor)
        group_starts = np.flatnonzero(run_start_mask(segments.anchor[order]))
        first_idx = order[group_starts]
        counts = np.diff(group_starts, append=len(order))
        seen = np.full(len(order), _AGAIN, np.int8)
        seen[first_idx] = np.where(
            (counts > 1) | segments.echoes[first_idx], _FIRST_OF_SEVERAL, _ONCE
        )
        locations = {
            **_take_document_keys(batch[row_slice], segments.text),
            "start": segments.start,
            "windows": segments.windows,
        }
        yield {"anchor": segments.anchor, **locations, "seen": seen}


def _take_document_keys(batch: pa.RecordBatch, row_idx: np.ndarray) -> Columns:
    return {name: batch[name].take(row_idx) for name in _DOCUMENT_KEYS}


def _extract_passages(
    texts: DataFrame, shared_segments: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    """Extract the bytes of the shared segments, merging adjacent segments in the same bucket."""
    bucket_id = F.expr(f"shiftleft(doc_id, 16) ^ (start DIV {_BUCKET_SPAN_BYTES})")
    anchor_buckets = shared_segments.groupBy("anchor").agg(
        F.min(bucket_id).alias("home")
    )
    doc_segments = (
        lookup_join(shared_segments, anchor_buckets, "anchor", "inner")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.collect_set(F.struct("home", "start", "windows")).alias("segments"))
    )
    return map_batches(
        texts.join(doc_segments, _DOCUMENT_KEYS),
        partial(_generate_passage_rows, search=search),
        _PASSAGE_SCHEMA,
    )


def _generate_passage_rows(
    batch: pa.RecordBatch, search: RepeatSearchConfig
) -> Iterator[Columns]:
    for row_slice, texts in iter_text_blocks(batch["text"], search.shard_bytes):
        segment_lists = batch["segments"][row_slice]
        text_idx = np.repeat(
            np.arange(len(texts)), segment_lists.value_lengths().to_numpy()
        )
        bucket, start, n_windows = (
            field.to_numpy() for field in segment_lists.flatten().flatten()
        )
        order = np.lexsort((start, bucket, text_idx))
        text_idx, bucket, start, stop = (
            text_idx[order],
            bucket[order],
            start[order],
            (start + n_windows)[order],
        )

        is_first = run_start_mask(text_idx, bucket)
        is_first[1:] |= start[1:] - stop[:-1] >= search.window
        run_idx, starts, n_windows = split_ranges(
            start[is_first],
            stop[np.roll(is_first, -1)] - start[is_first],
            search.home_bytes,
        )
        text_idx = text_idx[is_first][run_idx]
        data = _slice_texts(texts, text_idx, starts, n_windows + search.window - 1)
        yield {
            "home": bucket[is_first][run_idx],
            **_take_document_keys(batch[row_slice], text_idx),
            "start": starts,
            "data": data,
        }


def _slice_texts(
    texts: list[bytes], text_idx: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    ranges = zip(
        text_idx.tolist(), starts.tolist(), (starts + lengths).tolist(), strict=True
    )
    return [texts[row][start:stop] for row, start, stop in ranges]


def _split_skewed_buckets(
    passages: DataFrame, search: RepeatSearchConfig, scratch: Workspace
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the passages still to be searched, in buckets of bounded size, and the spans of exact duplicate passages."""
    balanced_dfs, duplicate_dfs = [], []
    for anchor_bytes in (None, *search.relief_anchors):
        bucket_sizes = passages.groupBy("home").agg(
            F.sum(F.length("data")).alias("size")
        )
        skewed_buckets = scratch.stage(
            bucket_sizes.filter(F.col("size") > search.home_bytes).select("home")
        )
        if skewed_buckets.isEmpty():
            return union_all([*balanced_dfs, passages]), duplicate_dfs
        balanced_dfs.append(passages.join(skewed_buckets, "home", "left_anti"))
        skewed_df = passages.join(skewed_buckets, "home", "left_semi")
        if anchor_bytes:
            split_fn = partial(
                _split_by_anchor, window=search.window, anchor_bytes=anchor_bytes
            )
            skewed_df = scratch.stage(map_batches(skewed_df, split_fn, _PASSAGE_SCHEMA))
        position = F.struct(*_DOCUMENT_KEYS, "start")
        distinct_df = scratch.stage(
            skewed_df.groupBy("home", "data").agg(
                F.min(position).alias("first"), F.count("*").alias("n")
            )
        )
        duplicates = skewed_df.join(
            distinct_df.filter("n > 1"), ["home", "data"]
        ).filter(position > F.col("first"))
        duplicate_dfs.append(
            duplicates.selectExpr(
                *_DOCUMENT_KEYS, "start", "start + length(data) AS stop"
            )
        )
        passages = distinct_df.select("home", "first.*", "data")
    # The remaining passages are distinct single windows, so they need no further search.
    return union_all(balanced_dfs), duplicate_dfs


def _split_by_anchor(
    batch: pa.RecordBatch, window: int, anchor_bytes: int
) -> Iterator[Columns]:
    for row_slice, passages in iter_text_blocks(batch["data"]):
        segments = anchors.split_segments(passages, window, anchor_bytes)
        segment_idx, starts, n_windows = split_ranges(
            segments.start, segments.windows, window - anchor_bytes + 1
        )
        passage_idx = segments.text[segment_idx]
        yield {
            "home": segments.anchor[segment_idx],
            **_take_document_keys(batch[row_slice], passage_idx),
            "start": batch["start"][row_slice].to_numpy()[passage_idx] + starts,
            "data": _slice_texts(passages, passage_idx, starts, n_windows + window - 1),
        }


def _search_shards(
    batches: Iterator[pa.RecordBatch], search: RepeatSearchConfig
) -> Iterator[Columns]:
    for shard in rebatch_by_key(batches, "home", search.shard_bytes):
        yield _find_duplicate_spans(shard, search.window)


def _find_duplicate_spans(shard: pa.RecordBatch, window: int) -> Columns:
    """Return the spans covered by windows that have an earlier occurrence in the shard."""
    shard = shard.sort_by([(name, "ascending") for name in _DOCUMENT_KEYS])
    is_doc_start = run_start_mask(*(shard[name].to_numpy() for name in _DOCUMENT_KEYS))
    passages = shard["data"].to_pylist()
    lengths = np.array([len(passage) for passage in passages])
    # Encode window positions as (document rank << 32) + offset. Windows that overrun their passage get _NO_WINDOW.
    positions = concat_ranges(
        ((np.cumsum(is_doc_start) - 1) << 32) + shard["start"].to_numpy(), lengths
    )
    positions[
        concat_ranges(
            start_offsets(lengths) + lengths - window + 1,
            np.full(len(lengths), window - 1),
        )
    ] = _NO_WINDOW

    text = b"".join(passages)
    suffix_array = build_suffix_array(text)
    group_starts = np.flatnonzero(
        (compute_permuted_lcp(text, suffix_array) < window)[suffix_array]
    )
    positions = positions[suffix_array]
    first_positions = np.repeat(
        np.minimum.reduceat(positions, group_starts),
        np.diff(group_starts, append=len(suffix_array)),
    )
    duplicate_positions = np.sort(
        positions[(positions > first_positions) & (positions != _NO_WINDOW)]
    )

    starts, stops = _merge_spans(duplicate_positions, duplicate_positions + window)
    doc_keys = _take_document_keys(shard, np.flatnonzero(is_doc_start)[starts >> 32])
    return {**doc_keys, "start": starts & 0xFFFFFFFF, "stop": stops & 0xFFFFFFFF}


def _merge_spans(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    max_stops = np.maximum.accumulate(stops)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > max_stops[:-1]
    return starts[is_span_start], max_stops[np.roll(is_span_start, -1)]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    row_prefixes = np.repeat(
        np.arange(len(texts)) << 32, spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = (
        row_prefixes + field.to_numpy() for field in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    starts, stops = _merge_spans(starts[order], stops[order])
    offsets = np.searchsorted(starts, np.arange(len(texts) + 1) << 32).astype(np.int32)
    starts, stops = starts.astype(np.int32), stops.astype(np.int32)

    kept_bytes, kept_text = [], []
    for row_slice, block_texts in iter_text_blocks(texts):
        kept_parts = [
            [
                text[left:right]
                for left, right in zip(
                    [0, *stops[first:last]], [*starts[first:last], None], strict=True
                )
            ]
            for text, first, last in zip(
                block_texts, offsets[row_slice], offsets[1:][row_slice], strict=True
            )
        ]
        kept_bytes.append(
            pa.array([b"".join(parts) for parts in kept_parts], pa.binary())
        )
        kept_text.append(
            pa.array(
                [
                    "".join(part.decode(errors="ignore") for part in parts)
                    for parts in kept_parts
                ]
            )
        )
    removed_spans = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    )
    fields = [removed_spans, pa.concat_arrays(kept_bytes), pa.concat_arrays(kept_text)]
    return pa.StructArray.from_arrays(
        fields, ["removed_spans", "kept_bytes", "kept_text"]
    )
