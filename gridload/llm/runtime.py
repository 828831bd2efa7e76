"""Shared utilities for corpus operators: Arrow processing in small blocks, and staging of intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridload.scratch import ScratchSpace, new_scratch_path
from gridload.sources import filesystem

Columns = Mapping[str, ArrayLike]

# Sized so that the arrays built from one text block fit in a CPU core's cache.
BLOCK_BYTES = 1 << 18

_ARCHIVE_NAME = "gridload-tasks.zip"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(ScratchSpace):
    """A `ScratchSpace` that deletes each pass's shuffle files as soon as its result is staged.

    Spark otherwise keeps them until garbage collection, so disk usage would grow with every pass over the corpus.
    """

    def stage(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
            return super().stage(df)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().stage(df)
        finally:
            conf.unset(_SHUFFLE_CLEANUP_CONF)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a `Workspace` and delete its staged tables on exit."""
    scratch = Workspace(spark)
    try:
        yield scratch
    finally:
        scratch.discard()


def stage_result(df: DataFrame) -> DataFrame:
    """Stage a result that is returned to the caller and must therefore outlive the operator's workspace."""
    return Workspace(df.sparkSession).stage(df)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors. It is shipped once per application via the shared scratch directory."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    archive_path = f"{new_scratch_path(spark)}/{_ARCHIVE_NAME}"
    filesystem.write_bytes(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def variant_hash() -> Column:
    """Return a hash of `text`, used to distinguish rows with the same `doc_id`."""
    return F.xxhash64(utf8_bytes())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id`, `variant` and `text` as bytes, to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        variant_hash().alias("variant"),
        utf8_bytes().alias("text"),
    )


def null_safe_document_keys(doc_id: Column, text_hash: Column) -> list[Column]:
    """Return non-null document keys, so that a join and a window on these keys can share one shuffle."""
    return [F.coalesce(doc_id.cast("long"), F.lit(0)), doc_id.isNull(), text_hash]


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded` on `doc_id` and `variant`."""
    key_cols = [
        get_unique_column_name(docs, f"unwanted_{name}") for name in ("id", "variant")
    ]
    key_pairs = zip(
        null_safe_document_keys(F.col("doc_id"), variant_hash()),
        null_safe_document_keys(*map(F.col, key_cols)),
        strict=True,
    )
    return docs.join(
        excluded.select("doc_id", "variant").toDF(*key_cols),
        [left == right for left, right in key_pairs],
        "anti",
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, prefixed with underscores as needed to avoid colliding with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    temp_col = get_unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) blocks of about `block_bytes`, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = min(
            len(texts),
            int(
                np.searchsorted(
                    end_offsets, (end_offsets[start - 1] if start else 0) + block_bytes
                )
            )
            + 1,
        )
        yield slice(start, stop), texts[start:stop].to_pylist()
        start = stop


def with_text_metrics(
    df: DataFrame, column: str, metrics_fn: Callable[[list[bytes]], Columns], ddl: str
) -> DataFrame:
    """Add the columns in `ddl`, computed by `metrics_fn` for each text block. Only the text column leaves the JVM."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        blocks = [
            pa.record_batch(metrics_fn(block), arrow_schema).to_struct_array()
            for _, block in iter_text_blocks(texts)
        ]
        return pa.chunked_array(blocks, pa.struct(arrow_schema)).combine_chunks()

    return flatten_struct(df, F.arrow_udf(compute_metrics, schema)(utf8_bytes(column)))


def map_partitions(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply `work` to each partition's Arrow batches. It must yield column mappings that match the schema `ddl`."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(columns, arrow_schema)
            # Arrow's pool retains freed memory that NumPy cannot use, and Python workers are reused by later jobs.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Apply `work` to each Arrow batch independently. This is the stateless form of `map_partitions`."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in work(batch)),
        ddl,
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by `key` into batches of about `min_bytes`, keeping rows with the same key together."""
    buffer: list[pa.RecordBatch] = []
    buffered_bytes, last_key = 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        group_starts = np.flatnonzero(
            np.append(keys[0] != last_key, keys[1:] != keys[:-1])
        )
        row_offsets = np.append(0, np.cumsum(_estimate_row_sizes(batch)))
        group_offsets = row_offsets[group_starts]
        start = 0
        while (
            split_idx := np.searchsorted(
                group_offsets, row_offsets[start] + min_bytes - buffered_bytes
            )
        ) < len(group_starts):
            yield pa.concat_batches([*buffer, batch[start : group_starts[split_idx]]])
            buffer = []
            buffered_bytes = 0
            start = group_starts[split_idx]
        buffer.append(batch[start:])
        buffered_bytes = buffered_bytes + row_offsets[-1] - row_offsets[start]
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def _estimate_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), 8 * batch.num_columns, np.int64)
    for column in batch.columns:
        if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
            sizes += pc.binary_length(column).to_numpy()
    return sizes
