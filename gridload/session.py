"""Spark session configuration and utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# Performance settings for the jobs. None affects results, and all can be set at runtime.
TUNING_CONFIG = {
    # Adaptive query execution (AQE) handles skewed join keys; see gridload.operators.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join when every parent-side partition is within this size, to avoid sorting wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM won't JIT-compile larger methods, and fusing bill rating and validation would exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each task keeps one writer open per `month` or `verdict` partition instead of sorting by the partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Unlike the default INT96, microsecond timestamps have the statistics that cursor filters need for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Spark renders each plan for its listeners after every AQE step, and the export plans are large.
    "spark.sql.ui.explainMode": "simple",
    # Streaming state grows with the number of bills, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Additional settings for sessions created by this library.
SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # A load generates several hundred classes, and later steps reuse most of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply `TUNING_CONFIG` without overriding existing session or cluster settings."""
    for key, value in TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("gridload").config(
        map={**SESSION_CONFIG, **(overrides or {})}
    )
    return tune_session((builder.master(master) if master else builder).getOrCreate())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as counters or cursors.

    The rows are transferred via Arrow and embedded in the query plan, so Spark knows their size and
    doesn't start a Python worker to read them.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def started(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Submit independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    The actions inherit the caller's job group. Exiting the context waits for all of them to finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run actions concurrently and return their results in input order."""
    with started(spark, actions) as futures:
        return [future.result() for future in futures]
