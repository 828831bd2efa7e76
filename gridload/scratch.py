"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing is held on executors alone, so a job survives the loss of any of them.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from gridload.operators.joins import can_broadcast
from gridload.session import run_concurrently
from gridload.sources import filesystem

K = TypeVar("K")

_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Local sessions default to a temporary one that is deleted on exit."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="gridload-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/gridload-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, preserving its partitions and the row order within them."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class ScratchSpace:
    """A private subdirectory of the checkpoint directory, for staging results reused by downstream steps."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark)
        self._paths: dict[DataFrame, str] = {}

    def stage(self, df: DataFrame, compact: bool = False) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads it back.

        Downstream steps then see consistent rows, benefit from column pruning, and plan joins from its
        actual size. `compact` enables zstd compression, which is worthwhile when staging a full table.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        # Dictionary encoding takes a third of the write time, which isn't worth it for a table read only a few times.
        df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd" if compact else None
        )
        staged_df = self._spark.read.schema(df.schema).parquet(
            filesystem.escape_glob(path)
        )
        self._paths[staged_df] = path
        return staged_df

    def stage_all(self, dfs: Mapping[K, DataFrame]) -> dict[K, DataFrame]:
        """Stage multiple DataFrames concurrently."""
        staged_dfs = run_concurrently(
            self._spark, [partial(self.stage, df) for df in dfs.values()]
        )
        return dict(zip(dfs, staged_dfs, strict=True))

    def measured(self, df: DataFrame) -> DataFrame:
        """Stage `df` to get an accurate size estimate, unless it can already be broadcast.

        Spark estimates a filtered table at its unfiltered size, and would start shuffling the other side
        of a join before discovering that a broadcast is possible.
        """
        return df if can_broadcast(df) else self.stage(df)

    def release(self, staged_df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by `stage`."""
        filesystem.remove_tree(self._spark, self._paths.pop(staged_df))

    def discard(self) -> None:
        """Delete all data staged in this scratch space."""
        self._paths.clear()
        filesystem.remove_tree(self._spark, self._folder)


@contextmanager
def working_scratch(
    spark: SparkSession, borrowed: ScratchSpace | None = None
) -> Iterator[ScratchSpace]:
    """Yield a `ScratchSpace` for one job, and clean it up on exit unless the caller supplied it as `borrowed`."""
    scratch = borrowed or ScratchSpace(spark)
    try:
        yield scratch
    finally:
        if borrowed is None:
            scratch.discard()


def stage(df: DataFrame) -> DataFrame:
    """Stage a result that must remain readable after it is returned to the caller. See `ScratchSpace.stage`."""
    return ScratchSpace(df.sparkSession).stage(df)


def materialize_result(
    spark: SparkSession, build_plan: Callable[[ScratchSpace], DataFrame]
) -> DataFrame:
    """Stage the result of `build_plan` and clean up its intermediate data."""
    with working_scratch(spark) as scratch:
        return stage(build_plan(scratch))
