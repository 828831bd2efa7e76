"""Default parameters and shared helpers for the query entry points."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import SparkSession

from gridload.jobs.runs import Run
from gridload.scratch import new_scratch_path
from gridload.sources.source import Source
from gridload.targets.parquet import ParquetTarget

# As-of date on which rows must be effective to count as current.
BUSINESS_DATE = date(2026, 6, 1)
# Extraction time of the last successful load. Simulated runs rebuild the target as of that load.
LAST_LOAD = datetime(2026, 5, 15, tzinfo=UTC)
# Months of billing history retained in the source.
HISTORY_MONTHS = 12

NIGHTLY_START_TIME = time(2, tzinfo=UTC)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """`folder`, or else a new one under `spark.checkpoint.dir`."""
    return output_dir or new_scratch_path(spark)


def open_source(spark: SparkSession, source_dir: str) -> Source:
    """Open the Parquet source tables in `source_dir`."""
    return Source.parquet(spark, source_dir)


def open_target(spark: SparkSession, target_dir: str | None) -> ParquetTarget:
    """Open the Parquet target tables in the directory returned by `resolve_output_dir`."""
    return ParquetTarget(spark, resolve_output_dir(spark, target_dir))


def create_nightly_run(run_id: int, run_date: date, business_date: date) -> Run:
    """Create a run at the nightly start time on `run_date`, so simulated runs have deterministic timestamps."""
    return Run(run_id, business_date, datetime.combine(run_date, NIGHTLY_START_TIME))
