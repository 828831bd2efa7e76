"""File stream readers for source tables, and a `foreachBatch` runner for their micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridload.jobs.runs import Run
from gridload.sources.filesystem import escape_glob, is_file
from gridload.sources.schemas import VERSIONED_SCHEMAS, ddl
from gridload.sources.source import resolve_table_path

BatchJob = Callable[[DataFrame, Run], None]


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query.

    checkpoint:     checkpoint location. A query restarted with the same location resumes where it stopped.
    business_date:  date on which rows must be valid. None uses each batch's processing date in UTC.
    first_run_id:   each batch is a run with ID `first_run_id + batch_id`. The range must not overlap other jobs.
    interval:       trigger interval, such as `5 minutes`. None processes all available files and stops.
    """

    checkpoint: str
    business_date: date | None = None
    first_run_id: int = 1
    interval: str | None = None


def read_feed(
    spark: SparkSession, folder: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    reader = spark.readStream.schema(ddl(VERSIONED_SCHEMAS[table]))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    path = resolve_table_path(folder, table)
    if is_file(spark, path):
        # File streams require a directory or a glob, so convert a single-file path to a glob pattern.
        path = f"{escape_glob(path[:-1])}[{path[-1]}]"
    return reader.parquet(path).selectExpr(*VERSIONED_SCHEMAS[table])


def start(
    stream_df: DataFrame, job: BatchJob, settings: StreamSettings
) -> StreamingQuery:
    """Run `job` on each micro-batch. After a restart, the last batch may be replayed with the same run ID.

    These streams have no event-time watermark: corrections can apply to any past month, and must never
    be dropped as late data.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        now = datetime.now(UTC)
        job(
            batch,
            Run(
                settings.first_run_id + batch_id,
                settings.business_date or now.date(),
                now,
                "STREAM",
            ),
        )

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", settings.checkpoint).start()
