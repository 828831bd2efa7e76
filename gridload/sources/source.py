"""Lazy access to the source system's tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from gridload.functions.sql import literal
from gridload.operators import bloom
from gridload.operators.cursors import Cursor, filter_after_cursor
from gridload.operators.joins import can_broadcast
from gridload.operators.ranking import get_latest_per_key
from gridload.scratch import ScratchSpace
from gridload.session import run_concurrently
from gridload.sources.schemas import (
    BUSINESS_SCHEMAS,
    SOURCE_SCHEMAS,
    VERSIONED_SCHEMAS,
    ddl,
    id_column,
    require_columns,
)


def resolve_table_path(
    folder: str, table: str, names: Mapping[str, str] | None = None
) -> str:
    """Return the path of a table's Parquet file or directory, applying any name override in `names`."""
    return f"{folder.rstrip('/')}/{(names or {}).get(table, table)}.parquet"


def get_latest_versions(df: DataFrame, table: str) -> DataFrame:
    """Deduplicate to one row per ID, keeping the latest `updated_at`. Null timestamps rank lowest."""
    return get_latest_per_key(df, [id_column(table)], ["updated_at"])


def read_table(
    spark: SparkSession, folder: str, table: str, names: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a table's current files with its declared schema, regardless of how they are partitioned."""
    schema = SOURCE_SCHEMAS[table]
    return (
        spark.read.schema(ddl(schema))
        .parquet(resolve_table_path(folder, table, names))
        .selectExpr(*schema)
    )


def validate_source_schemas(
    spark: SparkSession, folder: str, names: Mapping[str, str] | None = None
) -> None:
    """Fail before a load starts if a table is missing a required column, which Parquet would read as nulls."""

    def validate(table: str) -> None:
        require_columns(
            table,
            SOURCE_SCHEMAS[table],
            spark.read.parquet(resolve_table_path(folder, table, names)).columns,
        )

    run_concurrently(spark, [partial(validate, table) for table in BUSINESS_SCHEMAS])


class Source:
    """Provides source tables by name. Each is opened once, so that all steps of a job see the same files.

    A `live` source, such as a database, can still change between reads; see `frozen`.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[str], DataFrame],
        latest_dfs: Mapping[str, DataFrame] | None = None,
        live: bool = False,
    ) -> None:
        self.spark = spark
        self.live = live
        self._read = cache(read)
        self._latest = dict(latest_dfs or {})

    @classmethod
    def parquet(
        cls, spark: SparkSession, folder: str, names: Mapping[str, str] | None = None
    ) -> Source:
        """Create a source that reads `<folder>/<name>.parquet`. `names` overrides the file name per table."""
        return cls(spark, partial(read_table, spark, folder, names=names))

    def rows(self, table: str) -> DataFrame:
        """Return all rows, including older versions and exact duplicates."""
        return self._read(table)

    def latest(self, table: str) -> DataFrame:
        """Return the latest version of each ID."""
        return (
            self._latest[table]
            if table in self._latest
            else get_latest_versions(self.rows(table), table)
        )

    def latest_where(self, table: str, condition: str) -> DataFrame:
        """Return the latest versions that match a selective condition, such as one billing month.

        Only matching rows are shuffled with all their columns. The rest are projected to ID and timestamp,
        and used to exclude matches superseded by a later version.
        """
        df, key = self.rows(table), id_column(table)
        unmatched_df = df.filter(f"({condition}) IS NOT TRUE")
        if not self.live and not can_broadcast(df):
            _, unmatched_df = bloom.split(
                unmatched_df, df.filter(condition).select(key)
            )
        max_ts_df = (
            unmatched_df.groupBy(key).agg({"updated_at": "max"}).toDF(key, "_rival")
        )
        matched_df = get_latest_versions(df.filter(condition), table)
        return (
            matched_df.join(max_ts_df, key, "left")
            .filter("_rival IS NULL OR updated_at > _rival")
            .drop("_rival")
        )

    def changed(self, table: str, cursor: Cursor) -> DataFrame:
        """Return the latest version of each ID that changed after `cursor`.

        If any version of an ID is after the cursor then so is its latest, so the filter is applied before
        ranking and pushed down to the scan.
        """
        return get_latest_versions(
            filter_after_cursor(
                self.rows(table), cursor, "updated_at", id_column(table)
            ),
            table,
        )

    def before(self, cutoff: datetime) -> Source:
        """Return a source with versioned tables filtered to rows whose `updated_at` is null or before `cutoff`."""
        return self._keeping(f"updated_at IS NULL OR updated_at < {literal(cutoff)}")

    def since(self, cutoff: datetime) -> Source:
        """Return a source with versioned tables filtered to rows updated at or after `cutoff`."""
        return self._keeping(f"updated_at >= {literal(cutoff)}")

    def frozen(
        self, cutoff: datetime, scratch: ScratchSpace, reused_tables: Iterable[str] = ()
    ) -> Source:
        """Return a snapshot of a live source as of `cutoff`, with staged copies of `reused_tables`.

        Tables, and ranges within a table, are read at different times. Without the cutoff, a later read could
        advance the cursor past a row that changed just after an earlier read, and no run would load that row.
        """
        if not self.live:
            return self
        snapshot = self.before(cutoff)
        return snapshot.replacing(
            scratch.stage_all({table: snapshot.rows(table) for table in reused_tables})
        )

    def replacing(self, dfs: Mapping[str, DataFrame]) -> Source:
        """Return a copy of this source with the tables in `dfs` overridden."""
        return Source(
            self.spark,
            lambda table: dfs[table] if table in dfs else self.rows(table),
            live=self.live,
        )

    def with_staged_latest(self, scratch: ScratchSpace) -> Source:
        """Return a source with each versioned table's latest rows staged, for jobs that read them repeatedly."""
        staged_dfs = scratch.stage_all(
            {table: self.latest(table) for table in VERSIONED_SCHEMAS}
        )
        return Source(self.spark, self.rows, staged_dfs, self.live)

    def with_sifted_latest(self, table: str) -> Source:
        """Return a source that deduplicates a large table by shuffling only IDs that may have multiple versions.

        Use this when the job doesn't shuffle by ID downstream. It scans the table three times, so a live
        source is returned unchanged.
        """
        if self.live or table in self._latest or can_broadcast(df := self.rows(table)):
            return self
        unique_df, candidates_df = bloom.split_duplicate_candidates(
            df, [id_column(table)], df
        )
        return Source(
            self.spark,
            self.rows,
            {
                **self._latest,
                table: unique_df.union(get_latest_versions(candidates_df, table)),
            },
        )

    def _keeping(self, condition: str) -> Source:
        def read_filtered(table: str) -> DataFrame:
            return (
                self.rows(table).filter(condition)
                if table in VERSIONED_SCHEMAS
                else self.rows(table)
            )

        return Source(self.spark, read_filtered, live=self.live)
