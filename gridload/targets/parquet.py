"""Target tables stored as plain partitioned Parquet directories, compatible with any Parquet reader.

    tgt_monthly_usage/part=2026-05/    usage, partitioned by billing month
    tgt_customer/part=3-of-64/         customers and accounts, bucketed by key hash

An upsert writes the affected partitions under `_writing` and commits by renaming that directory to `_incoming`.
The partitions are then moved into the table, and the files they replace go to `_superseded`. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gridload.operators import bloom, merge
from gridload.operators.joins import (
    should_use_bloom_filter,
    can_broadcast,
    prefilter_by_keys,
    union_all,
)
from gridload.scratch import ScratchSpace, working_scratch
from gridload.session import create_local_df
from gridload.sources import filesystem
from gridload.targets.tables import Table
from gridload.targets.target import Target

ROWS_PER_BUCKET = 250_000
MIN_BUCKETS = 4

_SINGLE_PARTITION_EXPR = "'all'"


class ParquetTarget(Target):
    """Target tables under one directory on a file system shared by all executors.

    A table's bucket count is fixed on first write: `buckets` if given, otherwise derived from that write's size.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.buckets = buckets

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        partition_paths = self._current(table)
        if len(partition_paths) > 1 and near is not None:
            return self._scan(
                table,
                partition_paths,
                _partitions_of(near, _build_partition_expr(table, partition_paths)),
            )
        return self._scan(table, partition_paths, partition_paths)

    def upsert(
        self,
        table: Table,
        changes: DataFrame,
        compute_once: bool = False,
        former: DataFrame | None = None,
    ) -> None:
        with working_scratch(self.spark) as scratch:
            if compute_once and (table.bucketed or self._current(table)):
                changes = scratch.stage(table.conform(changes))
            self.prepare(table, changes, former)()

    def prepare(
        self, table: Table, changes: DataFrame, former: DataFrame | None = None
    ) -> Callable[[], None]:
        self._move_in(table)
        write_subdir = (
            f"{table.name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        staging_dir = f"{self.folder}/_writing/{write_subdir}"
        with working_scratch(self.spark) as scratch:
            if partition_paths := self._current(table):
                changes = table.conform(changes)
                if not (
                    affected_partitions := self._touched(
                        table, partition_paths, changes, former
                    )
                ):
                    return lambda: None
                output_df = self._merged(
                    table, partition_paths, affected_partitions, changes, scratch
                )
            else:
                changes, affected_partitions = (
                    table.conform(changes, complete=True),
                    set(),
                )
                output_df = _repartition_for_write(
                    table, changes, self._first_label(table, changes)
                )
            output_df.write.partitionBy("part").parquet(staging_dir)
        # Spark writes no files for a partition that is now empty, but its previous version must still be replaced.
        for partition in affected_partitions:
            filesystem.make_dir(self.spark, f"{staging_dir}/part={partition}")

        def commit() -> None:
            filesystem.move(
                self.spark, staging_dir, f"{self.folder}/_incoming/{write_subdir}"
            )
            self._move_in(table)

        return commit

    def superseded(self, table: Table) -> list[str]:
        """Return the replaced partition directories, oldest first. A retention job may delete them."""
        return sorted(self._find(f"_superseded/{table.name}/*/part=*"))

    def _first_label(self, table: Table, rows: DataFrame) -> str:
        if not table.bucketed:
            return _build_partition_expr(table, ())
        if self.buckets or can_broadcast(rows):
            return _build_bucket_expr(table, self.buckets or MIN_BUCKETS)
        return _build_bucket_expr(
            table, max(MIN_BUCKETS, rows.count() // ROWS_PER_BUCKET)
        )

    def _touched(
        self,
        table: Table,
        partition_paths: dict[str, str],
        changes: DataFrame,
        former: DataFrame | None,
    ) -> set[str]:
        """Return the partitions affected by the changes, including those that updated rows move out of."""
        affected_dfs = [changes]
        if not set(table.placed_by) <= set(table.key):
            if former is None:
                former = self._scan(table, partition_paths, partition_paths).join(
                    changes, list(table.key), "left_semi"
                )
            affected_dfs.append(former)
        return _partitions_of(
            union_all(df.select(*table.placed_by) for df in affected_dfs),
            _build_partition_expr(table, partition_paths),
        )

    def _merged(
        self,
        table: Table,
        partition_paths: dict[str, str],
        affected_partitions: set[str],
        changes: DataFrame,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Return the merged contents of the affected partitions, with the `part` column added.

        If the updated keys can be broadcast, or a Bloom filter on them excludes most rows, the remaining rows are
        copied to the new files without a shuffle.
        """
        key_columns = list(table.key)
        partition_expr = _build_partition_expr(table, partition_paths)
        existing_df = self._scan(table, partition_paths, affected_partitions)
        preserved_columns = merge.get_preserved_columns(
            existing_df, changes, table.insert_only
        )
        overwritten_df, changed_keys = prefilter_by_keys(
            existing_df, changes, key_columns
        ), changes.select(*key_columns)
        if affected_partitions & partition_paths.keys() and not can_broadcast(
            changed_keys
        ):
            if len(preserved_columns) > len(
                changes.columns
            ) and not should_use_bloom_filter(changed_keys, existing_df):
                # A few columns change across many rows, so staging the preserved columns would copy most of the table.
                return _repartition_for_write(
                    table,
                    table.conform(
                        merge.overlay(
                            existing_df, changes, key_columns, table.insert_only
                        )
                    ),
                    partition_expr,
                )
            # A large batch is mostly inserts, so the set of updated rows may still be small.
            overwritten_df = changed_keys = scratch.stage(
                overwritten_df.join(changes, key_columns, "left_semi").select(
                    *key_columns, *preserved_columns
                )
            )
        upserted_df = table.conform(
            merge.preserve_stored_values(
                changes, overwritten_df, key_columns, preserved_columns
            )
        )

        def get_unchanged_rows(rows: DataFrame) -> DataFrame:
            return table.conform(merge.get_new_rows(changed_keys, rows, key_columns))

        if table.placed_by and not can_broadcast(existing_df):
            if can_broadcast(changed_keys):
                return _with_partition_column(
                    get_unchanged_rows(existing_df), partition_expr
                ).union(_repartition_for_write(table, upserted_df, partition_expr))
            if should_use_bloom_filter(changed_keys.select(*key_columns), existing_df):
                unmatched_df, candidate_df = bloom.split(
                    existing_df, changed_keys.select(*key_columns)
                )
                return _with_partition_column(unmatched_df, partition_expr).union(
                    _repartition_for_write(
                        table,
                        get_unchanged_rows(candidate_df).union(upserted_df),
                        partition_expr,
                    )
                )
        return _repartition_for_write(
            table, get_unchanged_rows(existing_df).union(upserted_df), partition_expr
        )

    def _move_in(self, table: Table) -> None:
        """Move committed partitions into the table. If the job fails partway, the next write resumes the move."""
        for write_id in self._finished_writes(table):
            superseded_dir = f"{self.folder}/_superseded/{table.name}/{write_id}"
            existing_paths = self._partitions_in(table.name)
            for partition, incoming_path in self._partitions_in(
                f"_incoming/{table.name}/{write_id}"
            ).items():
                if partition in existing_paths:
                    filesystem.move(
                        self.spark,
                        existing_paths[partition],
                        f"{superseded_dir}/part={partition}",
                    )
                filesystem.move(
                    self.spark,
                    incoming_path,
                    f"{self.folder}/{table.name}/part={partition}",
                )
            filesystem.move(
                self.spark,
                f"{self.folder}/_incoming/{table.name}/{write_id}",
                f"{superseded_dir}/_write",
            )

    def _finished_writes(self, table: Table) -> list[str]:
        return sorted(
            path.rpartition("/")[2] for path in self._find(f"_incoming/{table.name}/*")
        )

    def _current(self, table: Table) -> dict[str, str]:
        """Map each partition to its latest committed path, which may still be under `_incoming`."""
        partition_paths = self._partitions_in(table.name)
        for write_id in self._finished_writes(table):
            partition_paths |= self._partitions_in(f"_incoming/{table.name}/{write_id}")
        if not partition_paths and self._find(f"{table.name}/[^_.]*"):
            raise ValueError(
                f"{self.folder}/{table.name} holds something other than a partitioned table"
            )
        return partition_paths

    def _scan(
        self, table: Table, partition_paths: dict[str, str], partitions: Collection[str]
    ) -> DataFrame:
        paths = [
            path
            for partition, path in partition_paths.items()
            if partition in partitions
        ]
        if not paths:
            return create_local_df(self.spark, [], table.ddl)
        return self.spark.read.schema(table.ddl).parquet(
            *map(filesystem.escape_glob, paths)
        )

    def _partitions_in(self, subdir: str) -> dict[str, str]:
        return {
            path.rpartition("/part=")[2]: path
            for path in self._find(f"{subdir}/part=*")
        }

    def _find(self, pattern: str) -> list[str]:
        return filesystem.glob_paths(
            self.spark, f"{filesystem.escape_glob(self.folder)}/{pattern}"
        )


def _build_partition_expr(table: Table, partitions: Collection[str]) -> str:
    """Return the SQL expression for a row's partition value, taking any bucket count from the existing partitions."""
    if table.bucketed:
        return _build_bucket_expr(
            table, int(next(iter(partitions)).partition("-of-")[2])
        )
    return table.partitioning.label if table.partitioning else _SINGLE_PARTITION_EXPR


def _build_bucket_expr(table: Table, buckets: int) -> str:
    return f"pmod(xxhash64({', '.join(table.key)}), {buckets}) || '-of-{buckets}'"


def _partitions_of(rows: DataFrame, label: str) -> set[str]:
    partitions_df = rows.selectExpr(label)
    return {
        partition
        for (partition,) in (
            partitions_df.limit(1)
            if label == _SINGLE_PARTITION_EXPR
            else partitions_df.distinct()
        ).collect()
    }


def _with_partition_column(rows: DataFrame, label: str) -> DataFrame:
    return rows.selectExpr("*", f"{label} AS part")


def _repartition_for_write(table: Table, rows: DataFrame, label: str) -> DataFrame:
    """Add the `part` column and rebalance for well-sized output files. Large partitions are split across tasks."""
    if not table.placed_by:
        return _with_partition_column(rows, label)
    return _with_partition_column(rows, label).hint(
        "rebalance", *(["part"] if table.bucketed or table.partitioning.mixed else [])
    )
