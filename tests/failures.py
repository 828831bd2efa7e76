"""Fault-injecting targets for testing the state a failed job leaves behind."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame

from gridload.targets.parquet import ParquetTarget
from gridload.targets.tables import Table
from gridload.targets.target import Target


class Crash(Exception):
    pass


class CrashingTarget(Target):
    """Delegates to another target, but raises Crash on upserts to the given table."""

    def __init__(self, target: Target, failing_table: Table) -> None:
        self.spark = target.spark
        self._target = target
        self._dies_at = failing_table

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        return self._target.read(table, near)

    def upsert(
        self,
        table: Table,
        changes: DataFrame,
        compute_once: bool = False,
        former: DataFrame | None = None,
    ) -> None:
        if table.name == self._dies_at.name:
            raise Crash
        self._target.upsert(table, changes, compute_once, former)


class LossyTarget(ParquetTarget):
    """Simulates data loss by silently dropping changes to the given table that match a SQL condition."""

    def __init__(
        self, target: ParquetTarget, table: Table, drop_condition: str
    ) -> None:
        super().__init__(target.spark, target.folder)
        self._table = table
        self._lost_when = drop_condition

    def upsert(
        self,
        table: Table,
        changes: DataFrame,
        compute_once: bool = False,
        former: DataFrame | None = None,
    ) -> None:
        filtered_df = (
            changes.filter(f"NOT ({self._lost_when})")
            if table.name == self._table.name
            else changes
        )
        super().upsert(table, filtered_df, compute_once, former)


@contextmanager
def crashing_after(last_write: Table) -> Iterator[None]:
    """Temporarily patch ParquetTarget to raise Crash right after upserting into `last_write`."""
    original_upsert = ParquetTarget.upsert

    def upsert_and_crash(target: ParquetTarget, table: Table, *args, **kwargs) -> None:
        original_upsert(target, table, *args, **kwargs)
        if table.name == last_write.name:
            raise Crash

    with patch.object(ParquetTarget, "upsert", upsert_and_crash):
        yield
