"""Storage interface that the loads use to read and write target tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridload.operators.joins import can_broadcast, prefilter_by_keys
from gridload.targets.tables import Table


class Target(ABC):
    """A set of keyed tables. A table may have only one writer at a time."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written.

        `near` is a partition pruning hint: the target may skip partitions that no row of `near` maps to.
        """

    def read_for(
        self, table: Table, batch: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Return a superset of the existing rows that match `batch` on the join keys `on` (default: the table key).

        Joining a small batch to the result does not shuffle the table. The batch may be evaluated an extra time,
        so it should be a staged table or a plain scan.
        """
        on = on or table.key
        existing_df = self.read(table)
        if (
            table.placed_by
            and set(table.placed_by) <= set(on)
            and not can_broadcast(existing_df)
        ):
            existing_df = self.read(table, near=batch)
        return prefilter_by_keys(existing_df, batch, on)

    @abstractmethod
    def upsert(
        self,
        table: Table,
        changes: DataFrame,
        compute_once: bool = False,
        former: DataFrame | None = None,
    ) -> None:
        """Atomically merge `changes` into the table, updating rows with matching keys and inserting the rest.

        `changes` must have one row per key. Updates preserve the existing values of insert-only columns and of
        columns missing from `changes`.

        A target may evaluate `changes` more than once. Unless it comes from a staged table, set `compute_once`
        so that the target stages it when multiple passes are needed.

        An update can move a row to another partition. Callers that have already looked up the existing rows can
        pass their partition columns as `former` to avoid another scan of all partitions.
        """

    def prepare(
        self, table: Table, changes: DataFrame, former: DataFrame | None = None
    ) -> Callable[[], None]:
        """Run as much of an `upsert` as possible without making it visible, and return a callback that commits it.

        This allows several tables to be prepared concurrently and then committed in a specific order.
        """
        return partial(self.upsert, table, changes, former=former)
