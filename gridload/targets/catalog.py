"""Catalog-backed target for table formats that support MERGE INTO, such as Delta Lake or Iceberg.

These formats rewrite only the files that contain changed rows, whereas plain Parquet rewrites an entire month
partition or bucket. The format's JAR and SQL extensions must be configured in the Spark session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.scratch import working_scratch
from gridload.session import create_local_df
from gridload.targets.tables import Table
from gridload.targets.target import Target


class CatalogTarget(Target):
    """Target tables in a single catalog namespace. Missing tables are created on first write."""

    def __init__(self, spark: SparkSession, namespace: str, table_format: str) -> None:
        self.spark = spark
        self.namespace = namespace
        self.table_format = table_format

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        if not self.spark.catalog.tableExists(self._name(table)):
            return create_local_df(self.spark, [], table.ddl)
        return table.conform(self.spark.table(self._name(table)), complete=True)

    def upsert(
        self,
        table: Table,
        changes: DataFrame,
        compute_once: bool = False,
        former: DataFrame | None = None,
    ) -> None:
        if not self.spark.catalog.tableExists(self._name(table)):
            self._create(table, table.conform(changes, complete=True))
            return
        with working_scratch(self.spark) as scratch:
            self._merge(
                table,
                (
                    scratch.stage(table.conform(changes))
                    if compute_once
                    else table.conform(changes)
                ),
            )

    def _create(self, table: Table, df: DataFrame) -> None:
        writer = df.writeTo(self._name(table)).using(self.table_format)
        if table.partitioning:
            writer = writer.partitionedBy(*map(F.col, table.partitioning.columns))
        writer.create()

    def _merge(self, table: Table, changes: DataFrame) -> None:
        merge_condition = " AND ".join(
            f"{table.name}.{column} = changes.{column}" for column in table.key
        )
        assignments = {column: F.col(f"changes.{column}") for column in changes.columns}
        merge = changes.alias("changes").mergeInto(
            self._name(table), F.expr(merge_condition)
        )
        merge = merge.whenMatched().update(
            {column: assignments[column] for column in table.updated_among(assignments)}
        )
        merge.whenNotMatched().insert(assignments).merge()

    def _name(self, table: Table) -> str:
        return f"{self.namespace}.{table.name}"
