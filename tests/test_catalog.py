"""Tests for `CatalogTarget`. Coverage is limited because no format in Spark's built-in catalog supports MERGE INTO."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import PySparkException

from gridload.session import create_local_df
from gridload.sources.schemas import columns
from gridload.targets.catalog import CatalogTarget
from gridload.targets.tables import BY_MONTH, Table
from tests.builders import utc_timestamp, collect_sorted_rows

BILLS_TABLE = Table(
    "bills",
    ("id",),
    columns("id, billing_month, amount int, created_at timestamp"),
    partitioning=BY_MONTH,
)
ROWS = [("a", "2026-03", 1, utc_timestamp(1)), ("b", "2026-04", 2, utc_timestamp(1))]


@pytest.fixture
def catalog(spark) -> CatalogTarget:
    namespace = f"billing_{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {namespace}")
    return CatalogTarget(spark, namespace, "parquet")


def test_first_upsert_creates_partitioned_table(spark, catalog):
    assert collect_sorted_rows(catalog.read(BILLS_TABLE)) == []
    catalog.upsert(BILLS_TABLE, create_local_df(spark, ROWS, BILLS_TABLE.ddl))
    assert collect_sorted_rows(catalog.read(BILLS_TABLE)) == ROWS
    assert spark.sql(f"SHOW PARTITIONS {catalog.namespace}.bills").count() == 2


def test_merge_passes_analysis_but_fails_on_unsupported_format(spark, catalog):
    catalog.upsert(BILLS_TABLE, create_local_df(spark, ROWS, BILLS_TABLE.ddl))
    with pytest.raises(PySparkException, match="does not support MERGE INTO"):
        catalog.upsert(
            BILLS_TABLE,
            create_local_df(
                spark, [("a", "2026-03", 5, utc_timestamp(2))], BILLS_TABLE.ddl
            ),
        )
    assert collect_sorted_rows(catalog.read(BILLS_TABLE)) == ROWS
