"""Lightweight profiling of source data before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.functions.dates import truncate_to_utc_minute
from gridload.functions.frames import aggregate
from gridload.functions.sql import literal
from gridload.operators.joins import union_all
from gridload.sources.schemas import BUSINESS_SCHEMAS
from gridload.sources.source import Source, resolve_table_path

# 2^15 registers per HyperLogLog sketch give a standard error of about 0.5 percent and take 16 kB.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_DISTINCT_COUNT_COLUMNS = {
    "usage_ids": "usage_id",
    "accounts": "energy_account_id",
    "meters": "meter_id",
}


def profile_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count, earliest creation time, latest update time and size in bytes of each source table."""
    source = Source.parquet(spark, source_dir)

    def profile_table(table: str) -> DataFrame:
        name_expr = f"{literal(table)} AS table_name"
        row_stats = source.rows(table).selectExpr(
            name_expr,
            "count(*) AS row_count",
            "min(created_at) AS first_created_at",
            "max(updated_at) AS last_updated_at",
        )
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(resolve_table_path(source_dir, table))
        )
        return row_stats.unionByName(
            files.selectExpr(name_expr, "length AS size_bytes"),
            allowMissingColumns=True,
        )

    return (
        union_all(map(profile_table, BUSINESS_SCHEMAS))
        .groupBy("table_name")
        .agg(
            F.expr("max(row_count) AS row_count"),
            F.expr("max(first_created_at) AS first_created_at"),
            F.expr("max(last_updated_at) AS last_updated_at"),
            F.expr("coalesce(sum(size_bytes), 0) AS size_bytes"),
        )
    )


def profile_load_batches(usage: DataFrame) -> DataFrame:
    """Count rows and accounts per billing month and creation minute. A batch posted twice appears under two minutes."""
    return usage.groupBy(
        "billing_month",
        F.expr(f"{truncate_to_utc_minute('created_at')} AS created_minute"),
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT energy_account_id) AS distinct_accounts"),
        F.expr("min(created_at) AS first_created_at"),
        F.expr("max(created_at) AS last_created_at"),
    )


def approx_distinct_by_month(usage: DataFrame) -> DataFrame:
    """Estimate distinct bills, accounts and meters per billing month, plus a grand total row with a null month.

    The table is scanned once, only sketches are shuffled, and the grand total merges the monthly sketches.
    Ids are hashed first because sketches ignore empty strings.
    """
    monthly = usage.groupBy("billing_month").agg(
        F.expr("count(*) AS row_count"),
        *(
            F.expr(f"hll_sketch_agg(xxhash64({column}), {SKETCH_BITS}) AS {name}")
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    overall = monthly.selectExpr(
        "CAST(NULL AS string) AS billing_month",
        "coalesce(sum(row_count), 0) AS row_count",
        *(f"hll_union_agg({name}) AS {name}" for name in _DISTINCT_COUNT_COLUMNS),
    )
    return monthly.unionByName(overall).selectExpr(
        "billing_month",
        "row_count",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in _DISTINCT_COUNT_COLUMNS),
    )


def compute_usage_quantiles(usage: DataFrame) -> DataFrame:
    """Approximate the 1st, 50th and 99th percentiles of kWh per rate plan and month, excluding negative usage."""
    group_columns = ["rate_plan", "billing_month"]
    quantiles_expr = (
        f"approx_percentile(kwh_usage, array(0.01, 0.5, 0.99), {QUANTILE_ACCURACY})"
    )
    quantiles = aggregate(
        usage.filter("kwh_usage >= 0"),
        group_columns,
        "count(*) AS bills",
        f"{quantiles_expr} AS kwh",
    )
    return quantiles.selectExpr(
        *group_columns,
        "bills",
        "kwh[0] AS kwh_p01",
        "kwh[1] AS kwh_p50",
        "kwh[2] AS kwh_p99",
    )
