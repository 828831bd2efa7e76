"""Streaming queries that process all available files and return the resulting target table.

When rerun with the same `target_dir`, a stream resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridload.queries.defaults import BUSINESS_DATE, open_target
from gridload.sources.source import read_table
from gridload.streaming import customers, usage
from gridload.streaming.feeds import StreamSettings, read_feed
from gridload.targets import tables
from gridload.targets.parquet import ParquetTarget

FILES_PER_BATCH = 1000


def _settings(
    target: ParquetTarget, stream: str, business_date: date
) -> StreamSettings:
    return StreamSettings(f"{target.folder}/checkpoints/{stream}", business_date)


def stream_usage_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Rate, validate and upsert incoming usage, keeping the latest valid version for each ID."""
    target = open_target(spark, target_dir)
    read_codes = partial(read_table, spark, source_dir, "code_value")
    stream_df = read_feed(spark, source_dir, "monthly_usage", files_per_batch)
    usage.stream_usage_load(
        stream_df, read_codes, target, _settings(target, "usage_load", business_date)
    ).awaitTermination()
    value_columns = (
        "kwh_usage",
        "usage_quality_status",
        "total_billed",
        "source_updated_at",
    )
    return target.read(tables.USAGE).select(
        "usage_id", "energy_account_id", "billing_month", *value_columns
    )


def stream_latest_version(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep the latest bill per account and month, even when bills and corrections arrive out of order."""
    target = open_target(spark, target_dir)
    stream_df = read_feed(spark, source_dir, "monthly_usage", files_per_batch)
    usage.stream_latest_version(
        stream_df, target, _settings(target, "latest_version", business_date)
    ).awaitTermination()
    return target.read(tables.ACCOUNT_BILL).selectExpr(
        "energy_account_id",
        "billing_month",
        "usage_id",
        "kwh_usage",
        "total_billed",
        "is_correction",
        "source_updated_at AS updated_at",
    )


def stream_monthly_totals(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain running control totals per billing month, with corrections replacing the original bills."""
    target = open_target(spark, target_dir)
    stream_df = read_feed(spark, source_dir, "monthly_usage", files_per_batch)
    usage.stream_monthly_totals(
        stream_df, target, _settings(target, "monthly_totals", business_date)
    ).awaitTermination()
    return usage.read_monthly_totals(target)


def stream_customer_changes(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain customer profiles, including primary email and phone, from the customer and contact change streams."""
    target = open_target(spark, target_dir)
    stream_dfs = (
        read_feed(spark, source_dir, table, files_per_batch)
        for table in ("utility_customer", "customer_contact")
    )
    settings = _settings(target, "customer_changes", business_date)
    customers.stream_customer_changes(*stream_dfs, target, settings).awaitTermination()
    return target.read(tables.CUSTOMER_PROFILE)
