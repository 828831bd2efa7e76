"""Watermark and incremental change queries. Cursors come from `etl_watermark` in the source directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridload.functions.sql import is_in
from gridload.jobs import changed_keys, extracts
from gridload.jobs.entities import ALL_ENTITIES
from gridload.jobs.narrowing import around_changes
from gridload.jobs.runs import Run, adopt_watermarks, advance_cursors
from gridload.operators.joins import union_all
from gridload.plans import changes, watermarks
from gridload.queries.defaults import (
    BUSINESS_DATE,
    LAST_LOAD,
    open_source,
    open_target,
    resolve_output_dir,
)
from gridload.scratch import ScratchSpace
from gridload.targets import tables


def current_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the watermark that each dataset's next run starts from."""
    return watermarks.get_current_watermarks(
        open_source(spark, source_dir).rows("etl_watermark")
    )


def incremental_extract(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """List the customer, account and usage records that the next daily and monthly loads will extract."""
    source = open_source(spark, source_dir)
    cursors = watermarks.read_cursors(
        source.rows("etl_watermark"), watermarks.EXPORT_CURSORS
    )
    min_cursor_ts = min(
        cursors[watermarks.CUSTOMER_CURSOR], cursors[watermarks.ACCOUNT_CURSOR]
    ).ts
    filtered_source = around_changes(source, min_cursor_ts, ScratchSpace(spark))
    return union_all(
        entity.extract(
            filtered_source, business_date, cursors[entity.cursor_name]
        ).selectExpr(
            f"'{entity.cursor_name.table_name}' AS dataset",
            f"{entity.id_column} AS record_id",
            f"{entity.change_ts} AS change_ts",
        )
        for entity in ALL_ENTITIES
    )


def changed_account_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return accounts affected by changes in any of six source tables, with the changed tables for each."""
    source = open_source(spark, source_dir)
    cursors = changes.get_table_cursors(
        source.rows("etl_watermark"), changes.ACCOUNT_TABLES
    )
    return changes.get_changed_account_keys(source, cursors)


def lapsed_account_keys(
    spark: SparkSession,
    source_dir: str,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
) -> DataFrame:
    """Return accounts with a contact, billing account, premise or meter that has expired since the last load."""
    return changes.get_accounts_with_expired_rows(
        open_source(spark, source_dir), last_load.date(), business_date
    )


def reference_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return accounts that use a status, customer type or tariff whose code table entry has changed."""
    source = open_source(spark, source_dir)
    cursor = changes.get_table_cursors(source.rows("etl_watermark"), ["code_value"])[
        "code_value"
    ]
    return changes.compute_code_change_impact(source, cursor)


def change_profile(
    spark: SparkSession, source_dir: str, last_load: datetime = LAST_LOAD
) -> DataFrame:
    """Profile source changes since the last load by table and column, as a pre-load check."""
    return changes.change_profile(open_source(spark, source_dir), last_load)


def unnoticed_account_changes(
    spark: SparkSession,
    source_dir: str,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
) -> DataFrame:
    """Find accounts with changes that the daily load's watermark filter misses."""
    return changes.find_missed_account_changes(
        open_source(spark, source_dir), last_load, business_date
    )


def advance_watermarks(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    run_id: int = 1,
    status: str = "COMPLETED",
) -> DataFrame:
    """Update and return the watermark table as if a daily run wrote all changed rows and ended with `status`."""
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    adopt_watermarks(target, source.rows("etl_watermark"))
    cursors = changes.get_table_cursors(
        target.read(tables.WATERMARK), changes.ACCOUNT_TABLES
    )
    advanced_cursors = advance_cursors(
        target,
        Run(run_id, business_date),
        changed_keys.get_cursor_updates(source, cursors),
        status,
    )
    advanced_expr = is_in("job_type || '/' || table_name", map(str, advanced_cursors))
    return target.read(tables.WATERMARK).selectExpr(
        "job_type",
        "table_name",
        "last_extracted_ts",
        "last_max_source_id",
        "record_count",
        f"{advanced_expr} AS advanced",
    )


def ordered_extract(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    page_size: int = extracts.PAGE_SIZE,
) -> DataFrame:
    """Write a paginated usage extract in cursor order and return the page bounds needed to resume."""
    usage_df = open_source(spark, source_dir).latest("monthly_usage")
    return extracts.get_page_bounds(
        extracts.write_ordered_extract(
            usage_df, resolve_output_dir(spark, output_dir), page_size
        )
    )
