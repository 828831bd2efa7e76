"""Queries that merge into target tables and return the resulting table.

Queries that take `last_load` simulate two runs: an initial load as of that time, then a load of later changes.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridload.jobs import closing, dimensions, posted_usage
from gridload.jobs.runs import Run
from gridload.operators.joins import union_all
from gridload.plans import records
from gridload.queries.defaults import (
    BUSINESS_DATE,
    LAST_LOAD,
    create_nightly_run,
    open_source,
    open_target,
)
from gridload.scratch import ScratchSpace
from gridload.sources.source import Source
from gridload.targets import tables
from gridload.targets.target import Target

# Targets of the account export: (table, parent key, detail column, active flag, effective date expression).
_ACCOUNT_TABLES = {
    "ACCOUNT": (tables.ACCOUNT, "customer_id", "service_type", "is_active", "NULL"),
    "BILLING": (
        tables.BILLING,
        "energy_account_id",
        "payment_method",
        "is_current",
        "effective_date",
    ),
    "PREMISE": (
        tables.PREMISE,
        "energy_account_id",
        "full_address",
        "is_current",
        "effective_date",
    ),
    "METER": (tables.METER, "premise_id", "meter_type", "is_active", "NULL"),
}


def upsert_customers(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
) -> DataFrame:
    """Upsert changed customers in the nightly run after the business date and return the customer table."""
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    incremental_run = create_nightly_run(
        2, business_date + timedelta(days=1), business_date
    )
    dimensions.upsert_customers(
        source.before(last_load),
        target,
        create_nightly_run(1, last_load.date(), business_date),
    )
    dimensions.upsert_customers(source.since(last_load), target, incremental_run)
    customers_df = target.read(tables.CUSTOMER).selectExpr(
        "*", f"{incremental_run.action_in_target()} AS action"
    )
    excluded_columns = (
        "full_name",
        "status_reason",
        "deleted_at",
        "deletion_reason",
        *tables.INACTIVATION_COLUMNS,
        "etl_load_ts",
    )
    return customers_df.drop(*excluded_columns)


def _load_accounts_twice(
    source: Source, target: Target, business_date: date, last_load: datetime
) -> Run:
    second_run = create_nightly_run(2, business_date, business_date)
    dimensions.upsert_accounts(
        source.before(last_load),
        target,
        create_nightly_run(1, last_load.date(), business_date),
    )
    dimensions.upsert_accounts(source, target, second_run)
    return second_run


def load_account_tables(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
) -> DataFrame:
    """Load the account export in two runs and return the resulting accounts, billing accounts, premises and meters."""
    target = open_target(spark, target_dir)
    _load_accounts_twice(
        open_source(spark, source_dir), target, business_date, last_load
    )
    return union_all(
        target.read(table).selectExpr(
            f"'{entity}' AS entity",
            f"{table.key[0]} AS record_id",
            f"{parent_key} AS parent_id",
            f"{detail_column} AS detail",
            f"{active_flag} AS is_active",
            f"CAST({effective_date_expr} AS date) AS effective_date",
            "source_updated_at",
            "etl_run_id",
        )
        for entity, (
            table,
            parent_key,
            detail_column,
            active_flag,
            effective_date_expr,
        ) in _ACCOUNT_TABLES.items()
    )


def retire_superseded(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
) -> DataFrame:
    """Expire superseded billing accounts, premises and meters, and return the rows of all three tables."""
    target = open_target(spark, target_dir)
    run = _load_accounts_twice(
        open_source(spark, source_dir), target, business_date, last_load
    )
    closing.expire_superseded_rows(target, run)
    return _read_child_tables(target, "replaced_by")


def close_ended_rows(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
) -> DataFrame:
    """Expire billing accounts, premises and meters that were superseded or ended without a replacement.

    Returns the rows of all three tables with their close reasons.
    """
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    run = _load_accounts_twice(source, target, business_date, last_load)
    closing.expire_superseded_rows(target, run)
    closing.close_ended_rows(source, target, run)
    return _read_child_tables(target, "close_reason")


def _read_child_tables(target: Target, detail_column: str) -> DataFrame:
    return union_all(
        target.read(child.table).selectExpr(
            f"'{entity}' AS entity",
            f"{child.table.key[0]} AS record_id",
            f"{child.parent} AS parent_id",
            f"{child.current_flag} AS is_current",
            f"{child.end_date} AS end_date",
            detail_column,
        )
        for entity, child in tables.CHILD_TABLES.items()
    )


def soft_delete(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
) -> DataFrame:
    """Apply the source's soft-delete flags and return target customers and accounts with their state transitions."""
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    scratch = ScratchSpace(spark)
    initial_run = create_nightly_run(1, last_load.date(), business_date)
    dimensions.merge_delete_flags(
        source.before(last_load), target, initial_run, scratch
    )
    changes_by_table = dimensions.merge_delete_flags(
        source.since(last_load), target, Run(2, business_date), scratch
    )
    return union_all(
        target.read(table)
        .join(
            changes_by_table[table].select(*table.key, "transition"),
            list(table.key),
            "left",
        )
        .selectExpr(
            f"'{entity}' AS entity",
            f"{table.key[0]} AS record_id",
            "is_active",
            "deleted_at",
            "deletion_reason",
            "coalesce(transition, 'NONE') AS transition",
        )
        for entity, table in (
            ("CUSTOMER", tables.CUSTOMER),
            ("ACCOUNT", tables.ACCOUNT),
        )
    )


def load_contacts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    run_id: int = 1,
) -> DataFrame:
    """Load the contact table and return each contact's load action and any error or warning code."""
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    return dimensions.load_contacts(
        source, target, Run(run_id, business_date), ScratchSpace(spark)
    ).selectExpr(
        "contact_id",
        "customer_id",
        "contact_type",
        "contact_value",
        "is_primary",
        "is_verified",
        "coalesce(error_code, warning_code) AS error_code",
        "IF(error_code IS NULL, 'LOADED', 'REJECTED') AS action",
    )


def load_reference_codes(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    run_id: int = 1,
) -> DataFrame:
    """Load and return the code table, inserting a placeholder for each referenced code that is missing."""
    target = open_target(spark, target_dir)
    dimensions.load_codes(
        open_source(spark, source_dir), target, Run(run_id, business_date)
    )
    action_expr = "IF(is_placeholder = 1, 'INSERTED', 'LOADED') AS action"
    return target.read(tables.CODE).selectExpr(
        "domain", "code", "code_label", "display_order", "is_active", action_expr
    )


def merge_corrections(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Merge strictly newer corrections into the original bills and return one bill per account and month."""
    usage_df = open_source(spark, source_dir).rows("monthly_usage")
    target = open_target(spark, target_dir)
    scratch = ScratchSpace(spark)
    table = tables.ACCOUNT_BILL
    posted_usage.store_bills(
        usage_df.filter("is_correction IS NOT TRUE"), target, Run(1, business_date)
    )
    changes_df = posted_usage.merge_corrections(
        usage_df.filter("is_correction"), target, Run(2, business_date), scratch
    )
    return (
        target.read(table)
        .join(changes_df.select(*table.key, "action"), list(table.key), "left")
        .selectExpr(
            *table.key,
            "usage_id",
            "kwh_usage",
            "total_billed",
            "source_updated_at",
            "correction_flag",
            "coalesce(action, 'KEPT') AS action",
        )
    )


def backfill_column(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Load bills as posted, then backfill missing totals and add tariff attributes as JSON."""
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    run = Run(1, business_date)
    base_table = tables.POSTED_USAGE.without("rate_attributes")
    bills_df = source.with_sifted_latest("monthly_usage").latest("monthly_usage")
    target.upsert(base_table, run.stamp(records.build_posted_usage_records(bills_df)))
    changes_df = posted_usage.backfill_usage(
        source.rows("code_value"), target, ScratchSpace(spark)
    )
    return (
        target.read(tables.POSTED_USAGE)
        .join(
            changes_df.filter("was_filled").select("usage_id", "was_filled"),
            "usage_id",
            "left",
        )
        .selectExpr(
            "usage_id",
            "total_billed",
            "was_filled IS TRUE AS was_filled",
            "rate_attributes",
        )
    )


def assign_sequence_ids(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    last_load: datetime = LAST_LOAD,
) -> DataFrame:
    """Assign gapless surrogate keys to usage IDs across two loads. The second load is append-only."""
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    posted_usage.assign_usage_keys(
        source.before(last_load).rows("monthly_usage"), target, load_number=1
    )
    posted_usage.assign_usage_keys(
        source.since(last_load).rows("monthly_usage"), target, load_number=2
    )
    return target.read(tables.USAGE_KEY)
