"""The customer, account and usage entities, and how each is extracted, validated and written."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from gridload.functions.frames import with_columns
from gridload.jobs.error_log import RecordOrigin
from gridload.jobs.runs import Run
from gridload.operators.cursors import Cursor, filter_after_cursor
from gridload.operators.joins import with_parent_flag
from gridload.plans import constraints, exports, rating, records, validation, watermarks
from gridload.session import run_concurrently
from gridload.sources.source import Source
from gridload.targets import tables
from gridload.targets.target import Target


@dataclass(frozen=True, eq=False)
class Entity:
    """Definition of one load step.

    read_from:  the driving source table, with one id per export row.
    extract:    returns the export as of a date; given a cursor, only the rows after it.
    validate:   adds row-level validation results.
    constrain:  adds the results of constraint checks that depend on the target and on other rows.
    write:      upserts valid rows into each of their target tables, given the stored rows they overwrite.
    judge_all:  returns the results of `validate` for the whole source, without building the export.
    """

    name: str
    origin: RecordOrigin
    read_from: str
    table: tables.Table
    cursor_name: watermarks.CursorName
    change_ts: str
    extract: Callable[[Source, date, Cursor | None], DataFrame]
    validate: Callable[[DataFrame], DataFrame]
    constrain: Callable[[DataFrame, Target], DataFrame]
    write: Callable[[DataFrame, Target, Run, DataFrame | None], None]
    judge_all: Callable[[Source], DataFrame] | None = None

    @property
    def id_column(self) -> str:
        return self.origin.id_column

    def extract_ids(self, source: Source, as_of: date, ids_df: DataFrame) -> DataFrame:
        """Return the export rows with the given ids, regardless of cursor position."""
        return self.extract(source, as_of, None).join(
            ids_df, self.id_column, "left_semi"
        )


def _extract_customers(source: Source, as_of: date, cursor: Cursor | None) -> DataFrame:
    export_df = exports.build_customer_export(source, as_of)
    return (
        filter_after_cursor(export_df, cursor, "record_effective_ts", "customer_id")
        if cursor
        else export_df
    )


def _extract_accounts(source: Source, as_of: date, cursor: Cursor | None) -> DataFrame:
    export_df = exports.account_export(source, as_of)
    return (
        filter_after_cursor(
            export_df, cursor, "record_effective_ts", "energy_account_id"
        )
        if cursor
        else export_df
    )


def _extract_usage(source: Source, _: date, cursor: Cursor | None) -> DataFrame:
    usage = (
        source.changed("monthly_usage", cursor)
        if cursor
        else source.latest("monthly_usage")
    )
    return rating.build_usage_export(usage, source.rows("code_value"), count_first=True)


def _apply_account_constraints(accounts: DataFrame, target: Target) -> DataFrame:
    return constraints.check_accounts(
        accounts,
        stored_customers=target.read_for(tables.CUSTOMER, accounts),
        stored_accounts=target.read_for(
            tables.ACCOUNT, accounts, on=["account_number"]
        ),
        stored_meters=target.read_for(tables.METER, accounts, on=["meter_number"]),
    )


def _apply_usage_constraints(usage: DataFrame, target: Target) -> DataFrame:
    return constraints.check_usage(
        usage,
        stored_accounts=target.read_for(tables.ACCOUNT, usage),
        stored_usage=target.read_for(
            tables.USAGE, usage, on=["energy_account_id", "billing_month"]
        ),
    )


def preserve_soft_deletes(
    df: DataFrame, table: tables.Table, target: Target, former: DataFrame | None
) -> DataFrame:
    """Mark rows inactive where the stored row is soft-deleted. Only clearing the delete flag reverses a deletion."""
    if "deletion_reason" not in table.layout:
        return df
    deleted_df = (target.read_for(table, df) if former is None else former).filter(
        "deletion_reason IS NOT NULL"
    )
    if deleted_df.isEmpty():
        return df
    return with_columns(
        with_parent_flag(df, deleted_df, table.key, "is_gone"),
        {"is_active": "IF(is_gone, 0, is_active)"},
    )


def upsert_records(
    table: tables.Table,
    df: DataFrame,
    target: Target,
    run: Run,
    former: DataFrame | None,
) -> None:
    """Add audit columns and upsert rows derived from a staged table. `former` holds the stored rows they overwrite."""
    target.upsert(
        table,
        run.stamp(preserve_soft_deletes(df, table, target, former)),
        former=former,
    )


def write_customers(
    customers: DataFrame, target: Target, run: Run, former: DataFrame | None = None
) -> None:
    upsert_records(
        tables.CUSTOMER, records.build_customer_records(customers), target, run, former
    )


def write_account_tables(
    accounts: DataFrame, target: Target, run: Run, former: DataFrame | None = None
) -> None:
    """Split denormalized account rows into four tables and upsert each on its own key, parents before children."""
    changes_by_table = {
        tables.ACCOUNT: preserve_soft_deletes(
            records.build_account_records(accounts), tables.ACCOUNT, target, former
        ),
        tables.BILLING: records.build_billing_records(accounts, run.load_date),
        tables.PREMISE: records.build_premise_records(accounts, run.load_date),
        tables.METER: records.build_meter_records(accounts),
    }
    prepare_tasks = [
        partial(target.prepare, table, run.stamp(df))
        for table, df in changes_by_table.items()
    ]
    for commit in run_concurrently(target.spark, prepare_tasks):
        commit()


def write_usage(
    usage: DataFrame, target: Target, run: Run, former: DataFrame | None = None
) -> None:
    upsert_records(
        tables.USAGE, records.build_usage_records(usage), target, run, former
    )


CUSTOMERS = Entity(
    name="CUSTOMER",
    origin=RecordOrigin("customers", "VW_DAILY_CUSTOMER_EXPORT", "customer_id"),
    read_from="utility_customer",
    table=tables.CUSTOMER,
    cursor_name=watermarks.CUSTOMER_CURSOR,
    change_ts="record_effective_ts",
    extract=_extract_customers,
    validate=validation.validate_customers,
    judge_all=validation.judged_customers,
    constrain=lambda customers, _: constraints.check_customers(customers),
    write=write_customers,
)

ACCOUNTS = Entity(
    name="ACCOUNT",
    origin=RecordOrigin(
        "accounts", "VW_DAILY_CUSTOMER_ACCOUNT_EXPORT", "energy_account_id"
    ),
    read_from="energy_account",
    table=tables.ACCOUNT,
    cursor_name=watermarks.ACCOUNT_CURSOR,
    change_ts="record_effective_ts",
    extract=_extract_accounts,
    validate=validation.validate_accounts,
    judge_all=validation.judged_accounts,
    constrain=_apply_account_constraints,
    write=write_account_tables,
)

USAGE = Entity(
    name="USAGE",
    origin=RecordOrigin(
        "usage",
        "VW_MONTHLY_USAGE_BILLING_EXPORT",
        "usage_id",
        {"EA": "energy_account_id"},
    ),
    read_from="monthly_usage",
    table=tables.USAGE,
    cursor_name=watermarks.USAGE_CURSOR,
    change_ts="updated_at",
    extract=_extract_usage,
    validate=validation.validate_usage,
    judge_all=validation.judged_usage,
    constrain=_apply_usage_constraints,
    write=write_usage,
)

# In dependency order: parents before children.
ALL_ENTITIES = (CUSTOMERS, ACCOUNTS, USAGE)
