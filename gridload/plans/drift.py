"""Where the customer and account tables differ from what today's source would put there.

Equal row counts don't show that a target is right: a change that arrived behind a cursor leaves a stale
row, and a replaced meter stays current beside its successor.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from gridload.functions.sql import literal
from gridload.operators.diff import differences
from gridload.operators.joins import union_all
from gridload.operators.rules import accepted
from gridload.plans import exports, records, validation
from gridload.scratch import Scratch
from gridload.sources.source import Source
from gridload.targets.tables import (
    ACCOUNT,
    BILLING,
    CHILD_TABLES,
    CUSTOMER,
    METER,
    PREMISE,
    Table,
)
from gridload.targets.target import Target

# The columns that the loads and their upkeep set themselves, and that the source has no say in.
_BOOKKEEPING = {
    "is_active",
    "is_current",
    "effective_date",
    "end_date",
    "removal_date",
    "replaced_by",
    "deleted_at",
    "deletion_reason",
    "close_reason",
    "source_updated_at",
    "etl_run_id",
    "etl_load_ts",
    "created_at",
    "updated_at",
}


def loadable_rows(
    source: Source, as_of: date, scratch: Scratch
) -> dict[Table, DataFrame]:
    """What the source's valid customers and accounts give each table, before the target's constraints."""
    customers = exports.with_labels(
        accepted(validation.judged_customers(source)), source.rows("code_value")
    )
    accounts = scratch.stage(
        accepted(validation.validate_accounts(exports.account_export(source, as_of)))
    )
    return {
        CUSTOMER: records.customer_records(customers),
        ACCOUNT: records.account_records(accounts),
        BILLING: records.billing_records(accounts, as_of),
        PREMISE: records.premise_records(accounts, as_of),
        METER: records.meter_records(accounts),
    }


def stored_rows(target: Target) -> dict[Table, DataFrame]:
    """The same tables of a target, without the rows that have been closed."""
    children = {
        child.table: f"{child.current_flag} = 1" for child in CHILD_TABLES.values()
    }
    return {
        table: target.read(table).filter(children.get(table, "true"))
        for table in (CUSTOMER, ACCOUNT, *children)
    }


def account_drift(
    loadable: Mapping[Table, DataFrame], stored: Mapping[Table, DataFrame]
) -> DataFrame:
    """One row per table and record that is MISSING from the stored rows, SURPLUS in them, or DIFFERENT."""

    def compare(table: Table) -> DataFrame:
        (key,) = table.key
        wanted = table.conform(loadable[table])
        columns = [
            name
            for name in wanted.columns
            if name not in (key, "status_reason", *_BOOKKEEPING)
        ]
        return differences(
            wanted, table.conform(stored[table]), [key], columns
        ).selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{key} AS record_id",
            "finding",
            "differing_columns",
        )

    return union_all(map(compare, loadable))
