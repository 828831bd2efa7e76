"""Change detection: identify the accounts affected by source changes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.sql import any_of, literal
from gridload.operators.cursors import Cursor
from gridload.operators.joins import lookup_join, filter_by_keys, union_all
from gridload.operators.merge import with_stored_values
from gridload.plans import exports
from gridload.plans.codes import filter_by_domain
from gridload.plans.watermarks import read_cursors, table_cursor
from gridload.sources.schemas import VERSIONED_SCHEMAS
from gridload.sources.source import Source

# Source tables of the account export, mapped to their change flag columns.
ACCOUNT_TABLES = {
    "utility_customer": "by_customer",
    "customer_contact": "by_contact",
    "energy_account": "by_account",
    "billing_account": "by_billing",
    "premise": "by_premise",
    "meter": "by_meter",
}

# The subset of ACCOUNT_TABLES that also feeds the customer export.
CUSTOMER_TABLES = ("utility_customer", "customer_contact")

# The effective-dated tables in ACCOUNT_TABLES, mapped to their end date columns.
END_DATE_COLUMNS = {
    "customer_contact": "end_date",
    "billing_account": "end_date",
    "premise": "end_date",
    "meter": "removal_date",
}

# Account export columns selected from effective-dated history, mapped to their change flag columns.
_CHANGE_FLAGS = {
    "billing_account_id": "billing_changed",
    "premise_id": "premise_changed",
    "meter_id": "meter_changed",
    "email_address": "email_changed",
    "phone_number": "phone_changed",
}

_KEY = "energy_account_id"
_STATUS = ("ACCT_STATUS", "account_status")


def get_table_cursors(
    watermarks: DataFrame, tables: Iterable[str]
) -> dict[str, Cursor]:
    """Return the daily cursor for each source table."""
    cursor_names = {table: table_cursor(table) for table in tables}
    cursors = read_cursors(watermarks, cursor_names.values())
    return {table: cursors[name] for table, name in cursor_names.items()}


def _get_affected_accounts(
    source: Source, rows_by_table: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per account linked to any of the given rows, with a flag per source table."""

    def get_tagged_keys(tables: Iterable[str], key_column: str) -> DataFrame:
        return union_all(
            rows_by_table[table].selectExpr(
                key_column, f"array({literal(table)}) AS tables"
            )
            for table in tables
            if table in rows_by_table
        )

    def resolve_account_keys(
        tables: Iterable[str], bridge_table: str, join_key: str
    ) -> DataFrame:
        tables_by_key = (
            get_tagged_keys(tables, join_key)
            .groupBy(join_key)
            .agg(F.expr("collect_set(tables[0]) AS tables"))
        )
        return lookup_join(
            source.latest(bridge_table).select(_KEY, join_key),
            tables_by_key,
            join_key,
            "inner",
        ).select(_KEY, "tables")

    account_key_dfs = [
        resolve_account_keys(CUSTOMER_TABLES, "energy_account", "customer_id"),
        resolve_account_keys(["meter"], "premise", "premise_id"),
        get_tagged_keys(["energy_account", "billing_account", "premise"], _KEY),
    ]
    flags = (
        F.expr(f"bool_or(array_contains(tables, '{table}')) AS {ACCOUNT_TABLES[table]}")
        for table in rows_by_table
    )
    return union_all(account_key_dfs).groupBy(_KEY).agg(*flags)


def get_changed_account_keys(
    source: Source, cursors: Mapping[str, Cursor]
) -> DataFrame:
    """Return one row per account affected by changes after each table's cursor, with a flag per table.

    Expired and non-primary rows are included because an expiry changes the export just as a new row does.
    """
    return _get_affected_accounts(
        source,
        {table: source.changed(table, cursors[table]) for table in ACCOUNT_TABLES},
    )


def get_accounts_with_expired_rows(
    source: Source, since: date, as_of: date
) -> DataFrame:
    """Return one row per account with a record that was valid on `since` and has expired by `as_of`.

    A previously set end date passes without updating the row, so cursors miss it even though the export
    selects a different row from then on.
    """

    def get_expired_rows(table: str, end_column: str) -> DataFrame:
        return source.latest_where(
            table,
            f"{end_column} >= {literal(since)} AND {end_column} < {literal(as_of)}",
        )

    return _get_affected_accounts(
        source,
        {
            table: get_expired_rows(table, end_column)
            for table, end_column in END_DATE_COLUMNS.items()
        },
    )


def get_changed_codes(code_value: DataFrame, cursor: Cursor) -> DataFrame:
    """Return the codes updated after the cursor timestamp, including inactive codes."""
    return code_value.filter(f"updated_at > {literal(cursor.ts)}")


def get_changed_rate_plans(code_value: DataFrame, cursor: Cursor) -> DataFrame:
    return filter_by_domain(
        get_changed_codes(code_value, cursor), "RATE_PLAN"
    ).selectExpr("code AS rate_plan")


def _find_code_references(
    codes: DataFrame, df: DataFrame, key_column: str, *domain_columns: tuple[str, str]
) -> DataFrame:
    """Return `key_column`, `domain` and `code` for each reference to `codes` in the given columns."""
    stack_args = ", ".join(
        f"{literal(domain)}, {column}" for domain, column in domain_columns
    )
    unpivoted = df.selectExpr(
        key_column, f"stack({len(domain_columns)}, {stack_args}) AS (domain, code)"
    )
    return filter_by_keys(unpivoted, codes, ["domain", "code"])


def _find_customer_code_references(codes: DataFrame, source: Source) -> DataFrame:
    return _find_code_references(
        codes,
        source.latest("utility_customer"),
        "customer_id",
        _STATUS,
        ("CUST_TYPE", "customer_type"),
    )


def get_changed_customer_keys(
    source: Source, customer_cursor: Cursor, code_cursor: Cursor
) -> DataFrame:
    """Return the IDs of customers whose row changed or whose status or type label may have changed."""
    code_references = _find_customer_code_references(
        get_changed_codes(source.rows("code_value"), code_cursor), source
    )
    changed_customers = source.changed("utility_customer", customer_cursor)
    return (
        changed_customers.select("customer_id")
        .union(code_references.select("customer_id"))
        .distinct()
    )


def compute_code_change_impact(source: Source, cursor: Cursor) -> DataFrame:
    """Return one row per account and changed status, customer type or rate plan code that it references.

    Customers and bills are filtered to the changed codes before the shuffle that joins them to accounts.
    The bill scan is skipped when no rate plan has changed, which is the case on most days.
    """
    changed_codes = get_changed_codes(source.rows("code_value"), cursor)
    accounts = source.latest("energy_account")
    customer_references = _find_customer_code_references(changed_codes, source)
    codes_by_customer = customer_references.groupBy("customer_id").agg(
        F.expr("collect_set(struct(domain, code)) AS codes")
    )
    impact_dfs = [
        _find_code_references(changed_codes, accounts, _KEY, _STATUS),
        lookup_join(accounts, codes_by_customer, "customer_id", "inner").selectExpr(
            _KEY, "inline(codes)"
        ),
    ]
    if not filter_by_domain(changed_codes, "RATE_PLAN").isEmpty():
        usage_references = _find_code_references(
            changed_codes,
            source.latest("monthly_usage"),
            _KEY,
            ("RATE_PLAN", "rate_plan"),
        ).distinct()
        impact_dfs.append(
            filter_by_keys(usage_references, source.rows("energy_account"), _KEY)
        )
    return union_all(impact_dfs).select(_KEY, "domain", "code").distinct()


def change_profile(source: Source, last_load: datetime) -> DataFrame:
    """Count each table's new records and per-column changes since `last_load`.

    `change` is NEW, a column name, or NOTHING for a record that was updated with identical values.
    """

    def profile_table(table: str) -> DataFrame:
        key, *columns = (
            name
            for name in VERSIONED_SCHEMAS[table]
            if name not in ("created_at", "updated_at")
        )
        previous_snapshot = source.before(last_load).latest(table)
        compared = with_stored_values(
            source.since(last_load).latest(table), previous_snapshot, [key], columns
        )
        diff_conditions = {
            name: f"is_stored AND {name} IS DISTINCT FROM stored_{name}"
            for name in columns
        }
        change_conditions = {
            "NEW": "NOT is_stored",
            **diff_conditions,
            "NOTHING": f"is_stored AND NOT {any_of(diff_conditions.values())}",
        }
        map_args = ", ".join(
            f"'{change}', count_if({condition})"
            for change, condition in change_conditions.items()
        )
        return compared.selectExpr(
            f"'{table}' AS table_name", f"map({map_args}) AS counts"
        )

    table_profiles = union_all(map(profile_table, VERSIONED_SCHEMAS))
    return table_profiles.selectExpr(
        "table_name", "explode(counts) AS (change, records)"
    ).filter("records > 0")


def find_missed_account_changes(
    source: Source, last_load: datetime, as_of: date
) -> DataFrame:
    """Return accounts whose export row changed since `last_load` but still has an earlier timestamp.

    This happens when a selected row expires with no newer replacement. A cursor on the export timestamp
    misses these accounts, while per-table source cursors detect them.
    """
    previous_export = exports.account_export(
        source.before(last_load), as_of
    ).selectExpr(_KEY, *(f"{column} AS former_{column}" for column in _CHANGE_FLAGS))
    current_export = exports.account_export(source, as_of).filter(
        f"record_effective_ts < {literal(last_load)}"
    )
    flag_exprs = (
        f"{column} IS DISTINCT FROM former_{column} AS {flag}"
        for column, flag in _CHANGE_FLAGS.items()
    )
    return (
        current_export.join(previous_export, _KEY)
        .selectExpr(_KEY, "record_effective_ts", *flag_exprs)
        .filter(any_of(_CHANGE_FLAGS.values()))
    )
