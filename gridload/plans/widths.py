"""Validate target column widths. A single oversized value fails an entire database merge."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gridload.functions.sql import literal
from gridload.operators.rules import Rule, first_failure
from gridload.plans import exports
from gridload.sources.source import Source

Widths = Mapping[str, int]

# Columns grouped by maximum width, in characters or digits. Each limit applies to every table with that column.
_COLUMNS_BY_WIDTH = {
    2: "state_code",
    3: "billing_days",
    5: "display_order",
    7: "billing_month",
    10: "preferred_language billing_cycle zip_code read_type",
    20: "name_suffix customer_id contact_id energy_account_id billing_account_id premise_id meter_id",
    30: """usage_id code customer_type account_status contact_type account_number service_type rate_class
        billing_account_nbr payment_method premise_type meter_number meter_type rate_plan""",
    50: "domain",
    100: "first_name middle_name last_name city county manufacturer model cust_type_label acct_status_label",
    200: "address_line1 address_line2 correction_reason",
    300: "full_name_normalized",
    500: "contact_value code_label description",
    600: "full_address",
}
TARGET_WIDTHS = {
    column: width
    for width, columns in _COLUMNS_BY_WIDTH.items()
    for column in columns.split()
}


def with_derived_columns(source: Source, table: str) -> DataFrame:
    """Return a table's latest rows with the derived names, labels and addresses stored in the target."""
    df = source.latest(table)
    if table == "utility_customer":
        return exports.with_labels(
            exports.with_customer_attributes(df), source.rows("code_value")
        )
    return (
        df.selectExpr("*", f"{exports.FULL_ADDRESS_EXPR} AS full_address")
        if table == "premise"
        else df
    )


def _build_length_exprs(df: DataFrame, widths: Widths) -> dict[str, str]:
    """Build a length expression per width-limited column: code points (including padding) or integer digits."""
    return {
        column: (
            f"length({column})"
            if dtype == "string"
            else f"length(ltrim('-', CAST({column} AS string)))"
        )
        for column, dtype in df.dtypes
        if column in widths
    }


def check_widths(df: DataFrame, widths: Widths = TARGET_WIDTHS) -> DataFrame:
    """Flag rows with oversized values, reporting the first failing column. Nulls pass, and nothing is truncated."""
    rules = [
        Rule(
            "TOO_LONG",
            f"{length_expr} > {widths[column]}",
            f"{column} is longer than {widths[column]}",
        )
        for column, length_expr in _build_length_exprs(df, widths).items()
    ]
    return first_failure(df, rules or [Rule("TOO_LONG", "false", "")])


def find_width_violations(
    df: DataFrame, id_column: str, widths: Widths = TARGET_WIDTHS
) -> DataFrame:
    """Return one row per `record_id` and `column_name` whose `actual_length` exceeds `max_length`."""
    struct_exprs = ", ".join(
        f"struct({literal(column)}, {widths[column]}, {length_expr})"
        for column, length_expr in _build_length_exprs(df, widths).items()
    )
    array_expr = f"CAST(array({struct_exprs}) AS array<struct<column_name: string, max_length: int, actual_length: int>>)"
    column_lengths = df.selectExpr(
        f"CAST({id_column} AS string) AS record_id", f"inline({array_expr})"
    )
    return column_lengths.filter("actual_length > max_length")
