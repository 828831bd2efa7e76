"""Table-wide cleansing of names, contacts, addresses and codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gridload.functions.frames import with_columns
from gridload.functions.sql import literal
from gridload.functions.text import matches, title_case
from gridload.operators.mapping import ColumnMapping

# Legacy and current source status codes, mapped to their canonical codes.
STATUS_TRANSLATIONS = {
    "ACT": "ACTIVE",
    "ACTIVE": "ACTIVE",
    "INA": "INACTIVE",
    "INACTIVE": "INACTIVE",
    "PND": "PENDING",
    "PENDING": "PENDING",
    "CLO": "CLOSED",
    "CLOSED": "CLOSED",
    "SUS": "INACTIVE",
    "DIS": "INACTIVE",
}

EMAIL_PATTERN = r"[^@]+@[^@]+\.[^@]+"

USAGE_MAPPING = (
    ColumnMapping("source_usage_id", source="usage_id"),
    ColumnMapping("source_updated_at", source="updated_at"),
    ColumnMapping("read_type", case="upper", default="ACTUAL"),
    ColumnMapping("plan_code", source="rate_plan", case="lower"),
    ColumnMapping("billing_days", type="bigint"),
    ColumnMapping("kwh_usage", type="decimal(18,6)"),
    ColumnMapping("peak_demand_kw", scale=2, type="decimal(10,2)"),
    ColumnMapping("correction_flag", source="is_correction", as_flag=True),
)


def apply_title_case(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return with_columns(df, {column: title_case(column) for column in columns})


def standardize_names(customers: DataFrame) -> DataFrame:
    """Title-case the names and add `full_name` as `Last, First`."""
    title_cased = apply_title_case(
        customers, ["first_name", "middle_name", "last_name"]
    )
    return title_cased.selectExpr("*", "last_name || ', ' || first_name AS full_name")


def standardize_contacts(contacts: DataFrame) -> DataFrame:
    """Lowercase emails and format US phone numbers as `+1` followed by ten digits.

    Invalid emails and phone numbers are set to null. Their rows are kept and given a `warning_code`.
    """
    email = "lower(trim(contact_value))"
    national_number = "regexp_extract(regexp_replace(contact_value, '[^0-9]', ''), '^1?([0-9]{10})$', 1)"
    value_expr = f"""CASE contact_type
        WHEN 'EMAIL' THEN IF({matches(email, EMAIL_PATTERN)}, {email}, NULL)
        WHEN 'PHONE' THEN '+1' || nullif({national_number}, '')
        ELSE contact_value END"""
    warning_expr = "CASE contact_type WHEN 'EMAIL' THEN 'VAL-EMAIL-001' WHEN 'PHONE' THEN 'VAL-PHONE-001' END"
    normalized = with_columns(contacts, {"contact_type": "upper(trim(contact_type))"})
    return with_columns(normalized, {"contact_value": value_expr}).selectExpr(
        "*", f"IF(contact_value IS NULL, {warning_expr}, NULL) AS warning_code"
    )


def standardize_addresses(premises: DataFrame) -> DataFrame:
    """Normalize address whitespace and case, and add `mailing_address`, omitting missing optional parts."""
    trim_exprs = {
        part: f"trim({part})" for part in ("address_line1", "address_line2", "zip_code")
    }
    casing_exprs = {
        "city": title_case("city"),
        "county": title_case("county"),
        "state_code": "upper(trim(state_code))",
    }
    cleaned = with_columns(premises, {**trim_exprs, **casing_exprs})
    optional_parts = {
        "address_line2": ", ",
        "city": ", ",
        "state_code": ", ",
        "zip_code": " ",
    }
    suffix_expr = " || ".join(
        f"coalesce('{separator}' || nullif({part}, ''), '')"
        for part, separator in optional_parts.items()
    )
    return cleaned.selectExpr("*", f"address_line1 || {suffix_expr} AS mailing_address")


def translate_codes(
    df: DataFrame, column: str, translations: Mapping[str, str] = STATUS_TRANSLATIONS
) -> DataFrame:
    """Add `canonical_code`, null for unmapped codes. The lookup ignores case but does not trim whitespace."""
    map_args = ", ".join(
        f"{literal(code.upper())}, {literal(canonical)}"
        for code, canonical in translations.items()
    )
    return df.selectExpr(
        "*", f"try_element_at(map({map_args}), upper({column})) AS canonical_code"
    )
