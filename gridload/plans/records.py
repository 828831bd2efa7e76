"""Map validated rows to target table records by applying defaults, flags and column mappings.

Defaults are applied here, after validation, so that they never mask a missing value from a validation rule.
A target selects the columns in its table's schema and ignores the rest.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from gridload.functions.dates import is_unexpired
from gridload.functions.frames import with_columns
from gridload.functions.sql import to_flag, literal
from gridload.functions.text import any_blank
from gridload.plans.rating import CHARGES

# Default values that replace nulls in the target.
DEFAULTS = {
    "preferred_language": "EN",
    "service_type": "ELECTRIC",
    "payment_method": "PAPER_BILL",
    "meter_type": "ANALOG",
    "read_type": "ACTUAL",
    "display_order": 0,
}

_EXPORT_TIMESTAMP_MAPPING = {"source_updated_at": "record_effective_ts"}
_ROW_TIMESTAMP_MAPPING = {"source_updated_at": "updated_at"}
_REOPEN_VALUES = {"replaced_by": "NULL", "close_reason": "NULL"}


def _build_default_exprs(column: str) -> dict[str, str]:
    return {column: f"coalesce({column}, {literal(DEFAULTS[column])})"}


def _build_flag_exprs(*columns: str) -> dict[str, str]:
    return {column: to_flag(column) for column in columns}


def _build_current_row_exprs(load_date: date) -> dict[str, str]:
    return {
        "effective_date": literal(load_date),
        "end_date": "NULL",
        "is_current": "1",
        **_REOPEN_VALUES,
    }


def _build_billing_exprs() -> dict[str, str]:
    return {
        **_build_default_exprs("payment_method"),
        **_build_flag_exprs("auto_pay_enrolled", "paperless_enrolled"),
    }


def build_customer_records(customers: DataFrame) -> DataFrame:
    column_mapping = {
        "account_status": "customer_status",
        "account_status_label": "acct_status_label",
        "customer_type_label": "cust_type_label",
    }
    active_exprs = {"is_active": to_flag("NOT is_inactive")}
    return with_columns(
        customers,
        {
            **column_mapping,
            **active_exprs,
            **_build_default_exprs("preferred_language"),
            **_ROW_TIMESTAMP_MAPPING,
        },
    )


def build_account_records(accounts: DataFrame) -> DataFrame:
    return with_columns(
        accounts, {**_build_default_exprs("service_type"), **_EXPORT_TIMESTAMP_MAPPING}
    )


def build_billing_records(accounts: DataFrame, load_date: date) -> DataFrame:
    accounts_with_billing = accounts.filter(f"NOT {any_blank('billing_account_id')}")
    return with_columns(
        accounts_with_billing,
        {
            **_build_billing_exprs(),
            **_build_current_row_exprs(load_date),
            **_EXPORT_TIMESTAMP_MAPPING,
        },
    )


def build_premise_records(accounts: DataFrame, load_date: date) -> DataFrame:
    return with_columns(
        accounts.filter(f"NOT {any_blank('premise_id')}"),
        {**_build_current_row_exprs(load_date), **_EXPORT_TIMESTAMP_MAPPING},
    )


def build_meter_records(accounts: DataFrame) -> DataFrame:
    active_exprs = {"is_active": "1", "removal_date": "NULL", **_REOPEN_VALUES}
    accounts_with_meter = accounts.filter(f"NOT {any_blank('meter_id', 'premise_id')}")
    return with_columns(
        accounts_with_meter,
        {
            **_build_default_exprs("meter_type"),
            **active_exprs,
            **_EXPORT_TIMESTAMP_MAPPING,
        },
    )


def build_usage_records(rated: DataFrame) -> DataFrame:
    """Build usage records, replacing the stored charges with the calculated ones."""
    return with_columns(
        rated,
        {
            **CHARGES,
            **_build_default_exprs("read_type"),
            **_build_flag_exprs("is_correction"),
            **_ROW_TIMESTAMP_MAPPING,
        },
    )


def build_posted_usage_records(usage: DataFrame) -> DataFrame:
    """Build usage records with the values exactly as the billing system posted them."""
    return with_columns(usage, _ROW_TIMESTAMP_MAPPING)


def history_records(rows: DataFrame, as_of: date) -> DataFrame:
    """Build effective-dated records that keep their source dates. Expired rows are flagged as not current."""
    return with_columns(
        rows,
        {
            "is_current": to_flag(is_unexpired("end_date", as_of)),
            **_ROW_TIMESTAMP_MAPPING,
        },
    )


def billing_history_records(billing: DataFrame, as_of: date) -> DataFrame:
    return history_records(with_columns(billing, _build_billing_exprs()), as_of)


def meter_history_records(meters: DataFrame, as_of: date) -> DataFrame:
    active_exprs = {
        "is_active": to_flag(f"is_active AND {is_unexpired('removal_date', as_of)}")
    }
    return with_columns(
        meters,
        {
            **_build_default_exprs("meter_type"),
            **active_exprs,
            **_ROW_TIMESTAMP_MAPPING,
        },
    )


def contact_records(contacts: DataFrame, as_of: date) -> DataFrame:
    """Build records from validated contacts, using their cleansed type and value."""
    column_mapping = {
        "contact_type": "cleansed_type",
        "contact_value": "cleansed_value",
    }
    return history_records(
        with_columns(
            contacts,
            {**column_mapping, **_build_flag_exprs("is_primary", "is_verified")},
        ),
        as_of,
    )


def build_code_records(code_value: DataFrame) -> DataFrame:
    flag_exprs = {"is_active": to_flag("is_active IS NOT FALSE"), "is_placeholder": "0"}
    return with_columns(
        code_value,
        {
            **_build_default_exprs("display_order"),
            **flag_exprs,
            **_ROW_TIMESTAMP_MAPPING,
        },
    )


def build_placeholder_code_records(codes: DataFrame) -> DataFrame:
    """Build inactive placeholder records for codes that are referenced but missing from the code table."""
    return with_columns(
        codes,
        {
            "code_label": "code",
            "display_order": "0",
            "is_active": "0",
            "is_placeholder": "1",
        },
    )
