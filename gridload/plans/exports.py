"""Customer and account exports: one current, denormalized row per customer or energy account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from gridload.functions.dates import latest_timestamp
from gridload.operators.joins import lookup_join, filter_by_keys
from gridload.plans import service
from gridload.plans.codes import with_label
from gridload.sources.source import Source

_NAME_COLUMNS = (
    "first_name",
    "last_name",
    "middle_name",
    "name_suffix",
    "full_name_normalized",
)
_CONTACT_COLUMNS = ("email_address", "email_verified", "phone_number")
_ACCOUNT_COLUMNS = (
    "energy_account_id",
    "customer_id",
    "account_number",
    "account_status",
    "service_type",
    "rate_class",
    "open_date",
    "close_date",
)
_CUSTOMER_COLUMNS = (
    *_NAME_COLUMNS,
    "customer_type",
    "preferred_language",
    "customer_status",
    *_CONTACT_COLUMNS,
)
_BILLING_COLUMNS = (
    "billing_account_id",
    "billing_account_nbr",
    "billing_cycle",
    "payment_method",
    "auto_pay_enrolled",
    "paperless_enrolled",
)
_PREMISE_COLUMNS = (
    "premise_id",
    "address_line1",
    "address_line2",
    "city",
    "state_code",
    "zip_code",
    "county",
    "geo_latitude",
    "geo_longitude",
    "premise_type",
    "full_address",
)
_METER_COLUMNS = ("meter_id", "meter_number", "meter_type", "install_date")

CUSTOMER_EXPORT = (
    "customer_id",
    *_NAME_COLUMNS,
    "customer_type",
    "cust_type_label",
    "preferred_language",
    "customer_status",
    "acct_status_label",
    "is_inactive",
    "status_reason",
    *_CONTACT_COLUMNS,
    "record_effective_ts",
    "created_at",
    "updated_at",
)
ACCOUNT_EXPORT_COLUMNS = (
    *_ACCOUNT_COLUMNS,
    *_CUSTOMER_COLUMNS,
    *_BILLING_COLUMNS,
    *_PREMISE_COLUMNS,
    *_METER_COLUMNS,
    "acct_status_label",
    "cust_type_label",
    "record_effective_ts",
)

# Unlike concat_ws, || propagates nulls, so a missing required part makes the whole result null.
FULL_NAME_EXPR = (
    "trim(upper(first_name || ' ' || coalesce(middle_name || ' ', '') || last_name))"
)
FULL_ADDRESS_EXPR = """trim(
    address_line1 || coalesce(', ' || address_line2, '') || ', ' || city || ', ' || state_code || ' ' || zip_code)"""


def with_customer_attributes(customers: DataFrame) -> DataFrame:
    """Add the columns derived from the customer row: full name, status and inactive flag."""
    return customers.selectExpr(
        "*",
        f"{FULL_NAME_EXPR} AS full_name_normalized",
        "account_status AS customer_status",
        "account_status <=> 'INACTIVE' AS is_inactive",
    )


def with_labels(df: DataFrame, code_value: DataFrame) -> DataFrame:
    """Add the labels for `account_status` and `customer_type`."""
    df = with_label(
        df, code_value, "ACCT_STATUS", "account_status", "acct_status_label"
    )
    return with_label(df, code_value, "CUST_TYPE", "customer_type", "cust_type_label")


def build_customer_profiles(
    customers: DataFrame, contacts: DataFrame, as_of: date
) -> DataFrame:
    """Enrich customers with derived attributes, primary contacts and the latest customer or contact update time."""
    effective_ts = latest_timestamp(
        "updated_at", "email_updated_at", "phone_updated_at"
    )
    return (
        with_customer_attributes(customers)
        .join(service.pivot_primary_contacts(contacts, as_of), "customer_id", "left")
        .selectExpr("*", f"{effective_ts} AS record_effective_ts")
    )


def build_customer_export(source: Source, as_of: date) -> DataFrame:
    """Return one row per customer, including customers with no accounts."""
    profiles = build_customer_profiles(
        source.latest("utility_customer"), source.latest("customer_contact"), as_of
    )
    return with_labels(profiles, source.rows("code_value")).selectExpr(*CUSTOMER_EXPORT)


def get_accounts_with_customer(source: Source) -> DataFrame:
    """Return accounts whose customer exists: the same accounts as the export, with account columns only."""
    return filter_by_keys(
        source.latest("energy_account"), source.rows("utility_customer"), "customer_id"
    )


def account_export(source: Source, as_of: date) -> DataFrame:
    """Return one row per energy account whose customer exists, with its current billing account, premise and meter.

    Child tables are reduced to one row per account before joining, so only the final join to customers
    can be skewed.
    """
    join_key = "energy_account_id"
    billing = service.get_current_billing_accounts(
        source.latest("billing_account"), as_of
    ).selectExpr(join_key, *_BILLING_COLUMNS, "updated_at AS billing_updated_at")
    premises = (
        service.get_current_premises(
            source.latest("premise"), source.latest("meter"), as_of
        )
        .selectExpr("*", f"{FULL_ADDRESS_EXPR} AS full_address")
        .selectExpr(
            join_key,
            *_PREMISE_COLUMNS,
            *_METER_COLUMNS,
            "updated_at AS premise_updated_at",
            "meter_updated_at",
        )
    )
    customers = build_customer_profiles(
        source.latest("utility_customer"), source.latest("customer_contact"), as_of
    ).selectExpr(
        "customer_id", *_CUSTOMER_COLUMNS, "record_effective_ts AS owner_updated_at"
    )
    accounts = (
        source.latest("energy_account")
        .join(billing, join_key, "left")
        .join(premises, join_key, "left")
    )
    effective_ts = latest_timestamp(
        "updated_at",
        "owner_updated_at",
        "billing_updated_at",
        "premise_updated_at",
        "meter_updated_at",
    )
    return (
        with_labels(
            lookup_join(accounts, customers, "customer_id", "inner"),
            source.rows("code_value"),
        )
        .selectExpr("*", f"{effective_ts} AS record_effective_ts")
        .selectExpr(*ACCOUNT_EXPORT_COLUMNS)
    )
