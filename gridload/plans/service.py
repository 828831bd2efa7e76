"""Select current contacts, billing accounts, premises and meters from effective-dated history.

Every function expects one row per id, as returned by `Source.latest`. Ties are broken by the highest id.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.dates import is_unexpired
from gridload.functions.sql import to_flag, literal, is_in
from gridload.operators.joins import with_child_counts, lookup_join
from gridload.operators.ranking import get_latest_per_key
from gridload.sources.source import Source

_CONTACT_ORDER = ("effective_date", "contact_id")

CLOSED_STATUSES = ("CLO", "CLOSED")
INACTIVE_STATUSES = ("INA", "INACTIVE", "SUS", "DIS")
PENDING_STATUSES = ("PND", "PENDING")


def filter_effective_rows(
    df: DataFrame, as_of: date, end: str = "end_date", start: str | None = None
) -> DataFrame:
    """Return rows that haven't expired before `as_of`. Future-dated rows are included unless a `start` column is given."""
    start_clause = f" AND {start} <= {literal(as_of)}" if start else ""
    return df.filter(is_unexpired(end, as_of) + start_clause)


def get_primary_contact_candidates(contacts: DataFrame, as_of: date) -> DataFrame:
    return filter_effective_rows(contacts, as_of).filter(
        "is_primary AND contact_type IN ('EMAIL', 'PHONE')"
    )


def get_primary_contacts(contacts: DataFrame, as_of: date) -> DataFrame:
    """Return the latest unexpired primary email and phone contacts for each customer."""
    return get_latest_per_key(
        get_primary_contact_candidates(contacts, as_of),
        ["customer_id", "contact_type"],
        _CONTACT_ORDER,
    )


def pivot_primary_contacts(contacts: DataFrame, as_of: date) -> DataFrame:
    """Select the same contacts as `get_primary_contacts` and pivot to one row per customer in a single aggregation."""
    contact_struct = (
        f"struct({', '.join(_CONTACT_ORDER)}, contact_value, is_verified, updated_at)"
    )
    latest_contacts = (
        get_primary_contact_candidates(contacts, as_of)
        .groupBy("customer_id")
        .agg(
            F.expr(
                f"max({contact_struct}) FILTER (WHERE contact_type = 'EMAIL') AS email"
            ),
            F.expr(
                f"max({contact_struct}) FILTER (WHERE contact_type = 'PHONE') AS phone"
            ),
        )
    )
    return latest_contacts.selectExpr(
        "customer_id",
        "email.contact_value AS email_address",
        "email.is_verified AS email_verified",
        "phone.contact_value AS phone_number",
        "email.updated_at AS email_updated_at",
        "phone.updated_at AS phone_updated_at",
    )


def get_mailing_contacts(contacts: DataFrame, as_of: date) -> DataFrame:
    """Return one unexpired mailing contact per customer, preferring primary contacts and then the latest."""
    candidates = (
        filter_effective_rows(contacts, as_of)
        .filter("contact_type = 'MAILING'")
        .fillna({"is_primary": False})
    )
    return get_latest_per_key(
        candidates, ["customer_id"], ["is_primary", *_CONTACT_ORDER]
    )


def get_latest_billing_accounts(billing: DataFrame) -> DataFrame:
    return get_latest_per_key(
        billing, ["energy_account_id"], ["effective_date", "billing_account_id"]
    )


def get_current_billing_accounts(
    billing: DataFrame, as_of: date, started_only: bool = False
) -> DataFrame:
    """Return the latest unexpired billing account for each energy account."""
    return get_latest_billing_accounts(
        filter_effective_rows(
            billing, as_of, start="effective_date" if started_only else None
        )
    )


def get_meters_in_service(meters: DataFrame, as_of: date) -> DataFrame:
    return filter_effective_rows(meters, as_of, end="removal_date").filter("is_active")


def get_active_meters(meters: DataFrame, as_of: date) -> DataFrame:
    """Return each premise's most recently installed meter that is active and not removed."""
    return get_latest_per_key(
        get_meters_in_service(meters, as_of),
        ["premise_id"],
        ["install_date", "meter_id"],
    )


def get_current_premises(
    premises: DataFrame, meters: DataFrame, as_of: date
) -> DataFrame:
    """Return the latest unexpired premise for each energy account, with that premise's active meter.

    The meter is joined first, while both sides are still partitioned by premise.
    """
    active_meters = get_active_meters(meters, as_of).selectExpr(
        "premise_id",
        "meter_id",
        "meter_number",
        "meter_type",
        "install_date",
        "updated_at AS meter_updated_at",
    )
    premises_with_meters = filter_effective_rows(premises, as_of).join(
        active_meters, "premise_id", "left"
    )
    return get_latest_per_key(
        premises_with_meters, ["energy_account_id"], ["effective_date", "premise_id"]
    )


def get_current_service_ids(source: Source, as_of: date) -> DataFrame:
    """Return the current billing account, premise and meter ids for each energy account.

    `started_billing_account_id` is the current billing account when future-dated ones are excluded.
    """
    join_key = "energy_account_id"
    billing = source.latest("billing_account")
    current_billing = get_current_billing_accounts(billing, as_of).select(
        join_key, "billing_account_id"
    )
    started_billing = get_current_billing_accounts(
        billing, as_of, started_only=True
    ).selectExpr(join_key, "billing_account_id AS started_billing_account_id")
    current_premises = get_current_premises(
        source.latest("premise"), source.latest("meter"), as_of
    )
    return (
        source.rows("energy_account")
        .select(join_key)
        .distinct()
        .join(current_billing, join_key, "left")
        .join(started_billing, join_key, "left")
        .join(
            current_premises.select(join_key, "premise_id", "meter_id"),
            join_key,
            "left",
        )
    )


def get_open_premises(source: Source) -> DataFrame:
    return (
        source.latest("premise")
        .filter("end_date IS NULL")
        .select("premise_id", "energy_account_id")
    )


def get_active_accounts(source: Source) -> DataFrame:
    return source.latest("energy_account").filter("account_status = 'ACTIVE'")


def get_active_service_points(source: Source) -> DataFrame:
    """Return the billable population: every active meter at an open premise of an active account."""
    accounts = get_active_accounts(source).select("energy_account_id", "rate_class")
    premises = lookup_join(
        get_open_premises(source), accounts, "energy_account_id", "inner"
    )
    meters = source.latest("meter").filter("is_active").select("meter_id", "premise_id")
    return lookup_join(meters, premises, "premise_id", "inner").select(
        "meter_id", "premise_id", "energy_account_id", "rate_class"
    )


def count_active_meters(source: Source) -> DataFrame:
    """Count active meters per open premise and flag premises with none or more than one."""
    meters = source.latest("meter").filter("is_active")
    return with_child_counts(
        get_open_premises(source), meters, "premise_id", "active_meters"
    ).selectExpr(
        "*",
        "CASE active_meters WHEN 0 THEN 'NONE' WHEN 1 THEN 'OK' ELSE 'MULTIPLE' END AS finding",
    )


def derive_combined_status(
    accounts: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Derive one status and active flag per account from the account's and customer's statuses and delete flags."""
    customer_statuses = customers.selectExpr(
        "customer_id", "account_status AS owner_status", "deleted_flag AS owner_deleted"
    )

    def any_status_in(statuses: tuple[str, ...]) -> str:
        return (
            f"{is_in('account_status', statuses)} OR {is_in('owner_status', statuses)}"
        )

    status_expr = f"""CASE
        WHEN 'Y' IN (deleted_flag, owner_deleted) OR {any_status_in(CLOSED_STATUSES)} THEN 'CLOSED'
        WHEN {any_status_in(INACTIVE_STATUSES)} THEN 'INACTIVE'
        WHEN {is_in("owner_status", PENDING_STATUSES)} THEN 'PENDING'
        ELSE 'ACTIVE' END"""
    active_condition = f"combined_status IN ('ACTIVE', 'PENDING') AND {is_unexpired('close_date', as_of)}"
    return (
        lookup_join(accounts, customer_statuses, "customer_id", "inner")
        .selectExpr("*", f"{status_expr} AS combined_status")
        .selectExpr(
            "energy_account_id",
            "customer_id",
            "combined_status",
            f"{to_flag(active_condition)} AS is_active",
        )
    )
