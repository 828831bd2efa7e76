"""Current-state views of customers, accounts and their service records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridload.plans import exports, service
from gridload.queries.defaults import BUSINESS_DATE, open_source


def customer_export(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return one row per customer with primary contacts, labels and a change timestamp, excluding sensitive fields."""
    return exports.build_customer_export(open_source(spark, source_dir), business_date)


def account_export(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return one row per energy account with its customer, contacts, billing account, premise and meter."""
    return exports.account_export(open_source(spark, source_dir), business_date)


def primary_contacts(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return each customer's latest unexpired primary email and phone number."""
    contacts = open_source(spark, source_dir).latest("customer_contact")
    return service.get_primary_contacts(contacts, business_date).select(
        "customer_id",
        "contact_type",
        "contact_id",
        "contact_value",
        "is_verified",
        "updated_at",
    )


def mailing_contact(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return each customer's primary mailing contact, falling back to the latest one."""
    contacts = open_source(spark, source_dir).latest("customer_contact")
    return service.get_mailing_contacts(contacts, business_date).select(
        "customer_id", "contact_id", "contact_value", "is_primary", "effective_date"
    )


def current_service_rows(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return the IDs of each account's current billing account, premise and meter."""
    return service.get_current_service_ids(
        open_source(spark, source_dir), business_date
    )


def combined_status(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Derive one status per account from the account and customer statuses and both delete flags."""
    source = open_source(spark, source_dir)
    return service.derive_combined_status(
        source.latest("energy_account"),
        source.latest("utility_customer"),
        business_date,
    )


def active_service_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return billable meters: active meters at open premises of active accounts."""
    return service.get_active_service_points(open_source(spark, source_dir))


def active_meter_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count active meters per open premise to identify premises with zero or multiple meters."""
    return service.count_active_meters(open_source(spark, source_dir))
