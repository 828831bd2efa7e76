"""Cleansed copies of source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridload.operators import mapping
from gridload.plans import cleansing, duplicates
from gridload.queries.defaults import open_source
from gridload.scratch import ScratchSpace


def standardize_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert customer names to title case and add a full name in `Last, First` format."""
    customers = cleansing.standardize_names(
        open_source(spark, source_dir).latest("utility_customer")
    )
    return customers.select(
        "customer_id", "first_name", "middle_name", "last_name", "full_name"
    )


def standardize_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize emails and US phone numbers. Invalid values become null with a warning; no rows are dropped."""
    contacts = open_source(spark, source_dir).latest("customer_contact")
    return cleansing.standardize_contacts(contacts).select(
        "contact_id", "customer_id", "contact_type", "contact_value", "warning_code"
    )


def standardize_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trim and normalize the case of premise addresses, and add a one-line mailing address that skips missing parts."""
    premises = cleansing.standardize_addresses(
        open_source(spark, source_dir).latest("premise")
    )
    return premises.select(
        "premise_id", "city", "county", "state_code", "mailing_address"
    )


def apply_mapping(
    spark: SparkSession,
    source_dir: str,
    table: str = "monthly_usage",
    mappings: Sequence[mapping.ColumnMapping] = cleansing.USAGE_MAPPING,
) -> DataFrame:
    """Transform all rows of a source table to a target schema using the given column mappings."""
    return mapping.apply_mapping(open_source(spark, source_dir).rows(table), mappings)


def linked_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customers by shared emails and phone numbers to find duplicates with different IDs."""
    return duplicates.cluster_linked_customers(
        open_source(spark, source_dir), ScratchSpace(spark)
    )
