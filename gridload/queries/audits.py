"""Source data quality audits. Each `check_*` returns one row per check, with its status and violations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridload.jobs import reports
from gridload.operators.checks import Bounds, Check, run_checks
from gridload.plans import audits, billing
from gridload.queries.defaults import BUSINESS_DATE, open_source, resolve_output_dir


def _run_audit(
    spark: SparkSession, source_dir: str, business_date: date, checks: Iterable[Check]
) -> DataFrame:
    return run_checks(checks, open_source(spark, source_dir), business_date).drop(
        "actual_rows"
    )


def acceptance_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    bounds: Mapping[str, Bounds] | None = None,
) -> DataFrame:
    """Run all audits and write one report: failures first, then summary counts and an overall status."""
    source = open_source(spark, source_dir)
    checks = audits.build_all_checks(business_date, bounds)
    return reports.write_acceptance_report(
        source, business_date, checks, resolve_output_dir(spark, output_dir)
    )


def check_row_counts(
    spark: SparkSession,
    source_dir: str,
    business_date: date = BUSINESS_DATE,
    bounds: Mapping[str, Bounds] | None = None,
) -> DataFrame:
    """Check row counts and change volumes against expected ranges, which `bounds` can set per check."""
    return run_checks(
        audits.build_row_count_checks(business_date, bounds),
        open_source(spark, source_dir),
        business_date,
    )


def check_duplicate_keys(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Check the uniqueness of keys that the source declares but doesn't enforce."""
    return _run_audit(spark, source_dir, business_date, audits.DUPLICATE_KEY_CHECKS)


def check_required(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Check required fields in the source and the account export."""
    return _run_audit(spark, source_dir, business_date, audits.REQUIRED_FIELD_CHECKS)


def check_code_domains(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Check coded columns against fixed lists of allowed values and the code lookup table."""
    return _run_audit(spark, source_dir, business_date, audits.CODE_DOMAIN_CHECKS)


def check_usage_ranges(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Check for out-of-range quantities, readings, dates and charges."""
    return _run_audit(spark, source_dir, business_date, audits.USAGE_RANGE_CHECKS)


def check_formats(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Check the formats of state codes, months, IDs and phone numbers."""
    return _run_audit(spark, source_dir, business_date, audits.FORMAT_CHECKS)


def check_cardinality(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Check for parent records with too many or too few contacts, meters or billing accounts."""
    return _run_audit(spark, source_dir, business_date, audits.CARDINALITY_CHECKS)


def check_timestamps(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Check the timestamps that incremental loads depend on."""
    return _run_audit(
        spark, source_dir, business_date, audits.build_timestamp_checks(business_date)
    )


def check_rate_plans(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Check for invalid rate plan definitions and the bills they affect."""
    return _run_audit(spark, source_dir, business_date, audits.RATE_PLAN_CHECKS)


def check_charge_identities(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Check that calculated and stored charges are arithmetically consistent."""
    return _run_audit(
        spark, source_dir, business_date, audits.CHARGE_CONSISTENCY_CHECKS
    )


def check_relationships(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Check referential integrity by counting orphans per relationship. Use `find_orphans` to list them."""
    return _run_audit(spark, source_dir, business_date, audits.ORPHAN_CHECKS)


def find_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find child records whose parent doesn't exist."""
    return audits.find_orphans(open_source(spark, source_dir))


def period_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find ties, overlaps and gaps in the date ranges of billing accounts, premises, meters and bills."""
    return audits.find_period_conflicts(open_source(spark, source_dir))


def check_estimated_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each month's share of estimated reads, with a warning if it is unusually low or high."""
    return billing.compute_estimated_share(
        open_source(spark, source_dir).latest("monthly_usage")
    )
