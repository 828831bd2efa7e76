"""Usage rating and billing reports."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridload.functions.dates import previous_billing_months, previous_month
from gridload.plans import (
    billing,
    changes,
    estimates,
    rating,
    seasonal,
    service,
    validation,
)
from gridload.queries.defaults import BUSINESS_DATE, HISTORY_MONTHS, open_source
from gridload.scratch import materialize_result


def rate_plan_params(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return active rate plans with their JSON attributes parsed into typed rate columns."""
    return rating.get_active_rate_plans(
        open_source(spark, source_dir).rows("code_value")
    )


def usage_billing_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calculate each bill's charges from its rate plan, exact to the cent."""
    source = open_source(spark, source_dir)
    return rating.cast_charges_to_common_type(
        rating.build_usage_export(
            source.latest("monthly_usage"), source.rows("code_value")
        )
    )


def billing_month_export(
    spark: SparkSession,
    source_dir: str,
    business_date: date = BUSINESS_DATE,
    month: str | None = None,
) -> DataFrame:
    """Return rated bills for one month, defaulting to the month before the business date."""
    source = open_source(spark, source_dir)
    usage = billing.get_usage_for_month(source, month or previous_month(business_date))
    return rating.cast_charges_to_common_type(
        rating.build_usage_export(usage, source.rows("code_value"))
    )


def monthly_billing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly usage and billed totals, with counts of rejected and corrected bills."""
    return billing.summarize_monthly_billing(
        validation.judged_usage(open_source(spark, source_dir))
    )


def month_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each month's bills by category: normal, vacant, invalid, corrected and estimated."""
    return billing.summarize_monthly_usage(
        open_source(spark, source_dir).latest("monthly_usage")
    )


def billing_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each bill's calendar month, with consistency flags for its dates and day count."""
    periods = billing.with_billing_period(
        open_source(spark, source_dir).latest("monthly_usage")
    )
    month_columns = (
        "month_start",
        "month_end",
        "month_days",
        "previous_month",
        "within_month",
    )
    return periods.select("usage_id", "period_days", "days_match", *month_columns)


def meter_read_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive each bill's kWh from its register readings and flag mismatches with the billed kWh."""
    source = open_source(spark, source_dir)
    read_checks = billing.with_read_check(
        source.latest("monthly_usage"), source.latest("meter")
    )
    return read_checks.select("usage_id", "multiplier", "read_kwh", "mismatch")


def register_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find meter reading discontinuities between consecutive monthly bills that omit or double-count usage."""
    return billing.find_register_gaps(
        open_source(spark, source_dir).latest("monthly_usage")
    )


def grade_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each bill a data quality grade based on its quantities, dates, rate plan and readings."""
    source = open_source(spark, source_dir)
    return billing.with_usage_grade(
        rating.get_rated_usage(source), source.latest("meter")
    ).select("usage_id", "usage_grade")


def bill_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find bills whose stored and calculated totals differ by more than five cents."""
    return billing.find_bill_variances(
        rating.get_rated_usage(open_source(spark, source_dir))
    ).select(
        "usage_id",
        "billing_month",
        "rate_plan",
        "total_billed",
        "calc_total_billed",
        "variance",
    )


def rerate_changed_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the billing impact of rate plans changed since the last load, per plan and month."""
    source = open_source(spark, source_dir)
    cursor = changes.get_table_cursors(source.rows("etl_watermark"), ["code_value"])[
        "code_value"
    ]
    changed_plans = changes.get_changed_rate_plans(source.rows("code_value"), cursor)
    return billing.compute_rerating_impact(
        validation.judged_usage(source), changed_plans
    )


def usage_with_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich bills with their account, meter, billing number and address."""
    return billing.get_enriched_usage(open_source(spark, source_dir))


def missing_bills(
    spark: SparkSession,
    source_dir: str,
    business_date: date = BUSINESS_DATE,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Find the months in which an active account is missing an expected bill."""
    source = open_source(spark, source_dir)
    billing_months = previous_billing_months(business_date, months)
    return billing.find_missing_bills(
        service.get_active_accounts(source),
        source.latest("monthly_usage"),
        billing_months,
    )


def estimate_missing_bills(
    spark: SparkSession,
    source_dir: str,
    business_date: date = BUSINESS_DATE,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Estimate unbilled revenue by predicting each missing bill's kWh, kW and amount with the seasonal model."""
    source = open_source(spark, source_dir)
    billing_months = previous_billing_months(business_date, months)
    return materialize_result(
        spark,
        partial(
            estimates.estimate_missing_bills, source, billing_months, business_date
        ),
    )


def estimate_monthly_usage(
    spark: SparkSession,
    source_dir: str,
    business_date: date = BUSINESS_DATE,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Backtest a seasonal model trained on earlier months against the last month's actual reads."""
    usage = open_source(spark, source_dir).latest("monthly_usage")
    return materialize_result(
        spark,
        partial(
            seasonal.backtest, usage, previous_billing_months(business_date, months)
        ),
    )


def flag_implausible_reads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find valid bills whose usage is an outlier for the premise, indicating a probable meter misread."""
    usage, meters = map(
        open_source(spark, source_dir).latest, ("monthly_usage", "meter")
    )
    return materialize_result(
        spark, partial(estimates.implausible_reads, usage, meters)
    )
