"""Sampling queries and dry runs of data repairs. None of them modifies the source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridload.functions.dates import previous_month
from gridload.operators.joins import with_parent_flag
from gridload.plans import billing, repairs
from gridload.queries.defaults import BUSINESS_DATE, open_source, resolve_output_dir
from gridload.scratch import stage
from gridload.sources.files import write_table
from gridload.sources.source import Source


def hash_sample(
    spark: SparkSession, source_dir: str, one_in: int = repairs.SAMPLE_ONE_IN
) -> DataFrame:
    """Return a deterministic sample of bills for spot checks, based only on a hash of each bill's ID."""
    sample_df = repairs.sample_by_hash(
        open_source(spark, source_dir).rows("monthly_usage"), one_in
    )
    return sample_df.select(
        "usage_id", "hash_value", "energy_account_id", "billing_month", "total_billed"
    )


def hash_cohort(
    spark: SparkSession,
    source_dir: str,
    business_date: date = BUSINESS_DATE,
    size: int = repairs.COHORT_SIZE,
) -> DataFrame:
    """Select a deterministic, fixed-size cohort of billable accounts and flag those billed for the previous month."""
    source = open_source(spark, source_dir)
    bills_df = billing.get_usage_for_month(source, previous_month(business_date))
    return with_parent_flag(
        repairs.select_cohort_by_hash(source, size),
        bills_df,
        "energy_account_id",
        "already_billed",
    )


def _build_cohort_repair_plan(
    source: Source, business_date: date, size: int
) -> DataFrame:
    bills_df = billing.get_usage_for_month(source, previous_month(business_date))
    return repairs.flag_remaining_duplicates(
        stage(
            repairs.assign_cohort_dispositions(
                bills_df, repairs.select_cohort_by_hash(source, size)
            )
        )
    )


def cohort_repair_plan(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    size: int = repairs.COHORT_SIZE,
) -> DataFrame:
    """Build a plan to remove the previous month's bills that fall outside the intended cohort.

    Writes the plan to `<output_dir>/plan` and its impact summary to `<output_dir>/impact`.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    plan_df = write_table(
        _build_cohort_repair_plan(open_source(spark, source_dir), business_date, size),
        f"{base_dir}/plan",
    )
    write_table(repairs.summarize_repair_impact(plan_df), f"{base_dir}/impact")
    return plan_df


def cohort_repair_impact(
    spark: SparkSession,
    source_dir: str,
    business_date: date = BUSINESS_DATE,
    size: int = repairs.COHORT_SIZE,
) -> DataFrame:
    """Summarize the bills, kWh and amounts the cohort repair would keep or remove, and any remaining duplicates."""
    return repairs.summarize_repair_impact(
        _build_cohort_repair_plan(open_source(spark, source_dir), business_date, size)
    )


def unpaired_meters(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Find incomplete meter swaps on the business date."""
    return repairs.find_incomplete_meter_swaps(
        open_source(spark, source_dir).latest("meter"), business_date
    )


def meter_repair_plan(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return the replacement meters needed to fix incomplete swaps on the business date."""
    return repairs.build_meter_repair_plan(
        open_source(spark, source_dir).latest("meter"), business_date
    )
