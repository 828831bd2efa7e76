"""Source data profiling queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridload.plans import codes, profiles
from gridload.queries.defaults import open_source


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the size and freshness of each source table."""
    return profiles.profile_source_tables(spark, source_dir)


def code_domain_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the codes in each domain of the code table."""
    return codes.count_codes_by_domain(
        open_source(spark, source_dir).rows("code_value")
    )


def load_batch_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count bills and accounts by month and creation minute to detect batches that were posted twice."""
    return profiles.profile_load_batches(
        open_source(spark, source_dir).latest("monthly_usage")
    )


def approx_month_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct bills, accounts and meters per month to check an extract without shuffling raw rows."""
    return profiles.approx_distinct_by_month(
        open_source(spark, source_dir).rows("monthly_usage")
    )


def usage_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate kWh percentiles by tariff and month, for use in setting validation ranges."""
    return profiles.compute_usage_quantiles(
        open_source(spark, source_dir).latest("monthly_usage")
    )
