"""Deterministic sampling and dry runs of source repairs. Nothing here modifies data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.decimals import exact_sum
from gridload.functions.sql import literal
from gridload.functions.text import padded_id, stable_hash
from gridload.operators.joins import with_parent_flag, lookup_join, get_orphan_rows
from gridload.operators.ranking import with_row_number
from gridload.plans import service
from gridload.plans.validation import BAD_DATE_ORDER
from gridload.sources.source import Source, get_latest_versions

COHORT_SIZE = 932
COHORT_MODULUS = 9_999_991
SAMPLE_ONE_IN = 200

# These bills demonstrate how vacancies and bad reads are handled, so repairs must not delete them.
IS_PROTECTED_BILL = f"kwh_usage <= 0 OR {BAD_DATE_ORDER}"


def sample_by_hash(
    usage_rows: DataFrame, modulus: int = SAMPLE_ONE_IN, salt: str = "sample"
) -> DataFrame:
    """Return the latest rows for 1 in `modulus` usage ids. Sampling uses only the id, so only sampled rows are shuffled."""
    hashed = usage_rows.selectExpr(
        "*", f"{stable_hash('usage_id', salt)} AS hash_value"
    )
    return get_latest_versions(
        hashed.filter(f"hash_value % {modulus} = 0"), "monthly_usage"
    )


def select_cohort_by_hash(
    source: Source, size: int = COHORT_SIZE, salt: str = "cohort"
) -> DataFrame:
    """Return the `size` billable accounts with the lowest hash.

    The whole population is ranked, billed or not. Excluding accounts that already have a bill would make
    a rerun select a different cohort.
    """
    population = (
        service.get_active_service_points(source).select("energy_account_id").distinct()
    )
    ranked = population.selectExpr(
        "*",
        f"{stable_hash('energy_account_id', salt)} % {COHORT_MODULUS} AS cohort_rank",
    )
    return ranked.orderBy("cohort_rank", "energy_account_id").limit(size)


def assign_cohort_dispositions(
    bills: DataFrame, cohort: DataFrame, protected_condition: str = IS_PROTECTED_BILL
) -> DataFrame:
    """Mark each of a month's bills as KEEP, PROTECTED or DELETE."""
    disposition_expr = f"CASE WHEN _in_cohort THEN 'KEEP' WHEN {protected_condition} THEN 'PROTECTED' ELSE 'DELETE' END"
    return with_parent_flag(
        bills, cohort, "energy_account_id", "_in_cohort"
    ).selectExpr(
        "usage_id",
        "energy_account_id",
        "kwh_usage",
        "total_billed",
        f"{disposition_expr} AS disposition",
    )


def flag_remaining_duplicates(plan: DataFrame) -> DataFrame:
    """Add `duplicate_left`, which is true for retained bills whose account would still have more than one bill."""
    is_retained = "disposition <> 'DELETE'"
    retained_counts = plan.filter(is_retained).groupBy("energy_account_id").count()
    return lookup_join(plan, retained_counts, "energy_account_id").selectExpr(
        *plan.columns, f"({is_retained} AND count > 1) IS TRUE AS duplicate_left"
    )


def summarize_repair_impact(plan: DataFrame) -> DataFrame:
    """Return the bill count, kWh, billed amount and number of accounts with remaining duplicates per disposition."""
    return plan.groupBy("disposition").agg(
        F.expr("count(*) AS bills"),
        F.expr(f"{exact_sum('kwh_usage', 3)} AS total_kwh"),
        F.expr(f"{exact_sum('total_billed', 2)} AS total_billed"),
        F.expr(
            "count(DISTINCT IF(duplicate_left, energy_account_id, NULL)) AS accounts_with_duplicates"
        ),
    )


def find_incomplete_meter_swaps(meters: DataFrame, swap_date: date) -> DataFrame:
    """Find removals without a replacement, and replacements without a removal, on `swap_date`."""
    removed = meters.filter(
        f"NOT is_active AND removal_date = {literal(swap_date)}"
    ).select("meter_id", "premise_id")
    installed = meters.filter(
        f"is_active AND install_date = {literal(swap_date)}"
    ).select("meter_id", "premise_id")

    def find_unmatched(left: DataFrame, right: DataFrame, finding: str) -> DataFrame:
        return get_orphan_rows(left, right, "premise_id").selectExpr(
            "meter_id", "premise_id", f"'{finding}' AS finding"
        )

    return find_unmatched(removed, installed, "MISSING_REPLACEMENT").union(
        find_unmatched(installed, removed, "NO_REMOVED_METER")
    )


def build_meter_repair_plan(
    meters: DataFrame, swap_date: date, batch_id: str = "D1R"
) -> DataFrame:
    """Propose a new meter for each premise that an incomplete swap left without one.

    `batch_id` is included in the new ids to prevent collisions between repairs.
    """
    unmetered_premises = (
        find_incomplete_meter_swaps(meters, swap_date)
        .filter("finding = 'MISSING_REPLACEMENT'")
        .groupBy("premise_id")
        .agg(F.expr("max(meter_id) AS replaces_meter_id"))
    )
    return with_row_number(unmetered_premises, "number", ["premise_id"]).selectExpr(
        "premise_id",
        f"{padded_id(f'MTR-{batch_id}-REPAIR-', 'number', 4)} AS meter_id",
        f"{padded_id(f'M-{batch_id}-REPAIR-', 'number', 5)} AS meter_number",
        "'AMI' AS meter_type",
        f"{literal(swap_date)} AS install_date",
        "true AS is_active",
        "replaces_meter_id",
    )
