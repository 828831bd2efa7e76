"""Billing reports and checks. Usage DataFrames must have one row per usage id."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.dates import is_valid_month
from gridload.functions.decimals import percent, exact_sum
from gridload.functions.frames import aggregate, pushdown_barrier
from gridload.functions.sql import literal, is_in
from gridload.functions.text import any_blank
from gridload.operators.joins import lookup_join, filter_by_keys
from gridload.operators.rules import filter_valid_rows
from gridload.plans import service
from gridload.plans.validation import BAD_DATE_ORDER
from gridload.sources.source import Source

READING_TOLERANCE_KWH = Decimal("0.001")
BILL_TOLERANCE = Decimal("0.05")
ESTIMATED_PCT_BAND = (5, 20)

# A source row is valid unless it has negative kWh or out-of-order dates, regardless of its tariff.
IS_VALID_USAGE = f"(kwh_usage < 0 OR {BAD_DATE_ORDER}) IS NOT TRUE"

# Grades in order of precedence. A bill that meets none of the conditions passes.
GRADE_CONDITIONS = {
    "FAIL_NEG_KWH": "kwh_usage < 0",
    "FAIL_NEG_KW": "peak_demand_kw < 0",
    "FAIL_DATE_ORDER": "bill_end_date <= bill_start_date",
    "FAIL_UNKNOWN_RATE": "is_known_plan IS NULL",
    "WARN_KWH_MISMATCH": "mismatch",
}


def get_usage_for_month(source: Source, month: str) -> DataFrame:
    """Return the latest row for each usage id, if that row is in the given billing month."""
    return source.latest_where("monthly_usage", f"billing_month = {literal(month)}")


def summarize_monthly_billing(validated_usage: DataFrame) -> DataFrame:
    """Aggregate usage, billed amounts, and reject and correction counts by billing month."""
    return aggregate(
        validated_usage,
        ["billing_month"],
        "count(*) AS row_count",
        "count(error_code) AS rejects",
        "count_if(is_correction) AS corrections",
        f"{exact_sum('kwh_usage', 3)} AS total_kwh",
        f"{exact_sum('total_billed', 2)} AS stored_billed",
        f"{exact_sum('IF(error_code IS NULL, calc_total_billed, NULL)', 2)} AS accepted_billed",
    )


def summarize_monthly_usage(usage: DataFrame) -> DataFrame:
    """Return row counts by category and totals over valid rows for each billing month."""
    return aggregate(
        usage,
        ["billing_month"],
        "count(*) AS total_rows",
        f"count_if({IS_VALID_USAGE} AND kwh_usage > 0) AS normal_rows",
        "count_if(kwh_usage = 0) AS zero_kwh_rows",
        "count_if(kwh_usage < 0) AS negative_kwh_rows",
        f"count_if({BAD_DATE_ORDER}) AS bad_date_rows",
        "count_if(is_correction) AS correction_rows",
        "count_if(read_type = 'ESTIMATED') AS estimated_rows",
        f"{exact_sum(f'IF({IS_VALID_USAGE}, kwh_usage, NULL)', 3)} AS valid_kwh",
        f"{exact_sum(f'IF({IS_VALID_USAGE}, total_billed, NULL)', 2)} AS valid_billed",
    )


def compute_estimated_share(
    usage: DataFrame, pct_bounds: tuple[int, int] = ESTIMATED_PCT_BAND
) -> DataFrame:
    """Compute the percentage of valid rows with estimated reads per billing month; WARN if outside `pct_bounds`."""
    min_pct, max_pct = pct_bounds
    counts = aggregate(
        usage.filter(IS_VALID_USAGE),
        ["billing_month"],
        "count(*) AS total_rows",
        "count_if(read_type = 'ESTIMATED') AS estimated_rows",
    )
    within_bounds = f"100 * estimated_rows BETWEEN {min_pct} * total_rows AND {max_pct} * total_rows"
    return counts.selectExpr(
        "*",
        f"{percent('estimated_rows', 'total_rows', 2)} AS estimated_pct",
        f"IF({within_bounds}, 'PASS', 'WARN') AS status",
    )


def with_billing_period(usage: DataFrame) -> DataFrame:
    """Add calendar columns for `billing_month` and consistency flags for the bill's dates and day count.

    The calendar columns are null if `billing_month` is malformed or before 1900.
    """
    month_start_expr = f"IF({is_valid_month('billing_month')} AND billing_month >= '1900', CAST(billing_month AS date), NULL)"
    return usage.selectExpr(
        "*",
        "datediff(bill_end_date, bill_start_date) + 1 AS period_days",
        f"{month_start_expr} AS month_start",
    ).selectExpr(
        "*",
        "period_days = billing_days AS days_match",
        "last_day(month_start) AS month_end",
        "day(last_day(month_start)) AS month_days",
        "left(CAST(add_months(month_start, -1) AS string), 7) AS previous_month",
        "trunc(bill_start_date, 'MM') = month_start AND trunc(bill_end_date, 'MM') = month_start AS within_month",
    )


def with_read_check(
    usage: DataFrame, meters: DataFrame, tolerance: Decimal = READING_TOLERANCE_KWH
) -> DataFrame:
    """Derive `read_kwh` from meter readings and set `mismatch` if billed kWh differ by more than `tolerance`.

    `has_meter` flags rows with a matching meter. The multiplier defaults to 1 if missing or not positive.
    """
    multipliers = meters.selectExpr(
        "meter_id", "IF(multiplier > 0, multiplier, 1) AS multiplier"
    )
    read_kwh_expr = "CAST(round((curr_meter_reading - prev_meter_reading) * multiplier, 6) AS decimal(24,6))"
    return (
        lookup_join(usage, multipliers, "meter_id")
        .selectExpr("*", "multiplier IS NOT NULL AS has_meter")
        .withColumn(
            "multiplier", F.expr("CAST(coalesce(multiplier, 1) AS decimal(10,4))")
        )
        .selectExpr("*", f"{read_kwh_expr} AS read_kwh")
        .selectExpr(
            "*", f"(abs(read_kwh - kwh_usage) > {tolerance}) IS TRUE AS mismatch"
        )
    )


def find_register_gaps(
    usage: DataFrame, tolerance: Decimal = READING_TOLERANCE_KWH
) -> DataFrame:
    """Return the months in which a meter's opening reading differs from the previous month's closing reading.

    SKIPPED units were never billed, and OVERLAP units were billed twice. Multiple bills are aggregated to
    one row per meter and month, using the minimum opening and maximum closing reading.
    """
    readings = usage.filter(is_valid_month("billing_month")).dropna(
        subset=["prev_meter_reading", "curr_meter_reading"]
    )
    monthly_readings = aggregate(
        readings.filter(f"NOT {any_blank('meter_id')}"),
        ["meter_id", "billing_month"],
        "min(prev_meter_reading) AS opening_reading",
        "max(curr_meter_reading) AS closing_reading",
    )
    previous_reading_expr = "lag(struct(billing_month, closing_reading)) OVER (PARTITION BY meter_id ORDER BY billing_month)"
    is_consecutive_month = "add_months(CAST(former.billing_month AS date), 1) = CAST(billing_month AS date)"
    gap_expr = "opening_reading - former.closing_reading"
    return (
        monthly_readings.selectExpr("*", f"{previous_reading_expr} AS former")
        .filter(f"{is_consecutive_month} AND abs({gap_expr}) > {tolerance}")
        .selectExpr(
            "meter_id",
            "billing_month",
            "former.closing_reading AS last_closing_reading",
            "opening_reading",
            f"{gap_expr} AS gap_units",
            f"IF({gap_expr} > 0, 'SKIPPED', 'OVERLAP') AS finding",
        )
    )


def with_usage_grade(rated_usage: DataFrame, meters: DataFrame) -> DataFrame:
    """Add `usage_grade` to rated usage."""
    branches = " ".join(
        f"WHEN {condition} THEN '{grade}'"
        for grade, condition in GRADE_CONDITIONS.items()
    )
    return with_read_check(rated_usage, meters).selectExpr(
        "*", f"CASE {branches} ELSE 'PASS' END AS usage_grade"
    )


def total_mismatch_expr(tolerance: Decimal = BILL_TOLERANCE) -> str:
    return f"abs(total_billed - calc_total_billed) > {tolerance}"


def find_bill_variances(
    rated_usage: DataFrame, tolerance: Decimal = BILL_TOLERANCE
) -> DataFrame:
    """Return bills whose stored and calculated totals differ by more than `tolerance`."""
    variance_expr = pushdown_barrier("total_billed - calc_total_billed")
    return rated_usage.selectExpr("*", f"{variance_expr} AS variance").filter(
        f"abs(variance) > {tolerance}"
    )


def compute_rerating_impact(
    validated_usage: DataFrame, rate_plans: DataFrame
) -> DataFrame:
    """Compare stored and rerated totals of valid bills by month for each tariff in `rate_plans`."""
    affected_bills = filter_by_keys(
        filter_valid_rows(validated_usage).filter("total_billed IS NOT NULL"),
        rate_plans,
        "rate_plan",
    )
    return aggregate(
        affected_bills,
        ["rate_plan", "billing_month"],
        "count(*) AS bills",
        "count(DISTINCT energy_account_id) AS accounts",
        f"{exact_sum('total_billed', 2)} AS stored_billed",
        f"{exact_sum('calc_total_billed', 2)} AS rerated_billed",
    ).selectExpr(
        "*", "CAST(rerated_billed - stored_billed AS decimal(38,2)) AS difference"
    )


def get_enriched_usage(source: Source) -> DataFrame:
    """Return bills with a matching account and meter, enriched with billing number and address where available."""
    join_key = "energy_account_id"
    billing_accounts = service.get_latest_billing_accounts(
        source.latest("billing_account")
    ).select(join_key, "billing_account_nbr")
    accounts = source.latest("energy_account").select(
        join_key, "customer_id", "account_number", "rate_class"
    )
    meters = source.latest("meter").select("meter_id", "meter_number", "meter_type")
    premises = source.latest("premise").select(
        "premise_id", "address_line1", "city", "state_code"
    )

    usage = lookup_join(source.latest("monthly_usage"), meters, "meter_id", "inner")
    usage = lookup_join(
        usage, accounts.join(billing_accounts, join_key, "left"), join_key, "inner"
    )
    return lookup_join(usage, premises, "premise_id").select(
        "usage_id",
        join_key,
        "billing_month",
        "kwh_usage",
        "customer_id",
        "account_number",
        "rate_class",
        "meter_number",
        "meter_type",
        "billing_account_nbr",
        "address_line1",
        "city",
        "state_code",
    )


def find_missing_bills(
    accounts: DataFrame, usage: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Return each account's unbilled `months`, counting only months that start on or after its open date.

    Bills are pre-aggregated to one set of at most `len(months)` values per account before the shuffle.
    """
    join_key = "energy_account_id"
    billed_months = aggregate(
        usage.filter(is_in("billing_month", months)),
        [join_key],
        "collect_set(billing_month) AS billed",
    )
    expected_months_expr = f"filter(array({', '.join(map(literal, months))}), month -> CAST(month AS date) >= open_date)"
    unbilled_months_expr = (
        f"array_except({expected_months_expr}, coalesce(billed, array()))"
    )
    return accounts.join(billed_months, join_key, "left").selectExpr(
        join_key, f"explode({unbilled_months_expr}) AS billing_month", "customer_id"
    )
