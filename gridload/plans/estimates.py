"""Detect anomalous meter reads and estimate missing bills using the seasonal model.

Every bill gets an expected usage. When its premise has too little history, the estimate falls back to
similar bills. `basis` records which baseline was used.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from gridload.functions.dates import is_valid_month, is_unexpired
from gridload.functions.frames import aggregate, with_columns
from gridload.functions.sql import literal, is_in
from gridload.operators.joins import lookup_join
from gridload.operators.ranking import get_latest_per_key
from gridload.operators.rules import filter_valid_rows, first_failure
from gridload.plans import billing, rating, service
from gridload.plans.seasonal import (
    MIN_HISTORY_BILLS,
    IS_TRUSTED_READ,
    UsageModel,
    fit_usage_model,
)
from gridload.plans.validation import METERING_RULES
from gridload.scratch import ScratchSpace
from gridload.sources.source import Source

# Minimum number of bills for a rate plan or rate class to have its own baseline.
MIN_BASELINE_BILLS = 20

# A bill is anomalous if it differs from expected usage by more than both this factor and this many deviations.
MIN_ANOMALY_FACTOR = 2.5
MIN_ANOMALY_DEVIATIONS = 5.0
# A cause is accepted if correcting for it brings the bill within this factor of expected usage.
EXPLANATION_FACTOR = 1.5

# Interquartile range of a normal distribution, in standard deviations.
_STDDEVS_PER_IQR = 1.349

_ACCOUNT_KEY = "energy_account_id"


def _with_expected_kwh(
    df: DataFrame,
    bills: DataFrame,
    model: UsageModel,
    group_column: str,
    min_history: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add `expected_kwh`, its log-scale `deviation` and the `basis` used: premise, `group_column` or all bills."""
    levels = bills.filter("kwh_usage > 0").selectExpr(
        group_column, f"ln(kwh_usage) - {model.log_season} AS level"
    )
    quartiles_expr = "approx_percentile(level, array(0.25, 0.5, 0.75)) AS quartiles"
    global_quartiles = levels.selectExpr(quartiles_expr).first().quartiles or [None] * 3
    baselines = (
        aggregate(levels, [group_column], quartiles_expr, "count(*) AS bills")
        .filter(f"bills >= {MIN_BASELINE_BILLS}")
        .drop("bills")
    )

    has_enough_history = f"history_bills >= {min_history}"
    q1, median, q3 = (
        f"coalesce(quartiles[{i}], double({literal(value)}))"
        for i, value in enumerate(global_quartiles)
    )
    estimate_exprs = {
        "expected_kwh": f"IF({has_enough_history}, expected_kwh, exp({model.log_season} + {median}))",
        "deviation": f"IF({has_enough_history}, deviation, ({q3} - {q1}) / {_STDDEVS_PER_IQR})",
        "basis": f"IF({has_enough_history}, 'PREMISE', IF(quartiles IS NULL, 'ALL_BILLS', '{group_column.upper()}'))",
    }
    return with_columns(
        lookup_join(model.predict(df), scratch.stage(baselines), group_column),
        estimate_exprs,
    )


def score_reads(usage: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return positive-usage bills that pass the metering rules, with `excess` as ln(actual / expected kWh).

    Zero usage indicates a vacancy or a net exporter, not a misread.
    """
    bills = scratch.stage(
        filter_valid_rows(first_failure(usage, METERING_RULES))
        .filter("kwh_usage > 0")
        .select(
            "usage_id",
            _ACCOUNT_KEY,
            "premise_id",
            "meter_id",
            "billing_month",
            "rate_plan",
            "read_type",
            "kwh_usage",
            "prev_meter_reading",
            "curr_meter_reading",
        )
    )
    model = fit_usage_model(
        bills.filter(f"{IS_TRUSTED_READ} AND {is_valid_month('billing_month')}"),
        scratch,
    )
    predictions = _with_expected_kwh(
        bills, bills, model, "rate_plan", MIN_HISTORY_BILLS, scratch
    )
    return predictions.selectExpr("*", "ln(kwh_usage / expected_kwh) AS excess")


def implausible_reads(
    usage: DataFrame, meters: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the bills with anomalous usage, each with a likely cause."""
    tolerance = (
        f"greatest(ln({MIN_ANOMALY_FACTOR}), {MIN_ANOMALY_DEVIATIONS} * deviation)"
    )
    anomalies = score_reads(usage, scratch).filter(f"abs(excess) > {tolerance}")

    def is_near_zero(log_residual: str) -> str:
        return f"abs({log_residual}) < ln({EXPLANATION_FACTOR})"

    cause_expr = f"""CASE
        WHEN {is_near_zero('excess + ln(multiplier)')} THEN 'MULTIPLIER_OMITTED'
        WHEN {is_near_zero('excess - ln(multiplier)')} THEN 'MULTIPLIER_TOO_HIGH'
        WHEN {is_near_zero('excess - ln(10) * round(excess / ln(10))')} THEN 'MISPLACED_DECIMAL'
        WHEN excess > 0 THEN 'SPIKE'
        ELSE 'DROP' END"""
    return billing.with_read_check(anomalies, meters).selectExpr(
        "usage_id",
        _ACCOUNT_KEY,
        "premise_id",
        "meter_id",
        "billing_month",
        "kwh_usage",
        "round(expected_kwh, 3) AS expected_kwh",
        "round(exp(excess), 4) AS times_expected",
        "basis",
        f"{cause_expr} AS likely_cause",
        "IF(read_kwh IS NULL, NULL, NOT mismatch) AS register_agrees",
    )


def estimate_missing_bills(
    source: Source, months: Sequence[str], as_of: date, scratch: ScratchSpace
) -> DataFrame:
    """Estimate the usage (kWh), peak demand (kW) and billed amount for each missing bill in `months`.

    Peak demand uses the premise's median kW-to-kWh ratio, falling back to the rate plan's.
    """
    accounts = scratch.stage(
        service.get_active_accounts(source).select(
            _ACCOUNT_KEY, "customer_id", "open_date", "rate_class"
        )
    )
    rate_classes = accounts.select(_ACCOUNT_KEY, "rate_class")
    usage_columns = [
        "premise_id",
        "billing_month",
        "rate_plan",
        "read_type",
        "kwh_usage",
        "peak_demand_kw",
    ]
    period_usage = source.latest("monthly_usage").filter(is_in("billing_month", months))
    bills = scratch.stage(
        lookup_join(
            period_usage.select("usage_id", _ACCOUNT_KEY, *usage_columns),
            rate_classes,
            _ACCOUNT_KEY,
        )
    )
    rate_plans = scratch.stage(
        rating.get_active_rate_plans(source.rows("code_value")).dropna(
            subset=["fixed_rate", "energy_rate_per_kwh", "tax_rate"]
        )
    )

    missing_bills = billing.find_missing_bills(accounts, bills, months).join(
        rate_classes, _ACCOUNT_KEY
    )
    missing_bills = _with_tariff(
        _with_premise(missing_bills, bills, source, as_of),
        bills.join(rate_plans, "rate_plan", "left_semi"),
    )
    estimates = _with_expected_kwh(
        missing_bills,
        bills,
        fit_usage_model(bills.filter(IS_TRUSTED_READ), scratch),
        "rate_class",
        1,
        scratch,
    )
    demand_bills = bills.filter("kwh_usage > 0 AND peak_demand_kw IS NOT NULL")
    for group_column in ("premise_id", "rate_plan"):
        ratio_expr = f"approx_percentile(double(peak_demand_kw) / kwh_usage, 0.5) AS {group_column}_ratio"
        estimates = lookup_join(
            estimates, aggregate(demand_bills, [group_column], ratio_expr), group_column
        )

    demand_expr = "expected_kwh * coalesce(premise_id_ratio, rate_plan_ratio)"
    usage_exprs = {
        "kwh_usage": "try_cast(expected_kwh AS decimal(12,3))",
        "peak_demand_kw": f"try_cast({demand_expr} AS decimal(10,3))",
    }
    rated_bills = rating.compute_charges(
        lookup_join(with_columns(estimates, usage_exprs), rate_plans, "rate_plan")
    )
    estimate_columns = (
        "kwh_usage AS estimated_kwh",
        "peak_demand_kw AS estimated_kw",
        "calc_total_billed AS estimated_billed",
    )
    return rated_bills.selectExpr(
        _ACCOUNT_KEY,
        "billing_month",
        "premise_id",
        "rate_plan",
        *estimate_columns,
        "basis",
    )


def _with_premise(
    missing_bills: DataFrame, bills: DataFrame, source: Source, as_of: date
) -> DataFrame:
    """Add `premise_id` from the account's latest bill, falling back to its current premise, then its most recent."""
    billed_premises = get_latest_per_key(
        bills, [_ACCOUNT_KEY], ["billing_month", "usage_id"]
    ).select(_ACCOUNT_KEY, "premise_id")
    order_by = [is_unexpired("end_date", as_of), "effective_date", "premise_id"]
    fallback_premises = get_latest_per_key(
        source.latest("premise"), [_ACCOUNT_KEY], order_by
    ).selectExpr(_ACCOUNT_KEY, "premise_id AS listed")
    candidates = missing_bills.join(billed_premises, _ACCOUNT_KEY, "left").join(
        fallback_premises, _ACCOUNT_KEY, "left"
    )
    return with_columns(candidates, {"premise_id": "coalesce(premise_id, listed)"})


def _with_tariff(missing_bills: DataFrame, priced_bills: DataFrame) -> DataFrame:
    """Add `rate_plan` from the account's latest priced bill, falling back to the rate class mode, then the global mode."""
    account_plans = get_latest_per_key(
        priced_bills, [_ACCOUNT_KEY], ["billing_month", "usage_id"]
    ).select(_ACCOUNT_KEY, "rate_plan")
    class_modes = aggregate(
        priced_bills, ["rate_class"], "mode(rate_plan, true) AS usual_plan"
    )
    (global_mode,) = priced_bills.selectExpr("mode(rate_plan, true)").first()
    candidates = lookup_join(
        missing_bills.join(account_plans, _ACCOUNT_KEY, "left"),
        class_modes,
        "rate_class",
    )
    return with_columns(
        candidates,
        {"rate_plan": f"coalesce(rate_plan, usual_plan, {literal(global_mode)})"},
    )
