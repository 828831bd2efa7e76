"""Source-to-target reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.decimals import ratio, exact_sum
from gridload.functions.frames import aggregate
from gridload.functions.sql import any_of, literal
from gridload.operators.joins import union_all
from gridload.plans import exports, rating
from gridload.sources.schemas import id_column
from gridload.sources.source import Source

# Maps each measure to its column in the usage table and its tolerance per target row.
MEASURES = {
    "COUNT": ("1", "0"),
    "KWH": ("kwh_usage", "0.001"),
    "KW": ("peak_demand_kw", "0.001"),
    "FIXED": ("fixed_charge", "0.01"),
    "ENERGY": ("energy_charge", "0.01"),
    "DEMAND": ("demand_charge", "0.01"),
    "TAX": ("tax_amount", "0.01"),
    "TOTAL": ("total_billed", "0.01"),
}

# Measures that a load uses as control totals between its input and the target.
BALANCED_MEASURES = ("COUNT", "KWH", "KW", "TOTAL")
BALANCED_COLUMNS = tuple(MEASURES[measure][0] for measure in BALANCED_MEASURES[1:])

EXPORT_KWH_TOLERANCE = 1


def score_variance(metrics: DataFrame) -> DataFrame:
    """Set `variance`, `variance_pct` and `status` on rows with a source value, target value and tolerance.

    The percentage is 0 if a value is missing or the source is 0. It has four decimal places, so a tiny variance
    can pass. The loads don't rely on it: they require counts to match exactly.
    """
    variance_expr = "(source_value - target_value)"
    variance_pct_expr = f"CAST(coalesce({ratio(f'abs{variance_expr}', 'source_value', 6)}, 0) * 100 AS decimal(30,4))"
    fail_condition = "variance IS NOT NULL AND variance_pct > tolerance_pct"
    return metrics.withColumns(
        {"variance": F.expr(variance_expr), "variance_pct": F.expr(variance_pct_expr)}
    ).withColumn("status", F.expr(f"IF({fail_condition}, 'FAIL', 'PASS')"))


def reconcile_run_counts(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Check that each run's counters balance and that its rejected records explain any row count difference."""
    count_gaps = (
        metrics.filter("recon_metric = 'COUNT'")
        .groupBy("run_id")
        .agg(
            F.expr(
                "CAST(sum(source_value - target_value) AS decimal(38,6)) AS count_gap"
            )
        )
    )
    unaccounted_expr = "records_read - records_inserted - records_updated - records_skipped - records_rejected"
    status_expr = """CASE
        WHEN unaccounted <> 0 OR count_gap NOT BETWEEN 0 AND records_rejected THEN 'FAIL'
        WHEN count_gap > 0 THEN 'EXPLAINED'
        ELSE 'PASS' END"""
    return (
        runs.join(count_gaps, "run_id", "left")
        .selectExpr("*", f"{unaccounted_expr} AS unaccounted")
        .selectExpr("run_id", "unaccounted", "count_gap", f"{status_expr} AS status")
    )


def reconcile_measures(rated_usage: DataFrame, target_usage: DataFrame) -> DataFrame:
    """Compare eight measures per billing month between rated source rows and the target usage table.

    Both sides are unioned and summed in a single aggregation, which avoids a join.
    """

    def select_measures(
        df: DataFrame, prefix: str, column_mapping: Mapping[str, str]
    ) -> DataFrame:
        measure_exprs = (
            f"{column_mapping.get(column, column)} AS {prefix}_{measure}"
            for measure, (column, _) in MEASURES.items()
        )
        return df.selectExpr("billing_month", *measure_exprs)

    combined = select_measures(rated_usage, "source", rating.CHARGES).unionByName(
        select_measures(target_usage, "target", {}), allowMissingColumns=True
    )
    totals = combined.groupBy("billing_month").agg(
        *(F.expr(f"{exact_sum(name, 3)} AS {name}") for name in combined.columns[1:])
    )
    stack_args = ", ".join(
        f"'{measure}', source_{measure}, target_{measure}, CAST(target_COUNT * {row_tolerance} AS decimal(38,3))"
        for measure, (_, row_tolerance) in MEASURES.items()
    )
    return totals.selectExpr(
        "billing_month",
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, source_value, target_value, allowed)",
    ).selectExpr(
        "billing_month",
        "measure",
        "source_value",
        "target_value",
        "CAST(source_value - target_value AS decimal(38,3)) AS difference",
        "allowed",
        "IF(abs(source_value - target_value) > allowed, 'FAIL', 'PASS') AS status",
    )


def month_sums(bills: DataFrame) -> DataFrame:
    """Return control totals: one row per `billing_month` and balanced `measure`, with the exact sum in `value`."""
    sum_exprs = (
        f"{exact_sum(MEASURES[name][0], 3)} AS {name}" for name in BALANCED_MEASURES
    )
    totals = aggregate(bills, ["billing_month"], *sum_exprs)
    return totals.unpivot("billing_month", list(BALANCED_MEASURES), "measure", "value")


def month_balance(
    opening: DataFrame,
    read: DataFrame,
    rejected: DataFrame,
    replaced: DataFrame,
    closing: DataFrame,
) -> DataFrame:
    """Check per month that closing = opening + read - rejected - replaced. Each input is a `month_sums` result."""
    totals_by_side = {
        "opening": opening,
        "read": read,
        "rejected": rejected,
        "replaced": replaced,
        "closing": closing,
    }
    entries = union_all(
        totals.selectExpr("*", f"'{side}' AS side")
        for side, totals in totals_by_side.items()
    )
    value_exprs = (
        f"{exact_sum(f'IF(side = {literal(side)}, value, NULL)', 3)} AS {side}_value"
        for side in totals_by_side
    )
    # Sum signed values to preserve the decimal scale; adding maximum-precision columns would round it away.
    difference_expr = exact_sum("IF(side IN ('opening', 'read'), value, -value)", 3)
    tolerance_cases = " ".join(
        f"WHEN '{name}' THEN {MEASURES[name][1]}" for name in BALANCED_MEASURES
    )
    closing_count_expr = "CAST(max(IF(measure = 'COUNT', closing_value, NULL)) OVER (PARTITION BY billing_month) AS bigint)"
    return (
        aggregate(
            entries,
            ["billing_month", "measure"],
            *value_exprs,
            f"{difference_expr} AS difference",
        )
        .selectExpr(
            "*", f"{closing_count_expr} * CASE measure {tolerance_cases} END AS allowed"
        )
        .selectExpr("*", "IF(abs(difference) > allowed, 'FAIL', 'PASS') AS status")
    )


def detect_usage_drift(
    validated_usage: DataFrame, target_usage: DataFrame
) -> DataFrame:
    """Return one row per usage id that differs between source and target, to diagnose a failed reconciliation.

    `finding` is NOT_LOADED for a valid bill missing from the target; NOT_IN_SOURCE or NOW_INVALID for a loaded
    bill that is now missing or invalid in the source; otherwise MOVED_MONTH or AMOUNTS_DIFFER. The gaps are source
    minus target, counting invalid bills as 0, so they sum to the differences reported by `reconcile_measures`.
    """
    amount_columns = [
        column for measure, (column, _) in MEASURES.items() if measure != "COUNT"
    ]
    source_fields = ", ".join(
        f"{rating.CHARGES.get(column, column)} AS {column}" for column in amount_columns
    )
    source = validated_usage.selectExpr(
        "usage_id",
        "error_code",
        f"IF(error_code IS NULL, struct(billing_month, {source_fields}), NULL) AS source",
    )
    target = target_usage.selectExpr(
        "usage_id", f"struct(billing_month, {', '.join(amount_columns)}) AS target"
    )
    amounts_differ = any_of(
        f"source.{column} IS DISTINCT FROM target.{column}" for column in amount_columns
    )
    finding_expr = f"""CASE
        WHEN target IS NULL THEN IF(source IS NULL, NULL, 'NOT_LOADED')
        WHEN source IS NULL THEN IF(error_code IS NULL, 'NOT_IN_SOURCE', 'NOW_INVALID')
        WHEN source.billing_month <> target.billing_month THEN 'MOVED_MONTH'
        WHEN {amounts_differ} THEN 'AMOUNTS_DIFFER' END"""
    compared = source.join(target, "usage_id", "full").selectExpr(
        "usage_id",
        f"{finding_expr} AS finding",
        "error_code",
        "source.billing_month AS source_month",
        "target.billing_month AS target_month",
        "coalesce(source.kwh_usage, 0) - coalesce(target.kwh_usage, 0) AS kwh_gap",
        "coalesce(source.total_billed, 0) - coalesce(target.total_billed, 0) AS billed_gap",
    )
    return compared.filter("finding IS NOT NULL")


def reconcile_exports(source: Source, as_of: date) -> DataFrame:
    """Check that each export has exactly one row per source id and that the usage export's total kWh matches."""

    def compute_export_metrics(
        export_name: str, table: str, export: DataFrame
    ) -> DataFrame:
        kwh_expr = (
            exact_sum("kwh_usage", 3)
            if table == "monthly_usage"
            else "CAST(NULL AS decimal(38,3))"
        )
        name_expr = f"{literal(export_name)} AS export_name"
        source_metrics = source.latest(table).selectExpr(
            name_expr, "count(*) AS source_rows", f"{kwh_expr} AS source_kwh"
        )
        key_count_expr = f"count(DISTINCT {id_column(table)})"
        export_metrics = export.selectExpr(
            name_expr,
            "count(*) AS export_rows",
            f"{key_count_expr} AS export_keys",
            f"{kwh_expr} AS export_kwh",
        )
        return source_metrics.unionByName(export_metrics, allowMissingColumns=True)

    metrics = union_all(
        [
            compute_export_metrics(
                "customer_export",
                "utility_customer",
                exports.build_customer_export(source, as_of),
            ),
            compute_export_metrics(
                "account_export",
                "energy_account",
                exports.account_export(source, as_of),
            ),
            compute_export_metrics(
                "usage_billing_export", "monthly_usage", rating.get_rated_usage(source)
            ),
        ]
    )
    metric_columns = (
        "source_rows",
        "export_rows",
        "export_keys",
        "source_kwh",
        "export_kwh",
    )
    pass_condition = (
        "source_rows = export_rows AND export_rows = export_keys"
        f" AND (abs(source_kwh - export_kwh) > {EXPORT_KWH_TOLERANCE}) IS NOT TRUE"
    )
    return (
        metrics.groupBy("export_name")
        .agg(*(F.expr(f"max({name}) AS {name}") for name in metric_columns))
        .selectExpr("*", f"IF({pass_condition}, 'PASS', 'FAIL') AS status")
    )
