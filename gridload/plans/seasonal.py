"""A seasonal model of each premise's expected usage.

    log kWh = global seasonality + the premise's level + the premise's annual harmonic

Global seasonality is a smooth periodic curve, so it also covers months missing from the history. The premise's
harmonic captures electric heating or cooling; it is fitted by ridge regression, which shrinks it towards zero when
there is little history. Outlier months are excluded from a second fit, so that a bad meter read can't mask itself
by skewing the baseline. Everything is fitted from per-premise, per-calendar-month means, so no task holds more than
twelve rows per premise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from gridload.functions.frames import aggregate, with_columns
from gridload.functions.sql import literal, is_in
from gridload.operators.joins import lookup_join
from gridload.scratch import ScratchSpace

# Number of harmonics in the global seasonality, and the ridge penalty on them, in premise-months.
SEASON_HARMONICS = 3
SEASON_RIDGE = 5.0
# Ridge penalty, in months, on a premise's annual harmonic. It is divided by the premise's months of history.
PREMISE_RIDGE = 3.0
# The first fit excludes months that differ from the premise's median by more than this factor.
MAX_TRAINING_FACTOR = 3.0
# The second fit excludes months whose residual exceeds both this factor and this many median absolute deviations.
MAX_RESIDUAL_FACTOR = 1.5
MAX_RESIDUAL_DEVIATIONS = 4.5

# Minimum number of bills needed to estimate a premise's variability from its own history.
MIN_HISTORY_BILLS = 3

IS_TRUSTED_READ = "read_type = 'ACTUAL' AND kwh_usage > 0"

_MONTH_EXPR = "try_cast(right(billing_month, 2) AS int)"


def _harmonic_expr(trig_function: str, month: str) -> str:
    return f"coalesce({trig_function}(2 * pi() * {month} / 12), 0)"


def _premise_baseline_expr(month: str) -> str:
    return f"(level + cos_weight * {_harmonic_expr('cos', month)} + sin_weight * {_harmonic_expr('sin', month)})"


@dataclass(frozen=True)
class UsageModel:
    """Global seasonal effects for January to December, and one row of coefficients per premise."""

    season: Sequence[float]
    premises: DataFrame

    @property
    def log_season(self) -> str:
        """SQL expression for the log-scale seasonal effect of `billing_month`, or 0 if the month is malformed."""
        return _seasonal_effect_expr(self.season, _MONTH_EXPR)

    def predict(self, bills: DataFrame) -> DataFrame:
        """Add `expected_kwh` and the premise's coefficients and statistics. All are null for a premise without history."""
        expected_expr = f"exp({self.log_season} + {_premise_baseline_expr(_MONTH_EXPR)}) AS expected_kwh"
        return lookup_join(bills, self.premises, "premise_id").selectExpr(
            "*", expected_expr
        )


def _seasonal_effect_expr(seasonality: Sequence[float], month: str) -> str:
    return f"coalesce(get(array({', '.join(f'{value:.12e}D' for value in seasonality)}), {month} - 1), 0)"


def _fit_seasonality(monthly_usage: DataFrame) -> list[float]:
    """Fit the global seasonal curve to the twelve monthly mean deviations across all premises."""
    means = np.zeros(12)
    weights = np.zeros(12)
    for month, mean, premise_count in aggregate(
        monthly_usage, ["month"], "avg(log_kwh - typical)", "count(*)"
    ).collect():
        means[month - 1], weights[month - 1] = mean, premise_count
    angles = (
        np.outer(np.arange(1, 13), np.arange(1, SEASON_HARMONICS + 1))
        * 2
        * math.pi
        / 12
    )
    design = np.column_stack([np.ones(12), np.cos(angles), np.sin(angles)])
    normal_matrix = design.T @ (design * weights[:, None]) + SEASON_RIDGE * np.eye(
        design.shape[1]
    )
    return list(design @ np.linalg.solve(normal_matrix, design.T @ (means * weights)))


def fit_usage_model(history: DataFrame, scratch: ScratchSpace) -> UsageModel:
    """Fit the usage model. The bills in `history` must have positive kWh and well-formed months."""
    monthly_usage = aggregate(
        history.selectExpr("premise_id", f"{_MONTH_EXPR} AS month", "kwh_usage"),
        ["premise_id", "month"],
        "avg(ln(kwh_usage)) AS log_kwh",
        "count(*) AS bills",
        "sum(kwh_usage) AS kwh",
    )
    flagged_usage = scratch.stage(
        monthly_usage.selectExpr(
            "*", f"{_premise_median_expr('log_kwh')} AS typical"
        ).selectExpr(
            "*", f"abs(log_kwh - typical) <= ln({MAX_TRAINING_FACTOR}) AS is_normal"
        )
    )
    seasonality = _fit_seasonality(flagged_usage.filter("is_normal"))

    deseasonalized = flagged_usage.repartition("premise_id").selectExpr(
        "*", f"log_kwh - {_seasonal_effect_expr(seasonality, 'month')} AS adjusted"
    )
    outlier_threshold = f"greatest(ln({MAX_RESIDUAL_FACTOR}), {MAX_RESIDUAL_DEVIATIONS} * {_premise_median_expr('miss')})"
    residuals = (
        deseasonalized.join(_fit_premises(deseasonalized), "premise_id")
        .selectExpr(
            *deseasonalized.columns,
            f"adjusted - {_premise_baseline_expr('month')} AS residual",
        )
        .selectExpr("*", f"abs(residual - {_premise_median_expr('residual')}) AS miss")
    )
    return UsageModel(
        seasonality,
        _fit_premises(
            with_columns(residuals, {"is_normal": f"miss <= {outlier_threshold}"})
        ),
    )


def _premise_median_expr(column: str) -> str:
    return f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column}) OVER (PARTITION BY premise_id)"


def _fit_premises(monthly_usage: DataFrame) -> DataFrame:
    """Fit each premise's level, annual harmonic and residual standard deviation, excluding outlier months."""
    training_data = monthly_usage.selectExpr(
        "premise_id",
        "bills",
        "kwh",
        f"IF(is_normal, {_harmonic_expr('cos', 'month')}, NULL) AS c",
        f"IF(is_normal, {_harmonic_expr('sin', 'month')}, NULL) AS s",
        "IF(is_normal, adjusted, NULL) AS y",
    )
    moments = aggregate(
        training_data,
        ["premise_id"],
        "sum(bills) AS history_bills",
        "CAST(sum(kwh) AS double) / sum(bills) AS mean_kwh",
        "count(y) AS n",
        *(f"avg({name}) AS mean_{name}" for name in "csy"),
        *(
            f"count(y) * covar_pop({a}, {b}) AS {a}{b}"
            for a, b in ("cs", "cy", "sy", "yy")
        ),
        *(
            f"count(y) * var_pop({name}) + {PREMISE_RIDGE} / count(y) AS {name}{name}"
            for name in "cs"
        ),
    )
    # Solve the two normal equations of the ridge regression with Cramer's rule.
    coefficients = moments.selectExpr(
        "*",
        "(cy * ss - sy * cs) / (cc * ss - cs * cs) AS cos_weight",
        "(sy * cc - cy * cs) / (cc * ss - cs * cs) AS sin_weight",
    )
    return coefficients.selectExpr(
        "premise_id",
        "history_bills",
        "mean_kwh",
        "cos_weight",
        "sin_weight",
        "mean_y - cos_weight * mean_c - sin_weight * mean_s AS level",
        "sqrt(greatest(yy - cos_weight * cy - sin_weight * sy, 0) / greatest(n - 3, 1)) AS deviation",
    )


def backtest(
    usage: DataFrame, months: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Train on all but the last of `months`, then predict the actual reads of that holdout month.

    Only premises with enough history are compared. `baseline_kwh` is the premise's arithmetic mean.
    """
    trusted_usage = usage.filter(
        f"{IS_TRUSTED_READ} AND {is_in('billing_month', months)}"
    )
    reads = scratch.stage(
        trusted_usage.select("usage_id", "premise_id", "billing_month", "kwh_usage")
    )
    is_holdout = f"billing_month = {literal(months[-1])}"
    predictions = fit_usage_model(reads.filter(f"NOT {is_holdout}"), scratch).predict(
        reads.filter(is_holdout)
    )
    return predictions.filter(f"history_bills >= {MIN_HISTORY_BILLS}").selectExpr(
        "usage_id",
        "premise_id",
        "kwh_usage AS actual_kwh",
        "mean_kwh AS baseline_kwh",
        "expected_kwh AS estimated_kwh",
    )
