"""Helpers for applying SQL expressions to a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input DataFrame's columns."""
    return df.withColumns({column: F.expr(expr) for column, expr in exprs.items()})


def pushdown_barrier(expr: str) -> str:
    """Wrap a top-level column expression to block predicate pushdown, so downstream filters don't recompute it.

    Spark pushes a filter below a projection by inlining every expression the filter depends on. For bill
    validation, that evaluates each charge several times. A filter on a generator's output can't be pushed
    below it, and this generator yields exactly one row per input row.
    """
    return f"explode(array({expr}))"


def aggregate(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by columns and compute named aggregates such as `count(*) AS bills`."""
    return df.groupBy(*keys).agg(*map(F.expr, aggregates))
