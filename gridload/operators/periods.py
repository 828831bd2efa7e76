"""Gap and overlap detection for date ranges that should be contiguous within each parent key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from gridload.functions.frames import aggregate
from gridload.functions.sql import literal
from gridload.operators.joins import lookup_join

_LAST_DAY_EXPR = f"coalesce(last_day, {literal(date.max)})"


def find_gaps_and_overlaps(periods: DataFrame, parent_key: Sequence[str]) -> DataFrame:
    """Return the rows whose period (`first_day` to `last_day`, inclusive) breaks continuity within its parent key.

    A null `last_day` means the period is open-ended. `finding` is the first of these that applies:

    NO_DAYS:     the period ends before it starts, so it is ignored when checking other rows.
    SAME_START:  another period starts on the same day.
    OVERLAP:     an earlier period is still active on the start date.
    GAP:         all earlier periods ended more than a day before the start date.

    Rows are never compared pairwise. They are aggregated by parent key and start date before the shuffle, so each
    window partition is bounded by the number of calendar days regardless of row count.
    """
    start_key = [*parent_key, "first_day"]
    starts = aggregate(
        periods.filter(f"{_LAST_DAY_EXPR} >= first_day"),
        start_key,
        "count(*) AS starting",
        f"max({_LAST_DAY_EXPR}) AS reach",
    )
    preceding_window = f"PARTITION BY {', '.join(parent_key)} ORDER BY first_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    finding_expr = "CASE WHEN starting > 1 THEN 'SAME_START' WHEN step < 1 THEN 'OVERLAP' WHEN step > 1 THEN 'GAP' END"
    invalid_starts = (
        starts.selectExpr(
            "*", f"datediff(first_day, max(reach) OVER ({preceding_window})) AS step"
        )
        .selectExpr(*start_key, f"{finding_expr} AS _kind")
        .filter("_kind IS NOT NULL")
    )
    return (
        lookup_join(periods, invalid_starts, start_key)
        .selectExpr(
            *periods.columns, "IF(last_day < first_day, 'NO_DAYS', _kind) AS finding"
        )
        .filter("finding IS NOT NULL")
    )
