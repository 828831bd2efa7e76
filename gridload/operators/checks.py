"""Table-level data quality checks.

A check counts the rows of a dataset that match a condition. All checks on the same dataset are combined into one
aggregation, so each dataset is computed only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from gridload.functions.sql import literal
from gridload.operators.joins import union_all

# Builds the DataFrame to check from the inputs passed to `run_checks`.
DatasetBuilder = Callable[..., DataFrame]
Bounds = tuple[int, int | None]

_WEIGHT_COLUMN = "_tally"


@dataclass(frozen=True)
class Check:
    """A check that the number of `dataset` rows matching `counted` is within `allowed` (zero by default).

    In a dataset derived from `count_by_key`, each row is weighted by the number of source rows it represents.
    """

    check_id: str
    description: str
    dataset: DatasetBuilder
    counted: str = "true"
    severity: str = "FAIL"
    allowed: Bounds = (0, 0)


def override_bounds(
    checks: Sequence[Check], bounds: Mapping[str, Bounds] | None
) -> list[Check]:
    """Return the checks with their allowed ranges overridden by `bounds`, which is keyed by check id."""
    bounds = bounds or {}
    if unknown_ids := bounds.keys() - {check.check_id for check in checks}:
        raise ValueError(f"There is no check {', '.join(sorted(unknown_ids))}")
    return [
        replace(check, allowed=bounds.get(check.check_id, check.allowed))
        for check in checks
    ]


def build_duplicate_keys_dataset(dataset: DatasetBuilder, *key: str) -> DatasetBuilder:
    """Return a builder that produces one row per duplicate key in `dataset`."""
    return lambda *inputs: dataset(*inputs).groupBy(*key).count().filter("count > 1")


def count_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Pre-aggregate to one row per key, weighted by row count, so that a check joins a hot key only once."""
    return df.groupBy(*key).count().withColumnRenamed("count", _WEIGHT_COLUMN)


def group_by_dataset(checks: Iterable[Check]) -> list[list[Check]]:
    """Group checks by dataset so that each group can be evaluated in a single pass."""
    groups: dict[DatasetBuilder, list[Check]] = {}
    for check in checks:
        groups.setdefault(check.dataset, []).append(check)
    return list(groups.values())


def _check_result_expr(check: Check, weight: str) -> str:
    min_rows, max_rows = check.allowed
    return f"""named_struct(
        'check_id', {literal(check.check_id)}, 'description', {literal(check.description)},
        'severity', {literal(check.severity)}, 'low', {min_rows}L, 'high', CAST({literal(max_rows)} AS bigint),
        'actual_rows', coalesce(sum(IF({check.counted}, {weight}, 0)), 0))"""


def _aggregate_checks(checks: Sequence[Check], df: DataFrame) -> DataFrame:
    weight = _WEIGHT_COLUMN if _WEIGHT_COLUMN in df.columns else "1"
    return df.selectExpr(
        f"array({', '.join(_check_result_expr(check, weight) for check in checks)}) AS checks"
    )


def run_checks(checks: Iterable[Check], *inputs: object) -> DataFrame:
    """Return one result row per check. `offending_rows` is how far `actual_rows` falls outside the allowed range."""
    results = union_all(
        _aggregate_checks(group, group[0].dataset(*inputs))
        for group in group_by_dataset(checks)
    )
    deviation_expr = "greatest(low - actual_rows, actual_rows - high, 0)"
    return results.selectExpr("inline(checks)").selectExpr(
        "check_id",
        "description",
        f"IF({deviation_expr} = 0, 'PASS', severity) AS status",
        f"{deviation_expr} AS offending_rows",
        "actual_rows",
    )
