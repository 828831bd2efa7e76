"""Reconcile a run against its target and save the metrics to the reconciliation table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from gridload.functions.decimals import exact_sum
from gridload.functions.frames import with_columns
from gridload.functions.sql import literal
from gridload.functions.text import fingerprint
from gridload.jobs.runs import Job, LoadFailedError, Run
from gridload.jobs.steps import StepResult
from gridload.operators.joins import prefilter_by_keys, union_all, exclude_keys
from gridload.operators.rules import filter_valid_rows, rejected
from gridload.plans import rating
from gridload.plans.reconciliation import (
    BALANCED_COLUMNS,
    BALANCED_MEASURES,
    month_balance,
    month_sums,
)
from gridload.scratch import ScratchSpace, working_scratch
from gridload.session import run_concurrently, create_local_df
from gridload.targets import tables
from gridload.targets.target import Target

OVERALL = "OVERALL"

_METRICS_SCHEMA = """entity_name string, recon_metric string, status string, notes string,
    source_value bigint, target_value bigint, tolerance_pct int"""


class _Metric(NamedTuple):
    entity_name: str
    recon_metric: str
    status: str
    notes: str
    source_value: int | None = None
    target_value: int | None = None
    tolerance_pct: int | None = None


def _save_metrics(target: Target, run: Run, job: Job, metrics_df: DataFrame) -> None:
    recon_df = metrics_df.selectExpr(
        "*",
        f"{fingerprint(f'{run.run_id}L', 'entity_name', 'recon_metric')} AS recon_id",
        f"{run.run_id}L AS run_id",
        f"{literal(job.type)} AS job_type",
        "source_value - target_value AS variance",
        f"{literal(run.load_ts)} AS recon_timestamp",
    )
    target.upsert(tables.RECONCILIATION, recon_df)


def reconcile_counts(
    target: Target, run: Run, job: Job, steps: Sequence[StepResult], whole_table: bool
) -> None:
    """Compare each step's accepted row count with the target; any difference is a FAIL.

    A full load counts the whole table. An incremental load counts the batch's ids with this run's `etl_run_id`.
    Missing rows also fail the run, since no later run would read them once the cursor had advanced. Extra
    rows, which a full load finds when the target holds more than the current source, are only recorded.
    """

    def compute_count_metric(step: StepResult) -> _Metric:
        table, counters = step.entity.table, step.counters
        stored_df = (
            target.read(table)
            if whole_table
            else target.read_for(table, step.batch, table.placed_by)
        )
        if not whole_table:
            current_run_df = stored_df.filter(f"etl_run_id = {run.run_id}")
            stored_df = current_run_df.join(
                filter_valid_rows(step.outcomes), list(table.key), "left_semi"
            )
        expected = counters.read - counters.rejected
        actual = stored_df.count()
        status = "PASS" if actual == expected else "FAIL"
        return _Metric(
            table.name.upper(),
            "COUNT",
            status,
            f"{counters}, accepted {expected}",
            expected,
            actual,
            0,
        )

    metrics = run_concurrently(
        target.spark, [partial(compute_count_metric, step) for step in steps]
    )
    _save_metrics(
        target, run, job, create_local_df(target.spark, metrics, _METRICS_SCHEMA)
    )
    for metric in metrics:
        if (missing_count := metric.source_value - metric.target_value) > 0:
            raise LoadFailedError(
                f"{metric.entity_name} lacks {missing_count} of {metric.source_value} accepted rows"
            )


def save_measures(target: Target, run: Run, job: Job, measures_df: DataFrame) -> int:
    """Save the staged output of `reconcile_measures`, plus an OVERALL row that fails if any measure fails.

    Returns the number of failed measures.
    """
    entity_name = tables.USAGE.name.upper()
    failed_count = measures_df.filter("status = 'FAIL'").count()
    overall = _Metric(
        entity_name,
        OVERALL,
        "FAIL" if failed_count else "PASS",
        f"{failed_count} measures failed",
    )
    metrics_df = measures_df.selectExpr(
        f"'{entity_name}/' || billing_month AS entity_name",
        "measure AS recon_metric",
        "source_value",
        "target_value",
        "try_cast(try_divide(100 * allowed, abs(source_value)) AS decimal(10,6)) AS tolerance_pct",
        "'allowed difference ' || allowed AS notes",
        "status",
    )
    _save_metrics(
        target,
        run,
        job,
        metrics_df.unionByName(
            create_local_df(target.spark, [overall], _METRICS_SCHEMA)
        ),
    )
    return failed_count


def reconcile_totals(target: Target, run: Run, job: Job, step: StepResult) -> None:
    """Compare the kWh, kW and billed totals accepted by a full usage load with those written to the target.

    Any difference fails the run.
    """
    sum_exprs = [exact_sum(column, 3) for column in BALANCED_COLUMNS]
    with working_scratch(target.spark) as scratch:
        rejected_ids_df = scratch.measured(rejected(step.outcomes).select("usage_id"))
        accepted_df = exclude_keys(
            with_columns(step.batch, rating.CHARGES), rejected_ids_df
        )
        dfs = (
            accepted_df,
            target.read(tables.USAGE).filter(f"etl_run_id = {run.run_id}"),
        )
        expected, actual = run_concurrently(
            target.spark, [df.selectExpr(*sum_exprs).first for df in dfs]
        )
    metrics = [
        _Metric(
            tables.USAGE.name.upper(),
            measure,
            "PASS" if src == tgt else "FAIL",
            "all months",
            src,
            tgt,
            0,
        )
        for measure, src, tgt in zip(
            BALANCED_MEASURES[1:], expected, actual, strict=True
        )
    ]
    _save_metrics(
        target,
        run,
        job,
        create_local_df(
            target.spark, metrics, _METRICS_SCHEMA.replace("bigint", "decimal(28,3)")
        ),
    )
    if expected != actual:
        raise LoadFailedError(
            f"The totals of {tables.USAGE.name} differ from those that were accepted"
        )


def stage_opening_totals(
    step: StepResult, target: Target, scratch: ScratchSpace
) -> DataFrame:
    """Stage the target's `month_sums` for the months in an evaluated usage step's batch or overwritten rows."""
    months_df = union_all(
        df.select("billing_month") for df in (step.batch, step.overwritten)
    ).distinct()
    return scratch.stage(
        month_sums(target.read(tables.USAGE, near=months_df)).join(
            months_df, "billing_month", "left_semi"
        )
    )


def reconcile_month_balances(
    step: StepResult,
    opening_df: DataFrame,
    target: Target,
    run: Run,
    job: Job,
    scratch: ScratchSpace,
) -> DataFrame:
    """Save and return a usage step's `month_balance` after the step is written. Any imbalance fails the run."""
    rated_df = with_columns(step.batch, rating.CHARGES)
    rejected_ids_df = scratch.measured(rejected(step.outcomes).select("usage_id"))
    rejected_df = prefilter_by_keys(rated_df, rejected_ids_df, "usage_id").join(
        rejected_ids_df, "usage_id", "left_semi"
    )
    closing_df = stage_opening_totals(step, target, scratch)
    balance_df = scratch.stage(
        month_balance(
            opening_df,
            *map(month_sums, (rated_df, rejected_df, step.overwritten)),
            closing_df,
        )
    )
    expected_expr = (
        "CAST(closing_value AS decimal(30,3)) + CAST(difference AS decimal(30,3))"
    )
    measures_df = with_columns(
        balance_df, {"source_value": expected_expr, "target_value": "closing_value"}
    )
    if failed_count := save_measures(target, run, job, measures_df):
        raise LoadFailedError(f"{failed_count} monthly measures don't balance")
    return balance_df
