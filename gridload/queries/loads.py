"""Queries that load a Parquet target and return a load report.

The incremental loads are simulations: they first rebuild the target as of `last_load`, then load the
changes since. To load an existing target, use `gridload.jobs` or `python -m gridload load`.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from dataclasses import astuple
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridload.functions.decimals import percent
from gridload.functions.sql import literal, is_in
from gridload.jobs import (
    billing_month,
    catch_up,
    changed_keys,
    dimensions,
    loads,
    retry,
)
from gridload.jobs.entities import ACCOUNTS, ALL_ENTITIES, CUSTOMERS, Entity
from gridload.jobs.loads import LoadOptions
from gridload.jobs.runs import LoadFailedError, Run, adopt_watermarks
from gridload.jobs.steps import RejectLimits, StepResult, TooManyRejectsError
from gridload.operators.joins import union_all
from gridload.plans import constraints, history
from gridload.queries.defaults import (
    BUSINESS_DATE,
    HISTORY_MONTHS,
    LAST_LOAD,
    create_nightly_run,
    open_source,
    open_target,
    resolve_output_dir,
)
from gridload.scratch import stage, working_scratch
from gridload.session import run_concurrently, create_local_df
from gridload.targets import tables
from gridload.targets.parquet import ParquetTarget

DEFAULT_REJECT_LIMITS = RejectLimits(max_count=100, max_pct=5)

_DAILY_ENTITIES = (CUSTOMERS, ACCOUNTS)

_COUNTS_SCHEMA = "records_read bigint, records_rejected bigint"
_CURSOR_SCHEMA = "cursor_ts timestamp, cursor_id string"
_STEP_METRICS_SCHEMA = (
    f"entity_name string, {_COUNTS_SCHEMA}, records_inserted bigint, {_CURSOR_SCHEMA}"
)
_ATTEMPT_METRICS_SCHEMA = f"entity string, {_COUNTS_SCHEMA}, over_count boolean, over_pct boolean, status string"
_RUN_METRICS_SCHEMA = f"""run_time timestamp, {_COUNTS_SCHEMA}, records_inserted bigint, records_updated bigint,
    target_rows bigint, target_billed decimal(38,2), {_CURSOR_SCHEMA}"""


def initial_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    run_id: int = 1,
) -> DataFrame:
    """Run a full load of customers, accounts and rated usage.

    Returns each table's record counts, reconciliation status and cursor.
    """
    target = open_target(spark, target_dir)
    steps = loads.initial_load(
        open_source(spark, source_dir), target, Run(run_id, business_date)
    )
    metrics_df = create_local_df(
        spark, map(_get_step_metrics, steps), _STEP_METRICS_SCHEMA
    )
    reconciliation_df = target.read(tables.RECONCILIATION).filter(f"run_id = {run_id}")
    return metrics_df.join(reconciliation_df, "entity_name").selectExpr(
        "entity_name AS entity",
        "records_read",
        "records_rejected",
        "records_inserted",
        "CAST(target_value AS bigint) AS target_rows",
        "status AS recon_status",
        "cursor_ts",
        "cursor_id",
    )


def _get_step_metrics(step: StepResult) -> tuple:
    counters = step.counters
    cursor = astuple(step.cursor) if step.cursor else (None, None)
    return (
        step.entity.table.name.upper(),
        counters.read,
        counters.rejected,
        counters.inserted,
        *cursor,
    )


def enforce_constraints(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Run an initial load and return otherwise valid records quarantined for violating a target constraint."""
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    with working_scratch(spark) as scratch:
        steps = loads.initial_load(
            source, target, Run(1, business_date), LoadOptions(scratch=scratch)
        )
        return stage(
            _union_step_outcomes(steps)
            .filter(is_in("error_code", constraints.CONSTRAINT_ERROR_CODES))
            .drop("action")
        )


def _union_step_outcomes(steps: Iterable[StepResult]) -> DataFrame:
    return union_all(
        step.outcomes.selectExpr(
            f"'{step.entity.name}' AS entity",
            f"{step.entity.id_column} AS record_id",
            "action",
            "error_code",
        )
        for step in steps
    )


def reject_threshold(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    limits: RejectLimits = DEFAULT_REJECT_LIMITS,
) -> DataFrame:
    """Run each load step independently and report which steps fail on the reject limits.

    Each step gets its own target under `target_dir`, so a failure in one step doesn't affect the others.
    """
    source = open_source(spark, source_dir)
    base_dir = resolve_output_dir(spark, target_dir)

    def try_load_entity(entity: Entity) -> tuple:
        target = ParquetTarget(spark, f"{base_dir}/{entity.origin.step}")
        options = LoadOptions(limits, constrained=False)
        try:
            (step,) = loads.initial_load(
                source, target, Run(1, business_date), options, [entity]
            )
            counters, status = step.counters, "PASSED"
        except TooManyRejectsError as exc:
            counters, status = exc.counters, "FAILED"
        limits_exceeded = limits.over_count(counters), limits.over_pct(counters)
        return entity.name, counters.read, counters.rejected, *limits_exceeded, status

    attempt_metrics = run_concurrently(
        spark, [partial(try_load_entity, entity) for entity in ALL_ENTITIES]
    )
    reject_pct_expr = f"{percent('records_rejected', 'records_read', 4)} AS reject_pct"
    return create_local_df(spark, attempt_metrics, _ATTEMPT_METRICS_SCHEMA).selectExpr(
        "entity",
        "records_read",
        "records_rejected",
        reject_pct_expr,
        "over_count",
        "over_pct",
        "status",
    )


def daily_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
    run_id: int = 2,
) -> DataFrame:
    """Run the daily load and return the action and resulting target status for each changed customer and account."""
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    initial_run = create_nightly_run(run_id - 1, last_load.date(), business_date)
    loads.initial_load(
        source.before(last_load), target, initial_run, entities=_DAILY_ENTITIES
    )
    with working_scratch(spark) as scratch:
        steps = loads.daily_load(
            source, target, Run(run_id, business_date), LoadOptions(scratch=scratch)
        )
        return stage(union_all(_with_target_status(step, target) for step in steps))


def _with_target_status(step: StepResult, target: ParquetTarget) -> DataFrame:
    entity = step.entity
    return step.outcomes.join(
        target.read_for(entity.table, step.outcomes), entity.id_column, "left"
    ).selectExpr(
        f"'{entity.name}' AS entity",
        f"{entity.id_column} AS record_id",
        "record_effective_ts",
        "action",
        "error_code",
        "account_status AS target_status",
    )


def monthly_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
    run_id: int = 3,
) -> DataFrame:
    """Run the daily and monthly loads and return the usage table with the monthly load's action for each row."""
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    loads.initial_load(
        source.before(last_load),
        target,
        create_nightly_run(run_id - 2, last_load.date(), business_date),
    )
    loads.daily_load(source, target, Run(run_id - 1, business_date))
    run = Run(run_id, business_date)
    loads.monthly_load(source, target, run)
    return target.read(tables.USAGE).selectExpr(
        "usage_id",
        "energy_account_id",
        "billing_month",
        "kwh_usage",
        "peak_demand_kw",
        "read_type",
        "usage_quality_status",
        "is_correction",
        "CAST(total_billed AS decimal(10,2)) AS total_billed",
        "source_updated_at",
        f"{run.action_in_target()} AS action",
    )


def restart_failed_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
) -> DataFrame:
    """Simulate a failure between daily load steps, restart the load and return the target state after each run."""
    source = open_source(spark, source_dir)
    target_path = resolve_output_dir(spark, target_dir)

    class SimulatedLoadError(LoadFailedError):
        """Failure injected to test recovery."""

    def fail_before_accounts(entity: Entity) -> None:
        if entity is ACCOUNTS:
            raise SimulatedLoadError("Stopped on request before the accounts step")

    initial_run = create_nightly_run(1, last_load.date(), business_date)
    failure_options = LoadOptions(before_step=fail_before_accounts)
    attempts = {
        1: partial(
            loads.initial_load,
            source.before(last_load),
            run=initial_run,
            entities=_DAILY_ENTITIES,
        ),
        2: partial(
            loads.daily_load, source, run=Run(2, business_date), options=failure_options
        ),
        3: partial(loads.daily_load, source, run=Run(3, business_date)),
    }
    state_dfs = []
    for run_id, run_load in attempts.items():
        target = ParquetTarget(spark, target_path)
        with suppress(SimulatedLoadError):
            run_load(target=target)
        state_dfs.append(
            stage(
                union_all(
                    _summarize_target_state(target, run_id, entity)
                    for entity in _DAILY_ENTITIES
                )
            )
        )
    return union_all(state_dfs)


def _summarize_target_state(
    target: ParquetTarget, run_id: int, entity: Entity
) -> DataFrame:
    """Return one row with the run status and the entity's current row count and cursor."""
    job_type, table_name = entity.cursor_name
    watermark_df = target.read(tables.WATERMARK).filter(
        f"job_type = '{job_type}' AND table_name = '{table_name}'"
    )
    input_dfs = (
        history.get_run_by_id(target.read(tables.RUN), run_id).select("status"),
        target.read(entity.table).selectExpr("1 AS stored"),
        watermark_df.select("last_extracted_ts", "last_max_source_id"),
    )
    return union_all(input_dfs, fill_missing=True).selectExpr(
        f"{run_id} AS attempt",
        f"{literal(entity.name)} AS entity",
        "max(status) AS run_status",
        "count(stored) AS target_rows",
        "max(last_extracted_ts) AS cursor_ts",
        "max(last_max_source_id) AS cursor_id",
    )


def daily_load_by_changed_keys(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
    run_id: int = 2,
) -> DataFrame:
    """Run a daily load with one cursor per source table and return the outcome for each affected account."""
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    initial_run = create_nightly_run(run_id - 1, last_load.date(), business_date)
    run_concurrently(
        spark,
        [
            partial(
                dimensions.upsert_accounts,
                source.before(last_load),
                target,
                initial_run,
            ),
            partial(adopt_watermarks, target, source.rows("etl_watermark")),
        ],
    )
    with working_scratch(spark) as scratch:
        options = LoadOptions(constrained=False, scratch=scratch)
        join_key = ACCOUNTS.id_column
        _, step = changed_keys.daily_load_by_changed_keys(
            source, target, Run(run_id, business_date), options
        )
        accounts_df = step.batch.select(
            join_key, "account_status", "billing_account_id", "premise_id", "meter_id"
        )
        return stage(
            accounts_df.join(
                step.outcomes.select(join_key, "error_code", "action"), join_key
            )
        )


def retry_rejects(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
    run_id: int = 2,
) -> DataFrame:
    """Retry the last load's rejected records using current source data and return the outcome for each."""
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    loads.initial_load(
        source.before(last_load),
        target,
        create_nightly_run(run_id - 1, last_load.date(), business_date),
    )
    with working_scratch(spark) as scratch:
        steps = retry.retry_rejects(
            source, target, Run(run_id, business_date), LoadOptions(scratch=scratch)
        )
        return stage(_union_step_outcomes(steps))


def load_billing_month(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    month: str | None = None,
    run_id: int = 1,
) -> DataFrame:
    """Load one billing month (the previous month by default) and return each bill's action and error code.

    The target has no accounts, so parent keys are checked against the source only.
    """
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    action_expr = "CASE WHEN is_loaded THEN 'LOADED' WHEN error_code IS NULL THEN 'SKIPPED' ELSE 'REJECTED' END"
    with working_scratch(spark) as scratch:
        options = LoadOptions(constrained=False, scratch=scratch)
        outcomes_df = billing_month.load_billing_month(
            source, target, Run(run_id, business_date), month, options
        )
        bill_columns = ("usage_id", "energy_account_id", "calc_total_billed")
        return stage(
            outcomes_df.selectExpr(
                *bill_columns, f"{action_expr} AS action", "error_code"
            )
        )


def replay_monthly_loads(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    months: int = HISTORY_MONTHS,
    run_id: int = 1,
) -> DataFrame:
    """Backfill the last `months` monthly loads and return the record counts and target state after each run."""
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    completed_runs = catch_up.catch_up_monthly_loads(
        source, target, catch_up.monthly_run_times(business_date, months), run_id
    )
    return create_local_df(
        spark, map(_get_run_metrics, completed_runs), _RUN_METRICS_SCHEMA
    )


def _get_run_metrics(done: catch_up.CatchUpRun) -> tuple:
    counts = (
        done.counters.read,
        done.counters.rejected,
        done.counters.inserted,
        done.counters.updated,
    )
    return (
        done.run.load_ts,
        *counts,
        done.target_rows,
        done.target_billed,
        done.cursor.ts,
        done.cursor.id,
    )
