"""Load cycles that fully populate a target or maintain it across runs. Each returns a report of the target state."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridload.functions.decimals import exact_sum
from gridload.functions.frames import aggregate
from gridload.functions.sql import literal, is_in
from gridload.jobs import (
    all_entities,
    billing_month,
    changed_keys,
    cleansed,
    dimensions,
    loads,
    retry,
)
from gridload.jobs.entities import ALL_ENTITIES, USAGE
from gridload.jobs.loads import LoadOptions
from gridload.jobs.runs import Run, adopt_watermarks
from gridload.jobs.steps import StepResult
from gridload.operators.checks import run_checks
from gridload.operators.joins import union_all
from gridload.plans import cleansing, integrity, watermarks
from gridload.queries.defaults import (
    BUSINESS_DATE,
    LAST_LOAD,
    create_nightly_run,
    open_source,
    open_target,
)
from gridload.scratch import stage, working_scratch
from gridload.session import create_local_df
from gridload.sources.schemas import BUSINESS_SCHEMAS
from gridload.targets import tables
from gridload.targets.target import Target

_TABLE_METRICS_SCHEMA = """table_name string, entity_name string, records_read bigint, records_rejected bigint,
    cursor_ts timestamp, cursor_id string"""
_TARGET_METRICS_SCHEMA = """step_number int, entity string, target_rows bigint, active_rows bigint,
    total_billed decimal(38,2), failed_checks bigint"""


def load_all_entities(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    run_id: int = 1,
) -> DataFrame:
    """Load all eight tables with all constraints enforced. Return counts, cursor and reconciliation per table."""
    target = open_target(spark, target_dir)
    steps = all_entities.load_all_entities(
        open_source(spark, source_dir), target, Run(run_id, business_date)
    )

    def target_metric_expr(metric: str, dtype: str) -> str:
        return (
            f"CAST(max(IF(recon_metric = '{metric}', target_value, NULL)) AS {dtype})"
        )

    recon_summary = aggregate(
        target.read(tables.RECONCILIATION).filter(f"run_id = {run_id}"),
        ["entity_name"],
        f"{target_metric_expr('COUNT', 'bigint')} AS target_rows",
        f"{target_metric_expr('KWH', 'decimal(38,3)')} AS total_kwh",
        f"{target_metric_expr('KW', 'decimal(38,3)')} AS total_kw",
        f"{target_metric_expr('TOTAL', 'decimal(38,2)')} AS total_billed",
        "IF(every(status = 'PASS'), 'PASS', 'FAIL') AS recon_status",
    )
    return (
        create_local_df(spark, map(_get_table_metrics, steps), _TABLE_METRICS_SCHEMA)
        .join(recon_summary, "entity_name")
        .select(
            "table_name",
            "records_read",
            "records_rejected",
            "target_rows",
            "cursor_ts",
            "cursor_id",
            "total_kwh",
            "total_kw",
            "total_billed",
            "recon_status",
        )
    )


def _get_table_metrics(step: StepResult) -> tuple:
    cursor = astuple(step.cursor) if step.cursor else (None, None)
    return (
        step.entity.read_from,
        step.entity.table.name.upper(),
        step.counters.read,
        step.counters.rejected,
        *cursor,
    )


def standing_target_cycle(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
) -> DataFrame:
    """Run seven sequential loads on one target, reporting its metrics and failed check counts after each.

    The steps are the initial load as of `last_load`, delete flag processing, the daily load, the daily load by
    changed keys, the billing month load, the monthly load and a retry of all rejected records.
    """
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    cursor_predicate = is_in(
        "job_type || '/' || table_name",
        (str(watermarks.table_cursor(name)) for name in BUSINESS_SCHEMAS),
    )
    adopt_watermarks(target, source.rows("etl_watermark").filter(cursor_predicate))
    steps = [
        partial(loads.initial_load, source.before(last_load)),
        partial(dimensions.apply_delete_flags, source),
        partial(loads.daily_load, source),
        partial(changed_keys.daily_load_by_changed_keys, source),
        partial(billing_month.load_billing_month, source),
        partial(loads.monthly_load, source),
        partial(retry.retry_rejects, source),
    ]
    metric_rows = []
    for step_number, step in enumerate(steps, start=1):
        run = create_nightly_run(
            step_number,
            last_load.date() if step_number == 1 else business_date,
            business_date,
        )
        step(target, replace(run, load_ts=run.load_ts + timedelta(minutes=step_number)))
        metric_rows += [
            (step_number, *row) for row in _summarize_target_state(target).collect()
        ]
    return create_local_df(spark, metric_rows, _TARGET_METRICS_SCHEMA)


def _summarize_target_state(target: Target) -> DataFrame:
    """Return one row of target metrics for each of the three loaded entities."""
    entity_metrics = (
        target.read(entity.table).selectExpr(
            f"{literal(entity.name)} AS entity",
            "count(*) AS stored",
            (
                f"{exact_sum('total_billed', 2)} AS billed"
                if entity is USAGE
                else "count_if(is_active = 1) AS active"
            ),
        )
        for entity in ALL_ENTITIES
    )
    entity_suffixes = tuple(f"-{entity.name}" for entity in ALL_ENTITIES)
    check_results = run_checks(
        [
            check
            for check in integrity.CONSTRAINT_CHECKS
            if check.check_id.endswith(entity_suffixes)
        ],
        target,
    )
    metrics = union_all(
        [
            *entity_metrics,
            check_results.selectExpr(
                "substring_index(check_id, '-', -1) AS entity", "status"
            ),
        ],
        True,
    )
    return aggregate(
        metrics,
        ["entity"],
        "max(stored)",
        "max(active)",
        "max(billed)",
        "count_if(status = 'FAIL')",
    )


def cleansed_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
    run_id: int = 2,
    translations: Mapping[str, str] = cleansing.STATUS_TRANSLATIONS,
) -> DataFrame:
    """Run two loads that cleanse names and statuses. Return customers and accounts with inactivation reason and date."""
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    load = partial(
        cleansed.cleansed_load,
        options=LoadOptions(constrained=False),
        translations=translations,
    )
    load(
        source.before(last_load),
        target,
        create_nightly_run(run_id - 1, last_load.date(), business_date),
    )
    load(source.since(last_load), target, Run(run_id, business_date))
    status_columns = ("account_status", "is_active", *tables.INACTIVATION_COLUMNS)
    customers = target.read(tables.CUSTOMER).selectExpr(
        "'CUSTOMER' AS entity",
        "customer_id AS record_id",
        "full_name",
        *status_columns,
        "status_reason",
    )
    accounts = target.read(tables.ACCOUNT).selectExpr(
        "'ACCOUNT' AS entity", "energy_account_id AS record_id", *status_columns
    )
    return union_all([customers, accounts], fill_missing=True)


def reconcile_monthly_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
    run_id: int = 3,
) -> DataFrame:
    """Reconcile the monthly load's opening, input and closing totals (row count, kWh, kW and amount) per month."""
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    loads.initial_load(
        source.before(last_load),
        target,
        create_nightly_run(run_id - 2, last_load.date(), business_date),
    )
    loads.daily_load(source, target, Run(run_id - 1, business_date))
    with working_scratch(spark) as scratch:
        options = LoadOptions(balance=True, scratch=scratch)
        (step,) = loads.monthly_load(
            source, target, Run(run_id, business_date), options
        )
        return stage(step.balance.drop("allowed"))
