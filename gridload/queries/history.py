"""Reconciliation queries, and run history reports built from the control tables in the source directory."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridload.jobs import reports
from gridload.jobs.reconcile import save_measures
from gridload.jobs.runs import MONTHLY, Run
from gridload.operators.rules import filter_valid_rows
from gridload.plans import drift, history, reconciliation, records, validation
from gridload.queries.defaults import (
    BUSINESS_DATE,
    LAST_LOAD,
    open_source,
    open_target,
    resolve_output_dir,
)
from gridload.scratch import ScratchSpace, stage
from gridload.session import run_concurrently
from gridload.sources.source import Source

_PAGINATION_COLUMNS = ("page_number", "page_position")


def run_history(
    spark: SparkSession, source_dir: str, page_size: int = history.RUNS_PER_PAGE
) -> DataFrame:
    """Return paginated run history, newest first, with durations and counters."""
    paginated_runs = history.get_run_history(
        open_source(spark, source_dir).rows("etl_job_run"), page_size
    )
    return paginated_runs.select(
        "run_id",
        *_PAGINATION_COLUMNS,
        "job_type",
        "status",
        "duration_seconds",
        *history.COUNTERS,
    )


def latest_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest run of each job type, regardless of status."""
    return history.get_latest_runs(
        open_source(spark, source_dir).rows("etl_job_run")
    ).select(
        "job_type",
        "run_id",
        "status",
        "start_time",
        "end_time",
        *history.COUNTERS,
        "error_summary",
    )


def run_errors(
    spark: SparkSession, source_dir: str, page_size: int = history.ERRORS_PER_PAGE
) -> DataFrame:
    """Return paginated rejected records for each run, with the run's total error count."""
    detail_columns = ("source_entity", "source_record_id", "error_code")
    errors = (
        open_source(spark, source_dir)
        .rows("etl_record_error")
        .select("error_id", "run_id", *detail_columns)
    )
    return history.get_run_errors(errors, page_size).select(
        "error_id", "run_id", *_PAGINATION_COLUMNS, "run_total", *detail_columns
    )


def error_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize rejected records by run and rule, split into new and previously rejected records."""
    return history.error_summary(
        open_source(spark, source_dir).rows("etl_record_error")
    )


def score_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate each recorded metric's source-to-target variance against its tolerance."""
    metrics = open_source(spark, source_dir).rows("etl_reconciliation")
    return reconciliation.score_variance(metrics).select(
        "recon_id", "variance", "variance_pct", "status"
    )


def latest_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the scored reconciliation metrics for the latest completed run of each job type."""
    source = open_source(spark, source_dir)
    return history.get_latest_reconciliation(
        source.rows("etl_job_run"), source.rows("etl_reconciliation")
    )


def reconcile_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that each run's counts account for every row read."""
    source = open_source(spark, source_dir)
    return reconciliation.reconcile_run_counts(
        source.rows("etl_job_run"), source.rows("etl_reconciliation")
    )


def export_run_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a CSV report for every run, then read the reports back as a DataFrame."""
    source = open_source(spark, source_dir)
    report_dir = resolve_output_dir(spark, output_dir)
    reports.export_run_reports(
        source.rows("etl_job_run"), source.rows("etl_reconciliation"), report_dir
    )
    return reports.read_run_reports(spark, report_dir)


def reconcile_exports(
    spark: SparkSession, source_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Check that each export has one row per source record and that the usage export preserves total kWh."""
    return reconciliation.reconcile_exports(
        open_source(spark, source_dir), business_date
    )


def _get_usage_at_last_load(source: Source, last_load: datetime) -> DataFrame:
    return records.build_usage_records(
        filter_valid_rows(validation.judged_usage(source.before(last_load)))
    )


def reconcile_measures(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
    run_id: int = 1,
) -> DataFrame:
    """Compare current valid usage with the last load's snapshot on eight measures per billing month.

    Writes the measures to the reconciliation table, with an overall status that fails if any measure fails.
    """
    source = open_source(spark, source_dir)
    current_usage = filter_valid_rows(validation.judged_usage(source))
    measures = stage(
        reconciliation.reconcile_measures(
            current_usage, _get_usage_at_last_load(source, last_load)
        )
    )
    save_measures(
        open_target(spark, target_dir), Run(run_id, business_date), MONTHLY, measures
    )
    return measures


def usage_drift(
    spark: SparkSession, source_dir: str, last_load: datetime = LAST_LOAD
) -> DataFrame:
    """Return the individual bills behind the variances in `reconcile_measures`, with the reason each differs."""
    source = open_source(spark, source_dir)
    return reconciliation.detect_usage_drift(
        validation.judged_usage(source), _get_usage_at_last_load(source, last_load)
    )


def account_drift(
    spark: SparkSession,
    source_dir: str,
    business_date: date = BUSINESS_DATE,
    last_load: datetime = LAST_LOAD,
) -> DataFrame:
    """Find customers, accounts, billing accounts, premises and meters that differ from the last load's snapshot."""
    source = open_source(spark, source_dir)
    scratch = ScratchSpace(spark)
    tasks = [
        partial(drift.loadable_rows, snapshot, business_date, scratch)
        for snapshot in (source, source.before(last_load))
    ]
    return drift.detect_account_drift(*run_concurrently(spark, tasks))
