"""Reports on the control tables: run history, rejected records and reconciliation results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.frames import aggregate
from gridload.functions.sql import literal
from gridload.operators.joins import lookup_join, union_all
from gridload.operators.ranking import (
    get_latest_per_key,
    with_row_number,
    with_pagination,
)
from gridload.plans.reconciliation import score_variance

RUNS_PER_PAGE = 20
ERRORS_PER_PAGE = 50

UNKNOWN_ID = "UNKNOWN"
_HAS_RECORD_ID = f"source_record_id <> {literal(UNKNOWN_ID)}"

COUNTERS = (
    "records_read",
    "records_inserted",
    "records_updated",
    "records_skipped",
    "records_rejected",
)

_METRIC_COLUMNS = (
    "entity_name",
    "recon_metric",
    "source_value",
    "target_value",
    "variance",
)


def with_duration(runs: DataFrame) -> DataFrame:
    duration_micros = (
        "CAST(unix_micros(end_time) - unix_micros(start_time) AS decimal(20,0))"
    )
    return runs.selectExpr(
        "*",
        f"CAST(round({duration_micros} * 0.000001, 2) AS decimal(18,2)) AS duration_seconds",
    )


def get_run_history(runs: DataFrame, page_size: int = RUNS_PER_PAGE) -> DataFrame:
    """Return all runs with their durations, paginated newest first."""
    numbered = with_row_number(
        with_duration(runs), "_index", ["run_id"], start=0, ascending=False
    )
    return with_pagination(numbered, "_index", page_size).drop("_index")


def get_run_page(
    runs: DataFrame, after_run_id: int | None = None, page_size: int = RUNS_PER_PAGE
) -> DataFrame:
    """Return the page of `get_run_history` following `after_run_id`, or the first page if it is None."""
    remaining_runs = (
        runs if after_run_id is None else runs.filter(f"run_id < {int(after_run_id)}")
    )
    return with_duration(remaining_runs).orderBy(F.desc("run_id")).limit(page_size)


def get_run_by_id(runs: DataFrame, run_id: int) -> DataFrame:
    return with_duration(runs).filter(f"run_id = {int(run_id)}")


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the run with the highest ID for each job type, regardless of status."""
    return get_latest_per_key(runs, ["job_type"], ["run_id"])


def get_run_errors(errors: DataFrame, page_size: int = ERRORS_PER_PAGE) -> DataFrame:
    """Return all errors, paginated within each run, with the run's total error count.

    An initial load can account for most of the table, which would skew a window partitioned by run. Rows
    are numbered globally instead, and each run's first row number is subtracted.
    """
    numbered = with_row_number(errors, "_number", ["run_id", "error_id"])
    run_stats = aggregate(
        numbered, ["run_id"], "min(_number) AS _first", "count(*) AS run_total"
    )
    return with_pagination(
        lookup_join(numbered, run_stats, "run_id"), "_number - _first", page_size
    ).drop("_number", "_first")


def get_error_page(
    errors: DataFrame,
    run_id: int,
    after_error_id: int | None = None,
    page_size: int = ERRORS_PER_PAGE,
) -> DataFrame:
    """Return the page of a run's errors following `after_error_id` (the first page if None), with the run's total."""
    run_errors = errors.filter(f"run_id = {int(run_id)}")
    page = (
        (
            run_errors
            if after_error_id is None
            else run_errors.filter(f"error_id > {int(after_error_id)}")
        )
        .orderBy("error_id")
        .limit(page_size)
    )
    return page.selectExpr("*", f"{run_errors.count()}L AS run_total")


def error_summary(errors: DataFrame) -> DataFrame:
    """Count total, new and recurring rejected records per run, entity and error code.

    A rise in new rejects suggests a source problem, while recurring rejects are a backlog. Errors with no
    record ID cannot be distinguished from each other and are excluded.
    """
    rule_key = ["source_entity", "error_code"]
    failure_key = [*rule_key, "source_record_id"]
    rejects = errors.filter(_HAS_RECORD_ID).select("run_id", *failure_key).distinct()
    first_occurrences = aggregate(
        rejects, failure_key, "min(run_id) AS run_id"
    ).selectExpr("*", "true AS is_first")
    return aggregate(
        first_occurrences.unionByName(rejects.selectExpr("*", "false AS is_first")),
        ["run_id", *rule_key],
        "count_if(NOT is_first) AS records",
        "count_if(is_first) AS new_records",
    ).selectExpr("*", "records - new_records AS recurring_records")


def get_latest_reconciliation(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the scored metrics for each job type's latest completed run, with no fallback to older runs."""
    latest_runs = get_latest_runs(runs.filter("status = 'COMPLETED'")).select(
        "run_id", "job_type"
    )
    scored_metrics = score_variance(metrics).drop("job_type")
    return lookup_join(scored_metrics, latest_runs, "run_id", "inner").select(
        "recon_id", "run_id", "job_type", *_METRIC_COLUMNS, "status"
    )


def build_run_report(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join each run's counters to its scored reconciliation metrics. A run with no metrics produces one row."""
    run_columns = (
        "job_type",
        "run_status",
        "records_read",
        "records_rejected",
        "error_summary",
    )
    scored_metrics = score_variance(metrics).selectExpr(
        "run_id", "recon_id", *_METRIC_COLUMNS, "status AS recon_status"
    )
    return (
        runs.withColumnRenamed("status", "run_status")
        .select("run_id", *run_columns)
        .join(scored_metrics, "run_id", "left")
        .select("run_id", "recon_id", *run_columns, *_METRIC_COLUMNS, "recon_status")
    )


def reprocess_rejects(
    errors: DataFrame, validation_results: Mapping[str, DataFrame]
) -> DataFrame:
    """Classify every previously rejected record as FIXED, STILL_INVALID or GONE in the current source.

    `validation_results` maps each source entity to its current `record_id` and `error_code` values.
    """
    record_key = ["source_entity", "source_record_id"]
    reject_history = aggregate(
        errors.filter(_HAS_RECORD_ID),
        record_key,
        "count(*) AS times_logged",
        "count(DISTINCT run_id) AS run_count",
        "max_by(error_code, struct(error_timestamp, error_id)) AS last_error_code",
    )
    current_outcomes = union_all(
        validated.selectExpr(
            f"{literal(entity)} AS source_entity",
            "record_id AS source_record_id",
            "IF(error_code IS NULL, 'FIXED', 'STILL_INVALID') AS outcome",
            "error_code AS current_error_code",
        )
        for entity, validated in validation_results.items()
    )
    return reject_history.join(current_outcomes, record_key, "left").fillna(
        {"outcome": "GONE"}
    )
