"""Acceptance and run reports for downstream consumers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from gridload.operators.checks import Check, group_by_dataset, run_checks
from gridload.plans import history
from gridload.scratch import ScratchSpace, working_scratch
from gridload.session import run_concurrently, create_local_df
from gridload.sources.files import CSV_OPTIONS, read_csv, write_table
from gridload.sources.schemas import MissingColumnsError, columns
from gridload.sources.source import Source

logger = logging.getLogger(__name__)

# Sort order of statuses in the acceptance report.
STATUSES = ("FAIL", "WARN", "PASS")

ACCEPTANCE_REPORT_SCHEMA = "check_id string, description string, status string, offending_rows bigint, report_position int"

RUN_REPORT_SCHEMA = columns("""
    run_id bigint, recon_id bigint, job_type, run_status, records_read bigint, records_rejected bigint,
    error_summary, entity_name, recon_metric, source_value decimal(20,6), target_value decimal(20,6),
    variance decimal(21,6), recon_status""")

_SPARK_ERRORS = (PySparkException, Py4JJavaError, MissingColumnsError)


class _ReportRow(NamedTuple):
    check_id: str
    description: str
    status: str
    offending_rows: int | None


def _raise_unless_unreadable(error: Exception) -> None:
    """Re-raise errors such as cluster failures. A missing or corrupt table is a data quality issue to report."""
    if not isinstance(
        error, AnalysisException | MissingColumnsError
    ) and "FAILED_READ_FILE" not in str(error):
        raise error


def _stage_if_readable(source: Source, scratch: ScratchSpace) -> Source:
    """Stage each table's latest rows once, since most checks use them. Return `source` as is if a table is unreadable."""
    try:
        return source.with_staged_latest(scratch)
    except _SPARK_ERRORS as error:
        _raise_unless_unreadable(error)
        logger.exception(
            "A source table can't be read; the checks that need it will fail"
        )
        return source


def _run_checks(
    checks: Sequence[Check], source: Source, as_of: date
) -> list[_ReportRow]:
    """Run one dataset's checks. If it is unreadable, mark them FAIL with no count so that other checks can continue."""
    try:
        return [
            _ReportRow(*row)
            for row in run_checks(checks, source, as_of)
            .select(*_ReportRow._fields)
            .collect()
        ]
    except _SPARK_ERRORS as error:
        _raise_unless_unreadable(error)
        logger.exception(
            "Could not run checks %s", [check.check_id for check in checks]
        )
        return [
            _ReportRow(
                check.check_id, f"{check.description} (could not be run)", "FAIL", None
            )
            for check in checks
        ]


def _summarize_results(results: Sequence[_ReportRow]) -> list[_ReportRow]:
    counts = {
        status: sum(row.status == status for row in results) for status in STATUSES
    }
    rows = [
        _ReportRow(
            f"TALLY-{status}", f"Checks with status {status}", "SUMMARY", counts[status]
        )
        for status in STATUSES
    ]
    overall = _ReportRow(
        "TALLY-OVERALL",
        "Fails if any check fails",
        "FAIL" if counts["FAIL"] else "PASS",
        None,
    )
    return sorted([*rows, overall])


def write_acceptance_report(
    source: Source, as_of: date, checks: Sequence[Check], folder: str
) -> DataFrame:
    """Run the checks and write a single report: results with failures first, then status counts and an overall status."""
    spark = source.spark
    with working_scratch(spark) as scratch:
        staged = _stage_if_readable(source, scratch)
        groups = run_concurrently(
            spark,
            [
                partial(_run_checks, group, staged, as_of)
                for group in group_by_dataset(checks)
            ],
        )

    results = [row for group in groups for row in group]
    results.sort(key=lambda row: (STATUSES.index(row.status), row.check_id))
    numbered_rows = [
        (*row, position)
        for position, row in enumerate(
            [*results, *_summarize_results(results)], start=1
        )
    ]
    return write_table(
        create_local_df(spark, numbered_rows, ACCEPTANCE_REPORT_SCHEMA).coalesce(1),
        folder,
    )


def export_run_reports(runs_df: DataFrame, metrics_df: DataFrame, folder: str) -> None:
    """Write each run's counters and reconciliation results as CSV, partitioned into `run=<id>` folders."""
    report_df = history.build_run_report(runs_df, metrics_df).selectExpr(
        "*", "run_id AS run"
    )
    repartitioned_df = report_df.repartition(
        runs_df.sparkSession.sparkContext.defaultParallelism, "run"
    )
    repartitioned_df.sortWithinPartitions("run", "recon_id").write.options(
        **CSV_OPTIONS
    ).partitionBy("run").csv(folder)


def read_run_reports(
    spark: SparkSession, folder: str, run_id: int | None = None
) -> DataFrame:
    """Read the exported report for `run_id`, or for all runs if it is None."""
    return read_csv(
        spark,
        folder if run_id is None else f"{folder}/run={int(run_id)}",
        RUN_REPORT_SCHEMA,
    )
