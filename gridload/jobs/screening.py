"""Validate tables against catalogue rules or column widths, and quarantine, repair and log invalid rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridload.jobs.error_log import RecordOrigin, log_rejects, log_warnings
from gridload.jobs.runs import Job, Run
from gridload.operators.joins import union_all
from gridload.operators.rules import (
    Rule,
    filter_valid_rows,
    apply_all_rules,
    explode_violations,
    rejected,
)
from gridload.plans import widths
from gridload.scratch import stage, working_scratch
from gridload.session import run_concurrently
from gridload.sources.files import write_by_validation_status, write_table
from gridload.sources.schemas import BUSINESS_SCHEMAS, id_column
from gridload.sources.source import Source, resolve_table_path
from gridload.targets.parquet import ParquetTarget
from gridload.targets.target import Target

SCREENING = Job("SCREENING_JOB", "DAILY")


@dataclass(frozen=True, eq=False)
class Batch:
    """Rows of a source table, the entity name used to log them, and their validation rules."""

    entity: str
    table: str
    rows: DataFrame
    rules: Sequence[Rule]


def screen(rows: DataFrame, rules: Sequence[Rule], folder: str) -> DataFrame:
    """Write rejected rows and accepted rows (after repairs) separately under `folder`, each with its `violations`."""
    return write_by_validation_status(
        apply_all_rules(rows, rules), folder, rejected_when="is_rejected"
    )


def log_violations(
    screened_dfs: Mapping[RecordOrigin, DataFrame], target: Target, run: Run
) -> None:
    """Write REJECT rule violations to the error log and all other violations to the warning log."""

    def filter_violations(condition: str) -> dict[RecordOrigin, DataFrame]:
        return {
            origin: explode_violations(df).filter(condition)
            for origin, df in screened_dfs.items()
        }

    run_concurrently(
        target.spark,
        [
            partial(
                log_rejects,
                target,
                run,
                SCREENING,
                filter_violations("action = 'REJECT'"),
            ),
            partial(
                log_warnings,
                target,
                run,
                SCREENING,
                filter_violations("action <> 'REJECT'"),
            ),
        ],
    )


def screen_batches(
    spark: SparkSession, batches: Sequence[Batch], run: Run, folder: str
) -> dict[Batch, DataFrame]:
    """Validate each batch and write it to a subfolder named after its table. Logs are also written under `folder`."""
    tasks = [
        partial(screen, batch.rows, batch.rules, f"{folder}/{batch.table}")
        for batch in batches
    ]
    screened_dfs = dict(zip(batches, run_concurrently(spark, tasks), strict=True))
    by_origin = {
        RecordOrigin(batch.table, batch.entity, id_column(batch.table)): df
        for batch, df in screened_dfs.items()
    }
    log_violations(by_origin, ParquetTarget(spark, folder), run)
    return screened_dfs


def screen_widths(
    source: Source, limits: widths.Widths, run: Run, folder: str
) -> DataFrame:
    """Write the latest records that fit the target's column widths to `folder`, as a source that any load can read.

    Each rejected record is logged there once, without its values. Returns their `find_width_violations`, by `table_name`.
    """
    with working_scratch(source.spark) as scratch:
        checked_dfs = scratch.stage_all(
            {
                table: widths.check_widths(
                    widths.with_derived_columns(source, table), limits
                )
                for table in BUSINESS_SCHEMAS
            }
        )
        rejected_dfs = {
            RecordOrigin(table, table.upper(), id_column(table)): rejected(df)
            for table, df in checked_dfs.items()
        }
        write_tasks = [
            partial(
                write_table,
                filter_valid_rows(df).select(*BUSINESS_SCHEMAS[table]),
                resolve_table_path(folder, table),
            )
            for table, df in checked_dfs.items()
        ]
        log_task = partial(
            log_rejects,
            ParquetTarget(source.spark, folder),
            run,
            SCREENING,
            rejected_dfs,
        )
        run_concurrently(source.spark, [*write_tasks, log_task])
        violation_dfs = (
            widths.find_width_violations(df, origin.id_column, limits).selectExpr(
                f"'{origin.step}' AS table_name", "*"
            )
            for origin, df in rejected_dfs.items()
        )
        return stage(union_all(violation_dfs))
