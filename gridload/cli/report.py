"""Report on a target's runs and tables."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from gridload.cli import options
from gridload.jobs import reports
from gridload.jobs.runs import next_run_id
from gridload.plans import history, integrity, reconciliation, watermarks
from gridload.targets import tables
from gridload.targets.parquet import ParquetTarget
from gridload.targets.target import Target

REPORTS = (
    "runs",
    "latest-runs",
    "errors",
    "error-summary",
    "reconciliation",
    "balance",
    "watermarks",
    "tables",
)


def add_options(parser: ArgumentParser) -> None:
    options.add_job_argument(parser, [*REPORTS, "export", "superseded"])
    options.add_target_argument(parser)
    options.add_rows_argument(parser)
    parser.add_argument(
        "--after", type=int, help="for runs and errors: the last id of the page before"
    )
    parser.add_argument(
        "--run-id", type=int, help="for runs, reconciliation and errors"
    )
    parser.add_argument("--output", help="for export: a new folder for the CSV reports")


def _build_report(target: Target, args: Namespace) -> DataFrame:
    runs_df = target.read(tables.RUN)
    match args.job:
        case "runs" if args.run_id:
            return history.get_run_by_id(runs_df, args.run_id)
        case "runs":
            return history.get_run_page(runs_df, args.after, args.rows)
        case "latest-runs":
            return history.get_latest_runs(runs_df)
        case "errors":
            run_id = args.run_id or next_run_id(target) - 1
            return history.get_error_page(
                target.read(tables.ERROR), run_id, args.after, args.rows
            )
        case "error-summary":
            return history.error_summary(target.read(tables.ERROR)).orderBy(
                ["run_id", "records"], ascending=False
            )
        case "reconciliation" if args.run_id:
            return (
                target.read(tables.RECONCILIATION)
                .filter(f"run_id = {args.run_id}")
                .drop("recon_id")
            )
        case "reconciliation":
            metrics_df = history.get_latest_reconciliation(
                runs_df, target.read(tables.RECONCILIATION)
            )
            return metrics_df.orderBy("job_type", "entity_name", "recon_metric")
        case "balance":
            balance_df = reconciliation.reconcile_run_counts(
                runs_df, target.read(tables.RECONCILIATION)
            )
            return balance_df.orderBy("run_id", ascending=False)
        case "tables":
            return integrity.summarize_target_tables(target).orderBy("table_name")
        case _:
            return watermarks.get_current_watermarks(
                target.read(tables.WATERMARK)
            ).orderBy("watermark_name")


def run(spark: SparkSession, args: Namespace) -> bool:
    target = options.open_target(spark, args.target)
    if args.job in REPORTS:
        options.show(_build_report(target, args), args.rows)
    elif args.job == "export" and args.output:
        reports.export_run_reports(
            target.read(tables.RUN), target.read(tables.RECONCILIATION), args.output
        )
    elif args.job == "superseded" and isinstance(target, ParquetTarget):
        for table in tables.ALL_TABLES:
            for path in target.superseded(table):
                print(path)
    else:
        print(
            "export needs --output, and superseded a target that is a folder",
            file=sys.stderr,
        )
        return False
    return True
