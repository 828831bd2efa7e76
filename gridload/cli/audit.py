"""Run every audit of a source and write one report. Fails if any check does, so that it can gate a load."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from gridload.cli import options
from gridload.jobs import reports
from gridload.operators.checks import Bounds
from gridload.plans import audits


def expected_count(text: str) -> tuple[str, Bounds]:
    """Parse `CHECK=LOW:HIGH` into a check id and row count bounds. An empty HIGH means no upper bound."""
    check_id, bounds = text.split("=")
    low, high = bounds.split(":")
    return check_id, (int(low), int(high) if high else None)


def add_options(parser: ArgumentParser) -> None:
    options.add_source_arguments(parser)
    options.add_business_date_argument(parser)
    parser.add_argument("--output", required=True, help="a new folder for the report")
    parser.add_argument(
        "--expect",
        type=expected_count,
        action="append",
        default=[],
        metavar="CHECK=LOW:HIGH",
        help="how many rows a check may count, such as V-RC-001=500000: or V-UQ-001=0:25; may be repeated",
    )


def run(spark: SparkSession, args: Namespace) -> bool:
    checks = audits.build_all_checks(args.business_date, dict(args.expect))
    report_df = reports.write_acceptance_report(
        options.open_source(spark, args), args.business_date, checks, args.output
    )
    findings_df = report_df.filter("status <> 'PASS' OR offending_rows IS NULL")
    options.show(
        findings_df.orderBy("report_position").drop("report_position"),
        findings_df.count(),
    )
    return report_df.filter("status = 'FAIL'").isEmpty()
