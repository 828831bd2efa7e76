"""Read a CSV delivery of usage against its declared layout, and store it as Parquet by billing month."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from gridload.cli import options
from gridload.jobs import extracts


def add_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--delivery", required=True, help="a folder of CSV files, each with a header"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder, such as SOURCE/monthly_usage.parquet",
    )
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="no value spans lines, so large files can be split",
    )
    options.add_rows_argument(parser)


def run(spark: SparkSession, args: Namespace) -> bool:
    ingested_df = extracts.ingest_usage_delivery(
        spark, args.delivery, args.output, multi_line=not args.single_line
    )
    options.show(
        ingested_df.groupBy("billing_month")
        .count()
        .orderBy("billing_month", ascending=False),
        args.rows,
    )
    return True
