"""Keep a table current from arriving files."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from gridload.cli import options
from gridload.sources.source import read_table
from gridload.streaming import customers, usage
from gridload.streaming.feeds import StreamSettings, read_feed


def add_options(parser: ArgumentParser) -> None:
    options.add_job_argument(
        parser, ["usage", "latest-bills", "monthly-totals", "customers"]
    )
    parser.add_argument(
        "--source", required=True, help="the folder in whose tables files arrive"
    )
    options.add_target_argument(parser)
    options.add_buckets_argument(parser)
    parser.add_argument(
        "--business-date",
        type=date.fromisoformat,
        help="default: the day of each batch, in UTC",
    )
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="the shared folder for the stream's progress",
    )
    parser.add_argument(
        "--first-run-id",
        type=int,
        required=True,
        help="batch n is stamped with this id plus n",
    )
    parser.add_argument(
        "--interval",
        help="such as '5 minutes'; default: take what has arrived and stop",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )


def run(spark: SparkSession, args: Namespace) -> bool:
    target = options.open_target(spark, args.target, args.buckets)
    settings = StreamSettings(
        args.checkpoint, args.business_date, args.first_run_id, args.interval
    )
    read_stream = partial(
        read_feed, spark, args.source, max_files_per_batch=args.files_per_batch
    )
    match args.job:
        case "usage":
            read_codes = partial(read_table, spark, args.source, "code_value")
            query = usage.stream_usage_load(
                read_stream("monthly_usage"), read_codes, target, settings
            )
        case "latest-bills":
            query = usage.stream_latest_version(
                read_stream("monthly_usage"), target, settings
            )
        case "monthly-totals":
            query = usage.stream_monthly_totals(
                read_stream("monthly_usage"), target, settings
            )
        case _:
            streams = read_stream("utility_customer"), read_stream("customer_contact")
            query = customers.stream_customer_changes(*streams, target, settings)
    query.awaitTermination()
    return True
