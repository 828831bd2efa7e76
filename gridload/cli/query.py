"""Run a named query over a folder of source tables."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from gridload.cli import options
from gridload.queries.defaults import LAST_LOAD
from gridload.queries.registry import all_queries


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def add_options(parser: ArgumentParser) -> None:
    options.add_job_argument(parser, sorted(all_queries()))
    parser.add_argument("--source", required=True, help="a folder of source tables")
    options.add_business_date_argument(parser)
    parser.add_argument(
        "--last-load",
        type=_parse_timestamp,
        default=LAST_LOAD,
        help="when the last load read the source",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the whole result, as Parquet; default: show the first rows",
    )
    parser.add_argument(
        "--work-dir",
        help="a new folder for the tables or quarantine that the query writes on its way",
    )
    options.add_rows_argument(parser)


def run(spark: SparkSession, args: Namespace) -> bool:
    query = all_queries()[args.job]
    available_kwargs = {
        "business_date": args.business_date,
        "last_load": args.last_load,
        "target_dir": args.work_dir,
        "output_dir": args.work_dir,
    }
    params = inspect.signature(query).parameters
    result_df = query(
        spark,
        args.source,
        **{name: value for name, value in available_kwargs.items() if name in params},
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        options.show(result_df, args.rows)
    return True
