"""Shared CLI options and helpers that resolve them to sources and targets."""

from __future__ import annotations

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridload.sources.database import Database
from gridload.sources.schemas import BUSINESS_SCHEMAS
from gridload.sources.source import Source, validate_source_schemas
from gridload.targets.catalog import CatalogTarget
from gridload.targets.database import DatabaseTarget
from gridload.targets.parquet import ParquetTarget
from gridload.targets.target import Target

DEFAULT_SHOW_ROWS = 20
SHOW_TRUNCATE_WIDTH = 70

_URL_HELP = "a jdbc: URL that GRIDLOAD_{0}_USER, _PASSWORD and _CONNECTIONS complete"


def add_job_argument(parser: ArgumentParser, jobs: Iterable[str]) -> None:
    job_names = list(jobs)
    parser.add_argument(
        "job", choices=job_names, metavar="JOB", help=", ".join(job_names)
    )


def table_name(text: str) -> tuple[str, str]:
    """Parse a `TABLE=NAME` override that maps a logical table to its name in the source."""
    table, _, name = text.partition("=")
    if table not in BUSINESS_SCHEMAS or not name:
        raise ArgumentTypeError(
            f"expected TABLE=NAME, with TABLE one of {', '.join(BUSINESS_SCHEMAS)}"
        )
    return table, name


def add_source_arguments(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--source", required=required, help=f"a folder, or {_URL_HELP.format('SOURCE')}"
    )
    parser.add_argument(
        "--table",
        type=table_name,
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="the source's own name for a table, such as utility_customer=CRM.CUSTOMER; may be repeated",
    )


def add_target_argument(parser: ArgumentParser) -> None:
    help_text = f"a folder, catalog:FORMAT:NAMESPACE, or {_URL_HELP.format('TARGET')}"
    parser.add_argument("--target", required=True, help=help_text)


def add_buckets_argument(parser: ArgumentParser) -> None:
    help_text = "for a folder: the buckets of new customer and account tables; default: to suit their first rows"
    parser.add_argument("--buckets", type=int, help=help_text)


def add_business_date_argument(parser: ArgumentParser) -> None:
    today = datetime.now(UTC).date()
    parser.add_argument(
        "--business-date",
        type=date.fromisoformat,
        default=today,
        help="default: today, in UTC",
    )


def add_rows_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=DEFAULT_SHOW_ROWS, help="how many rows to show"
    )


def _open_database(spark: SparkSession, url: str, role: str) -> Database:
    credentials = {
        name: os.environ.get(f"GRIDLOAD_{role}_{name.upper()}")
        for name in ("user", "password")
    }
    connections = int(
        os.environ.get(f"GRIDLOAD_{role}_CONNECTIONS", Database.connections)
    )
    return Database(
        spark,
        url,
        {name: value for name, value in credentials.items() if value is not None},
        connections,
    )


def open_source(spark: SparkSession, args: Namespace) -> Source:
    """Open the source specified by `--source` and `--table`. Parquet sources have their schemas validated first."""
    location = args.source
    table_names = dict(args.table)
    if location.startswith("jdbc:"):
        return _open_database(spark, location, "SOURCE").as_source(table_names)
    validate_source_schemas(spark, location, table_names)
    return Source.parquet(spark, location, table_names)


def open_target(
    spark: SparkSession, location: str, buckets: int | None = None
) -> Target:
    """Open the JDBC, catalog or Parquet target specified by `--target`."""
    if location.startswith("jdbc:"):
        return DatabaseTarget(_open_database(spark, location, "TARGET"))
    if location.startswith("catalog:"):
        _, table_format, namespace = location.split(":", 2)
        return CatalogTarget(spark, namespace, table_format)
    return ParquetTarget(spark, location, buckets)


def show(df: DataFrame, num_rows: int = DEFAULT_SHOW_ROWS) -> None:
    df.show(num_rows, truncate=SHOW_TRUNCATE_WIDTH)
