"""Inbound and outbound usage extracts exchanged with other systems."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from gridload.functions.frames import aggregate
from gridload.operators.ranking import with_row_number
from gridload.scratch import working_scratch
from gridload.sources.files import read_csv_by_header, write_by_month, write_table
from gridload.sources.large_csv import has_large_file
from gridload.sources.schemas import VERSIONED_SCHEMAS

PAGE_SIZE = 1000


def ingest_usage_delivery(
    spark: SparkSession, delivery_dir: str, table_dir: str, multi_line: bool = True
) -> DataFrame:
    """Read a usage CSV delivery with the declared schema, and write it as a table partitioned by billing month."""
    # Shared scratch space is only needed when a large file has to be split.
    with (
        working_scratch(spark)
        if multi_line and has_large_file(spark, delivery_dir)
        else nullcontext()
    ) as scratch:
        usage_df = read_csv_by_header(
            spark, delivery_dir, VERSIONED_SCHEMAS["monthly_usage"], multi_line, scratch
        )
        return write_by_month(usage_df, table_dir)


def write_ordered_extract(
    usage_df: DataFrame, output_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Write usage in cursor order with a `page_number` column, and return the written table.

    File name order matches row order. A consumer can resume from the last row of any page with `get_next_page`.
    Rows with a null `updated_at` have no cursor position and are excluded.
    """
    numbered_df = with_row_number(
        usage_df.filter("updated_at IS NOT NULL"),
        "_index",
        ["updated_at", "usage_id"],
        start=0,
    )
    return write_table(
        numbered_df.selectExpr(
            *usage_df.columns, f"_index DIV {page_size} AS page_number"
        ),
        output_dir,
    )


def get_page_bounds(extract_df: DataFrame) -> DataFrame:
    """Return the row count and the first and last cursor positions of each page in an ordered extract."""
    position_expr = "struct(updated_at, usage_id)"
    pages_df = aggregate(
        extract_df,
        ["page_number"],
        "count(*) AS size",
        f"min({position_expr}) AS head",
        f"max({position_expr}) AS tail",
    )
    return pages_df.selectExpr(
        "page_number",
        "size AS row_count",
        "head.updated_at AS first_ts",
        "head.usage_id AS first_id",
        "tail.updated_at AS last_ts",
        "tail.usage_id AS last_id",
    )
