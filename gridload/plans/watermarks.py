"""Read the watermark table, which holds one cursor per job type and dataset."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from gridload.functions.dates import EPOCH
from gridload.functions.sql import is_in
from gridload.operators.cursors import Cursor, cursor_position_expr
from gridload.operators.merge import get_new_rows
from gridload.operators.ranking import get_latest_per_key
from gridload.session import create_local_df


class CursorName(NamedTuple):
    job_type: str
    table_name: str

    def __str__(self) -> str:
        return f"{self.job_type}/{self.table_name}"


CUSTOMER_CURSOR = CursorName("DAILY", "CUSTOMER_EXPORT")
ACCOUNT_CURSOR = CursorName("DAILY", "CUSTOMER_ACCOUNT_EXPORT")
USAGE_CURSOR = CursorName("MONTHLY", "MONTHLY_USAGE_EXPORT")

EXPORT_CURSORS = (CUSTOMER_CURSOR, ACCOUNT_CURSOR, USAGE_CURSOR)
DEFAULT_CURSORS = (
    *EXPORT_CURSORS,
    *(name._replace(job_type="INITIAL") for name in EXPORT_CURSORS),
)


def table_cursor(table: str) -> CursorName:
    """Return the name of a source table's daily cursor."""
    return CursorName("DAILY", table.upper())


def deduplicate_watermarks(watermarks: DataFrame) -> DataFrame:
    """Keep one row per job type and dataset, preferring active rows, then the most recently updated."""
    order_columns = [
        "is_active",
        "updated_at",
        "last_extracted_ts",
        "last_max_source_id",
    ]
    return get_latest_per_key(watermarks, ["job_type", "table_name"], order_columns)


def _get_active_watermarks(watermarks: DataFrame) -> DataFrame:
    return deduplicate_watermarks(watermarks.filter("is_active = 1")).selectExpr(
        "job_type || '/' || table_name AS watermark_name",
        "last_extracted_ts AS cursor_ts",
        "coalesce(last_max_source_id, '') AS cursor_id",
    )


def get_current_watermarks(watermarks: DataFrame) -> DataFrame:
    """Return the starting cursor for each dataset's next run. Exports with no active cursor default to the epoch."""
    stored = _get_active_watermarks(watermarks).selectExpr("*", "false AS is_default")
    defaults = create_local_df(
        watermarks.sparkSession,
        [(str(name), EPOCH, "", True) for name in DEFAULT_CURSORS],
        "watermark_name string, cursor_ts timestamp, cursor_id string, is_default boolean",
    )
    return stored.unionByName(get_new_rows(stored, defaults, ["watermark_name"]))


def read_cursors(
    watermarks: DataFrame, names: Iterable[CursorName]
) -> dict[CursorName, Cursor]:
    """Collect the named cursors to the driver so filters can use them as literals for predicate pushdown."""
    names_by_key = {str(name): name for name in names}
    matched = _get_active_watermarks(watermarks).filter(
        is_in("watermark_name", names_by_key)
    )
    positions = dict(
        matched.selectExpr(
            "watermark_name", cursor_position_expr("cursor_ts", "cursor_id")
        ).collect()
    )
    return {
        name: Cursor.from_position(positions.get(key)) or Cursor()
        for key, name in names_by_key.items()
    }
