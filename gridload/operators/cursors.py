"""Incremental extraction cursors that track load progress as a timestamp and a tie-breaker id."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row

from gridload.functions.dates import EPOCH
from gridload.functions.sql import literal


@dataclass(frozen=True, order=True)
class Cursor:
    """A position in (timestamp, id) order. Ids compare by code point; the default is the initial position."""

    ts: datetime = EPOCH
    id: str = ""

    @classmethod
    def from_position(cls, position: Row | None) -> Cursor | None:
        """Build a cursor from a collected `cursor_position_expr` value, or return None if it is null."""
        return position and cls(
            EPOCH + timedelta(microseconds=position.micros), position.id
        )

    def rewound(self, lookback: timedelta) -> Cursor:
        """Return the cursor moved back by `lookback`, to pick up late-arriving rows within that window."""
        return Cursor(self.ts - lookback) if lookback > timedelta(0) else self

    def passed_by(self, ts_column: str, id_column: str) -> str:
        """Build a SQL predicate for rows after the cursor. The first term lets the scan skip old files."""
        cursor_ts = literal(self.ts)
        return f"({ts_column} >= {cursor_ts} AND ({ts_column} > {cursor_ts} OR {id_column} > {literal(self.id)}))"


def cursor_position_expr(ts_column: str, id_column: str) -> str:
    """Build SQL for a row's cursor position. Epoch microseconds avoid time zone conversion on collect."""
    return f"IF({ts_column} IS NULL, NULL, named_struct('micros', unix_micros({ts_column}), 'id', {id_column}))"


def filter_after_cursor(
    df: DataFrame, cursor: Cursor, ts_column: str, id_column: str
) -> DataFrame:
    """Return the rows strictly after the cursor, excluding rows with a null timestamp."""
    return df.filter(cursor.passed_by(ts_column, id_column))


def get_high_watermark(
    df: DataFrame, ts_column: str, id_column: str
) -> tuple[Cursor | None, int]:
    """Return the maximum cursor position in `df` (None if no row has a timestamp) and the row count."""
    max_position, row_count = df.selectExpr(
        f"max({cursor_position_expr(ts_column, id_column)})", "count(*)"
    ).collect()[0]
    return Cursor.from_position(max_position), row_count


def get_next_page(
    df: DataFrame, cursor: Cursor, ts_column: str, id_column: str, page_size: int
) -> DataFrame:
    """Return the first `page_size` rows after the cursor, in order. The last row is the next page's cursor."""
    return (
        filter_after_cursor(df, cursor, ts_column, id_column)
        .orderBy(ts_column, id_column)
        .limit(page_size)
    )
