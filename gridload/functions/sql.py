"""Render Python values and value lists as Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime


def literal(value: object) -> str:
    """Render a string, number, boolean, date, timezone-aware datetime or None as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError(f"{value} needs a time zone")
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Escape the dollar sign to prevent Spark's "${...}" variable substitution.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    return str(value)


def is_in(column: str, values: Iterable[object]) -> str:
    """True if the column equals one of the values; null for null input. Always false if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({column} IN ({in_list}))" if in_list else "false"


def is_null_or_not_in(column: str, values: Iterable[object]) -> str:
    """True if the column is null or equals none of the values."""
    return f"({is_in(column, values)} IS NOT TRUE)"


def any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions)})"


def to_flag(condition: str) -> str:
    """Convert a condition to the target tables' boolean encoding: 1 if true, otherwise 0."""
    return f"IF({condition}, 1, 0)"
