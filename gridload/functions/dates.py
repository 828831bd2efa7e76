"""Helpers for validity periods and billing months, independent of the system clock and session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from gridload.functions.sql import literal
from gridload.functions.text import matches

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
INVALID_MONTH_PARTITION = "other"


def is_unexpired(end_date: str, as_of: date) -> str:
    """True if the inclusive end date is on or after `as_of`. A null end date never expires."""
    return f"({end_date} IS NULL OR {end_date} >= {literal(as_of)})"


def latest_timestamp(*timestamps: str) -> str:
    """Return the latest of the timestamps, treating null as the epoch."""
    all_not_null = " AND ".join(f"{timestamp} IS NOT NULL" for timestamp in timestamps)
    return (
        f"greatest({', '.join(timestamps)}, IF({all_not_null}, NULL, {literal(EPOCH)}))"
    )


def truncate_to_utc_minute(timestamp: str) -> str:
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros}, 60000000))"


def is_valid_month(column: str) -> str:
    """True for `YYYY-MM` with a month from 01 to 12."""
    return matches(column, "[0-9]{4}-(0[1-9]|1[0-2])")


def month_partition(column: str) -> str:
    """Return a billing month's partition value. Malformed months share one partition to limit the partition count."""
    return f"IF({is_valid_month(column)}, {column}, '{INVALID_MONTH_PARTITION}')"


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def previous_billing_months(business_date: date, count: int) -> list[str]:
    """Return the last `count` complete months before the business date as `YYYY-MM`, oldest first."""
    return [
        f"{month_start(business_date, -offset):%Y-%m}" for offset in range(count, 0, -1)
    ]


def previous_month(business_date: date) -> str:
    return previous_billing_months(business_date, 1)[0]
