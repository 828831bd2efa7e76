"""Exact decimal arithmetic. Monetary amounts and quantities are never converted to floating point."""

from __future__ import annotations

from gridload.functions.sql import any_of


def round_to_cents(amount: str, precision: int = 20) -> str:
    """Round the amount to cents (half away from zero) as a decimal with the given precision."""
    return f"CAST({amount} AS decimal({precision},2))"


def exact_sum(column: str, scale: int) -> str:
    """Return the exact sum of a column, ignoring nulls, or 0 if there are no values."""
    return f"CAST(coalesce(sum({column}), 0) AS decimal(38,{scale}))"


def any_negative(*columns: str) -> str:
    return any_of(f"{column} < 0" for column in columns)


def ratio(numerator: str, denominator: str, scale: int) -> str:
    """Divide and round to `scale` decimal places (half away from zero); null if the denominator is 0.

    Spark's decimal division rounds to its own result scale, so double rounding can change the last digit.
    Rounding based on the remainder avoids this.
    """
    dividend = f"(abs({numerator}) * {10**scale}BD)"
    divisor = f"nullif(abs({denominator}), 0)"
    remainder = f"({dividend} % {divisor})"
    quotient = f"CAST(({dividend} - {remainder}) / {divisor} AS decimal(28,0)) + IF(2 * {remainder} >= {divisor}, 1, 0)"
    sign = f"IF(({numerator} < 0) = ({denominator} < 0), 1, -1)"
    return f"(CAST({sign} * ({quotient}) AS decimal(28,0)) * 1E-{scale}BD)"


def percent(part: str, total: str, scale: int) -> str:
    """Return `part` as a percentage of `total`, rounded to `scale` decimal places; null if `total` is 0."""
    return (
        f"CAST({ratio(part, total, scale + 2)} * 100 AS decimal({scale + 3},{scale}))"
    )
