"""Column-level mappings from any source table to a target schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from gridload.functions.sql import to_flag, literal, is_in

TRUE_FLAGS = ("Y", "TRUE", "1")


@dataclass(frozen=True)
class ColumnMapping:
    """The transformations that derive one target column, applied in field order.

    source:  the source column; defaults to the target column name.
    case:    trim the text and convert it to upper or lower case.
    as_flag: map Y, true or 1 (case-insensitive) to 1, and everything else, including null, to 0.
    scale:   round to this many decimal places using half-even rounding.
    default: the value that replaces null.
    type:    the SQL type to cast to; values that can't be cast become null.
    """

    target: str
    source: str | None = None
    case: Literal["upper", "lower"] | None = None
    as_flag: bool = False
    scale: int | None = None
    default: object = None
    type: str | None = None

    def expression(self) -> str:
        expr = f"`{self.source or self.target}`"
        if self.case:
            expr = f"{self.case}(trim({expr}))"
        if self.as_flag:
            expr = to_flag(is_in(f"upper(trim(CAST({expr} AS string)))", TRUE_FLAGS))
        if self.scale is not None:
            expr = f"bround({expr}, {self.scale})"
        if self.default is not None:
            expr = f"coalesce({expr}, {literal(self.default)})"
        if self.type:
            expr = f"try_cast({expr} AS {self.type})"
        return f"{expr} AS `{self.target}`"


def apply_mapping(df: DataFrame, mappings: Sequence[ColumnMapping]) -> DataFrame:
    """Select one output column per mapping. Unmapped columns are pruned and never read."""
    return df.selectExpr(*(mapping.expression() for mapping in mappings))
