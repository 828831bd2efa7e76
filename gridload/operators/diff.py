"""Comparing two tables row by row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridload.functions.sql import literal


def differences(
    wanted: DataFrame, stored: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One row per key on which the tables disagree. Each must have one row per key, and no null key.

    `finding` is MISSING or SURPLUS for a key that `stored` lacks or has alone, and else DIFFERENT, with the
    names of the `differing_columns`; null equals null. No value is shown, so the result holds no personal data.
    """

    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.selectExpr(*key, f"struct({', '.join(columns)}) AS {name}")

    paired = packed(wanted, "wanted").join(packed(stored, "stored"), list(key), "full")
    finding = "CASE WHEN stored IS NULL THEN 'MISSING' WHEN wanted IS NULL THEN 'SURPLUS' ELSE 'DIFFERENT' END"
    names = ", ".join(
        f"IF(wanted.{column} <=> stored.{column}, NULL, {literal(column)})"
        for column in columns
    )
    return paired.filter("wanted IS DISTINCT FROM stored").selectExpr(
        *key,
        f"{finding} AS finding",
        f"IF(wanted IS NULL OR stored IS NULL, NULL, concat_ws(',', {names})) AS differing_columns",
    )
