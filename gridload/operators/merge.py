"""Key-based merges as DataFrame transformations over stored rows and incoming changes. None of them deletes rows.

Keys must be unique and non-null on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.operators.joins import prefilter_by_keys


def upsert(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Return `stored` with matching rows updated from `changes` and new keys inserted.

    Nulls overwrite stored values. Updates preserve the `insert_only` columns and any columns missing from `changes`.
    For a small set of changes, unaffected stored rows are only scanned and never shuffled.
    """
    upserts = preserve_stored_values(
        changes,
        prefilter_by_keys(stored, changes, key),
        key,
        get_preserved_columns(stored, changes, insert_only),
    )
    return (
        get_new_rows(changes, stored, key)
        .selectExpr(*stored.columns)
        .union(upserts.selectExpr(*stored.columns))
    )


def overlay(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Compute the result of `upsert` with one full outer join, for changes that affect a large share of stored rows."""
    change_columns = changes.columns
    preserved_columns = get_preserved_columns(stored, changes, insert_only)
    value_columns = [name for name in stored.columns if name not in key]
    previous = stored.selectExpr(
        *key, "true AS _stored", *(f"{name} AS stored_{name}" for name in value_columns)
    )

    def build_merge_expr(name: str) -> str:
        use_stored = "_stored" if name in preserved_columns else "_changed IS NULL"
        return f"IF({use_stored}, stored_{name}, {name if name in change_columns else 'NULL'}) AS {name}"

    joined = previous.join(
        changes.selectExpr("*", "true AS _changed"), list(key), "full"
    )
    return joined.selectExpr(
        *(name if name in key else build_merge_expr(name) for name in stored.columns)
    )


def get_preserved_columns(
    stored: DataFrame, changes: DataFrame, insert_only: Sequence[str]
) -> list[str]:
    """Return the stored columns that an update does not modify."""
    updated_columns = set(changes.columns) - set(insert_only)
    return [column for column in stored.columns if column not in updated_columns]


def preserve_stored_values(
    changes: DataFrame, stored: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `changes` with `columns` set to their stored values. New keys keep their own values, or null if absent."""
    if not columns:
        return changes
    change_columns = changes.columns
    return with_stored_values(changes, stored, key, columns).selectExpr(
        *(name for name in change_columns if name not in columns),
        *(
            f"IF(is_stored, stored_{name}, {name if name in change_columns else 'NULL'}) AS {name}"
            for name in columns
        ),
    )


def with_stored_values(
    changes: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add an `is_stored` flag and the stored value of each of `columns` as `stored_<column>`."""
    previous = stored.selectExpr(
        *key, "true AS _stored", *(f"{column} AS stored_{column}" for column in columns)
    )
    joined = changes.join(previous, list(key), "left")
    return joined.selectExpr("*", "_stored IS NOT NULL AS is_stored").drop("_stored")


def select_stored_values(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the values added by `with_stored_values` under their original column names.

    The columns must be non-nullable, since rows with a null are dropped as unmatched.
    """
    return changes.selectExpr(
        *(f"stored_{column} AS {column}" for column in columns)
    ).dropna()


def classify_changes(
    changes: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    version_columns: Sequence[str] = (),
    update_if: Literal["newer", "different"] = "newer",
    remember: Sequence[str] = (),
) -> DataFrame:
    """Add an `action` column: INSERTED for a new key, otherwise UPDATED.

    If `version_columns` are given, an update is SKIPPED unless its version is strictly newer than the stored one
    or different from it, depending on `update_if`; nulls sort lowest. The stored values of `version_columns` and
    `remember` are added by `with_stored_values`.
    """
    new_version = ", ".join(version_columns)
    old_version = ", ".join(f"stored_{column}" for column in version_columns)
    should_update = (
        f"struct({new_version}) {'>' if update_if == 'newer' else '<>'} struct({old_version})"
        if version_columns
        else "true"
    )
    return with_stored_values(
        changes, stored, key, [*version_columns, *remember]
    ).selectExpr(
        "*",
        f"CASE WHEN NOT is_stored THEN 'INSERTED' WHEN {should_update} THEN 'UPDATED' ELSE 'SKIPPED' END AS action",
    )


def filter_upserts(classified: DataFrame) -> DataFrame:
    """Return the changes classified as inserts or updates."""
    return classified.filter("action IN ('INSERTED', 'UPDATED')")


def get_new_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `stored`, i.e. the rows an insert-only merge would add."""
    return incoming.join(stored.select(*key), list(key), "left_anti")


def fill_nulls(df: DataFrame, column: str, fill_expr: str) -> DataFrame:
    """Fill nulls in a column from a SQL expression, adding the column if it is missing."""
    return df.withColumn(
        column,
        F.expr(
            f"coalesce({column}, {fill_expr})" if column in df.columns else fill_expr
        ),
    )
