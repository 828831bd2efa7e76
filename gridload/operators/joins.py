"""Many-to-one joins that handle skewed join keys.

One landlord can own a third of the accounts, and one account a third of the bills. Adaptive query execution
(AQE) splits a skewed key across tasks, but only if both sides of the join read directly from a shuffle.
A parent table that has just been deduplicated on its id is already partitioned by it and skips the shuffle,
which silently disables skew handling. `lookup_join` works around this.

This module uses no broadcast hints. Spark broadcasts a side when it knows its size is below
`spark.sql.autoBroadcastJoinThreshold`, and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from gridload.operators import bloom


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup_join(
    df: DataFrame, parents: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `parents`, which has one row per key.

    A hash of the key is added to the join keys. It doesn't affect matches, but no existing partitioning
    covers it, so both sides are shuffled and AQE can split the hot key. The hash comes first because
    hashes sort faster than ids with a common prefix.
    """
    join_keys = _as_list(on)
    key_hash = f"hash({', '.join(join_keys)}) AS _key_hash"
    joined = df.selectExpr("*", key_hash).join(
        parents.selectExpr("*", key_hash), ["_key_hash", *join_keys], how
    )
    return joined.drop("_key_hash")


def filter_by_keys(
    df: DataFrame, keys: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in `keys`."""
    return lookup_join(df, keys.select(*_as_list(on)).distinct(), on, "left_semi")


def get_orphan_rows(
    df: DataFrame, parents: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows with no matching key in `parents`, including rows with a null key."""
    return lookup_join(df, parents.select(*_as_list(on)).distinct(), on, "left_anti")


def with_parent_flag(
    df: DataFrame, parents: DataFrame, on: str | Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether the row's key exists in `parents`."""
    parent_keys = (
        parents.select(*_as_list(on)).distinct().selectExpr("*", "true AS _known")
    )
    return lookup_join(df, parent_keys, on).selectExpr(
        *df.columns, f"_known IS NOT NULL AS {flag_column}"
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would automatically broadcast `df`, based on the size of its source files."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def should_use_bloom_filter(keys: DataFrame, df: DataFrame) -> bool:
    """Return whether `keys` has the same types as the key columns of `df` and at most half their estimated size."""
    df_keys = df.select(*keys.columns)
    return df_keys.dtypes == keys.dtypes and 2 * _estimate_size_bytes(
        keys
    ) <= _estimate_size_bytes(df_keys)


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return a superset of the `stored` rows whose key exists in `batch`.

    An outer join can't broadcast its preserved side, so looking up a small batch in a large table would
    shuffle the whole table. A semi-join can broadcast the batch keys and drop non-matching rows during the scan.
    A Bloom filter does the same when there are too many keys to broadcast. If the table is small or the batch
    is of similar size, prefiltering has no benefit and all rows are returned.
    """
    if can_broadcast(stored):
        return stored
    keys = batch.selectExpr(*_as_list(on))
    if can_broadcast(keys):
        return stored.join(keys, _as_list(on), "left_semi")
    return (
        bloom.split(stored, keys)[1]
        if should_use_bloom_filter(keys, stored)
        else stored
    )


def exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `df` with `keys`. Both may be read twice, so they should be staged tables or plain scans.

    If there are too many keys to broadcast and a Bloom filter applies, only its candidate matches are shuffled.
    """
    if can_broadcast(keys) or not should_use_bloom_filter(keys, df):
        return df.join(keys, keys.columns, "left_anti")
    unmatched, candidates = bloom.split(df, keys)
    return candidates.join(keys, keys.columns, "left_anti").unionByName(unmatched)


def with_child_counts(
    parents: DataFrame, children: DataFrame, on: str, count_column: str
) -> DataFrame:
    """Add `count_column` with each parent's child count (0 if none). Children are aggregated before the join."""
    counts = children.groupBy(on).count().withColumnRenamed("count", "_children")
    return parents.join(counts, on, "left").selectExpr(
        *parents.columns, f"coalesce(_children, 0) AS {count_column}"
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name. If `fill_missing` is set, missing columns are filled with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )
