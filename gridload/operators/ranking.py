"""Skew-resistant ranking and row numbering that avoid shuffling a whole key or table to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.scratch import checkpoint
from gridload.session import create_local_df

# Enough salts for a hot key to spread evenly over the shuffle partitions, however many the cluster uses.
SALTS_PER_PARTITION = 16

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def descending(columns: Sequence[str]) -> list[str]:
    """Return descending sort expressions for `columns`, with nulls last."""
    return [f"{column} DESC" for column in columns]


def _row_number_expr(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key, ordered by `version_columns`. Nulls rank lowest.

    Spark keeps one candidate per key in every map task before it shuffles, so a hot key with a third of
    all rows costs no more than any other.
    """
    return (
        df.selectExpr(
            "*", f"{_row_number_expr(keys, descending(version_columns))} AS _rank"
        )
        .filter("_rank = 1")
        .drop("_rank")
    )


def flag_first_per_key(
    df: DataFrame,
    output_column: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_id: str,
    eligible: str = "true",
) -> DataFrame:
    """Add a boolean `output_column` that is true for the first eligible row of each key.

    All rows are retained, so none can be dropped before the shuffle as in `get_latest_per_key`. To avoid skew,
    each key is salted and ranked in two stages: only the top row of each salt bucket goes to the same task.
    """
    num_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_keys = [*keys, "_eligible", f"pmod(xxhash64({row_id}), {num_salts})"]
    final_keys = [*keys, "_finalist", f"IF(_finalist, NULL, {row_id})"]
    return (
        df.selectExpr("*", f"({eligible}) IS TRUE AS _eligible")
        .selectExpr(
            "*",
            f"_eligible AND {_row_number_expr(salted_keys, order_by)} = 1 AS _finalist",
        )
        .selectExpr(
            "*",
            f"_finalist AND {_row_number_expr(final_keys, order_by)} = 1 AS {output_column}",
        )
        .drop("_eligible", "_finalist")
    )


def with_row_number(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[str],
    start: int = 1,
    ascending: bool = True,
) -> DataFrame:
    """Add consecutive row numbers as `output_column`, sorted by `order_by`, which must have no ties.

    Each range partition is numbered independently and offset by the row counts of the preceding partitions.
    The data is checkpointed first because range boundaries are sampled and would differ if recomputed.
    The result stays sorted across partitions.
    """
    sort_columns = [
        F.asc(column) if ascending else F.desc(column) for column in order_by
    ]
    partitioned_df = checkpoint(
        df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _position",
        )
    )
    partition_sizes = dict(sorted(partitioned_df.groupBy("_range").count().collect()))
    offsets = zip(
        partition_sizes,
        accumulate(partition_sizes.values(), initial=start),
        strict=False,
    )
    offsets_df = F.broadcast(
        create_local_df(df.sparkSession, offsets, "_range int, _offset bigint")
    )
    return partitioned_df.join(offsets_df, "_range").selectExpr(
        *df.columns,
        f"_offset + (_position & {2**_POSITION_BITS - 1}) AS {output_column}",
    )


def with_pagination(df: DataFrame, index_expr: str, page_size: int) -> DataFrame:
    """Add a 0-based `page_number` and a 1-based `page_position`, derived from a 0-based row index."""
    return df.selectExpr(
        "*",
        f"({index_expr}) DIV {page_size} AS page_number",
        f"CAST(({index_expr}) % {page_size} + 1 AS int) AS page_position",
    )
