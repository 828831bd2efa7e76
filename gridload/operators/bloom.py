"""Bloom filters that let most rows of a large table skip the shuffle for a join or window.

A filter separates definite non-matches from candidate matches. The caller still joins or ranks the candidates, so
results are exact. The filter is a table of at most `WORDS` rows regardless of key count, so it can always be
broadcast. More keys only raise the false positive rate. The keys must be deterministic across reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 2**20

# Each key sets three bits in one word. The low bits of its hash select the word, and the high bits the bit positions.
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, CAST(shiftright(_hash, {shift}) & 63 AS int))"
    for shift in (40, 46, 52)
)


def _hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)}) AS _hash"


def _split_by_bloom_filter(
    rows: DataFrame, hashes: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    word_index = f"(_hash & {WORDS - 1})"
    bitset = hashes.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"coalesce(bit_or({_BIT_MASK_EXPR}), 0) AS _bits")
    )
    hashed = rows.selectExpr("*", _hash(on))
    might_contain = F.expr(
        f"{word_index} = _word AND (({_BIT_MASK_EXPR}) & ~_bits) = 0"
    )
    return tuple(
        hashed.join(F.broadcast(bitset), might_contain, how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )


def split(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those definitely not in `keys` and candidate matches.

    `rows` must contain the columns of `keys`, with the same types.
    """
    return _split_by_bloom_filter(
        rows, keys.selectExpr(_hash(keys.columns)), keys.columns
    )


def split_duplicate_candidates(
    rows: DataFrame, on: Sequence[str], reference: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key definitely occurs at most once in `reference` and duplicate candidates.

    Only hashes are shuffled.
    """
    return _split_by_bloom_filter(
        rows,
        reference.selectExpr(_hash(on)).groupBy("_hash").count().filter("count > 1"),
        on,
    )
