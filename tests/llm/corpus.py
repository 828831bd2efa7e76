"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.session import create_local_df

_SYLLABLES = "ka to ri mé nu sa lo ve chi ßo da pe an ing ur".split()

# Edge cases for tokenization, case folding and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Tab\tAND\vother\fspace\r\nkinds",
    "no\N{NO-BREAK SPACE}break \N{EM SPACE} em\x1fsep \x85 nul\x00inside",
    "ÉCOLE école İstanbul \N{KELVIN SIGN}elvin 😀😀 日本語",
    "x" * 5000 + " " + "x" * 4999 + "y",
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random synthetic text in which word trigrams rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def make_numbered_documents_df(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns(
        dict.fromkeys([*names, "row", "fields", "variant", "odd.name"], F.lit("mine"))
    )


def read_sample_rows(
    data_dir: Path, table: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    arrow_table = pq.read_table(
        data_dir / scale / f"{table}.parquet", columns=list(columns)
    )
    return list(zip(*(arrow_table[name].to_pylist() for name in columns), strict=True))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns (default: all) into a dict keyed by the first column, which must be unique."""
    rows = df.select(*columns).collect() if columns else df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows}
