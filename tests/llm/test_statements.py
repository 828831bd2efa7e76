"""Tests for cross-document queries, compared with reference SQL that checks every shingle or window."""

from __future__ import annotations

import duckdb
import pytest

from gridload.llm import queries, statements


@pytest.mark.parametrize(
    ("query", "statement", "finding"),
    [
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL, "NOT kept"),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL, "n_removed > 0"),
        (
            queries.benchmark_contamination,
            statements.BENCHMARK_CONTAMINATION_SQL,
            "contaminated",
        ),
    ],
    ids=["near duplicates", "repeated passages", "contamination"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement, finding):
    sample_dir = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(str(sample_dir / f"{table}.parquet")).create_view(
                table
            )
        reference = connection.sql(statement)
        expected_columns = reference.columns
        expected_rows = reference.fetchall()
    result_df = query(spark, str(sample_dir))
    assert result_df.columns == expected_columns
    assert sorted(result_df.collect()) == sorted(expected_rows)
    assert not result_df.filter(finding).isEmpty()
