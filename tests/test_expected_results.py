"""Tests for comparing queries with their DuckDB reference SQL, on the sample data and on a dirty source."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor, wait

import pyarrow as pa
import pytest

from gridload.queries.expected import list_queries_with_expected_sql
from gridload.queries.registry import all_queries
from tests.builders import write_source
from tests.comparison import assert_same_rows
from tests.dirty_source import DirtySource

# The results of these queries can't be expressed in SQL; other tests cover them.
QUERIES_WITHOUT_EXPECTED_SQL = {
    "estimate_missing_bills",
    "flag_implausible_reads",
    "standing_target_cycle",
}


@pytest.fixture(scope="module", params=["sample", "dirty"])
def source_dir(request, spark, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    seed = int(os.environ.get("DIRTY_SEED", "1"))
    return write_source(tmp_path_factory.mktemp("dirty"), DirtySource(seed).tables())


@pytest.fixture(scope="module")
def results(request, spark, source_dir):
    """Run the selected queries concurrently, since at this data size each spends most of its time waiting."""
    queries = all_queries()
    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    )

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, source_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        # Submit in reverse order because the load cycle is listed last and takes longest.
        futures = {
            name: pool.submit(run_query, name) for name in reversed(selected_names)
        }
        wait(futures.values())
    return futures


def test_every_query_has_expected_sql():
    assert set(all_queries()) - QUERIES_WITHOUT_EXPECTED_SQL == set(
        list_queries_with_expected_sql()
    )


@pytest.mark.parametrize("values", [[1], [1, 2, 2], [1, 3], [1, None]])
def test_comparison_detects_mismatched_rows(values, data_dir):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"n": values}),
            str(data_dir / "sf0.001"),
            "SELECT unnest([1, 2]) AS n",
        )
