"""Tests for retrying previously rejected records."""

from __future__ import annotations

from gridload.jobs import loads, retry
from gridload.jobs.entities import CUSTOMERS
from gridload.jobs.runs import Counters
from gridload.targets import tables
from tests.builders import (
    CODES,
    account,
    utc_timestamp,
    bill,
    customer,
    collect_as_dict,
    collect_sorted_rows,
    make_source,
    make_tariff,
)
from tests.scenario import read_export_cursors, run


def test_retry_loads_rejects_older_than_cursor_after_dependency_is_fixed(spark, target):
    rows_by_table = {
        "utility_customer": [customer("C1", last_name=""), customer("C2")],
        "energy_account": [account("A1", "C1"), account("A2", "C2")],
        "monthly_usage": [
            bill("U1", "A1"),
            bill("U2", "A2", "2026-02", rate_plan="NEW"),
            bill("U3", "A2", "2026-03", kwh_usage="-1"),
            bill("U4", "A2"),
        ],
        "code_value": [*CODES],
    }
    loads.initial_load(make_source(spark, **rows_by_table), target, run(1))
    initial_cursors = read_export_cursors(target)

    rows_by_table["utility_customer"].append(
        customer("C1", updated_at=utc_timestamp(20))
    )
    rows_by_table["code_value"].append(
        make_tariff(9, "NEW", {"fixed": 1, "energy": 1, "tax": 0})
    )
    steps = retry.retry_rejects(make_source(spark, **rows_by_table), target, run(2))

    assert [step.counters for step in steps] == [
        Counters(1, 1),
        Counters(1, 1),
        Counters(3, 2, rejected=1),
    ]
    assert collect_as_dict(target.read(tables.USAGE), "usage_id", "etl_run_id") == {
        "U1": 2,
        "U2": 2,
        "U4": 1,
    }
    assert collect_sorted_rows(
        target.read(tables.ERROR).filter("run_id = 2"), "source_record_id"
    ) == [("U3",)]
    assert read_export_cursors(target) == initial_cursors


def test_reject_stays_open_until_record_is_loaded_or_removed_from_source(
    spark, target, scratch
):
    long_id = "C" * 150
    first_batch = [
        customer("spoilt"),
        *(customer(key, last_name="") for key in ("fixed", "gone", long_id)),
    ]
    loads.initial_load(
        make_source(spark, utility_customer=first_batch),
        target,
        run(1),
        entities=[CUSTOMERS],
    )
    second_batch = [customer("spoilt", last_name=""), customer("fixed")]
    loads.initial_load(
        make_source(spark, utility_customer=second_batch),
        target,
        run(2),
        entities=[CUSTOMERS],
    )

    current_source = make_source(
        spark, utility_customer=[*second_batch, customer(long_id)]
    )
    assert collect_sorted_rows(
        retry.open_rejects(CUSTOMERS, current_source, target, scratch)
    ) == [(long_id,), ("spoilt",)]
