"""Tests for detecting and loading changes that cursor-based extraction misses."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from gridload.jobs import changed_keys, loads
from gridload.jobs.loads import LoadOptions
from gridload.jobs.runs import Counters, Run
from gridload.operators.cursors import Cursor
from gridload.operators.diff import diff_tables
from gridload.plans import changes, drift
from gridload.session import create_local_df
from gridload.targets import tables
from tests.builders import (
    TODAY,
    account,
    utc_timestamp,
    bill,
    billing_account,
    make_contact,
    customer,
    collect_as_dict,
    make_meter,
    make_premise,
    collect_sorted_rows,
    make_source,
)
from tests.scenario import read_export_cursors, run


def test_diff_tables_lists_changed_columns_and_is_null_safe(spark):
    schema = "id string, city string, floor int"
    source_rows = [
        ("same", None, 1),
        ("missing", None, None),
        ("one", "Norby", 1),
        ("both", "", 2),
    ]
    target_rows = [
        ("same", None, 1),
        ("surplus", None, None),
        ("one", "Norby ", 1),
        ("both", None, None),
    ]
    diff_df = diff_tables(
        *(create_local_df(spark, rows, schema) for rows in (source_rows, target_rows)),
        ["id"],
        ["city", "floor"],
    )
    assert collect_sorted_rows(diff_df) == [
        ("both", "DIFFERENT", "city,floor"),
        ("missing", "MISSING", None),
        ("one", "DIFFERENT", "city"),
        ("surplus", "SURPLUS", None),
    ]


@pytest.mark.parametrize("hours", [0, -1])
def test_non_positive_lookback_leaves_cursor_unchanged(hours):
    assert Cursor(utc_timestamp(9), "U9").rewound(timedelta(hours=hours)) == Cursor(
        utc_timestamp(9), "U9"
    )


def test_late_arriving_change_is_reported_as_drift_until_lookback_load(
    spark, target, scratch
):
    customers = [customer("C1"), customer("C2", updated_at=utc_timestamp(10))]
    accounts = [account("A1", "C1"), account("A2", "C2")]
    loads.daily_load(
        make_source(spark, utility_customer=customers, energy_account=accounts),
        target,
        run(1),
    )
    initial_cursors = read_export_cursors(target)

    customers.append(customer("C1", last_name="Reed", updated_at=utc_timestamp(9)))
    accounts.append(account("A3", "C1", updated_at=utc_timestamp(9)))
    source = make_source(spark, utility_customer=customers, energy_account=accounts)
    loadable = drift.loadable_rows(source, TODAY, scratch)
    loads.daily_load(source, target, run(2))
    assert collect_sorted_rows(
        drift.detect_account_drift(loadable, drift.get_current_target_rows(target))
    ) == [
        ("tgt_customer", "C1", "DIFFERENT", "last_name,full_name_normalized"),
        ("tgt_energy_account", "A3", "MISSING", None),
    ]

    loads.daily_load(source, target, run(3), LoadOptions(lookback=timedelta(days=1)))
    assert (
        collect_sorted_rows(
            drift.detect_account_drift(loadable, drift.get_current_target_rows(target))
        )
        == []
    )
    assert read_export_cursors(target) == initial_cursors


def test_loading_only_late_arriving_rows_leaves_cursor_unchanged(spark, target):
    options = LoadOptions(constrained=False, lookback=timedelta(days=2))
    bills = [bill("on time", updated_at=utc_timestamp(10))]
    loads.monthly_load(make_source(spark, monthly_usage=bills), target, run(1), options)

    bills += [
        bill("on time", kwh_usage="-1", updated_at=utc_timestamp(11)),
        bill("late", updated_at=utc_timestamp(8)),
        bill("too late"),
    ]
    loads.monthly_load(make_source(spark, monthly_usage=bills), target, run(2), options)
    assert collect_as_dict(target.read(tables.USAGE), "usage_id", "etl_run_id") == {
        "on time": 1,
        "late": 2,
    }
    assert read_export_cursors(target)[-1] == Cursor(utc_timestamp(10), "on time")


def test_row_expires_on_day_after_end_date(spark):
    since = date(2026, 5, 15)
    source = make_source(
        spark,
        energy_account=[account("A1"), account("A2")],
        customer_contact=[make_contact(end_date=since)],
        billing_account=[
            billing_account("ended before", "A3", end_date=since - timedelta(days=1)),
            billing_account("ends today", "A3", end_date=TODAY),
            billing_account("reopened", "A3", end_date=since),
            billing_account("reopened", "A3", updated_at=utc_timestamp(2)),
        ],
        premise=[make_premise("P1", "A2")],
        meter=[
            make_meter(removal_date=TODAY - timedelta(days=1)),
            make_meter("M2", "unknown", removal_date=since),
        ],
    )
    assert collect_sorted_rows(
        changes.get_accounts_with_expired_rows(source, since, TODAY)
    ) == [
        ("A1", True, False, False, False),
        ("A2", True, False, False, True),
    ]


def test_older_billing_account_becomes_current_when_newer_expires_without_update(
    spark, target
):
    end_date = date(2026, 5, 20)
    expiring_account = billing_account(
        "B2", effective_date=date(2026, 1, 1), end_date=end_date
    )
    source = make_source(
        spark,
        utility_customer=[customer()],
        energy_account=[account()],
        billing_account=[billing_account(), expiring_account],
    )
    changed_keys.daily_load_by_changed_keys(source, target, Run(1, end_date))

    _, step = changed_keys.daily_load_by_changed_keys(
        source, target, Run(2, TODAY), LoadOptions(lapsed_since=end_date)
    )
    assert step.counters == Counters(1, updated=1)
    assert collect_as_dict(
        target.read(tables.BILLING), "billing_account_id", "is_current"
    ) == {"B1": 1, "B2": 0}
