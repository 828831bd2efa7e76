"""Tests for loads into an existing target: output, idempotency and failure recovery."""

from __future__ import annotations

import shutil
from datetime import UTC, date, datetime

import pytest

from gridload.jobs import billing_month, catch_up, changed_keys, dimensions, loads
from gridload.jobs.entities import ACCOUNTS, CUSTOMERS
from gridload.jobs.loads import LoadOptions
from gridload.jobs.runs import (
    Counters,
    CursorUpdate,
    LoadFailedError,
    Run,
    advance_cursors,
    next_run_id,
)
from gridload.jobs.steps import RejectLimits, TooManyRejectsError
from gridload.operators.checks import run_checks
from gridload.operators.cursors import Cursor
from gridload.plans import history, integrity, watermarks
from gridload.session import create_local_df
from gridload.sources.source import Source
from gridload.targets import tables
from gridload.targets.parquet import ParquetTarget
from tests.builders import (
    TODAY,
    account,
    utc_timestamp,
    bill,
    customer,
    collect_as_dict,
    make_meter,
    make_premise,
    collect_sorted_rows,
    make_source,
    write_source,
)
from tests.dirty_source import DirtySource
from tests.failures import Crash, CrashingTarget, LossyTarget
from tests.scenario import (
    BUSINESS_TABLES,
    LAST_LOAD,
    SOURCE_ROWS,
    AUDIT_COLUMNS,
    snapshot_business_state,
    read_export_cursors,
    run,
)


@pytest.fixture(scope="module")
def source(spark) -> Source:
    return make_source(spark, **SOURCE_ROWS)


@pytest.fixture(scope="module")
def seeded(spark, source, tmp_path_factory) -> ParquetTarget:
    """Return a target after the initial load. Tests that write must use a copy."""
    target = ParquetTarget(spark, str(tmp_path_factory.mktemp("seeded")))
    loads.initial_load(source.before(LAST_LOAD), target, run(1))
    return target


def copy_target(target: ParquetTarget, dest_dir) -> ParquetTarget:
    return ParquetTarget(
        target.spark, str(shutil.copytree(target.folder, dest_dir / "copy"))
    )


@pytest.fixture(scope="module")
def current(source, seeded, tmp_path_factory) -> ParquetTarget:
    """Return a copy of the seeded target after one daily and one monthly load."""
    target = copy_target(seeded, tmp_path_factory.mktemp("current"))
    loads.daily_load(source, target, run(2))
    loads.monthly_load(source, target, run(3))
    return target


def test_rejection_cascades_to_child_records(seeded):
    assert collect_as_dict(
        seeded.read(tables.ERROR), "source_record_id", "error_code"
    ) == {
        "C2": "CUST_MISSING_LASTNAME",
        "A2": "NO_PARENT",
        "U3": "NO_PARENT",
    }
    assert "secret" not in str(collect_sorted_rows(seeded.read(tables.ERROR))).lower()


def test_load_populates_defaults_and_audit_columns(seeded):
    audit_values = (
        1,
        utc_timestamp(1, month=6),
        utc_timestamp(1, month=6),
        utc_timestamp(1, month=6),
    )
    assert (
        collect_sorted_rows(
            seeded.read(tables.CUSTOMER), "preferred_language", *AUDIT_COLUMNS
        )
        == [("EN", *audit_values)] * 2
    )
    assert collect_sorted_rows(
        seeded.read(tables.BILLING),
        "payment_method",
        "auto_pay_enrolled",
        "effective_date",
        "is_current",
    ) == [("PAPER_BILL", 0, date(2026, 6, 1), 1)]


def test_each_run_is_recorded_and_reconciled(current):
    assert collect_sorted_rows(
        current.read(tables.RUN), "run_id", "job_type", "status", *history.COUNTERS
    ) == [
        (1, "INITIAL", "COMPLETED", 9, 6, 0, 0, 3),
        (2, "DAILY", "COMPLETED", 6, 2, 2, 0, 2),
        # U3 was rejected by the first run and sorts after that run's last written row, so it is read again.
        (3, "MONTHLY", "COMPLETED", 4, 1, 1, 0, 2),
    ]
    recon_rows = collect_sorted_rows(
        current.read(tables.RECONCILIATION), "run_id", "target_value", "status"
    )
    assert recon_rows == [(1, 2, "PASS")] * 3 + [
        (2, 1, "PASS"),
        (2, 3, "PASS"),
        (3, 2, "PASS"),
    ]
    assert next_run_id(current) == 4


def test_customer_with_rejected_update_remains_valid_parent(current):
    assert collect_as_dict(
        current.read(tables.CUSTOMER), "customer_id", "etl_run_id"
    ) == {"C1": 1, "C3": 1, "C4": 2}
    assert collect_sorted_rows(
        current.read(tables.ACCOUNT),
        "energy_account_id",
        "account_status",
        "created_at",
        "updated_at",
    ) == [
        ("A1", "ACTIVE", run(1).load_ts, run(2).load_ts),
        ("A3", "INACTIVE", run(1).load_ts, run(2).load_ts),
        ("A4", "ACTIVE", run(2).load_ts, run(2).load_ts),
    ]


def test_valid_correction_moves_bill_and_rejected_correction_is_not_applied(current):
    assert collect_sorted_rows(
        current.read(tables.USAGE),
        "usage_id",
        "billing_month",
        "peak_demand_kw",
        "kwh_usage",
    ) == [
        ("U1", "2026-02", None, 500),
        ("U2", "2026-04", None, 500),
        ("U4", "2026-04", None, 500),
    ]


def test_cursors_advance_to_last_written_row(current):
    assert read_export_cursors(current) == [
        Cursor(utc_timestamp(21), "C4"),
        Cursor(utc_timestamp(21), "A4"),
        Cursor(utc_timestamp(21), "U4"),
    ]


def test_table_summary_counts_active_and_inactive_rows(current):
    summary = {
        name: metrics
        for name, *metrics in collect_sorted_rows(
            integrity.summarize_target_tables(current)
        )
    }
    assert summary["tgt_energy_account"] == [3, 2, 1, 2]
    assert summary["tgt_monthly_usage"] == [3, None, None, 3]
    assert "tgt_customer_contact" not in summary


def get_integrity_issues(target) -> dict:
    return collect_as_dict(
        run_checks(integrity.TARGET_CHECKS, target).filter("status <> 'PASS'"),
        "check_id",
        "status",
    )


def test_loads_satisfy_constraints_and_violations_are_detected(
    spark, current, tmp_path
):
    assert get_integrity_issues(current) == {"CURRENT-METER": "WARN"}
    target = copy_target(current, tmp_path)
    schema = "energy_account_id string, customer_id string, account_number string"
    target.upsert(
        tables.ACCOUNT, create_local_df(spark, [("A9", "C9", "N-A1")], schema)
    )
    assert get_integrity_issues(target) == {
        "CURRENT-METER": "WARN",
        "PARENT-ACCOUNT": "FAIL",
        "UNIQUE-ACCOUNT": "FAIL",
    }


def test_retire_option_deactivates_superseded_rows(source, seeded, tmp_path):
    target = copy_target(seeded, tmp_path)
    loads.daily_load(source, target, run(2), LoadOptions(retire=True))
    meters = collect_sorted_rows(
        target.read(tables.METER),
        "meter_id",
        "is_active",
        "removal_date",
        "replaced_by",
    )
    assert meters == [("M1", 0, TODAY, "M2"), ("M2", 1, None, None)]


def test_initial_load_is_idempotent(source, seeded, tmp_path):
    target = copy_target(seeded, tmp_path)
    steps = loads.initial_load(source.before(LAST_LOAD), target, run(2))
    assert [step.counters.inserted for step in steps] == [0, 0, 0]
    assert snapshot_business_state(target) == snapshot_business_state(seeded)


def test_load_without_valid_changes_preserves_business_state(source, current, tmp_path):
    target = copy_target(current, tmp_path)
    steps = [
        *loads.daily_load(source, target, run(4)),
        *loads.monthly_load(source, target, run(5)),
    ]
    assert [step.counters for step in steps] == [
        Counters(),
        Counters(1, rejected=1),
        Counters(1, rejected=1),
    ]
    assert snapshot_business_state(target) == snapshot_business_state(current)


@pytest.mark.parametrize(
    "dies_at", [tables.METER, tables.WATERMARK], ids=lambda table: table.name
)
def test_next_daily_load_recovers_from_crash(
    source, seeded, current, tmp_path, dies_at
):
    target = copy_target(seeded, tmp_path)
    with pytest.raises(Crash):
        loads.daily_load(source, CrashingTarget(target, dies_at), run(2))
    assert read_export_cursors(target) == read_export_cursors(seeded)

    loads.daily_load(source, target, run(3))
    recovered_state = snapshot_business_state(target)
    expected_state = snapshot_business_state(current)
    assert [recovered_state[table.name] for table in BUSINESS_TABLES[:-1]] == [
        expected_state[table.name] for table in BUSINESS_TABLES[:-1]
    ]
    assert recovered_state["cursors"][:2] == expected_state["cursors"][:2]
    assert collect_sorted_rows(
        target.read(tables.RUN), "run_id", "status", "error_summary"
    )[1:] == [(2, "FAILED", "Crash"), (3, "COMPLETED", None)]


def test_row_loss_fails_load_before_cursor_advances(source, target):
    lossy_target = LossyTarget(target, tables.CUSTOMER, "customer_id = 'C1'")
    with pytest.raises(LoadFailedError, match="TGT_CUSTOMER lacks 1 of 2"):
        loads.initial_load(source, lossy_target, run(1), entities=[CUSTOMERS])
    assert collect_sorted_rows(
        target.read(tables.RECONCILIATION), "source_value", "target_value", "status"
    ) == [(2, 1, "FAIL")]
    assert collect_sorted_rows(target.read(tables.RUN), "status") == [("FAILED",)]
    assert collect_sorted_rows(target.read(tables.WATERMARK)) == []


def test_step_over_reject_limit_logs_rejects_and_loads_no_rows(source, target):
    with pytest.raises(TooManyRejectsError):
        loads.initial_load(
            source, target, run(1), LoadOptions(RejectLimits(max_count=1)), [CUSTOMERS]
        )
    assert collect_sorted_rows(target.read(tables.ERROR), "source_record_id") == [
        ("C2",),
        ("C3",),
    ]
    assert (
        collect_sorted_rows(target.read(tables.CUSTOMER))
        == collect_sorted_rows(target.read(tables.WATERMARK))
        == []
    )
    assert collect_sorted_rows(target.read(tables.RUN), "status", "error_summary") == [
        ("FAILED", "Step customers rejected 2 of 4 rows")
    ]


def test_reject_limits_allow_values_at_threshold():
    limits = RejectLimits(max_count=100, max_pct=5)
    assert [limits.over_count(Counters(2000, rejected=n)) for n in (100, 101)] == [
        False,
        True,
    ]
    assert [limits.over_pct(Counters(2000, rejected=n)) for n in (100, 101)] == [
        False,
        True,
    ]
    assert not limits.over_pct(Counters()) and not RejectLimits().over_count(
        Counters(9, rejected=9)
    )


def test_only_completed_runs_advance_cursors(target):
    cursor_updates = {
        watermarks.USAGE_CURSOR: CursorUpdate(Cursor(utc_timestamp(9), "U9"), 1),
        watermarks.CUSTOMER_CURSOR: CursorUpdate(None, 0),
    }
    assert advance_cursors(target, run(1), cursor_updates, "FAILED") == []
    assert advance_cursors(target, run(2), cursor_updates, "COMPLETED") == [
        watermarks.USAGE_CURSOR
    ]
    assert read_export_cursors(target) == [
        Cursor(),
        Cursor(),
        Cursor(utc_timestamp(9), "U9"),
    ]


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory) -> Source:
    return Source.parquet(
        spark, write_source(tmp_path_factory.mktemp("dirty"), DirtySource(7).tables())
    )


def test_table_cursors_detect_deactivation_missed_by_export_cursor(spark, target):
    rows = {
        "utility_customer": [customer()],
        "energy_account": [account(), account("A2")],
        "premise": [make_premise()],
        "meter": [make_meter()],
    }
    changed_keys.daily_load_by_changed_keys(make_source(spark, **rows), target, run(1))

    rows["meter"].append(make_meter(is_active=False, updated_at=utc_timestamp(20)))
    updated_source = make_source(spark, **rows)
    assert (
        collect_sorted_rows(
            ACCOUNTS.extract(updated_source, TODAY, Cursor(utc_timestamp(1), "A2"))
        )
        == []
    )
    counters = [
        changed_keys.daily_load_by_changed_keys(updated_source, target, run(n))[
            -1
        ].counters
        for n in (2, 3)
    ]
    assert counters == [Counters(1, updated=1), Counters()]
    meters = collect_sorted_rows(
        target.read(tables.METER), "is_active", "removal_date", "close_reason"
    )
    assert meters == [(0, TODAY, "DEACTIVATED")]


def test_load_billing_month_preserves_other_months_and_unchanged_bills(spark, target):
    parents = {
        "energy_account": [account(), account("A2"), account("A3")],
        "premise": [make_premise()],
        "meter": [make_meter()],
    }
    mismatched_readings = {"prev_meter_reading": "0", "curr_meter_reading": "499"}
    bills = [bill("April"), bill("moved", "A3")]
    bills += [
        bill("first", "A1", "2026-05"),
        bill("misread", "A2", "2026-05", **mismatched_readings),
    ]
    dimensions.upsert_accounts(
        make_source(spark, utility_customer=[customer()], **parents), target, run(1)
    )
    billing_month.load_billing_month(
        make_source(spark, monthly_usage=bills, **parents), target, run(1), "2026-04"
    )
    billing_month.load_billing_month(
        make_source(spark, monthly_usage=bills, **parents), target, run(2)
    )

    bills += [
        bill("second", "A1", "2026-05", updated_at=utc_timestamp(9)),
        bill("moved", "A3", "2026-05", updated_at=utc_timestamp(9)),
    ]
    billing_month.load_billing_month(
        make_source(spark, monthly_usage=bills, **parents), target, run(3)
    )
    run_id_by_bill = collect_as_dict(
        target.read(tables.USAGE), "usage_id", "etl_run_id"
    )
    assert run_id_by_bill == {"April": 1, "first": 2, "misread": 2, "moved": 3}
    assert collect_sorted_rows(
        target.read(tables.ERROR), "source_record_id", "error_code"
    ) == [("second", "DUPLICATE_KEY")]
    assert collect_sorted_rows(
        target.read(tables.WARNING), "run_id", "source_record_id"
    ) == [(2, "misread"), (3, "misread")]
    assert collect_sorted_rows(target.read(tables.RUN), *history.COUNTERS)[-1] == (
        4,
        0,
        1,
        2,
        1,
    )
    assert (
        collect_sorted_rows(
            target.read(tables.RECONCILIATION).filter("run_id = 3"), "status"
        )
        == [("PASS",)] * 9
    )


def test_catch_up_matches_sequential_monthly_loads(spark, dirty, tmp_path):
    load_times = [
        datetime(2025, 12, 1, 6, tzinfo=UTC),
        utc_timestamp(1, 6, 3),
        utc_timestamp(2, 0, 3),
        utc_timestamp(15),
        utc_timestamp(2, 6, 6),
    ]
    sequential_target, catch_up_target = (
        ParquetTarget(spark, str(tmp_path / name)) for name in ("in_turn", "at_once")
    )
    for run_id, load_ts in enumerate(load_times, start=1):
        loads.monthly_load(
            dirty.before(load_ts),
            sequential_target,
            Run(run_id, load_ts.date(), load_ts),
            LoadOptions(constrained=False),
        )
    catch_up.catch_up_monthly_loads(
        dirty, catch_up_target, load_times[:1], first_run_id=1
    )
    last_result = catch_up.catch_up_monthly_loads(
        dirty, catch_up_target, load_times[1:], first_run_id=2
    )[-1]

    for table in (tables.USAGE, tables.ERROR):
        assert collect_sorted_rows(catch_up_target.read(table)) == collect_sorted_rows(
            sequential_target.read(table)
        )
    assert collect_sorted_rows(
        catch_up_target.read(tables.RUN), "run_id", *history.COUNTERS
    ) == collect_sorted_rows(
        sequential_target.read(tables.RUN), "run_id", *history.COUNTERS
    )
    assert read_export_cursors(catch_up_target) == read_export_cursors(
        sequential_target
    )
    assert [
        (last_result.target_rows, last_result.target_billed)
    ] == collect_sorted_rows(
        sequential_target.read(tables.USAGE), "count(*)", "sum(total_billed)"
    )
