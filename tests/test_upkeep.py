"""Tests for maintenance merges, repairs and audits, including their idempotency."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import pytest

from gridload.jobs import dimensions, posted_usage, reports
from gridload.operators.checks import Check
from gridload.operators.rules import filter_valid_rows
from gridload.plans import (
    audits,
    history,
    profiles,
    reconciliation,
    records,
    repairs,
    validation,
)
from gridload.sources.source import Source, resolve_table_path
from gridload.targets import tables
from tests.builders import (
    CODES,
    TODAY,
    account,
    utc_timestamp,
    bill,
    make_contact,
    customer,
    make_df,
    collect_as_dict,
    make_meter,
    collect_sorted_rows,
    make_source,
    write_source,
)
from tests.dirty_source import DirtySource
from tests.scenario import LAST_LOAD, run


def read_run_counters(target) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_rows(
            target.read(tables.RUN), "run_id", *history.COUNTERS
        )
    ]


def test_merge_corrections_applies_only_newer_rows_and_is_idempotent(spark, target):
    posted_usage.store_bills(
        make_df(spark, "monthly_usage", [bill("U1", "A1"), bill("U2", "A2")]),
        target,
        run(1),
    )
    corrections_df = make_df(
        spark,
        "monthly_usage",
        [
            bill("newer", "A1", updated_at=utc_timestamp(2)),
            bill("tied", "A2"),
            bill("first", "A3"),
        ],
    )
    for run_id in (2, 3):
        posted_usage.merge_corrections(corrections_df, target, run(run_id))
    stored_rows = collect_sorted_rows(
        target.read(tables.ACCOUNT_BILL), "usage_id", "correction_flag", "etl_run_id"
    )
    assert stored_rows == [("U2", 0, 1), ("first", 0, 2), ("newer", 1, 2)]
    assert read_run_counters(target) == [(3, 1, 1, 1, 0), (3, 0, 0, 3, 0)]


def test_backfill_fills_only_nulls_and_is_idempotent(spark, target, scratch):
    bills = [
        bill("null", total_billed=None),
        bill("wrong", total_billed="1"),
        bill("odd", rate_plan="?", total_billed=None),
    ]
    target.upsert(
        tables.POSTED_USAGE.without("rate_attributes"),
        make_df(spark, "monthly_usage", bills),
    )
    codes_df = make_df(spark, "code_value", CODES)
    assert [
        posted_usage.backfill_usage(codes_df, target, scratch).count() for _ in range(2)
    ] == [2, 0]

    stored_df = target.read(tables.POSTED_USAGE)
    assert collect_as_dict(stored_df, "usage_id", "total_billed") == {
        "null": Decimal("71.28"),
        "wrong": 1,
        "odd": None,
    }
    rate_attributes = collect_as_dict(stored_df, "usage_id", "rate_attributes")
    assert json.loads(rate_attributes["wrong"]) == {
        "fixed": 8.5,
        "energy": 0.115,
        "demand": None,
        "tax": 0.08,
    }
    assert rate_attributes["odd"] is None


def test_incremental_load_appends_surrogate_keys_without_rewriting_existing_keys(
    spark, target
):
    posted_usage.assign_usage_keys(
        make_df(spark, "monthly_usage", [bill("b"), bill("d")]), target, load_number=1
    )
    posted_usage.assign_usage_keys(
        make_df(spark, "monthly_usage", map(bill, "abc")), target, load_number=2
    )
    assert collect_as_dict(target.read(tables.USAGE_KEY), "usage_id", "usage_key") == {
        "b": 1,
        "d": 2,
        "a": 3,
        "c": 4,
    }
    assert target.superseded(tables.USAGE_KEY) == []


def test_load_codes_inserts_placeholder_for_unknown_code_once(spark, target):
    source = make_source(
        spark, utility_customer=[customer(), customer("C2", account_status="ACT")]
    )
    for run_id in (1, 2):
        dimensions.load_codes(source, target, run(run_id))
    assert collect_sorted_rows(
        target.read(tables.CODE).filter("is_placeholder = 1"), "code", "etl_run_id"
    ) == [("ACT", 1)]
    assert read_run_counters(target) == [(5, 5, 0, 0, 0), (4, 0, 4, 0, 0)]


def test_contact_values_are_excluded_from_logs(spark, target):
    contacts = [
        make_contact("good"),
        make_contact("bad", contact_value="secret"),
        make_contact("stray", "C9", contact_value="secret"),
    ]
    dimensions.load_contacts(
        make_source(spark, utility_customer=[customer()], customer_contact=contacts),
        target,
        run(1),
    )
    stored_values = collect_as_dict(
        target.read(tables.CONTACT), "contact_id", "contact_value"
    )
    assert stored_values == {"good": "good@mail.example", "bad": "secret"}
    logs_df = target.read(tables.ERROR).union(target.read(tables.WARNING))
    assert collect_as_dict(logs_df, "source_record_id", "error_code") == {
        "bad": "VAL-EMAIL-001",
        "stray": "VAL-FK-001",
    }
    assert "secret" not in str(collect_sorted_rows(logs_df))
    assert read_run_counters(target) == [(3, 2, 0, 0, 1)]


def test_soft_deletes_affect_only_existing_rows_and_are_reversible(spark, target):
    def make_flagged_source(deleted_flag: str, day: int) -> Source:
        overrides = {"deleted_flag": deleted_flag, "updated_at": utc_timestamp(day)}
        invalid_customer = customer("C3", last_name="", **overrides)
        return make_source(
            spark,
            utility_customer=[
                customer(**overrides),
                customer("C2", account_status="INACTIVE", **overrides),
                invalid_customer,
            ],
        )

    def read_customer_state() -> list[tuple]:
        return collect_sorted_rows(
            target.read(tables.CUSTOMER), "customer_id", "is_active", "deleted_at"
        )

    dimensions.upsert_customers(make_flagged_source("N", 1), target, run(1))
    dimensions.apply_delete_flags(make_flagged_source("Y", 2), target, run(2))
    dimensions.apply_delete_flags(make_flagged_source("Y", 3), target, run(3))
    assert read_customer_state() == [
        ("C1", 0, utc_timestamp(2)),
        ("C2", 0, utc_timestamp(2)),
    ]
    dimensions.apply_delete_flags(make_flagged_source("N", 4), target, run(4))
    assert read_customer_state() == [("C1", 1, None), ("C2", 0, None)]


def test_meter_repair_plan_resolves_all_incomplete_swaps(spark):
    removal_fields = {"is_active": False, "removal_date": TODAY}
    meters_df = make_df(
        spark,
        "meter",
        [
            make_meter("M1", "P1", **removal_fields),
            make_meter("M2", "P1", **removal_fields),
            make_meter("M3", "P2", **removal_fields),
        ],
    )
    plan_df = repairs.build_meter_repair_plan(meters_df, TODAY)
    assert collect_as_dict(plan_df, "meter_id", "replaces_meter_id") == {
        "MTR-D1R-REPAIR-0001": "M2",
        "MTR-D1R-REPAIR-0002": "M3",
    }
    assert (
        collect_sorted_rows(
            repairs.find_incomplete_meter_swaps(
                meters_df.unionByName(plan_df, allowMissingColumns=True), TODAY
            )
        )
        == []
    )


def test_usage_drift_totals_match_reconciliation_differences(spark):
    source = make_source(spark, **DirtySource(5).tables())
    current_df = validation.judged_usage(source)
    loaded_df = records.build_usage_records(
        filter_valid_rows(validation.judged_usage(source.before(LAST_LOAD)))
    )
    measures_df = reconciliation.reconcile_measures(
        filter_valid_rows(current_df), loaded_df
    )
    total_exprs = (
        f"sum(difference) FILTER (WHERE measure = '{measure}') AS {measure}"
        for measure in ("KWH", "TOTAL")
    )
    drift_df = reconciliation.detect_usage_drift(current_df, loaded_df)
    assert collect_sorted_rows(
        drift_df, "sum(kwh_gap)", "sum(billed_gap)"
    ) == collect_sorted_rows(measures_df, *total_exprs)


def test_bill_missing_from_source_is_reported_as_drift(spark):
    loaded_df = records.build_usage_records(
        validation.judged_usage(
            make_source(spark, monthly_usage=[bill("U1"), bill("U2")])
        )
    )
    drift_df = reconciliation.detect_usage_drift(
        validation.judged_usage(make_source(spark, monthly_usage=[bill("U1")])),
        loaded_df,
    )
    assert collect_sorted_rows(drift_df, "usage_id", "finding", "kwh_gap") == [
        ("U2", "NOT_IN_SOURCE", -500)
    ]


def test_unreadable_table_fails_only_its_own_checks(spark, tmp_path):
    source_dir = write_source(
        tmp_path / "source",
        {"utility_customer": [customer()], "energy_account": [account()]},
    )
    # Simulate a corrupt Parquet file.
    Path(resolve_table_path(source_dir, "meter")).write_text("no Parquet file")
    report_df = reports.write_acceptance_report(
        Source.parquet(spark, source_dir),
        TODAY,
        audits.ORPHAN_CHECKS,
        str(tmp_path / "out"),
    )
    failed_checks = collect_as_dict(
        report_df.filter("status = 'FAIL'"), "check_id", "offending_rows"
    )
    assert failed_checks == {"V-RI-005": None, "TALLY-OVERALL": None}
    assert collect_as_dict(report_df, "check_id", "offending_rows")["TALLY-PASS"] == 5


def test_acceptance_report_propagates_cluster_failures(spark, tmp_path):
    failing_check = Check(
        "X",
        "Fails in a task",
        lambda *_: spark.range(1).filter("raise_error('executor lost') IS NULL"),
    )
    with pytest.raises(Exception, match="executor lost"):
        reports.write_acceptance_report(
            make_source(spark), TODAY, [failing_check], str(tmp_path / "out")
        )


def test_source_profile_reports_file_sizes(spark, tmp_path):
    source_dir = write_source(tmp_path, {"meter": [make_meter()]})
    sizes = collect_as_dict(
        profiles.profile_source_tables(spark, source_dir), "table_name", "size_bytes"
    )
    assert len(sizes) == 8
    assert sizes == {
        table: Path(resolve_table_path(source_dir, table)).stat().st_size
        for table in sizes
    }
