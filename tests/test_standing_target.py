"""Tests for consecutive loads into the same target with default options. All data is synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from gridload.jobs import (
    all_entities,
    billing_month,
    catch_up,
    changed_keys,
    dimensions,
    loads,
    retry,
)
from gridload.jobs.entities import CUSTOMERS
from gridload.jobs.loads import LoadOptions
from gridload.jobs.runs import Counters, LoadFailedError
from gridload.plans import drift, integrity, widths
from gridload.targets import tables
from tests.builders import (
    CODES,
    TODAY,
    account,
    utc_timestamp,
    bill,
    billing_account,
    code,
    make_contact,
    customer,
    make_df,
    collect_as_dict,
    make_meter,
    make_premise,
    collect_sorted_rows,
    make_source,
)
from tests.failures import LossyTarget
from tests.scenario import LAST_LOAD, AUDIT_COLUMNS, run


def test_target_passes_integrity_checks_after_each_load_type(spark, target, scratch):
    later_update = {"updated_at": utc_timestamp(20)}
    source = make_source(
        spark,
        utility_customer=[
            *(customer(name) for name in ("deleted", "spoilt", "kept")),
            customer("refused", last_name=""),
            customer("deleted", deleted_flag="Y", **later_update),
            customer("spoilt", deleted_flag="Y", last_name="", **later_update),
        ],
        customer_contact=[make_contact("K1", "deleted", updated_at=utc_timestamp(21))],
        energy_account=[
            *(account(name, name) for name in ("deleted", "kept", "refused")),
            account("deleted", "deleted", deleted_flag="Y", **later_update),
        ],
        premise=[make_premise("P1", "kept")],
        meter=[make_meter()],
        monthly_usage=[
            bill("first", "kept"),
            bill("second", "kept", **later_update),
            bill("orphan", "unknown", **later_update),
            bill("May", "kept", "2026-05", **later_update),
            bill("refused May", "refused", "2026-05", **later_update),
        ],
    )
    steps = [
        lambda: loads.initial_load(source.before(LAST_LOAD), target, run(1)),
        lambda: dimensions.apply_delete_flags(source, target, run(2)),
        lambda: loads.daily_load(source, target, run(3)),
        lambda: changed_keys.daily_load_by_changed_keys(source, target, run(4)),
        lambda: billing_month.load_billing_month(source, target, run(5)),
        lambda: catch_up.catch_up_sequentially(
            source, target, [run(6).load_ts], first_run_id=6
        ),
        lambda: retry.retry_rejects(source, target, run(7)),
    ]
    for step in steps:
        step()
        assert (
            collect_sorted_rows(
                integrity.verify_target(target, integrity.TARGET_CHECKS).filter(
                    "status <> 'PASS'"
                )
            )
            == []
        )

    is_active_by_customer = collect_as_dict(
        target.read(tables.CUSTOMER), "customer_id", "is_active"
    )
    assert is_active_by_customer == {"deleted": 0, "spoilt": 0, "kept": 1}
    assert collect_as_dict(
        target.read(tables.ACCOUNT), "energy_account_id", "is_active"
    ) == {"deleted": 0, "kept": 1}
    assert collect_sorted_rows(target.read(tables.USAGE), "usage_id") == [
        ("May",),
        ("first",),
    ]
    assert collect_sorted_rows(target.read(tables.RUN), "run_id", "status") == [
        (run_id, "COMPLETED") for run_id in range(1, 8)
    ]


def test_soft_delete_does_not_close_open_reject(spark, target, scratch):
    dimensions.upsert_customers(
        make_source(spark, utility_customer=[customer()]), target, run(1)
    )
    invalid_source = make_source(
        spark, utility_customer=[customer(last_name="", deleted_flag="Y")]
    )
    loads.initial_load(invalid_source, target, run(2), entities=[CUSTOMERS])
    dimensions.apply_delete_flags(invalid_source, target, run(3))
    assert collect_sorted_rows(target.read(tables.CUSTOMER), "deletion_reason") == [
        ("SOURCE_DELETED",)
    ]
    assert collect_sorted_rows(
        retry.open_rejects(CUSTOMERS, invalid_source, target, scratch)
    ) == [("C1",)]


def test_changed_keys_load_applies_only_changes_after_full_load(spark, target, scratch):
    past_end_date = {"end_date": date(2025, 1, 1)}
    rows_by_table = {
        "utility_customer": [customer(), customer("idle", account_status="INACTIVE")],
        "customer_contact": [make_contact(contact_value="no address")],
        "energy_account": [account()],
        "billing_account": [billing_account(), billing_account("old", **past_end_date)],
        "premise": [
            make_premise(),
            make_premise("off the globe", geo_latitude="91", **past_end_date),
            make_premise("A wide", state_code="VTX", **past_end_date),
        ],
        "meter": [make_meter(multiplier="0"), make_meter("A stranded", "A wide")],
        "monthly_usage": [bill()],
    }
    all_entities.load_all_entities(make_source(spark, **rows_by_table), target, run(1))
    initial_state = {
        entity.name: collect_sorted_rows(target.read(entity.table).drop(*AUDIT_COLUMNS))
        for entity in all_entities.TABLE_ENTITIES
    }
    assert collect_as_dict(
        target.read(tables.BILLING), "billing_account_id", "is_current"
    ) == {"B1": 1, "old": 0}
    assert collect_sorted_rows(target.read(tables.METER), "meter_id", "multiplier") == [
        ("M1", 1)
    ]
    assert collect_as_dict(
        target.read(tables.ERROR), "source_record_id", "error_code"
    ) == {
        "A wide": "VAL-PREM-004",
        "A stranded": "NO_PARENT",
    }
    assert collect_as_dict(
        target.read(tables.WARNING), "source_record_id", "error_code"
    ) == {
        "K1": "VAL-EMAIL-001",
        "off the globe": "VAL-PREM-006",
        "M1": "VAL-MTR-003",
    }
    steps = all_entities.load_all_entities(
        make_source(spark, **rows_by_table), target, run(2)
    )
    assert {
        step.entity.name: collect_sorted_rows(
            target.read(step.entity.table).drop(*AUDIT_COLUMNS)
        )
        for step in steps
    } == initial_state

    later_update = {"updated_at": utc_timestamp(20)}
    removal_date = date(2026, 5, 19)
    rows_by_table["meter"].append(
        make_meter(is_active=False, removal_date=removal_date, **later_update)
    )
    rows_by_table["utility_customer"].append(customer("new", **later_update))
    rows_by_table["energy_account"].append(account("A2", "new", **later_update))
    relabelled_code = code(
        1, "ACCT_STATUS", "ACTIVE", code_label="Live", **later_update
    )
    source = make_source(
        spark, **rows_by_table, code_value=[relabelled_code, *CODES[1:]]
    )
    steps = changed_keys.daily_load_by_changed_keys(source, target, run(3))
    assert [step.counters for step in steps] == [Counters(2, inserted=1, updated=1)] * 2
    assert collect_sorted_rows(
        target.read(tables.METER), "is_active", "removal_date", "close_reason"
    ) == [(0, removal_date, "ENDED")]
    assert (
        collect_as_dict(
            target.read(tables.CUSTOMER), "customer_id", "account_status_label"
        )["C1"]
        == "Live"
    )
    assert (
        collect_sorted_rows(
            drift.detect_account_drift(
                drift.loadable_rows(source, TODAY, scratch),
                drift.get_current_target_rows(target),
            )
        )
        == []
    )


def test_load_quarantines_rows_exceeding_column_widths(spark, target):
    customers = [
        customer("fits", name_suffix="é" * 20),
        customer("padded", name_suffix="Secret".ljust(21)),
    ]
    options = LoadOptions(widths=widths.TARGET_WIDTHS)
    loads.initial_load(
        make_source(spark, utility_customer=customers),
        target,
        run(1),
        options,
        [CUSTOMERS],
    )
    assert collect_sorted_rows(target.read(tables.CUSTOMER), "customer_id") == [
        ("fits",)
    ]
    assert collect_as_dict(
        target.read(tables.ERROR), "source_record_id", "error_code"
    ) == {"padded": "TOO_LONG"}
    assert "Secret" not in str(collect_sorted_rows(target.read(tables.ERROR)))


def test_integer_width_is_digit_count(spark):
    bills_df = make_df(
        spark,
        "monthly_usage",
        [bill(str(days), billing_days=days) for days in (-999, 1000, -(2**31), None)],
    )
    assert collect_as_dict(
        widths.find_width_violations(bills_df, "usage_id"), "record_id", "actual_length"
    ) == {
        "1000": 4,
        "-2147483648": 10,
    }


def test_monthly_load_fails_reconciliation_when_rows_are_lost(spark, target):
    source = make_source(spark, monthly_usage=[bill("U1"), bill("U2", "A2", "2026-03")])
    lossy_target = LossyTarget(target, tables.USAGE, "usage_id = 'U2'")
    options = LoadOptions(constrained=False, balance=True)
    with pytest.raises(LoadFailedError, match="3 monthly measures don't balance"):
        loads.monthly_load(source, lossy_target, run(1), options)
    assert collect_sorted_rows(
        target.read(tables.RECONCILIATION).filter("status = 'FAIL'"),
        "entity_name",
        "recon_metric",
    ) == [
        ("TGT_MONTHLY_USAGE", "OVERALL"),
        *(
            ("TGT_MONTHLY_USAGE/2026-03", metric)
            for metric in ("COUNT", "KWH", "TOTAL")
        ),
    ]
    assert collect_sorted_rows(target.read(tables.WATERMARK)) == []
