"""Tests for current record selection and the exports that depend on it."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from gridload.functions.dates import EPOCH
from gridload.plans import billing, exports, service
from gridload.sources.schemas import BUSINESS_SCHEMAS, SENSITIVE_COLUMNS
from gridload.sources.source import Source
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

YESTERDAY = TODAY - timedelta(days=1)
TOMORROW = TODAY + timedelta(days=1)


def test_customer_export_applies_contact_selection_rules(spark):
    recent_date = date(2025, 1, 1)
    contacts = [
        make_contact("K1", "tie"),
        make_contact("K2", "tie"),
        make_contact("K3", "ends today", end_date=TODAY),
        make_contact("K4", "ended"),
        make_contact("K5", "ended", effective_date=recent_date, end_date=YESTERDAY),
        make_contact("K6", "future", effective_date=TOMORROW),
        make_contact("K7", "future"),
        make_contact("K8", "demoted"),
        make_contact("K8", "demoted", is_primary=None, updated_at=utc_timestamp(2)),
    ]
    expected = {
        "tie": "K2",
        "ends today": "K3",
        "ended": "K4",
        "future": "K6",
        "demoted": None,
        "alone": None,
    }
    source = make_source(
        spark, utility_customer=map(customer, expected), customer_contact=contacts
    )
    assert (
        collect_as_dict(
            exports.build_customer_export(source, TODAY),
            "customer_id",
            "substring_index(email_address, '@', 1)",
        )
        == expected
    )


def test_account_export_requires_only_matching_customer(spark):
    source = make_source(
        spark,
        utility_customer=[customer(updated_at=None)],
        energy_account=[account(updated_at=None), account("A2", "nobody")],
    )
    export_df = exports.account_export(source, TODAY)
    assert collect_sorted_rows(
        export_df,
        "energy_account_id",
        "full_address",
        "meter_id",
        "record_effective_ts",
    ) == [("A1", None, None, EPOCH)]


def test_current_meter_does_not_fall_back_to_another_premise(spark):
    source = make_source(
        spark,
        energy_account=[account()],
        billing_account=[
            billing_account("started"),
            billing_account("next", effective_date=TOMORROW),
        ],
        premise=[
            make_premise("old"),
            make_premise("new", effective_date=date(2024, 1, 1)),
        ],
        meter=[
            make_meter("elsewhere", "old"),
            make_meter("removed", "new", removal_date=YESTERDAY),
            make_meter("off", "new", is_active=False),
        ],
    )
    assert collect_sorted_rows(service.get_current_service_ids(source, TODAY)) == [
        ("A1", "next", "started", "new", None)
    ]


@pytest.mark.parametrize(
    "changed",
    [
        "utility_customer",
        "customer_contact",
        "energy_account",
        "billing_account",
        "premise",
        "meter",
    ],
)
def test_update_to_any_joined_row_advances_export_timestamp(spark, changed):
    rows = {
        "utility_customer": customer(),
        "customer_contact": make_contact(contact_type="PHONE"),
        "energy_account": account(),
        "billing_account": billing_account(),
        "premise": make_premise(),
        "meter": make_meter(),
    }
    rows[changed]["updated_at"] = utc_timestamp(20)
    export_df = exports.account_export(
        make_source(spark, **{table: [row] for table, row in rows.items()}), TODAY
    )
    assert collect_sorted_rows(export_df, "record_effective_ts") == [
        (utc_timestamp(20),)
    ]


def test_month_filter_uses_latest_version_of_each_bill(spark):
    rows = [
        bill("stayed"),
        bill("stayed", updated_at=utc_timestamp(2)),
        bill("left", updated_at=None),
        bill("left", billing_month="2026-03"),
        bill("came", billing_month="2026-03", updated_at=None),
        bill("came"),
        bill("returned"),
        bill("returned", billing_month="2026-03", updated_at=utc_timestamp(2)),
        bill("returned", updated_at=utc_timestamp(3)),
        bill("undated", updated_at=None),
    ]
    april_usage_df = billing.get_usage_for_month(
        make_source(spark, monthly_usage=rows), "2026-04"
    )
    assert collect_as_dict(april_usage_df, "usage_id", "updated_at") == {
        "stayed": utc_timestamp(2),
        "came": utc_timestamp(1),
        "returned": utc_timestamp(3),
        "undated": None,
    }


def test_sensitive_columns_are_never_read(spark, data_dir):
    sample_dir = str(data_dir / "sf0.001")
    assert set(SENSITIVE_COLUMNS) <= set(
        spark.read.parquet(f"{sample_dir}/utility_customer.parquet").columns
    )
    source = Source.parquet(spark, sample_dir)
    assert not set(SENSITIVE_COLUMNS) & {
        column for table in BUSINESS_SCHEMAS for column in source.rows(table).columns
    }
