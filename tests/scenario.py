"""A small synthetic utility dataset with updates and invalid records, plus helpers for comparing load results."""

from __future__ import annotations

from datetime import date

from gridload.jobs.runs import Run
from gridload.operators.cursors import Cursor
from gridload.plans import watermarks
from gridload.targets import tables
from tests.builders import (
    TODAY,
    account,
    utc_timestamp,
    bill,
    billing_account,
    make_contact,
    customer,
    make_meter,
    make_premise,
    collect_sorted_rows,
)

BUSINESS_TABLES = (
    tables.CUSTOMER,
    tables.ACCOUNT,
    tables.BILLING,
    tables.PREMISE,
    tables.METER,
    tables.USAGE,
)
AUDIT_COLUMNS = ("etl_run_id", "etl_load_ts", "created_at", "updated_at")

LAST_LOAD = utc_timestamp(15)

SOURCE_ROWS = {
    "utility_customer": [
        customer("C1"),
        customer("C2", last_name="", first_name="Secret"),
        customer("C3"),
        customer("C3", account_status="???", updated_at=utc_timestamp(20)),
        customer("C4", updated_at=utc_timestamp(21)),
    ],
    "customer_contact": [
        make_contact("K1", "C1"),
        make_contact("K2", "C2", contact_value="secret@mail.example"),
    ],
    "energy_account": [
        account("A1", "C1"),
        account("A2", "C2"),
        account("A3", "C3"),
        account("A3", "C3", account_status="CLOSED", updated_at=utc_timestamp(20)),
        account("A4", "C4", updated_at=utc_timestamp(21)),
        account("A5", "C4", account_number="N-A1", updated_at=utc_timestamp(22)),
    ],
    "billing_account": [billing_account("B1", "A1")],
    "premise": [make_premise("P1", "A1")],
    "meter": [
        make_meter("M1", "P1"),
        make_meter(
            "M2",
            "P1",
            install_date=date(2026, 5, 20),
            meter_type=None,
            updated_at=utc_timestamp(20),
        ),
    ],
    "monthly_usage": [
        bill("U1", "A1", "2026-03", peak_demand_kw="5"),
        bill("U1", "A1", "2026-02", is_correction=True, updated_at=utc_timestamp(20)),
        bill("U2", "A1"),
        bill("U2", "A1", kwh_usage="-1", updated_at=utc_timestamp(25)),
        bill("U3", "A2"),
        bill("U4", "A4", updated_at=utc_timestamp(21)),
    ],
}


def run(run_id: int) -> Run:
    return Run(run_id, TODAY, utc_timestamp(run_id, month=6))


def snapshot_business_state(target) -> dict:
    """Return the business rows (without audit columns) and cursors, which must not depend on the number of runs."""
    state = {
        table.name: collect_sorted_rows(target.read(table).drop(*AUDIT_COLUMNS))
        for table in BUSINESS_TABLES
    }
    return {**state, "cursors": read_export_cursors(target)}


def read_export_cursors(target) -> list[Cursor]:
    return list(
        watermarks.read_cursors(
            target.read(tables.WATERMARK), watermarks.EXPORT_CURSORS
        ).values()
    )
