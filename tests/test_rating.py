"""Tests for tariff parsing and bill calculation, exact to the cent."""

from __future__ import annotations

from decimal import Decimal

from gridload.plans import rating
from gridload.queries import audits
from tests.builders import (
    utc_timestamp,
    bill,
    make_df,
    collect_as_dict,
    collect_sorted_rows,
    make_tariff,
    write_source,
)

TARIFFS = [
    make_tariff(
        1, "HOME", {"fixed": 8.5, "energy": 0.115, "demand": None, "tax": 0.08}
    ),
    make_tariff(2, "PEAK", {"fixed": 8.5, "energy": 0.115, "demand": 3.5, "tax": 0.08}),
    make_tariff(3, "UNTAXED", {"fixed": 8.5, "energy": 0.115}),
    make_tariff(
        4, "WITHDRAWN", {"fixed": 8.5, "energy": 0.115, "tax": 0.08}, is_active=False
    ),
    make_tariff(
        5,
        "DEAR",
        {
            "fixed": 99999999.99,
            "energy": 9999.999999,
            "demand": 9999.999999,
            "tax": 9999.999999,
        },
    ),
]

# Each case pairs a bill with its expected energy charge, demand charge, subtotal, tax and total ("-" means null).
BILL_CASES = [
    (bill("ordinary"), "57.50 0.00 66.00 5.28 71.28"),
    (
        bill("with demand", rate_plan="PEAK", peak_demand_kw="5"),
        "57.50 17.50 83.50 6.68 90.18",
    ),
    (bill("demand without a rate", peak_demand_kw="5"), "57.50 0.00 66.00 5.28 71.28"),
    (bill("rounded at each step", kwh_usage="850.5"), "97.81 0.00 106.31 8.50 114.81"),
    (bill("vacant", kwh_usage="0"), "0.00 0.00 8.50 0.68 9.18"),
    (bill("negative", kwh_usage="-50"), "-5.75 0.00 2.75 0.22 2.97"),
    (bill("half a cent", kwh_usage="3"), "0.35 0.00 8.85 0.71 9.56"),
    (bill("minus half a cent", kwh_usage="-3"), "-0.35 0.00 8.15 0.65 8.80"),
    (
        bill("adjusted kWh aren't billed", kwh_adjusted="900"),
        "57.50 0.00 66.00 5.28 71.28",
    ),
    (bill("no tax rate", rate_plan="UNTAXED"), "57.50 0.00 66.00 - -"),
    (bill("withdrawn tariff", rate_plan="WITHDRAWN"), "- 0.00 - - -"),
    (
        bill(
            "largest possible",
            rate_plan="DEAR",
            kwh_usage="999999999.999",
            peak_demand_kw="9999999.999",
        ),
        "9999999998990.00 99999999980.00 10100099998969.99 101000999979599800.00 101011100079598769.99",
    ),
]


def test_calculates_bill_charges(spark):
    rated_df = rating.build_usage_export(
        make_df(spark, "monthly_usage", [row for row, _ in BILL_CASES]),
        make_df(spark, "code_value", TARIFFS),
    )
    charges_expr = f"array({', '.join(list(rating.CHARGES.values())[1:])})"
    assert collect_as_dict(rated_df, "usage_id", charges_expr) == {
        row["usage_id"]: [
            None if amount == "-" else Decimal(amount) for amount in amounts.split()
        ]
        for row, amounts in BILL_CASES
    }


VALID_TARIFF_JSON = '{"fixed": 1, "energy": 2, "tax": 0}'
MALFORMED = [
    *(
        VALID_TARIFF_JSON + suffix
        for suffix in (
            "]",
            "] junk",
            "}",
            " junk",
            ", 1",
            ', "more": 1',
            VALID_TARIFF_JSON,
        )
    ),
    *(
        f"{VALID_TARIFF_JSON[:-1]}, {duplicate}}}"
        for duplicate in ('"fixed": 9', '"note": 1, "note": 2')
    ),
]


def test_audit_reports_all_malformed_tariffs(spark, tmp_path):
    tariffs = [
        make_tariff(i, text, text, code_label="A plan")
        for i, text in enumerate([VALID_TARIFF_JSON, *MALFORMED])
    ]
    failures_df = audits.check_rate_plans(
        spark, write_source(tmp_path, {"code_value": tariffs})
    ).filter("status = 'FAIL'")
    assert set(collect_sorted_rows(failures_df, "offending_rows")) == {
        (len(MALFORMED),)
    }


def test_parses_valid_rates_and_returns_null_for_invalid_rates(spark):
    expected = {
        '{"fixed": 8.50}': "8.50",
        '{"fixed": "8.50"}': "8.50",
        '{"fixed": -0.05}': "-0.05",
        '{"fixed": 12.125}': "12.13",
        '{"fixed": 1e2}': "100",
        '{"fixed": null}': None,
        '{"fixed": "N/A"}': None,
        '{"fixed": true}': None,
        '{"Fixed": 1}': None,
        '{"notes": {"fixed": 1}}': None,
        '{"fixed": 100000000}': None,
        '[{"fixed": 1}]': None,
        '{"fixed": 1': None,
        '"text"': None,
        "": None,
        ' {"fixed": 1}\n': "1",
        **dict.fromkeys(MALFORMED),
    }
    rate_plans_df = rating.get_active_rate_plans(
        make_df(
            spark,
            "code_value",
            [make_tariff(i, text, text) for i, text in enumerate(expected)],
        )
    )
    assert collect_as_dict(rate_plans_df, "rate_plan", "fixed_rate") == {
        text: rate and Decimal(rate) for text, rate in expected.items()
    }


def test_duplicate_tariff_does_not_duplicate_bills(spark):
    duplicate_tariffs = [
        TARIFFS[0],
        make_tariff(
            9, "HOME", {"fixed": 1, "energy": 0, "tax": 0}, updated_at=utc_timestamp(9)
        ),
    ]
    rated_df = rating.build_usage_export(
        make_df(spark, "monthly_usage", [bill()]),
        make_df(spark, "code_value", duplicate_tariffs),
    )
    assert collect_sorted_rows(rated_df, "calc_total_billed") == [(1,)]


def test_estimated_status_takes_precedence_over_corrected(spark):
    rows = [
        bill("1", read_type="ESTIMATED", is_correction=True),
        bill("2", is_correction=True),
        bill("3", read_type=None, is_correction=None),
    ]
    rated_df = rating.build_usage_export(
        make_df(spark, "monthly_usage", rows), make_df(spark, "code_value", TARIFFS)
    )
    assert collect_as_dict(rated_df, "usage_id", "usage_quality_status") == {
        "1": "ESTIMATED",
        "2": "CORRECTED",
        "3": "ACTUAL",
    }
