"""Validation tests: trigger each rule by invalidating one field, and check that the first failing rule is reported."""

from __future__ import annotations

from datetime import date

from gridload.plans import catalogue, exports, rating, validation
from gridload.queries import validation as queries
from gridload.targets import tables
from gridload.targets.parquet import ParquetTarget
from tests.builders import (
    CODES,
    account,
    bill,
    customer,
    make_df,
    collect_as_dict,
    make_meter,
    make_premise,
    collect_sorted_rows,
    make_tariff,
    write_source,
)

CUSTOMER_CASES = [
    (customer(), None),
    (customer(account_status="CLOSED"), None),
    (customer(None), "CUST_MISSING_ID"),
    (customer("  "), "CUST_MISSING_ID"),
    (customer(first_name="\t"), "CUST_MISSING_FIRSTNAME"),
    (customer(first_name=None, customer_type="FARM"), "CUST_MISSING_FIRSTNAME"),
    (customer(last_name=""), "CUST_MISSING_LASTNAME"),
    (customer(account_status=""), "CUST_MISSING_STATUS"),
    (customer(account_status="SUSPENDED"), "CUST_INVALID_STATUS"),
    (customer(account_status="active"), "CUST_INVALID_STATUS"),
    (customer(customer_type=None), "CUST_MISSING_TYPE"),
    (customer(customer_type="GOVERNMENT"), "CUST_INVALID_TYPE"),
]

ACCOUNT_CASES = [
    (account(), None),
    (account(account_status="CLOSED"), None),
    (account(account_status="SUSPENDED"), None),
    (account(None), "ACCT_MISSING_ID"),
    (account(customer_id=None), "ACCT_MISSING_CUST_ID"),
    (account(account_number=" "), "ACCT_MISSING_ACCT_NBR"),
    (account(account_status=None), "ACCT_MISSING_STATUS"),
    (account(account_status="closed"), "ACCT_INVALID_STATUS"),
    (account(rate_class=""), "ACCT_MISSING_RATE_CLASS"),
    (account(open_date=None), "ACCT_MISSING_OPEN_DATE"),
]

BILL_CASES = [
    (bill(), None),
    (
        bill(
            kwh_usage="0",
            bill_end_date=date(2026, 4, 1),
            billing_days=99,
            billing_month="April",
        ),
        None,
    ),
    (bill(None), "USG_MISSING_ID"),
    (bill(energy_account_id=None), "USG_MISSING_EA_ID"),
    (bill(meter_id=""), "USG_MISSING_METER_ID"),
    (bill(billing_month=" "), "USG_MISSING_BILLING_MONTH"),
    (bill(bill_start_date=None), "USG_MISSING_BILL_START"),
    (bill(bill_end_date=None), "USG_MISSING_BILL_END"),
    (bill(bill_end_date=date(2026, 3, 31), kwh_usage="-1"), "USG_BILL_DATE_INVALID"),
    (bill(billing_days=0), "USG_INVALID_BILLING_DAYS"),
    (bill(billing_days=None), "USG_INVALID_BILLING_DAYS"),
    (bill(kwh_usage=None), "USG_MISSING_KWH"),
    (bill(kwh_usage="-1"), "USG_NEGATIVE_KWH"),
    (bill(peak_demand_kw="-5"), "USG_NEGATIVE_KW"),
    (bill(rate_plan=""), "USG_MISSING_RATE_PLAN"),
    (bill(rate_plan="home"), "USG_MISSING_FIXED_RATE"),
    (bill(rate_plan="FIXED ONLY"), "USG_MISSING_ENERGY_RATE"),
    (bill(rate_plan="UNTAXED"), "USG_NULL_TOTAL_BILLED"),
    (bill(rate_plan="CREDIT"), "USG_NEGATIVE_TOTAL_BILLED"),
]

TARIFFS = [
    *CODES,
    make_tariff(11, "FIXED ONLY", {"fixed": 1}),
    make_tariff(12, "UNTAXED", {"fixed": 1, "energy": 1}),
    make_tariff(13, "CREDIT", {"fixed": 1, "energy": -1, "tax": 0}),
]


def assert_validation_results(spark, table, cases, validator):
    """Assert each case's error code, identifying rows by `created_at` because no rule reads it."""
    rows = [
        {**row, "created_at": row["created_at"].replace(minute=i)}
        for i, (row, _) in enumerate(cases)
    ]
    results = collect_sorted_rows(
        validator(make_df(spark, table, rows)),
        "created_at",
        "error_code",
        "error_message IS NOT NULL",
    )
    assert [result[1:] for result in results] == [
        (code, code is not None) for _, code in cases
    ]


def test_customer_rules(spark):
    assert_validation_results(
        spark,
        "utility_customer",
        CUSTOMER_CASES,
        lambda df: validation.validate_customers(exports.with_customer_attributes(df)),
    )


def test_blank_full_name_is_rejected(spark):
    customers_df = exports.with_customer_attributes(
        make_df(spark, "utility_customer", [customer()])
    ).replace("ADA QUILL", " ")
    assert collect_sorted_rows(
        validation.validate_customers(customers_df), "error_code"
    ) == [("CUST_MISSING_FULLNAME",)]


def test_account_rules(spark):
    assert_validation_results(
        spark, "energy_account", ACCOUNT_CASES, validation.validate_accounts
    )


def test_usage_rules(spark):
    codes_df = make_df(spark, "code_value", TARIFFS)
    assert_validation_results(
        spark,
        "monthly_usage",
        BILL_CASES,
        lambda df: validation.validate_usage(rating.build_usage_export(df, codes_df)),
    )


def test_cases_cover_every_rule():
    covered_codes = {
        code for _, code in (*CUSTOMER_CASES, *ACCOUNT_CASES, *BILL_CASES)
    } | {"CUST_MISSING_FULLNAME"}
    assert covered_codes - {None} == {
        rule.code
        for rule in (
            *validation.CUSTOMER_RULES,
            *validation.ACCOUNT_RULES,
            *validation.USAGE_RULES,
        )
    }


def test_each_row_is_written_to_exactly_one_verdict_partition(spark, tmp_path):
    source_dir = write_source(
        tmp_path / "source",
        {"utility_customer": [customer("ok"), customer("bad", last_name="")]},
    )
    queries.validate_customers(spark, source_dir, str(tmp_path / "out"))
    rows_by_verdict = {
        verdict: collect_sorted_rows(
            spark.read.parquet(str(tmp_path / f"out/verdict={verdict}")), "customer_id"
        )
        for verdict in ("accepted", "rejected")
    }
    assert rows_by_verdict == {"accepted": [("ok",)], "rejected": [("bad",)]}


def test_rule_catalogue_repairs_rows_with_warnings_and_logs_errors_separately(
    spark, tmp_path
):
    rows_by_table = {
        "premise": [
            make_premise("adrift", geo_latitude="91", geo_longitude="10"),
            make_premise("abroad", state_code="ON"),
        ],
        "meter": [
            make_meter("zero", multiplier="0"),
            make_meter("dial", meter_type="DIAL", multiplier="40"),
        ],
    }
    allowed_values = catalogue.AllowedValues(meter_types=("AMI", "DIAL"))
    output_dir = tmp_path / "out"
    queries.apply_rule_catalogue(
        spark,
        write_source(tmp_path / "source", rows_by_table),
        str(output_dir),
        allowed=allowed_values,
    )

    def read_partition(table: str, verdict: str):
        return spark.read.parquet(str(output_dir / table / f"verdict={verdict}"))

    assert collect_sorted_rows(
        read_partition("premise", "accepted"),
        "premise_id",
        "geo_latitude",
        "geo_longitude",
    ) == [("adrift", None, None)]
    assert collect_sorted_rows(read_partition("premise", "rejected"), "premise_id") == [
        ("abroad",)
    ]
    assert collect_as_dict(
        read_partition("meter", "accepted"), "meter_id", "multiplier"
    ) == {"zero": 1, "dial": 40}
    log_target = ParquetTarget(spark, str(output_dir))
    assert collect_as_dict(
        log_target.read(tables.ERROR), "source_record_id", "error_code"
    ) == {"abroad": "VAL-PREM-004"}
    assert collect_as_dict(
        log_target.read(tables.WARNING), "source_record_id", "error_code"
    ) == {"adrift": "VAL-PREM-006", "zero": "VAL-MTR-003"}


def test_error_log_is_idempotent(spark, tmp_path):
    # These two IDs are identical once truncated to the log's length limit.
    rows_by_table = {
        "monthly_usage": [bill("U" * 120 + suffix, kwh_usage="-1") for suffix in "12"],
        "code_value": CODES,
    }
    source_dir = write_source(tmp_path / "source", rows_by_table)
    target_dir = str(tmp_path / "target")
    first_run_rows = collect_sorted_rows(
        queries.error_log(spark, source_dir, target_dir), "source_record_id"
    )
    assert first_run_rows == [("U" * 97 + "...",)] * 2
    assert (
        collect_sorted_rows(
            queries.error_log(spark, source_dir, target_dir), "source_record_id"
        )
        == first_run_rows
    )
