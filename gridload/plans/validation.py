"""Validation rules shared by all loads. The first rule that a row fails determines its error code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.sql import to_flag, literal, is_null_or_not_in
from gridload.functions.text import any_blank
from gridload.operators.joins import union_all
from gridload.operators.rules import Rule, filter_valid_rows, first_failure
from gridload.plans import exports, rating
from gridload.sources.source import Source

CUSTOMER_STATUSES = ("ACTIVE", "INACTIVE", "PENDING", "CLOSED")
CUSTOMER_TYPES = ("RESIDENTIAL", "COMMERCIAL", "INDUSTRIAL")
ACCOUNT_STATUSES = ("ACTIVE", "INACTIVE", "SUSPENDED", "PENDING")

BAD_DATE_ORDER = "bill_end_date < bill_start_date"


def not_blank_rule(code: str, column: str) -> Rule:
    return Rule(code, any_blank(column), f"{column} is missing")


def not_null_rule(code: str, column: str) -> Rule:
    return Rule(code, f"{column} IS NULL", f"{column} is missing")


def allowed_values_rule(code: str, column: str, allowed: tuple[str, ...]) -> Rule:
    return Rule(
        code,
        is_null_or_not_in(column, allowed),
        f"{column} is not one of {', '.join(allowed)}",
    )


def non_negative_rule(code: str, column: str) -> Rule:
    return Rule(code, f"{column} < 0", f"{column} is negative")


CUSTOMER_RULES = (
    not_blank_rule("CUST_MISSING_ID", "customer_id"),
    not_blank_rule("CUST_MISSING_FIRSTNAME", "first_name"),
    not_blank_rule("CUST_MISSING_LASTNAME", "last_name"),
    not_blank_rule("CUST_MISSING_FULLNAME", "full_name_normalized"),
    not_blank_rule("CUST_MISSING_STATUS", "customer_status"),
    allowed_values_rule("CUST_INVALID_STATUS", "customer_status", CUSTOMER_STATUSES),
    not_blank_rule("CUST_MISSING_TYPE", "customer_type"),
    allowed_values_rule("CUST_INVALID_TYPE", "customer_type", CUSTOMER_TYPES),
)

ACCOUNT_RULES = (
    not_blank_rule("ACCT_MISSING_ID", "energy_account_id"),
    not_blank_rule("ACCT_MISSING_CUST_ID", "customer_id"),
    not_blank_rule("ACCT_MISSING_ACCT_NBR", "account_number"),
    not_blank_rule("ACCT_MISSING_STATUS", "account_status"),
    allowed_values_rule("ACCT_INVALID_STATUS", "account_status", ACCOUNT_STATUSES),
    not_blank_rule("ACCT_MISSING_RATE_CLASS", "rate_class"),
    not_null_rule("ACCT_MISSING_OPEN_DATE", "open_date"),
)

# Usage rules that can be evaluated before rating.
METERING_RULES = (
    not_blank_rule("USG_MISSING_ID", "usage_id"),
    not_blank_rule("USG_MISSING_EA_ID", "energy_account_id"),
    not_blank_rule("USG_MISSING_METER_ID", "meter_id"),
    not_blank_rule("USG_MISSING_BILLING_MONTH", "billing_month"),
    not_null_rule("USG_MISSING_BILL_START", "bill_start_date"),
    not_null_rule("USG_MISSING_BILL_END", "bill_end_date"),
    Rule("USG_BILL_DATE_INVALID", BAD_DATE_ORDER, "the bill ends before it starts"),
    Rule(
        "USG_INVALID_BILLING_DAYS",
        "(billing_days > 0) IS NOT TRUE",
        "billing_days is not positive",
    ),
    not_null_rule("USG_MISSING_KWH", "kwh_usage"),
    non_negative_rule("USG_NEGATIVE_KWH", "kwh_usage"),
    non_negative_rule("USG_NEGATIVE_KW", "peak_demand_kw"),
    not_blank_rule("USG_MISSING_RATE_PLAN", "rate_plan"),
)

USAGE_RULES = (
    *METERING_RULES,
    not_null_rule("USG_MISSING_FIXED_RATE", "fixed_rate"),
    not_null_rule("USG_MISSING_ENERGY_RATE", "energy_rate_per_kwh"),
    not_null_rule("USG_NULL_TOTAL_BILLED", "calc_total_billed"),
    non_negative_rule("USG_NEGATIVE_TOTAL_BILLED", "calc_total_billed"),
)


def soft_close_accounts(accounts: DataFrame) -> DataFrame:
    """Map CLOSED accounts to INACTIVE and add `is_active`, which is 1 only for ACTIVE."""
    return accounts.withColumns(
        {
            "account_status": F.expr(
                "IF(account_status = 'CLOSED', 'INACTIVE', account_status)"
            ),
            "is_active": F.expr(to_flag("account_status = 'ACTIVE'")),
        }
    )


def validate_customers(customers: DataFrame) -> DataFrame:
    """Add `error_code` and `error_message` to customers with derived attributes; both are null for valid rows."""
    return first_failure(customers, CUSTOMER_RULES)


def validate_accounts(accounts: DataFrame) -> DataFrame:
    """Soft-close accounts, then add `error_code` and `error_message`."""
    return first_failure(soft_close_accounts(accounts), ACCOUNT_RULES)


def validate_usage(rated: DataFrame) -> DataFrame:
    """Add `error_code` and `error_message` to rated usage."""
    return first_failure(rated, USAGE_RULES)


def judged_customers(source: Source) -> DataFrame:
    """Return all customers with validation results. Validation needs none of the export's joins."""
    return validate_customers(
        exports.with_customer_attributes(source.latest("utility_customer"))
    )


def judged_accounts(source: Source) -> DataFrame:
    """Return all exported accounts with validation results."""
    return validate_accounts(exports.get_accounts_with_customer(source))


def judged_usage(source: Source) -> DataFrame:
    """Return the latest record per usage ID with calculated charges and validation results."""
    return validate_usage(rating.get_rated_usage(source))


def count_by_status(source: Source) -> DataFrame:
    """Count the active and inactive customers and accounts that pass validation."""

    def count_valid_rows(
        entity: str, validated: DataFrame, active_predicate: str
    ) -> DataFrame:
        return filter_valid_rows(validated).selectExpr(
            f"{literal(entity)} AS entity",
            f"count_if({active_predicate}) AS active_count",
            f"count_if(NOT ({active_predicate})) AS inactive_count",
        )

    return union_all(
        [
            count_valid_rows("CUSTOMER", judged_customers(source), "NOT is_inactive"),
            count_valid_rows("ACCOUNT", judged_accounts(source), "is_active = 1"),
        ]
    )
