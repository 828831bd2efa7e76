"""Extended validation rule catalogue. Unlike load validation, it reports every violation, and some rules only warn."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridload.functions.dates import is_valid_month
from gridload.functions.frames import with_columns
from gridload.functions.sql import is_null_or_not_in, is_in
from gridload.functions.text import matches
from gridload.operators.joins import with_parent_flag
from gridload.operators.rules import Action, Rule, first_failure
from gridload.plans import cleansing
from gridload.plans.validation import (
    CUSTOMER_TYPES,
    allowed_values_rule,
    non_negative_rule,
    not_blank_rule,
    not_null_rule,
)
from gridload.sources.source import Source

UNKNOWN_PARENT_CODE = "VAL-FK-001"
UNMAPPED_STATUS_RULE = Rule(
    "VAL-STATUS-002", "canonical_code IS NULL", "the status code has no translation"
)

# Postal abbreviations of the fifty US states and the District of Columbia.
US_STATES = tuple(
    """AK AL AR AZ CA CO CT DC DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS
    MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY""".split()
)


@dataclass(frozen=True)
class AllowedValues:
    """Allowed values used by the catalogue's validation rules."""

    customer_types: tuple[str, ...] = CUSTOMER_TYPES
    premise_types: tuple[str, ...] = CUSTOMER_TYPES
    service_types: tuple[str, ...] = ("ELECTRIC", "GAS", "SOLAR")
    contact_types: tuple[str, ...] = ("MAILING", "SERVICE", "BILLING", "EMAIL", "PHONE")
    meter_types: tuple[str, ...] = ("ANALOG", "DIGITAL", "AMI")
    read_types: tuple[str, ...] = ("ACTUAL", "ESTIMATED")
    billing_cycles: tuple[str, ...] = tuple(f"{cycle:02d}" for cycle in range(1, 21))
    states: tuple[str, ...] = US_STATES


DEFAULT_ALLOWED_VALUES = AllowedValues()


def build_premise_rules(allowed: AllowedValues = DEFAULT_ALLOWED_VALUES) -> list[Rule]:
    return [
        allowed_values_rule("VAL-PREM-001", "premise_type", allowed.premise_types),
        not_blank_rule("VAL-PREM-002", "address_line1"),
        not_blank_rule("VAL-PREM-003", "city"),
        Rule(
            "VAL-PREM-004",
            is_null_or_not_in("state_code", allowed.states),
            "state_code is no known state",
        ),
        Rule(
            "VAL-PREM-005",
            f"{matches('zip_code', '[0-9]{5}(-[0-9]{4})?')} IS NOT TRUE",
            "zip_code is malformed",
        ),
        Rule(
            "VAL-PREM-006",
            "abs(geo_latitude) > 90 OR abs(geo_longitude) > 180",
            "the coordinates are off the globe and were removed",
            Action.SET_NULL,
            {"geo_latitude": "NULL", "geo_longitude": "NULL"},
        ),
    ]


def build_meter_rules(allowed: AllowedValues = DEFAULT_ALLOWED_VALUES) -> list[Rule]:
    return [
        not_blank_rule("VAL-MTR-001", "meter_number"),
        allowed_values_rule("VAL-MTR-002", "meter_type", allowed.meter_types),
        Rule(
            "VAL-MTR-003",
            "multiplier <= 0",
            "multiplier was not positive and is now 1",
            Action.DEFAULT,
            {"multiplier": "1"},
        ),
    ]


def build_billing_rules(allowed: AllowedValues = DEFAULT_ALLOWED_VALUES) -> list[Rule]:
    return [
        not_blank_rule("VAL-BA-001", "billing_account_nbr"),
        allowed_values_rule("VAL-BA-002", "billing_cycle", allowed.billing_cycles),
    ]


def _build_status_and_flag_rules() -> list[Rule]:
    return [
        UNMAPPED_STATUS_RULE,
        Rule(
            "VAL-FLAG-001",
            "upper(deleted_flag) NOT IN ('Y', 'N')",
            "deleted_flag was neither Y nor N and is now N",
            Action.DEFAULT,
            {"deleted_flag": "'N'"},
        ),
    ]


def build_customer_rules(allowed: AllowedValues = DEFAULT_ALLOWED_VALUES) -> list[Rule]:
    """Build customer rules. Statuses must already be mapped by `cleansing.translate_codes`."""
    return [
        not_blank_rule("VAL-CUST-001", "customer_id"),
        not_blank_rule("VAL-CUST-002", "first_name"),
        not_blank_rule("VAL-CUST-003", "last_name"),
        allowed_values_rule("VAL-CUST-005", "customer_type", allowed.customer_types),
        *_build_status_and_flag_rules(),
    ]


def build_account_rules(allowed: AllowedValues = DEFAULT_ALLOWED_VALUES) -> list[Rule]:
    """Build energy account rules. Statuses must already be mapped by `cleansing.translate_codes`."""
    return [
        not_blank_rule("VAL-EA-001", "energy_account_id"),
        not_blank_rule("VAL-EA-002", "account_number"),
        allowed_values_rule("VAL-EA-004", "service_type", allowed.service_types),
        not_blank_rule("VAL-EA-005", "rate_class"),
        *_build_status_and_flag_rules(),
    ]


def validate_contacts(
    contacts: DataFrame, allowed: AllowedValues = DEFAULT_ALLOWED_VALUES
) -> DataFrame:
    """Add `cleansed_type` and `cleansed_value`, validate the contact type, and warn on malformed emails or phones.

    Malformed values fall back to the raw source value, so they are never lost or set to null.
    """
    cleansed_df = cleansing.standardize_contacts(
        contacts.selectExpr("*", "struct(contact_type, contact_value) AS given")
    )
    column_exprs = {
        "cleansed_type": "contact_type",
        "cleansed_value": "coalesce(contact_value, given.contact_value)",
        "contact_type": "given.contact_type",
        "contact_value": "given.contact_value",
        "warning_message": "'contact_value is malformed'",
    }
    validated_df = first_failure(
        cleansed_df,
        [allowed_values_rule("VAL-CONT-002", "contact_type", allowed.contact_types)],
    )
    return with_columns(validated_df, column_exprs).drop("given")


def build_code_rules() -> list[Rule]:
    return [
        not_blank_rule("VAL-CODE-002", "domain"),
        not_blank_rule("VAL-CODE-003", "code"),
        not_blank_rule("VAL-CODE-004", "code_label"),
    ]


def build_usage_rules(allowed: AllowedValues = DEFAULT_ALLOWED_VALUES) -> list[Rule]:
    """Build rules for `prepare_usage_for_validation` output. Stricter than load validation; checks stored charges."""
    return [
        Rule(
            UNKNOWN_PARENT_CODE,
            "NOT has_premise",
            "premise_id refers to no known record",
        ),
        Rule(
            "VAL-USAGE-001",
            f"NOT {is_valid_month('billing_month')}",
            "billing_month is not YYYY-MM",
        ),
        not_null_rule("VAL-USAGE-002", "bill_start_date"),
        Rule(
            "VAL-USAGE-003",
            "bill_end_date <= bill_start_date",
            "the bill doesn't end after its start",
        ),
        Rule(
            "VAL-USAGE-004",
            "billing_days NOT BETWEEN 1 AND 31",
            "billing_days is outside 1 to 31",
        ),
        non_negative_rule("VAL-USAGE-005", "kwh_usage"),
        non_negative_rule("VAL-USAGE-006", "peak_demand_kw"),
        not_blank_rule("VAL-USAGE-007", "rate_plan"),
        non_negative_rule("VAL-USAGE-008", "energy_charge"),
        non_negative_rule("VAL-USAGE-009", "tax_amount"),
        non_negative_rule("VAL-USAGE-010", "total_billed"),
        Rule(
            "VAL-USAGE-011",
            "abs(total_billed - subtotal_charge - tax_amount) > 0.01",
            "total_billed is not subtotal plus tax",
            Action.WARN,
        ),
        Rule(
            "VAL-USAGE-012",
            f"NOT {is_in('read_type', allowed.read_types)}",
            "read_type is unknown",
        ),
    ]


def prepare_usage_for_validation(source: Source) -> DataFrame:
    return with_parent_flag(
        source.latest("monthly_usage"),
        source.rows("premise"),
        "premise_id",
        "has_premise",
    )
