"""Data quality audits for the source and its exports. Each dataset is built from a `Source` and a business date."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame

from gridload.functions.decimals import any_negative
from gridload.functions.sql import any_of, literal, is_in
from gridload.functions.text import any_blank, matches
from gridload.operators import periods
from gridload.operators.checks import (
    Bounds,
    Check,
    DatasetBuilder,
    build_duplicate_keys_dataset,
    count_by_key,
    override_bounds,
)
from gridload.operators.joins import (
    lookup_join,
    get_orphan_rows,
    filter_by_keys,
    union_all,
)
from gridload.plans import billing, cleansing, codes, exports, rating, service
from gridload.plans.catalogue import DEFAULT_ALLOWED_VALUES
from gridload.plans.constraints import MAX_USAGE_ID_LENGTH
from gridload.plans.validation import BAD_DATE_ORDER, CUSTOMER_STATUSES
from gridload.sources.schemas import VERSIONED_SCHEMAS, id_column
from gridload.sources.source import Source

# Check id -> (child table, parent table). The foreign key is the parent's id column.
RELATIONSHIPS = {
    "V-RI-001": ("customer_contact", "utility_customer"),
    "V-RI-002": ("energy_account", "utility_customer"),
    "V-RI-003": ("billing_account", "energy_account"),
    "V-RI-004": ("premise", "energy_account"),
    "V-RI-005": ("meter", "premise"),
    "V-RI-006": ("monthly_usage", "energy_account"),
}

# Entities whose periods should not overlap within a parent: (table, parent key, first day, last day).
# On the day a meter is replaced, only the new meter counts as in service.
PERIOD_SPECS = {
    "BILLING": ("billing_account", "energy_account_id", "effective_date", "end_date"),
    "PREMISE": ("premise", "energy_account_id", "effective_date", "end_date"),
    "METER": ("meter", "premise_id", "install_date", "date_sub(removal_date, 1)"),
    "USAGE": ("monthly_usage", "meter_id", "bill_start_date", "bill_end_date"),
}


def find_orphans(source: Source) -> DataFrame:
    """Return child records with no matching parent, across all relationships."""
    return union_all(
        get_orphan_rows(
            source.latest(child), source.rows(parent), id_column(parent)
        ).selectExpr(
            f"'{check_id}' AS check_id",
            f"{id_column(child)} AS record_id",
            f"{id_column(parent)} AS parent_id",
        )
        for check_id, (child, parent) in RELATIONSHIPS.items()
    )


def find_period_conflicts(source: Source) -> DataFrame:
    """Return billing accounts, premises, meters and bills that overlap earlier periods or start after a gap."""

    def find_entity_conflicts(
        entity: str, table: str, parent_key: str, first_day: str, last_day: str
    ) -> DataFrame:
        periods_df = source.latest(table).selectExpr(
            literal(entity), id_column(table), parent_key, first_day, last_day
        )
        return periods.find_gaps_and_overlaps(
            periods_df.toDF(
                "entity", "record_id", "parent_id", "first_day", "last_day"
            ),
            ["parent_id"],
        )

    return union_all(
        find_entity_conflicts(entity, *spec) for entity, spec in PERIOD_SPECS.items()
    )


def _build_orphans_dataset(child: str, parent: str) -> DatasetBuilder:
    join_key = id_column(parent)
    return lambda source, _: get_orphan_rows(
        count_by_key(source.latest(child), join_key), source.rows(parent), join_key
    )


@cache
def _table(name: str) -> DatasetBuilder:
    """Return a builder for a table's latest rows. Cached so that all checks on the table share one dataset."""
    return lambda source, _: (
        source.latest(name) if name in VERSIONED_SCHEMAS else source.rows(name)
    )


def _build_unknown_codes_dataset(
    table: str, column: str, domain: str, code_filter: str = "true"
) -> DatasetBuilder:
    def find_unknown_codes(source: Source, _: date) -> DataFrame:
        known_codes = codes.filter_by_domain(source.rows("code_value"), domain).filter(
            code_filter
        )
        return get_orphan_rows(
            count_by_key(
                source.latest(table).selectExpr(f"{column} AS code").dropna(), "code"
            ),
            known_codes,
            "code",
        )

    return find_unknown_codes


def _build_childless_dataset(parent: str, child: str) -> DatasetBuilder:
    return lambda source, _: get_orphan_rows(
        source.latest(parent), source.latest(child), id_column(parent)
    )


def _get_rated_usage(source: Source, _: date) -> DataFrame:
    return rating.get_rated_usage(source)


def _get_tariffs(source: Source, _: date) -> DataFrame:
    return rating.with_rates(
        codes.filter_by_domain(source.rows("code_value"), "RATE_PLAN")
    )


def _get_primary_emails(source: Source, as_of: date) -> DataFrame:
    return service.get_primary_contact_candidates(
        source.latest("customer_contact"), as_of
    ).filter("contact_type = 'EMAIL'")


def _get_meters_in_service(source: Source, as_of: date) -> DataFrame:
    return service.get_meters_in_service(source.latest("meter"), as_of)


def _find_active_without_email(source: Source, as_of: date) -> DataFrame:
    account_counts = count_by_key(service.get_active_accounts(source), "customer_id")
    matched_counts = filter_by_keys(
        account_counts, source.rows("utility_customer"), "customer_id"
    )
    return get_orphan_rows(
        matched_counts, _get_primary_emails(source, as_of), "customer_id"
    )


def _join_export_to_sources(source: Source, as_of: date) -> DataFrame:
    accounts = source.latest("energy_account").selectExpr(
        "energy_account_id",
        "account_status AS own_status",
        "close_date AS own_close_date",
        "updated_at AS own_ts",
    )
    customers = source.latest("utility_customer").selectExpr(
        "customer_id", "updated_at AS owner_ts"
    )
    export = exports.account_export(source, as_of).join(accounts, "energy_account_id")
    return lookup_join(export, customers, "customer_id")


_CUSTOMERS, _CONTACTS, _ACCOUNTS, _BILLING, _PREMISES, _METERS, _USAGE = map(
    _table, VERSIONED_SCHEMAS
)
_CODES = _table("code_value")
_EXPORT = exports.account_export


def build_row_count_checks(
    as_of: date, bounds: Mapping[str, Bounds] | None = None
) -> list[Check]:
    """Build row count and change volume checks. `bounds` overrides the allowed range by check id."""
    removed_today = f"NOT is_active AND removal_date = {literal(as_of)}"
    checks = [
        Check("V-RC-001", "Number of customers", _CUSTOMERS, allowed=(10_000, None)),
        Check("V-RC-002", "Number of contacts", _CONTACTS, allowed=(10_000, None)),
        Check(
            "V-RC-003", "Number of energy accounts", _ACCOUNTS, allowed=(10_000, None)
        ),
        Check(
            "V-RC-004", "Number of billing accounts", _BILLING, allowed=(10_000, None)
        ),
        Check("V-RC-005", "Number of premises", _PREMISES, allowed=(10_000, None)),
        Check("V-RC-006", "Number of meters", _METERS, allowed=(10_000, None)),
        Check("V-RC-007", "Number of bills", _USAGE, allowed=(25_000, None)),
        Check("V-RC-008", "Number of codes", _CODES, allowed=(43, None)),
        Check(
            "V-RC-009",
            "Number of tariffs",
            _CODES,
            "domain = 'RATE_PLAN'",
            allowed=(9, 9),
        ),
        Check(
            "DC-07a",
            "Number of meters removed on the business date",
            _METERS,
            removed_today,
            allowed=(10, 100),
        ),
    ]
    return override_bounds(checks, bounds)


DUPLICATE_KEY_CHECKS = (
    Check(
        "V-DK-001",
        "Customer ids with several rows",
        build_duplicate_keys_dataset(
            lambda source, _: source.rows("utility_customer"), "customer_id"
        ),
    ),
    Check(
        "V-DK-002",
        "Account numbers held by several accounts",
        build_duplicate_keys_dataset(_ACCOUNTS, "account_number"),
    ),
    Check(
        "V-DK-003",
        "Meter numbers held by several meters",
        build_duplicate_keys_dataset(_METERS, "meter_number"),
    ),
    Check(
        "V-DK-004",
        "Accounts and months with several bills",
        build_duplicate_keys_dataset(_USAGE, "energy_account_id", "billing_month"),
    ),
    Check(
        "V-DK-005",
        "Codes defined twice in a domain",
        build_duplicate_keys_dataset(_CODES, "domain", "code"),
    ),
)

_IS_ACTIVE = "account_status = 'ACTIVE'"

REQUIRED_FIELD_CHECKS = (
    Check(
        "V-MF-001",
        "Customers without a name or status",
        _CUSTOMERS,
        any_blank("first_name", "last_name", "account_status"),
    ),
    Check(
        "V-MF-002",
        "Accounts without a rate class or number",
        _ACCOUNTS,
        any_blank("rate_class", "account_number"),
    ),
    Check(
        "V-MF-003",
        "Bills without kWh, tariff or month",
        _USAGE,
        f"kwh_usage IS NULL OR {any_blank('rate_plan', 'billing_month')}",
    ),
    Check(
        "V-MF-004",
        "Billing accounts without a number or cycle",
        _BILLING,
        any_blank("billing_account_nbr", "billing_cycle"),
    ),
    Check(
        "V-DV-004",
        "Exported accounts without a name",
        _EXPORT,
        any_blank("full_name_normalized"),
    ),
    Check(
        "V-DV-006",
        "Exported accounts without an email",
        _EXPORT,
        any_blank("email_address"),
        "WARN",
    ),
    Check(
        "V-DV-007",
        "Active accounts without a premise",
        _EXPORT,
        f"{_IS_ACTIVE} AND {any_blank('premise_id')}",
    ),
    Check(
        "V-DV-008",
        "Exported premises without a meter",
        _EXPORT,
        f"premise_id IS NOT NULL AND {any_blank('meter_id')}",
        "WARN",
    ),
    Check(
        "V-DV-009",
        "Active accounts without a billing number",
        _EXPORT,
        f"{_IS_ACTIVE} AND {any_blank('billing_account_nbr')}",
    ),
    Check(
        "V-DV-010",
        "Addresses that weren't assembled",
        _EXPORT,
        f"address_line1 IS NOT NULL AND {any_blank('full_address')}",
    ),
)


def _not_in_expr(column: str, values: Sequence[str]) -> str:
    return f"NOT {is_in(column, values)}"


CODE_DOMAIN_CHECKS = (
    Check(
        "V-CV-001",
        "Unknown customer statuses",
        _CUSTOMERS,
        _not_in_expr("account_status", (*CUSTOMER_STATUSES, "SUSPENDED")),
    ),
    Check(
        "V-CV-002",
        "Unknown customer types",
        _CUSTOMERS,
        _not_in_expr("customer_type", DEFAULT_ALLOWED_VALUES.customer_types),
    ),
    Check(
        "V-CV-003",
        "Unknown read types",
        _USAGE,
        _not_in_expr("read_type", DEFAULT_ALLOWED_VALUES.read_types),
    ),
    Check(
        "V-CV-004",
        "Unknown meter types",
        _METERS,
        _not_in_expr("meter_type", DEFAULT_ALLOWED_VALUES.meter_types),
    ),
    Check(
        "V-RI-007",
        "Bills on no active tariff",
        _build_unknown_codes_dataset(
            "monthly_usage", "rate_plan", "RATE_PLAN", "is_active"
        ),
    ),
    Check(
        "ENT-011",
        "Rate classes not in the code table",
        _build_unknown_codes_dataset("energy_account", "rate_class", "RATE_CLASS"),
    ),
    Check(
        "ENT-012",
        "Statuses not in the code table",
        _build_unknown_codes_dataset(
            "utility_customer", "account_status", "ACCT_STATUS"
        ),
    ),
)

USAGE_RANGE_CHECKS = (
    Check("V-UQ-001", "Negative kWh", _USAGE, any_negative("kwh_usage")),
    Check("V-UQ-002", "Negative peak demand", _USAGE, any_negative("peak_demand_kw")),
    Check(
        "V-UQ-003",
        "Registers that ran backwards",
        _USAGE,
        "curr_meter_reading < prev_meter_reading",
    ),
    Check("V-UQ-004", "Bills that end before they start", _USAGE, BAD_DATE_ORDER),
    Check(
        "V-UQ-005",
        "Bills for under 1 or over 45 days",
        _USAGE,
        "billing_days NOT BETWEEN 1 AND 45",
    ),
    Check("V-UQ-006", "Negative totals", _USAGE, any_negative("total_billed")),
    Check(
        "V-UQ-007",
        "Negative charges",
        _USAGE,
        any_negative("fixed_charge", "energy_charge", "demand_charge", "tax_amount"),
    ),
)

FORMAT_CHECKS = (
    Check(
        "V-CV-005",
        "State codes not of two characters",
        _PREMISES,
        "length(state_code) <> 2",
    ),
    Check(
        "V-MV-003",
        "Malformed billing months",
        _USAGE,
        f"NOT {matches('billing_month', '[0-9]{4}-[0-9]{2}')}",
    ),
    Check(
        "MON-006",
        "Usage ids too long for the target",
        _USAGE,
        f"length(usage_id) > {MAX_USAGE_ID_LENGTH}",
    ),
    Check(
        "VR-PHONE-001",
        "Phones that are no US number",
        lambda source, _: cleansing.standardize_contacts(
            source.latest("customer_contact")
        ),
        "warning_code = 'VAL-PHONE-001'",
    ),
)

CARDINALITY_CHECKS = (
    Check(
        "V-CC-001",
        "Customers with several primary emails",
        build_duplicate_keys_dataset(_get_primary_emails, "customer_id"),
    ),
    Check(
        "V-CC-002",
        "Customers without any contact",
        _build_childless_dataset("utility_customer", "customer_contact"),
    ),
    Check(
        "ENT-010",
        "Active accounts whose customer has no primary email",
        _find_active_without_email,
    ),
    Check(
        "V-MC-001",
        "Premises with several active meters",
        build_duplicate_keys_dataset(_get_meters_in_service, "premise_id"),
    ),
    Check(
        "V-MC-002",
        "Open premises without any meter",
        _build_childless_dataset("premise", "meter"),
        "end_date IS NULL",
    ),
    Check(
        "INT-02",
        "Accounts without any billing account",
        _build_childless_dataset("energy_account", "billing_account"),
    ),
)


def build_timestamp_checks(as_of: date) -> list[Check]:
    """Build checks for the timestamps that incremental loads depend on."""
    lags_source = "record_effective_ts < greatest(own_ts, owner_ts)"
    has_stale_status = f"{_IS_ACTIVE} AND own_status = 'INACTIVE' AND own_close_date = {literal(as_of)}"
    return [
        Check(
            "V-TS-001",
            "Customers updated before they were created",
            _CUSTOMERS,
            "updated_at < created_at",
        ),
        Check(
            "V-TS-002",
            "Bills updated before they were created",
            _USAGE,
            "updated_at < created_at",
        ),
        Check(
            "V-TS-003",
            "Customers without an update time",
            _CUSTOMERS,
            "updated_at IS NULL",
        ),
        Check(
            "V-DV-011",
            "Export timestamps that lag their sources",
            _join_export_to_sources,
            lags_source,
        ),
        Check(
            "DC-08-VIEW",
            "Accounts closed today but exported as active",
            _join_export_to_sources,
            has_stale_status,
        ),
    ]


def _build_rate_plan_checks() -> tuple[Check, ...]:
    required_rates = ("fixed", "energy", "tax")
    has_missing_rate = any_of(
        f"{rating.tariff_attribute_expr(key, 'variant')} IS NULL"
        for key in required_rates
    )
    has_invalid_rate = any_of(
        f"{rating.RATES[key][0]} IS NULL" for key in required_rates
    )
    return (
        Check(
            "PS-002", "Tariffs without attributes", _get_tariffs, "attributes IS NULL"
        ),
        Check(
            "PS-003",
            "Tariff labels that hold JSON",
            _get_tariffs,
            """code_label LIKE ANY ('{%', '%"%:%')""",
        ),
        Check(
            "PS-004",
            "Active tariffs that lack a rate",
            _get_tariffs,
            f"is_active AND {has_missing_rate}",
        ),
        Check(
            "PS-005",
            "Active tariffs with an unusable rate",
            _get_tariffs,
            f"is_active AND {has_invalid_rate}",
        ),
        Check(
            "V-MV-005",
            "Bills without a fixed rate",
            _get_rated_usage,
            "fixed_rate IS NULL",
            "WARN",
        ),
        Check(
            "V-MV-006",
            "Bills without an energy rate",
            _get_rated_usage,
            "energy_rate_per_kwh IS NULL",
            "WARN",
        ),
        Check(
            "V-MV-007",
            "Bills without a tax rate",
            _get_rated_usage,
            "tax_rate IS NULL",
            "WARN",
        ),
        Check(
            "V-MV-008",
            "Bills with a negative rate",
            _get_rated_usage,
            any_negative(*rating.RATE_COLUMNS),
        ),
    )


RATE_PLAN_CHECKS = _build_rate_plan_checks()


def _build_charge_consistency_checks(
    label: str, id_suffix: str, charge_columns: Iterable[str]
) -> tuple[Check, ...]:
    fixed, energy, demand, subtotal, tax, total = charge_columns
    check_specs = {
        "V-CR-001": (
            "totals that aren't subtotal plus tax",
            f"abs({total} - {subtotal} - {tax}) > 0.01",
        ),
        "V-CR-002": (
            "subtotals that aren't their parts",
            f"abs({subtotal} - {fixed} - {energy} - {demand}) > 0.01",
        ),
        "V-CR-003": (
            "charges that are negative",
            any_negative(fixed, energy, demand, tax, total),
        ),
        "V-CR-004": (
            "demand charges without a demand rate",
            f"{demand} <> 0 AND demand_rate_per_kw IS NULL",
        ),
    }
    return tuple(
        Check(
            check_id + id_suffix, f"{label} {description}", _get_rated_usage, condition
        )
        for check_id, (description, condition) in check_specs.items()
    )


CHARGE_CONSISTENCY_CHECKS = (
    *_build_charge_consistency_checks("Calculated", "", rating.CHARGES.values()),
    *_build_charge_consistency_checks("Stored", "-STORED", rating.CHARGES),
)

ORPHAN_CHECKS = tuple(
    Check(
        check_id,
        f"Rows of {child} without their {parent}",
        _build_orphans_dataset(child, parent),
    )
    for check_id, (child, parent) in RELATIONSHIPS.items()
)

BILLING_WARNINGS = (
    Check(
        "V-CR-005",
        "Stored totals that differ from calculated ones",
        _get_rated_usage,
        billing.total_mismatch_expr(),
        "WARN",
    ),
    Check(
        "MON-008",
        "Months with an unusual share of estimated reads",
        lambda source, _: billing.compute_estimated_share(
            source.latest("monthly_usage")
        ),
        "status = 'WARN'",
        "WARN",
    ),
)


def build_all_checks(
    as_of: date, bounds: Mapping[str, Bounds] | None = None
) -> list[Check]:
    """Build all audit checks. `bounds` overrides the allowed range by check id, to tolerate known data issues."""
    checks = [
        *build_row_count_checks(as_of),
        *ORPHAN_CHECKS,
        *DUPLICATE_KEY_CHECKS,
        *REQUIRED_FIELD_CHECKS,
        *CODE_DOMAIN_CHECKS,
        *USAGE_RANGE_CHECKS,
        *FORMAT_CHECKS,
        *CARDINALITY_CHECKS,
        *build_timestamp_checks(as_of),
        *RATE_PLAN_CHECKS,
        *CHARGE_CONSISTENCY_CHECKS,
        *BILLING_WARNINGS,
    ]
    return override_bounds(checks, bounds)
