"""Rate plan parsing and charge calculation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridload.functions.decimals import round_to_cents
from gridload.functions.frames import with_columns
from gridload.operators.joins import can_broadcast, lookup_join
from gridload.plans.codes import filter_by_domain, deduplicate_codes
from gridload.sources.source import Source

# Maps each key in a rate plan's JSON attributes to its output column and data type.
RATES = {
    "fixed": ("fixed_rate", "decimal(10,2)"),
    "energy": ("energy_rate_per_kwh", "decimal(10,6)"),
    "demand": ("demand_rate_per_kw", "decimal(10,6)"),
    "tax": ("tax_rate", "decimal(10,6)"),
}
RATE_COLUMNS = tuple(column for column, _ in RATES.values())

# Maps each stored charge column to its calculated counterpart.
CHARGES = {
    "fixed_charge": "calc_fixed_charge",
    "energy_charge": "calc_energy_charge",
    "demand_charge": "calc_demand_charge",
    "subtotal_charge": "calc_subtotal",
    "tax_amount": "calc_tax_amount",
    "total_billed": "calc_total_billed",
}

USAGE_EXPORT_COLUMNS = (
    "usage_id",
    "energy_account_id",
    "premise_id",
    "meter_id",
    "billing_month",
    "bill_start_date",
    "bill_end_date",
    "billing_days",
    "kwh_usage",
    "kwh_effective",
    "peak_demand_kw",
    "prev_meter_reading",
    "curr_meter_reading",
    "read_type",
    "rate_plan",
    *RATE_COLUMNS,
    *CHARGES.values(),
    "usage_quality_status",
    "is_correction",
    "correction_reason",
    "created_at",
    "updated_at",
)

MAX_BROADCAST_CODES = 100_000

_QUALITY_STATUS_EXPR = "CASE WHEN read_type = 'ESTIMATED' THEN 'ESTIMATED' WHEN is_correction THEN 'CORRECTED' ELSE 'ACTUAL' END"


def tariff_attribute_expr(key: str, data_type: str) -> str:
    """Build SQL that extracts a top-level field of `attributes`; null if it is missing or the text is not a JSON object.

    The parser ignores trailing content after the first value, so the text is wrapped to force a full parse. An
    unmatched `]` could close an array wrapper early and an unmatched `}` an object wrapper, so the text must parse
    inside both. An object with duplicate keys is ambiguous and is treated as malformed.
    """
    array_wrapped = "try_parse_json('[' || attributes || ']')"
    object_wrapped = """try_parse_json('{"v":' || attributes || '}')"""
    return f"IF({object_wrapped} IS NULL, NULL, try_variant_get({array_wrapped}, '$[0].{key}', '{data_type}'))"


def with_rates(code_value: DataFrame) -> DataFrame:
    """Add the four rate columns. Numbers may be quoted or unquoted; anything else becomes null without an error."""
    rate_exprs = (
        f"try_cast({tariff_attribute_expr(key, 'string')} AS {data_type}) AS {column}"
        for key, (column, data_type) in RATES.items()
    )
    return code_value.selectExpr("*", *rate_exprs)


def get_active_rate_plans(code_value: DataFrame) -> DataFrame:
    """Return one row per active rate plan, with typed rates."""
    active_plans = deduplicate_codes(
        filter_by_domain(code_value, "RATE_PLAN").filter("is_active")
    )
    return with_rates(active_plans).selectExpr("code AS rate_plan", *RATE_COLUMNS)


def compute_charges(df: DataFrame) -> DataFrame:
    """Add the calculated charges to rows that have quantities and rates.

    Each line item is rounded to cents before summing, as on a printed bill. Energy is billed on metered
    kWh, not on adjusted kWh. Without a demand rate or reading the demand charge is zero; any other missing
    rate makes the total null.

    Each charge uses only the precision its operands require, since Spark stores decimals of up to 18 digits in a long.
    """
    return (
        df.selectExpr(
            "*",
            "fixed_rate AS calc_fixed_charge",
            f"{round_to_cents('kwh_usage * energy_rate_per_kwh', 15)} AS calc_energy_charge",
            f"{round_to_cents('coalesce(peak_demand_kw * demand_rate_per_kw, 0)', 13)} AS calc_demand_charge",
        )
        .selectExpr(
            "*",
            "calc_fixed_charge + calc_energy_charge + calc_demand_charge AS calc_subtotal",
        )
        .selectExpr(
            "*", f"{round_to_cents('calc_subtotal * tax_rate')} AS calc_tax_amount"
        )
        .selectExpr(
            "*",
            f"{round_to_cents('calc_subtotal + calc_tax_amount')} AS calc_total_billed",
        )
    )


def apply_rating(
    usage: DataFrame, code_value: DataFrame, count_first: bool = False
) -> DataFrame:
    """Add rates, calculated charges, effective kWh, a quality status and `is_known_plan` to usage rows.

    Spark can't estimate the size of a code table in a database, so it would shuffle the usage rows for the join.
    With `count_first`, the codes are counted eagerly and the rate plans are broadcast if the table is small enough.
    """
    rate_plans = get_active_rate_plans(code_value).selectExpr(
        "*", "true AS is_known_plan"
    )
    if (
        count_first
        and not can_broadcast(code_value)
        and code_value.count() <= MAX_BROADCAST_CODES
    ):
        rate_plans = rate_plans.hint("broadcast")
    return compute_charges(lookup_join(usage, rate_plans, "rate_plan")).selectExpr(
        "*",
        "coalesce(kwh_adjusted, kwh_usage) AS kwh_effective",
        f"{_QUALITY_STATUS_EXPR} AS usage_quality_status",
    )


def get_rated_usage(source: Source) -> DataFrame:
    """Rate the latest row for each usage id, retaining the stored charges for comparison."""
    return apply_rating(source.latest("monthly_usage"), source.rows("code_value"))


def build_usage_export(
    usage: DataFrame, code_value: DataFrame, count_first: bool = False
) -> DataFrame:
    """Return rated usage in the schema used for loading, with calculated charges only. Invalid rows are retained."""
    return apply_rating(usage, code_value, count_first).selectExpr(
        *USAGE_EXPORT_COLUMNS
    )


def cast_charges_to_common_type(rated: DataFrame) -> DataFrame:
    """Cast all calculated charges to one decimal type wide enough for each, as export consumers expect."""
    return with_columns(
        rated, {charge: round_to_cents(charge) for charge in CHARGES.values()}
    )
