"""Code table lookups: labels, code lists and the codes referenced by source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridload.functions.sql import literal
from gridload.functions.text import any_blank
from gridload.operators.joins import lookup_join, union_all
from gridload.operators.ranking import get_latest_per_key
from gridload.sources.source import Source

# Each table's code columns, mapped to their domains.
CODED_COLUMNS = {
    "utility_customer": {"account_status": "ACCT_STATUS", "customer_type": "CUST_TYPE"},
    "energy_account": {"account_status": "ACCT_STATUS", "rate_class": "RATE_CLASS"},
    "monthly_usage": {"rate_plan": "RATE_PLAN"},
}


def deduplicate_codes(code_value: DataFrame) -> DataFrame:
    """Keep the latest row per domain and code. The source allows duplicates, which would fan out joins to bills."""
    return get_latest_per_key(
        code_value, ["domain", "code"], ["updated_at", "code_value_id"]
    )


def filter_by_domain(code_value: DataFrame, domain: str) -> DataFrame:
    return code_value.filter(f"domain = {literal(domain)}")


def with_label(
    df: DataFrame,
    code_value: DataFrame,
    domain: str,
    code_column: str,
    label_column: str,
) -> DataFrame:
    """Add each code's label as `label_column`, including for inactive codes. Codes not in the domain get null."""
    labels = deduplicate_codes(filter_by_domain(code_value, domain)).selectExpr(
        f"code AS {code_column}", f"code_label AS {label_column}"
    )
    return lookup_join(df, labels, code_column)


def count_codes_by_domain(code_value: DataFrame) -> DataFrame:
    """Count the codes in each domain, with the total number of domains on every row."""
    counts = code_value.groupBy("domain").count()
    return counts.selectExpr(
        "domain", "count AS code_count", f"{counts.count()}L AS domain_count"
    )


def get_referenced_codes(source: Source) -> DataFrame:
    """Return the distinct (domain, code) pairs referenced by any version of a source row, excluding blank codes."""

    def unpivot_codes(table: str, domains: dict[str, str]) -> DataFrame:
        stack_args = ", ".join(
            f"{literal(domain)}, {column}" for column, domain in domains.items()
        )
        return source.rows(table).selectExpr(
            f"stack({len(domains)}, {stack_args}) AS (domain, code)"
        )

    referenced_codes = union_all(
        unpivot_codes(table, domains) for table, domains in CODED_COLUMNS.items()
    )
    return referenced_codes.distinct().filter(f"NOT {any_blank('code')}")
