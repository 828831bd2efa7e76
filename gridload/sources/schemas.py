"""Explicit schemas for the tables that the library reads. Schemas are never inferred."""

from __future__ import annotations

import re

# Omitted from the schemas below, so they are never read and can't reach an export, target, quarantine or log.
SENSITIVE_COLUMNS = ("date_of_birth", "ssn_last4", "tax_id")

# Not every billing system has these. If missing, they are read as null, meaning not deleted and a multiplier of 1.
OPTIONAL_COLUMNS = ("deleted_flag", "multiplier")


def columns(declaration: str) -> dict[str, str]:
    """Parse `name type, ...` into a mapping of column names to SQL types. The type defaults to string."""
    entries = re.findall(r"(\w+)(?: (\w+(?:\(\d+,\d+\))?))?\s*(?:,|$)", declaration)
    return {name: sql_type or "string" for name, sql_type in entries}


def ddl(layout: dict[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in layout.items())


_TIMESTAMP_COLUMNS_DDL = "created_at timestamp, updated_at timestamp"

# Append-only extracts: the first column is the record ID, and each ID has one row per version.
VERSIONED_SCHEMAS = {
    "utility_customer": columns(f"""
        customer_id, first_name, last_name, middle_name, name_suffix, customer_type, preferred_language,
        account_status, status_reason, deleted_flag, {_TIMESTAMP_COLUMNS_DDL}"""),
    "customer_contact": columns(f"""
        contact_id, customer_id, contact_type, contact_value, is_primary boolean, is_verified boolean,
        effective_date date, end_date date, {_TIMESTAMP_COLUMNS_DDL}"""),
    "energy_account": columns(f"""
        energy_account_id, customer_id, account_number, account_status, service_type, rate_class,
        open_date date, close_date date, deleted_flag, {_TIMESTAMP_COLUMNS_DDL}"""),
    "billing_account": columns(
        f"""
        billing_account_id, energy_account_id, billing_account_nbr, billing_cycle, payment_method,
        auto_pay_enrolled boolean, paperless_enrolled boolean, effective_date date, end_date date, {_TIMESTAMP_COLUMNS_DDL}"""
    ),
    "premise": columns(f"""
        premise_id, energy_account_id, address_line1, address_line2, city, state_code, zip_code, county,
        geo_latitude decimal(10,6), geo_longitude decimal(11,6), premise_type,
        effective_date date, end_date date, {_TIMESTAMP_COLUMNS_DDL}"""),
    "meter": columns(
        f"""
        meter_id, premise_id, meter_number, meter_type, manufacturer, model, multiplier decimal(10,4),
        install_date date, removal_date date, is_active boolean, {_TIMESTAMP_COLUMNS_DDL}"""
    ),
    "monthly_usage": columns(f"""
        usage_id, energy_account_id, premise_id, meter_id, billing_month,
        bill_start_date date, bill_end_date date, billing_days int,
        kwh_usage decimal(12,3), kwh_adjusted decimal(12,3), peak_demand_kw decimal(10,3),
        prev_meter_reading decimal(12,3), curr_meter_reading decimal(12,3), read_type, rate_plan,
        fixed_charge decimal(10,2), energy_charge decimal(10,2), demand_charge decimal(10,2),
        subtotal_charge decimal(10,2), tax_amount decimal(10,2), total_billed decimal(10,2),
        is_correction boolean, correction_reason, {_TIMESTAMP_COLUMNS_DDL}"""),
}

BUSINESS_SCHEMAS = {
    **VERSIONED_SCHEMAS,
    "code_value": columns(f"""
        code_value_id bigint, domain, code, code_label, attributes, description, display_order int,
        is_active boolean, {_TIMESTAMP_COLUMNS_DDL}"""),
}

# ETL control tables, which record the history of previous loads.
CONTROL_SCHEMAS = {
    "etl_job_run": columns(
        f"""
        run_id bigint, job_name, job_type, status, start_time timestamp, end_time timestamp,
        records_read bigint, records_inserted bigint, records_updated bigint, records_skipped bigint,
        records_rejected bigint, watermark_before, watermark_after, error_summary, triggered_by, {_TIMESTAMP_COLUMNS_DDL}"""
    ),
    "etl_watermark": columns(f"""
        job_type, table_name, last_extracted_ts timestamp, last_max_source_id, last_run_id bigint,
        record_count bigint, is_active int, {_TIMESTAMP_COLUMNS_DDL}"""),
    "etl_reconciliation": columns("""
        recon_id bigint, run_id bigint, job_type, entity_name, recon_metric,
        source_value decimal(20,6), target_value decimal(20,6), tolerance_pct decimal(10,6), notes,
        recon_timestamp timestamp"""),
    "etl_record_error": columns("""
        error_id bigint, run_id bigint, job_name, step_name, source_entity, source_record_id, error_code,
        error_message, payload_excerpt, error_timestamp timestamp, is_retryable int"""),
}

SOURCE_SCHEMAS = {**BUSINESS_SCHEMAS, **CONTROL_SCHEMAS}


def id_column(table: str) -> str:
    """Return the name of a table's ID column, which is the first in its schema."""
    return next(iter(SOURCE_SCHEMAS[table]))


class MissingColumnsError(ValueError):
    """Raised when a table or input file is missing columns required by its declared schema."""


def require_columns(
    dataset_name: str, expected_schema: dict[str, str], actual_columns: list[str]
) -> None:
    """Raise `MissingColumnsError` if any required column is missing. `actual_columns` is case-insensitive."""
    present_or_optional = {*map(str.lower, actual_columns), *OPTIONAL_COLUMNS}
    missing_columns = [
        name for name in expected_schema if name not in present_or_optional
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{dataset_name} lacks the declared columns {', '.join(missing_columns)}"
        )
