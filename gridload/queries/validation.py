"""Queries that validate rows and quarantine those that fail.

Quarantine output is written under `output_dir`, partitioned into `verdict=accepted` and `verdict=rejected`.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridload.functions.sql import to_flag, literal
from gridload.jobs.entities import ALL_ENTITIES
from gridload.jobs.error_log import log_rejects
from gridload.jobs.runs import INITIAL, Run
from gridload.jobs.screening import Batch, screen_batches, screen_widths
from gridload.operators.joins import union_all
from gridload.operators.rules import (
    filter_valid_rows,
    first_failure,
    explode_violations,
    rejected,
)
from gridload.plans import (
    catalogue,
    cleansing,
    constraints,
    history,
    validation,
    widths,
)
from gridload.queries.defaults import (
    BUSINESS_DATE,
    open_source,
    open_target,
    resolve_output_dir,
)
from gridload.sources.files import write_by_validation_status
from gridload.sources.schemas import id_column
from gridload.targets import tables

_ERROR_COLUMNS = ("error_code", "error_message")


def validate_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each customer and return its first failed rule, if any."""
    validated_df = validation.judged_customers(open_source(spark, source_dir))
    return write_by_validation_status(
        validated_df, resolve_output_dir(spark, output_dir)
    ).select("customer_id", *_ERROR_COLUMNS)


def validate_accounts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each account after mapping closed accounts to inactive."""
    validated_df = validation.judged_accounts(open_source(spark, source_dir))
    output_df = write_by_validation_status(
        validated_df, resolve_output_dir(spark, output_dir)
    )
    return output_df.select(
        "energy_account_id", "account_status", "is_active", *_ERROR_COLUMNS
    )


def validate_usage(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each rated bill against sixteen ordered rules."""
    validated_df = validation.judged_usage(open_source(spark, source_dir))
    return write_by_validation_status(
        validated_df, resolve_output_dir(spark, output_dir)
    ).select("usage_id", *_ERROR_COLUMNS)


def status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count valid customers and accounts by active or inactive status."""
    return validation.count_by_status(open_source(spark, source_dir))


def error_log(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    run_id: int = 1,
) -> DataFrame:
    """Log the IDs of all invalid customers, accounts and bills without loading any records."""
    source = open_source(spark, source_dir)
    target = open_target(spark, target_dir)
    run = Run(run_id, business_date)
    rejects_by_origin = {
        entity.origin: rejected(entity.judge_all(source)) for entity in ALL_ENTITIES
    }
    log_rejects(target, run, INITIAL, rejects_by_origin, compute_once=True)
    return (
        target.read(tables.ERROR)
        .filter(f"run_id = {run_id}")
        .drop("error_id", "error_timestamp")
    )


def reprocess_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revalidate all records in the error history and report which can now be loaded and which still fail."""
    source = open_source(spark, source_dir)
    results_by_entity = {
        entity.origin.source_entity: entity.judge_all(source).withColumnRenamed(
            entity.id_column, "record_id"
        )
        for entity in ALL_ENTITIES
    }
    return history.reprocess_rejects(source.rows("etl_record_error"), results_by_entity)


def _get_rule_violations(results_by_batch: Mapping[Batch, DataFrame]) -> DataFrame:
    return union_all(
        explode_violations(validated_df).selectExpr(
            f"{literal(batch.entity)} AS entity",
            f"CAST({id_column(batch.table)} AS string) AS record_id",
            "error_code",
            "action",
        )
        for batch, validated_df in results_by_batch.items()
    )


def apply_rule_catalogue(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    run_id: int = 1,
    allowed: catalogue.AllowedValues = catalogue.DEFAULT_ALLOWED_VALUES,
) -> DataFrame:
    """Apply catalogue rules to premises, meters and billing accounts. Return each violation and the action taken."""
    source = open_source(spark, source_dir)
    batches = [
        Batch(
            "PREMISE",
            "premise",
            source.latest("premise"),
            catalogue.build_premise_rules(allowed),
        ),
        Batch(
            "METER",
            "meter",
            source.latest("meter"),
            catalogue.build_meter_rules(allowed),
        ),
        Batch(
            "BILLING",
            "billing_account",
            source.latest("billing_account"),
            catalogue.build_billing_rules(allowed),
        ),
    ]
    return _get_rule_violations(
        screen_batches(
            spark,
            batches,
            Run(run_id, business_date),
            resolve_output_dir(spark, output_dir),
        )
    )


def strict_party_rules(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    run_id: int = 1,
    allowed: catalogue.AllowedValues = catalogue.DEFAULT_ALLOWED_VALUES,
) -> DataFrame:
    """Translate legacy status codes, then return all catalogue rule violations for customers, accounts and codes."""
    source = open_source(spark, source_dir)
    customers_df = cleansing.translate_codes(
        source.latest("utility_customer"), "account_status"
    )
    accounts_df = cleansing.translate_codes(
        source.latest("energy_account"), "account_status"
    )
    batches = [
        Batch(
            "CUSTOMER",
            "utility_customer",
            customers_df,
            catalogue.build_customer_rules(allowed),
        ),
        Batch(
            "ACCOUNT",
            "energy_account",
            accounts_df,
            catalogue.build_account_rules(allowed),
        ),
        Batch(
            "CODE",
            "code_value",
            source.rows("code_value"),
            catalogue.build_code_rules(),
        ),
    ]
    return _get_rule_violations(
        screen_batches(
            spark,
            batches,
            Run(run_id, business_date),
            resolve_output_dir(spark, output_dir),
        )
    )


def strict_usage_rules(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    run_id: int = 1,
    allowed: catalogue.AllowedValues = catalogue.DEFAULT_ALLOWED_VALUES,
) -> DataFrame:
    """Return each bill's catalogue rule violations and its outcome: PASS, WARN or REJECT."""
    usage_df = catalogue.prepare_usage_for_validation(open_source(spark, source_dir))
    batch = Batch(
        "USAGE", "monthly_usage", usage_df, catalogue.build_usage_rules(allowed)
    )
    results_by_batch = screen_batches(
        spark,
        [batch],
        Run(run_id, business_date),
        resolve_output_dir(spark, output_dir),
    )
    return results_by_batch[batch].selectExpr(
        "usage_id",
        "array_join(violations.error_code, ',') AS violations",
        "CASE WHEN is_rejected THEN 'REJECT' WHEN size(violations) > 0 THEN 'WARN' ELSE 'PASS' END AS outcome",
    )


def translate_codes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    translations: Mapping[str, str] = cleansing.STATUS_TRANSLATIONS,
) -> DataFrame:
    """Map customer and account statuses to canonical codes. Rows with unmapped codes are quarantined."""
    source = open_source(spark, source_dir)
    statuses_df = union_all(
        source.latest(table).selectExpr(
            f"'{entity}' AS entity",
            f"{id_column(table)} AS record_id",
            "account_status AS source_code",
        )
        for entity, table in (
            ("CUSTOMER", "utility_customer"),
            ("ACCOUNT", "energy_account"),
        )
    )
    translated_df = cleansing.translate_codes(
        statuses_df, "source_code", translations
    ).selectExpr(
        "*",
        f"""IF(canonical_code IS NULL, NULL, {to_flag("canonical_code = 'ACTIVE'")}) AS is_active""",
    )
    validated_df = first_failure(translated_df, [catalogue.UNMAPPED_STATUS_RULE])
    return write_by_validation_status(
        validated_df, resolve_output_dir(spark, output_dir)
    ).drop("error_message")


def resolve_foreign_keys(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve the account surrogate key for each billing account, premise and bill.

    Surrogate keys are assigned to valid accounts in ID order. Child rows without a valid account are quarantined.
    """
    source = open_source(spark, source_dir)
    children_df = union_all(
        source.latest(table).selectExpr(
            f"'{entity}' AS entity",
            f"{id_column(table)} AS record_id",
            "energy_account_id",
        )
        for entity, table in (
            ("BILLING", "billing_account"),
            ("PREMISE", "premise"),
            ("USAGE", "monthly_usage"),
        )
    )
    valid_accounts_df = filter_valid_rows(validation.judged_accounts(source))
    resolved_df = constraints.resolve_surrogate_keys(
        children_df, valid_accounts_df, "energy_account_id", "account_key"
    )
    output_df = write_by_validation_status(
        resolved_df, resolve_output_dir(spark, output_dir)
    )
    return output_df.select(*children_df.columns, "account_key", "error_code")


def enforce_column_widths(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    limits: widths.Widths = widths.TARGET_WIDTHS,
) -> DataFrame:
    """Return values that exceed their target column width. Affected records are logged and the rest pass through."""
    source = open_source(spark, source_dir)
    output_path = resolve_output_dir(spark, output_dir)
    return screen_widths(source, limits, Run(1, business_date), output_path)
