"""Load a single billing month, either for the first time or as a reload after the source was corrected."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from gridload.functions.dates import previous_month
from gridload.functions.frames import with_columns
from gridload.functions.sql import literal
from gridload.jobs.entities import USAGE
from gridload.jobs.error_log import log_rejects, log_warnings
from gridload.jobs.loads import DEFAULT_OPTIONS, LoadOptions
from gridload.jobs.reconcile import save_measures
from gridload.jobs.runs import MONTHLY, Counters, LoadFailedError, Run, recorded_run
from gridload.operators import merge
from gridload.operators.ranking import descending, flag_first_per_key
from gridload.operators.rules import Rule, first_failure, rejected
from gridload.plans import (
    billing,
    constraints,
    rating,
    reconciliation,
    records,
    validation,
    widths,
)
from gridload.plans.catalogue import UNKNOWN_PARENT_CODE
from gridload.scratch import working_scratch
from gridload.session import run_concurrently
from gridload.sources.schemas import id_column
from gridload.sources.source import Source
from gridload.targets import tables
from gridload.targets.target import Target

GRADE_RULES = (
    Rule("VAL-USAGE-005", "usage_grade = 'FAIL_NEG_KWH'", "kwh_usage is negative"),
    Rule("VAL-USAGE-006", "usage_grade = 'FAIL_NEG_KW'", "peak_demand_kw is negative"),
    Rule(
        "VAL-USAGE-003",
        "usage_grade = 'FAIL_DATE_ORDER'",
        "the bill doesn't end after its start",
    ),
    Rule(
        "VAL-USAGE-007",
        "usage_grade = 'FAIL_UNKNOWN_RATE'",
        "rate_plan is no active tariff",
    ),
    Rule("VAL-USAGE-007", "calc_total_billed IS NULL", "the tariff lacks a rate"),
    Rule(UNKNOWN_PARENT_CODE, "NOT has_meter", "meter_id refers to no known record"),
)

_MISMATCH_COLUMNS = {
    "error_code": "usage_grade",
    "error_message": "'kwh_usage differs from the meter readings'",
}

# Columns needed to decide whether a bill is loaded. All others are pruned before the joins.
_VALIDATION_COLUMNS = (
    "usage_id",
    "energy_account_id",
    "premise_id",
    "meter_id",
    "billing_month",
    "updated_at",
    "calc_total_billed",
    "kwh_usage",
    "peak_demand_kw",
    "bill_start_date",
    "bill_end_date",
    "is_known_plan",
    "prev_meter_reading",
    "curr_meter_reading",
    "content",
    "flaw",
)


def _content_hash(columns: list[str]) -> str:
    return f"xxhash64({', '.join(f'CAST({column} AS string)' for column in columns)}) AS content"


def rate_month(source: Source, month: str, options: LoadOptions) -> DataFrame:
    """Rate the month's bills, recording each bill's first row-level target constraint violation in `flaw`."""
    rated_df = rating.apply_rating(
        billing.get_usage_for_month(source, month),
        source.rows("code_value"),
        count_first=True,
    )
    width_checked_df = widths.check_widths(
        validation.validate_usage(rated_df), options.widths or {}
    )
    checked_df = first_failure(width_checked_df, constraints.USAGE_LIMIT_RULES)
    hash_expr = _content_hash(["updated_at", *rating.CHARGES.values()])
    error_expr = "struct(error_code, error_message) AS flaw"
    return checked_df.selectExpr(
        *rating.USAGE_EXPORT_COLUMNS, "is_known_plan", hash_expr, error_expr
    )


def validate_month(
    rated_df: DataFrame, source: Source, target: Target, enforce_constraints: bool
) -> DataFrame:
    """Return each bill's validation result and `action`. `is_loaded` flags each account's latest valid bill."""
    validated_df = first_failure(
        billing.with_usage_grade(
            rated_df.select(*_VALIDATION_COLUMNS), source.latest("meter")
        ),
        GRADE_RULES,
    )
    for parent in ("premise", "energy_account"):
        validated_df = constraints.require_parent(
            validated_df, source.rows(parent), id_column(parent), UNKNOWN_PARENT_CODE
        )
    latest_first = descending(["updated_at", "usage_id"])
    validated_df = flag_first_per_key(
        validated_df,
        "is_latest",
        ["energy_account_id"],
        latest_first,
        "usage_id",
        "error_code IS NULL",
    )
    if enforce_constraints:
        validated_df = _apply_constraints(validated_df, rated_df, target)

    existing_df = target.read_for(tables.USAGE, rated_df).selectExpr(
        "*", _content_hash(["source_updated_at", *rating.CHARGES])
    )
    classified_df = merge.classify_changes(
        validated_df,
        existing_df,
        tables.USAGE.key,
        ["content"],
        "different",
        remember=["billing_month"],
    )
    action_expr = "CASE WHEN error_code IS NOT NULL THEN 'REJECTED' WHEN is_latest THEN action ELSE 'SKIPPED' END"
    return classified_df.selectExpr(
        "usage_id",
        "energy_account_id",
        "calc_total_billed",
        "usage_grade",
        "error_code",
        "error_message",
        "stored_billing_month",
        "is_latest AND error_code IS NULL AS is_loaded",
        f"{action_expr} AS action",
    )


def _apply_constraints(
    validated_df: DataFrame, rated_df: DataFrame, target: Target
) -> DataFrame:
    """Reject latest bills that violate target constraints. These are already unique per account within the batch."""
    unique_key = ["energy_account_id", "billing_month"]
    error_columns = ("error_code", "error_message")
    df = validated_df.selectExpr("*", f"struct({', '.join(error_columns)}) AS own")
    df = with_columns(
        df, {name: f"coalesce({name}, flaw.{name})" for name in error_columns}
    )
    df = constraints.require_parent(
        df, target.read_for(tables.ACCOUNT, rated_df), "energy_account_id"
    )
    df = constraints.require_no_target_conflict(
        df,
        target.read_for(tables.USAGE, rated_df, unique_key),
        unique_key,
        "usage_id",
        "DUPLICATE_KEY",
    )
    return with_columns(
        df, {name: f"IF(is_latest, {name}, own.{name})" for name in error_columns}
    )


def load_billing_month(
    source: Source,
    target: Target,
    run: Run,
    month: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Upsert each account's latest valid bill for `month`, which defaults to the month before the business date.

    Unchanged bills are skipped, and other months are modified only if a bill moves out of them.
    The run fails if any of eight reconciliation measures differs between the loaded rows and the target. Returns the
    result of `validate_month`, which stays readable for the lifetime of `options.scratch`.
    """
    month = month or previous_month(run.business_date)
    with recorded_run(target, run, MONTHLY) as run_record, working_scratch(
        source.spark, options.scratch
    ) as scratch:
        rated_df = scratch.stage(rate_month(source, month, options))
        validated_df = scratch.stage(
            validate_month(rated_df, source, target, options.constrained)
        )
        upserts_df = records.build_usage_records(
            rated_df.join(merge.filter_upserts(validated_df), "usage_id", "left_semi")
        )
        old_partitions_df = validated_df.filter("action = 'UPDATED'").selectExpr(
            "stored_billing_month AS billing_month"
        )
        mismatches_df = with_columns(
            validated_df.filter("usage_grade = 'WARN_KWH_MISMATCH'"), _MISMATCH_COLUMNS
        )
        run_record.counters, *_ = run_concurrently(
            source.spark,
            [
                partial(Counters.of, validated_df),
                partial(
                    target.upsert,
                    tables.USAGE,
                    run.stamp(upserts_df),
                    former=old_partitions_df,
                ),
                partial(
                    log_rejects,
                    target,
                    run,
                    MONTHLY,
                    {USAGE.origin: rejected(validated_df)},
                ),
                partial(
                    log_warnings, target, run, MONTHLY, {USAGE.origin: mismatches_df}
                ),
            ],
        )

        target_df = target.read(tables.USAGE, near=rated_df).filter(
            f"billing_month = {literal(month)}"
        )
        expected_df, actual_df = (
            df.join(validated_df.filter("is_loaded"), "usage_id", "left_semi")
            for df in (rated_df, target_df)
        )
        failed_count = save_measures(
            target,
            run,
            MONTHLY,
            scratch.stage(reconciliation.reconcile_measures(expected_df, actual_df)),
        )
        scratch.release(rated_df)
        if failed_count:
            raise LoadFailedError(
                f"{failed_count} measures of {month} differ between source and target"
            )
        return validated_df
