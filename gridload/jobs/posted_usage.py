"""Maintenance jobs for the tables that store usage as posted by the billing system."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from gridload.functions.frames import with_columns
from gridload.functions.sql import to_flag, literal
from gridload.functions.text import padded_id
from gridload.jobs.runs import Counters, Job, Run, recorded_run
from gridload.operators import merge
from gridload.operators.joins import lookup_join
from gridload.operators.ranking import get_latest_per_key, with_row_number
from gridload.plans import rating, records
from gridload.scratch import ScratchSpace, working_scratch
from gridload.session import run_concurrently
from gridload.targets import tables
from gridload.targets.target import Target

CORRECTIONS = Job("BILL_CORRECTION_JOB", "UPKEEP")

BILL_VERSION_COLUMNS = ("updated_at", "usage_id")


def get_latest_bills(usage_df: DataFrame) -> DataFrame:
    """Return the latest row per account and month by `updated_at`, breaking ties by highest usage id."""
    return get_latest_per_key(usage_df, tables.ACCOUNT_BILL.key, BILL_VERSION_COLUMNS)


def store_bills(usage_df: DataFrame, target: Target, run: Run) -> None:
    """Upsert the latest bill per account and month with `correction_flag` 0, overwriting any existing bill."""
    bills_df = records.build_posted_usage_records(
        get_latest_bills(usage_df)
    ).selectExpr("*", "0 AS correction_flag")
    target.upsert(tables.ACCOUNT_BILL, run.stamp(bills_df), compute_once=True)


def merge_corrections(
    usage_df: DataFrame, target: Target, run: Run, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Merge bills on account and month: insert new keys, apply strictly newer rows and skip the rest.

    Updated bills get `correction_flag` 1, and the run is recorded with the row count for each action.
    Returns the changes with their `action`; they remain readable for the lifetime of `scratch`.
    """
    table = tables.ACCOUNT_BILL
    with recorded_run(target, run, CORRECTIONS) as record, working_scratch(
        target.spark, scratch
    ) as active_scratch:
        bills_df = records.build_posted_usage_records(get_latest_bills(usage_df))
        stored_df = target.read_for(table, usage_df)
        changes_df = active_scratch.stage(
            merge.classify_changes(
                bills_df, stored_df, table.key, ["source_updated_at"]
            )
        )
        upserts_df = with_columns(
            merge.filter_upserts(changes_df),
            {"correction_flag": to_flag("action = 'UPDATED'")},
        )
        write_task = partial(target.upsert, table, run.stamp(upserts_df))
        record.counters, _ = run_concurrently(
            target.spark, [partial(Counters.of, changes_df), write_task]
        )
        return changes_df


def backfill_usage(
    code_value_df: DataFrame, target: Target, scratch: ScratchSpace
) -> DataFrame:
    """Backfill null totals and JSON rate attributes in the posted usage table from the active rate plans.

    Existing values are preserved even if incorrect, and a total stays null if it would overflow the column.
    Only changed rows are written. Returns those rows, staged, with `was_filled` marking backfilled totals.
    """
    table = tables.POSTED_USAGE
    rate_fields = ", ".join(
        f"{literal(key)}, {column}" for key, (column, _) in rating.RATES.items()
    )
    plans_df = rating.get_active_rate_plans(code_value_df).selectExpr(
        "*",
        f"to_json(named_struct({rate_fields}), map('ignoreNullFields', 'false')) AS plan_json",
    )
    incomplete_df = target.read(table).filter(
        "total_billed IS NULL OR rate_attributes IS NULL"
    )
    rated_df = rating.compute_charges(
        lookup_join(incomplete_df, plans_df, "rate_plan")
    ).selectExpr(
        "*",
        f"try_cast(calc_total_billed AS {table.layout['total_billed']}) AS new_total",
    )
    fillable_df = rated_df.selectExpr(
        "*", "total_billed IS NULL AND new_total IS NOT NULL AS was_filled"
    ).filter("was_filled OR (rate_attributes IS NULL AND plan_json IS NOT NULL)")
    filled_df = merge.fill_nulls(
        merge.fill_nulls(fillable_df, "total_billed", "new_total"),
        "rate_attributes",
        "plan_json",
    )
    changes_df = scratch.stage(
        filled_df.select(
            "usage_id", "billing_month", "total_billed", "rate_attributes", "was_filled"
        )
    )
    target.upsert(table, changes_df, former=changes_df)
    return changes_df


def assign_usage_keys(usage_df: DataFrame, target: Target, load_number: int) -> None:
    """Assign sequential surrogate keys to new usage ids, in id order. Existing keys never change."""
    stored_df = target.read(tables.USAGE_KEY)
    (max_key,) = stored_df.selectExpr("coalesce(max(usage_key), 0)").collect()[0]
    new_ids_df = merge.get_new_rows(
        stored_df, usage_df.select("usage_id").distinct(), ["usage_id"]
    )
    keys_df = with_row_number(
        new_ids_df, "usage_key", ["usage_id"], start=max_key + 1
    ).selectExpr(
        "*",
        f"{padded_id('K', 'usage_key', 12)} AS key_text",
        f"{load_number} AS load_number",
    )
    target.upsert(tables.USAGE_KEY, keys_df)
