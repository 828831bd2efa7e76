"""Streaming loads for bills and corrections. Results don't depend on arrival order, batching or restarts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridload.functions.decimals import exact_sum
from gridload.functions.frames import aggregate
from gridload.jobs.entities import USAGE
from gridload.jobs.error_log import log_rejects
from gridload.jobs.posted_usage import get_latest_bills
from gridload.jobs.runs import Job, Run
from gridload.operators import merge
from gridload.operators.rules import filter_valid_rows, rejected
from gridload.plans import rating, records, validation
from gridload.scratch import working_scratch
from gridload.session import run_concurrently
from gridload.sources.source import get_latest_versions
from gridload.streaming.feeds import StreamSettings, start
from gridload.targets import tables
from gridload.targets.target import Target

USAGE_STREAM = Job("USAGE_STREAM_JOB", "MONTHLY")

# A batch can contain multiple rejected versions of the same ID.
_ORIGIN = replace(USAGE.origin, version=("source_updated_at",))

_VERSION = ["source_updated_at"]
_MONTH = ["billing_month"]

# Maps each total to the posted column it sums and that column's decimal scale.
_TOTAL_MEASURES = {"total_kwh": ("kwh_usage", 3), "total_billed": ("total_billed", 2)}


def load_usage_batch(
    batch: DataFrame, run: Run, code_value_df: DataFrame, target: Target
) -> None:
    """Rate and validate every version in a batch, and upsert each ID's latest valid one if newer than the target's."""
    validated_df = records.build_usage_records(
        validation.validate_usage(rating.build_usage_export(batch, code_value_df))
    )
    latest_df = get_latest_versions(filter_valid_rows(validated_df), "monthly_usage")
    stored_df = target.read_for(tables.USAGE, batch)
    changes_df = merge.classify_changes(
        latest_df, stored_df, tables.USAGE.key, _VERSION, remember=_MONTH
    )
    rejected_df = (
        rejected(validated_df)
        .select(*_ORIGIN.shown.values(), *_VERSION, "error_code", "error_message")
        .distinct()
    )

    def upsert_usage() -> None:
        if target.read(tables.USAGE).isEmpty():
            target.upsert(tables.USAGE, run.stamp(latest_df), compute_once=True)
            return
        with working_scratch(target.spark) as scratch:
            upserts_df = scratch.stage(merge.filter_upserts(changes_df))
            target.upsert(
                tables.USAGE,
                run.stamp(upserts_df),
                former=merge.select_stored_values(upserts_df, _MONTH),
            )

    write_error_log = partial(
        log_rejects,
        target,
        run,
        USAGE_STREAM,
        {_ORIGIN: rejected_df},
        compute_once=True,
    )
    run_concurrently(target.spark, [upsert_usage, write_error_log])


def stream_usage_load(
    usage_df: DataFrame,
    read_codes: Callable[[], DataFrame],
    target: Target,
    settings: StreamSettings,
) -> StreamingQuery:
    """Update the rated usage table as files arrive. The target table is the stream's only state.

    The code table is reloaded for each batch, so a long-running stream picks up tariff changes.
    """
    return start(
        usage_df,
        lambda batch, run: load_usage_batch(batch, run, read_codes(), target),
        settings,
    )


def merge_latest_batch(batch: DataFrame, run: Run, target: Target) -> None:
    """Upsert the latest bill per account and month if newer than the target's. Only the batch's months are read."""
    table = tables.ACCOUNT_BILL
    latest_df = records.build_posted_usage_records(get_latest_bills(batch))
    upserts_df = merge.filter_upserts(
        merge.classify_changes(
            latest_df, target.read_for(table, batch), table.key, [*_VERSION, "usage_id"]
        )
    )
    target.upsert(table, run.stamp(upserts_df), compute_once=True)


def stream_latest_version(
    usage_df: DataFrame, target: Target, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the latest posted bill per account and month. The target table is the stream's only state."""
    return start(usage_df, partial(merge_latest_batch, target=target), settings)


def _compute_monthly_deltas(upserts_df: DataFrame) -> DataFrame:
    """Return monthly deltas: an addition for each new version and a retraction for each version it replaces."""
    columns = [column for column, _ in _TOTAL_MEASURES.values()]
    additions_df = upserts_df.selectExpr("billing_month", "1 AS bills", *columns)
    retractions_df = upserts_df.filter("is_stored").selectExpr(
        "stored_billing_month", "-1", *(f"-stored_{column}" for column in columns)
    )
    return additions_df.union(retractions_df)


def _compute_updated_totals(
    upserts_df: DataFrame, totals_df: DataFrame, run: Run
) -> DataFrame:
    """Compute new totals for the affected months, skipping those that this run has already updated."""
    sum_exprs = (
        f"{exact_sum(column, scale)} AS {name}"
        for name, (column, scale) in _TOTAL_MEASURES.items()
    )
    deltas_df = run.stamp(
        aggregate(
            _compute_monthly_deltas(upserts_df),
            ["billing_month"],
            "sum(bills) AS bills",
            *sum_exprs,
        )
    )
    measures = ["bills", *_TOTAL_MEASURES]
    pending_df = merge.filter_upserts(
        merge.classify_changes(
            deltas_df,
            totals_df,
            tables.MONTH_TOTAL.key,
            ["etl_run_id"],
            remember=measures,
        )
    )
    total_exprs = (
        f"{measure} + coalesce(stored_{measure}, 0) AS {measure}"
        for measure in measures
    )
    return pending_df.selectExpr("billing_month", "etl_run_id", *total_exprs)


def update_totals_batch(batch: DataFrame, run: Run, target: Target) -> None:
    """Apply a batch's deltas to the monthly totals, then store its versions so that later ones can replace them.

    Replays are idempotent. Each total records the ID of the run that last updated it, which prevents double
    counting if the batch is replayed before its versions are stored. Once they are, none of them counts as newer.
    """
    table = tables.COUNTED_BILL
    latest_df = get_latest_versions(table.conform(batch), "monthly_usage")
    retraction_cols = [
        "billing_month",
        *(column for column, _ in _TOTAL_MEASURES.values()),
    ]
    changes_df = merge.classify_changes(
        latest_df,
        target.read_for(table, batch),
        table.key,
        ["updated_at"],
        remember=retraction_cols,
    )
    with working_scratch(target.spark) as scratch:
        upserts_df = scratch.stage(merge.filter_upserts(changes_df))
        target.upsert(
            tables.MONTH_TOTAL,
            _compute_updated_totals(upserts_df, target.read(tables.MONTH_TOTAL), run),
            compute_once=True,
        )
        target.upsert(
            table, upserts_df, former=merge.select_stored_values(upserts_df, _MONTH)
        )


def stream_monthly_totals(
    usage_df: DataFrame, target: Target, settings: StreamSettings
) -> StreamingQuery:
    """Publish control totals per billing month after each batch. A correction replaces the bill it corrects."""
    return start(
        tables.COUNTED_BILL.conform(usage_df),
        partial(update_totals_batch, target=target),
        settings,
    )


def read_monthly_totals(target: Target) -> DataFrame:
    """Read the published totals, excluding months with no remaining bills."""
    return target.read(tables.MONTH_TOTAL).filter("bills > 0").drop("etl_run_id")
