"""Run one load into a standing target."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession

from gridload.cli import options
from gridload.jobs import (
    all_entities,
    billing_month,
    catch_up,
    changed_keys,
    cleansed,
    closing,
    dimensions,
    loads,
    posted_usage,
    retry,
)
from gridload.jobs.runs import (
    LoadFailedError,
    Run,
    abandon_unfinished_runs,
    next_run_id,
    get_unfinished_run_ids,
)
from gridload.jobs.steps import RejectLimits
from gridload.plans import history
from gridload.plans.widths import TARGET_WIDTHS
from gridload.sources.source import Source
from gridload.targets import tables
from gridload.targets.target import Target

# Loads that run in multiple steps and accept `LoadOptions`.
MULTI_STEP_LOADS = {
    "initial": loads.initial_load,
    "all-entities": all_entities.load_all_entities,
    "cleansed": cleansed.cleansed_load,
    "daily": loads.daily_load,
    "daily-by-keys": changed_keys.daily_load_by_changed_keys,
    "monthly": loads.monthly_load,
    "retry": retry.retry_rejects,
}
TABLE_LOADS = {
    "contacts": dimensions.load_contacts,
    "codes": dimensions.load_codes,
    "delete-flags": dimensions.apply_delete_flags,
    "close-ended": closing.close_ended_rows,
}


def add_options(parser: ArgumentParser) -> None:
    options.add_job_argument(
        parser, [*MULTI_STEP_LOADS, "month", "catch-up", "corrections", *TABLE_LOADS]
    )
    options.add_source_arguments(parser)
    options.add_target_argument(parser)
    options.add_buckets_argument(parser)
    options.add_business_date_argument(parser)
    parser.add_argument(
        "--run-id", type=int, help="default: one more than the target's last"
    )
    parser.add_argument(
        "--month",
        help="for month: YYYY-MM; default: the month before the business date",
    )
    parser.add_argument(
        "--months",
        type=int,
        default=1,
        help="for catch-up: how many monthly loads are due",
    )
    parser.add_argument(
        "--abandon-unfinished",
        action="store_true",
        help="go on after a run that was killed",
    )

    group = parser.add_argument_group(f"for {', '.join(MULTI_STEP_LOADS)}")
    group.add_argument(
        "--max-rejects", type=int, help="fail a step that rejects more rows than this"
    )
    group.add_argument(
        "--max-reject-pct",
        type=Decimal,
        help="fail a step that rejects a greater percentage",
    )
    group.add_argument(
        "--retire",
        action="store_true",
        help="close the child rows that were replaced or have ended",
    )
    group.add_argument(
        "--widths",
        action="store_true",
        help="reject values too wide for the target's columns",
    )
    group.add_argument(
        "--balance",
        action="store_true",
        help="reconcile each month's count, kWh, kW and money",
    )
    group.add_argument(
        "--lookback-hours",
        type=float,
        default=0,
        help="start this far behind the cursors, for rows that arrive late",
    )
    group.add_argument(
        "--lapsed-since",
        type=date.fromisoformat,
        help="for daily-by-keys: the last load's business date, to also reload accounts whose rows have run out since",
    )


def _build_load_options(args: Namespace) -> loads.LoadOptions:
    return loads.LoadOptions(
        RejectLimits(args.max_rejects, args.max_reject_pct),
        widths=TARGET_WIDTHS if args.widths or args.job == "all-entities" else None,
        retire=args.retire,
        balance=args.balance,
        lookback=timedelta(hours=args.lookback_hours),
        lapsed_since=args.lapsed_since,
    )


def _run_load_job(
    source: Source, target: Target, current_run: Run, args: Namespace
) -> None:
    if args.job in MULTI_STEP_LOADS:
        MULTI_STEP_LOADS[args.job](
            source, target, current_run, _build_load_options(args)
        )
    elif args.job in TABLE_LOADS:
        TABLE_LOADS[args.job](source, target, current_run)
    elif args.job == "month":
        billing_month.load_billing_month(
            source, target, current_run, args.month, _build_load_options(args)
        )
    elif args.job == "corrections":
        posted_usage.merge_corrections(
            source.rows("monthly_usage"), target, current_run
        )
    else:
        run_times = catch_up.monthly_run_times(current_run.business_date, args.months)
        catch_up.catch_up_sequentially(
            source, target, run_times, current_run.run_id, _build_load_options(args)
        )


def _require_no_active_run(target: Target, abandon: bool) -> None:
    """Raise if a run is unfinished, or abandon it. Targets are single-writer; this detects overlap but is not a lock."""
    if unfinished_ids := get_unfinished_run_ids(target):
        if not abandon:
            raise LoadFailedError(
                f"Run {unfinished_ids[-1]} hasn't finished. If it was killed, pass --abandon-unfinished."
            )
        abandon_unfinished_runs(target)


def run(spark: SparkSession, args: Namespace) -> bool:
    source = options.open_source(spark, args)
    target = options.open_target(spark, args.target, args.buckets)
    current_run = Run(
        args.run_id or next_run_id(target), args.business_date, triggered_by="CLI"
    )
    try:
        _require_no_active_run(target, args.abandon_unfinished)
        _run_load_job(source, target, current_run, args)
    except LoadFailedError as exc:
        print(exc, file=sys.stderr)
        return False
    runs_df = (
        target.read(tables.RUN)
        .filter(f"run_id >= {current_run.run_id}")
        .orderBy("run_id")
    )
    options.show(runs_df.select("run_id", "job_name", "status", *history.COUNTERS))
    return True
