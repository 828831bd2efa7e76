"""Backfill missed monthly loads in one pass, with the same result as running them sequentially.

Sequential runs would each scan the source and rewrite the target. That isn't needed, because each run's
outcome can be derived from the record versions alone:

* A version is assigned to the first run after its `updated_at`. Only the latest per id and run is read.
* If it is valid, that run writes it and advances the cursor past it, so no later run reads it again.
* If it is rejected, it is read again by each later run until the cursor passes it or a newer version
  supersedes it.

So the source is read and rated once and the target written once, however many runs are due. This holds for
validation rules only. With target constraints, a run's results depend on what earlier runs stored, so
`catch_up_sequentially` executes them one at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from gridload.functions.dates import month_start
from gridload.functions.decimals import exact_sum
from gridload.functions.frames import aggregate, with_columns
from gridload.functions.sql import literal
from gridload.jobs.entities import USAGE
from gridload.jobs.error_log import build_error_records
from gridload.jobs.loads import DEFAULT_OPTIONS, LoadOptions, monthly_load
from gridload.jobs.runs import (
    MONTHLY,
    Counters,
    CursorUpdate,
    Run,
    RunRecord,
    recorded_runs,
)
from gridload.operators.cursors import Cursor, filter_after_cursor, cursor_position_expr
from gridload.operators.merge import select_stored_values, with_stored_values
from gridload.operators.ranking import get_latest_per_key
from gridload.operators.rules import filter_valid_rows, rejected
from gridload.plans import rating, records, validation
from gridload.plans.watermarks import read_cursors
from gridload.scratch import working_scratch
from gridload.session import run_concurrently
from gridload.sources.source import Source
from gridload.targets import tables
from gridload.targets.target import Target

MONTHLY_START_TIME = time(6, tzinfo=UTC)


@dataclass(frozen=True)
class CatchUpRun:
    """A backfilled run and the state it would have produced if executed sequentially."""

    run: Run
    counters: Counters
    target_rows: int
    target_billed: Decimal
    cursor: Cursor


class _WriteStats(NamedTuple):
    """Write metrics for one run, and the high watermark of the rows it writes."""

    inserted: int = 0
    updated: int = 0
    added_billed: Decimal = Decimal(0)
    reached: Cursor | None = None


def monthly_run_times(business_date: date, months: int) -> list[datetime]:
    """Return the scheduled times (first of the month) of the last `months` monthly loads, oldest first."""
    return [
        datetime.combine(month_start(business_date, -offset), MONTHLY_START_TIME)
        for offset in reversed(range(months))
    ]


def _versions(
    source: Source,
    stored_df: DataFrame,
    start_cursor: Cursor,
    run_times: Sequence[datetime],
) -> DataFrame:
    """Return every usage version read by any of the runs, rated and validated.

    `turn` is the index of the version's run and `next_turn` that of the id's next version. `replaces_total` is
    the id's billed total in the target at that time, or null if there is none.
    """
    run_index_expr = f"CASE {' '.join(f'WHEN updated_at < {literal(ts)} THEN {i}' for i, ts in enumerate(run_times))} END"
    pending_df = filter_after_cursor(
        source.rows("monthly_usage"), start_cursor, "updated_at", "usage_id"
    ).filter(f"updated_at < {literal(run_times[-1])}")
    latest_df = get_latest_per_key(
        pending_df.selectExpr("*", f"{run_index_expr} AS turn"),
        ["usage_id", "turn"],
        ["updated_at"],
    )
    validated_df = validation.validate_usage(
        rating.apply_rating(latest_df, source.rows("code_value"))
    )

    # An id has at most one row per run here, so the window partitions stay small.
    id_window = "PARTITION BY usage_id ORDER BY turn"
    preceding_window = f"{id_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    full_window = (
        f"{id_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    valid_run_index = "IF(error_code IS NULL, turn, NULL)"
    valid_total = "IF(error_code IS NULL, calc_total_billed, NULL)"
    return with_stored_values(
        validated_df, stored_df, ["usage_id"], ["total_billed", "billing_month"]
    ).selectExpr(
        *rating.USAGE_EXPORT_COLUMNS,
        "error_code",
        "error_message",
        "turn",
        "stored_billing_month",
        f"lead(turn, 1, {len(run_times)}) OVER ({id_window}) AS next_turn",
        f"coalesce(last({valid_total}, true) OVER ({preceding_window}), stored_total_billed) AS replaces_total",
        f"min({valid_run_index}) OVER ({full_window}) AS first_valid_turn",
        f"max({valid_run_index}) OVER ({full_window}) AS last_valid_turn",
    )


def _get_rejects_per_run(
    versions_df: DataFrame, start_cursors: Sequence[Cursor]
) -> DataFrame:
    """Return each invalid version once per run that reads it."""
    cursor_cases = " ".join(
        f"WHEN {i} THEN {cursor.passed_by('updated_at', 'usage_id')}"
        for i, cursor in enumerate(start_cursors)
    )
    exploded_df = with_columns(
        rejected(versions_df), {"turn": "explode(sequence(turn, next_turn - 1))"}
    )
    return exploded_df.filter(f"CASE turn {cursor_cases} END")


def _add_audit_columns(
    df: DataFrame, runs: Sequence[Run], created_run_column: str = "turn"
) -> DataFrame:
    run_ids = f"array({', '.join(f'{run.run_id}L' for run in runs)})"
    load_timestamps = f"array({', '.join(literal(run.load_ts) for run in runs)})"
    return with_columns(
        df,
        {
            "etl_run_id": f"{run_ids}[turn]",
            "etl_load_ts": f"{load_timestamps}[turn]",
            "created_at": f"{load_timestamps}[{created_run_column}]",
            "updated_at": f"{load_timestamps}[turn]",
        },
    )


def _collect_write_stats(versions_df: DataFrame, num_runs: int) -> list[_WriteStats]:
    stats_df = aggregate(
        filter_valid_rows(versions_df),
        ["turn"],
        "count_if(replaces_total IS NULL)",
        "count(replaces_total)",
        "sum(calc_total_billed - coalesce(replaces_total, 0))",
        f"max({cursor_position_expr('updated_at', 'usage_id')})",
    )
    stats_by_run = {
        i: _WriteStats(*metrics, Cursor.from_position(watermark))
        for i, *metrics, watermark in stats_df.collect()
    }
    return [stats_by_run.get(i, _WriteStats()) for i in range(num_runs)]


def _load_missed_runs(
    source: Source, target: Target, runs: Sequence[Run], start_cursor: Cursor
) -> list[CatchUpRun]:
    """Write the usage and rejects for all runs, and compute the state after each run."""
    stored_df = target.read(tables.USAGE)
    row_count, total_billed = stored_df.selectExpr(
        "count(*)", exact_sum("total_billed", 2)
    ).collect()[0]

    with working_scratch(source.spark) as scratch:
        versions_df = scratch.stage(
            _versions(source, stored_df, start_cursor, [run.load_ts for run in runs])
        )
        write_stats = _collect_write_stats(versions_df, len(runs))
        cursors = [start_cursor]
        for stats in write_stats:
            cursors.append(stats.reached or cursors[-1])

        rejects_df = _get_rejects_per_run(versions_df, cursors[:-1])
        final_df = records.build_usage_records(
            versions_df.filter("turn = last_valid_turn")
        )
        previous_df = select_stored_values(final_df, ["billing_month"])
        reject_counts, *_ = run_concurrently(
            source.spark,
            [
                lambda: dict(rejects_df.groupBy("turn").count().collect()),
                partial(
                    target.upsert,
                    tables.ERROR,
                    build_error_records(
                        _add_audit_columns(rejects_df, runs), MONTHLY, USAGE.origin
                    ),
                ),
                partial(
                    target.upsert,
                    tables.USAGE,
                    _add_audit_columns(final_df, runs, "first_valid_turn"),
                    former=previous_df,
                ),
            ],
        )

    results = []
    for i, (run, stats) in enumerate(zip(runs, write_stats, strict=True)):
        rows_rejected = reject_counts.get(i, 0)
        rows_read = stats.inserted + stats.updated + rows_rejected
        counters = Counters(
            rows_read, stats.inserted, stats.updated, rejected=rows_rejected
        )
        row_count = row_count + stats.inserted
        total_billed = total_billed + stats.added_billed
        results.append(
            CatchUpRun(run, counters, row_count, total_billed, cursors[i + 1])
        )
    return results


def _build_due_runs(run_times: Sequence[datetime], first_run_id: int) -> list[Run]:
    return [
        Run(first_run_id + i, ts.date(), ts, "CATCH_UP")
        for i, ts in enumerate(sorted(run_times))
    ]


def catch_up_sequentially(
    source: Source,
    target: Target,
    run_times: Sequence[datetime],
    first_run_id: int,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Run the monthly loads scheduled at `run_times` in order, each against the source as of that time."""
    for run in _build_due_runs(run_times, first_run_id):
        monthly_load(source.before(run.load_ts), target, run, options)


def catch_up_monthly_loads(
    source: Source, target: Target, run_times: Sequence[datetime], first_run_id: int
) -> list[CatchUpRun]:
    """Backfill the monthly loads scheduled at `run_times`, starting from the stored target and cursor.

    Only validation rules are applied, not target constraints. Each run gets its own run record and rejects.
    The cursor advances last, so a failed catch-up is safe to retry.
    """
    cursor_name = USAGE.cursor_name
    runs = _build_due_runs(run_times, first_run_id)
    run_records = [RunRecord(run, MONTHLY) for run in runs]
    cursor = read_cursors(target.read(tables.WATERMARK), [cursor_name])[cursor_name]
    with recorded_runs(target, run_records):
        results = _load_missed_runs(source, target, runs, cursor)
        for record, result in zip(run_records, results, strict=True):
            record.counters, record.cursors = result.counters, {cursor_name: cursor}
            if result.counters.written:
                record.moves = {
                    cursor_name: CursorUpdate(result.cursor, result.counters.written)
                }
            cursor = result.cursor
        return results
