"""Track job runs and their cursors in the control tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, astuple, dataclass, field
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from gridload.functions.frames import with_columns
from gridload.functions.sql import literal
from gridload.operators.cursors import Cursor
from gridload.operators.merge import get_new_rows
from gridload.plans.watermarks import CursorName, read_cursors, deduplicate_watermarks
from gridload.session import create_local_df
from gridload.targets import tables
from gridload.targets.target import Target

logger = logging.getLogger(__name__)

MAX_SUMMARY_LENGTH = 500

_UNFINISHED_FILTER = "status = 'STARTED'"


class Job(NamedTuple):
    name: str
    type: str


INITIAL = Job("INITIAL_LOAD_JOB", "INITIAL")
DAILY = Job("DAILY_INCREMENTAL_JOB", "DAILY")
MONTHLY = Job("MONTHLY_USAGE_JOB", "MONTHLY")


class LoadFailedError(RuntimeError):
    """Raised when a load aborts. The message contains no personal data and is saved in the run record."""


def _utc_now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class Run:
    """Metadata for a job run. Rerunning a job with the same values writes the same rows.

    business_date:  the date on which rows must be valid to count as current.
    load_ts:        the audit timestamp set on every row that the run writes.
    """

    run_id: int
    business_date: date
    load_ts: datetime = field(default_factory=_utc_now)
    triggered_by: str = "MANUAL"

    @property
    def load_date(self) -> date:
        return self.load_ts.astimezone(UTC).date()

    def stamp(self, df: DataFrame) -> DataFrame:
        """Set the audit columns. An upsert preserves `created_at` on the rows that it updates."""
        timestamp_exprs = dict.fromkeys(
            ("etl_load_ts", "created_at", "updated_at"), literal(self.load_ts)
        )
        return with_columns(df, {"etl_run_id": f"{self.run_id}L", **timestamp_exprs})

    def action_in_target(self) -> str:
        """Return SQL that derives this run's action from a stored row's audit columns: INSERTED, UPDATED or KEPT."""
        write_action_expr = "IF(created_at = etl_load_ts, 'INSERTED', 'UPDATED')"
        return f"IF(etl_run_id = {self.run_id}, {write_action_expr}, 'KEPT')"


@dataclass(frozen=True)
class Counters:
    read: int = 0
    inserted: int = 0
    updated: int = 0
    skipped: int = 0
    rejected: int = 0

    @classmethod
    def of(cls, outcomes_df: DataFrame) -> Counters:
        """Count rows by their `action`."""
        return cls(*outcomes_df.selectExpr(*ACTION_COUNT_EXPRS).collect()[0])

    @property
    def written(self) -> int:
        return self.inserted + self.updated

    @property
    def is_balanced(self) -> bool:
        return self.read == self.written + self.skipped + self.rejected

    def __str__(self) -> str:
        return ", ".join(f"{name} {count}" for name, count in asdict(self).items())

    def __add__(self, other: Counters) -> Counters:
        return Counters(
            *(
                left + right
                for left, right in zip(astuple(self), astuple(other), strict=True)
            )
        )


# Aggregate expressions for the fields of `Counters`, in field order.
ACTION_COUNT_EXPRS = (
    "count(*)",
    *(
        f"count_if(action = '{action}')"
        for action in ("INSERTED", "UPDATED", "SKIPPED", "REJECTED")
    ),
)


class CursorUpdate(NamedTuple):
    """A new cursor position and the number of rows processed. A `cursor` of None leaves the position unchanged."""

    cursor: Cursor | None
    rows: int


@dataclass
class RunRecord:
    """A row of the run table, populated as the run progresses."""

    run: Run
    job: Job
    status: str = "STARTED"
    start_time: datetime = field(default_factory=_utc_now)
    end_time: datetime | None = None
    counters: Counters = Counters()
    cursors: dict[CursorName, Cursor] = field(default_factory=dict)
    moves: dict[CursorName, CursorUpdate] = field(default_factory=dict)
    error_summary: str | None = None

    def read_cursors(
        self, target: Target, names: Iterable[CursorName]
    ) -> dict[CursorName, Cursor]:
        """Read this run's starting cursors from the watermark table and keep them on the record."""
        self.cursors = read_cursors(target.read(tables.WATERMARK), names)
        return self.cursors

    def move_cursor(
        self, name: CursorName, new_cursor: Cursor | None, row_count: int
    ) -> None:
        """Queue a cursor update to commit on success. The cursor never moves back, even if the run read older rows."""
        self.moves[name] = CursorUpdate(
            new_cursor and max(new_cursor, self.cursors.get(name, new_cursor)),
            row_count,
        )

    def finish(self, error: BaseException | None = None) -> None:
        """Set the end time and mark the run FAILED if `error` is given, otherwise COMPLETED."""
        self.end_time = _utc_now()
        self.status, self.error_summary = (
            ("COMPLETED", None)
            if error is None
            else ("FAILED", _summarize_error(error))
        )

    def as_row(self) -> tuple:
        new_cursors = [
            update.cursor
            for update in self.moves.values()
            if update.cursor and self.status == "COMPLETED"
        ]
        before = min(self.cursors.values(), default=None)
        after = max([*self.cursors.values(), *new_cursors], default=None)
        return (
            self.run.run_id,
            *self.job,
            self.status,
            self.start_time,
            self.end_time,
            *astuple(self.counters),
            before and before.ts.isoformat(),
            after and after.ts.isoformat(),
            self.error_summary,
            self.run.triggered_by,
            self.start_time,
            self.end_time or self.start_time,
        )


def save_runs(target: Target, records: Iterable[RunRecord]) -> None:
    target.upsert(
        tables.RUN,
        create_local_df(
            target.spark, [record.as_row() for record in records], tables.RUN.ddl
        ),
    )


def next_run_id(target: Target) -> int:
    """Return the maximum id in the run table plus one."""
    return (
        target.read(tables.RUN)
        .selectExpr("coalesce(max(run_id), 0) + 1")
        .collect()[0][0]
    )


def get_unfinished_run_ids(target: Target) -> list[int]:
    """Return the ids of STARTED runs, which are either still running or were killed before recording a final status."""
    return sorted(
        run_id
        for (run_id,) in target.read(tables.RUN)
        .filter(_UNFINISHED_FILTER)
        .select("run_id")
        .collect()
    )


def abandon_unfinished_runs(target: Target) -> None:
    """Mark unfinished runs as ABANDONED. They advanced no cursors, so the next run reprocesses their rows."""
    unfinished_df = target.read(tables.RUN).filter(_UNFINISHED_FILTER)
    abandoned_df = unfinished_df.selectExpr(
        "run_id", "'ABANDONED' AS status", f"{literal(_utc_now())} AS updated_at"
    )
    target.upsert(tables.RUN, abandoned_df, compute_once=True)


def advance_cursors(
    target: Target, run: Run, updates: Mapping[CursorName, CursorUpdate], status: str
) -> list[CursorName]:
    """Save and activate the cursors of a completed run, and return the names of those updated."""
    updates_to_apply = {
        name: update
        for name, update in updates.items()
        if update.cursor and status == "COMPLETED"
    }
    rows = [
        (
            *name,
            update.cursor.ts,
            update.cursor.id,
            run.run_id,
            update.rows,
            1,
            run.load_ts,
            run.load_ts,
        )
        for name, update in updates_to_apply.items()
    ]
    if rows:
        target.upsert(
            tables.WATERMARK, create_local_df(target.spark, rows, tables.WATERMARK.ddl)
        )
    return list(updates_to_apply)


def adopt_watermarks(target: Target, watermarks: DataFrame) -> None:
    """Import watermarks from another system, leaving those already in the target unchanged."""
    table = tables.WATERMARK
    target.upsert(
        table,
        get_new_rows(target.read(table), deduplicate_watermarks(watermarks), table.key),
    )


def _summarize_error(error: BaseException) -> str:
    """Summarize an error for the run record. Spark messages can contain row data, so only their error class is kept."""
    if isinstance(error, LoadFailedError):
        return str(error)[:MAX_SUMMARY_LENGTH]
    condition = error.getCondition() if isinstance(error, PySparkException) else None
    return type(error).__name__ + (f": {condition}" if condition else "")


@contextmanager
def recorded_runs(target: Target, records: Sequence[RunRecord]) -> Iterator[None]:
    """Record runs as STARTED, then as COMPLETED or FAILED, and advance cursors last and only on success.

    There are no multi-table transactions. Since cursors are committed last, a run that fails at any point can be
    recovered by rerunning: it reads the same rows and upserts them over its partial output. When several runs
    are recorded together, only the last one with cursor updates determines the new positions.
    """

    def finish_runs(error: BaseException | None = None) -> None:
        for record in records:
            record.finish(error)
            logger.info(
                "Run %d of %s: %s, %s",
                record.run.run_id,
                record.job.name,
                record.status,
                record.counters,
            )
        save_runs(target, records)

    save_runs(target, records)
    try:
        yield
        finish_runs()
        if runs_with_updates := [record for record in records if record.moves]:
            advance_cursors(
                target,
                runs_with_updates[-1].run,
                runs_with_updates[-1].moves,
                runs_with_updates[-1].status,
            )
    except BaseException as error:
        finish_runs(error)
        raise


@contextmanager
def recorded_run(target: Target, run: Run, job: Job) -> Iterator[RunRecord]:
    """Track a single run with `recorded_runs`, yielding its record for the caller to populate."""
    record = RunRecord(run, job)
    with recorded_runs(target, [record]):
        yield record
