"""A single load step: evaluate a batch, log its rejected rows, and write the valid rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from gridload.functions.frames import with_columns
from gridload.functions.sql import is_in
from gridload.jobs.entities import Entity
from gridload.jobs.error_log import log_rejects, log_warnings
from gridload.jobs.runs import ACTION_COUNT_EXPRS, Counters, LoadFailedError, RunRecord
from gridload.operators.cursors import Cursor, cursor_position_expr
from gridload.operators.joins import exclude_keys
from gridload.operators.merge import classify_changes
from gridload.operators.rules import filter_valid_rows, rejected
from gridload.plans import constraints
from gridload.scratch import ScratchSpace
from gridload.session import run_concurrently
from gridload.targets.target import Target

logger = logging.getLogger(__name__)

_ISSUE_COLUMNS = ("error_code", "error_message", "warning_code", "warning_message")


@dataclass(frozen=True)
class RejectLimits:
    """The maximum number and percentage of rows that a step may reject. None disables a limit."""

    max_count: int | None = None
    max_pct: Decimal | int | None = None

    def over_count(self, counters: Counters) -> bool:
        return self.max_count is not None and counters.rejected > self.max_count

    def over_pct(self, counters: Counters) -> bool:
        return (
            self.max_pct is not None
            and 100 * counters.rejected > self.max_pct * counters.read
        )


NO_LIMITS = RejectLimits()


class TooManyRejectsError(LoadFailedError):
    def __init__(self, entity: Entity, counters: Counters) -> None:
        super().__init__(
            f"Step {entity.origin.step} rejected {counters.rejected} of {counters.read} rows"
        )
        self.counters = counters


@dataclass(frozen=True)
class StepResult:
    """The result of a load step. Its DataFrames remain readable for the lifetime of the step's scratch space.

    cursor:    the maximum cursor position written, if any.
    batch:     the extracted rows after validation.
    outcomes:  each row's ids, change timestamp, final validation result and `action`, with values of the row it overwrites.
    balance:   each month's `reconciliation.month_balance`, for usage steps with balancing enabled.
    """

    entity: Entity
    counters: Counters
    cursor: Cursor | None
    batch: DataFrame
    outcomes: DataFrame
    balance: DataFrame | None = None

    @property
    def overwritten(self) -> DataFrame:
        """The pre-update values of the rows that the step updates, for the columns captured in `outcomes`."""
        stored_columns = [
            name
            for name in self.entity.table.layout
            if f"stored_{name}" in self.outcomes.columns
        ]
        updates_df = self.outcomes.filter(
            "action = 'UPDATED'" if self.counters.updated else "false"
        )
        return updates_df.selectExpr(
            *(f"stored_{name} AS {name}" for name in stored_columns)
        )


def compute_step_outcomes(
    entity: Entity,
    batch_df: DataFrame,
    target: Target,
    constrained: bool,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute final validation results and actions on a narrow projection. This is the step's only lookup of stored ids."""
    table = entity.table
    checked_df = entity.constrain(batch_df, target) if constrained else batch_df
    id_columns = dict.fromkeys([*entity.origin.shown.values(), *table.key])
    narrow_df = checked_df.select(
        *id_columns,
        entity.change_ts,
        *(name for name in _ISSUE_COLUMNS if name in checked_df.columns),
    )
    stored_columns = [
        name
        for name in table.layout
        if name in (*table.placed_by, "deletion_reason", *extra_columns)
    ]
    classified_df = classify_changes(
        narrow_df, target.read_for(table, batch_df), table.key, remember=stored_columns
    )
    return with_columns(
        classified_df.drop("is_stored"),
        {"action": "IF(error_code IS NULL, action, 'REJECTED')"},
    )


def evaluate_step(
    entity: Entity,
    batch_df: DataFrame,
    target: Target,
    scratch: ScratchSpace,
    constrained: bool,
    extra_columns: Sequence[str] = (),
) -> StepResult:
    """Compute a validated batch's outcomes, counters and cursor. The batch must be staged to keep them consistent."""
    outcomes_df = scratch.stage(
        compute_step_outcomes(entity, batch_df, target, constrained, extra_columns)
    )
    max_position_expr = f"max({cursor_position_expr(entity.change_ts, entity.id_column)}) FILTER (WHERE error_code IS NULL)"
    *counts, max_position = outcomes_df.selectExpr(
        *ACTION_COUNT_EXPRS, max_position_expr
    ).collect()[0]
    counters = Counters(*counts)
    if not counters.is_balanced:
        raise LoadFailedError(
            f"The counters of step {entity.origin.step} don't add up: {counters}"
        )
    return StepResult(
        entity, counters, Cursor.from_position(max_position), batch_df, outcomes_df
    )


def write_step(
    step: StepResult,
    target: Target,
    record: RunRecord,
    scratch: ScratchSpace,
    limits: RejectLimits = NO_LIMITS,
) -> None:
    """Log an evaluated step's rejects and warnings, and write its valid rows.

    A step that exceeds `limits` logs its rejects and raises `TooManyRejectsError` before writing any rows.
    """
    entity = step.entity
    counters = step.counters
    outcomes_df = step.outcomes
    logger.info("Run %d, step %s: %s", record.run.run_id, entity.origin.step, counters)
    log_task = partial(
        log_rejects,
        target,
        record.run,
        record.job,
        {entity.origin: rejected(outcomes_df)},
    )
    if limits.over_count(counters) or limits.over_pct(counters):
        log_task()
        record.counters += Counters(
            counters.read, skipped=counters.written, rejected=counters.rejected
        )
        raise TooManyRejectsError(entity, counters)

    tasks = [log_task] if counters.rejected else []
    if counters.written:
        violating_ids_df = outcomes_df.filter(
            is_in("error_code", constraints.CONSTRAINT_ERROR_CODES)
        ).select(entity.id_column)
        valid_df = exclude_keys(
            filter_valid_rows(step.batch), scratch.measured(violating_ids_df)
        )
        if counters.written < counters.rejected:
            # A merge scans its input several times, and would estimate these few rows at the size of the full batch.
            valid_df = scratch.measured(valid_df)
        tasks.append(
            partial(entity.write, valid_df, target, record.run, step.overwritten)
        )
    if "warning_code" in outcomes_df.columns:
        column_mapping = {
            "error_code": "warning_code",
            "error_message": "warning_message",
        }
        warnings_df = with_columns(
            filter_valid_rows(outcomes_df).filter("warning_code IS NOT NULL"),
            column_mapping,
        )
        tasks.append(
            partial(
                log_warnings,
                target,
                record.run,
                record.job,
                {entity.origin: warnings_df},
            )
        )
    run_concurrently(target.spark, tasks)
    record.counters += counters
