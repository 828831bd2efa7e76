"""The initial, daily and monthly loads.

Each load stages its extracts, then processes the entities in dependency order: rejected rows go to the error
log and valid rows are upserted. Counts are reconciled, the run is recorded, and cursors are advanced last.
A load that fails at any point can be rerun under a new run id.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from gridload.jobs import closing
from gridload.jobs.entities import ACCOUNTS, ALL_ENTITIES, CUSTOMERS, USAGE, Entity
from gridload.jobs.narrowing import around_changes
from gridload.jobs.reconcile import (
    reconcile_month_balances,
    reconcile_counts,
    stage_opening_totals,
)
from gridload.jobs.runs import DAILY, INITIAL, MONTHLY, Run, RunRecord, recorded_run
from gridload.jobs.snapshots import as_of_run
from gridload.jobs.steps import (
    NO_LIMITS,
    RejectLimits,
    StepResult,
    evaluate_step,
    write_step,
)
from gridload.plans.changes import ACCOUNT_TABLES, CUSTOMER_TABLES
from gridload.plans.reconciliation import BALANCED_COLUMNS
from gridload.plans.widths import Widths, check_widths
from gridload.scratch import ScratchSpace, working_scratch
from gridload.session import started
from gridload.sources.source import Source
from gridload.targets.target import Target


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    limits:       reject thresholds above which a step fails the run.
    constrained:  whether to enforce the target's constraints in addition to validation.
    widths:       the target's column widths. Rows with a value that exceeds them are rejected.
    retire:       whether to close superseded or ended billing accounts, premises and meters.
    balance:      whether a usage step also reconciles each month's count, kWh, kW and billed total.
    lookback:     how far before its cursors an incremental load starts, to pick up late-arriving rows.
    lapsed_since: the previous load's business date. If set, the changed-key load also includes accounts
                  whose rows have expired since then without being updated.
    before_step:  hook called before each step; raising aborts the run, leaving earlier steps written.
    scratch:      scratch space for staging, if the caller needs to read the step outcomes afterwards.
    """

    limits: RejectLimits = NO_LIMITS
    constrained: bool = True
    widths: Widths | None = None
    retire: bool = False
    balance: bool = False
    lookback: timedelta = timedelta(0)
    lapsed_since: date | None = None
    before_step: Callable[[Entity], None] | None = None
    scratch: ScratchSpace | None = None


DEFAULT_OPTIONS = LoadOptions()


def initial_load(
    source: Source,
    target: Target,
    run: Run,
    options: LoadOptions = DEFAULT_OPTIONS,
    entities: Sequence[Entity] = ALL_ENTITIES,
) -> list[StepResult]:
    """Run a full load and initialize the cursors for the daily and monthly loads."""
    with recorded_run(target, run, INITIAL) as record, working_scratch(
        source.spark, options.scratch
    ) as scratch:
        source_tables = [
            *ACCOUNT_TABLES,
            *([USAGE.read_from] if USAGE in entities else []),
        ]
        source = as_of_run(
            source,
            target,
            record,
            scratch,
            source_tables,
            reread=[*CUSTOMER_TABLES, "code_value"],
        )
        if USAGE in entities:
            source = source.with_sifted_latest(USAGE.read_from)
        return _load_entities(source, target, record, entities, scratch, options)


def daily_load(
    source: Source, target: Target, run: Run, options: LoadOptions = DEFAULT_OPTIONS
) -> list[StepResult]:
    """Load the customers and accounts whose export has changed since their stored cursors."""
    entities = (CUSTOMERS, ACCOUNTS)
    with recorded_run(target, run, DAILY) as record, working_scratch(
        source.spark, options.scratch
    ) as scratch:
        cursors = record.read_cursors(
            target, [entity.cursor_name for entity in entities]
        )
        source = as_of_run(
            source,
            target,
            record,
            scratch,
            ACCOUNT_TABLES,
            reread=[*ACCOUNT_TABLES, "code_value"],
        )
        start_cursor = min(cursors.values()).rewound(options.lookback)
        affected_source = around_changes(source, start_cursor.ts, scratch)
        steps = _load_entities(
            affected_source, target, record, entities, scratch, options
        )
        if options.retire:
            closing.close_ended_rows(affected_source, target, run)
        return steps


def monthly_load(
    source: Source, target: Target, run: Run, options: LoadOptions = DEFAULT_OPTIONS
) -> list[StepResult]:
    """Rate and load the usage that is new or corrected since its stored cursor."""
    with recorded_run(target, run, MONTHLY) as record, working_scratch(
        source.spark, options.scratch
    ) as scratch:
        record.read_cursors(target, [USAGE.cursor_name])
        source = as_of_run(
            source, target, record, scratch, [USAGE.read_from], reread=["code_value"]
        )
        return _load_entities(source, target, record, [USAGE], scratch, options)


def _load_entities(
    source: Source,
    target: Target,
    record: RunRecord,
    entities: Sequence[Entity],
    scratch: ScratchSpace,
    options: LoadOptions,
) -> list[StepResult]:
    """Load the entities incrementally from the run's cursors, or in full if it has not read any cursors."""
    start_cursors = {
        name: cursor.rewound(options.lookback)
        for name, cursor in record.cursors.items()
    }
    extracts = {
        entity: partial(
            entity.extract,
            source,
            record.run.business_date,
            start_cursors.get(entity.cursor_name),
        )
        for entity in entities
    }
    steps = run_steps(
        extracts, target, record, scratch, options, whole_table=not record.cursors
    )
    for step in steps:
        record.move_cursor(step.entity.cursor_name, step.cursor, step.counters.written)
    return steps


def run_steps(
    extracts: Mapping[Entity, Callable[[], DataFrame]],
    target: Target,
    record: RunRecord,
    scratch: ScratchSpace,
    options: LoadOptions,
    whole_table: bool = False,
) -> list[StepResult]:
    """Stage the extracts concurrently, load them in order, and reconcile row counts. Shared by all loads."""

    def stage_batch(entity: Entity) -> DataFrame:
        validated_df = entity.validate(extracts[entity]())
        checked_df = (
            check_widths(validated_df, options.widths)
            if options.widths
            else validated_df
        )
        return scratch.stage(checked_df, compact=whole_table)

    steps = []
    with started(
        target.spark, [partial(stage_batch, entity) for entity in extracts]
    ) as batch_futures:
        for entity, batch_future in zip(extracts, batch_futures, strict=True):
            if options.before_step:
                options.before_step(entity)
            steps.append(
                _load_step(
                    entity, batch_future.result(), target, record, scratch, options
                )
            )
    reconcile_counts(target, record.run, record.job, steps, whole_table)
    return steps


def _load_step(
    entity: Entity,
    batch_df: DataFrame,
    target: Target,
    record: RunRecord,
    scratch: ScratchSpace,
    options: LoadOptions,
) -> StepResult:
    check_balance = options.balance and entity.table is USAGE.table
    step = evaluate_step(
        entity,
        batch_df,
        target,
        scratch,
        options.constrained,
        BALANCED_COLUMNS if check_balance else (),
    )
    opening_df = stage_opening_totals(step, target, scratch) if check_balance else None
    write_step(step, target, record, scratch, options.limits)
    if options.retire and entity is ACCOUNTS:
        closing.expire_superseded_rows(target, record.run)
    if check_balance:
        return replace(
            step,
            balance=reconcile_month_balances(
                step, opening_df, target, record.run, record.job, scratch
            ),
        )
    return step
