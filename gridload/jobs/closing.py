"""Close (end-date) stored billing accounts, premises and meters.

A load only reads a parent's current child, so it cannot detect that the previous one was superseded or ended without
a replacement. Closed rows keep the run id of the load that last wrote them, and no rows are deleted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from gridload.functions.frames import aggregate
from gridload.functions.sql import literal
from gridload.jobs.runs import Run
from gridload.operators.joins import with_parent_flag, lookup_join
from gridload.scratch import working_scratch
from gridload.session import run_concurrently
from gridload.sources.source import Source
from gridload.targets import tables
from gridload.targets.tables import CHILD_TABLES, ChildTable
from gridload.targets.target import Target


def _current(target: Target, child: ChildTable) -> DataFrame:
    return target.read(child.table).filter(f"{child.current_flag} = 1")


def _close(
    df: DataFrame,
    child: ChildTable,
    target: Target,
    run: Run,
    end_date_expr: str,
    *extra_exprs: str,
) -> None:
    close_exprs = (
        f"0 AS {child.current_flag}",
        f"{end_date_expr} AS {child.end_date}",
        f"{literal(run.load_ts)} AS updated_at",
    )
    target.upsert(
        child.table,
        df.selectExpr(*child.table.key, *close_exprs, *extra_exprs),
        compute_once=True,
    )


def expire_superseded_rows(target: Target, run: Run) -> None:
    """Close rows superseded by a row that `run` wrote for the same parent, as of the run's business date."""

    def expire_rows(child: ChildTable) -> None:
        (key,), current_df = child.table.key, _current(target, child)
        successors_df = aggregate(
            current_df.filter(f"etl_run_id = {run.run_id}"),
            [child.parent],
            f"max({key}) AS successor",
        )
        previous_df = current_df.filter(f"etl_run_id < {run.run_id}")
        superseded_df = lookup_join(
            previous_df, scratch.measured(successors_df), child.parent, "inner"
        )
        extra_exprs = ("successor AS replaced_by", "'SUPERSEDED' AS close_reason")
        _close(
            superseded_df, child, target, run, literal(run.business_date), *extra_exprs
        )

    with working_scratch(target.spark) as scratch:
        run_concurrently(
            target.spark,
            [partial(expire_rows, child) for child in CHILD_TABLES.values()],
        )


def _find_expired_records(
    source: Source, child: ChildTable, as_of_expr: str
) -> DataFrame:
    """Return the ids whose latest source row has ended or is deactivated, with their `last_day` and `reason`."""
    deactivated_case = (
        "WHEN is_active IS NOT TRUE THEN 'DEACTIVATED'"
        if child.table is tables.METER
        else ""
    )
    reason_expr = f"CASE WHEN {child.end_date} < {as_of_expr} THEN 'ENDED' {deactivated_case} END AS reason"
    classified_df = source.latest(child.source_table).selectExpr(
        *child.table.key, f"{child.end_date} AS last_day", reason_expr
    )
    return classified_df.filter("reason IS NOT NULL")


def close_ended_rows(source: Source, target: Target, run: Run) -> None:
    """Close rows that have ended in `source`, whether or not their account is still valid.

    `close_reason` is ENDED if the end date is before the business date. For a meter it is otherwise DEACTIVATED or
    PREMISE_CLOSED. A row closes on its own end date, or on the business date if the end date is null or later. The
    daily loads pass only the changed subset of the source.
    """
    as_of_expr = literal(run.business_date)

    def close_rows(child: ChildTable) -> None:
        join_keys = list(child.table.key)
        expired_df = scratch.stage(_find_expired_records(source, child, as_of_expr))
        joined_df = (
            _current(target, child)
            .select(*join_keys, child.parent)
            .join(expired_df, join_keys, "left")
        )
        reason_expr = "reason"
        if child.table is tables.METER:
            closed_premises_df = (
                target.read(tables.PREMISE)
                .filter("is_current = 0")
                .select("premise_id")
            )
            closed_premises_df = scratch.measured(
                closed_premises_df.join(
                    source.rows("premise"), "premise_id", "left_semi"
                )
            )
            joined_df = with_parent_flag(
                joined_df, closed_premises_df, "premise_id", "is_stranded"
            )
            reason_expr = "coalesce(reason, IF(is_stranded, 'PREMISE_CLOSED', NULL))"
        to_close_df = joined_df.filter(f"{reason_expr} IS NOT NULL")
        _close(
            to_close_df,
            child,
            target,
            run,
            f"least(last_day, {as_of_expr})",
            f"{reason_expr} AS close_reason",
        )

    with working_scratch(target.spark) as scratch:
        run_concurrently(
            target.spark,
            [
                partial(close_rows, CHILD_TABLES[name])
                for name in ("BILLING", "PREMISE")
            ],
        )
        close_rows(CHILD_TABLES["METER"])
