"""Reprocess records rejected by earlier runs once the cause has been fixed.

After a cursor advances past a rejected record, it is not read again unless it changes. The fix is often in another
table: a rate plan gets its missing rate, or a customer gets a valid name, unblocking its accounts and their bills.
This load finds such records through the error log instead, and does not advance any cursors.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from gridload.functions.frames import aggregate
from gridload.functions.sql import literal
from gridload.jobs.entities import ACCOUNTS, ALL_ENTITIES, CUSTOMERS, USAGE, Entity
from gridload.jobs.loads import DEFAULT_OPTIONS, LoadOptions, run_steps
from gridload.jobs.narrowing import around_accounts
from gridload.jobs.runs import Job, Run, recorded_run
from gridload.jobs.snapshots import as_of_run
from gridload.jobs.steps import StepResult
from gridload.operators.joins import lookup_join, prefilter_by_keys
from gridload.operators.merge import with_stored_values
from gridload.plans.changes import ACCOUNT_TABLES
from gridload.scratch import ScratchSpace, working_scratch
from gridload.session import run_concurrently
from gridload.sources.source import Source
from gridload.targets import tables
from gridload.targets.target import Target

RETRY = Job("REJECT_RETRY_JOB", "UPKEEP")


def open_rejects(
    entity: Entity, source: Source, target: Target, scratch: ScratchSpace
) -> DataFrame:
    """Stage and return the ids that are still in the source and have not been written since their last rejection."""
    key = entity.id_column
    errors_df = target.read(tables.ERROR).filter(
        f"source_entity = {literal(entity.origin.source_entity)}"
    )
    last_rejected_df = scratch.measured(
        aggregate(
            errors_df, ["source_record_id"], "max(error_timestamp) AS rejected_at"
        )
    )
    source_ids_df = source.rows(entity.read_from).selectExpr(
        key, f"{entity.origin.logged_id} AS source_record_id"
    )
    source_ids_df = prefilter_by_keys(
        source_ids_df, last_rejected_df, "source_record_id"
    )
    rejected_df = scratch.stage(
        lookup_join(source_ids_df, last_rejected_df, "source_record_id", "inner")
        .select(key, "rejected_at")
        .distinct()
    )
    joined_df = with_stored_values(
        rejected_df, target.read_for(entity.table, rejected_df), [key], ["etl_load_ts"]
    )
    return scratch.measured(
        joined_df.filter("(stored_etl_load_ts > rejected_at) IS NOT TRUE").select(key)
    )


def retry_rejects(
    source: Source, target: Target, run: Run, options: LoadOptions = DEFAULT_OPTIONS
) -> list[StepResult]:
    """Load the current version of each unresolved reject in dependency order. Rows that still fail are logged again."""
    with recorded_run(target, run, RETRY) as record, working_scratch(
        source.spark, options.scratch
    ) as scratch:
        source_tables = [*ACCOUNT_TABLES, USAGE.read_from]
        source = as_of_run(
            source,
            target,
            record,
            scratch,
            source_tables,
            reread=[*ACCOUNT_TABLES, "code_value"],
        )
        lookup_tasks = [
            partial(open_rejects, entity, source, target, scratch)
            for entity in ALL_ENTITIES
        ]
        ids = dict(
            zip(ALL_ENTITIES, run_concurrently(source.spark, lookup_tasks), strict=True)
        )

        source = source.replacing(
            {
                "monthly_usage": prefilter_by_keys(
                    source.rows("monthly_usage"), ids[USAGE], "usage_id"
                )
            }
        )
        source = around_accounts(source, ids[ACCOUNTS], scratch, ids[CUSTOMERS])
        extracts = {
            entity: partial(entity.extract_ids, source, run.business_date, ids[entity])
            for entity in ids
        }
        return run_steps(extracts, target, record, scratch, options)
