"""Daily incremental load with one cursor per source table.

The export's timestamp covers only the rows it selects, so it misses expirations, meter removals and
code changes. Tracking changes per table detects those too.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from gridload.jobs.closing import close_ended_rows
from gridload.jobs.dimensions import upsert_codes
from gridload.jobs.entities import ACCOUNTS, CUSTOMERS
from gridload.jobs.loads import DEFAULT_OPTIONS, LoadOptions, run_steps
from gridload.jobs.narrowing import around_accounts
from gridload.jobs.runs import DAILY, CursorUpdate, Run, recorded_run
from gridload.jobs.snapshots import as_of_run
from gridload.jobs.steps import StepResult
from gridload.operators.cursors import Cursor, get_high_watermark
from gridload.operators.joins import union_all
from gridload.plans import changes
from gridload.plans.watermarks import CursorName, table_cursor
from gridload.scratch import working_scratch
from gridload.session import run_concurrently
from gridload.sources.schemas import id_column
from gridload.sources.source import Source
from gridload.targets.target import Target

_CODE_TABLE = "code_value"
_ACCOUNT_KEY = "energy_account_id"


def get_cursor_updates(
    source: Source, cursors: Mapping[str, Cursor]
) -> dict[CursorName, CursorUpdate]:
    """Return each table's cursor update, to apply after its changes are written. Ids aren't compared across tables."""

    def get_update(table: str) -> CursorUpdate:
        if table == _CODE_TABLE:
            changed_df = changes.get_changed_codes(source.rows(table), cursors[table])
            return CursorUpdate(
                *get_high_watermark(
                    changed_df, "updated_at", "CAST(code_value_id AS string)"
                )
            )
        return CursorUpdate(
            *get_high_watermark(
                source.changed(table, cursors[table]), "updated_at", id_column(table)
            )
        )

    updates = run_concurrently(
        source.spark, [partial(get_update, table) for table in cursors]
    )
    return dict(zip(map(table_cursor, cursors), updates, strict=True))


def daily_load_by_changed_keys(
    source: Source, target: Target, run: Run, options: LoadOptions = DEFAULT_OPTIONS
) -> list[StepResult]:
    """Reload the changed codes, then every customer and account affected by a changed row or code.

    Superseded or ended billing accounts, premises and meters are closed regardless of `options`.
    Every cursor's lower and upper bounds are fixed before extraction, so a row that arrives during the run
    is read by the next one.
    """
    with recorded_run(target, run, DAILY) as record, working_scratch(
        source.spark, options.scratch
    ) as scratch:
        tracked_tables = [*changes.ACCOUNT_TABLES, _CODE_TABLE]
        source = as_of_run(
            source, target, record, scratch, tracked_tables, reread=tracked_tables
        )
        stored_cursors = record.read_cursors(target, map(table_cursor, tracked_tables))
        cursors = {
            table: stored_cursors[table_cursor(table)] for table in tracked_tables
        }
        record.moves = get_cursor_updates(source, cursors)

        start_cursors = {
            table: cursor.rewound(options.lookback) for table, cursor in cursors.items()
        }
        upsert_codes(
            changes.get_changed_codes(
                source.rows(_CODE_TABLE), start_cursors[_CODE_TABLE]
            ),
            target,
            run,
        )
        account_key_dfs = [
            changes.get_changed_account_keys(source, start_cursors),
            changes.compute_code_change_impact(source, start_cursors[_CODE_TABLE]),
        ]
        if options.lapsed_since:
            account_key_dfs.append(
                changes.get_accounts_with_expired_rows(
                    source, options.lapsed_since, run.business_date
                )
            )
        ids = scratch.stage_all(
            {
                CUSTOMERS: changes.get_changed_customer_keys(
                    source,
                    start_cursors["utility_customer"],
                    start_cursors[_CODE_TABLE],
                ),
                ACCOUNTS: union_all(
                    df.select(_ACCOUNT_KEY) for df in account_key_dfs
                ).distinct(),
            }
        )
        filtered_source = around_accounts(
            source, ids[ACCOUNTS], scratch, ids[CUSTOMERS]
        )
        extracts = {
            entity: partial(
                entity.extract_ids, filtered_source, run.business_date, ids[entity]
            )
            for entity in ids
        }
        step_results = run_steps(
            extracts, target, record, scratch, replace(options, retire=True)
        )
        close_ended_rows(filtered_source, target, run)
        return step_results
