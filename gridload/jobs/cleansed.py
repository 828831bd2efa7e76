"""Load customers and accounts from a source with inconsistently formatted names and legacy status codes.

The regular loads store source values as is and reject a status such as ACT. This load title-cases names, maps
statuses to canonical codes, and records the inactivation reason and timestamp.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from gridload.functions.frames import with_columns
from gridload.functions.sql import to_flag
from gridload.jobs.dimensions import apply_soft_delete
from gridload.jobs.entities import ACCOUNTS, CUSTOMERS
from gridload.jobs.loads import DEFAULT_OPTIONS, LoadOptions, run_steps
from gridload.jobs.runs import Job, Run, recorded_run
from gridload.jobs.snapshots import as_of_run
from gridload.jobs.steps import StepResult
from gridload.operators.merge import with_stored_values
from gridload.operators.rules import first_failure
from gridload.plans import cleansing, constraints, exports, records
from gridload.plans.catalogue import UNMAPPED_STATUS_RULE
from gridload.scratch import working_scratch
from gridload.sources.source import Source
from gridload.targets import tables
from gridload.targets.target import Target

CLEANSED_LOAD = Job("CLEANSED_LOAD_JOB", "UPKEEP")


def _normalize_status(rows: DataFrame, translations: Mapping[str, str]) -> DataFrame:
    """Map each status to its canonical code, and mark rows with an unmapped status as rejected."""
    validated_df = first_failure(
        cleansing.translate_codes(rows, "account_status", translations),
        [UNMAPPED_STATUS_RULE],
    )
    return with_columns(
        validated_df,
        {"account_status": "canonical_code", "record_effective_ts": "updated_at"},
    )


def _with_inactivation_columns(
    changes_df: DataFrame, stored_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Set the inactivation reason and timestamp. A record that stays inactive, for any reason, keeps its timestamp."""
    joined_df = with_stored_values(
        apply_soft_delete(changes_df, stored_df, key).drop("is_stored"),
        stored_df,
        key,
        tables.INACTIVATION_COLUMNS,
    )
    reason_expr = "coalesce(deletion_reason, IF(canonical_code IN ('INACTIVE', 'CLOSED'), canonical_code, NULL))"
    inactivated_at_expr = "IF(stored_inactivation_reason IS NULL, source_updated_at, stored_inactivated_at)"
    return with_columns(
        joined_df,
        {
            "account_status": "canonical_code",
            "is_active": to_flag(
                f"canonical_code = 'ACTIVE' AND {reason_expr} IS NULL"
            ),
            "inactivation_reason": reason_expr,
            "inactivated_at": f"IF({reason_expr} IS NULL, NULL, {inactivated_at_expr})",
        },
    )


def _upsert_cleansed(
    rows: DataFrame, target: Target, run: Run, _: DataFrame | None, table: tables.Table
) -> None:
    changes_df = (
        records.build_customer_records(rows)
        if table is tables.CUSTOMER
        else records.build_account_records(rows)
    )
    changes_df = _with_inactivation_columns(
        changes_df, target.read_for(table, rows), table.key
    )
    target.upsert(table, run.stamp(changes_df), compute_once=True)


def _apply_account_constraints(
    accounts: DataFrame, target: Target, unique_numbers: bool
) -> DataFrame:
    checked_df = constraints.require_parent(
        accounts, target.read_for(tables.CUSTOMER, accounts), "customer_id"
    )
    if not unique_numbers:
        return checked_df
    key = ACCOUNTS.id_column
    stored_df = target.read_for(tables.ACCOUNT, accounts, on=["account_number"])
    return constraints.require_unique(
        checked_df,
        stored_df,
        ["account_number"],
        key,
        ("updated_at", key),
        "DUPLICATE_KEY",
    )


def cleansed_load(
    source: Source,
    target: Target,
    run: Run,
    options: LoadOptions = DEFAULT_OPTIONS,
    translations: Mapping[str, str] = cleansing.STATUS_TRANSLATIONS,
) -> list[StepResult]:
    """Cleanse and upsert all customers, then all accounts, in `source`. No cursor is read or advanced.

    A reject leaves any stored row unchanged. An account requires a stored customer even if other constraints are off.
    """
    customer_entity = replace(
        CUSTOMERS,
        constrain=CUSTOMERS.constrain if options.constrained else lambda rows, _: rows,
        write=partial(_upsert_cleansed, table=tables.CUSTOMER),
    )
    account_entity = replace(
        ACCOUNTS,
        constrain=partial(
            _apply_account_constraints, unique_numbers=options.constrained
        ),
        write=partial(_upsert_cleansed, table=tables.ACCOUNT),
    )
    with recorded_run(target, run, CLEANSED_LOAD) as record, working_scratch(
        source.spark, options.scratch
    ) as scratch:
        source = as_of_run(
            source,
            target,
            record,
            scratch,
            [customer_entity.read_from, account_entity.read_from],
            reread=[],
        )
        standardized_df = cleansing.standardize_names(
            _normalize_status(source.latest(customer_entity.read_from), translations)
        )
        extracts = {
            customer_entity: partial(
                exports.with_labels,
                exports.with_customer_attributes(standardized_df),
                source.rows("code_value"),
            ),
            account_entity: partial(
                _normalize_status, source.latest(account_entity.read_from), translations
            ),
        }
        return run_steps(
            extracts, target, record, scratch, replace(options, constrained=True)
        )
