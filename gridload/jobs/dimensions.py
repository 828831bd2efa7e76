"""Maintenance jobs for the customer, account, contact and code tables, separate from the regular loads."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from gridload.functions.frames import with_columns
from gridload.functions.sql import to_flag, literal
from gridload.jobs.entities import (
    ACCOUNTS,
    CUSTOMERS,
    write_account_tables,
    write_customers,
)
from gridload.jobs.error_log import RecordOrigin, log_rejects, log_warnings
from gridload.jobs.runs import Counters, Job, Run, recorded_run
from gridload.operators import merge
from gridload.operators.rules import filter_valid_rows, rejected
from gridload.plans import codes, exports, records, validation
from gridload.plans.catalogue import UNKNOWN_PARENT_CODE, validate_contacts
from gridload.plans.constraints import require_parent
from gridload.scratch import ScratchSpace, working_scratch
from gridload.session import run_concurrently
from gridload.sources.source import Source
from gridload.targets import tables
from gridload.targets.target import Target

CONTACT_LOAD = Job("CONTACT_LOAD_JOB", "UPKEEP")
CODE_LOAD = Job("REFERENCE_CODE_JOB", "UPKEEP")
SOFT_DELETE = Job("SOFT_DELETE_JOB", "UPKEEP")

DELETION_REASON = "SOURCE_DELETED"

# Predicates for whether a stored, non-deleted row is active, matching the regular loads.
_ACTIVE_BY_STATUS = {
    "utility_customer": (tables.CUSTOMER, "stored_account_status <> 'INACTIVE'"),
    "energy_account": (tables.ACCOUNT, "stored_account_status = 'ACTIVE'"),
}

CONTACT_ORIGIN = RecordOrigin("contacts", "CUSTOMER_CONTACT", "contact_id")


def _get_labelled_customers(source: Source) -> DataFrame:
    return exports.with_labels(
        exports.with_customer_attributes(source.latest("utility_customer")),
        source.rows("code_value"),
    )


def upsert_customers(source: Source, target: Target, run: Run) -> None:
    """Upsert every valid customer in `source`, without cursors or logging."""
    with working_scratch(source.spark) as scratch:
        write_customers(
            scratch.stage(
                filter_valid_rows(CUSTOMERS.validate(_get_labelled_customers(source)))
            ),
            target,
            run,
        )


def upsert_accounts(source: Source, target: Target, run: Run) -> None:
    """Upsert every valid row of the account export into its four tables, without cursors or logging."""
    with working_scratch(source.spark) as scratch:
        export_df = exports.account_export(source, run.business_date)
        write_account_tables(
            scratch.stage(filter_valid_rows(ACCOUNTS.validate(export_df))), target, run
        )


def apply_soft_delete(
    changes_df: DataFrame, stored_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Derive the target's soft-delete columns from `deleted_flag`, and add the resulting state `transition`.

    A row that stays deleted keeps its original deletion timestamp; reactivation clears it.
    """
    is_deleted = "deleted_flag <=> 'Y'"
    was_deleted = "stored_deletion_reason IS NOT NULL"
    transition_expr = f"""CASE
        WHEN {is_deleted} AND NOT {was_deleted} THEN 'DELETED'
        WHEN NOT {is_deleted} AND {was_deleted} THEN 'REACTIVATED'
        ELSE 'NONE' END"""
    return with_columns(
        merge.with_stored_values(
            changes_df,
            stored_df,
            key,
            ["deleted_at", "deletion_reason", "account_status", "is_active"],
        ),
        {
            "is_active": to_flag(f"NOT {is_deleted}"),
            "deleted_at": f"CASE WHEN {is_deleted} THEN IF({was_deleted}, stored_deleted_at, source_updated_at) END",
            "deletion_reason": f"IF({is_deleted}, {literal(DELETION_REASON)}, NULL)",
            "transition": transition_expr,
        },
    )


def merge_delete_flags(
    source: Source, target: Target, run: Run, scratch: ScratchSpace
) -> dict[tables.Table, DataFrame]:
    """Upsert the customers and accounts in `source` without validation, applying delete flags as soft deletes.

    Returns each table's staged changes with their `transition`.
    """
    accounts_df = source.latest("energy_account").selectExpr(
        "*", "updated_at AS record_effective_ts"
    )
    changes_by_table = {
        tables.CUSTOMER: records.build_customer_records(
            _get_labelled_customers(source)
        ),
        tables.ACCOUNT: records.build_account_records(
            validation.soft_close_accounts(accounts_df)
        ),
    }
    staged_by_table = scratch.stage_all(
        {
            table: apply_soft_delete(rows, target.read(table), table.key)
            for table, rows in changes_by_table.items()
        }
    )
    for table, rows in staged_by_table.items():
        target.upsert(table, run.stamp(rows))
    return staged_by_table


def apply_delete_flags(source: Source, target: Target, run: Run) -> None:
    """Propagate delete flags to the customers and accounts already in the target.

    Unlike `merge_delete_flags`, this inserts no rows and sets no business columns, so no row can bypass
    validation. A reactivated row becomes active only if its status allows it. Rows keep the run id and
    load timestamp of their last load, so that any rejected change to them stays unresolved.
    """
    with recorded_run(target, run, SOFT_DELETE) as record, working_scratch(
        source.spark
    ) as scratch:
        for source_table, (table, active_predicate) in _ACTIVE_BY_STATUS.items():
            flags_df = source.latest(source_table).selectExpr(
                *table.key, "deleted_flag", "updated_at AS source_updated_at"
            )
            matched_df = apply_soft_delete(
                flags_df, target.read(table), table.key
            ).filter("is_stored")
            matched_df = with_columns(
                matched_df,
                {"is_active": to_flag(f"is_active = 1 AND {active_predicate}")},
            )
            changed_df = matched_df.filter(
                "transition <> 'NONE' OR is_active <> stored_is_active"
            )
            updates_df = scratch.stage(
                changed_df.select(
                    *table.key, "is_active", "deleted_at", "deletion_reason"
                )
            )
            if update_count := updates_df.count():
                target.upsert(
                    table,
                    with_columns(updates_df, {"updated_at": literal(run.load_ts)}),
                )
            record.counters += Counters(update_count, updated=update_count)


def _upsert_with_counts(
    table: tables.Table, rows: DataFrame, target: Target, run: Run
) -> Counters:
    counters = Counters.of(
        merge.classify_changes(
            rows.select(*table.key), target.read_for(table, rows), table.key
        )
    )
    if counters.read:
        target.upsert(table, run.stamp(rows))
    return counters


def _validate_contacts(source: Source, as_of: date) -> DataFrame:
    contacts_df = records.contact_records(
        validate_contacts(source.latest("customer_contact")), as_of
    )
    return require_parent(
        contacts_df,
        filter_valid_rows(validation.judged_customers(source)),
        "customer_id",
        UNKNOWN_PARENT_CODE,
    )


def load_contacts(
    source: Source, target: Target, run: Run, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Cleanse and upsert the contacts that have a known type and a valid customer.

    An invalid email or phone number is loaded as is, with a warning. Returns all contacts with their
    `error_code` and `warning_code`; the result is readable for the lifetime of `scratch`.
    """
    with recorded_run(target, run, CONTACT_LOAD) as record, working_scratch(
        source.spark, scratch
    ) as job_scratch:
        validated_df = job_scratch.stage(_validate_contacts(source, run.business_date))
        warnings_df = with_columns(
            filter_valid_rows(validated_df).filter("warning_code IS NOT NULL"),
            {"error_code": "warning_code", "error_message": "warning_message"},
        )
        write_counters, rows_rejected, *_ = run_concurrently(
            source.spark,
            [
                partial(
                    _upsert_with_counts,
                    tables.CONTACT,
                    filter_valid_rows(validated_df),
                    target,
                    run,
                ),
                rejected(validated_df).count,
                partial(
                    log_rejects,
                    target,
                    run,
                    CONTACT_LOAD,
                    {CONTACT_ORIGIN: rejected(validated_df)},
                ),
                partial(
                    log_warnings,
                    target,
                    run,
                    CONTACT_LOAD,
                    {CONTACT_ORIGIN: warnings_df},
                ),
            ],
        )
        record.counters = write_counters + Counters(
            rows_rejected, rejected=rows_rejected
        )
        return validated_df


def upsert_codes(codes_df: DataFrame, target: Target, run: Run) -> Counters:
    """Upsert rows from the source code table, keyed on domain and code."""
    return _upsert_with_counts(
        tables.CODE,
        records.build_code_records(codes.deduplicate_codes(codes_df)),
        target,
        run,
    )


def load_codes(source: Source, target: Target, run: Run) -> None:
    """Load the code table, then add an inactive placeholder for each referenced code that is missing from it."""
    with recorded_run(target, run, CODE_LOAD) as record, working_scratch(
        source.spark
    ) as scratch:
        record.counters = upsert_codes(source.rows("code_value"), target, run)
        missing_df = merge.get_new_rows(
            target.read(tables.CODE),
            codes.get_referenced_codes(source),
            tables.CODE.key,
        )
        placeholders_df = scratch.stage(
            records.build_placeholder_code_records(missing_df)
        )
        record.counters += _upsert_with_counts(
            tables.CODE, placeholders_df, target, run
        )
