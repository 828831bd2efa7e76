"""Full load of all eight source tables, one table at a time and including history.

The initial load reads from the exports, so it stores only each account's current billing account, premise and
meter. This load stores every record, including expired ones, and enforces all target constraints. It seeds a cursor
per table so that the first changed-keys load doesn't have to reread everything.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from gridload.functions.frames import with_columns
from gridload.jobs.dimensions import CONTACT_ORIGIN
from gridload.jobs.entities import ACCOUNTS, CUSTOMERS, USAGE, Entity, upsert_records
from gridload.jobs.error_log import RecordOrigin
from gridload.jobs.loads import LoadOptions, run_steps
from gridload.jobs.reconcile import reconcile_totals
from gridload.jobs.runs import INITIAL, Run, recorded_run
from gridload.jobs.snapshots import as_of_run
from gridload.jobs.steps import StepResult
from gridload.operators.rules import Rule, first_failure, screened
from gridload.plans import (
    catalogue,
    constraints,
    rating,
    records,
    validation,
    watermarks,
    widths,
)
from gridload.scratch import working_scratch
from gridload.sources.schemas import id_column
from gridload.sources.source import Source
from gridload.targets import tables
from gridload.targets.target import Target

FULL_CONSTRAINTS = LoadOptions(widths=widths.TARGET_WIDTHS)


@dataclass(frozen=True)
class _TableLoad:
    """Load spec for one source table: validation rules, parent table, unique columns and as-of record mapping."""

    source_table: str
    table: tables.Table
    origin: RecordOrigin
    validate: Callable[[DataFrame], DataFrame]
    to_records: Callable[[DataFrame, date], DataFrame]
    parent: tables.Table | None = None
    unique: Sequence[str] = ()
    limits: Sequence[Rule] = ()

    def extract(self, source: Source, *_: object) -> DataFrame:
        if self.table is tables.USAGE:
            return rating.build_usage_export(
                source.latest(self.source_table),
                source.rows("code_value"),
                count_first=True,
            )
        key = id_column(self.source_table)
        exprs = {key: f"CAST({key} AS string)", "record_effective_ts": "updated_at"}
        return with_columns(
            widths.with_derived_columns(source, self.source_table), exprs
        )

    def constrain(self, batch_df: DataFrame, target: Target) -> DataFrame:
        parent_df = target.read_for(self.parent, batch_df) if self.parent else None

        def check_limits_and_foreign_key(df: DataFrame) -> DataFrame:
            df = first_failure(df, self.limits) if self.limits else df
            return (
                constraints.require_parent(df, parent_df, *self.parent.key)
                if self.parent
                else df
            )

        if not self.unique:
            return check_limits_and_foreign_key(batch_df)
        key = id_column(self.source_table)
        existing_df = target.read_for(self.table, batch_df, on=self.unique)
        order_by = ("updated_at", key)
        return constraints.apply_rules_and_require_unique(
            check_limits_and_foreign_key,
            batch_df,
            existing_df,
            self.unique,
            key,
            order_by,
            "DUPLICATE_KEY",
        )

    def write(
        self, df: DataFrame, target: Target, run: Run, former: DataFrame | None = None
    ) -> None:
        upsert_records(
            self.table, self.to_records(df, run.business_date), target, run, former
        )

    def as_entity(self) -> Entity:
        is_usage = self.table is tables.USAGE
        cursor = (
            watermarks.USAGE_CURSOR
            if is_usage
            else watermarks.table_cursor(self.source_table)
        )
        steps = {
            "extract": self.extract,
            "validate": self.validate,
            "constrain": self.constrain,
            "write": self.write,
        }
        return Entity(
            self.source_table,
            self.origin,
            self.source_table,
            self.table,
            cursor,
            "updated_at",
            **steps,
        )


def _build_origin(table: str) -> RecordOrigin:
    return RecordOrigin(table, table.upper(), id_column(table))


# In dependency order: parent tables before their children.
_TABLE_LOADS = (
    _TableLoad(
        "code_value",
        tables.CODE,
        _build_origin("code_value"),
        partial(
            first_failure,
            rules=[validation.not_null_rule("VAL-CODE-001", "code_value_id")],
        ),
        lambda df, _: records.build_code_records(df),
        unique=tables.CODE.key,
    ),
    _TableLoad(
        "utility_customer",
        tables.CUSTOMER,
        CUSTOMERS.origin,
        validation.validate_customers,
        lambda df, _: records.build_customer_records(df),
    ),
    _TableLoad(
        "customer_contact",
        tables.CONTACT,
        CONTACT_ORIGIN,
        catalogue.validate_contacts,
        records.contact_records,
        parent=tables.CUSTOMER,
    ),
    _TableLoad(
        "energy_account",
        tables.ACCOUNT,
        ACCOUNTS.origin,
        validation.validate_accounts,
        lambda df, _: records.build_account_records(df),
        parent=tables.CUSTOMER,
        unique=["account_number"],
    ),
    _TableLoad(
        "billing_account",
        tables.BILLING,
        _build_origin("billing_account"),
        partial(screened, rules=catalogue.build_billing_rules()),
        records.billing_history_records,
        parent=tables.ACCOUNT,
    ),
    _TableLoad(
        "premise",
        tables.PREMISE,
        _build_origin("premise"),
        partial(screened, rules=catalogue.build_premise_rules()),
        records.history_records,
        parent=tables.ACCOUNT,
    ),
    _TableLoad(
        "meter",
        tables.METER,
        _build_origin("meter"),
        partial(screened, rules=catalogue.build_meter_rules()),
        records.meter_history_records,
        parent=tables.PREMISE,
        unique=["meter_number"],
    ),
    _TableLoad(
        "monthly_usage",
        tables.USAGE,
        USAGE.origin,
        validation.validate_usage,
        lambda df, _: records.build_usage_records(df),
        parent=tables.ACCOUNT,
        unique=["energy_account_id", "billing_month"],
        limits=[constraints.CHARGE_OVERFLOW_RULE],
    ),
)
TABLE_ENTITIES = tuple(load.as_entity() for load in _TABLE_LOADS)


def load_all_entities(
    source: Source, target: Target, run: Run, options: LoadOptions = FULL_CONSTRAINTS
) -> list[StepResult]:
    """Load all tables in dependency order, reconcile row counts and usage totals, and seed each table's cursor."""
    with recorded_run(target, run, INITIAL) as run_record, working_scratch(
        source.spark, options.scratch
    ) as scratch:
        source_tables = [entity.read_from for entity in TABLE_ENTITIES]
        source = as_of_run(
            source, target, run_record, scratch, source_tables, reread=["code_value"]
        )
        source = source.with_sifted_latest(USAGE.read_from)
        extractors = {
            entity: partial(entity.extract, source, run.business_date, None)
            for entity in TABLE_ENTITIES
        }
        steps = run_steps(
            extractors, target, run_record, scratch, options, whole_table=True
        )
        reconcile_totals(target, run, INITIAL, steps[-1])
        for step in steps:
            run_record.move_cursor(
                step.entity.cursor_name, step.cursor, step.counters.written
            )
        return steps
