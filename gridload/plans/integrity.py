"""Table summaries and integrity checks for a loaded target. Each dataset here is built from a `Target`.

The loads maintain these constraints, but file storage does not enforce them, so a manual repair or a load
without constraints can silently violate them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridload.functions.frames import aggregate
from gridload.functions.sql import literal
from gridload.operators import bloom
from gridload.operators.checks import (
    Check,
    DatasetBuilder,
    build_duplicate_keys_dataset,
    run_checks,
    count_by_key,
)
from gridload.operators.joins import can_broadcast, get_orphan_rows, union_all
from gridload.targets.tables import (
    ACCOUNT,
    ALL_TABLES,
    BILLING,
    CHILD_TABLES,
    CODE,
    CONTACT,
    CUSTOMER,
    METER,
    PREMISE,
    USAGE,
    ChildTable,
    Table,
)
from gridload.targets.target import Target


def summarize_target_tables(target: Target) -> DataFrame:
    """Return the total, active and inactive row counts and the latest run id for each non-empty table."""

    def summarize_table(table: Table) -> DataFrame:
        def resolve_column(*candidates: str) -> str:
            return next(
                (name for name in candidates if name in table.layout),
                "CAST(NULL AS int)",
            )

        active_column = resolve_column("is_active", "is_current")
        return target.read(table).selectExpr(
            f"{literal(table.name)} AS table_name",
            "count(*) AS row_count",
            f"sum({active_column}) AS active_count",
            f"sum(1 - {active_column}) AS inactive_count",
            f"max({resolve_column('etl_run_id', 'run_id', 'last_run_id')}) AS last_run_id",
        )

    return union_all(map(summarize_table, ALL_TABLES)).filter("row_count > 0")


def _build_primary_key_spec(table: Table) -> tuple[str, DatasetBuilder]:
    dataset = build_duplicate_keys_dataset(
        lambda target: target.read(table), *table.key
    )
    return f"Repeated {' and '.join(table.key)} in {table.name}", dataset


def _build_unique_spec(
    table: Table, id_column: str, *columns: str
) -> tuple[str, DatasetBuilder]:
    def find_unique_violations(target: Target) -> DataFrame:
        df = target.read(table)
        if not can_broadcast(df):
            _, df = bloom.split_duplicate_candidates(df, columns, df)
        return aggregate(
            df, columns, f"min({id_column}) <> max({id_column}) AS is_shared"
        ).filter("is_shared")

    return (
        f"Values of {' and '.join(columns)} that several ids hold in {table.name}",
        find_unique_violations,
    )


def _parent(child: Table, parent: Table) -> tuple[str, DatasetBuilder]:
    def find_orphans(target: Target) -> DataFrame:
        return get_orphan_rows(
            count_by_key(target.read(child), *parent.key),
            target.read(parent),
            parent.key,
        )

    return f"Rows of {child.name} without their {parent.name}", find_orphans


def _build_soft_delete_spec(table: Table) -> tuple[str, DatasetBuilder]:
    def find_soft_delete_violations(target: Target) -> DataFrame:
        return target.read(table).filter(
            "deletion_reason IS NOT NULL AND is_active = 1"
        )

    return (
        f"Rows of {table.name} that are deleted and yet active",
        find_soft_delete_violations,
    )


def _build_single_current_row_check(check_id: str, child: ChildTable) -> Check:
    """Build a check for parents with multiple current rows. It only warns, as closing superseded rows is optional."""
    dataset = build_duplicate_keys_dataset(
        lambda target: target.read(child.table).filter(f"{child.current_flag} = 1"),
        child.parent,
    )
    return Check(
        check_id,
        f"Parents with several current rows in {child.table.name}",
        dataset,
        severity="WARN",
    )


# Tables keyed by the entity suffix of their check ids.
CHECKED_TABLES = {
    "CODE": CODE,
    "CUSTOMER": CUSTOMER,
    "CONTACT": CONTACT,
    "ACCOUNT": ACCOUNT,
    "BILLING": BILLING,
    "PREMISE": PREMISE,
    "METER": METER,
    "USAGE": USAGE,
}

CONSTRAINT_CHECKS = (
    *(
        Check(f"KEY-{entity}", *_build_primary_key_spec(table))
        for entity, table in CHECKED_TABLES.items()
        if table is not CODE
    ),
    Check(
        "UNIQUE-ACCOUNT",
        *_build_unique_spec(ACCOUNT, "energy_account_id", "account_number"),
    ),
    Check("UNIQUE-METER", *_build_unique_spec(METER, "meter_id", "meter_number")),
    Check(
        "UNIQUE-USAGE",
        *_build_unique_spec(USAGE, "usage_id", "energy_account_id", "billing_month"),
    ),
    Check("UNIQUE-CODE", *_build_unique_spec(CODE, "code_value_id", "domain", "code")),
    Check("PARENT-CONTACT", *_parent(CONTACT, CUSTOMER)),
    Check("PARENT-ACCOUNT", *_parent(ACCOUNT, CUSTOMER)),
    Check("PARENT-BILLING", *_parent(BILLING, ACCOUNT)),
    Check("PARENT-PREMISE", *_parent(PREMISE, ACCOUNT)),
    Check("PARENT-METER", *_parent(METER, PREMISE)),
    Check("PARENT-USAGE", *_parent(USAGE, ACCOUNT)),
    Check("DELETED-CUSTOMER", *_build_soft_delete_spec(CUSTOMER)),
    Check("DELETED-ACCOUNT", *_build_soft_delete_spec(ACCOUNT)),
)
TARGET_CHECKS = (
    *CONSTRAINT_CHECKS,
    *(
        _build_single_current_row_check(f"CURRENT-{name}", child)
        for name, child in CHILD_TABLES.items()
    ),
)


def verify_target(
    target: Target, checks: Sequence[Check] = CONSTRAINT_CHECKS
) -> DataFrame:
    """Return one result per check, with its `entity` and that entity's row count. A missing table counts as empty."""
    entities = {check.check_id.partition("-")[2] for check in checks}
    row_counts = union_all(
        target.read(CHECKED_TABLES[entity]).selectExpr(
            f"'{entity}' AS entity", "count(*) AS rows_checked"
        )
        for entity in sorted(entities)
    )
    results = run_checks(checks, target).selectExpr(
        "*", "substring_index(check_id, '-', -1) AS entity"
    )
    return results.join(row_counts, "entity").drop("actual_rows")
