"""Row-level checks for the target's length, precision, foreign key and uniqueness constraints.

Parquet enforces none of them, and a database would fail the whole load for one bad row. Each function
takes rows that passed validation and sets `error_code` on those that violate a constraint. Rules run
in order, each on the rows that have not yet been rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.sql import any_of
from gridload.operators import bloom
from gridload.operators.joins import can_broadcast, with_parent_flag, lookup_join
from gridload.operators.ranking import flag_first_per_key, with_row_number
from gridload.operators.rules import Rule, first_failure
from gridload.plans.catalogue import UNKNOWN_PARENT_CODE
from gridload.plans.rating import CHARGES

CONSTRAINT_ERROR_CODES = (
    "TOO_LONG",
    "OVERFLOW",
    "NO_PARENT",
    "DUPLICATE_KEY",
    "DUPLICATE_METER",
)

# Size limits of the target columns.
MAX_FULL_NAME_LENGTH = 300
MAX_USAGE_ID_LENGTH = 30
CHARGE_LIMIT = 100_000_000


def max_length_rule(column: str, limit: int) -> Rule:
    return Rule(
        "TOO_LONG",
        f"length({column}) > {limit}",
        f"{column} has more than {limit} characters",
    )


CHARGE_OVERFLOW_RULE = Rule(
    "OVERFLOW",
    any_of(f"abs({charge}) >= {CHARGE_LIMIT}" for charge in CHARGES.values()),
    "a charge is too large to store",
)
USAGE_LIMIT_RULES = (
    max_length_rule("usage_id", MAX_USAGE_ID_LENGTH),
    CHARGE_OVERFLOW_RULE,
)


def require_parent(
    df: DataFrame, parents: DataFrame, join_key: str, error_code: str = "NO_PARENT"
) -> DataFrame:
    """Reject orphan rows, so that rejecting a parent cascades to its children."""
    rule = Rule(error_code, "NOT _has_parent", f"{join_key} refers to no known record")
    return first_failure(
        with_parent_flag(df, parents, join_key, "_has_parent"), [rule]
    ).drop("_has_parent")


def resolve_surrogate_keys(
    children: DataFrame, parents: DataFrame, join_key: str, surrogate_key: str
) -> DataFrame:
    """Add the parent's row number, ordered by ID, as `surrogate_key`. Reject children with no matching parent."""
    key_lookup = with_row_number(parents.select(join_key), surrogate_key, [join_key])
    orphan_rule = Rule(
        UNKNOWN_PARENT_CODE,
        f"{surrogate_key} IS NULL",
        f"{join_key} is unknown or was rejected",
    )
    return first_failure(lookup_join(children, key_lookup, join_key), [orphan_rule])


def require_no_target_conflict(
    df: DataFrame,
    stored: DataFrame,
    columns: Sequence[str],
    id_column: str,
    error_code: str,
) -> DataFrame:
    """Reject rows whose unique key already exists in the target with a different `id_column` value."""
    stored_ids = stored.groupBy(*columns).agg(
        F.expr(f"min({id_column}) AS _least"), F.expr(f"max({id_column}) AS _greatest")
    )
    has_conflict = f"_least <> {id_column} OR _greatest <> {id_column}"
    rule = Rule(
        error_code,
        has_conflict,
        f"another record already has this {' and '.join(columns)}",
    )
    return first_failure(lookup_join(df, stored_ids, columns), [rule]).drop(
        "_least", "_greatest"
    )


def require_unique(
    df: DataFrame,
    stored: DataFrame,
    columns: Sequence[str],
    id_column: str,
    order_by: Sequence[str],
    error_code: str,
) -> DataFrame:
    """Reject rows whose unique key belongs to another target record, then all but the first row per key.

    The last column in `order_by` must be the row ID. Keys containing nulls are never duplicates.
    """
    is_eligible = " AND ".join(
        ["error_code IS NULL", *(f"{column} IS NOT NULL" for column in columns)]
    )
    message = f"an earlier record of this load has the same {' and '.join(columns)}"
    duplicate_rule = Rule(error_code, f"{is_eligible} AND NOT _first", message)
    df = require_no_target_conflict(df, stored, columns, id_column, error_code)
    df = flag_first_per_key(
        df, "_first", columns, order_by, row_id=order_by[-1], eligible=is_eligible
    )
    return first_failure(df, [duplicate_rule]).drop("_first")


def apply_rules_and_require_unique(
    apply_row_rules: Callable[[DataFrame], DataFrame],
    batch: DataFrame,
    stored: DataFrame,
    columns: Sequence[str],
    id_column: str,
    order_by: Sequence[str],
    error_code: str,
) -> DataFrame:
    """Check a staged batch with `apply_row_rules`, which must evaluate rows independently, then `require_unique`.

    For large batches, only duplicate candidates are shuffled to find the first row per key.
    """
    if can_broadcast(batch):
        return require_unique(
            apply_row_rules(batch), stored, columns, id_column, order_by, error_code
        )
    unique_rows, duplicate_candidates = map(
        apply_row_rules, bloom.split_duplicate_candidates(batch, columns, batch)
    )
    checked_candidates = require_unique(
        duplicate_candidates, stored, columns, id_column, order_by, error_code
    )
    return checked_candidates.unionByName(
        require_no_target_conflict(unique_rows, stored, columns, id_column, error_code)
    )


def check_customers(customers: DataFrame) -> DataFrame:
    """Reject customers whose full name exceeds the target column length."""
    return first_failure(
        customers, [max_length_rule("full_name_normalized", MAX_FULL_NAME_LENGTH)]
    )


def check_accounts(
    accounts: DataFrame,
    stored_customers: DataFrame,
    stored_accounts: DataFrame,
    stored_meters: DataFrame,
) -> DataFrame:
    """Reject accounts with no stored customer, a duplicate account number or a duplicate meter number."""
    order_by = ("record_effective_ts", "energy_account_id")
    checked = require_parent(accounts, stored_customers, "customer_id")
    checked = require_unique(
        checked,
        stored_accounts,
        ["account_number"],
        "energy_account_id",
        order_by,
        "DUPLICATE_KEY",
    )
    return require_unique(
        checked,
        stored_meters,
        ["meter_number"],
        "meter_id",
        order_by,
        "DUPLICATE_METER",
    )


def check_usage(
    usage: DataFrame, stored_accounts: DataFrame, stored_usage: DataFrame
) -> DataFrame:
    """Reject bills that exceed column limits, have no stored account, or duplicate an account and billing month."""

    def apply_row_rules(df: DataFrame) -> DataFrame:
        return require_parent(
            first_failure(df, USAGE_LIMIT_RULES), stored_accounts, "energy_account_id"
        )

    unique_key = ["energy_account_id", "billing_month"]
    order_by = ("updated_at", "usage_id")
    return apply_rules_and_require_unique(
        apply_row_rules,
        usage,
        stored_usage,
        unique_key,
        "usage_id",
        order_by,
        "DUPLICATE_KEY",
    )
