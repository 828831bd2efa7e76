"""Row-level validation. A list of rules compiles to one expression, evaluated in a single pass with no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.frames import pushdown_barrier, with_columns
from gridload.functions.sql import any_of, literal


class Action(StrEnum):
    """How to handle a row that violates a rule. Every action except REJECT is a warning."""

    REJECT = "REJECT"
    WARN = "WARN"
    SET_NULL = "SET_NULL"
    DEFAULT = "DEFAULT"


@dataclass(frozen=True)
class Rule:
    """A validation rule that is violated when `broken_when` is true. A null result is not a violation.

    `message` is static text, so it cannot leak PII into logs. `repairs` maps columns
    to the expressions that replace them when the rule is violated.
    """

    code: str
    broken_when: str
    message: str
    action: Action = Action.REJECT
    repairs: Mapping[str, str] = field(default_factory=dict)


def first_failure(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Set `error_code` and `error_message` from the first violated rule, or to null if all rules pass.

    Existing errors in `df` are preserved, so rule sets can be chained.
    """
    has_error_column = "error_code" in df.columns
    existing_error_branch = (
        "WHEN error_code IS NOT NULL THEN -1 " if has_error_column else ""
    )
    branches = " ".join(
        f"WHEN {rule.broken_when} THEN {index}" for index, rule in enumerate(rules)
    )
    rule_index_expr = pushdown_barrier(f"CASE {existing_error_branch}{branches} END")

    def build_error_expr(column: str, values: Sequence[str]) -> str:
        lookup_expr = f"get(array({', '.join(map(literal, values))}), _rule)"
        return f"coalesce({column}, {lookup_expr})" if has_error_column else lookup_expr

    error_columns = {
        "error_code": build_error_expr("error_code", [rule.code for rule in rules]),
        "error_message": build_error_expr(
            "error_message", [rule.message for rule in rules]
        ),
    }
    return with_columns(
        df.selectExpr("*", f"{rule_index_expr} AS _rule"), error_columns
    ).drop("_rule")


def apply_all_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `violations`, an array of all violated rules sorted by code, and the `is_rejected` flag.

    Repairs from violated warning rules are applied to accepted rows; rejected rows are left unchanged.
    """
    violation_exprs = (
        f"IF({rule.broken_when}, named_struct('error_code', {literal(rule.code)}, "
        f"'action', {literal(rule.action.value)}, 'error_message', {literal(rule.message)}), NULL)"
        for rule in sorted(rules, key=lambda rule: rule.code)
    )
    reject_condition = any_of(
        [*(rule.broken_when for rule in rules if rule.action is Action.REJECT), "false"]
    )
    validated_df = df.selectExpr(
        "*",
        f"array_compact(array({', '.join(violation_exprs)})) AS violations",
        f"{reject_condition} IS TRUE AS is_rejected",
    )
    repair_exprs: dict[str, str] = {}
    for rule in rules:
        for column, replacement in rule.repairs.items():
            repair_exprs[column] = (
                f"IF(NOT is_rejected AND ({rule.broken_when}), {replacement}, {repair_exprs.get(column, column)})"
            )
    return validated_df.withColumns(
        {
            column: F.expr(expr).cast(df.schema[column].dataType)
            for column, expr in repair_exprs.items()
        }
    )


def screened(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Repair rows with `apply_all_rules`, then add the code and message of the first error and first warning."""
    severity_filters = {"error": "action = 'REJECT'", "warning": "action <> 'REJECT'"}
    violation_columns = {
        f"{severity}_{suffix}": f"get(filter(violations, broken -> broken.{condition}), 0).error_{suffix}"
        for severity, condition in severity_filters.items()
        for suffix in ("code", "message")
    }
    return with_columns(apply_all_rules(df, rules), violation_columns).drop(
        "violations", "is_rejected"
    )


def explode_violations(validated_df: DataFrame) -> DataFrame:
    """Explode `apply_all_rules` output into one row per violation, with `error_code`, `action` and `error_message`."""
    return validated_df.selectExpr("*", "inline(violations)").drop("violations")


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("error_code IS NULL")


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("error_code IS NOT NULL")
