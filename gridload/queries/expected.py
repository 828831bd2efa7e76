"""Independent DuckDB reference SQL that defines each query's expected results for the tests.

`sql/<query>.sql` is the reference SQL for one query, using the default business date and last load. Columns it
can't reproduce, such as free text or estimates, are listed on its first line as `-- Leaves out: ...`.

`sql/parts/` holds shared SQL fragments. In any file, `{{name}}` includes another file as a table,
and `{{early name}}` does the same against the source as of the last load.
"""

from __future__ import annotations

import re
from importlib.resources import files

from gridload.sources.schemas import VERSIONED_SCHEMAS

_SQL_DIR = files(__package__) / "sql"

_INCLUDE_PATTERN = re.compile(r"\{\{(early )?(\w+)\}\}")
_OMITTED_COLUMNS_PATTERN = re.compile(r"-- Leaves out: (.*)")
_BEFORE_LAST_LOAD_PREDICATE = (
    "updated_at IS NULL OR updated_at < TIMESTAMPTZ '2026-05-15 00:00:00+00'"
)


def list_queries_with_expected_sql() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def get_omitted_columns(name: str) -> list[str]:
    """Return the columns omitted from a query's reference SQL."""
    match = _OMITTED_COLUMNS_PATTERN.match(_text(name))
    return match[1].split(", ") if match else []


def build_expected_sql(name: str) -> str:
    """Build a self-contained SQL statement for a connection with the source tables registered as views."""
    return resolve_includes(_text(name))


def _text(name: str) -> str:
    path = _SQL_DIR / f"{name}.sql"
    return (path if path.is_file() else _SQL_DIR / "parts" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def resolve_includes(statement: str, early_tables: bool = False) -> str:
    """Resolve include placeholders by prepending each referenced file as a common table expression (CTE)."""
    ctes = (
        {
            table: f"FROM {table} WHERE {_BEFORE_LAST_LOAD_PREDICATE}"
            for table in VERSIONED_SCHEMAS
        }
        if early_tables
        else {}
    )

    def register_cte(match: re.Match) -> str:
        early_modifier, name = match.groups()
        alias = f"{'early' if early_modifier else 'the'}_{name}"
        if alias not in ctes:
            body = (
                resolve_includes(_text(name), early_tables=True)
                if early_modifier
                else _INCLUDE_PATTERN.sub(register_cte, _text(name))
            )
            ctes[alias] = body
        return alias

    body = _INCLUDE_PATTERN.sub(register_cte, statement)
    cte_definitions = ",\n".join(
        f"{alias} AS (\n{sql}\n)" for alias, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body}\n)" if ctes else body
