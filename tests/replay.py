"""In-memory reference implementation of the seven loads in `standing_target_cycle`, using DuckDB-computed exports."""

from __future__ import annotations

from collections.abc import Callable
from operator import itemgetter

from gridload.functions.dates import EPOCH
from gridload.queries.expected import resolve_includes
from tests.comparison import connect

ID_COLUMNS = {
    "CUSTOMER": "customer_id",
    "ACCOUNT": "energy_account_id",
    "USAGE": "usage_id",
}
EXPORTS = {
    "CUSTOMER": "initial_customers",
    "ACCOUNT": "judged_account_export",
    "USAGE": "storable_usage",
}


def get_cursor_position(entity: str, row: dict) -> tuple:
    changed_at = row["updated_at" if entity == "USAGE" else "record_effective_ts"]
    return changed_at is not None, changed_at or EPOCH, row[ID_COLUMNS[entity]]


def enforce_unique_constraint(
    rows: list[dict], stored: dict[str, dict], get_value: Callable, id_column: str
) -> list[dict]:
    id_by_value = {get_value(row): row[id_column] for row in stored.values()}
    seen_values = set()
    valid_rows = []
    for row in rows:
        if (
            get_value(row) is None
            or id_by_value.get(get_value(row), row[id_column]) == row[id_column]
            and get_value(row) not in seen_values
        ):
            seen_values.add(get_value(row))
            valid_rows.append(row)
    return valid_rows


class ReferenceTarget:
    def __init__(self) -> None:
        self.stored = {entity: {} for entity in (*ID_COLUMNS, "METER")}
        self.rejected = {entity: set() for entity in ID_COLUMNS}
        self.deleted = {entity: set() for entity in ID_COLUMNS}

    def load(self, entity: str, rows: list[dict]) -> tuple:
        """Upsert the valid rows and return their highest cursor position."""
        id_column = ID_COLUMNS[entity]
        stored = self.stored
        valid_rows = sorted(
            (row for row in rows if row["error_code"] is None),
            key=lambda row: get_cursor_position(entity, row),
        )
        if entity == "ACCOUNT":
            valid_rows = [
                row for row in valid_rows if row["customer_id"] in stored["CUSTOMER"]
            ]
            valid_rows = enforce_unique_constraint(
                valid_rows, stored["ACCOUNT"], itemgetter("account_number"), id_column
            )
            valid_rows = enforce_unique_constraint(
                valid_rows, stored["METER"], itemgetter("meter_number"), "meter_id"
            )
            meter_rows = [
                row
                for row in valid_rows
                if (row["meter_id"] or "").strip() and row["premise_id"].strip()
            ]
            stored["METER"] |= {row["meter_id"]: row for row in meter_rows}
        elif entity == "USAGE":
            valid_rows = [
                row
                for row in valid_rows
                if row["energy_account_id"] in stored["ACCOUNT"]
            ]
            valid_rows = enforce_unique_constraint(
                valid_rows,
                stored["USAGE"],
                itemgetter("energy_account_id", "billing_month"),
                id_column,
            )
        stored[entity] |= {row[id_column]: row for row in valid_rows}
        self.rejected[entity] |= {row[id_column] for row in rows} - {
            row[id_column] for row in valid_rows
        }
        return max(
            [
                (True, EPOCH, ""),
                *(get_cursor_position(entity, row) for row in valid_rows),
            ]
        )

    def state(self) -> list[tuple]:
        def count_active(entity: str, is_active: Callable[[dict], bool]) -> int:
            return sum(
                is_active(row)
                for key, row in self.stored[entity].items()
                if key not in self.deleted[entity]
            )

        metrics = {
            "CUSTOMER": (
                count_active(
                    "CUSTOMER", lambda row: row["customer_status"] != "INACTIVE"
                ),
                None,
            ),
            "ACCOUNT": (
                count_active("ACCOUNT", lambda row: row["account_status"] == "ACTIVE"),
                None,
            ),
            "USAGE": (
                None,
                sum(row["calc_total_billed"] for row in self.stored["USAGE"].values()),
            ),
        }
        return [
            (entity, len(self.stored[entity]), *metrics[entity], 0)
            for entity in ID_COLUMNS
        ]


def replay_load_cycle(source_dir: str) -> list[tuple]:
    """Return the expected output rows of the load cycle."""
    with connect(source_dir) as connection:

        def fetch_rows(sql: str) -> list[dict]:
            return connection.sql(resolve_includes(sql)).to_arrow_table().to_pylist()

        def fetch_ids(entity: str, sql: str) -> set[str]:
            return {row[ID_COLUMNS[entity]] for row in fetch_rows(sql)}

        initial_exports = {
            entity: fetch_rows(f"FROM {{{{early {name}}}}}")
            for entity, name in EXPORTS.items()
        }
        current_exports = {
            entity: fetch_rows(f"FROM {{{{{name}}}}}")
            for entity, name in EXPORTS.items()
        }
        soft_deleted_ids = {
            "CUSTOMER": fetch_ids(
                "CUSTOMER", "FROM {{customers}} WHERE deleted_flag = 'Y'"
            ),
            "ACCOUNT": fetch_ids(
                "ACCOUNT", "FROM {{accounts}} WHERE deleted_flag = 'Y'"
            ),
        }
        changed_account_ids = fetch_ids(
            "ACCOUNT", "FROM {{daily_load_by_changed_keys}}"
        )
        monthly_usage_ids = fetch_ids(
            "USAGE", "FROM {{load_billing_month}} WHERE action = 'LOADED'"
        )

    target, states = ReferenceTarget(), []

    def load_incremental(entity: str) -> None:
        target.load(
            entity,
            [
                row
                for row in current_exports[entity]
                if get_cursor_position(entity, row) > cursors[entity]
            ],
        )

    def load_ids(entity: str, ids: set[str]) -> None:
        target.load(
            entity,
            [row for row in current_exports[entity] if row[ID_COLUMNS[entity]] in ids],
        )

    def record_state(step: int) -> None:
        states.extend((step, *state) for state in target.state())

    cursors = {
        entity: target.load(entity, initial_exports[entity]) for entity in ID_COLUMNS
    }
    record_state(1)
    target.deleted |= {
        entity: keys & target.stored[entity].keys()
        for entity, keys in soft_deleted_ids.items()
    }
    record_state(2)
    load_incremental("CUSTOMER")
    load_incremental("ACCOUNT")
    record_state(3)
    load_ids("ACCOUNT", changed_account_ids)
    record_state(4)
    load_ids("USAGE", monthly_usage_ids)
    record_state(5)
    load_incremental("USAGE")
    record_state(6)
    for entity in ID_COLUMNS:
        load_ids(entity, set(target.rejected[entity]))
    record_state(7)
    return sorted(states)
