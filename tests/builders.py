"""Builders for small source tables used in tests. All names, addresses and numbers are synthetic.

Each row builder returns a valid row. Keyword arguments override its defaults.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridload.session import create_local_df
from gridload.sources.schemas import SOURCE_SCHEMAS, ddl
from gridload.sources.source import Source

TODAY = date(2026, 6, 1)


def utc_timestamp(day: int, hour: int = 0, month: int = 5) -> datetime:
    return datetime(2026, month, day, hour, tzinfo=UTC)


_DEFAULT_TIMESTAMPS = {"created_at": utc_timestamp(1), "updated_at": utc_timestamp(1)}


def customer(customer_id: str = "C1", **changes) -> dict:
    return {
        "customer_id": customer_id,
        "first_name": "Ada",
        "last_name": "Quill",
        "customer_type": "RESIDENTIAL",
        "account_status": "ACTIVE",
        "deleted_flag": "N",
        **_DEFAULT_TIMESTAMPS,
        **changes,
    }


def make_contact(contact_id: str = "K1", customer_id: str = "C1", **changes) -> dict:
    return {
        "contact_id": contact_id,
        "customer_id": customer_id,
        "contact_type": "EMAIL",
        "contact_value": f"{contact_id}@mail.example",
        "is_primary": True,
        "effective_date": date(2020, 1, 1),
        **_DEFAULT_TIMESTAMPS,
        **changes,
    }


def account(energy_account_id: str = "A1", customer_id: str = "C1", **changes) -> dict:
    return {
        "energy_account_id": energy_account_id,
        "customer_id": customer_id,
        "account_number": f"N-{energy_account_id}",
        "account_status": "ACTIVE",
        "rate_class": "RESIDENTIAL",
        "open_date": date(2020, 1, 1),
        "deleted_flag": "N",
        **_DEFAULT_TIMESTAMPS,
        **changes,
    }


def billing_account(
    billing_account_id: str = "B1", energy_account_id: str = "A1", **changes
) -> dict:
    return {
        "billing_account_id": billing_account_id,
        "energy_account_id": energy_account_id,
        "billing_account_nbr": f"N-{billing_account_id}",
        "billing_cycle": "01",
        "effective_date": date(2020, 1, 1),
        **_DEFAULT_TIMESTAMPS,
        **changes,
    }


def make_premise(
    premise_id: str = "P1", energy_account_id: str = "A1", **changes
) -> dict:
    return {
        "premise_id": premise_id,
        "energy_account_id": energy_account_id,
        "address_line1": "1 Mill Lane",
        "city": "Norby",
        "state_code": "VT",
        "zip_code": "05001",
        "premise_type": "RESIDENTIAL",
        "effective_date": date(2020, 1, 1),
        **_DEFAULT_TIMESTAMPS,
        **changes,
    }


def make_meter(meter_id: str = "M1", premise_id: str = "P1", **changes) -> dict:
    return {
        "meter_id": meter_id,
        "premise_id": premise_id,
        "meter_number": f"N-{meter_id}",
        "meter_type": "AMI",
        "install_date": date(2020, 1, 1),
        "is_active": True,
        **_DEFAULT_TIMESTAMPS,
        **changes,
    }


def bill(
    usage_id: str = "U1",
    energy_account_id: str = "A1",
    billing_month: str = "2026-04",
    **changes,
) -> dict:
    return {
        "usage_id": usage_id,
        "energy_account_id": energy_account_id,
        "premise_id": "P1",
        "meter_id": "M1",
        "billing_month": billing_month,
        "bill_start_date": date(2026, 4, 1),
        "bill_end_date": date(2026, 4, 30),
        "billing_days": 30,
        "kwh_usage": "500",
        "read_type": "ACTUAL",
        "rate_plan": "HOME",
        "total_billed": "71.28",
        "is_correction": False,
        **_DEFAULT_TIMESTAMPS,
        **changes,
    }


def code(code_value_id: int, domain: str, value: str, **changes) -> dict:
    return {
        "code_value_id": code_value_id,
        "domain": domain,
        "code": value,
        "code_label": value.title(),
        "is_active": True,
        **_DEFAULT_TIMESTAMPS,
        **changes,
    }


def make_tariff(
    code_value_id: int, rate_plan: str, attributes: Mapping | str | None, **changes
) -> dict:
    attributes_json = (
        json.dumps(attributes) if isinstance(attributes, Mapping) else attributes
    )
    return code(
        code_value_id, "RATE_PLAN", rate_plan, attributes=attributes_json, **changes
    )


CODES = [
    code(1, "ACCT_STATUS", "ACTIVE"),
    code(2, "ACCT_STATUS", "INACTIVE"),
    code(3, "CUST_TYPE", "RESIDENTIAL"),
    make_tariff(
        4, "HOME", {"fixed": 8.5, "energy": 0.115, "demand": None, "tax": 0.08}
    ),
]


def _get_row_values(layout: dict[str, str], row: Mapping) -> list:
    """Return the row's values in schema order. Decimal values may be passed as strings."""
    return [
        (
            Decimal(row[name])
            if data_type.startswith("decimal") and row.get(name) is not None
            else row.get(name)
        )
        for name, data_type in layout.items()
    ]


def make_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    schema = SOURCE_SCHEMAS[table]
    return create_local_df(
        spark, [_get_row_values(schema, row) for row in rows], ddl(schema)
    )


def make_source(spark: SparkSession, **tables: Iterable[Mapping]) -> Source:
    """Build a source from the given rows. Omitted tables are empty, except `code_value`, which defaults to `CODES`."""
    tables = {"code_value": CODES, **tables}
    return Source(spark, lambda table: make_df(spark, table, tables.get(table, ())))


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write the rows to a single Parquet file. Requires an active Spark session to parse the schema DDL."""
    schema = SOURCE_SCHEMAS[table]
    records = [
        dict(zip(schema, _get_row_values(schema, row), strict=True)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(ddl(schema)))),
        path,
    )


def write_source(source_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write the given rows to a source directory and return its path. Omitted tables are written empty."""
    for table in SOURCE_SCHEMAS:
        write_rows(source_dir / f"{table}.parquet", table, tables.get(table, ()))
    return str(source_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    pairs = collect_sorted_rows(df, f"{key} AS _key", f"{value} AS _value")
    assert len(dict(pairs)) == len(pairs), f"{key} repeats"
    return dict(pairs)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
