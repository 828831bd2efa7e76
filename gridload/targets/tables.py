"""Schemas, keys and partitioning of the target tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from gridload.functions.dates import month_partition
from gridload.sources.schemas import CONTROL_SCHEMAS, VERSIONED_SCHEMAS, columns, ddl


@dataclass(frozen=True)
class Partitioning:
    """A table's partitioning scheme, which lets a write replace only the affected partitions.

    label:  a SQL expression over `columns` that computes a row's partition value.
    mixed:  whether a write typically spans many partitions, so its rows must first be shuffled by partition.
    """

    columns: tuple[str, ...]
    label: str
    mixed: bool = False


BY_MONTH = Partitioning(
    ("billing_month",), month_partition("billing_month"), mixed=True
)
BY_LOAD = Partitioning(("load_number",), "CAST(load_number AS string)")
BY_RUN_STEP = Partitioning(
    ("run_id", "step_name"),
    "run_id || '-' || regexp_replace(step_name, '[^A-Za-z0-9]', '_')",
)


@dataclass(frozen=True, eq=False)
class Table:
    """A target table definition.

    key:          the primary key columns.
    insert_only:  columns that are set on insert and never updated.
    bucketed:     whether rows are bucketed by key hash, for large tables with no natural partition column.
    """

    name: str
    key: tuple[str, ...]
    layout: dict[str, str]
    insert_only: tuple[str, ...] = ("created_at",)
    partitioning: Partitioning | None = None
    bucketed: bool = False

    @property
    def placed_by(self) -> tuple[str, ...]:
        """The columns that determine a row's partition or bucket."""
        return (
            self.key
            if self.bucketed
            else self.partitioning.columns if self.partitioning else ()
        )

    @property
    def ddl(self) -> str:
        return ddl(self.layout)

    def updated_among(self, column_names: Iterable[str]) -> list[str]:
        """Return the updatable columns in `column_names`, excluding key and insert-only columns."""
        return [
            name for name in column_names if name not in (*self.key, *self.insert_only)
        ]

    def without(self, column: str) -> Table:
        """Return a copy of this definition without `column`, matching the schema before it was added."""
        return replace(
            self,
            layout={
                name: data_type
                for name, data_type in self.layout.items()
                if name != column
            },
        )

    def conform(self, df: DataFrame, complete: bool = False) -> DataFrame:
        """Select the table's columns in `df`, cast to their declared types. `complete` adds missing ones as nulls."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in self.layout.items()
                if complete or name in input_columns
            )
        )


_AUDIT_COLUMNS_DDL = """source_updated_at timestamp, etl_run_id bigint, etl_load_ts timestamp,
    created_at timestamp, updated_at timestamp"""
_SOFT_DELETE_COLUMNS_DDL = "deleted_at timestamp, deletion_reason, inactivated_at timestamp, inactivation_reason"
_VALIDITY_COLUMNS_DDL = (
    "effective_date date, end_date date, is_current int, replaced_by, close_reason"
)

# Columns populated only by the cleansed load.
INACTIVATION_COLUMNS = ("inactivation_reason", "inactivated_at")

CODE = Table(
    "ref_code_value",
    ("domain", "code"),
    columns(f"""
        domain, code, code_value_id bigint, code_label, description, display_order int,
        is_active int, is_placeholder int, {_AUDIT_COLUMNS_DDL}"""),
)

CUSTOMER = Table(
    "tgt_customer",
    ("customer_id",),
    columns(f"""
        customer_id, first_name, last_name, middle_name, name_suffix, full_name_normalized, full_name,
        customer_type, customer_type_label, preferred_language, account_status, account_status_label, status_reason,
        is_active int, {_SOFT_DELETE_COLUMNS_DDL}, {_AUDIT_COLUMNS_DDL}"""),
    bucketed=True,
)

CONTACT = Table(
    "tgt_customer_contact",
    ("contact_id",),
    columns(f"""
        contact_id, customer_id, contact_type, contact_value, is_primary int, is_verified int,
        effective_date date, end_date date, is_current int, {_AUDIT_COLUMNS_DDL}"""),
    bucketed=True,
)

ACCOUNT = Table(
    "tgt_energy_account",
    ("energy_account_id",),
    columns(
        f"""
        energy_account_id, customer_id, account_number, account_status, service_type, rate_class,
        open_date date, close_date date, is_active int, {_SOFT_DELETE_COLUMNS_DDL}, {_AUDIT_COLUMNS_DDL}"""
    ),
    bucketed=True,
)

BILLING = Table(
    "tgt_billing_account",
    ("billing_account_id",),
    columns(
        f"""
        billing_account_id, energy_account_id, billing_account_nbr, billing_cycle, payment_method,
        auto_pay_enrolled int, paperless_enrolled int, {_VALIDITY_COLUMNS_DDL}, {_AUDIT_COLUMNS_DDL}"""
    ),
    insert_only=("effective_date", "created_at"),
    bucketed=True,
)

PREMISE = Table(
    "tgt_premise",
    ("premise_id",),
    columns(f"""
        premise_id, energy_account_id, address_line1, address_line2, city, state_code, zip_code, county,
        geo_latitude decimal(10,6), geo_longitude decimal(11,6), premise_type, full_address,
        {_VALIDITY_COLUMNS_DDL}, {_AUDIT_COLUMNS_DDL}"""),
    insert_only=("effective_date", "created_at"),
    bucketed=True,
)

METER = Table(
    "tgt_meter",
    ("meter_id",),
    columns(
        f"""
        meter_id, premise_id, meter_number, meter_type, manufacturer, model, multiplier decimal(10,4),
        install_date date, removal_date date, is_active int, replaced_by, close_reason, {_AUDIT_COLUMNS_DDL}"""
    ),
    bucketed=True,
)


@dataclass(frozen=True)
class ChildTable:
    """A table expected to have one current row per parent, and the columns that track which row is current."""

    table: Table
    source_table: str
    parent: str
    current_flag: str
    end_date: str


CHILD_TABLES = {
    "BILLING": ChildTable(
        BILLING, "billing_account", "energy_account_id", "is_current", "end_date"
    ),
    "PREMISE": ChildTable(
        PREMISE, "premise", "energy_account_id", "is_current", "end_date"
    ),
    "METER": ChildTable(METER, "meter", "premise_id", "is_active", "removal_date"),
}

# Rated usage with calculated charges. Each charge's precision fits the largest value that rating can produce.
USAGE = Table(
    "tgt_monthly_usage",
    ("usage_id",),
    columns(
        f"""
        usage_id, energy_account_id, premise_id, meter_id, billing_month,
        bill_start_date date, bill_end_date date, billing_days int,
        kwh_usage decimal(12,3), kwh_effective decimal(12,3), peak_demand_kw decimal(10,3),
        prev_meter_reading decimal(12,3), curr_meter_reading decimal(12,3), read_type, rate_plan,
        fixed_charge decimal(10,2), energy_charge decimal(15,2), demand_charge decimal(13,2),
        subtotal_charge decimal(17,2), tax_amount decimal(20,2), total_billed decimal(20,2),
        usage_quality_status, is_correction int, correction_reason, {_AUDIT_COLUMNS_DDL}"""
    ),
    partitioning=BY_MONTH,
)

# Usage and charges as posted by the billing system, one row per usage ID.
POSTED_USAGE = Table(
    "tgt_posted_usage",
    ("usage_id",),
    {
        **VERSIONED_SCHEMAS["monthly_usage"],
        **columns(f"rate_attributes, {_AUDIT_COLUMNS_DDL}"),
    },
    partitioning=BY_MONTH,
)

# The effective posted bill for each account and billing month.
ACCOUNT_BILL = Table(
    "tgt_account_bill",
    ("energy_account_id", "billing_month"),
    {
        **VERSIONED_SCHEMAS["monthly_usage"],
        **columns(f"correction_flag int, {_AUDIT_COLUMNS_DDL}"),
    },
    partitioning=BY_MONTH,
)

USAGE_KEY = Table(
    "tgt_usage_key",
    ("load_number", "usage_id"),
    columns("usage_id, usage_key bigint, key_text, load_number int"),
    insert_only=(),
    partitioning=BY_LOAD,
)

# Tables maintained by the change streams: the latest version of each record, and the tables derived from them.
CUSTOMER_VERSION = Table(
    "stg_customer",
    ("customer_id",),
    VERSIONED_SCHEMAS["utility_customer"],
    (),
    bucketed=True,
)

CONTACT_VERSION = Table(
    "stg_customer_contact",
    ("contact_id",),
    VERSIONED_SCHEMAS["customer_contact"],
    (),
    bucketed=True,
)

CUSTOMER_PROFILE = Table(
    "tgt_customer_profile",
    ("customer_id",),
    columns("""
        customer_id, full_name_normalized, customer_status, email_address, phone_number,
        record_effective_ts timestamp"""),
    insert_only=(),
    bucketed=True,
)

COUNTED_BILL = Table(
    "stg_counted_bill",
    ("usage_id",),
    columns(
        "usage_id, billing_month, kwh_usage decimal(12,3), total_billed decimal(10,2), updated_at timestamp"
    ),
    insert_only=(),
    partitioning=BY_MONTH,
)

MONTH_TOTAL = Table(
    "tgt_month_total",
    ("billing_month",),
    columns(
        "billing_month, bills bigint, total_kwh decimal(38,3), total_billed decimal(38,2), etl_run_id bigint"
    ),
    insert_only=(),
)

RUN = Table("etl_job_run", ("run_id",), CONTROL_SCHEMAS["etl_job_run"], insert_only=())

WATERMARK = Table(
    "etl_watermark", ("job_type", "table_name"), CONTROL_SCHEMAS["etl_watermark"]
)

RECONCILIATION = Table(
    "etl_reconciliation",
    ("run_id", "entity_name", "recon_metric"),
    {
        **CONTROL_SCHEMAS["etl_reconciliation"],
        **columns(
            "source_value decimal(28,6), target_value decimal(28,6), variance decimal(29,6), status"
        ),
    },
    insert_only=(),
)

ERROR = Table(
    "etl_record_error",
    ("run_id", "step_name", "error_id"),
    CONTROL_SCHEMAS["etl_record_error"],
    insert_only=(),
    partitioning=BY_RUN_STEP,
)

# Data quality warnings for rows that were still loaded. Stored separately so they never count as rejects.
WARNING = replace(ERROR, name="etl_record_warning")

ALL_TABLES = (
    CODE,
    CUSTOMER,
    CONTACT,
    ACCOUNT,
    BILLING,
    PREMISE,
    METER,
    USAGE,
    POSTED_USAGE,
    ACCOUNT_BILL,
    USAGE_KEY,
    CUSTOMER_VERSION,
    CONTACT_VERSION,
    CUSTOMER_PROFILE,
    COUNTED_BILL,
    MONTH_TOTAL,
    RUN,
    WATERMARK,
    RECONCILIATION,
    ERROR,
    WARNING,
)
