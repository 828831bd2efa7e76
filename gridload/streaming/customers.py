"""Incrementally update customers and their primary contacts from two change streams.

A stream-stream join can't do this: a contact may arrive arbitrarily long before its customer, and a newer version
may invalidate a contact, making an older contact primary again. Instead, the latest version of each ID is stored,
and every micro-batch recomputes the customers it affects.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridload.jobs.runs import Run
from gridload.operators import merge
from gridload.operators.joins import prefilter_by_keys, filter_by_keys, union_all
from gridload.plans import exports
from gridload.scratch import working_scratch
from gridload.session import run_concurrently
from gridload.sources.source import get_latest_versions
from gridload.streaming.feeds import StreamSettings, start
from gridload.targets import tables
from gridload.targets.target import Target

_VERSION_TABLES = {
    "utility_customer": tables.CUSTOMER_VERSION,
    "customer_contact": tables.CONTACT_VERSION,
}


def union_streams(customers_df: DataFrame, contacts_df: DataFrame) -> DataFrame:
    """Union both streams, wrapping each row in a struct named after its table. Undeclared columns are dropped."""

    def wrap_in_struct(df: DataFrame, table_name: str) -> DataFrame:
        return df.selectExpr(
            f"struct({', '.join(_VERSION_TABLES[table_name].layout)}) AS {table_name}"
        )

    return wrap_in_struct(customers_df, "utility_customer").unionByName(
        wrap_in_struct(contacts_df, "customer_contact"), allowMissingColumns=True
    )


def _get_newer_versions(batch: DataFrame, stored_df: DataFrame, name: str) -> DataFrame:
    incoming_df = batch.filter(f"{name} IS NOT NULL").select(f"{name}.*")
    key = _VERSION_TABLES[name].key
    latest_df = get_latest_versions(incoming_df, name)
    existing_df = prefilter_by_keys(stored_df, incoming_df, key)
    return merge.filter_upserts(
        merge.classify_changes(
            latest_df, existing_df, key, ["updated_at"], remember=["customer_id"]
        )
    )


def _build_affected_profiles(
    stored: Mapping[str, DataFrame], upserts: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Build profiles for customers affected by `upserts`. A reassigned contact also affects its previous customer."""
    affected_ids_df = union_all(
        df.selectExpr("explode(array(customer_id, stored_customer_id)) AS customer_id")
        for df in upserts.values()
    )
    customers_df, contacts_df = (
        filter_by_keys(
            merge.upsert(stored[name], upserts[name], table.key),
            affected_ids_df,
            "customer_id",
        )
        for name, table in _VERSION_TABLES.items()
    )
    return exports.build_customer_profiles(customers_df, contacts_df, as_of)


def update_customers_batch(batch: DataFrame, run: Run, target: Target) -> None:
    """Upsert the profiles affected by a micro-batch from `union_streams`, then store its newer versions.

    The versions must be written last. Otherwise, a batch replayed after a restart would appear to contain
    no changes, leaving its customer profiles stale.
    """
    spark = target.spark
    stored = {name: target.read(table) for name, table in _VERSION_TABLES.items()}
    with working_scratch(spark) as scratch:
        upserts = scratch.stage_all(
            {name: _get_newer_versions(batch, df, name) for name, df in stored.items()}
        )
        target.upsert(
            tables.CUSTOMER_PROFILE,
            _build_affected_profiles(stored, upserts, run.business_date),
            compute_once=True,
        )
        run_concurrently(
            spark,
            [
                partial(target.upsert, table, upserts[name])
                for name, table in _VERSION_TABLES.items()
            ],
        )


def stream_customer_changes(
    customers_df: DataFrame,
    contacts_df: DataFrame,
    target: Target,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a streaming query that maintains the customer profile table as of the configured business date."""
    return start(
        union_streams(customers_df, contacts_df),
        partial(update_customers_batch, target=target),
        settings,
    )
