"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gridload.queries import streams
from gridload.sources.source import read_table, resolve_table_path
from gridload.streaming import usage
from gridload.streaming.feeds import StreamSettings, read_feed
from gridload.targets import tables
from gridload.targets.parquet import ParquetTarget
from tests.builders import (
    CODES,
    utc_timestamp,
    bill,
    make_contact,
    customer,
    make_df,
    collect_sorted_rows,
    make_tariff,
    write_rows,
)
from tests.failures import crashing_after

STREAM_TABLES = ("utility_customer", "customer_contact", "monthly_usage")
NUM_DELIVERIES = 3


class StreamHarness:
    """Manage a file source directory and a Parquet target for streaming tests."""

    def __init__(self, spark, base_dir: Path, codes: list[dict]) -> None:
        self.spark = spark
        self.source_dir = str(base_dir / "arriving")
        self.target = ParquetTarget(spark, str(base_dir / "target"))
        self._files = 0
        self.deliver(code_value=codes)

    def deliver(self, **rows_by_table: list[dict]) -> None:
        for table, rows in rows_by_table.items():
            self._files += 1
            # Spark ignores underscore-prefixed files, so rename only after the write completes.
            temp_path = Path(resolve_table_path(self.source_dir, table), "_arriving")
            write_rows(temp_path, table, rows)
            temp_path.rename(temp_path.with_name(f"{self._files}.parquet"))

    def run(self, stream_func):
        return stream_func(
            self.spark, self.source_dir, self.target.folder, files_per_batch=1
        )


def test_replayed_batch_logs_each_rejected_version_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CODES)
    negative_bill = bill(kwh_usage="-1", updated_at=utc_timestamp(2))
    harness.deliver(
        monthly_usage=[
            bill(),
            negative_bill,
            negative_bill,
            bill(kwh_usage="-2", updated_at=utc_timestamp(3)),
        ]
    )
    with crashing_after(tables.ERROR), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        harness.run(streams.stream_usage_load)

    assert collect_sorted_rows(
        harness.run(streams.stream_usage_load), "usage_id", "kwh_usage"
    ) == [("U1", 500)]
    assert (
        collect_sorted_rows(harness.target.read(tables.ERROR), "error_code")
        == [("USG_NEGATIVE_KWH",)] * 2
    )


def test_running_stream_picks_up_tariff_change(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CODES)
    harness.deliver(monthly_usage=[bill("before")])
    stream_df = read_feed(spark, harness.source_dir, "monthly_usage")
    read_codes = partial(read_table, spark, harness.source_dir, "code_value")
    settings = StreamSettings(str(tmp_path / "progress"), interval="100 milliseconds")

    query = usage.stream_usage_load(stream_df, read_codes, harness.target, settings)
    try:
        query.processAllAvailable()
        updated_tariff = make_tariff(
            9,
            "HOME",
            {"fixed": 10, "energy": 0.115, "tax": 0.08},
            updated_at=utc_timestamp(2),
        )
        harness.deliver(code_value=[updated_tariff], monthly_usage=[bill("after")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        harness.target.read(tables.USAGE), "usage_id", "fixed_charge"
    ) == [("after", 10), ("before", 8.5)]


def test_monthly_total_is_removed_when_its_only_bill_changes_month(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CODES)
    harness.deliver(monthly_usage=[bill(billing_month="2026-03")])
    assert collect_sorted_rows(
        harness.run(streams.stream_monthly_totals), "billing_month", "total_kwh"
    ) == [("2026-03", 500)]
    harness.deliver(
        monthly_usage=[
            bill(billing_month="2026-04", kwh_usage="7", updated_at=utc_timestamp(2))
        ]
    )
    assert collect_sorted_rows(
        harness.run(streams.stream_monthly_totals), "billing_month", "total_kwh"
    ) == [("2026-04", 7)]


def test_falls_back_to_older_contact_when_primary_is_demoted(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CODES)
    harness.deliver(
        utility_customer=[], customer_contact=[make_contact("K1"), make_contact("K2")]
    )
    assert collect_sorted_rows(harness.run(streams.stream_customer_changes)) == []
    demoted_contact = make_contact("K2", is_primary=False, updated_at=utc_timestamp(2))
    harness.deliver(utility_customer=[customer()], customer_contact=[demoted_contact])
    assert collect_sorted_rows(
        harness.run(streams.stream_customer_changes), "email_address"
    ) == [("K1@mail.example",)]


def test_stream_reads_partition_column_from_directory_names(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CODES)
    bills_df = make_df(
        spark,
        "monthly_usage",
        [bill("U1", billing_month="2026-03"), bill("U2", billing_month="2026-04")],
    )
    bills_df.write.partitionBy("billing_month").parquet(
        resolve_table_path(harness.source_dir, "monthly_usage")
    )
    totals_df = harness.run(streams.stream_monthly_totals)
    assert collect_sorted_rows(totals_df, "billing_month", "bills") == [
        ("2026-03", 1),
        ("2026-04", 1),
    ]
