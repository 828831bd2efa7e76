"""Tests for the Parquet target, the shared scratch directory, and file ingestion and export."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridload import scratch as scratch_space
from gridload.jobs import extracts, reports
from gridload.session import create_local_df
from gridload.sources import files, filesystem
from gridload.sources.schemas import MissingColumnsError, columns
from gridload.sources.source import validate_source_schemas
from gridload.targets.parquet import ParquetTarget
from gridload.targets.tables import BY_MONTH, Table
from tests.builders import (
    utc_timestamp,
    bill,
    make_df,
    collect_as_dict,
    collect_sorted_rows,
    write_source,
)
from tests.dirty_source import DirtySource
from tests.failures import Crash

PARTITIONED_TABLE = Table(
    "bills",
    ("id",),
    columns("id, billing_month, amount int"),
    (),
    partitioning=BY_MONTH,
)
UNPARTITIONED_TABLE = Table(
    "plain", ("id",), columns("id, billing_month, amount int"), ()
)
BUCKETED_TABLE = Table(
    "bucketed", ("id",), columns("id, billing_month, amount int"), (), bucketed=True
)


def upsert_rows(target, table, *rows):
    target.upsert(table, create_local_df(target.spark, rows, table.ddl))


def test_upsert_rewrites_only_affected_partitions(target):
    upsert_rows(
        target,
        PARTITIONED_TABLE,
        ("a", "2026-03", 1),
        ("b", "2026-04", 1),
        ("c", "", 1),
        ("d", "03/2026", 1),
    )
    upsert_rows(target, PARTITIONED_TABLE, ("b", "2026-04", 2))
    assert [
        Path(partition_dir).name
        for partition_dir in target.superseded(PARTITIONED_TABLE)
    ] == ["part=2026-04"]
    raw_df = target.spark.read.parquet(f"{target.folder}/bills")
    assert collect_as_dict(raw_df, "id", "part") == {
        "a": "2026-03",
        "b": "2026-04",
        "c": "other",
        "d": "other",
    }
    assert collect_sorted_rows(target.read(PARTITIONED_TABLE)) == [
        ("a", "2026-03", 1),
        ("b", "2026-04", 2),
        ("c", "", 1),
        ("d", "03/2026", 1),
    ]


def test_moving_last_row_out_of_partition_leaves_no_duplicate(target):
    upsert_rows(target, PARTITIONED_TABLE, ("a", "2026-03", 1))
    upsert_rows(target, PARTITIONED_TABLE, ("a", "2026-04", 2))
    assert collect_sorted_rows(target.read(PARTITIONED_TABLE)) == [("a", "2026-04", 2)]


@pytest.mark.parametrize(
    "broadcast_limit", ["10m", "-1"], ids=["few overwritten", "many overwritten"]
)
def test_upsert_preserves_columns_missing_from_update(
    spark, target, with_settings, broadcast_limit
):
    upsert_rows(target, PARTITIONED_TABLE, ("a", "2026-03", 1), ("b", "2026-03", 2))
    updates_df = create_local_df(
        spark, [("a", "2026-04"), ("c", "2026-04")], "id string, billing_month string"
    )
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        target.upsert(PARTITIONED_TABLE, updates_df, compute_once=True)
    assert collect_sorted_rows(target.read(PARTITIONED_TABLE)) == [
        ("a", "2026-04", 1),
        ("b", "2026-03", 2),
        ("c", "2026-04", None),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"], ids=["small", "large"])
@pytest.mark.parametrize(
    "table",
    [PARTITIONED_TABLE, UNPARTITIONED_TABLE, BUCKETED_TABLE],
    ids=lambda table: table.name,
)
def test_empty_upsert_does_not_rewrite_table(
    target, with_settings, table, broadcast_limit
):
    upsert_rows(target, table, ("a", "2026-03", 1))
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        upsert_rows(target, table)
    assert target.superseded(table) == []


def test_single_row_upsert_rewrites_one_bucket_and_keeps_bucket_count(spark, target):
    upsert_rows(
        ParquetTarget(spark, target.folder, buckets=8),
        BUCKETED_TABLE,
        *((str(i), "", 1) for i in range(100)),
    )
    upsert_rows(target, BUCKETED_TABLE, ("7", "", 2))
    (rewritten_bucket,) = target.superseded(BUCKETED_TABLE)
    assert rewritten_bucket.endswith("-of-8")
    assert collect_sorted_rows(
        spark.read.parquet(f"{target.folder}/bucketed"), "count(*)", "sum(amount)"
    ) == [(100, 101)]


@pytest.mark.parametrize("moves_done", range(1, 6))
def test_completed_write_is_fully_visible_after_crash_during_file_moves(
    target, moves_done
):
    upsert_rows(target, PARTITIONED_TABLE, ("a", "2026-03", 1), ("b", "2026-04", 1))
    move_funcs = iter([*[filesystem.move] * moves_done, Mock(side_effect=Crash)])
    with patch.object(
        filesystem, "move", lambda *paths: next(move_funcs)(*paths)
    ), pytest.raises(Crash):
        upsert_rows(target, PARTITIONED_TABLE, ("a", "2026-04", 2))
    assert collect_sorted_rows(target.read(PARTITIONED_TABLE)) == [
        ("a", "2026-04", 2),
        ("b", "2026-04", 1),
    ]
    upsert_rows(target, PARTITIONED_TABLE, ("c", "2026-05", 3))
    assert collect_as_dict(
        target.spark.read.parquet(f"{target.folder}/bills"), "id", "amount"
    ) == {"a": 2, "b": 1, "c": 3}


def test_read_raises_on_unexpected_files_in_table_dir(spark, target):
    spark.range(1).write.parquet(f"{target.folder}/bills")
    with pytest.raises(ValueError, match="something other than"):
        target.read(PARTITIONED_TABLE)


def test_read_prunes_partitions_to_match_given_rows(spark, target):
    upsert_rows(target, PARTITIONED_TABLE, ("a", "2026-03", 1), ("b", "2026-04", 1))
    pruned_df = target.read(
        PARTITIONED_TABLE,
        near=create_local_df(spark, [("2026-04",)], "billing_month string"),
    )
    assert [Path(file).parent.name for file in pruned_df.inputFiles()] == [
        "part=2026-04"
    ]


@pytest.mark.parametrize(
    "table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE], ids=["partitioned", "plain"]
)
def test_failed_write_leaves_table_unchanged(spark, target, table):
    upsert_rows(target, table, ("a", "2026-03", 1))
    failing_df = spark.range(1).selectExpr(
        "'a' AS id",
        "'2026-03' AS billing_month",
        "CAST(raise_error('lost') AS int) AS amount",
    )
    with pytest.raises(Exception, match="lost"):
        target.upsert(table, failing_df)
    assert collect_sorted_rows(target.read(table)) == [("a", "2026-03", 1)]
    upsert_rows(target, table, ("b", "2026-03", 2))
    assert collect_as_dict(target.read(table), "id", "amount") == {"a": 1, "b": 2}


@pytest.mark.parametrize(
    "table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE], ids=["partitioned", "plain"]
)
def test_write_commits_when_success_markers_are_disabled(spark, tmp_path, table):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    target = ParquetTarget(session, str(tmp_path))
    upsert_rows(target, table, ("a", "2026-03", 1))
    assert collect_sorted_rows(target.read(table)) == [("a", "2026-03", 1)]


def test_target_path_may_contain_glob_characters(spark, tmp_path):
    target = ParquetTarget(spark, str(tmp_path / "v1 [test] {a,b}"))
    upsert_rows(target, PARTITIONED_TABLE, ("a", "2026-03", 1))
    upsert_rows(target, PARTITIONED_TABLE, ("b", "2026-03", 2))
    assert collect_as_dict(target.read(PARTITIONED_TABLE), "id", "amount") == {
        "a": 1,
        "b": 2,
    }


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    retained_df = scratch_space.stage(spark.range(3))
    with scratch_space.working_scratch(spark) as scratch:
        staged_files = [
            Path(file.removeprefix("file://"))
            for file in scratch.stage(spark.range(3)).inputFiles()
        ]
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
            for file in staged_files
        )
    assert not any(file.exists() for file in staged_files)
    assert retained_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_space.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_source_schema_validation_raises_on_missing_columns(spark, tmp_path):
    source_dir = write_source(tmp_path, {})
    validate_source_schemas(spark, source_dir)
    pq.write_table(pa.table({"meter_id": ["M1"]}), tmp_path / "meter.parquet")
    with pytest.raises(MissingColumnsError, match="meter lacks .*premise_id"):
        validate_source_schemas(spark, source_dir)


CSV_SCHEMA = columns("id, note, amount decimal(12,3), day date, ts timestamp")


def deliver(csv_dir: Path, *contents: str) -> str:
    for i, content in enumerate(contents):
        (csv_dir / f"{i}.csv").write_bytes(content.encode())
    return str(csv_dir)


def test_read_csv_maps_columns_by_header_name(spark, tmp_path):
    content = (
        "TS,tax_id,amount,note,day,id\n"
        '2026-05-01T23:30:00.000001-05:00,made up,123456789.120," a ""b"",\r\nc ",2026-05-01,1\n'
        '2026-05-01T23:30:00,,,"",,2\n'
        ",,,,,3\n"
    )
    assert collect_sorted_rows(
        files.read_csv_by_header(spark, deliver(tmp_path, content), CSV_SCHEMA)
    ) == [
        (
            "1",
            ' a "b",\r\nc ',
            Decimal("123456789.120"),
            date(2026, 5, 1),
            datetime(2026, 5, 2, 4, 30, 0, 1, tzinfo=UTC),
        ),
        ("2", "", None, None, datetime(2026, 5, 1, 23, 30, tzinfo=UTC)),
        ("3", None, None, None, None),
    ]


@pytest.mark.parametrize("multi_line", [True, False])
def test_read_csv_handles_crlf_line_endings(spark, tmp_path, multi_line):
    csv_dir = deliver(tmp_path, 'id,"note"\r\n1,plain \r\n2,"quoted"\r\n3,""\r\n4,\r\n')
    df = files.read_csv_by_header(spark, csv_dir, columns("id, note"), multi_line)
    assert collect_sorted_rows(df) == [
        ("1", "plain "),
        ("2", "quoted"),
        ("3", ""),
        ("4", None),
    ]


def test_csv_is_splittable_when_multi_line_is_disabled(spark, tmp_path, with_settings):
    csv_dir = deliver(
        tmp_path, "note,id\n" + "".join(f'"a, b",{i}\n' for i in range(1000))
    )
    with with_settings({"spark.sql.files.maxPartitionBytes": "2k"}):
        df = files.read_csv_by_header(
            spark, csv_dir, columns("id int, note, deleted_flag"), multi_line=False
        )
        assert collect_sorted_rows(df) == [(i, "a, b", None) for i in range(1000)]
        assert df.selectExpr("spark_partition_id()").distinct().count() > 3


def test_read_csv_fails_fast_on_missing_columns(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="amount, ts"):
        files.read_csv_by_header(
            spark, deliver(tmp_path, "id,note,day\n1,x,\n"), CSV_SCHEMA
        )


@pytest.mark.parametrize(
    "contents",
    [
        ["id,note,amount,day,ts\n1,x,many,,\n"],
        ["id,note,amount,day,ts\n1,x,,,\n", "note,id,amount,day,ts\nx,2,,,\n"],
    ],
    ids=["wrong type", "files disagree on the order"],
)
def test_read_csv_raises_on_type_or_header_mismatch(spark, tmp_path, contents):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_csv_by_header(
            spark, deliver(tmp_path, *contents), CSV_SCHEMA
        ).collect()


def test_read_run_reports_filters_by_run_id(spark, tmp_path):
    rows_by_table = DirtySource(2).tables()
    runs_df, reconciliation_df = (
        make_df(spark, name, rows_by_table[name])
        for name in ("etl_job_run", "etl_reconciliation")
    )
    reports_dir = str(tmp_path / "reports")
    run_id = rows_by_table["etl_job_run"][0]["run_id"]
    reports.export_run_reports(runs_df, reconciliation_df, reports_dir)
    all_reports_df = reports.read_run_reports(spark, reports_dir)
    assert (
        collect_sorted_rows(reports.read_run_reports(spark, reports_dir, run_id))
        == collect_sorted_rows(all_reports_df.filter(f"run_id = {run_id}"))
        != []
    )


def test_ordered_extract_is_sorted_across_files(spark, tmp_path, with_settings):
    rows = [
        bill(f"U{i * 7919 % 500:03d}", updated_at=utc_timestamp(1 + i % 3))
        for i in range(500)
    ]
    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        extracts.write_ordered_extract(
            make_df(spark, "monthly_usage", rows), str(tmp_path / "out"), page_size=40
        )
    part_files = sorted((tmp_path / "out").glob("*.parquet"))
    written_rows = [
        (row["updated_at"], row["usage_id"], row["page_number"])
        for part_file in part_files
        for row in pq.read_table(part_file).to_pylist()
    ]
    sorted_keys = sorted((row["updated_at"], row["usage_id"]) for row in rows)
    assert len(part_files) > 1
    assert written_rows == [
        (*sort_key, i // 40) for i, sort_key in enumerate(sorted_keys)
    ]
