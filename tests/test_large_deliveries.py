"""Tests for delivered files that are too large for one task. All data, including malformed records, is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from gridload.jobs import extracts
from gridload.scratch import get_checkpoint_dir
from gridload.sources import files
from gridload.sources.schemas import columns
from tests.builders import make_df, collect_sorted_rows
from tests.dirty_source import DirtySource

SMALL_PARTITION_CONFIG = {"spark.sql.files.maxPartitionBytes": "2k"}
NOTES_SCHEMA = columns("id int, note, remark")

SINGLE_LINE_FIELDS = [
    "",
    '""',
    '""""',
    " padded ",
    "#é",
    '5" pipe',
    'a""',
    '"a,b"',
    "a\uffffb",
    '"a\uffff,b"',
]
MULTILINE_FIELDS = [
    '"\n"',
    '"a\r\nb\r"',
    '"a\n\nb"',
    '"""\n"""',
    '",\n,"',
    '"\nid,note,remark\n7,x,y\n"',
    '"a\n""b"",\nc"',
]
FIELDS = SINGLE_LINE_FIELDS + MULTILINE_FIELDS


def test_multiline_csv_is_split_across_tasks(spark, tmp_path, with_settings):
    notes = ["a\nb" if row_id % 10 == 0 else "plain" for row_id in range(1000)]
    (tmp_path / "0.csv").write_text(
        "note,id\n"
        + "".join(f'"{note}",{row_id}\n' for row_id, note in enumerate(notes))
    )
    with with_settings(SMALL_PARTITION_CONFIG):
        df = files.read_csv_by_header(spark, str(tmp_path), columns("id int, note"))
        assert collect_sorted_rows(df) == list(enumerate(notes))
        partition_counts = (
            df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 250


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_split_read_matches_whole_file_read(spark, tmp_path, with_settings, ending):
    rng = random.Random(1)
    for day, (prefix, suffix) in enumerate([("\ufeff", ending), ("", "")]):
        records = [
            f"{row_id},{rng.choice(FIELDS)},{rng.choice(FIELDS)}"
            for row_id in range(500)
        ]
        # This value spans several splits, some with no quote to distinguish its lines from records.
        records[200:200] = ['-1,"' + "1,x,y\n" * 1200 + '",long', ""]
        (tmp_path / f"day={day}").mkdir()
        text = prefix + ending.join(['ID,"note",remark', *records]) + suffix
        (tmp_path / f"day={day}" / "0.csv").write_bytes(text.encode())
    schema = {"day": "int", **NOTES_SCHEMA}
    whole_file_rows = collect_sorted_rows(
        files.read_csv_by_header(spark, str(tmp_path), schema)
    )
    with with_settings(SMALL_PARTITION_CONFIG):
        assert (
            collect_sorted_rows(files.read_csv_by_header(spark, str(tmp_path), schema))
            == whole_file_rows
        )
    assert len(whole_file_rows) == 1002


def test_text_after_closing_quote_does_not_merge_records(
    spark, tmp_path, with_settings
):
    records = "".join(f'{row_id},"a"b"c,"closed"early\r\n' for row_id in range(200))
    (tmp_path / "0.csv").write_bytes(f"id,note,remark\r\n{records}".encode())
    with with_settings(SMALL_PARTITION_CONFIG):
        rows = collect_sorted_rows(
            files.read_csv_by_header(spark, str(tmp_path), NOTES_SCHEMA)
        )
    assert rows == [(row_id, '"a"b"c', '"closed"early') for row_id in range(200)]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("id,note,remark\nmany,x,y\n", "MALFORMED"),
        ("id,note,remark\n1,x\n", "MALFORMED"),
        ('id,note,remark\n1,"never closed,y\n2,x,y\n', "MALFORMED"),
        ("id,remark,note\n1,y,x\n", "header of .* differs"),
    ],
    ids=["wrong type", "too few values", "open quote", "files disagree on the order"],
)
def test_malformed_large_delivery_raises(
    spark, tmp_path, with_settings, content, complaint
):
    (tmp_path / "0.csv").write_text("id,note,remark\n" + "1,x,y\n" * 500)
    (tmp_path / "1.csv").write_text(content)
    with with_settings(SMALL_PARTITION_CONFIG), pytest.raises(
        Exception, match=complaint
    ):
        files.read_csv_by_header(spark, str(tmp_path), NOTES_SCHEMA).collect()


def test_large_usage_delivery_preserves_values_and_cleans_up_staging(
    spark, tmp_path, with_settings
):
    usage_df = make_df(spark, "monthly_usage", DirtySource(4).tables()["monthly_usage"])
    timestamp_options = {
        "timeZone": "-05:00",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    usage_df.coalesce(1).write.options(**files.CSV_OPTIONS, **timestamp_options).csv(
        str(tmp_path / "delivery")
    )
    staging_dirs_before = set(Path(get_checkpoint_dir(spark)).glob("gridload-*"))
    with with_settings({"spark.sql.files.maxPartitionBytes": "8k"}):
        ingested_df = extracts.ingest_usage_delivery(
            spark, str(tmp_path / "delivery"), str(tmp_path / "table")
        )
    assert next((tmp_path / "delivery").glob("*.csv")).stat().st_size > 16_000
    assert sorted(map(repr, collect_sorted_rows(ingested_df))) == sorted(
        map(repr, collect_sorted_rows(usage_df))
    )
    assert (
        set(Path(get_checkpoint_dir(spark)).glob("gridload-*")) == staging_dirs_before
    )
