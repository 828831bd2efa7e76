"""End-to-end CLI tests, from the initial load through reporting."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from gridload.cli import main, report
from gridload.jobs import reports
from gridload.jobs.runs import DAILY, RunRecord, save_runs
from gridload.sources.files import CSV_OPTIONS
from gridload.sources.source import Source, resolve_table_path
from gridload.targets import tables
from gridload.targets.parquet import ParquetTarget
from tests.builders import (
    CODES,
    TODAY,
    account,
    bill,
    billing_account,
    code,
    make_contact,
    customer,
    make_df,
    make_meter,
    make_premise,
    collect_sorted_rows,
    write_source,
)
from tests.scenario import SOURCE_ROWS, run


@pytest.fixture(scope="module")
def source_options(spark, tmp_path_factory) -> list[str]:
    source_dir = write_source(
        tmp_path_factory.mktemp("source"), {**SOURCE_ROWS, "code_value": CODES}
    )
    return ["--source", source_dir, "--business-date", str(TODAY)]


@pytest.fixture(scope="module")
def loaded(spark, source_options, tmp_path_factory) -> ParquetTarget:
    target = ParquetTarget(spark, str(tmp_path_factory.mktemp("loaded")))
    for job in ("initial", "codes", "monthly"):
        assert (
            main(["load", job, *source_options, "--target", target.folder], spark) == 0
        )
    return target


def test_loads_get_sequential_run_ids(loaded):
    assert collect_sorted_rows(
        loaded.read(tables.RUN), "run_id", "job_name", "status", "triggered_by"
    ) == [
        (1, "INITIAL_LOAD_JOB", "COMPLETED", "CLI"),
        (2, "REFERENCE_CODE_JOB", "COMPLETED", "CLI"),
        (3, "MONTHLY_USAGE_JOB", "COMPLETED", "CLI"),
    ]


def test_load_fails_when_reject_limit_is_exceeded(
    spark, source_options, target, capsys
):
    assert (
        main(
            [
                "load",
                "initial",
                *source_options,
                "--target",
                target.folder,
                "--max-rejects",
                "1",
            ],
            spark,
        )
        == 1
    )
    assert "rejected 2 of 4 rows" in capsys.readouterr().err


def test_unfinished_run_blocks_load_until_abandoned(
    spark, source_options, target, capsys
):
    save_runs(target, [RunRecord(run(1), DAILY)])
    command = ["load", "corrections", *source_options, "--target", target.folder]
    assert main(command, spark) == 1
    assert "Run 1 hasn't finished" in capsys.readouterr().err

    assert main([*command, "--abandon-unfinished"], spark) == 0
    assert collect_sorted_rows(
        target.read(tables.RUN), "run_id", "job_name", "status"
    ) == [
        (1, "DAILY_INCREMENTAL_JOB", "ABANDONED"),
        (2, "BILL_CORRECTION_JOB", "COMPLETED"),
    ]


EXPECTED_REPORT_TEXT = {
    "runs": "REFERENCE_CODE_JOB",
    "latest-runs": "MONTHLY_USAGE_JOB",
    "errors": "USG_NEGATIVE_KWH",
    "error-summary": "CUST_MISSING_LASTNAME",
    "reconciliation": "TGT_CUSTOMER",
    "balance": "PASS",
    "watermarks": "DAILY/CUSTOMER_EXPORT",
    "tables": "tgt_energy_account",
}


@pytest.mark.parametrize("name", report.REPORTS)
def test_reports_are_printed(spark, loaded, capsys, name):
    assert main(["report", name, "--target", loaded.folder], spark) == 0
    assert EXPECTED_REPORT_TEXT[name] in capsys.readouterr().out


def test_runs_report_supports_pagination_and_run_id_filter(spark, loaded, capsys):
    for options in (["--rows", "1", "--after", "3"], ["--run-id", "2"]):
        main(["report", "runs", "--target", loaded.folder, *options], spark)
        stdout = capsys.readouterr().out
        assert stdout.count("_JOB") == stdout.count("REFERENCE_CODE_JOB") == 1


def test_report_export_requires_output_directory(spark, loaded, tmp_path):
    command = ["report", "export", "--target", loaded.folder]
    assert [
        main(command, spark),
        main([*command, "--output", str(tmp_path / "csv")], spark),
    ] == [1, 0]
    assert reports.read_run_reports(spark, str(tmp_path / "csv"), run_id=1).count() == 3


def test_superseded_report_excludes_active_directories(spark, loaded, capsys):
    assert main(["report", "superseded", "--target", loaded.folder], spark) == 0
    superseded_dirs = set(capsys.readouterr().out.splitlines())
    files = (
        file for table in tables.ALL_TABLES for file in loaded.read(table).inputFiles()
    )
    active_dirs = {Path(urlparse(file).path).parent for file in files}
    assert (
        superseded_dirs
        and active_dirs
        and not active_dirs
        & {Path(urlparse(directory).path) for directory in superseded_dirs}
    )


def test_audit_fails_until_source_meets_expectations(spark, tmp_path, capsys):
    rows = {
        "utility_customer": [customer()],
        "customer_contact": [make_contact()],
        "energy_account": [account()],
        "billing_account": [billing_account()],
        "premise": [make_premise()],
        "meter": [make_meter()],
        "monthly_usage": [bill()],
        "code_value": [*CODES, code(9, "RATE_CLASS", "RESIDENTIAL")],
    }
    command = [
        "audit",
        "--source",
        write_source(tmp_path / "source", rows),
        "--business-date",
        str(TODAY),
    ]
    row_count_options = [f"--expect=V-RC-00{number}=1:" for number in range(1, 10)]
    assert (
        main([*command, *row_count_options, "--output", str(tmp_path / "first")], spark)
        == 1
    )
    assert "DC-07a" in capsys.readouterr().out
    assert (
        main(
            [
                *command,
                *row_count_options,
                "--expect=DC-07a=0:5",
                "--output",
                str(tmp_path / "second"),
            ],
            spark,
        )
        == 0
    )


def test_ingested_csv_is_readable_as_source_table(spark, tmp_path):
    usage_df = make_df(spark, "monthly_usage", SOURCE_ROWS["monthly_usage"])
    usage_df.write.options(**CSV_OPTIONS).csv(str(tmp_path / "delivery"))
    output_path = resolve_table_path(str(tmp_path), "monthly_usage")
    assert (
        main(
            [
                "ingest",
                "--delivery",
                str(tmp_path / "delivery"),
                "--output",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted_rows(
        Source.parquet(spark, str(tmp_path)).rows("monthly_usage")
    ) == collect_sorted_rows(usage_df)


def test_verify_passes_on_loaded_target(spark, source_options, loaded, capsys):
    assert main(["verify", "--target", loaded.folder, *source_options[:2]], spark) == 0
    assert "NOT_LOADED" in capsys.readouterr().out


def test_verify_writes_mismatched_records(spark, source_options, loaded, tmp_path):
    output_path = str(tmp_path / "differing")
    assert (
        main(
            [
                "verify",
                "--target",
                loaded.folder,
                *source_options,
                "--output",
                output_path,
            ],
            spark,
        )
        == 0
    )
    # The customers of A2 and A3 were rejected, A5 has a duplicate account number, and bill U3 belongs to A2.
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "table_name", "record_id", "finding"
    ) == [
        ("tgt_energy_account", "A2", "MISSING"),
        ("tgt_energy_account", "A3", "MISSING"),
        ("tgt_energy_account", "A5", "MISSING"),
        ("tgt_monthly_usage", "U3", "NOT_LOADED"),
    ]


def test_load_supports_table_name_overrides_and_missing_optional_columns(
    spark, target, tmp_path
):
    source_dir = write_source(
        tmp_path / "source", {"customer_contact": [make_contact()]}
    )
    make_df(spark, "utility_customer", [customer()]).drop("deleted_flag").write.parquet(
        resolve_table_path(source_dir, "people")
    )
    command = ["load", "contacts", "--source", source_dir, "--target", target.folder]
    with pytest.raises(SystemExit):
        main([*command, "--table", "customers=people"], spark)
    assert main([*command, "--table", "utility_customer=people"], spark) == 0
    assert collect_sorted_rows(target.read(tables.CONTACT), "contact_id") == [("K1",)]


def test_stream_processes_available_data_and_stops(
    spark, source_options, target, tmp_path
):
    stream_options = [
        "--checkpoint",
        str(tmp_path / "progress"),
        "--first-run-id",
        "1000",
    ]
    assert (
        main(
            [
                "stream",
                "usage",
                *source_options,
                "--target",
                target.folder,
                *stream_options,
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted_rows(target.read(tables.USAGE), "etl_run_id") == [(1000,)] * 4


def test_query_receives_its_time_parameters(spark, source_options, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "change_profile",
                *source_options,
                "--last-load",
                "2026-05-25",
                "--output",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        ("monthly_usage", "kwh_usage", 1)
    ]


def test_query_writes_quarantined_rows_to_work_dir(spark, source_options, tmp_path):
    assert (
        main(
            [
                "query",
                "validate_customers",
                *source_options,
                "--work-dir",
                str(tmp_path / "work"),
            ],
            spark,
        )
        == 0
    )
    rejected_df = spark.read.parquet(str(tmp_path / "work" / "verdict=rejected"))
    assert collect_sorted_rows(rejected_df, "customer_id") == [("C2",), ("C3",)]
