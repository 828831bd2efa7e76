"""Tests for the corpus operators' command-line interface."""

from __future__ import annotations

import pytest

from gridload.llm.__main__ import main


def test_steps_can_be_chained(spark, data_dir, tmp_path):
    docs_path, benchmark_path = (
        str(data_dir / "sf0.001" / f"{table}.parquet")
        for table in ("documents", "benchmark")
    )
    clean_path = str(tmp_path / "clean")
    packed_path = str(tmp_path / "packed")
    main(
        [
            "decontaminate",
            "--input",
            docs_path,
            "--benchmark",
            benchmark_path,
            "--output",
            clean_path,
        ],
        spark,
    )
    main(["pack", "--input", clean_path, "--output", packed_path], spark)
    assert (
        0
        < spark.read.parquet(clean_path).count()
        < spark.read.parquet(docs_path).count()
    )
    assert spark.read.parquet(packed_path).selectExpr(
        "length(ids)"
    ).distinct().collect() == [(4 * 2048,)]


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["classify", "--input", "in", "--output", "out"])
    assert "classify needs --labels" in capsys.readouterr().err
