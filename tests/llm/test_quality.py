"""Tests for quality filtering by word counts and compression ratio bands. Low-quality inputs are synthetic."""

from __future__ import annotations

import base64
import random
import textwrap

from gridload.llm import queries
from gridload.llm.quality import (
    CalibrationConfig,
    QualityRules,
    calibrate_bands,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_numbered_documents_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.plans import get_physical_plan

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def generate_encoded_noise(n_bytes: int) -> str:
    return " ".join(
        textwrap.wrap(
            base64.b85encode(random.Random(1).randbytes(n_bytes)).decode(), 30
        )
    )


def generate_counter_lines(n_lines: int) -> str:
    """Generate repetitive text that contains no duplicate word 8-grams."""
    return "\n".join(
        f"unacknowledged-synchronisation-request-timeout {number}"
        for number in range(n_lines)
    )


def test_edge_case_counts_match_brute_force(spark):
    passage = generate_prose(1, 8)
    long_text = generate_prose(2, 200_000) + f" {passage}" * 2
    repetitive_texts = [
        f"{passage} x {passage}",
        "a " * 8,
        "a " * 9,
        "a\n\n \na\na \n \n\na",
        long_text,
    ]
    texts = [*EDGE_CASE_TEXTS, passage, *repetitive_texts]
    expected = {
        doc_id: brute_force.compute_quality_counts(text)
        for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_id(
            evaluate_quality(make_numbered_documents_df(spark, texts)),
            "doc_id",
            *COUNT_COLUMNS,
        )
        == expected
    )


def test_sample_matches_brute_force_and_keeps_good_documents(spark, data_dir):
    results_df = queries.get_quality_results(spark, str(data_dir / "sf0.001"))
    texts = dict(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    assert collect_by_id(results_df, "doc_id", *COUNT_COLUMNS) == {
        doc_id: brute_force.compute_quality_counts(text)
        for doc_id, text in texts.items()
    }
    rejected = collect_by_id(
        results_df.filter("NOT kept AND NOT base_failed"), "doc_id", "reject_reason"
    )
    assert not any(
        is_good and doc_id in rejected
        for doc_id, is_good in read_sample_rows(data_dir, "labels", "doc_id", "quality")
    )


def test_assigns_reject_reason_for_each_defect_type(spark):
    cases = [
        (None, generate_prose(1, 25)),
        (None, generate_prose(2, 50_000)),
        ("too_few_words", generate_prose(3, 19)),
        ("too_few_words", None),
        ("repeated_words", " ".join([generate_prose(4, 30)] * 2)),
        ("repetitive", generate_counter_lines(100)),
        ("incompressible", generate_encoded_noise(3000)),
        ("odd_chunks", generate_counter_lines(100) + generate_encoded_noise(4000)),
    ]
    results_df = evaluate_quality(
        make_numbered_documents_df(spark, [text for _, text in cases])
    )
    expected = {
        doc_id: (reason, reason is None) for doc_id, (reason, _) in enumerate(cases)
    }
    assert collect_by_id(results_df, "doc_id", "reject_reason", "kept") == expected


def test_compression_ratio_limit_is_stricter_for_long_texts(spark):
    docs_df = make_numbered_documents_df(
        spark,
        [generate_prose(5, 20), generate_encoded_noise(9000) + generate_prose(6, 800)],
    )
    short_doc, long_doc = evaluate_quality(docs_df).sort("doc_id").collect()
    assert short_doc.compression_ratio > long_doc.compression_ratio
    assert (short_doc.reject_reason, long_doc.reject_reason) == (None, "incompressible")


def test_filter_preserves_duplicate_rows_and_conflicting_columns_without_shuffle(spark):
    good_text = generate_prose(7, 60)
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(1, good_text), (1, good_text), (None, good_text), (2, None)]
        ),
        "kept",
        "N_WORDS",
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted((row.doc_id or 0, row.kept) for row in filtered_df.collect()) == [
        (0, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert [
        row.n_words for row in evaluate_quality(docs_df).filter("kept").collect()
    ] == [60] * 3
    plan_before, plan_after = (
        get_physical_plan(df, "simple") for df in (docs_df, drop_low_quality(docs_df))
    )
    assert (
        plan_after.count("Exchange") == plan_before.count("Exchange")
        and plan_after.count("ArrowEvalPython") == 1
    )


def test_bands_calibrated_on_code_accept_code_of_any_length_and_reject_prose(spark):
    def generate_code(seed: int, n_lines: int) -> str:
        rng = random.Random(seed)
        return "\n".join(
            f"register_measurement_channel(identifier= {rng.randrange(10**6)})"
            for _ in range(n_lines)
        )

    trusted_df = with_conflicting_columns(
        make_numbered_documents_df(
            spark, [None, *(generate_code(seed, 30 + seed) for seed in range(90))]
        ),
        "ratio",
        "n",
    )
    rules = calibrate_bands(
        trusted_df, calibration=CalibrationConfig(margin=0.1, min_ratios=20)
    )
    holdout_df = make_numbered_documents_df(
        spark,
        [generate_code(100, 60), generate_code(101, 3000), generate_prose(8, 400)],
    )
    assert collect_by_id(evaluate_quality(holdout_df), "doc_id", "kept") == {
        0: False,
        1: False,
        2: True,
    }
    assert collect_by_id(evaluate_quality(holdout_df, rules), "doc_id", "kept") == {
        0: True,
        1: True,
        2: False,
    }


def test_calibration_with_too_few_samples_keeps_default_bands(spark):
    for texts in ([], [*EDGE_CASE_TEXTS, generate_prose(9, 100)]):
        assert (
            calibrate_bands(make_numbered_documents_df(spark, texts)) == QualityRules()
        )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
