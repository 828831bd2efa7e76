"""Removal of repeated passages, against remembering every window."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridload.llm import queries
from gridload.llm.repeats import RepeatSearchConfig, remove_repeats, strip_repeats
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    make_numbered_documents_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "removed_spans", "kept_bytes"]


def generate_ascii_prose(seed: int, n_bytes: int) -> str:
    return generate_prose(seed, n_bytes).encode("ascii", "ignore").decode()[:n_bytes]


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(shard_bytes=3_000, home_bytes=400),
        RepeatSearchConfig(window=20, anchor_bytes=8),
    ],
    ids=["usual", "every home crowded", "short windows"],
)
def test_duplicates_overlaps_and_shared_lines_match_brute_force(spark, search):
    original = generate_prose(1, 300)
    shared_line = generate_ascii_prose(2, 90)
    window_text = generate_ascii_prose(3, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *(replace_random_words(original, seed, seed % 8) for seed in range(30)),
        *(
            f"{generate_prose(seed % 7, 3)} {shared_line} {generate_prose(seed % 5, 4)}"
            for seed in range(60)
        ),
        *(
            window_text,
            f"<{window_text}>",
            f"({window_text[:99]})",
            window_text[:50],
            window_text[50:],
        ),
        *("z" * 100, "y" * 101, "ab " * 400, "z" * 300),
    ]
    expected = brute_force.remove_repeated_spans(dict(enumerate(texts)), search.window)
    assert (
        collect_by_id(
            remove_repeats(make_numbered_documents_df(spark, texts), search),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_very_long_texts_and_extreme_ids_match_brute_force(spark):
    long_text = generate_prose(4, 90_000)
    texts = {
        2**62: long_text,
        -(2**62): long_text[200_000:] + long_text[250_000:260_000],
        0: replace_random_words(long_text, 1, 300),
    }
    assert collect_by_id(
        remove_repeats(make_documents_df(spark, texts.items())), *RESULT_COLUMNS
    ) == brute_force.remove_repeated_spans(texts)


def test_sample_matches_brute_force(spark, data_dir):
    texts = dict(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    expected = {
        doc_id: (
            n_bytes := len(texts[doc_id].encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            brute_force.sha256_hex(kept_bytes),
        )
        for doc_id, (spans, kept_bytes) in brute_force.remove_repeated_spans(
            texts
        ).items()
    }
    assert (
        collect_by_id(queries.repeated_passages(spark, str(data_dir / "sf0.001")))
        == expected
    )


def test_strip_repeats_removes_partial_characters_and_drops_only_emptied_documents(
    spark,
):
    passage = generate_ascii_prose(5, 120)
    original = f"{passage}é"
    rows = [
        (None, passage),
        (1, original),
        *enumerate([original, f"start:{passage}è:end", f"\n{passage}\n", None, " "], 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows).withColumn("n_chars", F.expr("-1L")),
        "kept_text",
        "found_spans",
    )
    stripped_df = strip_repeats(docs_df)
    assert stripped_df.dtypes == docs_df.dtypes
    assert sorted(
        (row.doc_id or 0, row.text, row.n_chars, row.kept_text)
        for row in stripped_df.collect()
    ) == [
        (0, passage, -1, "mine"),
        (1, original, -1, "mine"),
        (1, original, -1, "mine"),
        (2, "start::end", 10, "mine"),
        (4, None, -1, "mine"),
        (5, " ", -1, "mine"),
    ]


def test_passage_is_kept_once_across_different_texts_with_same_id(spark):
    passage = generate_ascii_prose(6, 150)
    deduplicated_df = remove_repeats(
        make_documents_df(spark, [(1, f"{passage}1"), (1, f"{passage}2")])
    )
    assert sorted(len(row.kept_text) for row in deduplicated_df.collect()) == [1, 151]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
