"""Tests for benchmark decontamination against a brute-force n-gram lookup. Benchmark items are synthetic."""

from __future__ import annotations

from gridload.llm import queries
from gridload.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from gridload.session import create_local_df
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

RESULT_COLUMNS = ["doc_id", "n_words", "hit_words", "item_ids"]


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def test_long_short_overlapping_and_edge_case_items_match_brute_force(spark):
    item_words = generate_prose(1, 30).split()
    null_id_text = generate_prose(2, 12)
    items = [
        *[(2, " ".join(item_words))] * 2,
        (10, " ".join(item_words[5:17])),
        (None, null_id_text),
        *enumerate(
            ["One", "tab and", "other space kinds", "la " * 11, "?!", None], start=20
        ),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        ", ".join(item_words).replace("a", "A"),
        *(
            " ".join(part)
            for part in (
                item_words[:9],
                item_words[9:18],
                item_words[:10],
                item_words[20:],
                [*item_words[:6], "break", *item_words[6:]],
            )
        ),
        *("la " * 9, "la " * 40),
        f"{generate_prose(3, 150_000)} {null_id_text} {generate_prose(4, 20)} ... {null_id_text}",
    ]
    result_df = find_contamination(
        make_numbered_documents_df(spark, texts), benchmark(spark, items)
    )
    assert collect_by_id(
        result_df, *RESULT_COLUMNS
    ) == brute_force.compute_contamination(dict(enumerate(texts)), items)


def test_sample_matches_brute_force(spark, data_dir):
    texts = read_sample_rows(data_dir, "documents", "doc_id", "text")
    items = read_sample_rows(data_dir, "benchmark", "item_id", "text")
    expected = {
        doc_id: (
            n_words,
            len(hit_positions),
            len(item_ids),
            brute_force.sha256_hex(",".join(item_ids)),
            bool(hit_positions),
        )
        for doc_id, (
            n_words,
            hit_positions,
            item_ids,
        ) in brute_force.compute_contamination(dict(texts), items).items()
    }
    assert any(contaminated for *_, contaminated in expected.values())
    assert (
        collect_by_id(queries.benchmark_contamination(spark, str(data_dir / "sf0.001")))
        == expected
    )


def test_lower_threshold_tolerates_one_substitution_at_any_position(spark):
    item_words = [f"w{index}" for index in range(10)]
    edit_cases = [*({index} for index in range(10)), {2, 6}]
    texts = [
        " ".join(
            "other" if index in edited_indices else word
            for index, word in enumerate(item_words)
        )
        for edited_indices in edit_cases
    ]
    result_df = find_contamination(
        make_numbered_documents_df(spark, texts),
        benchmark(spark, [(1, " ".join(item_words))]),
        OverlapConfig(min_percent=60),
    )
    assert collect_by_id(result_df, "doc_id", "contaminated") == {
        doc_id: doc_id < 10 for doc_id in range(11)
    }


def test_drop_contaminated_evaluates_each_row_independently(spark):
    leaked_text = generate_prose(5, 12)
    clean_text = generate_prose(6, 12)
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (1, clean_text),
        (None, leaked_text),
        (None, clean_text),
        (2, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "token", "contaminated", "item_id"
    )
    clean_df = drop_contaminated(
        docs_df,
        with_conflicting_columns(
            benchmark(spark, [(1, leaked_text)]), "doc_id", "phrase"
        ),
    )
    assert clean_df.columns == docs_df.columns
    assert collect_by_id(clean_df, "doc_id", "text") == {
        1: clean_text,
        None: clean_text,
        2: None,
    }


def test_handles_empty_documents_or_benchmark(spark):
    assert collect_by_id(
        find_contamination(
            make_numbered_documents_df(spark, ["a b"]), benchmark(spark, [])
        ),
        *RESULT_COLUMNS,
    ) == {0: (2, [], [])}
    assert (
        find_contamination(
            make_documents_df(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
