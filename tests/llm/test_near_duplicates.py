"""Classes of near duplicates, against comparing all pairs."""

from __future__ import annotations

from math import comb

import numpy as np
import pytest

from gridload.llm import near_duplicates, queries
from gridload.llm.minhash import SimilarityConfig, sketch
from gridload.llm.near_duplicates import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from gridload.scratch import stage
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
from tests.plans import get_physical_plan

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def test_edge_cases_short_texts_and_threshold_boundary_match_brute_force(spark):
    words = generate_prose(1, 104).split()
    boundary_texts = [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    short_texts = ["Two  Words", "two\nwords", "two words more", "É a", "é a"]
    long_text = generate_prose(2, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *short_texts,
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    expected = brute_force.near_duplicate_classes(dict(enumerate(texts)))
    assert [expected[texts.index(text)][2] for text in boundary_texts] == [
        True,
        False,
        True,
    ]
    assert (
        collect_by_id(
            cluster_near_duplicates(make_numbered_documents_df(spark, texts)),
            *RESULT_COLUMNS,
        )
        == expected
    )


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 6_000])
def test_large_group_and_transitive_chain_match_brute_force_across_block_sizes(
    spark, block_shingles
):
    original = generate_prose(3, 200)
    chain = [generate_prose(4, 300)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 7))
    texts = [
        *(replace_random_words(original, seed, 2 + seed % 6) for seed in range(150)),
        *reversed(chain),
        *[generate_prose(5, 40)] * 60,
    ]
    expected = brute_force.near_duplicate_classes(dict(enumerate(texts)))
    assert 20 < sum(is_kept for _, _, is_kept in expected.values()) < 120
    assert (
        collect_by_id(
            cluster_near_duplicates(
                make_numbered_documents_df(spark, texts), block_shingles=block_shingles
            ),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_templated_pages_match_brute_force_and_only_outliers_are_compared_across_blocks(
    spark, monkeypatch
):
    template = generate_prose(10, 94)
    outlier_ids = set()
    unique_word_counts = [*[40] * 100, *[31] * 20, *[22] * 100, 21, 16, 15, 15, 9]
    pages = [
        " ".join([template, *(f"w{page}x{index}" for index in range(n_unique))])
        for page, n_unique in enumerate(unique_word_counts)
    ]
    texts = [*pages, *(f"{page} the end" for page in pages[:30])]
    original_tiles_between_blocks = near_duplicates._tiles_between_blocks

    def record_outliers(members_df, *args):
        outlier_ids.update(
            row.doc_id
            for row in members_df.filter("is_crowd AND is_stray")
            .select("doc_id")
            .collect()
        )
        return original_tiles_between_blocks(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_tiles_between_blocks", record_outliers)
    expected = brute_force.near_duplicate_classes(dict(enumerate(texts)))
    assert [expected[page][1] for page in range(219, 225)] == [219, *[220] * 5]
    assert (
        collect_by_id(
            cluster_near_duplicates(
                make_numbered_documents_df(spark, texts), block_shingles=2_000
            ),
            *RESULT_COLUMNS,
        )
        == expected
    )
    assert outlier_ids == {222, 223, 224}


def test_sample_matches_brute_force(spark, data_dir):
    expected = brute_force.near_duplicate_classes(
        dict(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    )
    assert (
        collect_by_id(queries.near_duplicates(spark, str(data_dir / "sf0.001")))
        == expected
    )


def test_minhash_signatures_approximate_jaccard_similarity():
    words = generate_prose(6, 2004).split()
    texts = [" ".join(part).encode() for part in (words, words[:1004], words[1000:])]
    signatures = sketch(texts, SimilarityConfig())["signature"]
    full_sig, first_half_sig, second_half_sig = (
        np.frombuffer(signature, "<u2") for signature in signatures
    )
    assert 0.4 < np.mean(full_sig == first_half_sig) < 0.6
    assert np.mean(first_half_sig == second_half_sig) < 0.02


def test_pruning_thresholds_are_tight_and_bound_false_negative_rate():
    config = SimilarityConfig()
    false_negative_bound = 0.0
    for batch, min_matches in enumerate(config.least_matches, 1):
        n_hashes = batch * config.batch_hashes
        false_negative_bound += sum(
            comb(n_hashes, matches) * 0.75**matches * 0.25 ** (n_hashes - matches)
            for matches in range(min_matches)
        )
    assert false_negative_bound < 2 * config.miss_probability
    assert config.least_matches[-1] > 0.58 * config.hashes
    assert (
        SimilarityConfig(miss_probability=0.01).least_matches[0]
        > config.least_matches[0]
    )


def test_deduplication_keeps_one_full_row_per_cluster_with_one_shuffle(
    spark, with_settings
):
    text = generate_prose(7, 100)
    other_text = generate_prose(8, 100)
    rows_linked_by_id = [
        (8, replace_random_words(text, 1, 1)),
        (8, generate_prose(9, 100)),
    ]
    rows = [
        (-5, text),
        (-5, text),
        *rows_linked_by_id,
        (9, text),
        (9, other_text),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs_df = stage(
        with_conflicting_columns(
            make_documents_df(spark, rows), "kept", "copy", "unwanted_id", "signature"
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_physical_plan(deduplicated_df, "simple")
            .partition("FileScan")[0]
            .count("Exchange")
            == 1
        )
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_id(deduplicated_df, "doc_id", "text") == {
        -5: text,
        9: other_text,
        None: text,
        3: None,
        4: None,
    }


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_skewed_doc_ids_do_not_create_oversized_tiles(spark, monkeypatch):
    max_tile_sizes = []
    original_map_partitions = near_duplicates.map_partitions

    def record_max_tile_size(df, func, schema):
        if "text" in df.columns:
            max_tile_sizes.append(
                df.groupBy("tile").count().agg({"count": "max"}).first()[0] or 0
            )
        return original_map_partitions(df, func, schema)

    monkeypatch.setattr(near_duplicates, "map_partitions", record_max_tile_size)
    page = generate_prose(1, 200)
    rows = [
        *((1, replace_random_words(page, seed, 1)) for seed in range(300)),
        *[(2, page)] * 300,
        (3, generate_prose(2, 200)),
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), block_shingles=15_000
    )
    assert sorted(clusters_df.groupBy("doc_id", "component_id").count().collect()) == [
        (1, 1, 300),
        (2, 1, 300),
        (3, 3, 1),
    ]
    assert 1 < max(max_tile_sizes) < 60
