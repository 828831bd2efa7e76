"""Tests for the subword classifier, based on its accuracy on held-out documents."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest

from gridload.llm import queries
from gridload.llm.classifier import TrainingConfig, classify, train_classifier
from gridload.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_numbered_documents_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)

SMALL = TrainingConfig(classes=3, bucket_bits=14)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


def generate_styled_prose(seed: int) -> str:
    """Generate text in one of three synthetic styles, distinguishable only by word suffix."""
    return " ".join(
        f"{word}{seed}{('esque', 'oid', 'ish')[seed % 3]}"
        for word in generate_prose(seed, 30).split()
    )


def test_predicts_held_out_sample_labels(spark, data_dir):
    scores = collect_by_id(queries.get_quality_scores(spark, str(data_dir / "sf0.01")))
    assert len(scores) == len(
        read_sample_rows(data_dir, "documents", "doc_id", scale="sf0.01")
    )
    for doc_id, (held_out, score, predicted) in scores.items():
        assert held_out == (crc32(str(doc_id).encode()) % 5 == 0) and predicted == (
            score >= 0.3
        )
    label_rows = read_sample_rows(
        data_dir, "labels", "doc_id", "quality", scale="sf0.01"
    )
    for quality, min_recall in ((1, 0.98), (0, 0.85)):
        is_correct = [
            scores[doc_id][2] == label
            for doc_id, label in label_rows
            if label == quality and scores[doc_id][0]
        ]
        assert np.mean(is_correct) >= min_recall


def test_subword_features_generalize_to_unseen_words(spark):
    docs_df = make_numbered_documents_df(
        spark, [generate_styled_prose(seed) for seed in range(150)]
    )
    model = train_classifier(
        docs_df, labels(spark, [(seed, seed % 3) for seed in range(90)]), SMALL
    )
    scores = collect_by_id(
        classify(docs_df.filter("doc_id >= 90"), model), "doc_id", "probabilities"
    )
    assert all(
        np.argmax(probabilities) == doc_id % 3
        for doc_id, probabilities in scores.items()
    )


def test_model_is_unaffected_by_partitioning_duplicates_and_invalid_rows(spark):
    docs_df = make_numbered_documents_df(
        spark, [generate_styled_prose(seed) for seed in range(60)]
    )
    label_rows = [(seed, seed % 3) for seed in range(60)]
    capped_config = TrainingConfig(
        classes=3, bucket_bits=14, max_examples=40, max_bytes=9_000
    )
    noisy_labels_df = labels(
        spark, [*label_rows, *label_rows, (None, 1), (1, None), (2, 7), (999, 0)]
    )
    baseline_model = train_classifier(docs_df, labels(spark, label_rows), capped_config)
    duplicated_docs_df = with_conflicting_columns(
        docs_df.union(docs_df).repartition(5), "label", "lot"
    )
    noisy_model = train_classifier(
        duplicated_docs_df,
        with_conflicting_columns(noisy_labels_df, "text"),
        capped_config,
    )
    assert baseline_model.embeddings.any() and np.array_equal(
        baseline_model.embeddings, noisy_model.embeddings
    )


def test_scores_edge_case_and_long_texts_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_styled_prose(seed) for seed in range(len(EDGE_CASE_TEXTS), 60)),
    ]
    model = train_classifier(
        make_numbered_documents_df(spark, texts),
        labels(spark, [(seed, seed % 3) for seed in range(60)]),
        SMALL,
    )
    long_text = " ".join(
        [generate_styled_prose(0)] * 300 + [generate_styled_prose(1)] * 3000
    )
    docs_df = with_conflicting_columns(
        make_numbered_documents_df(spark, [*EDGE_CASE_TEXTS, long_text]),
        "probabilities",
    )
    scores = collect_by_id(classify(docs_df, model), "doc_id", "probabilities")
    assert all(
        sum(probabilities) == pytest.approx(1) for probabilities in scores.values()
    )
    assert (
        scores[0] == scores[1] == scores[2]
        and np.argmax(scores[len(EDGE_CASE_TEXTS)]) == 1
    )


def test_empty_training_set_yields_uniform_probabilities(spark):
    model = train_classifier(
        make_documents_df(spark, []), labels(spark, []), TrainingConfig(bucket_bits=8)
    )
    assert classify(
        make_numbered_documents_df(spark, ["text"]), model
    ).first().probabilities == [0.5, 0.5]
    assert classify(make_documents_df(spark, []), model).collect() == []
