"""End-to-end tests of the corpus pipeline, with each stage applied to the previous stage's output."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gridload.llm.encoding import default_tokenizer_path
from gridload.scratch import stage
from gridload.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)

# A synthetic benchmark item and synthetic documents, one for each reason that text is removed.
ITEM = generate_prose(1, 25)
ORIGINAL = generate_prose(2, 300)
PASSAGE = generate_prose(3, 60)
OWN = generate_prose(4, 200)
CLEAN_DOCS = {
    1: ORIGINAL,
    2: f"{generate_prose(5, 200)} <{PASSAGE}>",
    3: generate_prose(6, 60_000),
    None: generate_prose(7, 50),
}
DIRTY_DOCS = {
    4: ORIGINAL,
    5: replace_random_words(ORIGINAL, 1, 2),
    6: f"{OWN} ({PASSAGE})",
    7: f"{generate_prose(8, 99)} {ITEM}",
    8: "ha " * 99,
}


def write_corpus(spark, corpus_dir, docs_df) -> str:
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    create_local_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_each_stage_removes_its_defect_and_clean_text_is_packed_intact(spark, tmp_path):
    rows = [
        *CLEAN_DOCS.items(),
        (1, ORIGINAL),
        *DIRTY_DOCS.items(),
        *enumerate(EDGE_CASE_TEXTS, start=20),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "kept",
        "start",
    )
    corpus_dir = write_corpus(spark, tmp_path, docs_df)
    input_dtypes = docs_df.dtypes
    ids_by_stage = []
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, apply_filter in filters:
        docs_df = stage(apply_filter(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 5, 6, 7],
        [0, 1, 2, 3, 6, 7],
        [0, 1, 2, 3, 6, 7],
        [0, 1, 2, 3, 6],
    ]
    assert docs_df.filter("n_chars <> length(text)").isEmpty()

    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    for segment in pack(spark, docs_df, corpus_dir).sort("start").collect():
        tokens_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == {**CLEAN_DOCS, 6: f"{OWN} ()"}


def test_fully_filtered_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, make_documents_df(spark, [(1, None)]))
        ).collect()
        == []
    )
