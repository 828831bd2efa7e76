"""Queries that run each operator on a full table in a corpus directory, reporting texts as digests.

The directory contains `documents`, `pages`, `benchmark`, `labels` and `conversations`, each as `<name>.parquet`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.llm import chat
from gridload.llm.classifier import classify, train_classifier
from gridload.llm.decontamination import find_contamination
from gridload.llm.html_text import extract_main_text
from gridload.llm.licenses import scan_licenses
from gridload.llm.near_duplicates import cluster_near_duplicates
from gridload.llm.packing import pack_documents
from gridload.llm.quality import evaluate_quality
from gridload.llm.repeats import remove_repeats
from gridload.llm.runtime import Columns, map_partitions
from gridload.sources.schemas import ddl
from gridload.sources.source import resolve_table_path

# Hold out 20% of the documents. Their labels are never used to train the quality classifier.
IS_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 = 0"
# Dropping a good document is worse than keeping a poor one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(resolve_table_path(corpus_dir, table))


def get_quality_results(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratio, and whether it passes the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = evaluate_quality(read_corpus_table(spark, corpus_dir, "documents"))
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "compression_ratio",
        "reject_reason",
    )


def get_license_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with match positions for the three most common phrases."""
    return scan_licenses(read_corpus_table(spark, corpus_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "array_join(base_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, returning digests of its turns and of the text its loss mask selects.

    Multipart conversations are rare but may be too large for a single row, so their parts are hashed incrementally.
    """
    parts = chat.parse_conversations(chat.format_conversations(turns)).selectExpr(
        "conv_id",
        "part",
        "n_parts",
        "CAST(size(turns) AS long) AS n_turns",
        r"concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))) AS turns",
        "CAST(length(loss_text) AS long) AS loss_chars",
        "loss_text AS loss",
        "CAST(length(text) AS long) AS formatted_chars",
    )
    digests = parts.filter("n_parts = 1").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(turns, 256) AS turns_sha256",
        "loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )
    multipart_df = parts.filter("n_parts > 1")
    if multipart_df.isEmpty():
        return digests
    sorted_parts = multipart_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return digests.union(
        map_partitions(sorted_parts, _digest_parts_in_order, ddl(dict(digests.dtypes)))
    )


def _digest_parts_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        counts, hashers = Counter(), {"turns": sha256(), "loss": sha256()}
        for part in conv_parts:
            counts.update(
                {
                    name: part[name]
                    for name in ("n_turns", "loss_chars", "formatted_chars")
                }
            )
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        row = {"conv_id": conv_id, **counts} | {
            f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
        }
        yield {name: [value] for name, value in row.items()}


def get_packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    return pack_documents(read_corpus_table(spark, corpus_dir, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def get_page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, corpus_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS long) AS n_chars"
    )


def get_quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality, training only on labels outside the holdout set."""
    docs, labels = (
        read_corpus_table(spark, corpus_dir, table) for table in ("documents", "labels")
    )
    model = train_classifier(
        docs,
        labels.filter(f"NOT ({IS_HELD_OUT})").selectExpr("doc_id", "quality AS label"),
    )
    return classify(docs, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "probabilities[1] AS score",
        f"CAST(probabilities[1] >= {QUALITY_THRESHOLD}D AS int) AS predicted",
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each document's class of near duplicates, and whether it is the one that stays."""
    return cluster_near_duplicates(
        read_corpus_table(spark, corpus_dir, "documents")
    ).drop("variant")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier spans of 100 or more bytes, and a digest of the rest."""
    return remove_repeats(read_corpus_table(spark, corpus_dir, "documents")).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS long) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "CAST(size(removed_spans) AS long) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words in each document covered by benchmark 10-grams, and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, corpus_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(hit_words) AS long) AS n_hit",
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )
