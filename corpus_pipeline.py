"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage is checkpointed to Parquet, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridload.llm.decontamination import drop_contaminated
from gridload.llm.near_duplicates import drop_near_duplicates
from gridload.llm.packing import pack_documents
from gridload.llm.quality import drop_low_quality
from gridload.llm.queries import read_corpus_table
from gridload.llm.repeats import strip_repeats
from gridload.llm.runtime import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible. Null or empty text counts as too short."""
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group of near duplicates, and one of any rows equal in id and text.

    Documents without words or without an id belong to no group, and stay.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more, keeping the first occurrence, and update `n_chars`.

    Documents that become blank are dropped. Documents with a null text or id pass through unchanged.
    """
    return strip_repeats(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk each row's tokens and pack them into 2,048-token sequences. Null text yields only the EOS token."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the `documents` of a corpus folder. Their results lie under `spark.checkpoint.dir`."""
    workspace = Workspace(spark)
    docs = source_df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = workspace.stage(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            workspace.release(previous_df)
    return docs
