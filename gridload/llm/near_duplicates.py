"""Cluster near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification.

1. Documents with identical shingle sets are reduced to one representative, so exact duplicates never generate pairs.
2. Representatives that collide in a band share a bucket, whose minimum id is its *pivot*. Buckets with the same pivot
   form a *candidate group*, so a document is shuffled once per pivot rather than once per band.
3. Each group is hash-partitioned into blocks of bounded size, and a task compares the pairs within each block.
4. Cross-block pairs are compared next, unless both documents are already in the group's largest component. This
   keeps the cost linear for a large cluster of near duplicates without dropping any candidates.
5. A group that still has many components, such as pages built from one template, is a *dense group*. Before its
   cross-block pairs are generated, an exact bound on each member's overlap prunes the members that cannot match.

Pairs are generated only inside tasks, which return just the edges that merge components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridload.functions.frames import aggregate
from gridload.llm.minhash import (
    BAND_BYTES,
    MAX_BANDS,
    SimilarityConfig,
    Tile,
    hash_shingles,
    sketch,
)
from gridload.llm.runtime import (
    Columns,
    Workspace,
    select_keyed_texts,
    null_safe_document_keys,
    map_partitions,
    stage_result,
    get_unique_column_name,
    variant_hash,
    rebatch_by_key,
    with_text_metrics,
    exclude_documents,
    workspace,
)
from gridload.operators.components import connected_components
from gridload.operators.joins import lookup_join
from gridload.operators.ranking import get_latest_per_key

# About 2 MB of text. A task holds the shingle sets of at most two blocks.
BLOCK_SHINGLES = 300_000
# Fixed overhead added to each document's weight, to bound the row count in blocks of short documents.
_ROW_SHINGLES = 512
# Above this many outlier blocks, comparing them pairwise costs more than shuffling their shingles.
_DENSE_GROUP_BLOCKS = 4

_DOCUMENT_KEYS = ["doc_id", "variant"]
_MEMBER_HASH_EXPR = "xxhash64(pivot, doc_id, variant)"
_TILE_SCHEMA = """tile long, block long, doc_id long, variant long, component long, bands long,
    n_shingles long, signature binary"""
_TILES_PER_BATCH = 64
_EDGES_PER_BATCH = 10_000


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each (`doc_id`, `text`) row to a near-duplicate cluster.

    Returns `doc_id`, `variant`, `n_shingles`, `component_id` and `kept`. `component_id` is the minimum id in the
    document's connected component, and `kept` is true when it equals `doc_id`. Text is tokenized on ASCII whitespace,
    with A-Z lowercased. `block_shingles` affects only performance.

    Null or blank text has no shingles and matches nothing. Rows with a null id are excluded from clustering: they
    have no component and are kept. Rows that share an id are clustered by their own text and distinguished by
    `variant`, but texts with the same representative id end up in one cluster. However many there are, a task
    receives at most two blocks of them.
    """
    texts_df = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as work:
        sketch_fn = partial(sketch, similarity=similarity)
        sketched_texts_df = with_text_metrics(
            texts_df,
            "text",
            sketch_fn,
            "n_shingles long, digest binary, signature binary",
        )
        sketches_df = work.stage(sketched_texts_df.drop("text"))
        eligible_df = sketches_df.filter("doc_id IS NOT NULL AND n_shingles > 0")
        representatives_df = work.stage(
            get_latest_per_key(eligible_df, ["digest"], ["~doc_id"])
        )
        weighted_df = representatives_df.drop("digest").withColumn(
            "weight", F.col("n_shingles") + _ROW_SHINGLES
        )
        members = work.stage(
            _build_candidate_groups(representatives_df, similarity.bands).join(
                weighted_df, _DOCUMENT_KEYS
            )
        )
        member_texts_df = work.stage(_get_member_texts(members, texts_df, eligible_df))

        roots_df = _components(
            members, member_texts_df, similarity, block_shingles, work
        ).toDF("doc_id", "root")
        clusters_df = representatives_df.join(roots_df, "doc_id", "left").selectExpr(
            "digest", "coalesce(root, doc_id) AS root"
        )
        component = "IF(doc_id IS NULL, NULL, coalesce(root, doc_id))"
        result_df = lookup_join(
            sketches_df.drop("signature"), clusters_df, "digest"
        ).selectExpr(
            "doc_id",
            "variant",
            "n_shingles",
            f"{component} AS component_id",
            f"doc_id <=> {component} AS kept",
        )
        return stage_result(result_df)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each cluster, with all its columns. Rows are also deduplicated by id and text."""
    retained_df = exclude_documents(
        docs, cluster_near_duplicates(docs, similarity).filter("NOT kept")
    )
    row_number_col = get_unique_column_name(docs, "copy")
    row_number = F.row_number().over(
        Window.partitionBy(
            *null_safe_document_keys(F.col("doc_id"), variant_hash())
        ).orderBy("doc_id")
    )
    return (
        retained_df.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _get_member_texts(
    members: DataFrame, texts_df: DataFrame, sketches_df: DataFrame
) -> DataFrame:
    """Return one text row per member. A cheap check on the sketches determines whether deduplication is needed."""
    matched_df = texts_df.join(
        members.select(*_DOCUMENT_KEYS), _DOCUMENT_KEYS, "left_semi"
    )
    return (
        matched_df
        if aggregate(sketches_df, _DOCUMENT_KEYS, "count(*) AS n")
        .filter("n > 1")
        .isEmpty()
        else matched_df.distinct()
    )


def _components(
    members: DataFrame,
    texts_df: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    work: Workspace,
) -> DataFrame:
    """Map each non-root group member to the minimum id in its connected component."""
    num_blocks = f"least(count(*), ceil(sum(weight) / {block_shingles})) AS blocks"
    pivot_variant = "min(variant) FILTER (WHERE doc_id = pivot) AS pivot_variant"
    sizes_df = work.stage(
        aggregate(members, ["pivot"], num_blocks, pivot_variant).filter("blocks > 1")
    )

    def merge_components(roots_df: DataFrame, tiles_df: DataFrame) -> DataFrame:
        edges_df = work.stage(_find_verified_edges(tiles_df, texts_df, similarity))
        return (
            roots_df
            if edges_df.isEmpty()
            else connected_components(roots_df.union(edges_df), work)
        )

    singletons_df = members.withColumn("component", F.col("doc_id"))
    roots_df = connected_components(
        _find_verified_edges(
            _build_intra_block_tiles(singletons_df, sizes_df), texts_df, similarity
        ),
        work,
    )
    if sizes_df.isEmpty():
        return roots_df
    multi_block_df = members.join(sizes_df, "pivot", "left_semi")
    pending_df = _with_outlier_flags(
        _with_components(multi_block_df, roots_df), block_shingles, work
    )
    dense_outliers_df = pending_df.filter("is_crowd AND is_stray").select("doc_id")
    if not dense_outliers_df.isEmpty():
        roots_df = merge_components(
            roots_df,
            _build_intra_block_tiles(
                _with_components(_allow_any_band(members, dense_outliers_df), roots_df),
                sizes_df,
            ),
        )
        pending_df = _with_outlier_flags(
            _with_components(multi_block_df, roots_df), block_shingles, work
        )
        pruned_df = _prune_dense_groups(
            pending_df.filter("is_crowd"), texts_df, similarity, work
        )
        pending_df = pending_df.filter("NOT is_crowd").unionByName(pruned_df)
    return merge_components(
        roots_df, _tiles_between_blocks(pending_df, block_shingles, work)
    )


def _build_candidate_groups(representatives_df: DataFrame, bands: int) -> DataFrame:
    """Group documents in shared LSH buckets by `pivot`, including the pivot, with a bitmask of the shared `bands`."""
    bucket_keys = ", ".join(
        f"xxhash64(substring(signature, {band * BAND_BYTES + 1}, {BAND_BYTES})) & ~{MAX_BANDS} | {band}"
        for band in range(bands)
    )
    entries_df = representatives_df.selectExpr(
        *_DOCUMENT_KEYS, f"explode(array({bucket_keys})) AS bucket"
    )
    pivots_df = (
        aggregate(entries_df, ["bucket"], "min(doc_id) AS pivot", "count(*) AS size")
        .filter("size > 1")
        .drop("size")
    )
    band_bit = f"shiftleft(1L, CAST(bucket & {MAX_BANDS} AS int))"
    return aggregate(
        lookup_join(entries_df, pivots_df, "bucket", "inner"),
        ["pivot", *_DOCUMENT_KEYS],
        f"bit_or({band_bit}) AS bands",
    )


def _build_intra_block_tiles(members: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Build one tile per block. The pivot is replicated to every block in its group to connect the blocks."""
    block_ids = f"IF(doc_id = pivot AND variant = pivot_variant, sequence(0, blocks - 1), array(pmod({_MEMBER_HASH_EXPR}, blocks)))"
    return (
        members.join(sizes_df, "pivot", "left")
        .fillna({"blocks": 1})
        .selectExpr("*", f"explode({block_ids}) AS block")
        .selectExpr("*", "xxhash64(pivot, block) AS tile")
    )


def _with_components(members: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = members.join(roots_df.toDF("doc_id", "root"), "doc_id", "left")
    return joined_df.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _with_outlier_flags(
    members: DataFrame, block_shingles: int, work: Workspace
) -> DataFrame:
    """Flag members outside their group's largest component (`is_stray`) and groups with many of them (`is_crowd`)."""
    members = work.stage(members)
    components_df = aggregate(members, ["pivot", "component"], "sum(weight) AS weight")
    largest = "max_by(component, struct(weight, component)) AS largest"
    is_dense = f"sum(weight) - max(weight) > {_DENSE_GROUP_BLOCKS * block_shingles} AS is_crowd"
    group_stats_df = work.stage(aggregate(components_df, ["pivot"], largest, is_dense))
    return (
        members.join(group_stats_df, "pivot")
        .selectExpr("*", "component <> largest AS is_stray")
        .drop("largest")
    )


def _allow_any_band(members: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the pivots and selected documents with all band bits set, so any tile containing a pair can compare it.

    Near duplicates that first collide in a dense group usually land in different blocks. Until they are matched in
    another bucket, each appears to share all its shingles with other components.
    """
    non_pivots_df = members.filter("doc_id <> pivot").join(
        selected_df, "doc_id", "left_semi"
    )
    return (
        members.filter("doc_id = pivot")
        .unionByName(non_pivots_df)
        .withColumn("bands", F.expr("~0L"))
    )


def _prune_dense_groups(
    members: DataFrame,
    texts_df: DataFrame,
    similarity: SimilarityConfig,
    work: Workspace,
) -> DataFrame:
    """Keep the members that could still connect two components. Every such edge has an outlier as an endpoint.

    A member's shingles are either shared with other components (common) or not (unique). At threshold t, an edge
    requires (1 - t) * overlap >= t * (size of the symmetric difference). Both endpoints therefore satisfy
    (1 - t) * common >= t * unique, and at least one satisfies (1 - t) * common >= 2 * t * unique. Members that meet
    the stricter bound replace the current outliers if their total weight is lower.
    """

    def meets_bound(factor: int) -> str:
        return f"{100 - similarity.min_percent} * common >= {factor * similarity.min_percent} * (n_shingles - common)"

    overlap_df = _count_common_shingles(
        members.select("doc_id", "component").distinct().join(texts_df, "doc_id"),
        similarity,
        work,
    )
    candidates_df = work.stage(
        members.join(overlap_df, "doc_id").filter(meets_bound(1))
    )
    has_lower_weight = f"sum(IF({meets_bound(2)}, weight, 0)) < sum(IF(is_stray, weight, 0)) AS is_lighter"
    group_flags_df = work.stage(aggregate(candidates_df, ["pivot"], has_lower_weight))
    is_outlier = F.expr(f"IF(is_lighter, {meets_bound(2)}, is_stray)")
    return (
        candidates_df.join(group_flags_df, "pivot")
        .withColumn("is_stray", is_outlier)
        .select(members.columns)
    )


def _count_common_shingles(
    docs: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Count the shingles each `doc_id` shares with other components as `common`, omitting documents with none."""

    def compute_shingles(texts: list[bytes]) -> Columns:
        return {
            "shingles": [
                hashes.view(np.int64)
                for hashes in hash_shingles(texts, similarity.shingle_words)
            ]
        }

    hashed_df = work.stage(
        with_text_metrics(docs, "text", compute_shingles, "shingles array<long>").drop(
            "text"
        )
    )
    shingles_df = hashed_df.selectExpr(
        "doc_id", "component", "explode(shingles) AS shingle"
    )
    common_df = aggregate(
        shingles_df, ["shingle"], "min(component) < max(component) AS is_common"
    ).filter("is_common")
    return aggregate(
        shingles_df.join(work.stage(common_df), "shingle", "left_semi"),
        ["doc_id"],
        "count(*) AS common",
    )


def _tiles_between_blocks(
    members: DataFrame, block_shingles: int, work: Workspace
) -> DataFrame:
    """Build tiles that compare each group's outliers, assigned to its first blocks, with all its members."""
    block_counts_df = aggregate(
        members,
        ["pivot"],
        f"ceil(sum(IF(is_stray, weight, 0)) / {block_shingles}) AS stray_blocks",
        f"ceil(sum(IF(is_stray, 0, weight)) / {block_shingles}) AS other_blocks",
    )
    block_id = f"IF(is_stray, pmod({_MEMBER_HASH_EXPR}, stray_blocks), stray_blocks + pmod({_MEMBER_HASH_EXPR}, other_blocks))"
    paired_block_ids = "sequence(0, stray_blocks - 1 + IF(is_stray, other_blocks, 0))"
    return (
        members.join(work.stage(block_counts_df.filter("stray_blocks > 0")), "pivot")
        .selectExpr(
            "*", f"{block_id} AS block", f"explode({paired_block_ids}) AS partner"
        )
        .selectExpr(
            "*",
            "xxhash64(pivot, least(block, partner), greatest(block, partner)) AS tile",
        )
    )


def _find_verified_edges(
    tiles_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune each tile using only signatures, then join the remaining rows to their text for exact verification."""

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition("tile").sortWithinPartitions("tile", "doc_id")

    projected_df = tiles_df.select(
        *(column.split()[0] for column in _TILE_SCHEMA.split(","))
    )
    candidates_df = map_partitions(
        partition_by_tile(projected_df),
        partial(_prune_tiles, similarity=similarity),
        _TILE_SCHEMA,
    )
    verify_fn = partial(_verify_tiles, similarity=similarity)
    return map_partitions(
        partition_by_tile(candidates_df.join(texts_df, _DOCUMENT_KEYS)),
        verify_fn,
        "node long, root long",
    )


def _prune_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for tiles in batched(rebatch_by_key(batches, "tile", 1), _TILES_PER_BATCH):
        yield pa.concat_batches(
            [rows.filter(Tile(rows, similarity).contenders()) for rows in tiles]
        )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[Columns]:
    edges = (
        edge
        for rows in rebatch_by_key(batches, "tile", 1)
        for edge in Tile(rows, similarity).links()
    )
    for edge_batch in batched(edges, _EDGES_PER_BATCH):
        yield {
            "node": [node for node, _ in edge_batch],
            "root": [root for _, root in edge_batch],
        }
