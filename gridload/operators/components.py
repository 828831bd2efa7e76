"""Connected components using alternating large-star and small-star iterations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the longest path length, and the edge list never grows. A node's neighbours are only ever
aggregated to their minimum, so even a node with a third of all edges is not a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridload.functions.frames import aggregate
from gridload.operators.joins import lookup_join
from gridload.scratch import ScratchSpace


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["high"], "min(low) AS least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each edge's `high` node to the minimum neighbour of its `low` node, if that is smaller than `low`."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _get_min_neighbours(edges), "high", "inner")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one edge or a root with no smaller neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    degrees = aggregate(
        endpoints, ["node"], "count_if(is_leaf) AS as_leaf", "count(*) AS degree"
    )
    return degrees.filter("as_leaf > 0 AND degree > 1").isEmpty()


def connected_components(edge_list: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots and isolated nodes are omitted. The result is staged in `scratch`.
    """
    pairs = edge_list.toDF("one", "other").filter("one <> other")
    edges = scratch.stage(
        pairs.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )
    while not _has_converged(edges):
        previous_edges = edges
        edges = scratch.stage(_small_star(_large_star(edges)))
        scratch.release(previous_edges)
    return edges.toDF("node", "root")
