"""Compute global connected components from edges found in separate tiles.

Instead of emitting every pair, a tile emits a star graph per local component: each linked node,
the smallest node reachable from it within the tile, and the number of rows it is linked to.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.frames import checkpoint_frame

STAR_EDGES_SCHEMA = "node long, root long, links long"


def build_star_edges(
    nodes: np.ndarray, row_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce a tile's edges, given as indices into ``nodes``, to one row per linked node."""
    degrees = np.zeros(len(nodes), np.int64)
    np.add.at(degrees, left, row_counts[right])
    np.add.at(degrees, right, row_counts[left])
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return pa.table({"node": nodes, "root": min_nodes[roots], "links": degrees}).filter(
        degrees > 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node in a two-column edge list to its root, the component's smallest node.

    Each iteration moves both endpoints of every edge to their smallest neighbours (Liu and Tarjan,
    2019), so the iteration count is polylogarithmic. Minima are partially aggregated before the
    shuffle, and the joins can split skewed, high-degree nodes. Every iteration is checkpointed, and
    the algorithm converges when each non-root node has a single neighbour.
    """
    edges = _orient_edges(edges)
    while True:
        neighbours = edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, neighbour)"
        )
        bounds = neighbours.groupBy("node").agg(F.min("neighbour"), F.max("neighbour"))
        non_roots = checkpoint_frame(
            bounds.toDF("node", "lowest", "highest").where("lowest < node")
        )
        parents = non_roots.select("node", "lowest")
        if non_roots.where("lowest != highest").isEmpty():
            return parents.toDF("node", "root")

        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("lowest")
        )
        updated_edges = joined.select(
            src.alias("near"), F.coalesce("above", "root").alias("far")
        )
        edges = checkpoint_frame(_orient_edges(updated_edges).distinct())


def label_duplicate_groups(
    duplicate_groups: DataFrame, star_edges: DataFrame
) -> DataFrame:
    """Return ``n_links`` and ``component`` for each group of identical rows, keyed by ``digest``.

    ``duplicate_groups`` has columns (digest, node, copies, first), where ``first`` identifies the
    group's smallest row. Each row is linked to its exact duplicates and to all rows in adjacent
    groups. Each component is labelled with its minimum ``first``.
    """
    star_edges = checkpoint_frame(star_edges)
    degrees = star_edges.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(star_edges.select("node", "root"))
    with_roots = checkpoint_frame(
        duplicate_groups.join(degrees, "node", "left")
        .join(roots, "node", "left")
        .select(
            "digest",
            "first",
            F.coalesce("root", "node").alias("root"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    labels = checkpoint_frame(
        with_roots.groupBy("root").agg(F.min("first").alias("component"))
    )
    return with_roots.join(labels, "root").select("digest", "n_links", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    src_col, dst_col = edges.columns
    return edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
