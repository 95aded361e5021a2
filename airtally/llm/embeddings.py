"""Find near-duplicate embeddings with an inverted multi-index and exact cosine verification.

Identical vectors are deduplicated first. Each distinct vector is indexed in its nearest cell of the
product grid (as a "resident") and probes the next nearest ones (as a "visitor"). Each cell is split
into tiles of bounded size, in which probing vectors are compared with indexed vectors. Pairs are
only materialized within a tile.

A large cluster of nearly identical vectors would fill a cell with pairs that all match. It gets a
dedicated cell outside the grid, with a negative id, that only non-members probe; see ``cliques``.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import Ragged
from airtally.llm.cliques import Cliques
from airtally.llm.components import (
    STAR_EDGES_SCHEMA,
    label_duplicate_groups,
    build_star_edges,
)
from airtally.llm.frames import checkpoint_frame, broadcast_model
from airtally.llm.multi_index import MultiIndex, to_unit_vectors
from airtally.operators.joins import broadcast_if_small

CELL_VECTORS = 256
"""Target number of vectors per grid cell."""

BLOCK_VECTORS = 1024
"""Approximate maximum number of vectors on each side of a tile (indexed and probing)."""

_SAMPLE_PER_CENTROID = 8
_SINGLE_CELL_INDEX = MultiIndex(np.zeros((1, 1)), np.zeros((1, 1)))


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.97,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_vectors: int = 16_384,
    cell_vectors: int = CELL_VECTORS,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return one row per vector with its id, ``n_links``, ``component_id`` and ``kept``.

    A link connects two rows whose double-precision cosine similarity is at least ``threshold``.
    No pair below it is linked. ``recall`` is the target for pairs exactly at the threshold; closer
    pairs have higher recall. ``component_id`` is the smallest id in the connected component, and
    ``kept`` marks the row with that id. At most ``sample_vectors`` distinct vectors are sampled by
    hash, which allows a grid of (sample_vectors / 8) ** 2 cells. Part of the sample fits the
    codebooks, and the rest calibrates how many cells a vector must probe to reach ``recall``.
    Every row is indexed. A vector of unusual length is truncated or padded only to assign cells.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked.
    Neither are two vectors of different lengths. Repeated rows count as duplicates of each other.
    A row with a null id is linked like any other but is never kept. Other columns are ignored, and
    an empty table gives an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1:
        raise ValueError("threshold and recall lie in (0, 1]")
    rows = _with_digests(embeddings, id_col, vector_col)
    distinct_vectors = checkpoint_frame(
        rows.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("id").alias("first"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    index, cliques = _fit_index(
        distinct_vectors, threshold, recall, sample_vectors, cell_vectors
    )
    assignments = checkpoint_frame(
        _with_cell_assignments(distinct_vectors, index, cliques)
    )
    tile_edges = (
        _tiles(assignments, block_vectors)
        .groupBy("width", "cell", "resident_block", "visitor_block")
        .applyInArrow(
            lambda tile: _link_tile_vectors(tile, threshold), STAR_EDGES_SCHEMA
        )
    )
    component = F.coalesce("component", "id")
    labels = label_duplicate_groups(
        distinct_vectors, tile_edges.union(_clique_star_edges(assignments))
    )
    return rows.join(labels, "digest", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    result: DataFrame,
    is_query: Column,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_vectors: int = 4 * BLOCK_VECTORS,
) -> float:
    """Return the fraction of the query rows' true links that ``near_duplicate_vectors`` found.

    Returns 1 if there are no true links. ``is_query`` is a predicate on the id column. Queries are
    compared with all rows by brute force, one block of about ``block_vectors`` per scan.
    """

    def filter_valid(df: DataFrame) -> DataFrame:
        return _with_digests(df, id_col, vector_col).where(F.col("digest").isNotNull())

    queries = filter_valid(embeddings.where(is_query))
    n_queries = queries.count()
    n_blocks = math.ceil(n_queries / block_vectors)
    true_links = -n_queries
    for block in range(n_blocks):
        query_block = queries.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block)
        vectors = Ragged.from_arrow(query_block.select("vector").toArrow()["vector"])
        true_links += _count_similar_pairs(filter_valid(embeddings), vectors, threshold)
    found_links = result.where(is_query).agg(F.sum("n_links")).first()[0]
    return found_links / true_links if true_links > 0 else 1.0


def _with_digests(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return (id, vector, digest). The 128-bit digest is null if the vector can't be normalized."""
    vector = embeddings[vector_col]
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    digest = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    return embeddings.select(
        embeddings[id_col].alias("id"),
        vector.alias("vector"),
        F.when(is_valid, digest).alias("digest"),
    )


def _fit_index(
    distinct_vectors: DataFrame,
    threshold: float,
    recall: float,
    sample_vectors: int,
    cell_vectors: int,
) -> tuple[MultiIndex, Cliques]:
    """Find the cliques in a sample, and fit the grid to the vectors outside them."""
    n_vectors = distinct_vectors.count()
    if not n_vectors:
        return _SINGLE_CELL_INDEX, Cliques(np.zeros((0, 2)), threshold)
    candidates = distinct_vectors.where(
        F.pmod("digest.low", F.lit(n_vectors)) < 2 * sample_vectors
    )
    sample = (
        candidates.orderBy("digest").limit(sample_vectors).select("vector").toArrow()
    )
    vectors = Ragged.from_arrow(sample["vector"])
    unit_vectors = to_unit_vectors(vectors, max(int(np.median(vectors.lengths)), 2))
    cliques = Cliques.fit(unit_vectors, threshold)
    in_clique, _ = cliques.place(vectors)
    if not len(unclustered := unit_vectors[~in_clique.any(axis=1)]):
        return _SINGLE_CELL_INDEX, cliques
    n_cells = n_vectors * len(unclustered) / len(unit_vectors) / cell_vectors
    n_centroids = min(math.sqrt(n_cells), len(unclustered) / _SAMPLE_PER_CENTROID)
    return (
        MultiIndex.fit(unclustered, math.ceil(n_centroids), threshold, recall),
        cliques,
    )


def _with_cell_assignments(
    distinct_vectors: DataFrame, index: MultiIndex, cliques: Cliques
) -> DataFrame:
    """Return (node, copies, vector, cells). Each vector is indexed in the first of its cells."""
    broadcast_index = broadcast_model(distinct_vectors.sparkSession, (index, cliques))

    @F.arrow_udf("array<long>")
    def assign_cells_udf(vectors: pa.Array) -> pa.Array:
        blocks = (
            vectors[start : start + BLOCK_VECTORS]
            for start in range(0, len(vectors), BLOCK_VECTORS)
        )
        return pa.concat_arrays(
            [_assign_cells(block, *broadcast_index.value) for block in blocks]
        )

    return distinct_vectors.select(
        "node", "copies", "vector", assign_cells_udf("vector").alias("cells")
    )


def _assign_cells(block: pa.Array, index: MultiIndex, cliques: Cliques) -> pa.ListArray:
    vectors = Ragged.from_arrow(block)
    grid_cells, (in_clique, probes_clique) = index.cells(vectors), cliques.place(
        vectors
    )
    clique_cells = np.broadcast_to(-1 - np.arange(in_clique.shape[1]), in_clique.shape)
    is_unclustered = np.broadcast_to(
        ~in_clique.any(axis=1, keepdims=True), grid_cells.shape
    )
    mask = np.hstack([in_clique, is_unclustered, probes_clique])
    return Ragged.of(
        np.hstack([clique_cells, grid_cells, clique_cells])[mask], mask.sum(axis=1)
    ).to_arrow()


def _clique_star_edges(assignments: DataFrame) -> DataFrame:
    """Build star edges that link each clique member to all other rows in its clique.

    There are at most ``MAX_CLIQUES`` cliques, so their totals are safe to broadcast.
    """
    members = assignments.select(
        "node", "copies", assignments["cells"][0].alias("cell")
    ).where("cell < 0")
    totals = members.groupBy("cell").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    n_links = (F.col("rows") - F.col("copies")).alias("links")
    return members.join(F.broadcast(totals), "cell").select("node", "root", n_links)


def _tiles(assignments: DataFrame, block_vectors: int) -> DataFrame:
    """Replicate vectors across tiles so that every (probing, indexed) pair in a cell shares one."""
    probes_own_clique = (F.col("stop") == 1) & (F.col("cell") < 0)
    cell_entries = assignments.select(
        "*",
        F.size("vector").alias("width"),
        F.posexplode(F.concat(F.slice("cells", 1, 1), "cells")).alias("stop", "cell"),
    ).where(~probes_own_clique)
    is_indexed = F.col("stop") == 0
    block_counts = checkpoint_frame(
        cell_entries.groupBy("width", "cell")
        .agg(
            F.ceil(F.count_if(is_indexed) / block_vectors).alias("resident_blocks"),
            F.ceil(F.count_if(~is_indexed) / block_vectors).alias("visitor_blocks"),
        )
        .where((F.col("resident_blocks") > 0) & (F.col("visitor_blocks") > 0))
    )

    def explode_block_ids(is_own_side: Column, count_col: str) -> Column:
        own_block = F.array(F.pmod(F.xxhash64("node"), count_col))
        return F.explode(
            F.when(is_own_side, own_block).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    return (
        cell_entries.join(broadcast_if_small(block_counts), ["width", "cell"])
        .withColumn("resident_block", explode_block_ids(is_indexed, "resident_blocks"))
        .withColumn("visitor_block", explode_block_ids(~is_indexed, "visitor_blocks"))
        .withColumn(
            "cells",
            F.when(is_indexed, F.col("cells")).otherwise(F.slice("cells", 1, 1)),
        )
        .drop("resident_blocks", "visitor_blocks")
    )


def _link_tile_vectors(tile: pa.Table, threshold: float) -> pa.Table:
    """Link a tile's probing vectors to the indexed vectors they match.

    Two vectors that probe each other's cells are compared twice. To avoid double counting, only the
    probe from the smaller node id is kept.
    """
    nodes = tile["node"].to_numpy()
    is_indexed = tile["stop"].to_numpy() == 0
    cells = Ragged.from_arrow(tile["cells"])
    unit_vectors = to_unit_vectors(
        Ragged.from_arrow(tile["vector"]), tile["width"][0].as_py()
    )
    probe_rows = np.flatnonzero(~is_indexed)
    indexed_rows = np.flatnonzero(is_indexed)
    src, dst = np.nonzero(
        unit_vectors[probe_rows] @ unit_vectors[indexed_rows].T >= threshold
    )
    src, dst = probe_rows[src], indexed_rows[dst]

    src_cell = cells.values[cells.starts[src]]
    dst_start = cells.starts[dst]
    dst_last = cells.bounds[dst + 1] - 1
    is_mutual = np.zeros(len(src), bool)
    for offset in range(cells.lengths.max()):
        is_mutual |= cells.values[np.minimum(dst_start + offset, dst_last)] == src_cell
    keep_mask = ~is_mutual | (nodes[src] < nodes[dst])
    return build_star_edges(
        nodes, tile["copies"].to_numpy(), src[keep_mask], dst[keep_mask]
    )


def _count_similar_pairs(df: DataFrame, queries: Ragged, threshold: float) -> int:
    broadcast_queries = broadcast_model(df.sparkSession, queries)

    def select_unit_vectors(vectors: Ragged, width: int) -> np.ndarray:
        return to_unit_vectors(
            vectors.take(np.flatnonzero(vectors.lengths == width)), width
        )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_VECTORS):
                vectors = Ragged.from_arrow(
                    batch["vector"][start : start + BLOCK_VECTORS]
                )
                for width in np.unique(vectors.lengths):
                    cosines = (
                        select_unit_vectors(vectors, width)
                        @ select_unit_vectors(broadcast_queries.value, width).T
                    )
                    yield pa.record_batch(
                        {"pairs": [int((cosines >= threshold).sum())]}
                    )

    pair_counts = df.select("vector").mapInArrow(count_pairs, "pairs long")
    return pair_counts.agg(F.sum("pairs")).first()[0] or 0
