"""An exact similarity self-join of documents by the Jaccard index of their word shingles.

1. Documents with equal shingle sets are deduplicated to one set, however many there are.
2. A prefix filter, rarest shingles first, assigns the sets to candidate groups so that every
   matching pair shares a group. Most documents belong to none. No link is lost in this step.
3. Each group is partitioned into bands of similar set size, and each band into bounded tiles.
4. Within a tile, popcounts of hashed bitmaps give an upper bound on each pair's overlap, and the
   remaining pairs are intersected exactly as sorted arrays.
5. The tiles' partial components are merged into corpus-wide connected components.

Pairs are only materialized within a tile, and no task holds more than one tile at a time. Counting
links requires every tile. Deduplication requires only those that can still change a component, so
its cost is linear rather than quadratic in the size of a cluster of near-duplicates.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.llm.components import STAR_EDGES_SCHEMA, label_duplicate_groups
from airtally.llm.frames import (
    freeing_shuffles,
    apply_text_kernel,
    row_key,
    scratch_table,
    checkpoint_frame,
)
from airtally.llm.jaccard_tiles import SKETCH_TYPE, JaccardSimilarity
from airtally.operators.joins import broadcast_if_small

BLOCK_SETS = 400
BLOCK_SHINGLES = 400_000
"""Approximate maximum numbers of sets and shingles per block. A tile compares two blocks."""

_ROW_BITS = 56
"""The low bits of a node id hold the row id. The high bits give longer texts larger node ids."""


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``n_links``.

    The full text is split into words on ASCII whitespace, with A-Z lower-cased. Shingles are
    compared by 64-bit hashes. A text with fewer than ``shingle_words`` words forms a single
    shingle. Two rows are linked if their Jaccard index is at least ``threshold``, in exact
    arithmetic. ``n_links`` counts the other rows linked directly, and ``component_id`` is the
    smallest id in the connected component, including the row's own.

    A null text or one without words has no shingles and is never linked. Repeated rows count as
    duplicates of each other. A row with a null id is linked like any other, but ``component_id`` is
    null only if every id in the component is null. Other columns are ignored, and an empty table
    gives an empty result.
    """
    labels = _label_rows(
        docs, shingle_words, threshold, id_col, text_col, block_sets, _all_links
    )
    return labels.select(
        F.col("key.id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.col("component.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return the row with the smallest id in each ``jaccard_join`` component, unchanged.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    link_fn = partial(_spanning_links, block_sets=block_sets)
    labels = _label_rows(
        docs, shingle_words, threshold, id_col, text_col, block_sets, link_fn
    )
    is_canonical = F.col("key") == F.col("component")
    key_counts = labels.groupBy("key", "component").count()
    duplicates = checkpoint_frame(
        key_counts.where(~is_canonical | (F.col("count") > 1))
    )
    key = row_key(docs[id_col], docs[text_col])
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    unique_rows = rows.join(
        broadcast_if_small(duplicates.select("key")), "key", "left_anti"
    )
    repeated_rows = rows.join(
        broadcast_if_small(duplicates.where(is_canonical).select("key")),
        "key",
        "left_semi",
    )
    return unique_rows.unionByName(repeated_rows.dropDuplicates(["key"])).select(
        "row.*"
    )


def _label_rows(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    id_col: str,
    text_col: str,
    block_sets: int,
    link_fn: Callable[[DataFrame, JaccardSimilarity], DataFrame],
) -> DataFrame:
    similarity = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    rows = docs.select(
        row_key(docs[id_col], docs[text_col]).alias("key"), docs[text_col].alias("text")
    )
    sketch = apply_text_kernel(similarity.sketch, rows["text"], SKETCH_TYPE)
    sketched = rows.select("key", sketch.alias("sketch")).select("key", "sketch.*")
    node = (
        F.shiftleft(_size_band(F.col("size") + 1), _ROW_BITS)
        + F.monotonically_increasing_id()
    )
    with scratch_table(sketched.withColumn("node", node)) as sketches:
        row_digests = checkpoint_frame(sketches.select("key", "size", "digest"))
        distinct_sets = checkpoint_frame(
            sketches.where(F.col("digest").isNotNull())
            .groupBy("digest", "size")
            .agg(
                F.min(F.struct("key", "node")).alias("head"),
                F.count("*").alias("copies"),
            )
            .select(
                "digest",
                "size",
                "copies",
                F.col("head.key").alias("first"),
                "head.node",
            )
        )
        redundant_nodes = checkpoint_frame(
            sketches.select("node").join(distinct_sets, "node", "left_anti")
        )
        representatives = sketches.join(
            broadcast_if_small(redundant_nodes), "node", "left_anti"
        )
        banded = checkpoint_frame(
            _assign_size_bands(
                _assign_candidate_groups(representatives).join(distinct_sets, "node"),
                similarity,
            )
        )

    blocks = checkpoint_frame(_assign_blocks(banded, block_sets))
    candidate_keys = broadcast_if_small(blocks.select("key"))
    shingle_sets = (
        rows.join(candidate_keys, "key", "left_semi")
        .select(
            "key",
            apply_text_kernel(similarity.sets, F.col("text"), "array<long>").alias(
                "shingles"
            ),
        )
        .dropDuplicates(["key"])
    )
    labels = label_duplicate_groups(
        distinct_sets, link_fn(blocks.join(shingle_sets, "key").drop("key"), similarity)
    )
    return row_digests.join(labels, "digest", "left").select(
        "key",
        "size",
        F.coalesce("component", "key").alias("component"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _all_links(members: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return star edges that count every link exactly once."""
    tiles = _tiles(members.drop("pivot"))
    return tiles.applyInArrow(lambda tile: similarity.compare(tile), STAR_EDGES_SCHEMA)


def _spanning_links(
    members: DataFrame, similarity: JaccardSimilarity, block_sets: int
) -> DataFrame:
    """Return star edges with the same components as ``_all_links``, but without link counts.

    The first pass compares each block only with itself and its band's pivot. Sets connected to the
    pivot form one component regardless of block, so they need not be compared with each other. The
    second pass compares the remaining, unmatched sets with their whole band.
    """
    is_pivot = F.col("node") == F.col("pivot")
    target_blocks = F.when(is_pivot, _block_ids()).otherwise(F.array("block"))
    block_members = (
        members.drop("copies", "earlier_groups", "at_home")
        .withColumn("block", F.explode(target_blocks))
        .withColumn("other_block", F.col("block"))
    )
    connected = block_members.groupBy("group", "band", "block").applyInArrow(
        lambda tile: similarity.connect(tile),
        StructType([*block_members.schema]).add("root", "long"),
    )
    needs_second_pass = (F.col("blocks") > 1) & (~is_pivot | (F.col("block") == 0))
    second_pass_cols = {
        "goes_on": needs_second_pass,
        "shingles": F.when(needs_second_pass, F.col("shingles")),
    }
    with (
        freeing_shuffles(members.sparkSession),
        scratch_table(connected.withColumns(second_pass_cols)) as first_pass,
    ):
        second_pass = _tiles(
            _reblock_unmatched(first_pass.where("goes_on"), block_sets)
        ).applyInArrow(
            lambda tile: similarity.connect(tile).select(["node", "root"]),
            "node long, root long",
        )
        edges = (
            first_pass.select("node", "root").union(second_pass).where("node != root")
        )
        return checkpoint_frame(edges).withColumn("links", F.lit(0))


def _block_ids() -> Column:
    return F.sequence(F.lit(0), F.col("blocks") - 1)


def _tiles(members: DataFrame) -> GroupedData:
    """Form tiles by pairing each set's ``block`` with the first ``blocks`` blocks of its band."""
    replicated = members.withColumn("other_block", F.explode(_block_ids())).drop(
        "blocks"
    )
    block_cols = "block", "other_block"
    return replicated.groupBy(
        "group", "band", F.least(*block_cols), F.greatest(*block_cols)
    )


def _assign_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return the sorted candidate groups of each node that has any.

    Linked sets share at least ``needed`` probes. Each can therefore skip its ``needed - 1`` most
    frequent ones, and both still contain their rarest shared probe. This prunes common phrases and
    passages. A probe's group id is the largest node id containing it, which collapses the many
    probes of near-duplicates into a few groups, however many shorter texts they quote.
    """
    probes = sketches.select("node", "needed", F.explode("probes").alias("probe"))
    shared_probes = checkpoint_frame(
        probes.groupBy("probe")
        .agg(F.count("*").alias("holders"), F.max("node").alias("group"))
        .where(F.col("holders") > 1)
    )
    most_frequent_first = Window.partitionBy("node").orderBy(F.desc("holders"), "probe")
    return (
        probes.join(shared_probes, "probe")
        .withColumn("place", F.row_number().over(most_frequent_first))
        .where(F.col("place") >= F.col("needed"))
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("group")).alias("groups"))
    )


def _size_band(size: Column) -> Column:
    return F.floor(2 * F.log2(size))


def _assign_size_bands(grouped: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Assign each set, per group, to its own size band and those of larger sets it could match."""
    size = F.col("size")
    band_range = F.sequence(
        _size_band(size), _size_band(F.ceil(size / float(similarity.threshold)))
    )
    return (
        grouped.select("*", F.posexplode("groups").alias("place", "group"))
        .withColumn("band", F.explode(band_range))
        .select(
            F.col("first").alias("key"),
            "node",
            "size",
            "copies",
            "group",
            F.slice("groups", 1, F.col("place")).alias("earlier_groups"),
            "band",
            (F.col("band") == _size_band(size)).alias("at_home"),
        )
    )


def _assign_blocks(banded: DataFrame, block_sets: int) -> DataFrame:
    """Hash-partition each band that has a candidate pair into blocks, and pick its pivot by hash."""
    has_pair = (F.count("*") > 1) & F.max("at_home")
    bands = checkpoint_frame(
        banded.groupBy("group", "band")
        .agg(
            _block_count(F.col("size"), block_sets).alias("blocks"),
            F.min_by("node", F.xxhash64("group", "node")).alias("pivot"),
            has_pair.alias("has_pair"),
        )
        .where("has_pair")
        .drop("has_pair")
    )
    return banded.join(bands, ["group", "band"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks")
    )


def _reblock_unmatched(first_pass: DataFrame, block_sets: int) -> DataFrame:
    """Reassign blocks in the bands that have sets not connected to the pivot.

    These unmatched sets take the lowest block ids, and only their blocks are compared with all others.
    """
    is_unmatched = F.col("root") != F.col("pivot")
    size = F.col("size")
    node_hash = F.xxhash64("node")
    bands = checkpoint_frame(
        first_pass.groupBy("group", "band")
        .agg(
            _block_count(F.when(is_unmatched, size), block_sets).alias("of_strays"),
            _block_count(F.when(~is_unmatched, size), block_sets).alias("of_crowd"),
        )
        .where(F.col("of_strays") > 0)
    )
    unmatched_blocks = F.col("of_strays")
    matched_blocks = F.col("of_crowd")
    block = F.when(is_unmatched, F.pmod(node_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + F.pmod(node_hash, matched_blocks)
    )
    n_blocks = F.when(is_unmatched, unmatched_blocks + matched_blocks).otherwise(
        unmatched_blocks
    )
    return first_pass.join(broadcast_if_small(bands), ["group", "band"]).select(
        "group",
        "band",
        "pivot",
        "node",
        "shingles",
        block.alias("block"),
        n_blocks.alias("blocks"),
    )


def _block_count(size: Column, block_sets: int) -> Column:
    """Return the number of blocks needed for the sets whose ``size`` is not null."""
    return F.ceil(F.greatest(F.count(size) / block_sets, F.sum(size) / BLOCK_SHINGLES))
