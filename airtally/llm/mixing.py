"""Mix sources to target weights using balanced sampling.

A source's target divided by its size is the expected number of copies of each of its documents.
The integer part is guaranteed. The fractional part is an inclusion probability, which the cube
method rounds to 0 or 1 while balancing the source's word and document counts.

The flight phase runs on bounded-size blocks, regardless of source size. Undecided units are
regrouped into fewer blocks and processed again, until one block remains for the landing phase.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm import cube
from airtally.llm.frames import apply_text_kernel, row_key, checkpoint_frame
from airtally.llm.words import count_words
from airtally.sources.tables import create_literal_df

MAX_SOURCES = 100_000
"""Row limit for the sources table, which is collected and broadcast. Exceeding it is an error."""

BLOCK_DOCS = 500
"""Approximate number of documents per flight-phase block. Each level leaves 1/50 undecided."""

Source = str | None
Weights = Mapping[Source, float] | Sequence[float]
"""A mapping from source to weight (0 if absent), or a sequence of weights assigned round-robin to
the sources, sorted by code point with the null source last."""

_SOURCE_FIELDS = {
    "source": "string",
    "source_size": "bigint",
    "target": "double",
    "certain": "bigint",
    "chance": "double",
    "blocks": "bigint",
}


def source_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: float, max_repeats: float
) -> dict[Source, Fraction]:
    """Allocate ``budget`` times the total word count across sources by weight.

    Each source is capped at ``max_repeats`` times its size. The excess is redistributed to the
    other sources by weight, or left unallocated if all are capped.
    """
    if not isinstance(weights, Mapping):
        sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
        weights = dict(zip(sorted_sources, cycle(weights)))
    if min(budget, max_repeats, *weights.values()) < 0:
        raise ValueError("weights, budget and max_repeats cannot be negative")

    active_weights = {
        source: _to_fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = _to_fraction(budget) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        weighted_share = remaining_words * active_weights[source] / remaining_weight
        targets[source] = min(weighted_share, _to_fraction(max_repeats) * sizes[source])
        remaining_words -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return each document's id, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    Sizes are word counts of the full text, split on ASCII whitespace. ``target`` is the source's
    target from ``source_targets``, and ``taken`` is ``copies`` times ``size``. A source's sampled
    word count differs from its target by at most half its longest document, and its document count
    differs from the expected count by less than one. The result depends on the rows and ``seed``,
    not on row order or partitioning.

    Null text has size 0, and a source with no words contributes nothing. A null source is treated
    like any other. Rows with the same id, text and source are sampled as one unit and count as one
    document in the bounds above. Other columns are ignored, and empty input gives an empty result.
    """
    unit_sizes = _compute_unit_sizes(
        docs, _sampling_unit(docs, id_col, text_col, source_col), text_col
    )
    allocations = _allocate_copies(
        unit_sizes, weights, budget, max_repeats, seed, block_docs
    )
    return unit_sizes.join(allocations, "unit").select(
        F.col("unit.row.id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row unchanged, once per copy that ``plan_mix`` allocates to it."""
    unit = _sampling_unit(docs, id_col, text_col, source_col)
    allocations = _allocate_copies(
        _compute_unit_sizes(docs, unit, text_col),
        weights,
        budget,
        max_repeats,
        seed,
        BLOCK_DOCS,
    )
    selected = allocations.where(F.col("copies") > 0).select("unit", "copies")
    rows = docs.select(unit.alias("unit"), F.struct("*").alias("row")).join(
        selected, "unit"
    )
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def _to_fraction(number: float) -> Fraction:
    return Fraction(str(number))


def _sampling_unit(
    docs: DataFrame, id_col: str, text_col: str, source_col: str
) -> Column:
    key = row_key(docs[id_col], docs[text_col])
    return F.struct(docs[source_col].cast("string").alias("source"), key.alias("row"))


def _compute_unit_sizes(docs: DataFrame, unit: Column, text_col: str) -> DataFrame:
    word_count = apply_text_kernel(count_words, docs[text_col], "long")
    return checkpoint_frame(docs.select(unit.alias("unit"), word_count.alias("size")))


def _allocate_copies(
    unit_sizes: DataFrame,
    weights: Weights,
    budget: float,
    max_repeats: float,
    seed: int,
    block_docs: int,
) -> DataFrame:
    """Allocate copies to sampling units, returning rows of (unit, source_size, target, copies)."""
    totals = (
        unit_sizes.groupBy("unit.source")
        .agg(F.sum("size"), F.count("*"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"cannot mix more than {MAX_SOURCES} sources")
    targets = source_targets(
        {name: size for name, size, _ in totals}, weights, budget, max_repeats
    )

    def build_source_row(name: Source, size: int, doc_count: int) -> tuple:
        base_copies, inclusion_prob = divmod(targets[name] / max(size, 1), 1)
        num_blocks = math.ceil(doc_count / block_docs)
        return (
            name,
            size,
            float(targets[name]),
            base_copies,
            float(inclusion_prob),
            num_blocks,
        )

    sources = create_literal_df(
        unit_sizes.sparkSession,
        (build_source_row(*row) for row in totals),
        _SOURCE_FIELDS,
    )
    undecided = (
        unit_sizes.groupBy("unit")
        .agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        .join(F.broadcast(sources), F.col("unit.source").eqNullSafe(F.col("source")))
        .withColumn("draw", F.xxhash64(F.lit(seed), "unit"))
        .withColumn("block", F.pmod("draw", "blocks"))
    )
    fan_in = max(block_docs // cube.LANDING_UNITS, 2)
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided = []
    while not decided or not undecided.isEmpty():
        sampled = checkpoint_frame(
            undecided.groupBy("source", "block").applyInArrow(
                _sample_block, undecided.schema
            )
        )
        decided.append(sampled.where(~is_undecided))
        undecided = sampled.where(is_undecided).withColumns(
            {
                "block": F.floor(F.col("block") / fan_in),
                "blocks": F.ceil(F.col("blocks") / fan_in),
            }
        )
    copies = (F.col("certain") + F.col("chance").cast("long")).alias("copies")
    return reduce(DataFrame.union, decided).select(
        "unit", "source_size", "target", copies
    )


def _sample_block(block: pa.Table) -> pa.Table:
    """Run the flight phase on a block, then the landing phase if its source has no other block."""
    block = block.sort_by("draw")
    rng = np.random.default_rng([block["draw"][0].as_py() % 2**64, len(block)])
    balancing_vars = np.column_stack(
        [block["words"].to_numpy(), block["docs"].to_numpy()]
    ).astype(float)
    inclusion_probs = cube.run_flight_phase(
        block["chance"].to_numpy(), balancing_vars, rng
    )
    if block["blocks"][0].as_py() == 1:
        inclusion_probs = cube.run_landing_phase(inclusion_probs, balancing_vars, rng)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(inclusion_probs)
    )
