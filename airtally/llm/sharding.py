"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards
claim their next free slot in round-robin order. Shards are therefore balanced to within one
round, and adding or removing a shard moves few rows between the others.
"""

import math
from collections.abc import Mapping

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.frames import join_results
from airtally.sinks.tables import materialize
from airtally.sources.tables import create_literal_df

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2**21
"""Maximum size of the broadcast lookup table. 100 slots per shard keep imbalance within 1%."""

Shards = int | Mapping[int, int]
"""A count of equally weighted shards, or a mapping from shard id to integer weight."""


def build_slot_table(shards: Shards, slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard id for each slot. A shard's weight is the slots it claims per round."""
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}, not {slots}")
    if min(weights.values(), default=0) < 1 or sum(weights.values()) > slots:
        raise ValueError(f"shards need positive weights that add up to at most {slots}")

    # A prime table size guarantees that every stride visits every slot.
    next_slot = {shard: _hash(f"offset {shard}") % slots for shard in weights}
    stride = {shard: _hash(f"stride {shard}") % (slots - 1) + 1 for shard in weights}
    schedule = [shard for shard in sorted(weights) for _ in range(weights[shard])]
    slot_to_shard: dict[int, int] = {}
    for step in range(slots):
        shard = schedule[step % len(schedule)]
        while next_slot[shard] in slot_to_shard:
            next_slot[shard] = (next_slot[shard] + stride[shard]) % slots
        slot_to_shard[next_slot[shard]] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def assign_shards(
    docs: DataFrame, shards: Shards, key_col: str = "doc_id", slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns using one broadcast join and no shuffle.

    The slot is the xxHash64 of the key cast to string, modulo ``slots``, so it is independent of
    other rows and of the key's integer type. Rows with equal keys share a shard, as do all rows
    with a null key. No other column is read, so null, empty and long texts pass through unchanged.
    Empty input returns an empty result. Existing ``slot`` or ``shard`` columns are replaced.
    """
    assignments = enumerate(build_slot_table(shards, slots))
    lookup_df = create_literal_df(
        docs.sparkSession, assignments, {"slot": "int", "shard": "int"}
    )
    slot = F.pmod(F.xxhash64(docs[key_col].cast("string")), F.lit(slots)).cast("int")
    docs_with_slot = docs.withColumn("slot", slot)
    return join_results(
        docs_with_slot, docs_with_slot["slot"], F.broadcast(lookup_df), "inner"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: Shards,
    key_col: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, and read it back.

    Large shards are split across several tasks, so a hot key does not cause stragglers.
    """
    sharded_df = assign_shards(docs, shards, key_col, slots).hint("rebalance", "shard")
    return materialize(sharded_df, path, partition_by=["shard"])


def _hash(value: str) -> int:
    return xxhash.xxh64_intdigest(value.encode())
