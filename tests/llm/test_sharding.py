"""Tests for shard balance, minimal slot reassignment and lossless sharded writes."""

from collections import Counter

import pytest
import xxhash

from airtally.llm import queries
from airtally.llm.sharding import (
    DEFAULT_SLOTS,
    assign_shards,
    build_slot_table,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import get_physical_plan, collect_sorted_rows, read_table_rows


def test_slot_counts_are_balanced_and_proportional_to_weights():
    assert set(Counter(build_slot_table(10, 1009)).values()) == {100, 101}
    assert Counter(build_slot_table({3: 1, 8: 3}, 1009)) == {3: 253, 8: 756}


def test_removing_shard_reassigns_few_slots_between_remaining_shards():
    before = build_slot_table(20)
    after = build_slot_table({shard: 1 for shard in range(20) if shard != 7})
    assert sum(old not in (new, 7) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, slots", [(4, 100), (0, 101), (102, 101), ({1: 0}, 101), (1, 1)]
)
def test_build_slot_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_document_shards_query_matches_slot_table(spark, corpus_dir):
    slot_table = build_slot_table(queries.SHARDS)
    expected = []
    for doc in read_table_rows(corpus_dir, "documents"):
        digest = xxhash.xxh64_digest(str(doc["doc_id"]).encode(), seed=42)
        slot = int.from_bytes(digest, signed=True) % DEFAULT_SLOTS
        expected.append((doc["doc_id"], slot, slot_table[slot]))
    assert collect_sorted_rows(queries.document_shards(spark, corpus_dir)) == expected


def test_assign_shards_uses_broadcast_join_without_shuffle(spark, corpus_dir):
    plan = get_physical_plan(
        assign_shards(queries.read_corpus_table(spark, corpus_dir), 4, slots=401)
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_edge_case_rows_round_trip_and_equal_keys_are_colocated(spark, tmp_path):
    rows = [
        (doc_id, text, "old", 1)
        for doc_id in (None, 1, 1, 2)
        for text in [*EDGE_CASE_TEXTS, "y" * 10**6]
    ]
    docs = make_documents_df(spark, rows, shard="string", slot="int")
    sharded_df = write_shards(docs, str(tmp_path / "shards"), 3, slots=307)
    assert sharded_df.columns == ["doc_id", "text", "slot", "shard"]
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == collect_sorted_rows(
        docs, "doc_id", "text"
    )
    assert len(set(collect_sorted_rows(sharded_df, "doc_id", "shard"))) == 3
    assert write_shards(docs.limit(0), str(tmp_path / "shards"), 3, slots=307).isEmpty()
