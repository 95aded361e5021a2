"""Tests for benchmark contamination detection and Hamming index recall."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from airtally.llm import decontamination, queries
from airtally.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from airtally.llm.simhash import HammingIndex, window_fingerprints
from airtally.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import collect_sorted_rows, read_table_rows

ITEM_FIELDS = {"item_id": "bigint", "text": "string"}


@pytest.mark.parametrize("sizes", [[1, 6, 255], [12, 384, 512]])
def test_fingerprint_is_bitwise_majority_of_word_hashes(sizes):
    word_hashes = np.random.default_rng(15).integers(0, 2**64, 5, np.uint64)[
        np.arange(450) ** 2 % 5
    ]
    bits = np.unpackbits(word_hashes.view(np.uint8)).reshape(-1, 64).astype(int)
    for size, fingerprints in zip(sizes, window_fingerprints(word_hashes, sizes)):
        majority_bits = [
            2 * bits[start : start + size].sum(axis=0) > size
            for start in range(451 - size)
        ]
        assert (
            fingerprints.tobytes()
            == np.packbits(np.array(majority_bits, bool)).tobytes()
        )


@pytest.mark.parametrize("radius", [0, 2, 5, 8])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 100, np.uint64)
    query_fingerprints = np.tile(fingerprints, 30) ^ np.packbits(
        rng.random((3000, 64)) < 0.07
    ).view(np.uint64)
    sizes = np.arange(100) % 11
    within_radius = (
        np.bitwise_count(query_fingerprints[:, None] ^ fingerprints) <= radius
    )
    index = HammingIndex(fingerprints, sizes, radius)
    for size in range(12):
        matches = {
            pair
            for batch in index.search(query_fingerprints, size)
            for pair in zip(*batch)
        }
        assert matches == set(zip(*np.nonzero(within_radius & (sizes == size))))


def test_finds_verbatim_items_of_any_length_at_any_offset():
    rng = random.Random(16)
    items = [generate_text(rng, length) for length in [*range(3, 70), 300, 1000]]
    words, expected = [], []
    for item_idx, item in enumerate(items):
        words += generate_text(rng, rng.randrange(3000) if item_idx else 0).split()
        expected.append((1, item_idx, len(words), 1.0))
        words += item.upper().split()
    matches = ItemIndex(pa.array(items), MatchConfig()).matches(
        pa.array(["before", ", ".join(words)])
    )
    assert sorted(matches) == expected


def test_finds_item_across_window_batch_boundaries(monkeypatch):
    monkeypatch.setattr(decontamination, "_WINDOWS_AT_ONCE", 16)
    rng = random.Random(28)
    item = generate_text(rng, 27)
    index = ItemIndex(pa.array([item]), MatchConfig())
    for offset in range(40):
        assert index.matches(pa.array([f"{generate_text(rng, offset)} {item}"])) == [
            (0, 0, offset, 1.0)
        ]


def test_matches_single_edit_items_but_not_shuffled_or_split_items():
    rng = random.Random(17)
    items = [generate_text(rng, rng.randint(30, 60)) for _ in range(100)]
    index = ItemIndex(pa.array(items), MatchConfig())
    matches = index.matches(
        pa.array([f"a b c {apply_random_edits(rng, item, 1)} x y z" for item in items])
    )
    assert len(matches) == 100 and all(
        text_idx == item_idx for text_idx, item_idx, *_ in matches
    )
    words = items[0].split()
    clean_texts = [
        " ".join(rng.sample(words, len(words))),
        *map(" ".join, np.array_split(words, 3)),
    ]
    assert index.matches(pa.array(clean_texts)) == []


def best_similarity(text: str, item: str) -> float:
    """Return the item's maximum weighted Jaccard similarity over all windows, by brute force."""

    def get_shingles(words: list[str]) -> set[tuple]:
        return set(zip(words, words[1:], words[2:]))

    def sum_weights(shingles: set[tuple]) -> int:
        return sum(len("".join(shingle)) for shingle in shingles)

    words = text.split()
    item_shingles = get_shingles(item.split())
    size = len(item.split())
    windows = (
        get_shingles(words[start : start + size])
        for start in range(len(words) - size + 1)
    )
    return max(
        sum_weights(window & item_shingles) / sum_weights(window | item_shingles)
        for window in windows
    )


@pytest.mark.parametrize(
    "edits, share, recall", [(0, 0.75, 1), (2, 1, 0.95), (3, 1, 0.9)]
)
def test_recall_on_truncated_and_edited_items_against_brute_force(edits, share, recall):
    rng = random.Random(18)
    items = [generate_text(rng, rng.randint(15, 60)) for _ in range(200)]
    texts = []
    for item in items:
        words = apply_random_edits(rng, item, edits).split()
        span_length = round(share * len(words))
        start = rng.randint(0, len(words) - span_length)
        texts.append(
            " ".join(
                [
                    generate_text(rng, 60),
                    *words[start : start + span_length],
                    generate_text(rng, 60),
                ]
            )
        )
    best_scores = list(map(best_similarity, texts, items))
    matches = ItemIndex(pa.array(items), MatchConfig()).matches(pa.array(texts))
    assert all(
        text_idx == item_idx and 0.5 <= score <= best_scores[text_idx]
        for text_idx, item_idx, _, score in matches
    )
    assert len(matches) >= recall * sum(score >= 0.5 for score in best_scores) > 100


@pytest.mark.usefixtures("without_broadcast")
def test_handles_edge_case_rows_and_multi_block_benchmark(spark):
    first_item = "what is the capital of atlantis"
    second_item = "name seven colours of the moon"
    items = [
        (5, first_item),
        (3, first_item),
        (None, second_item),
        (6, None),
        (7, ""),
        (8, "one"),
    ]
    benchmark_df = create_literal_df(spark, items, ITEM_FIELDS)
    match_config = MatchConfig(block_bytes=25)
    clean_rows = [(1, text, 0) for text in EDGE_CASE_TEXTS]
    contaminated_rows = [
        (None, first_item, 0),
        *[(1, f"So: {second_item}? {first_item}!", 0)] * 2,
    ]
    docs_df = make_documents_df(spark, clean_rows + contaminated_rows, key="int")
    leaks = collect_sorted_rows(find_leaks(docs_df, benchmark_df, match_config))
    assert leaks == [(None, 3, 0, 1.0), (1, None, 1, 1.0), (1, 3, 7, 1.0)]
    assert collect_sorted_rows(flag_contaminated(docs_df, benchmark_df)) == [
        (None, True, 1, 1.0),
        *[(1, False, 0, 0.0)] * len(clean_rows),
        *[(1, True, 2, 1.0)] * 2,
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(make_documents_df(spark, clean_rows, key="int"))
    assert find_leaks(docs_df, benchmark_df.limit(0)).isEmpty()
    assert flag_contaminated(docs_df.limit(0), benchmark_df).isEmpty()


def test_flag_and_drop_results_are_independent_of_block_count(spark):
    rng = random.Random(24)
    items = [generate_text(rng, 30) for _ in range(6)]
    benchmark_df = create_literal_df(spark, enumerate(items), ITEM_FIELDS)
    multi_block_config = MatchConfig(block_bytes=400)
    contaminated_texts = [
        *items,
        " ".join(items),
        f"{apply_random_edits(rng, items[0], 1)} {items[1]}",
    ]
    docs_df = make_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, *contaminated_texts])
    )
    flags = collect_sorted_rows(
        flag_contaminated(docs_df, benchmark_df, multi_block_config)
    )
    assert flags == collect_sorted_rows(flag_contaminated(docs_df, benchmark_df))
    assert [count for _, _, count, _ in flags] == [
        *[0] * len(EDGE_CASE_TEXTS),
        *[1] * 6,
        6,
        2,
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df, multi_block_config)
    ) == list(enumerate(EDGE_CASE_TEXTS))


@pytest.mark.parametrize("operator", [flag_contaminated, drop_contaminated])
def test_single_block_benchmark_scans_documents_once(spark, operator):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    docs_df = make_documents_df(
        spark, enumerate(["name seven colours of the moon", "a clean text"])
    )
    benchmark_df = create_literal_df(
        spark, [(0, "name seven colours of the moon")], ITEM_FIELDS
    )
    assert operator(
        docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df
    ).collect()
    assert rows_scanned.value == 2


def test_query_flags_verbatim_leaks_and_only_documents_with_ngram_overlap(
    spark, corpus_dir
):
    def get_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(8))))

    items = [item["text"] for item in read_table_rows(corpus_dir, "benchmark")]
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(corpus_dir, "documents")
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flags = dict(
        collect_sorted_rows(
            queries.contaminated_documents(spark, corpus_dir), "doc_id", "contaminated"
        )
    )
    flagged_ids = set(filter(flags.get, flags))
    benchmark_ngrams = set().union(*map(get_ngrams, items))
    assert flags.keys() == texts.keys() and verbatim_ids and verbatim_ids <= flagged_ids
    assert all(get_ngrams(texts[doc_id]) & benchmark_ngrams for doc_id in flagged_ids)
