"""Tests for source mixing: hand-computed targets and balanced, unbiased, deterministic sampling."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from airtally.llm import cube, queries
from airtally.llm.mixing import mix_sources, plan_mix, source_targets
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, words_of
from tests.support import collect_sorted_rows, read_table_rows


def test_source_targets_redistribute_excess_from_capped_sources():
    sizes = {"b": 250, None: 700, "B": 50}
    assert source_targets(sizes, (5, 2, 1), 1.5, 2) == {"B": 100, "b": 500, None: 900}
    assert source_targets(sizes, (1, 2), 0.1, 2) == {"B": 25, "b": 50, None: 25}
    assert source_targets(sizes, {"b": 1, "absent": 9}, 1, 2) == {
        "B": 0,
        "b": 500,
        None: 0,
    }
    with pytest.raises(ValueError):
        source_targets(sizes, {"b": -1}, 1, 2)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(11)
    balancing_vars = np.column_stack(
        [[*rng.integers(0, 500, 54), *[7] * 6], np.ones(60)]
    )
    inclusion_probs = rng.random(60)
    samples = np.array(
        [
            cube.run_flight_phase(inclusion_probs, balancing_vars, rng)
            for _ in range(1500)
        ]
    )
    assert np.allclose(samples @ balancing_vars, inclusion_probs @ balancing_vars)
    assert cube.is_undecided(samples).sum(axis=1).max() <= cube.LANDING_UNITS
    assert abs(samples.mean(axis=0) - inclusion_probs).max() < 0.05


def test_landing_phase_minimizes_word_count_error():
    balancing_vars = np.array([[100.0, 1], [60, 1], [30, 1], [10, 1]])
    sample = cube.run_landing_phase(
        np.array([0.4, 0.5, 0.5, 0.6]), balancing_vars, np.random.default_rng(0)
    )
    assert sample.tolist() == [0, 1, 1, 0]


def test_blockwise_sampling_balances_skewed_source_regardless_of_partitioning(spark):
    rng = random.Random(12)
    rows = [
        (n, "w " * rng.randint(1, 200), "hot" if n % 10 else "rare")
        for n in range(3000)
    ]
    docs = make_documents_df(spark, rows, source="string")
    options = {"weights": {"hot": 3, "rare": 1}, "budget": 0.5, "block_docs": 100}
    plan = collect_sorted_rows(plan_mix(docs, **options))
    assert plan == collect_sorted_rows(plan_mix(docs.repartition(5), **options))
    assert plan != collect_sorted_rows(plan_mix(docs, **options, seed=1))
    for is_hot in (True, False):
        source_rows = (row for row in plan if (row[0] % 10 > 0) == is_hot)
        _, _, source_sizes, targets, sampled_sizes, copies = zip(*source_rows)
        sampling_rate = targets[0] / source_sizes[0]
        assert abs(sum(sampled_sizes) - targets[0]) < 20
        assert abs(sum(copies) - sampling_rate * len(copies)) < 1
        assert set(copies) == {int(sampling_rate), int(sampling_rate) + 1}


def test_mix_follows_plan_and_preserves_columns_for_edge_case_rows(spark):
    rows = [
        (doc_id, text, None, 9)
        for doc_id in (None, 1, 1, 2)
        for text in EDGE_CASE_TEXTS
    ]
    rows += [(3, "w " * 300_000, "long", 9), (4, "", "wordless", 9)]
    docs = make_documents_df(spark, rows, source="string", copies="int")
    plan = collect_sorted_rows(
        plan_mix(docs, [1], budget=2), "doc_id", "size", "copies"
    )
    expected = (
        (doc_id, len(words_of(text)), 0 if doc_id == 4 else 2)
        for doc_id, text, *_ in rows
    )
    assert Counter(plan) == Counter(expected)
    assert Counter(collect_sorted_rows(mix_sources(docs, [1], budget=2))) == Counter(
        rows[:-1] * 2
    )
    assert mix_sources(docs.limit(0), [1]).isEmpty()


def test_source_mix_query_samples_each_source_close_to_target(spark, corpus_dir):
    docs = {doc["doc_id"]: doc for doc in read_table_rows(corpus_dir, "documents")}
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, corpus_dir).collect():
        assert (
            row.size == len(words_of(docs[row.doc_id]["text"]))
            and row.taken <= 2 * row.size
        )
        by_source[docs.pop(row.doc_id)["source"]].append(row)
    assert not docs
    for plan in by_source.values():
        assert {row.source_size for row in plan} == {sum(row.size for row in plan)}
        target_error = abs(sum(row.taken for row in plan) - plan[0].target)
        assert target_error <= max(row.size for row in plan) / 2
    first_rows = [plan[0] for plan in by_source.values()]
    assert sum(r.target for r in first_rows) == pytest.approx(
        1.5 * sum(r.source_size for r in first_rows)
    )
