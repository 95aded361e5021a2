"""Tests for the HMM against state path enumeration and for scores against reference counts."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.llm import queries, scoring
from airtally.llm.arrays import Ragged
from airtally.llm.hmm import Hmm
from airtally.llm.scoring import fit_hmm, score_texts
from airtally.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, words_of
from tests.support import collect_sorted_rows, read_table_rows

SEQUENCES = [[2], [0, 1, 2, 3, 3], [1, 1, 0], [3, 0, 0]]
FLAT = Ragged.of(np.concatenate(SEQUENCES), np.array(list(map(len, SEQUENCES))))
BASE_COLUMNS = "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score"


def compute_reference_scores(docs: list[tuple]) -> list[tuple]:
    """Compute BASE_COLUMNS for (doc_id, text, held_out) rows. The empty string is the end token."""
    counts = Counter(
        word
        for _, text, is_held_out in docs
        if not is_held_out
        for word in [*words_of(text), ""]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text, held_out in docs:
        token_counts = [counts[word] for word in [*words_of(text), ""]]
        base_score = pytest.approx(
            math.fsum(
                math.log10((count + 0.1) / smoothed_total) for count in token_counts
            ),
            1e-10,
        )
        n_known = sum(map(bool, token_counts))
        expected.append(
            (
                doc_id,
                bool(held_out),
                len(token_counts),
                n_known,
                counts.total(),
                base_score,
            )
        )
    return expected


def test_forward_backward_matches_sum_over_all_state_paths():
    dirichlet = np.random.default_rng(13).dirichlet
    model = Hmm(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )
    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    for symbols in map(np.array, SEQUENCES):
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        path_probs = model.start[paths[:, 0]] * model.emissions[symbols, paths].prod(
            axis=1
        )
        path_probs *= model.moves[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        likelihoods.append(path_probs.sum())
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(
                counts,
                ([0, *(1 + path[:-1]), *(4 + symbols)], [*path, *path]),
                posterior,
            )
    assert np.allclose(model.log10_likelihoods(FLAT), np.log10(likelihoods))
    assert np.allclose(model.expected_counts(FLAT), counts)


def test_distributed_training_matches_local_training(spark):
    symbol_probs = np.array([4, 3, 2, 3]) / 12
    df = create_literal_df(
        spark, zip(SEQUENCES * 50), {"symbols": "array<short>"}
    ).repartition(3)
    expected_model = Hmm.guess(symbol_probs, 2, seed=0)
    for _ in range(2):
        prev_log_likelihood = expected_model.log10_likelihoods(FLAT).sum()
        expected_model = Hmm.from_counts(
            50 * expected_model.expected_counts(FLAT), symbol_probs
        )
        assert expected_model.log10_likelihoods(FLAT).sum() > prev_log_likelihood
    for actual, expected in zip(
        fit_hmm(df, symbol_probs, states=2, iterations=2), expected_model
    ):
        assert np.allclose(actual, expected, atol=1e-5)


@pytest.mark.parametrize(("copies", "tables"), [(32, 4), (512, 8)])
def test_shuffle_size_scales_with_tokens_not_partitions(
    spark, monkeypatch, copies, tables
):
    df = spark.range(0, copies, numPartitions=32).select(
        F.sequence(F.lit(0), F.lit(99))
    )
    shuffle_row_counts = []
    original_map_in_arrow = type(df).mapInArrow

    def spy_map_in_arrow(*args):
        partial_counts_df = original_map_in_arrow(*args)
        shuffle_row_counts.append(partial_counts_df.count())
        return partial_counts_df

    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    model = fit_hmm(df, np.full(100, copies), states=2, iterations=1)
    assert shuffle_row_counts == [tables * (1 + 2 + 100)]
    symbol_probs = np.full(100, 0.01)
    sequence = Ragged.of(np.arange(100), np.array([100]))
    counts = copies * Hmm.guess(symbol_probs, 2, seed=0).expected_counts(sequence)
    for actual, expected in zip(model, Hmm.from_counts(counts, symbol_probs)):
        assert np.allclose(actual, expected)


def test_counts_are_exact_for_edge_case_rows_and_long_tail_words(spark):
    rng = random.Random(14)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(rng, num_words, "abc") for num_words in [30_000, *[40] * 30]),
    ]
    rows = [(n, text, None if n == 1 else n % 3 == 0) for n, text in enumerate(texts)]
    rows = [(None, "one", False), (None, "one", False), *rows]
    docs = make_documents_df(spark, rows, held_out="boolean").withColumn(
        "score", F.lit("clash")
    )
    options = {"states": 1, "iterations": 1, "symbol_words": 5, "head_words": 20}
    scored_df = score_texts(docs, F.col("held_out"), **options)
    assert collect_sorted_rows(scored_df, *BASE_COLUMNS) == compute_reference_scores(
        rows
    )
    # A single-state HMM reduces to the unigram model, except for where smoothing is applied.
    for base_score, score in collect_sorted_rows(scored_df, "base_score", "score"):
        assert score == pytest.approx(base_score, rel=0.01)


def test_every_frequent_word_gets_a_symbol_regardless_of_vocabulary_size(
    spark, monkeypatch
):
    vocab_sizes = []

    def spy_fit_hmm(sequences, symbol_counts, *args):
        used_symbols_df = sequences.select(F.explode("symbols")).distinct()
        vocab_sizes.append((used_symbols_df.count(), len(symbol_counts)))
        return fit_hmm(sequences, symbol_counts, *args)

    monkeypatch.setattr(scoring, "fit_hmm", spy_fit_hmm)
    texts = [
        " ".join(f"w{doc_idx}x{word_idx}" for word_idx in range(100))
        for doc_idx in range(400)
    ]
    rows = [(n, text, False) for n, text in enumerate(texts * 20)]
    scored_df = score_texts(
        make_documents_df(spark, rows, held_out="boolean"), iterations=1, head_words=100
    )
    assert vocab_sizes == [(40_001, 40_002)]
    assert collect_sorted_rows(scored_df, *BASE_COLUMNS) == compute_reference_scores(
        rows
    )


def test_hmm_learns_from_suffixes_of_singleton_words(spark):
    def make_text(doc_id: int, suffixes: list[str]) -> str:
        """Build a text of synthetic words that are unique to this document."""
        return " ".join(f"w{doc_id}x{i}{suffix}" for i, suffix in enumerate(suffixes))

    rows = [
        (n, make_text(n, ["os" if n % 2 else "ng"] * 40), False) for n in range(200)
    ]
    rows += [(200, make_text(200, ["os"] * 20 + ["ng"] * 20), True)]
    rows += [(201, make_text(201, ["os", "ng"] * 20), True)]
    scored_df = score_texts(
        make_documents_df(spark, rows, held_out="boolean"), F.col("held_out")
    )
    (_, grouped_score), (_, alternating_score) = collect_sorted_rows(
        scored_df.where("held_out"), "doc_id", "score"
    )
    assert grouped_score > alternating_score + 10


@pytest.mark.parametrize("head_words", [0, 1000])
def test_probabilities_sum_to_one_over_vocabulary_and_unseen_word_classes(
    spark, head_words
):
    words = (
        ["a"] * 30
        + ["b", "é"]
        + [f"{n % 15}{suffix}" for n in range(25) for suffix in ("os", "語")]
    )
    held_out_words = ["", *sorted(set(words)), "xos", "x語", "xyz"]
    rows = [
        (-1, " ".join(words), False),
        *((n, word, True) for n, word in enumerate(held_out_words)),
    ]
    docs = make_documents_df(spark, rows, held_out="boolean")
    scored_df = score_texts(
        docs, F.col("held_out"), states=1, iterations=1, head_words=head_words
    )
    end_prob, *single_word_probs = (
        10**score
        for _, score in collect_sorted_rows(
            scored_df.where("held_out"), "doc_id", "score"
        )
    )
    assert end_prob + sum(single_word_probs) / end_prob == pytest.approx(1, abs=1e-9)


def test_handles_empty_input_and_empty_training_set(spark):
    docs = make_documents_df(spark, [(1, "a b")])
    assert score_texts(docs.limit(0), iterations=1).isEmpty()
    (row,) = score_texts(docs, F.lit(True), iterations=1).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and row.score == pytest.approx(
        math.log10(1 / 8)
    )


def test_document_likelihoods_query_matches_counts_and_beats_unigram_on_held_out_text(
    spark, corpus_dir
):
    docs = [
        (doc["doc_id"], doc["text"], zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0)
        for doc in read_table_rows(corpus_dir, "documents")
    ]
    scored_df = queries.document_likelihoods(spark, corpus_dir)
    assert collect_sorted_rows(scored_df, *BASE_COLUMNS) == compute_reference_scores(
        docs
    )
    gain_per_token = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    assert scored_df.where("held_out").agg(gain_per_token).first()[0] > 0.2
