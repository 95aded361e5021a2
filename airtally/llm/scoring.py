"""Score texts with a hidden Markov language model (HMM) trained on the input corpus.

The states emit an end-of-text token and every word frequent enough to learn from, so the model
grows with the corpus. Rarer words are grouped into suffix classes. Each class's probability is
split among its words by their exact corpus counts, so the model covers the full vocabulary
without broadcasting the long tail.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import Ragged, iter_chunk_slices, concat_ranges
from airtally.llm.frames import (
    freeing_shuffles,
    apply_text_kernel,
    scratch_table,
    checkpoint_frame,
    broadcast_model,
)
from airtally.llm.hmm import Hmm
from airtally.llm.vocabulary import (
    ENCODED_TYPE,
    SMOOTHING,
    Vocabulary,
    count_corpus_words,
)

TRAINING_TOKENS = 128
"""Maximum training sequence length. Texts are split to bound the backward pass's memory use."""

_TASK_TOKENS_PER_SYMBOL = 64
"""Target tokens per symbol in each coalesced training task, unless that would leave cores idle."""

_TOKENS_PER_CHUNK = 2**17


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    states: int = 8,
    iterations: int = 5,
    symbol_words: int | None = None,
    head_words: int = 2**17,
    seed: int = 0,
    min_count: int = 16,
) -> DataFrame:
    """Train on every row that is not ``held_out``, and score all rows.

    Texts are split on ASCII whitespace and terminated with an end-of-text token. Tokens have A-Z
    lowercased and are compared by 64-bit hash. Each output row has its id, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10
    probabilities of the untruncated text: ``base_score`` under a unigram model with add-0.1
    smoothing, and ``score`` under the HMM. ``perplexity`` is the HMM's per-token perplexity.

    Every word that occurs at least ``min_count`` times in training gets its own symbol, up to an
    optional limit of ``symbol_words``. Other words are grouped into symbols by their two-byte
    suffix, and suffixes rarer than ``min_count`` share one symbol. The model is broadcast, at
    eight bytes per (state, symbol) pair. Word counts are also broadcast for the words with their
    own symbols, or for ``head_words`` words if that is more.

    Null texts are treated as empty and contain only the end-of-text token. A null ``held_out``
    is treated as false. Rows with null or duplicate ids are trained on and scored normally. With
    no training rows, every token is out of vocabulary. Other columns are ignored, and empty
    input returns an empty result.
    """
    if min_count < 1 or (symbol_words is not None and symbol_words < 0):
        raise ValueError("min_count is at least 1, and symbol_words at least 0")
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    input_df = docs.select(
        docs[id_col].alias("id"),
        is_held_out.alias("held_out"),
        docs[text_col].alias("text"),
    )
    train_df = input_df.where(~F.col("held_out")).select("text")
    with scratch_table(count_corpus_words(train_df)) as counts:
        vocabulary = Vocabulary.of(
            counts, train_df.count(), head_words, symbol_words, min_count
        )
        with scratch_table(_encode(input_df, vocabulary)) as encoded:
            sequences = encoded.where(~F.col("held_out")).select("symbols")
            model = fit_hmm(
                sequences, vocabulary.symbol_counts(), states, iterations, seed
            )
            scores = checkpoint_frame(_score(encoded, counts, vocabulary, model))
    return scores.withColumnRenamed("id", id_col)


def fit_hmm(
    sequences: DataFrame,
    symbol_counts: np.ndarray,
    states: int,
    iterations: int,
    seed: int = 0,
) -> Hmm:
    """Fit an HMM with Baum-Welch on a single-column DataFrame of non-empty symbol arrays.

    Every iteration scans all sequences. Each task accumulates its expected counts into one
    matrix, Spark sums the matrices by row, and only the model-sized total is collected.

    One matrix per input partition would make the shuffle scale with corpus size times vocabulary
    size. Partitions are therefore coalesced, based on ``symbol_counts``, so that task size grows
    with the model. In total, tasks shuffle a small fraction of a row per token, or one matrix per
    core if that is more.
    """
    cores = sequences.sparkSession.sparkContext.defaultParallelism
    sequences = sequences.coalesce(
        max(int(symbol_counts.mean() / _TASK_TOKENS_PER_SYMBOL), cores)
    )
    symbol_probs = symbol_counts / symbol_counts.sum()
    model = Hmm.guess(symbol_probs, states, seed)
    for _ in range(iterations):
        model = Hmm.from_counts(_expected_counts(sequences, model), symbol_probs)
    return model


def _encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    vocab_bc = broadcast_model(df.sparkSession, vocabulary)
    encoded = apply_text_kernel(
        lambda texts: vocab_bc.value.encode(texts), df["text"], ENCODED_TYPE
    )
    return df.select("id", "held_out", encoded.alias("encoded")).select(
        F.monotonically_increasing_id().alias("row"), "id", "held_out", "encoded.*"
    )


def _expected_counts(sequences: DataFrame, model: Hmm) -> np.ndarray:
    model_bc = broadcast_model(sequences.sparkSession, model.astype(np.float32))
    num_symbols, num_states = model.emissions.shape
    shape = (1 + num_states + num_symbols, num_states)
    state_cols = [f"state_{state}" for state in range(num_states)]

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for chunk in _iter_training_sequences(Ragged.from_arrow(batch[0])):
                _add_counts(counts, model_bc.value, chunk)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["line", *state_cols]
        )

    schema = ", ".join(["line long", *(f"{name} double" for name in state_cols)])
    with freeing_shuffles(sequences.sparkSession):
        summed = (
            sequences.mapInArrow(sum_counts, schema)
            .groupBy("line")
            .sum(*state_cols)
            .toArrow()
        )
    model_bc.destroy()
    row_indices, *columns = (column.to_numpy() for column in summed)
    total_counts = np.zeros(shape)
    total_counts[row_indices] = np.column_stack(columns)
    return total_counts


def _add_counts(counts: np.ndarray, model: Hmm, sequences: Ragged) -> None:
    """Add expected counts in place, using only observed symbols so cost is independent of the rest."""
    codes, symbols = pd.factorize(sequences.values)
    submodel = model._replace(emissions=model.emissions[symbols])
    chunk_counts = submodel.expected_counts(Ragged(codes, sequences.bounds))
    emission_offset = 1 + len(model.start)
    counts[:emission_offset] += chunk_counts[:emission_offset]
    counts[emission_offset:][symbols] += chunk_counts[emission_offset:]


def _iter_training_sequences(texts: Ragged) -> Iterator[Ragged]:
    counts = -(-texts.lengths // TRAINING_TOKENS)
    starts = np.repeat(texts.starts, counts) + TRAINING_TOKENS * concat_ranges(
        0 * counts, counts
    )
    bounds = np.append(starts, len(texts.values))
    for chunk in iter_chunk_slices(np.diff(bounds), _TOKENS_PER_CHUNK):
        offsets = bounds[chunk.start : chunk.stop + 1]
        yield Ragged(texts.values[offsets[0] : offsets[-1]], offsets - offsets[0])


def _score(
    encoded: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: Hmm
) -> DataFrame:
    """Score encoded texts. Only tail words are joined to their counts, which avoids hot keys."""
    model_bc = broadcast_model(encoded.sparkSession, model)

    @F.arrow_udf("double")
    def log10_likelihood(symbols: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.log10_likelihoods(Ragged.from_arrow(symbols)))

    tail_stats = (
        encoded.select("row", F.explode("tail").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("tail_known"),
            F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("tail_gain"),
        )
    )
    head_stats = encoded.withColumns(
        {
            "n_tokens": F.size("symbols").cast("long"),
            "of_symbols": log10_likelihood("symbols"),
        }
    )
    tail_known, tail_gain = (
        F.coalesce(name, F.lit(0)) for name in ("tail_known", "tail_gain")
    )
    base_score = (
        F.col("n_tokens") * vocabulary.log10_unseen() + F.col("gain") + tail_gain
    )
    score = F.col("of_symbols") + F.col("of_shares") + tail_gain
    return head_stats.join(tail_stats, "row", "left").select(
        "id",
        "held_out",
        "n_tokens",
        (F.col("known") + tail_known).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
    )
