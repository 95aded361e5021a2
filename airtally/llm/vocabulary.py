"""Exact corpus word counts: a full count table, and a broadcast head of the most frequent words."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import Ragged, to_struct_array
from airtally.llm.frames import iter_text_chunks
from airtally.llm.words import WHITESPACE_FOLDING, SPACE, folded_bytes, split_words

SMOOTHING = 0.1
"""Additive smoothing constant, applied to every token and to one extra token for unseen words."""

END, RARE = 0, 1
"""Symbol IDs for end of text, and for words with neither a dedicated symbol nor a suffix class."""

ENCODED_TYPE = (
    "symbols array<int>, tail array<long>, known long, gain double, of_shares double"
)

_COUNT_CHUNK_BYTES = 16 * 1024**2


def count_corpus_words(texts: DataFrame) -> DataFrame:
    """Return (word, ending, count) per word hash in a one-column DataFrame, pre-summed per task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch[0], _COUNT_CHUNK_BYTES):
                parts = list(iter_text_chunks(chunk))
                hashes = np.concatenate(
                    [split_words(part).hashes.values for part in parts]
                )
                word_ids, words = pd.factorize(hashes.view(np.int64))
                suffixes = np.empty(len(words), np.int32)
                suffixes[word_ids] = np.concatenate(
                    [_word_suffixes(part) for part in parts]
                )
                counts = np.bincount(word_ids)
                yield pa.record_batch(
                    {"word": words, "ending": suffixes, "count": counts}
                )

    partial_counts = texts.mapInArrow(
        count_partition, "word long, ending int, count long"
    )
    return partial_counts.groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("count").alias("count")
    )


def _word_suffixes(texts: pa.Array) -> np.ndarray:
    """Pack each word's last two bytes into an integer, left-padding one-byte words with a space."""
    data = folded_bytes(texts, WHITESPACE_FOLDING).values
    word_ends = np.flatnonzero((data[:-1] != SPACE) & (data[1:] == SPACE))
    return data[word_ends - 1].astype(np.int32) << 8 | data[word_ends]


@dataclass(frozen=True)
class Vocabulary:
    """Corpus totals and the most frequent words (the *head*), sorted by descending count.

    A token's *gain* is the log10 ratio of its smoothed probability to that of an unseen word.
    The symbols are ``END``, ``RARE``, the first ``symbol_words`` words of the head, and the suffix
    classes in ``endings``, each of which groups all remaining words with that suffix.
    """

    head: pd.Index
    head_counts: np.ndarray
    symbol_words: int
    endings: pd.Index
    ending_counts: np.ndarray
    ending_words: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def of(
        cls,
        counts: DataFrame,
        num_texts: int,
        head_words: int,
        symbol_words: int | None,
        min_count: int,
    ) -> "Vocabulary":
        """Build a vocabulary with symbols for words and suffixes seen at least ``min_count`` times.

        Each of the ``num_texts`` texts contributes one end token. The head contains all words with
        a dedicated symbol, plus further words up to a total of ``head_words``. The cutoff comes
        from the count histogram, which has at most sqrt(2N) rows for N words.
        """
        histogram = counts.groupBy(F.col("count").alias("times")).count().toArrow()
        freqs, num_words = (
            col.to_numpy() for col in histogram.sort_by([("times", "descending")])
        )
        num_frequent = int(num_words[freqs >= min_count].sum())
        num_dedicated = (
            num_frequent if symbol_words is None else min(num_frequent, symbol_words)
        )
        cutoff = int(
            freqs[np.cumsum(num_words) > max(head_words, num_dedicated)].max(initial=0)
        )
        head = counts.where(F.col("count") > cutoff).toArrow()
        head = head.sort_by([("count", "descending"), ("word", "ascending")])
        suffix_classes = _aggregate_suffix_classes(
            counts, head[:num_dedicated], min_count
        )
        return cls(
            head=pd.Index(head["word"].to_numpy()),
            head_counts=head["count"].to_numpy(),
            symbol_words=min(num_dedicated, len(head)),
            endings=suffix_classes.index,
            ending_counts=suffix_classes["sum"].to_numpy(),
            ending_words=suffix_classes["size"].to_numpy(),
            texts=num_texts,
            tokens=int(freqs @ num_words) + num_texts,
            distinct_tokens=int(num_words.sum()) + (num_texts > 0),
        )

    def log10_unseen(self) -> float:
        """Return the log10 probability of an unseen word among all tokens."""
        return math.log10(
            SMOOTHING / (self.tokens + SMOOTHING * (self.distinct_tokens + 1))
        )

    def symbol_counts(self) -> np.ndarray:
        """Return each symbol's smoothed count. Shared symbols reserve mass for one unseen word."""
        dedicated = self.head_counts[: self.symbol_words]
        rare_words = (
            self.distinct_tokens
            - (self.texts > 0)
            - len(dedicated)
            - self.ending_words.sum()
        )
        rare_count = (
            self.tokens - self.texts - dedicated.sum() - self.ending_counts.sum()
        )
        smoothed_rare = rare_count + SMOOTHING * rare_words
        smoothed_classes = self.ending_counts + SMOOTHING * self.ending_words
        return (
            np.concatenate([[self.texts, smoothed_rare], dedicated, smoothed_classes])
            + SMOOTHING
        )

    @cached_property
    def _log10_unseen_shares(self) -> np.ndarray:
        """The log10 conditional probability of an unseen word given each symbol."""
        return np.log10(SMOOTHING / self.symbol_counts())

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's symbols, tail (non-head) words, and sums treating those as unseen."""
        words, bounds = split_words(texts).hashes
        words = words.view(np.int64)
        ranks = self.head.get_indexer(words)
        in_head = ranks >= 0
        is_shared = ~in_head | (ranks >= self.symbol_words)
        class_ids = self.endings.get_indexer(_word_suffixes(texts)[is_shared])
        symbols = (ranks + 2).astype(np.int32)
        symbols[is_shared] = np.where(
            class_ids >= 0, class_ids + 2 + self.symbol_words, RARE
        )
        gains = np.zeros(len(words))
        gains[in_head] = np.log10(1 + self.head_counts[ranks[in_head]] / SMOOTHING)
        emission_log_probs = (self._log10_unseen_shares[symbols] + gains) * is_shared
        return to_struct_array(
            symbols=Ragged.of(
                np.insert(symbols, bounds[1:], END), np.diff(bounds) + 1
            ).to_arrow(),
            tail=Ragged(words, bounds).where(~in_head).to_arrow(),
            known=Ragged(in_head, bounds).sums() + (self.texts > 0),
            gain=Ragged(gains, bounds).sums(float)
            + math.log10(1 + self.texts / SMOOTHING),
            of_shares=Ragged(emission_log_probs, bounds).sums(float),
        )


def _aggregate_suffix_classes(
    counts: DataFrame, symbol_words: pa.Table, min_count: int
) -> pd.DataFrame:
    """Count tokens and distinct words per suffix, excluding ``symbol_words`` (max 2 ** 16 rows)."""
    totals = counts.groupBy("ending").agg(
        F.sum("count").alias("sum"), F.count("*").alias("size")
    )
    totals = totals.toArrow().to_pandas().set_index("ending").sort_index()
    excluded = symbol_words.to_pandas().groupby("ending")["count"].agg(["sum", "size"])
    remaining = totals - excluded.reindex(totals.index, fill_value=0)
    return remaining[remaining["sum"] >= min_count]
