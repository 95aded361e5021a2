"""Detect benchmark items that have leaked into documents, verbatim or lightly edited.

Item-sized windows slide over every document word by word. A window whose SimHash is within a
Hamming radius of an item's is a candidate, and is verified by the exact weighted Jaccard index of
their shingles. A few edits can push a short item's fingerprint beyond any useful radius, so
half-sized windows with equal fingerprints are candidates too: a copy that preserves a contiguous
half of its item, as every copy with a single edit does, is always verified.

The benchmark is broadcast, so the search never shuffles the documents. The scan for its last block
also flags or filters the rows, so a single-block benchmark takes a single pass.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from airtally.llm.arrays import Ragged, concat_ranges, to_struct_array
from airtally.llm.frames import (
    apply_text_kernel,
    row_key,
    checkpoint_frame,
    broadcast_model,
)
from airtally.llm.simhash import HammingIndex, window_fingerprints
from airtally.llm.words import PUNCTUATION_FOLDING, Words, split_words
from airtally.operators.joins import broadcast_if_small

_WINDOWS_AT_ONCE = 2**15
_MATCH_FIELDS = [
    ("text", int),
    ("item", int),
    ("first_word", int),
    ("similarity", float),
]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Words are lower-cased runs of letters and digits, so case and ASCII punctuation are ignored.
    Shingles are weighted by the byte length of their words, which down-weights runs of short
    function words. The benchmark is indexed in blocks of about ``block_bytes`` of text, with one
    corpus scan per block, which bounds the amount of data collected and broadcast.
    """

    radius: int = 5
    shingle_words: int = 3
    threshold: float = 0.5
    block_bytes: int = 4 * 1024**2


def window_size(item_words: int) -> int:
    """Round an item's word count down to 1, 2, 3, 4, 6, 8, 12, 16, 24 and so on.

    This lets items of all lengths share a few window sizes. Every window of that size within the
    item is indexed, so a verbatim copy always has a fingerprint at distance 0.
    """
    dropped_bits = max(item_words.bit_length() - 2, 0)
    return item_words >> dropped_bits << dropped_bits


class _ItemWindows:
    """Fingerprint index of all sliding windows in a set of items, with a window size per item."""

    def __init__(
        self, words: Ragged, spans: np.ndarray, min_span: int, radius: int
    ) -> None:
        items = np.flatnonzero(spans >= min_span)
        sizes = np.array(
            [window_size(span) for span in spans[items].tolist()], np.int64
        )
        n_windows = words.lengths[items] - sizes + 1
        self.sizes = set(sizes.tolist())
        self._item_of = np.repeat(items, n_windows)
        self._offset_of = concat_ranges(0 * n_windows, n_windows)
        fingerprints = [np.zeros(0, np.uint64)]
        for item, size in zip(items.tolist(), sizes.tolist()):
            fingerprints.extend(window_fingerprints(words.row(item), [size]))
        self._index = HammingIndex(
            np.concatenate(fingerprints), np.repeat(sizes, n_windows), radius
        )

    def near(
        self, fingerprints: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of hits as (index in ``fingerprints``, item, window offset in the item)."""
        if size in self.sizes:
            for position, entry in self._index.search(fingerprints, size):
                yield position, self._item_of[entry], self._offset_of[entry]


class ItemIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, texts: pa.Array, matching: MatchConfig) -> None:
        self._matching = matching
        self._items = _words(texts)
        words = self._items.hashes
        min_span = matching.shingle_words
        full_windows = _ItemWindows(words, words.lengths, min_span, matching.radius)
        half_windows = _ItemWindows(words, words.lengths // 2, min_span, radius=0)
        self._windows = (full_windows, half_windows)
        self._sizes = sorted(full_windows.sizes | half_windows.sizes)

    def matches(self, texts: pa.Array) -> list[tuple[int, int, int, float]]:
        """Return (text, item, first word, similarity) for each item's best match in each text."""
        docs = _words(texts)
        best_matches: dict[tuple[int, int], tuple[int, float]] = {}
        for (text, item), candidates in groupby(
            self._candidates(docs), itemgetter(0, 1)
        ):
            for first_word, similarity in self._verify(docs, text, item, candidates):
                _, best_similarity = best_matches.get((text, item), (0, 0.0))
                if (
                    similarity >= self._matching.threshold
                    and similarity > best_similarity
                ):
                    best_matches[text, item] = first_word, similarity
                if max(similarity, best_similarity) == 1:
                    break
        return [(*pair, *match) for pair, match in best_matches.items()]

    def _verify(
        self,
        docs: Words,
        text: int,
        item: int,
        candidates: Iterable[tuple[int, int, int]],
    ) -> Iterator[tuple[int, float]]:
        """Yield (first word, similarity) for each candidate and windows within half an item of it.

        Skips regions that overlap the item too little for any window to reach the threshold.
        """
        doc_start, doc_stop = docs.hashes.bounds[text : text + 2].tolist()
        item_start, item_stop = self._items.hashes.bounds[item : item + 2].tolist()
        item_shingles = self._shingles(self._items, item_start, item_stop)
        size = item_stop - item_start
        total_weight = sum(item_shingles.values())
        seen_starts = set()
        for *_, aligned in candidates:
            low = max(aligned - size // 2, doc_start)
            high = min(aligned + size + size // 2, doc_stop)
            overlap = item_shingles.keys() & self._runs(docs.hashes.values[low:high])
            if (
                sum(map(item_shingles.get, overlap)) / total_weight
                < self._matching.threshold
            ):
                continue
            for start in (aligned, *range(low, high - size + 1)):
                if start not in seen_starts:
                    seen_starts.add(start)
                    window = self._shingles(
                        docs, max(start, doc_start), min(start + size, doc_stop)
                    )
                    yield max(start - doc_start, 0), _weighted_jaccard(
                        window, item_shingles
                    )

    def _candidates(self, docs: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text, item, implied item start among all words) for each fingerprint hit."""
        words, bounds = docs.hashes
        for base in range(0, len(words) if self._sizes else 0, _WINDOWS_AT_ONCE):
            chunk = words[base : base + _WINDOWS_AT_ONCE + self._sizes[-1] - 1]
            candidates = set()
            for size, fingerprints in zip(
                self._sizes, window_fingerprints(chunk, self._sizes)
            ):
                for index in self._windows:
                    for window, item, offset in index.near(
                        fingerprints[:_WINDOWS_AT_ONCE], size
                    ):
                        window_start = base + window
                        text = np.searchsorted(bounds, window_start, side="right") - 1
                        in_bounds = window_start + size <= bounds[text + 1]
                        columns = text, item, window_start - offset
                        candidates.update(
                            zip(*(column[in_bounds].tolist() for column in columns))
                        )
            yield from sorted(candidates)

    def _shingles(self, words: Words, start: int, stop: int) -> dict[tuple, int]:
        weights = map(sum, self._runs(words.byte_lengths[start:stop]))
        return dict(zip(self._runs(words.hashes.values[start:stop]), weights))

    def _runs(self, values: np.ndarray) -> Iterator[tuple]:
        value_list = values.tolist()
        return zip(
            *(value_list[offset:] for offset in range(self._matching.shingle_words))
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return id, ``item_id``, ``first_word`` and ``similarity`` per document and leaked item.

    ``benchmark`` has the columns ``item_id`` and ``text``. ``first_word`` is the zero-based word
    offset of the item's best match. Texts are searched in full, regardless of length.

    Null and empty texts never match, nor do items that are null or shorter than one shingle. Items
    are deduplicated by text, keeping the smallest id. Rows with the same id and text are reported
    once, and null ids are reported like any other. Other columns are ignored, and an empty corpus
    or benchmark gives an empty result.
    """
    leaks = _find_leaks_in_blocks(
        docs, _split_item_blocks(benchmark, matching), matching, id_col, text_col
    )
    return leaks.select(
        F.col("key.id").alias(id_col), "item_id", "first_word", "similarity"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return id, ``contaminated``, ``n_items`` and the best ``similarity`` (or 0) per input row.

    See ``find_leaks`` for edge cases.
    """
    *earlier_blocks, last_block = _split_item_blocks(benchmark, matching)
    scored = docs.select(
        row_key(docs[id_col], docs[text_col]).alias("key"),
        _match_items(docs[text_col], last_block, matching)["similarity"].alias(
            "scores"
        ),
    )
    n_items = F.size("scores").cast("long")
    best_similarity = F.array_max("scores")
    if earlier_blocks:
        leaks = _find_leaks_in_blocks(docs, earlier_blocks, matching, id_col, text_col)
        leak_stats = leaks.groupBy("key").agg(
            F.count("*").alias("n"), F.max("similarity").alias("best")
        )
        scored = scored.join(
            broadcast_if_small(checkpoint_frame(leak_stats)), "key", "left"
        )
        n_items = n_items + F.zeroifnull("n")
        best_similarity = F.greatest(best_similarity, "best")
    return scored.select(
        F.col("key.id").alias(id_col),
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        F.zeroifnull(best_similarity).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a match, and return the rest unchanged."""
    *earlier_blocks, last_block = _split_item_blocks(benchmark, matching)
    filtered = docs.where(
        F.size(_match_items(docs[text_col], last_block, matching)) == 0
    )
    if not earlier_blocks:
        return filtered
    leak_keys = broadcast_if_small(
        _find_leaks_in_blocks(docs, earlier_blocks, matching, id_col, text_col).select(
            "key"
        )
    )
    return filtered.join(
        leak_keys,
        row_key(docs[id_col], docs[text_col]) == leak_keys["key"],
        "left_anti",
    )


def _split_item_blocks(benchmark: DataFrame, matching: MatchConfig) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into one or more blocks of bounded size."""
    by_text = benchmark.groupBy(F.make_valid_utf8("text").alias("text"))
    items = checkpoint_frame(by_text.agg(F.min("item_id").alias("item_id")))
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(total_bytes / matching.block_bytes)
    block_id = F.pmod(F.xxhash64("text"), F.lit(n_blocks))
    return [items.where(block_id == block) for block in range(n_blocks)]


def _find_leaks_in_blocks(
    docs: DataFrame,
    blocks: list[DataFrame],
    matching: MatchConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    key = row_key(docs[id_col], docs[text_col]).alias("key")
    text = docs[text_col]
    block_leaks = (
        docs.select(key, F.inline(_match_items(text, items, matching)))
        for items in blocks
    )
    return reduce(
        DataFrame.union, (checkpoint_frame(leaks.distinct()) for leaks in block_leaks)
    )


def _match_items(text: Column, items: DataFrame, matching: MatchConfig) -> Column:
    """Return an array column of (item_id, first_word, similarity) for the items in each text."""
    block = items.toArrow()
    index = ItemIndex(block["text"].combine_chunks(), matching)
    broadcast_index = broadcast_model(
        items.sparkSession, (index, block["item_id"].combine_chunks())
    )

    def search(texts: pa.Array) -> pa.ListArray:
        index, item_ids = broadcast_index.value
        matches = np.array(sorted(index.matches(texts)), _MATCH_FIELDS)
        match_structs = to_struct_array(
            item_id=item_ids.take(matches["item"]),
            first_word=matches["first_word"],
            similarity=matches["similarity"],
        )
        offsets = np.searchsorted(matches["text"], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), match_structs)

    match_schema = StructType([items.schema["item_id"]]).add("first_word", "long")
    return apply_text_kernel(
        search,
        F.make_valid_utf8(text),
        ArrayType(match_schema.add("similarity", "double")),
    )


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), PUNCTUATION_FOLDING)


def _weighted_jaccard(left: dict[tuple, int], right: dict[tuple, int]) -> float:
    overlap_weight = sum(left[shingle] for shingle in left.keys() & right.keys())
    return overlap_weight / (sum(left.values()) + sum(right.values()) - overlap_weight)
