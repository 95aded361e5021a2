"""Tests for batched word splitting against a regex reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.arrays import Ragged, iter_chunk_slices
from airtally.llm.words import count_words, shingle_sets, split_words
from tests.llm.corpus import words_of

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\x00",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
    "abcdefg",
    "x" * 30,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    expected = [words_of(text) for text in texts]
    hashes = split_words(batch).hashes
    assert (
        hashes.lengths.tolist()
        == count_words(batch).to_pylist()
        == list(map(len, expected))
    )
    words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_intersections_match_word_tuple_reference(texts, width):
    shingles = shingle_sets(pa.array(texts, pa.string()), width)
    expected = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    for left_idx, left in enumerate(expected):
        assert shingles.row(left_idx).tolist() == sorted(
            set(shingles.row(left_idx).tolist())
        )
        for right_idx, right in enumerate(expected):
            assert len(
                np.intersect1d(shingles.row(left_idx), shingles.row(right_idx))
            ) == len(left & right)


def test_empty_ragged_rows_sum_to_zero_at_any_position():
    rows = Ragged.of(np.array([1, 2, 3]), np.array([0, 2, 0, 1, 0]))
    assert rows.sums().tolist() == [0, 3, 0, 3, 0]
    assert rows.take(np.array([3, 0, 1])).values.tolist() == [3, 1, 2]


def test_chunks_cover_all_rows_and_end_after_oversized_row():
    bounds = [
        (chunk.start, chunk.stop)
        for chunk in iter_chunk_slices(np.array([4, 4, 4, 50, 0, 1]), 10)
    ]
    assert bounds == [(0, 3), (3, 4), (4, 6)]
