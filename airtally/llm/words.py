"""Vectorized tokenization and shingling of text batches, without a Python object per word.

Words and shingles are represented by 64-bit hashes. Null texts are treated as empty.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airtally.llm.arrays import Ragged, concat_ranges, mix64

SPACE = ord(" ")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _make_folding_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    return bytes.maketrans(separators.encode(), b" " * len(separators)).lower()


_ASCII = [chr(code) for code in range(128)]
WHITESPACE_FOLDING = _make_folding_table(string.whitespace)
PUNCTUATION_FOLDING = _make_folding_table(
    "".join(char for char in _ASCII if not char.isalnum())
)
NON_LETTER_FOLDING = _make_folding_table(
    "".join(char for char in _ASCII if not char.isalpha())
)


class Words(NamedTuple):
    hashes: Ragged
    byte_lengths: np.ndarray


def folded_bytes(texts: pa.Array, folding_table: bytes) -> Ragged:
    """Return each text's UTF-8 bytes plus a trailing space, translated by ``folding_table``."""
    texts = texts.cast(pa.string()).fill_null("")
    terminated = pc.binary_join_element_wise(texts, "", " ")
    _, offsets, data = terminated.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(terminated) + 1).astype(np.int64)
    folded = data.slice(0, int(bounds[-1])).to_pybytes().translate(folding_table)
    return Ragged(np.frombuffer(folded, np.uint8), bounds)


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text, delimited by ASCII whitespace."""
    data, bounds = folded_bytes(texts, WHITESPACE_FOLDING)
    is_word_end = (data[:-1] != SPACE) & (data[1:] == SPACE)
    return pa.array(np.diff(np.searchsorted(np.flatnonzero(is_word_end), bounds)))


def split_words(texts: pa.Array, folding_table: bytes = WHITESPACE_FOLDING) -> Words:
    """Tokenize each text and hash its words, eight bytes at a time."""
    data, bounds = folded_bytes(texts, folding_table)
    edges = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    padded = data.tobytes() + bytes(8)
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_block(idx: np.ndarray | slice, offset: int) -> np.ndarray:
        return (
            blocks[starts[idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[idx] - offset, 8)]
        )

    hashes = mix64(
        read_block(slice(None), 0) + lengths.view(np.uint64) * _ODD_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        hashes[pending] = mix64(hashes[pending] ^ read_block(pending, offset))
        pending = pending[lengths[pending] > offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(padded[starts[i] : starts[i] + lengths[i]])
    return Words(Ragged(hashes, np.searchsorted(starts, bounds)), lengths)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles of ``width`` words, as sorted signed hashes.

    A shorter text yields a single shingle of all its words. A text without words yields none.
    """
    words = split_words(texts).hashes
    padded_starts = words.starts + (width - 1) * np.arange(len(words.starts))
    padded = np.zeros(len(words.values) + (width - 1) * len(words.bounds), np.uint64)
    padded[concat_ranges(padded_starts, words.lengths)] = words.values
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes *= _ODD_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]

    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    shingles = Ragged.of(
        mix64(hashes[concat_ranges(padded_starts, counts)]).view(np.int64), counts
    )
    for text_idx in range(len(counts)):
        shingles.row(text_idx).sort()
    is_first = np.ones(len(shingles.values), bool)
    is_first[1:] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.starts[counts > 0]] = True
    return shingles.where(is_first)
