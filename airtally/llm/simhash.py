"""SimHash fingerprints of sliding word windows, and an index for Hamming radius search."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from airtally.llm.arrays import iter_chunk_slices, concat_ranges

MAX_RADIUS = 8
_BLOCKS = ((0, 21), (21, 21), (42, 22))
"""The (bit offset, width) of each fingerprint block."""

_CANDIDATES_PER_CHUNK = 2**20


def window_fingerprints(
    word_hashes: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield the fingerprints of all sliding windows, one array per window size.

    Each of the 64 bits is a majority vote over the window's word hashes (Charikar, 2002). Prefix
    sums are computed once, with several counters packed into each machine word, and a window's
    bit counts are the difference of two prefix sums.
    """
    counter_dtype = np.min_scalar_type(max(sizes))
    bits = (
        np.unpackbits(word_hashes.view(np.uint8))
        .astype(counter_dtype, copy=False)
        .reshape(-1, 64)
    )
    prefix_sums = np.zeros(
        (len(word_hashes) + 1, 8 * counter_dtype.itemsize), np.uint64
    )
    np.cumsum(bits.view(np.uint64), axis=0, out=prefix_sums[1:])
    for size in sizes:
        bit_counts = (prefix_sums[size:] - prefix_sums[:-size]).view(counter_dtype)
        yield np.packbits(bit_counts > size // 2).view(np.uint64)


class HammingIndex:
    """Hamming radius search using multi-index hashing (Norouzi et al., 2012).

    Two fingerprints within Hamming distance ``radius`` differ by at most ``radius // 3`` bits in
    one of their three blocks. Each block is indexed under every value within that distance, so a
    search takes three lookups and has no false negatives. A radius below 2 needs fewer lookups,
    since one of any ``radius + 1`` blocks must match exactly. Fingerprints only match if they
    have the same window size.
    """

    def __init__(
        self, fingerprints: np.ndarray, sizes: np.ndarray, radius: int
    ) -> None:
        if not 0 <= radius <= MAX_RADIUS:
            raise ValueError(f"the radius lies between 0 and {MAX_RADIUS}")
        self._fingerprints = fingerprints
        self._sizes = sizes
        self._radius = radius
        # Each key has a one-byte bitmask of its window sizes, which rejects most lookups early.
        unique_sizes, size_indices = np.unique(sizes, return_inverse=True)
        flags = (1 << np.arange(len(unique_sizes)) % 8).astype(np.uint8)
        self._flag_of = dict(zip(unique_sizes.tolist(), flags))
        self._tables = []
        for offset, width in _BLOCKS[: radius + 1]:
            flip_masks = [
                sum(1 << bit for bit in bits)
                for distance in range(radius // len(_BLOCKS) + 1)
                for bits in combinations(range(width), distance)
            ]
            keys = (
                _extract_bit_block(fingerprints, offset, width)[:, None] ^ flip_masks
            ).ravel()
            order = keys.argsort(kind="stable")
            bitmap = np.zeros(2**width, np.uint8)
            np.bitwise_or.at(
                bitmap, keys, np.repeat(flags[size_indices], len(flip_masks))
            )
            self._tables.append(
                (bitmap, keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    def search(
        self, queries: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, entry) indices within the radius. Pairs may be duplicated."""
        for (offset, width), (bitmap, keys, entries) in zip(_BLOCKS, self._tables):
            query_keys = _extract_bit_block(queries, offset, width)
            hits = np.flatnonzero(
                bitmap.take(query_keys) & self._flag_of.get(size, 0) > 0
            )
            if not len(hits):
                continue
            starts = np.searchsorted(keys, query_keys[hits])
            counts = np.searchsorted(keys, query_keys[hits], side="right") - starts
            for chunk in iter_chunk_slices(counts, _CANDIDATES_PER_CHUNK):
                query = np.repeat(hits[chunk], counts[chunk])
                entry = entries[concat_ranges(starts[chunk], counts[chunk])]
                mask = (
                    np.bitwise_count(queries[query] ^ self._fingerprints[entry])
                    <= self._radius
                )
                mask &= self._sizes[entry] == size
                if mask.any():
                    yield query[mask], entry[mask]


def _extract_bit_block(fingerprints: np.ndarray, offset: int, width: int) -> np.ndarray:
    return (fingerprints >> offset & (2**width - 1)).view(np.int64)
