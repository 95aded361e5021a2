"""Task-level kernels for the Jaccard join: sketch a batch of texts or compare a tile's sets."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from airtally.llm.arrays import (
    Ragged,
    iter_chunk_slices,
    concat_ranges,
    iter_run_slices,
    to_struct_array,
)
from airtally.llm.components import build_star_edges
from airtally.llm.words import shingle_sets

SKETCH_TYPE = "size long, digest binary, needed long, probes array<long>"

_PROBE_MASK = 2**48 - 1
"""Probes are truncated to reduce shuffle size. A collision can only add a candidate pair."""

_BITMAP_WORDS_PER_CHUNK = 2**18


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if the Jaccard index of their shingle sets is at least ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold lies in (0, 1]"
            )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.threshold.denominator // self.threshold.numerator

    def needed(self, size: np.ndarray) -> np.ndarray:
        """Return the number of probes a set must share with each matching set.

        Any count from 1 to the minimum overlap gives exact results. A higher count requires more
        probes, but tolerates more boilerplate before that alone makes a text a candidate.
        """
        return np.minimum(self.least_overlap(size), size // 8 + 32)

    def is_link(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        union = size_sum - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def sets(self, texts: pa.Array) -> pa.ListArray:
        return shingle_sets(texts, self.shingle_words).to_arrow()

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each shingle set's size, 128-bit digest (null if empty) and probes.

        Prefix filtering: a matching set lacks at most ``size - least_overlap`` of the shingles.
        The probes are that many smallest hashes plus ``k`` more, so they contain the first ``k``
        shared hashes.
        """
        sets = shingle_sets(texts, self.shingle_words)
        sizes = sets.lengths
        suffix_lengths = self.least_overlap(sizes) - self.needed(
            self.largest_partner(sizes)
        )
        probe_counts = sizes - np.maximum(suffix_lengths, 0)
        probes = Ragged.of(
            sets.values[concat_ranges(sets.starts, probe_counts)] & _PROBE_MASK,
            probe_counts,
        )
        digests = [
            xxhash.xxh3_128_digest(sets.row(i)) if size else None
            for i, size in enumerate(sizes.tolist())
        ]
        return to_struct_array(
            size=sizes,
            digest=pa.array(digests, pa.binary()),
            needed=self.needed(sizes),
            probes=probes.to_arrow(),
        )

    def compare(self, tile: pa.Table) -> pa.Table:
        """Find the matching pairs assigned to one tile and return them as star edges.

        A pair is assigned to the first group containing both sets, the band of the larger set, and
        the tile of their two blocks, so it is counted exactly once.
        """
        sets = Ragged.from_arrow(tile["shingles"])
        sizes = sets.lengths
        in_own_band = tile["at_home"].to_numpy()
        left, right = self._hopeful_pairs(
            sets, _comparison_mask(tile) & (in_own_band[:, None] | in_own_band)
        )
        is_first_group = (
            intersection_sizes(Ragged.from_arrow(tile["earlier_groups"]), left, right)
            == 0
        )
        left = left[is_first_group]
        right = right[is_first_group]
        is_match = self.is_link(
            intersection_sizes(sets, left, right), sizes[left] + sizes[right]
        )
        left, right = left[is_match], right[is_match]
        return build_star_edges(
            tile["node"].to_numpy(), tile["copies"].to_numpy(), left, right
        )

    def connect(self, tile: pa.Table) -> pa.Table:
        """Add a ``root`` column identifying each set's connected component within the tile.

        The root is ``pivot`` if the component contains it, otherwise its smallest node. Pairs that
        are already connected are skipped, so n near-duplicates take about n intersections.
        """
        sets = Ragged.from_arrow(tile["shingles"])
        nodes = tile["node"].to_numpy()
        sizes = sets.lengths
        roots = nodes.copy()
        pivot = tile["pivot"][0].as_py()
        left, right = self._hopeful_pairs(sets, _comparison_mask(tile))
        for pairs in iter_run_slices(left):
            disconnected = roots[left[pairs]] != roots[right[pairs]]
            src = left[pairs][disconnected]
            dst = right[pairs][disconnected]
            is_match = self.is_link(
                intersection_sizes(sets, src, dst), sizes[src] + sizes[dst]
            )
            if is_match.any():
                merged = roots[np.append(dst[is_match], src[0])]
                roots[np.isin(roots, merged)] = (
                    pivot if pivot in merged else merged.min()
                )
        return tile.append_column("root", pa.array(roots))

    def _hopeful_pairs(
        self, sets: Ragged, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs in a symmetric mask that pass the size and bitmap filters."""
        sizes = sets.lengths
        large_enough = sizes[:, None] >= self.least_overlap(sizes)
        left, right = np.nonzero(np.triu(pair_mask & large_enough & large_enough.T, 1))
        is_candidate = self.is_link(
            overlap_bounds(sets, left, right), sizes[left] + sizes[right]
        )
        return left[is_candidate], right[is_candidate]


def _comparison_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of the pairs of sets routed to this tile for comparison."""
    return tile["block"].to_numpy()[:, None] == tile["other_block"].to_numpy()


def overlap_bounds(sets: Ragged, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute upper bounds on pair overlaps from bitmap signatures (Sandes et al., 2020).

    Every shingle flips one bit of its set's bitmap. Shared shingles cancel out, so each bit that
    differs between two bitmaps implies a shingle present in only one of the sets.
    """
    num_words = int(sets.lengths.max()) // 32 + 1
    bits = sets.values.view(np.uint64) % np.uint64(64 * num_words)
    bitmaps = np.zeros((len(sets.starts), num_words), np.uint64)
    word_indices = sets.owners() * num_words + (bits >> 6).view(np.int64)
    np.bitwise_xor.at(bitmaps.reshape(-1), word_indices, np.uint64(1) << (bits & 63))

    hamming_distances = np.zeros(len(left), np.int64)
    for pairs in iter_chunk_slices(
        np.full(len(left), num_words), _BITMAP_WORDS_PER_CHUNK
    ):
        diff_bits = bitmaps[left[pairs]] ^ bitmaps[right[pairs]]
        hamming_distances[pairs] = np.bitwise_count(diff_bits).sum(axis=1)
    return (sets.lengths[left] + sets.lengths[right] - hamming_distances) // 2


def intersection_sizes(sets: Ragged, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact intersection size for each pair of sorted arrays."""
    sizes = np.zeros(len(left), np.int64)
    for pairs in iter_run_slices(left):
        if len(left_set := sets.row(left[pairs.start])):
            right_sets = sets.take(right[pairs])
            found = (
                left_set.take(np.searchsorted(left_set, right_sets.values), mode="clip")
                == right_sets.values
            )
            sizes[pairs] = Ragged(found, right_sets.bounds).sums()
    return sizes
