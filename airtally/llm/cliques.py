"""Cliques of vectors in which every pair is guaranteed to meet the similarity threshold.

Angular distance obeys the triangle inequality. If vectors match up to an angle ``a``, all vectors
within ``a / 2`` of a centroid match each other, and none matches a vector beyond ``3 * a / 2``.
Pairs within a clique can therefore be counted without comparison, and only vectors between the two
radii need to be compared with its members.
"""

import math
from typing import NamedTuple

import numpy as np

from airtally.llm.arrays import Ragged
from airtally.llm.multi_index import to_unit_vectors

MAX_CLIQUES = 100
"""A clique needs at least ``1 / MAX_CLIQUES`` of the sample. Smaller ones are compared as usual."""

MIN_MEMBERS = 8
_MAX_SEARCH_VECTORS = 2048
_ROUNDING_TOLERANCE = 1e-9


class Cliques(NamedTuple):
    """Unit-length clique centroids and the minimum cosine similarity for two vectors to match."""

    centres: np.ndarray
    threshold: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float) -> "Cliques":
        """Fit a centroid to each large neighbourhood in a randomly ordered sample of unit vectors.

        The centroids affect only how many comparisons are skipped, never whether two vectors match.
        """
        candidates = sample[:_MAX_SEARCH_VECTORS]
        adjacency = candidates @ candidates.T >= threshold
        min_size = max(len(candidates) / MAX_CLIQUES, MIN_MEMBERS)
        centroids = []
        while (
            member_mask := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= min_size:
            vector_sum = candidates[member_mask].sum(axis=0)
            centroids.append(vector_sum / np.linalg.norm(vector_sum))
            adjacency[member_mask] = adjacency[:, member_mask] = False
        return cls(np.reshape(centroids, (-1, sample.shape[1])), threshold)

    def place(self, vectors: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return two vector-by-clique masks: clique membership and cliques to compare against.

        Each vector is assigned to the first clique that contains it and is then compared only with
        earlier cliques, so cross-clique pairs are not compared twice.
        """
        dim = self.centres.shape[1]
        max_angle = math.acos(self.threshold)
        similarities = to_unit_vectors(vectors, dim) @ self.centres.T
        similarities[vectors.lengths != dim] = -1
        in_inner_radius = similarities >= math.cos(max_angle / 2) + _ROUNDING_TOLERANCE
        in_outer_radius = (
            similarities >= math.cos(3 * max_angle / 2) - _ROUNDING_TOLERANCE
        )
        cumulative_hits = in_inner_radius.cumsum(axis=1)
        return in_inner_radius & (cumulative_hits == 1), in_outer_radius & (
            cumulative_hits == 0
        )
