"""The inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector is quantised with a separate codebook. K centroids per codebook give a grid
of K * K cells while requiring only 2K distance computations per vector.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

from airtally.llm.arrays import Ragged, concat_ranges

_KMEANS_PASSES = 10
_CALIBRATION_VECTORS = 2000


def to_unit_vectors(vectors: Ragged, width: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``width`` and return them as L2-normalised float64 rows."""
    lengths = np.minimum(vectors.lengths, width)
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.values[
        concat_ranges(vectors.starts, lengths)
    ]
    return _normalize_rows(rows)


class MultiIndex(NamedTuple):
    """Two codebooks of equal size, and the number of cells to probe per vector."""

    front: np.ndarray
    back: np.ndarray
    visits: int = 1

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, cosine: float, recall: float
    ) -> "MultiIndex":
        """Train codebooks on unit vectors and calibrate the probe count to reach ``recall``.

        Up to half the sample is held out for calibration. Training vectors lie closer to their
        centroids than the rest of the table does, so they would underestimate the probe count.

        The hardest neighbours to find lie exactly at the threshold. One is generated per query by
        rotating it towards another held-out vector until its cosine with the query is ``cosine``.
        """
        rng = np.random.default_rng(0)
        num_held_out = min(_CALIBRATION_VECTORS, len(sample) // 2)
        held_out, training = np.split(rng.permutation(sample), [num_held_out])
        halves = np.array_split(training, 2, axis=1)
        index = cls(*(_kmeans(half, num_centroids, rng) for half in halves))
        if num_centroids == 1:
            return index

        queries, directions = held_out[
            rng.integers(num_held_out, size=(2, _CALIBRATION_VECTORS))
        ]
        directions = directions + 1e-6 * rng.standard_normal(directions.shape)
        orthogonal = _normalize_rows(
            directions - (directions * queries).sum(axis=1, keepdims=True) * queries
        )
        target_cells = next(
            index.traverse(cosine * queries + np.sqrt(1 - cosine**2) * orthogonal)
        )
        found = np.zeros(len(queries), bool)
        for num_probes, cells in enumerate(index.traverse(queries), start=1):
            found |= cells == target_cells
            if found.mean() >= recall:
                break
        return index._replace(visits=num_probes)

    @property
    def width(self) -> int:
        return self.front.shape[1] + self.back.shape[1]

    def cells(self, vectors: Ragged) -> np.ndarray:
        """Return one row of probed cells per vector, starting with the cell that contains it."""
        probed = islice(
            self.traverse(to_unit_vectors(vectors, self.width)), self.visits
        )
        return np.column_stack(list(probed))

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every vector's cells, nearest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is always the first unvisited one of
        some row of the grid, so only that frontier is compared.
        """
        size = len(self.front)
        vector_idx = np.arange(len(vectors))
        front, back = np.array_split(vectors, 2, axis=1)
        front_dists = _distances(front, self.front)
        back_dists = _distances(back, self.back)
        back_order = back_dists.argsort(axis=1, kind="stable")
        back_dists = np.column_stack(
            [np.sort(back_dists, axis=1), np.full(len(vectors), np.inf)]
        )
        next_column = np.zeros(front_dists.shape, np.int64)
        frontier = front_dists + back_dists[:, :1]
        for _ in range(size * size):
            row = frontier.argmin(axis=1)
            column = next_column[vector_idx, row]
            yield row * size + back_order[vector_idx, column]
            next_column[vector_idx, row] = column + 1
            frontier[vector_idx, row] = (
                front_dists[vector_idx, row] + back_dists[vector_idx, column + 1]
            )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first scaling by its largest absolute value to avoid overflow."""
    max_abs = np.abs(rows).max(axis=1, keepdims=True)
    rows = rows / np.where(max_abs > 0, max_abs, 1)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_centroids, replace=False)]
    batches = np.array_split(points, -(-len(points) // 1024))
    for _ in range(_KMEANS_PASSES):
        nearest = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        cluster_sizes = np.bincount(nearest, minlength=num_centroids)[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
