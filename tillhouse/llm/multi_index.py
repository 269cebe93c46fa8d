"""Inverted multi-index (Babenko and Lempitsky, 2012): a grid over the two halves of a vector.

Each subvector has its own k-means codebook, and a cell is a pair of codewords. Two small codebooks
therefore define many cells, and the distance to any cell is the sum of two precomputed distances.
"""

from dataclasses import dataclass, replace

import numpy as np

_K_MEANS_ITERATIONS = 10
_CALIBRATION_PAIRS = 20_000
_DISTANCE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and ``reach``, the distance margin to probe beyond a vector's nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_codewords: int, threshold: float, recall: float
    ) -> "MultiIndex":
        """Train ``num_codewords`` per subvector and find the minimum reach for the target recall.

        ``reach`` is calibrated on worst-case pairs, whose cosine similarity equals the threshold. A
        pair counts as found if either vector probes the other's nearest cell.
        """
        rng = np.random.default_rng(0)
        index = cls(
            tuple(
                _k_means(half, num_codewords, rng) for half in _split_subvectors(sample)
            )
        )
        margins = []
        for _ in range(0, _CALIBRATION_PAIRS, index.block_rows):
            pair = _sample_pairs_at_cosine(threshold, sample, index.block_rows, rng)
            left, right = map(index._distances, pair)
            margins.append(
                np.minimum(_distance_margin(left, right), _distance_margin(right, left))
            )
        return replace(index, reach=float(np.quantile(np.concatenate(margins), recall)))

    @property
    def width(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    @property
    def cell_count(self) -> int:
        return len(self.codebooks[0]) * len(self.codebooks[1])

    @property
    def block_rows(self) -> int:
        """The number of vectors per batch that keeps memory use to a few megabytes."""
        return _DISTANCE_BATCH_SIZE // max(*map(len, self.codebooks), self.width, 256)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        row_codes, col_codes = (
            distances.argmin(axis=1) for distances in self._distances(vectors)
        )
        return row_codes * len(self.codebooks[1]) + col_codes

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells to probe for each vector, nearest first, and the per-vector offsets.

        Runs the multi-sequence algorithm, vectorized over the batch. With both codebooks sorted by
        distance, a cell enters the frontier once the cells above and to its left are visited.
        """
        distances = self._distances(vectors)
        row_codes, col_codes = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        sentinel = np.full((len(vectors), 1), np.inf)
        row_dists, col_dists = (
            np.hstack([np.sort(half, axis=1), sentinel]) for half in distances
        )
        # For each grid row, track the number of visited cells and the distance to the next cell.
        visited = np.zeros(row_dists.shape, np.int64)
        frontier = np.full(row_dists.shape, np.inf)
        frontier[:, 0] = row_dists[:, 0] + col_dists[:, 0]
        max_dists = frontier[:, 0] + self.reach

        active = np.arange(len(vectors))
        vector_indices = []
        cells = []
        while len(active):
            row = frontier[active].argmin(axis=1)
            in_range = frontier[active, row] <= max_dists[active]
            active, row = active[in_range], row[in_range]
            column = visited[active, row]
            vector_indices.append(active)
            cells.append(
                row_codes[active, row] * len(self.codebooks[1])
                + col_codes[active, column]
            )

            visited[active, row] += 1
            right_is_ready = (row == 0) | (visited[active, row - 1] > column + 1)
            right_dist = row_dists[active, row] + col_dists[active, column + 1]
            frontier[active, row] = np.where(right_is_ready, right_dist, np.inf)
            below_is_ready = visited[active, row + 1] == column
            below_dist = row_dists[active, row + 1] + col_dists[active, column]
            frontier[active, row + 1] = np.where(
                below_is_ready, below_dist, frontier[active, row + 1]
            )

        vector_indices = np.concatenate(vector_indices)
        order = vector_indices.argsort(kind="stable")
        return np.concatenate(cells)[order], vector_indices[order].searchsorted(
            np.arange(len(vectors) + 1)
        )

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return list(
            map(_relative_distances, _split_subvectors(vectors), self.codebooks)
        )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which doesn't affect ranking."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit up to ``k`` distinct centroids, with k-means++ seeding so no dense region dominates."""
    seeds = []
    min_sq_dists = np.full(len(points), 4.0)
    while len(seeds) < k and min_sq_dists.sum() > 0:
        seeds.append(
            points[rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())]
        )
        min_sq_dists = np.minimum(min_sq_dists, ((points - seeds[-1]) ** 2).sum(axis=1))
    centroids = np.array(seeds)
    batches = np.array_split(points, 1 + len(points) * k // _DISTANCE_BATCH_SIZE)
    for _ in range(_K_MEANS_ITERATIONS):
        labels = np.concatenate(
            [_relative_distances(b, centroids).argmin(axis=1) for b in batches]
        )
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _sample_pairs_at_cosine(
    cosine: float, sample: np.ndarray, num_pairs: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each sampled vector with a copy rotated towards another, to mimic real neighbours."""
    vectors, targets = sample[rng.integers(len(sample), size=(2, num_pairs))]
    targets = targets + 1e-6 * rng.standard_normal(targets.shape)
    orthogonal = targets - vectors * (targets * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-300)
    return vectors, cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def _distance_margin(
    dists: list[np.ndarray], other_dists: list[np.ndarray]
) -> np.ndarray:
    """Return each vector's distance to its paired vector's cell minus the distance to its own."""
    rows = np.arange(len(dists[0]))
    return sum(
        a[rows, b.argmin(axis=1)] - a.min(axis=1) for a, b in zip(dists, other_dists)
    )
