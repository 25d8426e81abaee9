"""Partition the unit sphere into cells using two-level residual quantization.

A cell's centroid is a region centroid plus an offset, so k regions and k offsets give k * k cells.
Both the broadcast size and the comparisons per vector grow with the square root of the cell count.
"""

from typing import NamedTuple, Self

import numpy as np

_KMEANS_ITERATIONS = 8
_MIN_REGIONS_SEARCHED = 4
_SCORES_PER_CHUNK = 1 << 22


class CellIndex(NamedTuple):
    regions: np.ndarray
    offsets: np.ndarray

    @classmethod
    def train(cls, sample: np.ndarray, num_centroids: int) -> Self:
        """Fit up to `num_centroids` regions with k-means, then up to as many offsets on the residuals."""
        regions = _k_means(sample, num_centroids)
        return cls(
            regions,
            _k_means(
                sample - regions[_nearest_centroids(sample, regions)], num_centroids
            ),
        )

    @property
    def total(self) -> int:
        return len(self.regions) * len(self.offsets)

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of each vector's `k` nearest cells, searching only its nearest regions."""
        num_probed_regions = min(max(k, _MIN_REGIONS_SEARCHED), len(self.regions))
        num_offsets = len(self.offsets)
        squared_norm_sums = (self.regions**2).sum(axis=1)[:, None] + (
            self.offsets**2
        ).sum(axis=1)
        cell_norms = np.sqrt(
            np.maximum(squared_norm_sums + 2 * self.regions @ self.offsets.T, 1e-12)
        )
        cell_ids = []
        for chunk in _split_into_chunks(vectors, num_probed_regions * num_offsets):
            region_scores = chunk @ self.regions.T
            top_regions = np.argpartition(-region_scores, num_probed_regions - 1)[
                :, :num_probed_regions
            ]
            dot_products = (
                np.take_along_axis(region_scores, top_regions, 1)[:, :, None]
                + (chunk @ self.offsets.T)[:, None]
            )
            top_indices = np.argpartition(
                -(dot_products / cell_norms[top_regions]).reshape(len(chunk), -1), k - 1
            )[:, :k]
            cell_ids.append(
                np.take_along_axis(top_regions, top_indices // num_offsets, 1)
                * num_offsets
                + top_indices % num_offsets
            )
        return np.concatenate(cell_ids)


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(unique_points)[:k]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sums = centroids.copy()
        np.add.at(sums, labels, points)
        centroids = sums / (1 + np.bincount(labels, minlength=len(centroids)))[:, None]
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    chunks = _split_into_chunks(points, len(centroids))
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def _split_into_chunks(vectors: np.ndarray, scores_per_vector: int) -> list[np.ndarray]:
    return np.array_split(
        vectors,
        min(1 + len(vectors) * scores_per_vector // _SCORES_PER_CHUNK, len(vectors)),
    )
