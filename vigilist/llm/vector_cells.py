"""Partition unit vectors into k-means cells so that each vector's near duplicates fall in only a few cells.

Each vector is assigned to the cell with the nearest centroid (``home``) and also probes cells whose boundary is
nearby (``visits``). If two matching vectors are in different cells, one of them is within half their distance of
the boundary. That worst case requires their difference to be perpendicular to the boundary, which is rarely even
approximately true in high dimensions, so a much smaller margin finds nearly all pairs.
"""

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, size, xxhash64

from vigilist.llm.arrays import to_list_array, run_starts
from vigilist.llm.vectors import as_matrix, group_by_dimension, normalize_rows

_SAMPLES_PER_CELL = 50
_KMEANS_ITERATIONS = 8
_DOT_PRODUCTS_PER_BATCH = 1 << 18
_ROUNDING_TOLERANCE = 1e-4


def _batch_slices(num_rows: int, num_columns: int) -> list[slice]:
    batch_size = max(_DOT_PRODUCTS_PER_BATCH // num_columns, 16)
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]


def _centroid_scores(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return ``(1 - squared distance) / 2`` for each unit vector and centroid. Higher scores are closer."""
    return vectors @ centroids.T - np.square(centroids).sum(axis=1) / 2


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = _batch_slices(len(vectors), len(centroids))
    return np.concatenate(
        [
            _centroid_scores(vectors[batch], centroids).argmax(axis=1)
            for batch in batches
        ]
    )


def _estimate_projection_scale(residuals: np.ndarray) -> float:
    """Estimate the fraction of a typical difference along a typical direction: 1 / sqrt(effective dimension)."""
    covariance = (residuals.T @ residuals).astype(float)
    return (
        float(np.linalg.norm(covariance) / np.trace(covariance))
        if covariance.any()
        else 1.0
    )


def _prune_close_centroids(centroids: np.ndarray, min_dist: float) -> np.ndarray:
    sq_norms = np.square(centroids).sum(axis=1)
    keep_mask = np.ones(len(centroids), bool)
    for i, centroid in enumerate(centroids, 1):
        if keep_mask[i - 1]:
            keep_mask[i:] &= (
                sq_norms[i:] - 2 * (centroids[i:] @ centroid) + centroid @ centroid
                > min_dist**2
            )
    return centroids[keep_mask]


class Cells(NamedTuple):
    """The k-means cells for vectors of a given dimension. Cell ids start at ``first``."""

    first: int
    centres: np.ndarray
    margin: float

    def locate(
        self, vectors: np.ndarray, distance: float, min_probes: int
    ) -> dict[str, pa.Array]:
        """Return each unit vector's assigned cell (``home``), probed cells (``visits``) and ``is_central`` flag.

        Cells beyond the margin are probed to reach ``min_probes``, but only if they could contain a match. Central
        vectors are within half the match angle of their centroid, so all central vectors in a cell match each other.
        """
        sq_norms = np.square(self.centres).sum(axis=1)
        labels = []
        probe_counts = []
        probes = []
        for batch in _batch_slices(len(vectors), len(self.centres)):
            scores = _centroid_scores(vectors[batch].astype(np.float32), self.centres)
            labels.append(cell := scores.argmax(axis=1))
            gaps = np.sqrt(
                np.maximum(
                    sq_norms[cell, None]
                    + sq_norms
                    - 2 * self.centres[cell] @ self.centres.T,
                    1e-12,
                )
            )
            boundary_dist = (scores.max(axis=1, keepdims=True) - scores) / gaps
            boundary_dist[np.arange(len(cell)), cell] = np.inf
            k = min(min_probes, len(self.centres)) - 1
            radius = (
                np.clip(
                    np.partition(boundary_dist, k)[:, [k]], self.margin, distance / 2
                )
                + _ROUNDING_TOLERANCE
            )
            row_idx, probed_cells = np.nonzero(boundary_dist <= radius)
            probe_counts.append(np.bincount(row_idx, minlength=len(cell)))
            probes.append(probed_cells)

        cell = np.concatenate(labels)
        centroid = self.centres[cell].astype(float)
        cos_half_angle = math.sqrt(1 - distance**2 / 4) + 1e-9
        return {
            "home": pa.array(self.first + cell, pa.int32()),
            "visits": to_list_array(
                np.concatenate(probe_counts),
                (self.first + np.concatenate(probes)).astype(np.int32),
            ),
            "is_central": pa.array(
                (vectors * centroid).sum(axis=1)
                > cos_half_angle * np.linalg.norm(centroid, axis=1)
            ),
        }


def _fit_kmeans(
    sample: np.ndarray, num_clusters: int, distance: float, recall: float
) -> tuple[np.ndarray, float]:
    """Return k-means centroids and the probe margin, merging centroids within twice the margin between iterations."""
    centroids = sample[:num_clusters]
    num_stddevs = math.sqrt(-2 * math.log1p(-recall))
    for iteration in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(sample, centroids)
        order = np.argsort(labels, kind="stable")
        starts = run_starts(labels[order])
        sizes = np.diff(starts, append=len(sample))
        centroids = np.add.reduceat(sample[order], starts) / sizes[:, None].astype(
            np.float32
        )
        projection_scale = _estimate_projection_scale(
            sample[order] - np.repeat(centroids, sizes, axis=0)
        )
        margin = min(num_stddevs * projection_scale, 1) * distance / 2
        if iteration < _KMEANS_ITERATIONS - 1:
            centroids = _prune_close_centroids(
                centroids[np.argsort(-sizes, kind="stable")], 2 * margin
            )
    return centroids, margin


def fit_cells(
    vectors: DataFrame, distance: float, recall: float, sample_components: int
) -> dict[int, Cells]:
    """Fit about sqrt(n) cells for each ``vector`` dimension, where n is the number of vectors of that dimension.

    The training sample holds at most about ``sample_components`` components, with a hard limit of twice the
    target row count. Above a few billion components, the sample size limits the number of cells.
    """
    counts = dict(vectors.groupBy(size("vector")).count().collect())
    n = max(sum(counts.values()), 1)
    num_components = sum(dim * count for dim, count in counts.items())
    sample_size = math.ceil(
        min(
            _SAMPLES_PER_CELL * math.sqrt(n),
            n * sample_components / max(num_components, 1),
        )
    )
    sampled = vectors.select("vector", xxhash64("vector").alias("draw")).filter(
        pmod("draw", lit(n)) < sample_size
    )
    samples = defaultdict(list)
    for batch in sampled.limit(2 * sample_size).toArrow().sort_by("draw").to_batches():
        for dim, group in group_by_dimension(batch):
            samples[dim].append(
                normalize_rows(as_matrix(group["vector"])).astype(np.float32)
            )

    cells_by_dim, first_cell_id = {}, 0
    for dim, count in sorted(counts.items()):
        centroids = np.zeros((1, dim), np.float32)
        margin = 0.0
        if samples[dim]:
            sample = np.concatenate(samples[dim])
            centroids, margin = _fit_kmeans(
                sample,
                math.ceil(min(math.sqrt(count), len(sample) / 8)),
                distance,
                recall,
            )
        cells_by_dim[dim], first_cell_id = Cells(
            first_cell_id, centroids, margin
        ), first_cell_id + len(centroids)
    return cells_by_dim
