"""Centroid clustering and nearest-centroid assignment for a batch of vectors."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast, SparkContext

from cellarsync.functions.matrices import (
    group_indices_by_value,
    row_dots,
    row_slices,
    normalize_rows,
)
from cellarsync.functions.neighbours import SIMILARITY_TOLERANCE
from cellarsync.schemas import VECTOR_WIDTH

# Maximum centroids per broadcast shard (24 MiB).
SHELF_ROWS = 16_384

# Per-component tolerance for treating two unit vectors as the same direction.
_SAME_DIRECTION = 1e-6

_GROUPING_STEPS = 8


@dataclass(frozen=True)
class Shelves:
    """Centroids sharded into bounded-size broadcasts, so a task fetches only the shards it needs."""

    parts: Sequence[Broadcast]
    rows_each: int

    @classmethod
    def of(cls, sc: SparkContext, centroids: np.ndarray) -> "Shelves":
        offsets = range(0, len(centroids), SHELF_ROWS)
        return cls(
            [sc.broadcast(centroids[i : i + SHELF_ROWS]) for i in offsets], SHELF_ROWS
        )

    def take(self, cells: np.ndarray) -> np.ndarray:
        centroids = np.empty((len(cells), VECTOR_WIDTH))
        for shard, indices in group_indices_by_value(cells // self.rows_each).items():
            centroids[indices] = self.parts[shard].value[
                cells[indices] % self.rows_each
            ]
        return centroids

    def similarities(self, vectors: np.ndarray) -> np.ndarray:
        return np.hstack([vectors @ shard.value.T for shard in self.parts])


@dataclass(frozen=True)
class TwoLevelQuantizer:
    """Assign vectors to cells using centroids grouped into coarse clusters.

    Cluster c has the coarse centroid `heads[c]` and the cells from `bounds[c]` up to
    `bounds[c + 1]`. A vector is compared with all coarse centroids, then only with the cell
    centroids in the `reach` nearest clusters.
    """

    heads: np.ndarray
    bounds: np.ndarray
    reach: int
    centres: Shelves

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's cell ID. Equal vectors get the same cell in any batch."""
        coarse_scores = (vectors.astype(np.float64) @ self.heads.T).round(10)
        clusters = np.sort(
            np.argsort(-coarse_scores, axis=1, kind="stable")[:, : self.reach], axis=1
        )
        cells = np.empty(clusters.shape, np.int32)
        scores = np.empty(clusters.shape)
        for cluster, indices in group_indices_by_value(clusters.ravel()).items():
            cell_ids = np.arange(*self.bounds[cluster : cluster + 2])
            centroids = self.centres.take(cell_ids).astype(np.float32)
            for chunk in row_slices(len(indices), len(cell_ids)):
                batch = vectors[indices[chunk] // clusters.shape[1]]
                scores_f32 = batch @ centroids.T
                cells.flat[indices[chunk]] = cell_ids[
                    select_nearest_centroids(batch, centroids, scores_f32)
                ]
                scores.flat[indices[chunk]] = scores_f32.max(axis=1)
        is_candidate = (
            scores >= scores.max(axis=1, keepdims=True) - SIMILARITY_TOLERANCE
        )
        is_tied = is_candidate & (
            np.count_nonzero(is_candidate, axis=1, keepdims=True) > 1
        )
        tied_vectors = vectors[np.nonzero(is_tied)[0]]
        candidates = self.centres.take(cells[is_tied])
        scores[is_tied] = row_dots(
            normalize_rows(tied_vectors), normalize_rows(candidates)
        ).round(13)
        return cells[
            np.arange(len(vectors)),
            np.where(is_candidate, scores, -np.inf).argmax(axis=1),
        ]


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each unit vector."""
    cells = np.empty(len(vectors), np.int32)
    for chunk in row_slices(len(vectors), len(centroids)):
        cells[chunk] = select_nearest_centroids(
            vectors[chunk], centroids, vectors[chunk] @ centroids.T
        )
    return cells


def select_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return each vector's nearest centroid index, given its float32 similarity to every centroid.

    Near ties are rescored in float64, so equal vectors get the same cell regardless of their
    position in a batch.
    """
    is_candidate = scores >= scores.max(axis=1, keepdims=True) - SIMILARITY_TOLERANCE
    nearest = is_candidate.argmax(axis=1)
    tied_rows = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > 1)
    if len(tied_rows):
        candidates = np.flatnonzero(is_candidate[tied_rows].any(axis=0))
        exact_scores = (
            normalize_rows(vectors[tied_rows]) @ normalize_rows(centroids[candidates]).T
        )
        nearest[tied_rows] = candidates[exact_scores.round(13).argmax(axis=1)]
    return nearest


def directions_differ(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the rows where the left and right unit vectors differ in direction."""
    return (np.abs(left - right) > _SAME_DIRECTION).any(axis=1)


def deduplicate_directions(matrix: np.ndarray) -> np.ndarray:
    """Return one unit vector per direction. Sorting by a random projection groups duplicates."""
    vectors = normalize_rows(matrix, np.float32)
    axis = np.random.default_rng(0).standard_normal(vectors.shape[1], np.float32)
    vectors = vectors[np.argsort(vectors @ axis)]
    return np.vstack(
        [vectors[:1], vectors[1:][directions_differ(vectors[1:], vectors[:-1])]]
    )


def cluster_centroids(centroids: np.ndarray) -> np.ndarray:
    """Return a coarse cluster ID for each of n centroids, using k-means with k = isqrt(n)."""
    means = centroids[
        np.random.default_rng(0).permutation(len(centroids))[
            : math.isqrt(len(centroids))
        ]
    ]
    for _ in range(_GROUPING_STEPS):
        clusters = group_indices_by_value(
            find_nearest_centroids(centroids, means)
        ).values()
        means = normalize_rows(
            np.array([centroids[idx].sum(axis=0) for idx in clusters]), np.float32
        )
    return find_nearest_centroids(centroids, means)
