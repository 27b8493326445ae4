"""Train the cells of an approximate nearest-neighbour index with spherical k-means.

A sample is used only to initialise the centroids. Each iteration is a Spark job over all usable
vectors, which are first partitioned by centroid cluster (`family`), so that each task needs few
centroids and returns few partial sums.
"""

import logging
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cellarsync.errors import TrainingError
from cellarsync.functions.centres import (
    directions_differ,
    deduplicate_directions,
    cluster_centroids,
    find_nearest_centroids,
)
from cellarsync.functions.matrices import (
    group_indices_by_value,
    row_dots,
    scatter,
    to_vectors,
    normalize_rows,
    extract_usable_vectors,
)
from cellarsync.functions.pieces import piecewise
from cellarsync.functions.vectors import is_usable
from cellarsync.llm.settings import configure_arrow_batch_size
from cellarsync.operators.cells import (
    MIN_EFFORT,
    REACH,
    Cells,
    assign_cells,
    default_cell_count,
    shared_centres,
    sum_by_cell,
)
from cellarsync.operators.search import knn_search
from cellarsync.schemas import VECTOR_WIDTH
from cellarsync.session import checkpoint_df

logger = logging.getLogger(__name__)

# Convergence thresholds: the relative improvement in mean distance and the fraction of vectors
# reassigned by one more iteration. Training fails unless both are met within MAX_PASSES iterations.
SETTLED_GAIN = 0.02
SETTLED_MOVES = 0.08
MAX_PASSES = 50

# Calibration runs an exact search over all vectors for this many sampled queries. The default
# effort is twice the number of cells needed to reach this recall@10.
TRIAL_QUERIES = 512
CALIBRATION_RECALL = 0.95
_TRIAL_NEIGHBOURS = 10

_ROUNDING_NOISE = 1e-12


@dataclass(frozen=True)
class _IterationResult:
    """Cells with the sizes, mean distances and vector sums computed by one k-means iteration."""

    cells: Cells
    sums: np.ndarray
    moved: int

    @property
    def total_distance(self) -> float:
        return self.cells.sizes @ self.cells.mean_distances

    def recentred(self) -> tuple[Cells, np.ndarray]:
        """Return the non-empty cells, recentred on their means, and their previous cell IDs."""
        non_empty_ids = np.flatnonzero(self.cells.sizes)
        has_direction = self.sums.any(axis=1, keepdims=True)
        means = np.where(
            has_direction, normalize_rows(self.sums, np.float32), self.cells.centres
        )
        cells, order = _create_clustered_cells(means[non_empty_ids], self.cells.reach)
        return cells, non_empty_ids[order]


def train_cells(df: DataFrame, reach: int | None = REACH) -> Cells:
    """Train cells to convergence on all usable vectors in `df`, which is read more than once.

    If `reach` is None, each vector is assigned to its exact nearest centroid, at the cost of
    comparing it with every centroid.
    """
    configure_arrow_batch_size(df.sparkSession)
    vectors = df.select("vector")
    n_usable = vectors.filter(is_usable()).count()
    if not n_usable:
        return _create_empty_cells(
            np.empty((0, VECTOR_WIDTH), np.float32), np.empty(0, np.int32), reach
        )
    n_cells = default_cell_count(n_usable)
    sample = np.random.default_rng(0).permutation(
        _sample_directions(vectors, n_usable, n_cells)
    )
    initial_cells, _ = _create_clustered_cells(sample[:n_cells], reach)
    vectors = _gathered(vectors, initial_cells)
    cells = _train_until_converged(vectors, initial_cells)
    return replace(
        cells, effort=_calibrate_effort(vectors, cells, sample[-TRIAL_QUERIES:])
    )


def _create_empty_cells(
    centroids: np.ndarray, cluster_ids: np.ndarray, reach: int | None
) -> Cells:
    return Cells(
        centroids,
        cluster_ids,
        np.zeros(len(centroids), np.int64),
        np.zeros(len(centroids)),
        reach,
    )


def _create_clustered_cells(
    centroids: np.ndarray, reach: int | None
) -> tuple[Cells, np.ndarray]:
    """Return empty cells sorted by centroid cluster, and each cell's index in `centroids`."""
    cluster_ids = cluster_centroids(centroids)
    order = np.argsort(cluster_ids, kind="stable")
    return _create_empty_cells(centroids[order], cluster_ids[order], reach), order


def _sample_directions(vectors: DataFrame, n_usable: int, min_size: int) -> np.ndarray:
    """Collect a sample of at least `min_size` distinct directions, if that many exist.

    If duplicates leave the sample too small, sample again, excluding the directions already seen.
    """
    sample = np.empty((0, VECTOR_WIDTH), np.float32)
    remaining = vectors
    while n_usable:
        fraction = min(1.0, (1.5 * min_size + TRIAL_QUERIES) / n_usable)
        _, candidates = extract_usable_vectors(
            remaining.sample(fraction, seed=1).toArrow()["vector"]
        )
        if not len(candidates):
            _, candidates = extract_usable_vectors(
                remaining.filter(is_usable()).limit(min_size).toArrow()["vector"]
            )
        previous_size = len(sample)
        sample = deduplicate_directions(np.vstack([sample, candidates]))
        if fraction == 1 or not previous_size < len(sample) < min_size:
            break
        remaining = _exclude_known_directions(
            vectors, _create_clustered_cells(sample, None)[0]
        )
        n_usable = remaining.count()
    return sample


def _exclude_known_directions(vectors: DataFrame, known_cells: Cells) -> DataFrame:
    """Return the usable vectors whose direction differs from every centroid in `known_cells`."""
    shared_centroids = shared_centres(vectors.sparkSession.sparkContext, known_cells)

    @arrow_udf("boolean")
    @piecewise
    def is_new_direction(batch: pa.Array) -> pa.Array:
        usable, matrix = extract_usable_vectors(batch)
        unit_vectors = normalize_rows(matrix, np.float32)
        nearest_centroids = shared_centroids.centres.take(
            shared_centroids.cells_of(unit_vectors)
        )
        return scatter(
            directions_differ(unit_vectors, nearest_centroids), usable, len(batch)
        )

    return vectors.filter(is_new_direction("vector"))


def _gathered(vectors: DataFrame, initial_cells: Cells) -> DataFrame:
    """Checkpoint the usable vectors, partitioned by cluster. Spark splits skewed partitions."""
    cluster_centres = shared_centres(
        vectors.sparkSession.sparkContext, initial_cells
    ).heads.astype(np.float32)

    @arrow_udf("int")
    @piecewise
    def assign_cluster(batch: pa.Array) -> pa.Array:
        usable, matrix = extract_usable_vectors(batch)
        return scatter(
            find_nearest_centroids(normalize_rows(matrix, np.float32), cluster_centres),
            usable,
            len(batch),
        )

    assigned = vectors.withColumn(
        "family", assign_cluster.asNondeterministic()("vector")
    )
    return checkpoint_df(
        assigned.dropna(subset="family").hint("rebalance", "family").drop("family")
    )


def _train_until_converged(vectors: DataFrame, initial_cells: Cells) -> Cells:
    """Run k-means until an iteration confirms that the previous centroids had converged."""
    current = _run_iteration(vectors, initial_cells)
    n_vectors = current.cells.sizes.sum()
    for iteration in range(2, MAX_PASSES + 1):
        updated = _run_iteration(vectors, *current.recentred(), previous=current.cells)
        logger.info(
            "pass %d moved %d of %d vectors", iteration, updated.moved, n_vectors
        )
        old_cost = current.total_distance
        new_cost = updated.total_distance
        cost_converged = (
            old_cost - new_cost <= SETTLED_GAIN * old_cost + _ROUNDING_NOISE * n_vectors
        )
        if cost_converged and updated.moved <= SETTLED_MOVES * n_vectors:
            return current.cells.only(current.cells.sizes > 0)
        current = updated
    raise TrainingError(f"the cells have not settled after {MAX_PASSES} passes")


def _run_iteration(
    vectors: DataFrame,
    cells: Cells,
    previous_ids: np.ndarray | None = None,
    previous: Cells | None = None,
) -> _IterationResult:
    """Assign each vector to a cell and aggregate per-cell statistics.

    `previous_ids` maps each cell to its ID in `previous`. A vector counts as moved if `previous`
    assigned it to a different cell.
    """
    sc = vectors.sparkSession.sparkContext
    old_centroids = shared_centres(sc, previous) if previous else None
    new_centroids = shared_centres(sc, cells)

    def compute_assignments(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        full_precision = normalize_rows(extract_usable_vectors(batch["vector"])[1])
        matrix = full_precision.astype(np.float32)
        cell_ids = new_centroids.cells_of(matrix)
        moved = (
            previous_ids[cell_ids] != old_centroids.cells_of(matrix)
            if old_centroids
            else np.zeros(len(matrix))
        )
        return cell_ids, np.column_stack([full_precision, np.ones(len(matrix)), moved])

    totals = sum_by_cell(vectors, (len(cells), VECTOR_WIDTH + 2), compute_assignments)
    sums = totals[:, :-2]
    sizes = totals[:, -2].astype(np.int64)
    moved = totals[:, -1]
    distances = np.maximum(0, sizes - row_dots(sums, normalize_rows(cells.centres)))
    cells_with_stats = replace(
        cells, sizes=sizes, mean_distances=distances / np.maximum(1, sizes)
    )
    return _IterationResult(cells_with_stats, sums, int(moved.sum()))


def _calibrate_effort(
    vectors: DataFrame, cells: Cells, query_vectors: np.ndarray
) -> int:
    """Estimate how many cells a search should probe to reach the target recall.

    Well-clustered vectors need few cells; vectors with no cluster structure need a full scan.
    """
    query_table = pa.table(
        {"trial": np.arange(len(query_vectors)), "vector": to_vectors(query_vectors)}
    )
    entries = assign_cells(vectors, cells).withColumnRenamed("cell_id", "home")
    queries = vectors.sparkSession.createDataFrame(query_table)
    # Skip the first hit, which is the query vector itself.
    hits = knn_search(entries, queries, 1 + _TRIAL_NEIGHBOURS, ["home"]).filter(
        "hit_rank > 1"
    )
    query_ids, cell_ids, distances = map(
        np.asarray, hits.select("trial", "home", "distance").toArrow()
    )
    if not len(query_ids):
        return MIN_EFFORT
    cells_needed = np.empty(len(query_ids))
    for query_id, hit_indices in group_indices_by_value(query_ids).items():
        scores = cells.centres @ query_vectors[query_id]
        cells_needed[hit_indices] = np.count_nonzero(
            scores >= scores[cell_ids[hit_indices], None], axis=1
        )
    # Near-duplicates can span many cells, but all tie at distance 0, so the first cell is enough.
    cells_needed[distances == 0] = 1
    return max(MIN_EFFORT, math.ceil(2 * np.quantile(cells_needed, CALIBRATION_RECALL)))
