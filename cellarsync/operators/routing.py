"""Select the cells to probe in an approximate nearest neighbour search.

A query probes cells in order of centroid distance until it has both `effort` cells and as many
candidates as `effort` cells hold on average. Counting candidates as well as cells avoids returning
too few hits when cell sizes are skewed, entries have been deleted or a filter is selective.

It also probes every cell whose centroid similarity is within a margin of the best. This adds few
cells for a query close to a centroid. For an outlier it adds many, because its neighbours, such as
wines of a style added to the index after training, may have been assigned to any cell.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from cellarsync.functions.centres import TwoLevelQuantizer
from cellarsync.functions.matrices import row_slices, to_matrix, normalize_rows
from cellarsync.functions.vectors import is_usable
from cellarsync.operators.cells import Cells, shared_centres
from cellarsync.operators.filters import count_matches_by_cell
from cellarsync.schemas import VECTOR_WIDTH

SearchEffort = int | Column | None

# Similarity margin at the default effort; it is zero at an effort of 1. Measured in standard
# deviations of the similarity between two random vectors as far from the centroid as the query.
MARGIN_DEVIATIONS = 3


def route(
    queries: DataFrame, cells: Cells, k: int, effort: SearchEffort = None
) -> DataFrame:
    """Return the usable queries with `cells`: the cells to probe for `k` hits, nearest first."""
    quantizer = shared_centres(queries.sparkSession.sparkContext, cells)
    rule, cell_sizes = _Rule.of(cells, k), cells.sizes

    @arrow_udf("array<int>")
    def select_cells(vectors: pa.Array, efforts: pa.Array) -> pa.Array:
        return rule.choose(vectors, efforts, quantizer, lambda _: cell_sizes)

    probe_cells = select_cells.asNondeterministic()(
        "vector", _resolve_effort(cells, effort)
    )
    return queries.filter(is_usable()).withColumn("cells", probe_cells)


def route_filtered(
    queries: DataFrame,
    entries: DataFrame,
    cells: Cells,
    k: int,
    effort: SearchEffort = None,
) -> DataFrame:
    """Like `route`, but count only entries that match a query's `filters` as candidates.

    The more selective the filter, the more cells are probed, up to an exact search of the matching
    entries. Counts are computed from the entries' metadata fields without reading their vectors.
    """
    quantizer = shared_centres(queries.sparkSession.sparkContext, cells)
    rule, n_cells = _Rule.of(cells, k), len(cells)

    @arrow_udf("array<int>")
    def select_cells(
        vectors: pa.Array, efforts: pa.Array, match_counts: pa.Array
    ) -> pa.Array:
        def get_cell_sizes(batch: slice) -> np.ndarray:
            return _dense_counts(match_counts[batch], n_cells)

        return rule.choose(vectors, efforts, quantizer, get_cell_sizes)

    probe_cells = select_cells.asNondeterministic()(
        "vector", _resolve_effort(cells, effort), "passing"
    )
    with_counts = queries.filter(is_usable()).join(
        count_matches_by_cell(entries, queries), "filters"
    )
    return with_counts.select(*queries.columns, probe_cells.alias("cells"))


@dataclass(frozen=True)
class _Rule:
    """Stopping criteria that a task uses, with the centroids, to select a query's probe cells."""

    k: int
    average_size: float
    margin_per_effort: float

    @classmethod
    def of(cls, cells: Cells, k: int) -> "_Rule":
        average_size = cells.sizes.sum() / max(1, len(cells))
        return cls(k, average_size, MARGIN_DEVIATIONS / (cells.effort - 1))

    def choose(
        self,
        vectors: pa.Array,
        efforts: pa.Array,
        quantizer: TwoLevelQuantizer,
        get_cell_sizes: Callable[[slice], np.ndarray],
    ) -> pa.Array:
        unit_vectors = normalize_rows(to_matrix(vectors), np.float32)
        probe_cells = []
        for batch in row_slices(len(unit_vectors), quantizer.bounds[-1]):
            effort = efforts[batch].to_numpy()[:, None]
            scores = quantizer.centres.similarities(unit_vectors[batch])
            min_cells = np.maximum(effort, self._within_margin(scores, effort))
            min_candidates = np.maximum(self.k, effort * self.average_size)
            # Always rank the cell the query vector would be assigned to first, even in a near tie.
            scores[np.arange(len(scores)), quantizer.cells_of(unit_vectors[batch])] = (
                np.inf
            )
            cell_sizes = np.broadcast_to(get_cell_sizes(batch), scores.shape)
            probe_cells.append(
                _select_probe_cells(scores, cell_sizes, min_cells, min_candidates)
            )
        return pa.concat_arrays(probe_cells)

    def _within_margin(self, scores: np.ndarray, effort: np.ndarray) -> np.ndarray:
        max_score = scores.max(axis=1, keepdims=True)
        stddev = (1 - max_score**2) / math.sqrt(VECTOR_WIDTH)
        threshold = max_score - (effort - 1) * self.margin_per_effort * stddev
        return np.count_nonzero(
            scores > threshold.astype(scores.dtype), axis=1, keepdims=True
        )


def _resolve_effort(cells: Cells, effort: SearchEffort) -> Column:
    return lit(cells.effort if effort is None else effort)


def _dense_counts(match_counts: pa.ListArray, n_cells: int) -> np.ndarray:
    counts = match_counts.flatten()
    query_indices = pc.list_parent_indices(match_counts).to_numpy()
    cell_sizes = np.zeros((len(match_counts), n_cells), np.int64)
    cell_sizes[query_indices, counts.field("cell_id").to_numpy()] = counts.field(
        "n"
    ).to_numpy()
    return cell_sizes


def _select_probe_cells(
    scores: np.ndarray,
    cell_sizes: np.ndarray,
    min_cells: np.ndarray,
    min_candidates: np.ndarray,
) -> pa.ListArray:
    """Select each query's highest-scoring non-empty cells until both minimums are met."""
    n_cells = scores.shape[1]
    # Sorting only the top few cells is much cheaper than a full sort, and nearly always enough.
    for top_n in (min(n_cells, 4 * int(min_cells.max()) + 8), n_cells):
        order = _top_k_indices(scores, top_n)
        candidate_counts = np.take_along_axis(cell_sizes, order, axis=1)
        non_empty = candidate_counts > 0
        has_min_cells = non_empty.cumsum(axis=1) >= min_cells
        minimums_met = has_min_cells & (
            candidate_counts.cumsum(axis=1) >= min_candidates
        )
        if minimums_met[:, -1].all():
            break
    selected = non_empty & (minimums_met.cumsum(axis=1) <= 1)
    offsets = np.concatenate([[0], selected.sum(axis=1).cumsum()])
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), order[selected].astype(np.int32)
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    top_indices = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    order = np.argsort(-np.take_along_axis(scores, top_indices, axis=1), axis=1)
    return np.take_along_axis(top_indices, order, axis=1)
