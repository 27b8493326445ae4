"""Nearest-neighbour search over the queries and entries within one task.

A float32 matrix product prunes nearly all pairs. The remaining candidates are rescored in float64,
which gives the same result as scoring every pair in float64.
"""

from collections.abc import Callable, Iterable

import numpy as np

from cellarsync.functions.matrices import (
    row_dots,
    row_norms,
    row_slices,
    normalize_rows,
)
from cellarsync.schemas import DISTANCE_DECIMALS

# Query indices, and the ascending indices of the entries that each query is compared with.
Block = tuple[np.ndarray, np.ndarray]

# Returns a mask of a block's eligible pairs, with a row per query and a column per entry.
PairFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Float32 similarities that differ by more than this keep their order after exact rescoring and
# rounding.
SIMILARITY_TOLERANCE = np.float32(5e-5)

_SIMILARITY_SENTINEL = -2
_DISTANCE_SCALE = 10**DISTANCE_DECIMALS


def find_nearest_pairs(
    queries: np.ndarray,
    entries: np.ndarray,
    k: int,
    blocks: Iterable[Block],
    pair_filter: PairFilter | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, entry indices and rounded distances for each query's top `k` pairs.

    The result may include a few extra candidates. Ties in distance go to the lower entry index.
    """
    query_idx, entry_idx = _find_candidate_pairs(
        queries, entries, k, blocks, pair_filter
    )
    dots = np.empty(len(query_idx))
    for chunk in row_slices(len(query_idx), queries.shape[1]):
        dots[chunk] = row_dots(queries[query_idx[chunk]], entries[entry_idx[chunk]])
    similarities = dots / (
        row_norms(queries)[query_idx] * row_norms(entries)[entry_idx]
    )
    return query_idx, entry_idx, _quantize_distances(similarities) / _DISTANCE_SCALE


def _find_candidate_pairs(
    queries: np.ndarray,
    entries: np.ndarray,
    k: int,
    blocks: Iterable[Block],
    pair_filter: PairFilter | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that could be in their query's top `k`, allowing for float32 error."""
    queries_f32 = normalize_rows(queries, np.float32)
    # Running top scores for each query, from `k` distinct entries, in ascending order.
    top_scores = np.full((len(queries), k), _SIMILARITY_SENTINEL, np.float32)
    pairs = [(np.empty(0, int), np.empty(0, int), np.empty(0, np.float32))]
    for block_query_idx, block_entry_idx in blocks:
        entries_f32 = normalize_rows(entries[block_entry_idx], np.float32)
        for chunk in row_slices(len(block_query_idx), len(block_entry_idx)):
            rows = block_query_idx[chunk]
            scores = queries_f32[rows] @ entries_f32.T
            if pair_filter:
                scores[~pair_filter(rows, block_entry_idx)] = -np.inf
            top_scores[rows] = _update_top_scores(top_scores[rows], scores)
            is_candidate = scores >= top_scores[rows, :1] - SIMILARITY_TOLERANCE
            if np.count_nonzero(is_candidate) > 4 * k * len(rows):
                is_candidate &= _break_ties(
                    queries[rows], entries[block_entry_idx], is_candidate, k
                )
            row, column = np.divmod(np.flatnonzero(is_candidate), len(block_entry_idx))
            pairs.append((rows[row], block_entry_idx[column], scores[row, column]))
    query_idx, entry_idx, scores = map(np.concatenate, zip(*pairs))
    meets_threshold = scores >= top_scores[query_idx, 0] - SIMILARITY_TOLERANCE
    return query_idx[meets_threshold], entry_idx[meets_threshold]


def _update_top_scores(top_scores: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Merge `scores` into the running top scores. For speed, use only each column group's max."""
    k = top_scores.shape[1]
    n_columns = scores.shape[1]
    group_starts = np.arange(0, n_columns, max(1, n_columns // (4 * k)))
    candidates = np.hstack(
        [top_scores, np.maximum.reduceat(scores, group_starts, axis=1)]
    )
    return np.sort(candidates, axis=1)[:, -k:]


def _break_ties(
    queries: np.ndarray, entries: np.ndarray, is_candidate: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask limiting each row to its top `k` candidates, so duplicates cannot pile up."""
    distances = _quantize_distances(normalize_rows(queries) @ normalize_rows(entries).T)
    sort_keys = np.where(
        is_candidate, distances * len(entries) + np.arange(len(entries)), np.inf
    )
    return sort_keys <= np.partition(sort_keys, k - 1, axis=1)[:, [k - 1]]


def _quantize_distances(similarities: np.ndarray) -> np.ndarray:
    return np.floor((1 - similarities) * _DISTANCE_SCALE + 0.5)
