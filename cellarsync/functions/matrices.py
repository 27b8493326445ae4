"""Executor-side conversions between Arrow vector columns and NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellarsync.schemas import VECTOR_WIDTH

# Target elements per slice, and the minimum rows for an efficient matrix multiplication.
_ELEMENTS_PER_SLICE = 1 << 20
_MIN_SLICE_ROWS = 64


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int = VECTOR_WIDTH
) -> np.ndarray:
    """Return a matrix with one row per vector. Vectors must be non-null and of length `width`."""
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(-1, width)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert each matrix row to an Arrow list, preserving the dtype."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def extract_usable_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int = VECTOR_WIDTH
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the usable vectors, and those vectors as a matrix.

    Applies the same rules as `vectors.is_usable`, but is far cheaper for vectors that are already
    in the Python worker.
    """
    widths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    indices = np.flatnonzero(widths == width)
    candidates = vectors if len(indices) == len(vectors) else vectors.take(indices)
    matrix = to_matrix(candidates, width)
    norms = row_norms(matrix)
    usable = np.isfinite(norms) & (norms > 0)
    return indices[usable], matrix if usable.all() else matrix[usable]


def scatter(values: np.ndarray, indices: np.ndarray, length: int) -> pa.Array:
    """Return an array with `values` at `indices` and null elsewhere."""
    result = np.ma.masked_all(length, values.dtype)
    result[indices] = values
    return pa.array(result)


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products in float64."""
    return np.einsum("ij,ij->i", left, right, dtype=np.float64)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(row_dots(matrix, matrix))


def normalize_rows(matrix: np.ndarray, dtype: type = np.float64) -> np.ndarray:
    """L2-normalize the rows in float64 and return them as `dtype`. Zero rows stay zero."""
    norms = row_norms(matrix)
    norms[norms == 0] = 1
    return np.divide(matrix, norms[:, None], out=np.empty(matrix.shape, dtype))


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct integer to the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Split an `n_rows` by `n_columns` computation into row slices to limit memory use."""
    step = max(_MIN_SLICE_ROWS, _ELEMENTS_PER_SLICE // max(1, n_columns))
    for start in range(0, n_rows, step):
        yield slice(start, min(start + step, n_rows))
