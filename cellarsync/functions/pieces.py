"""Executor-side helpers for processing Arrow batches in small chunks.

A processing step makes several copies of its vectors, some in float64, and a Python worker retains
its peak memory allocation. Chunking bounds that peak regardless of batch or task size.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa

# 3 MiB of vectors.
CHUNK_ROWS = 2048

ArrowBatch = pa.Array | pa.RecordBatch


def iter_chunks(batches: Iterable[ArrowBatch]) -> Iterator[ArrowBatch]:
    """Yield zero-copy slices of at most `CHUNK_ROWS` rows, preserving row order."""
    for batch in batches:
        for start in range(0, max(1, len(batch)), CHUNK_ROWS):
            yield batch.slice(start, CHUNK_ROWS)


def piecewise(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Wrap a column function that returns one value per row so it runs one chunk at a time."""

    @wraps(function)
    def wrapper(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(function, *(iter_chunks([column]) for column in columns)))
        )

    return wrapper


def iter_tables(batches: Iterable[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    """Buffer chunks and yield a table whenever they reach `min_rows`. The last may be smaller."""
    buffer, n_rows = [], 0
    for chunk in iter_chunks(batches):
        buffer.append(chunk)
        n_rows += len(chunk)
        if n_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
