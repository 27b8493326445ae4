"""Inverted index for sparse vectors, such as those produced by the hashed encoder.

A short query is roughly equidistant from all cells, so cell pruning helps little. However, its
vector has only a few nonzero dimensions. Each dimension is stored as a Parquet column, with zeros
as nulls that take no space, so a search reads only the values that can contribute to similarity.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from cellarsync.errors import NotFoundError
from cellarsync.functions.matrices import row_norms, extract_usable_vectors
from cellarsync.operators.search import knn_search_sparse
from cellarsync.schemas import FIELDS, KEY, POSITION_COLUMNS
from cellarsync.session import checkpoint_df
from cellarsync.sources.vector_index import VectorIndex
from cellarsync.sources.versioned import Version

_NUMERIC_FIELDS = ["length double", *(f"{name} float" for name in POSITION_COLUMNS)]


def write_postings(index: VectorIndex) -> None:
    """Write the postings for an index that has one entry per wine.

    Postings stay valid until the index's data files are rewritten. Syncs only add patches, which
    searches read directly from the index.
    """
    base_entries_df = VectorIndex(index.version.without_patches()).entries
    draft = _load_postings_version(index).draft(data=" ".join(index.version.data))
    draft.overwritten(_build_postings(base_entries_df)).publish()


def has_postings(index: VectorIndex) -> bool:
    return _load_postings_version(index).notes.get("data") == " ".join(
        index.version.data
    )


def search_postings(
    index: VectorIndex, queries_df: DataFrame, k: int, columns: Sequence[str] = (KEY,)
) -> DataFrame:
    """Return `columns` for each query's exact `k` nearest neighbors that match its `filters`."""
    if not has_postings(index):
        raise NotFoundError(
            f"{index.path} has not been inverted since its data was last written"
        )
    postings_df = index.version.unpatched(_load_postings_version(index).rows)
    if index.version.patches:
        postings_df = postings_df.unionByName(
            _build_postings(index.version.current_patch_rows())
        )
    hits_df = checkpoint_df(
        knn_search_sparse(postings_df, index.entries, queries_df, k)
    )
    enriched_df = hits_df.join(index.entries_for(hits_df).select(*{KEY, *columns}), KEY)
    return enriched_df.select(*hits_df.columns[:-2], *columns, "distance")


def _load_postings_version(index: VectorIndex) -> Version:
    return Version.latest(index.version.spark, f"{index.path}/postings")


def _build_postings(entries_df: DataFrame) -> DataFrame:
    """Expand vectors into one column per dimension, keeping the key and filterable fields."""
    metadata_types = {
        name: dtype for name, dtype in entries_df.dtypes if name in (KEY, *FIELDS)
    }

    def invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid_indices, matrix = extract_usable_vectors(batch["vector"])
            dimension_arrays = [
                pa.array(values, mask=values == 0) for values in matrix.T
            ]
            metadata_arrays = [
                batch[name].take(valid_indices) for name in metadata_types
            ]
            columns = [*metadata_arrays, pa.array(row_norms(matrix)), *dimension_arrays]
            yield pa.record_batch(
                columns, [*metadata_types, "length", *POSITION_COLUMNS]
            )

    schema = ", ".join([*map(" ".join, metadata_types.items()), *_NUMERIC_FIELDS])
    return entries_df.select(*metadata_types, "vector").mapInArrow(
        invert_batches, schema
    )
