"""Batch k-nearest-neighbour search by cosine distance.

`queries` has a `vector` column and the query key columns. Two more columns are optional:

- `filters`, built by `filters.filters_column()`: only matching entries are returned.
- `cells`, added by `routing.route`: only entries with one of these `cell_id` values are compared.
  Without it the search is exact.

Results contain the query key columns, `hit_rank`, every entry column except `vector` and
`cell_id`, and `distance`. Distances are always exact, computed in double precision and rounded;
hits are ranked by the rounded value and then by `tie_break`. Unusable vectors are ignored.
"""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, struct, to_json
from pyspark.sql.types import StructType

from cellarsync.functions.matrices import (
    group_indices_by_value,
    to_matrix,
    to_vectors,
    extract_usable_vectors,
)
from cellarsync.functions.neighbours import Block, find_nearest_pairs
from cellarsync.functions.pieces import iter_tables
from cellarsync.functions.predicates import is_in
from cellarsync.functions.vectors import fingerprint, is_usable
from cellarsync.llm.settings import configure_arrow_batch_size
from cellarsync.operators.cells import count_rows_by
from cellarsync.operators.filters import build_pushdown_filter, build_pair_filter
from cellarsync.operators.tiles import TILE_ROWS, StoredTiles, cogroup_tiles
from cellarsync.schemas import FIELDS, KEY, POSITION_COLUMNS, VECTOR_WIDTH
from cellarsync.session import checkpoint_with_metrics, checkpoint_df

# Broadcast threshold for queries; larger query sets are joined with the entries instead.
MAX_BROADCAST_BYTES = 64 << 20

# Each scan step processes all queries, so it buffers at least as many entries, up to this limit.
_MAX_STEP_ROWS = 8192

# A cell normally holds sqrt(total entries) rows; above this multiple of that it counts as skewed.
_CROWDED_FACTOR = 8

# An entries DataFrame, or a function that reads the given cells and can prune the rest.
EntrySource = DataFrame | Callable[[Collection[int]], DataFrame]


def knn_search(
    entries: EntrySource,
    queries: DataFrame,
    k: int,
    tie_break: Sequence[str] = (KEY,),
    stored: Callable[[], StoredTiles] | None = None,
) -> DataFrame:
    """Return the `k` nearest entries for each query.

    Small query sets are broadcast and the entries scanned in place, so no vectors are shuffled.
    Larger ones fall back to `knn_join`. Either way the queries are computed once.
    `stored` is called only in the fallback, to get the prebuilt tiles for the join.
    """
    queries, query_table = _materialize_queries(queries)
    if query_table is None:
        return knn_join(
            entries, queries, k, tie_break, stored=stored() if stored else None
        )
    if "cells" in query_table.column_names:
        entries = _read_cells(
            entries, pc.list_flatten(query_table["cells"]).unique().to_pylist()
        )
    if "filters" in query_table.column_names:
        entries = entries.where(build_pushdown_filter(query_table["filters"]))
    ranking = _Ranking.of(entries, queries, k, tie_break)
    configure_arrow_batch_size(entries.sparkSession)
    broadcast_queries = entries.sparkSession.sparkContext.broadcast(
        query_table.combine_chunks()
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return ranking.running_best(batches, broadcast_queries.value)

    return ranking.top(entries.mapInArrow(scan, ranking.schema(entries, queries)))


def knn_search_sparse(
    postings: DataFrame, entries: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Return the exact `k` nearest wines for queries with sparse vectors.

    `postings` holds the `entries` with one column per vector position; only positions that are
    non-zero in some query are read. Query sets too large to broadcast are joined with the entries
    instead. For queries with `filters`, both tables must contain the filtered fields.
    """
    fields = FIELDS if "filters" in queries.columns else ()
    entry_columns = [KEY, *fields]
    entries = entries.select(*entry_columns, "vector")
    queries, query_table = _materialize_queries(queries)
    if query_table is None:
        return knn_join(entries, queries, k).drop(*fields)
    if fields:
        postings = postings.where(build_pushdown_filter(query_table["filters"]))
    matrix = to_matrix(query_table["vector"])
    positions = np.flatnonzero(matrix.any(axis=0))
    # One extra dimension replaces the pruned ones: it preserves entry norms and is zero in queries.
    pruned_vectors = to_vectors(np.pad(matrix[:, positions], ((0, 0), (0, 1))))
    broadcast_queries = entries.sparkSession.sparkContext.broadcast(
        query_table.drop_columns("vector")
        .append_column("vector", pruned_vectors)
        .combine_chunks()
    )
    ranking = replace(_Ranking.of(entries, queries, k, [KEY]), width=len(positions) + 1)

    def to_entries(batch: pa.RecordBatch) -> pa.RecordBatch:
        numeric_columns = batch.drop_columns(entry_columns).columns
        norm, *values = (
            np.asarray(column.fill_null(0), float) for column in numeric_columns
        )
        residual_norm = np.sqrt(
            np.maximum(0, norm**2 - sum(value**2 for value in values))
        )
        vectors = to_vectors(np.column_stack([*values, residual_norm]))
        return batch.select(entry_columns).append_column("vector", vectors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return ranking.running_best(map(to_entries, batches), broadcast_queries.value)

    projected = postings.select(
        *entry_columns, "length", *(POSITION_COLUMNS[i] for i in positions)
    )
    return ranking.top(
        projected.mapInArrow(scan, ranking.schema(entries, queries))
    ).drop(*fields)


def knn_join(
    entries: EntrySource,
    queries: DataFrame,
    k: int,
    tie_break: Sequence[str] = (KEY,),
    tile_rows: int = TILE_ROWS,
    stored: StoredTiles | None = None,
) -> DataFrame:
    """Return the `k` nearest entries for each query when neither side can be broadcast.

    The two sides are cogrouped into tiles of bounded size. In skewed cells, only the first `k` of
    each set of duplicates are compared, since the rest cannot be hits. Both inputs are read more
    than once and should be materialized. If `stored` is the `store_tiles` output for the same
    entries, `k` and `tie_break`, routed queries use those tiles and the entries are not shuffled.
    """
    if "cells" not in queries.columns:
        entries = entries.withColumn("cell_id", lit(0))
        queries = queries.where(is_usable()).withColumn("cells", expr("array(0)"))
    probe_cells = queries.selectExpr("explode(cells) AS cell_id").distinct()
    entries = _read_cells(entries, [row.cell_id for row in probe_cells.collect()])
    ranking = _Ranking.of(entries, queries, k, tie_break)
    schema = ranking.schema(entries, queries)

    def search_tile(tile_entries: pa.Table, tile_queries: pa.Table) -> pa.Table:
        return ranking.best(tile_entries, tile_queries).drop_columns("_asker")

    def search_cogroups(*cogroups: PandasCogroupedOps) -> DataFrame:
        hits = (tiles.applyInArrow(search_tile, schema) for tiles in cogroups)
        return ranking.top(reduce(DataFrame.union, hits))

    query_key = ranking.query_columns
    if stored:
        return search_cogroups(*stored.cogroups(queries, query_key))
    entries, sizes = _prune_excess_duplicates(
        entries, k, tie_break, "filters" in queries.columns
    )
    return search_cogroups(
        cogroup_tiles(entries, tie_break, queries, query_key, sizes, tile_rows)
    )


def store_tiles(
    entries: DataFrame,
    k: int,
    tie_break: Sequence[str] = (KEY,),
    filtered: bool = False,
    tile_rows: int = TILE_ROWS,
) -> StoredTiles:
    """Write the entries that have a `cell_id` as tiles, for reuse across `knn_join` calls."""
    assigned_entries = entries.where("cell_id IS NOT NULL")
    entries, sizes = _prune_excess_duplicates(assigned_entries, k, tie_break, filtered)
    return StoredTiles.write(entries, tie_break, sizes, tile_rows)


def knn_self_join(wines: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest other wines for each wine. `wines` has one routed row per wine."""
    entries = wines.selectExpr(
        f"{KEY} AS similar_wine_id", "vector", "cells[0] AS cell_id"
    )
    hits = knn_join(
        entries, wines.select(KEY, "vector", "cells"), k + 1, ["similar_wine_id"]
    )
    rank = row_number().over(Window.partitionBy(KEY).orderBy("hit_rank"))
    neighbours = hits.where(f"similar_wine_id != {KEY}").withColumn("hit_rank", rank)
    return neighbours.where(col("hit_rank") <= k)


@dataclass(frozen=True)
class _Ranking:
    """Top-k selection of hits, first within each task and then across tasks."""

    k: int
    tie_break: tuple[str, ...]
    query_columns: tuple[str, ...]
    entry_columns: tuple[str, ...]
    width: int = VECTOR_WIDTH

    @classmethod
    def of(
        cls, entries: DataFrame, queries: DataFrame, k: int, tie_break: Sequence[str]
    ):
        return cls(
            k,
            tuple(tie_break),
            tuple(
                name
                for name in queries.columns
                if name not in ("vector", "filters", "cells")
            ),
            tuple(
                name for name in entries.columns if name not in ("vector", "cell_id")
            ),
        )

    def schema(self, entries: DataFrame, queries: DataFrame) -> StructType:
        schema = StructType()
        for df, names in ((queries, self.query_columns), (entries, self.entry_columns)):
            for name in names:
                schema.add(name, df.schema[name].dataType)
        return schema.add("distance", "double")

    def best(self, entries: pa.Table, queries: pa.Table) -> pa.Table:
        """Return a small superset of each query's local top `k`; `_asker` is the query index."""
        usable_indices, entry_vectors = extract_usable_vectors(
            entries["vector"], self.width
        )
        entries = entries.drop_columns("vector").take(usable_indices)
        order = pc.sort_indices(
            entries, [(name, "ascending") for name in self.tie_break]
        )
        entries, entry_vectors = entries.take(order), entry_vectors[order.to_numpy()]
        filtered = "filters" in queries.column_names
        query_indices, entry_indices, distances = find_nearest_pairs(
            to_matrix(queries["vector"], self.width),
            entry_vectors,
            self.k,
            _blocks(entries, queries),
            build_pair_filter(queries["filters"], entries) if filtered else None,
        )
        columns = {
            name: queries[name].take(query_indices) for name in self.query_columns
        }
        columns |= {
            name: entries[name].take(entry_indices) for name in self.entry_columns
        }
        return pa.table(columns | {"distance": distances, "_asker": query_indices})

    def running_best(
        self, batches: Iterator[pa.RecordBatch], queries: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top `k` hits across all batches of a partition."""
        order = [
            (name, "ascending") for name in ("_asker", "distance", *self.tie_break)
        ]
        top_k = []
        for entries in iter_tables(batches, min(len(queries), _MAX_STEP_ROWS)):
            hits = pa.concat_tables([*top_k, self.best(entries, queries)]).sort_by(
                order
            )
            query_indices = hits["_asker"].to_numpy()
            top_k = [
                hits.filter(
                    np.arange(len(hits)) - np.searchsorted(query_indices, query_indices)
                    < self.k
                )
            ]
        for hits in top_k:
            yield from hits.drop_columns("_asker").to_batches()

    def top(self, hits: DataFrame) -> DataFrame:
        """Return each query's global top `k`. Spark also applies the limit before the shuffle."""
        by_distance = Window.partitionBy(*self.query_columns).orderBy(
            "distance", *self.tie_break
        )
        rank = row_number().over(by_distance).alias("hit_rank")
        ranked = hits.select(*self.query_columns, rank, *self.entry_columns, "distance")
        return ranked.where(col("hit_rank") <= self.k)


def _materialize_queries(queries: DataFrame) -> tuple[DataFrame, pa.Table | None]:
    """Checkpoint the usable queries, and collect them to Arrow if small enough to broadcast."""
    n_values = lit(VECTOR_WIDTH) + (
        F.size("cells") if "cells" in queries.columns else 0
    )
    queries, (n_bytes,) = checkpoint_with_metrics(
        queries.where(is_usable()), F.sum(4 * n_values)
    )
    return queries, queries.toArrow() if (n_bytes or 0) <= MAX_BROADCAST_BYTES else None


def _blocks(entries: pa.Table, queries: pa.Table) -> list[Block]:
    """Return the query and entry indices to compare: a block per cell, or just one if unrouted."""
    if not len(entries) or not len(queries):
        return []
    if "cells" not in queries.column_names:
        return [(np.arange(len(queries)), np.arange(len(entries)))]
    probe_cells = queries["cells"].combine_chunks()
    query_indices = pc.list_parent_indices(probe_cells).to_numpy()
    probes = group_indices_by_value(probe_cells.flatten().to_numpy())
    members = group_indices_by_value(entries["cell_id"].to_numpy())
    return [
        (query_indices[probes[cell]], members[cell])
        for cell in members.keys() & probes.keys()
    ]


def _read_cells(entries: EntrySource, cells: Collection[int]) -> DataFrame:
    if isinstance(entries, DataFrame):
        return entries.where(is_in("cell_id", cells))
    return entries(cells)


def _prune_excess_duplicates(
    entries: DataFrame, k: int, tie_break: Sequence[str], filtered: bool
) -> tuple[DataFrame, dict[int, int]]:
    """Cap duplicates in skewed cells at `k`; return the remaining entries and rows per cell."""
    sizes = count_rows_by(entries, "cell_id")
    skew_threshold = _CROWDED_FACTOR * math.sqrt(sum(sizes.values()))
    skewed_cells = [cell for cell, size in sizes.items() if size > skew_threshold]
    if not skewed_cells:
        return entries, sizes
    fields = [to_json(struct(*FIELDS))] if filtered else []
    by_fingerprint = Window.partitionBy("_same").orderBy(*tie_break)
    pruned_entries = checkpoint_df(
        entries.where(is_in("cell_id", skewed_cells))
        .withColumn(
            "_same", fingerprint("vector", F.size("vector"), "cell_id", *fields)
        )
        .withColumn("_copy", row_number().over(by_fingerprint))
        .where(col("_copy") <= k)
        .drop("_same", "_copy")
    )
    other_entries = entries.where(~is_in("cell_id", skewed_cells))
    return other_entries.union(pruned_entries), sizes | count_rows_by(
        pruned_entries, "cell_id"
    )
