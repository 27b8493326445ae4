"""Persistent vector index storing each wine's fields, description and vector."""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache, partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from cellarsync.errors import EncoderMismatch, NotFoundError
from cellarsync.functions.encoders import Encoder
from cellarsync.functions.predicates import is_in
from cellarsync.operators import routing
from cellarsync.operators.cells import (
    Cells,
    assign_cells,
    cells_per_group,
    nearest_cell,
)
from cellarsync.operators.keyed import prefilter_by_keys
from cellarsync.operators.search import EntrySource, knn_search, store_tiles
from cellarsync.operators.tiles import StoredTiles
from cellarsync.operators.training import train_cells
from cellarsync.schemas import FIELDS, KEY
from cellarsync.sources.layout import PartitionLayout
from cellarsync.sources.versioned import Version

# Group small cells into partitions of up to this many entries to avoid small files. Rows are
# clustered by cell within a partition, so Parquet's page index lets readers fetch a single cell.
ROWS_PER_PARTITION = 32_768
PARTITION_COLUMN = "cell_group"

# Spark splits partitions across tasks by byte size, and duplicate vectors compress to very little.
# Partitions exceeding the mean row count by this factor are also salted into this many buckets.
_HOT_PARTITION_FACTOR = 3
_HOT_PARTITION_SALTS = 32

# Pre-commit check. Receives the draft index, backed by the new files; raises to abort the commit.
IndexValidator = Callable[["VectorIndex"], None]


def save_cells(spark: SparkSession, cells: Cells, path: str) -> DataFrame:
    """Save cells for later builds and searches, and return a DataFrame of the saved table."""
    draft = Version.latest(spark, path).draft(reach=cells.reach, effort=cells.effort)
    return (
        draft.overwritten(cells.to_frame(spark).coalesce(1), PartitionLayout("cell_id"))
        .publish()
        .rows
    )


def load_cells(spark: SparkSession, path: str) -> Cells:
    version = Version.latest(spark, path)
    return Cells.from_frame(
        version.rows, version.notes["reach"], version.notes["effort"]
    )


@dataclass(frozen=True)
class VectorIndex:
    """Immutable index snapshot. Updates publish and return a new version; this one stays readable.

    Updates write only the changed rows. Each wine's row is replaced atomically, so a search never
    sees it missing or duplicated. An approximate index is clustered by cell; entries with invalid
    vectors go to a separate partition, where they remain available for key lookups.
    """

    version: Version

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "VectorIndex | None":
        version = Version.latest(spark, path)
        return cls(version) if version.number else None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VectorIndex":
        if index := cls.find(spark, path):
            return index
        raise NotFoundError(f"there is no index at {path}")

    @classmethod
    def create(
        cls,
        path: str,
        entries: DataFrame,
        cells: Cells | None = None,
        encoder_name: str | None = None,
        check: IndexValidator | None = None,
    ) -> "VectorIndex":
        """Write `entries`, clustered by `cells` if provided, overwriting any existing index."""
        latest_index = cls(Version.latest(entries.sparkSession, path))
        return latest_index.rewrite(entries, cells, encoder_name, check)

    @classmethod
    def create_approximate(
        cls, path: str, entries: DataFrame, encoder_name: str | None = None
    ) -> "VectorIndex":
        """Train cells and write an index clustered by cell. Scans `entries` more than once."""
        return cls.create(path, entries, train_cells(entries), encoder_name)

    @cached_property
    def rows(self) -> DataFrame:
        """All rows, including tombstones."""
        return self.version.rows.drop(PARTITION_COLUMN)

    @cached_property
    def entries(self) -> DataFrame:
        return _to_entries(self.version.rows)

    @property
    def removals(self) -> DataFrame:
        """Tombstones: null-vector rows that prevent stale updates from restoring deleted wines."""
        return self.rows.filter("removed").drop("removed")

    def as_built(self) -> "VectorIndex":
        """Return the index as of its last full build, before any patches."""
        return VectorIndex(
            next(version for version in self.version.history() if version.is_overwrite)
        )

    def entries_for(
        self, keys_df: DataFrame, key_count: int | None = None
    ) -> DataFrame:
        """Return the entries for `keys_df`. Recently changed keys are read from patches only."""
        return _to_entries(self.version.rows_for(keys_df, key_count))

    def findable_entries_for(
        self, keys_df: DataFrame, key_count: int | None = None
    ) -> DataFrame:
        """Like `entries_for`, but null out any vector that a search for that vector could miss."""
        return _to_entries(self._as_findable(self.version.rows_for(keys_df, key_count)))

    def findable_changes(self) -> DataFrame:
        """Return this commit's entries and tombstones, nulling out vectors a search could miss."""
        return self._as_findable(self.version.own_rows)

    def entries_in(self, cells: Collection[int]) -> DataFrame:
        """Return the entries in `cells`, using partition pruning and page skipping."""
        group_size = _cells_per_partition(self.trained_cells)
        partition_filter = is_in(
            PARTITION_COLUMN, {cell_id // group_size for cell_id in cells}
        )
        return _to_entries(
            self.version.rows.filter(partition_filter).filter(is_in("cell_id", cells))
        )

    @property
    def path(self) -> str:
        return self.version.root

    @property
    def encoder_name(self) -> str | None:
        """The encoder name, or None if the embeddings were generated externally."""
        return self.version.notes["encoder"]

    @property
    def is_approximate(self) -> bool:
        return bool(self.version.notes["cells"])

    @property
    def n_cells(self) -> int:
        return len(self.trained_cells or ())

    @cached_property
    def trained_cells(self) -> Cells | None:
        """The cells as of training time, or None for an exact index."""
        if not self.is_approximate:
            return None
        return _load_cached_cells(
            self.version.spark, f"{self.path}/{self.version.notes['cells']}"
        )

    @cached_property
    def cells(self) -> Cells | None:
        """The cells with current entry counts, computed without reading the vector column."""
        return self.trained_cells.counted(self.entries) if self.is_approximate else None

    def require_encoder(self, encoder: Encoder) -> None:
        stored_name = self.encoder_name or "an outside model"
        if stored_name != encoder.name:
            raise EncoderMismatch(
                f"{self.path} has vectors of {stored_name}, not {encoder.name}"
            )

    def rewrite(
        self,
        entries: DataFrame,
        cells: Cells | None,
        encoder_name: str | None,
        check: IndexValidator | None = None,
    ) -> "VectorIndex":
        """Overwrite the index with `entries`. Fails if this version is no longer the latest."""
        cells_dir = f"cells/{uuid.uuid4().hex}" if cells else None
        draft = self.version.draft(encoder=encoder_name, cells=cells_dir)
        if cells:
            save_cells(draft.spark, cells, f"{draft.root}/{cells_dir}")
        layout = (
            _build_cell_layout(cells, entries.columns)
            if cells
            else PartitionLayout(KEY)
        )
        return self._publish(
            draft.overwritten(_to_stored_rows(entries, cells), layout), check
        )

    def replace(
        self, changes_df: DataFrame, check: IndexValidator | None = None
    ) -> "VectorIndex":
        """Upsert one row per wine, replacing all of its entries. A null vector deletes the wine."""
        draft = self.version.draft().patched(
            _to_stored_rows(changes_df, self.trained_cells)
        )
        return self._publish(draft, check) if draft.own_patch else self

    def insert(self, entries: DataFrame) -> "VectorIndex":
        """Insert wines not yet indexed. `entries` should be unique by key and materialized."""
        existing_keys_df = (
            prefilter_by_keys(self.entries, entries).select(KEY).distinct()
        )
        return self.replace(entries.join(existing_keys_df, KEY, "left_anti"))

    def delete(self, keys_df: DataFrame) -> "VectorIndex":
        """Delete all entries whose key is in `keys_df`."""
        existing_keys_df = (
            prefilter_by_keys(self.entries, keys_df).select(KEY).distinct()
        )
        delete_keys_df = existing_keys_df.join(keys_df.select(KEY).distinct(), KEY)
        return self.replace(
            self.entries.limit(0).unionByName(delete_keys_df, allowMissingColumns=True)
        )

    def compact(self) -> "VectorIndex":
        """Merge patches into the data files without waiting for the compaction threshold."""
        return (
            self._publish(self.version.draft().folded(), None)
            if self.version.patches
            else self
        )

    def route(
        self, queries_df: DataFrame, k: int, effort: routing.SearchEffort = None
    ) -> DataFrame:
        """Attach the cells to probe to each query. No-op for an exact index, which scans in full."""
        if not self.is_approximate:
            return queries_df
        if "filters" in queries_df.columns:
            return routing.route_filtered(
                queries_df, self.entries, self.cells, k, effort
            )
        return routing.route(queries_df, self.cells, k, effort)

    def candidates(self, columns: Sequence[str]) -> EntrySource:
        """Return `columns` and the vectors as an `EntrySource` for the search operators."""
        if not self.is_approximate:
            return self.entries.select(*columns, "vector")
        return lambda cells: self.entries_in(cells).select(
            *columns, "vector", "cell_id"
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        columns: Sequence[str] = (KEY,),
        tie_break: Sequence[str] = (KEY,),
        effort: int | None = None,
        recurring: bool = False,
    ) -> DataFrame:
        """Return `columns` for each query's `k` nearest neighbors, probing cells if available.

        Set `recurring` if more query batches will follow. The first batch too large to broadcast
        then materializes the cells as tiles in shared storage, saving a shuffle per batch.
        """
        filter_cols = FIELDS if "filters" in queries_df.columns else ()
        extra_cols = [name for name in filter_cols if name not in columns]
        candidates = self.candidates([*columns, *extra_cols])
        get_tiles = partial(
            self._tiles, (*columns, *extra_cols), k, tuple(tie_break), bool(filter_cols)
        )
        tile_provider = get_tiles if recurring and self.is_approximate else None
        hits_df = knn_search(
            candidates, self.route(queries_df, k, effort), k, tie_break, tile_provider
        )
        return hits_df.drop(*extra_cols)

    @cached_property
    def _tiles(self) -> Callable[..., StoredTiles]:
        """A memoized function that writes this version's tiles once per search configuration."""

        @cache
        def get_tiles(
            columns: tuple, k: int, tie_break: tuple, has_filters: bool
        ) -> StoredTiles:
            entries = self.entries.select(*columns, "vector", "cell_id")
            return store_tiles(entries, k, tie_break, has_filters)

        return get_tiles

    def _as_findable(self, stored_df: DataFrame) -> DataFrame:
        """Null out vectors stored outside their nearest cell or that cell's partition.

        A search always probes the query's nearest cell first, regardless of effort.
        """
        if not self.is_approximate:
            return stored_df
        routed_df = stored_df.withColumn(
            "_home", nearest_cell(self.version.spark, self.trained_cells)
        )
        partition_expr = f"_home DIV {_cells_per_partition(self.trained_cells)}"
        is_reachable = expr(
            f"cell_id <=> _home AND {PARTITION_COLUMN} <=> {partition_expr}"
        )
        return routed_df.withColumn("vector", when(is_reachable, col("vector"))).drop(
            "_home"
        )

    @classmethod
    def _publish(cls, draft: Version, check: IndexValidator | None) -> "VectorIndex":
        if check:
            check(cls(draft))
        return cls(draft.publish())


@lru_cache(maxsize=1)
def _load_cached_cells(spark: SparkSession, path: str) -> Cells:
    """Load and cache a build's cells. They are immutable, so patched versions can reuse them."""
    return load_cells(spark, path)


def _cells_per_partition(cells: Cells) -> int:
    return cells_per_group(len(cells), ROWS_PER_PARTITION)


def _build_cell_layout(cells: Cells, columns: Sequence[str]) -> PartitionLayout:
    sizes = np.add.reduceat(
        cells.sizes, range(0, len(cells), _cells_per_partition(cells))
    )
    hot_partitions = ", ".join(
        map(str, np.flatnonzero(sizes > _HOT_PARTITION_FACTOR * sizes.mean()))
    )
    hash_cols = ", ".join(name for name in columns if name != "vector")
    salt_expr = f"if({PARTITION_COLUMN} IN ({hot_partitions}), pmod(hash({hash_cols}), {_HOT_PARTITION_SALTS}), 0)"
    return PartitionLayout(
        KEY,
        PARTITION_COLUMN,
        run_column="cell_id",
        salt=salt_expr if hot_partitions else "0",
    )


def _to_stored_rows(entries: DataFrame, cells: Cells | None) -> DataFrame:
    df = entries.withColumn("removed", isnull("vector"))
    if not cells:
        return df
    partition_expr = expr(f"cell_id DIV {_cells_per_partition(cells)}")
    return assign_cells(df, cells).withColumn(PARTITION_COLUMN, partition_expr)


def _to_entries(stored_df: DataFrame) -> DataFrame:
    return stored_df.filter("NOT removed").drop("removed", PARTITION_COLUMN)
