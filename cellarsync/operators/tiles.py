"""Cogroup routed queries with the entries of their cells in tasks of bounded size.

Both sides are keyed by group of neighbouring cells, so a query is shuffled once per group rather
than once per cell. Each side of a group is split into blocks, and each pair of an entry block and a
query block is one tile. This limits skew: no large or hot cell is left to a single task.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql.functions import broadcast, expr

from cellarsync.functions.predicates import is_in
from cellarsync.operators.cells import cells_per_group, count_rows_by
from cellarsync.session import create_small_df, write_bucketed, get_parallelism

# Approximate row limit for each side of a tile (entries and queries): 48 MiB of vectors per side.
TILE_ROWS = 32_768

# Tiles are compute-heavy for their size, so distribute them evenly across this many tasks per core
# instead of relying on size-based shuffle partitioning.
_TASKS_PER_CORE = 16

_LAYOUT_SCHEMA = "_group bigint, _first_tile int, _entry_blocks int, _query_blocks int"


def cogroup_tiles(
    entries: DataFrame,
    entry_key: Sequence[str],
    queries: DataFrame,
    query_key: Sequence[str],
    cell_sizes: Mapping[int, int],
    tile_rows: int = TILE_ROWS,
) -> PandasCogroupedOps:
    """Cogroup both sides, pairing a query with each entry of its `cells` in exactly one tile."""
    groups = _Groups.of(cell_sizes, tile_rows)
    queries = groups.of_queries(queries)
    query_counts = count_rows_by(queries, "_group")
    return groups.cogroup(
        groups.of_entries(entries), entry_key, queries, query_key, query_counts
    )


@dataclass(frozen=True)
class StoredTiles:
    """Entries written once, bucketed by tile, so that only the queries need to be shuffled."""

    entries: DataFrame
    entry_key: Sequence[str]
    groups: "_Groups"
    layout: DataFrame

    @classmethod
    def write(
        cls,
        entries: DataFrame,
        entry_key: Sequence[str],
        cell_sizes: Mapping[int, int],
        tile_rows: int = TILE_ROWS,
    ) -> "StoredTiles":
        """Write tiles without a shuffle. Cluster `entries` by cell first to avoid small files."""
        groups = _Groups.of(cell_sizes, tile_rows)
        layout, n_tiles = groups.layout(
            entries.sparkSession, dict.fromkeys(groups.supply, 1)
        )
        tiled_entries = _replicate_to_tiles(
            groups.of_entries(entries), layout, entry_key, "entry", "query"
        )
        return cls(
            write_bucketed(tiled_entries, "_tile", n_tiles), entry_key, groups, layout
        )

    def cogroups(
        self, queries: DataFrame, query_key: Sequence[str]
    ) -> list[PandasCogroupedOps]:
        """Return cogroups that together pair a query with each entry of its `cells` exactly once.

        Entries are replicated only for hot groups: those with more than one block of queries.
        """
        queries = self.groups.of_queries(queries)
        query_counts = count_rows_by(queries, "_group")
        hot_groups = {
            group: n for group, n in query_counts.items() if n > self.groups.tile_rows
        }
        is_hot = is_in("_group", hot_groups)
        tiled_queries = _replicate_to_tiles(
            queries.where(~is_hot), self.layout, query_key, "query", "entry"
        )
        bucketed = self.entries.groupBy("_tile").cogroup(tiled_queries.groupBy("_tile"))
        if not hot_groups:
            return [bucketed]
        hot_entries = self.entries.where(is_hot).drop("_tile")
        hot_queries = queries.where(is_hot)
        return [
            bucketed,
            self.groups.cogroup(
                hot_entries, self.entry_key, hot_queries, query_key, hot_groups
            ),
        ]


@dataclass(frozen=True)
class _Groups:
    """Groups of `width` consecutive cells. `supply` maps each group to its entry count."""

    width: int
    supply: Mapping[int, int]
    tile_rows: int

    @classmethod
    def of(cls, cell_sizes: Mapping[int, int], tile_rows: int) -> "_Groups":
        width = cells_per_group(1 + max(cell_sizes, default=0), tile_rows // 2)
        entry_counts = Counter()
        for cell, size in cell_sizes.items():
            entry_counts[cell // width] += size
        return cls(width, entry_counts, tile_rows)

    def of_entries(self, entries: DataFrame) -> DataFrame:
        return entries.withColumn("_group", expr(f"cell_id DIV {self.width}"))

    def of_queries(self, queries: DataFrame) -> DataFrame:
        groups_sql = (
            f"explode(array_distinct(transform(cells, cell -> cell DIV {self.width})))"
        )
        return queries.withColumn("_group", expr(groups_sql))

    def layout(
        self, spark: SparkSession, query_counts: Mapping[int, int]
    ) -> tuple[DataFrame, int]:
        """Return each group's block layout for the given query counts, and the total tile count."""
        groups, n_tiles = [], 0
        for group, size in self.supply.items():
            n_blocks = [
                math.ceil(n / self.tile_rows)
                for n in (size, query_counts.get(group, 0))
            ]
            groups.append((group, n_tiles, *n_blocks))
            n_tiles += math.prod(n_blocks)
        # Safe to broadcast: one small row per group, and only about sqrt(total entries) cells.
        return broadcast(create_small_df(spark, groups, _LAYOUT_SCHEMA)), n_tiles

    def cogroup(
        self,
        entries: DataFrame,
        entry_key: Sequence[str],
        queries: DataFrame,
        query_key: Sequence[str],
        query_counts: Mapping[int, int],
    ) -> PandasCogroupedOps:
        layout, n_tiles = self.layout(entries.sparkSession, query_counts)
        n_tasks = max(
            1, min(n_tiles, _TASKS_PER_CORE * get_parallelism(entries.sparkSession))
        )
        tiled_entries = _replicate_to_tiles(
            entries, layout, entry_key, "entry", "query"
        )
        tiled_queries = _replicate_to_tiles(
            queries, layout, query_key, "query", "entry"
        )
        tiled_entries, tiled_queries = (
            df.repartitionById(n_tasks, "_tile")
            for df in (tiled_entries, tiled_queries)
        )
        return tiled_entries.groupBy("_tile").cogroup(tiled_queries.groupBy("_tile"))


def _replicate_to_tiles(
    df: DataFrame, layout: DataFrame, key: Sequence[str], side: str, other_side: str
) -> DataFrame:
    """Hash each row to a block on its own side and replicate it for every block on the other."""
    with_blocks = df.join(layout, "_group").selectExpr(
        "*",
        f"pmod(hash({', '.join(key)}), _{side}_blocks) AS _{side}_block",
        f"explode(sequence(0, _{other_side}_blocks - 1)) AS _{other_side}_block",
    )
    # Aliasing assigns new expression IDs, which a cogroup needs when both sides share lineage.
    return with_blocks.selectExpr(
        *(f"{name} AS {name}" for name in df.columns),
        "_first_tile + _entry_block * _query_blocks + _query_block AS _tile",
    )
