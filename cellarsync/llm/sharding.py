"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored as `-ln(u) / weight`, where `u` is a hash of the key and the
child's name, and the lowest score is selected (Weil et al., 2006). A child is selected in
proportion to its weight, and its score is independent of its siblings. So when weights change, a
row moves within a level only to or from a child whose weight changed. Only built-in functions are
used.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    lit,
    ln,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from cellarsync.llm.rows import compute_group_offsets

# The rows of a shard are numbered in this many hash ranges, so that no task sorts a whole shard.
RANGES_PER_SHARD = 4096

# Range offsets are broadcast, so cap the total number of ranges across all shards.
MAX_RANGES = 1 << 20

_TOPOLOGY_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A shard topology. The weight of a rack or region is the sum of its shard weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self):
        if not self.shards or not all(shard.weight > 0 for shard in self.shards):
            raise ValueError("a tree needs at least one shard, and weights above zero")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("two shards have the same number")

    @classmethod
    def regular(
        cls, n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, filling racks and regions in order.

        If all regions are full, an added shard starts a new region and rows move only to that
        shard. Otherwise, the rows its region gains are distributed across that region's shards.
        """
        racks = [number // shards_per_rack for number in range(n_shards)]
        locations = [
            (f"region-{rack // racks_per_region}", f"rack-{rack}") for rack in racks
        ]
        return cls(
            tuple(Shard(number, *location) for number, location in enumerate(locations))
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for `key`, hashed as a string. All null keys share one shard."""
        node = _build_subtree(self.shards, _TOPOLOGY_LEVELS, "")
        for _ in _TOPOLOGY_LEVELS:
            node = _select_child(node, xxhash64(key.cast("string")))
        return node


def assign_shards(
    df: DataFrame,
    tree: ShardTree,
    key: str = "doc_id",
    ties: Sequence[str | Column] = (),
) -> DataFrame:
    """Add `shard` and `slot` columns, replacing any existing columns with those names.

    Slots are consecutive from 0 in each shard, in an order determined by hashing the key and the
    tie-breaker columns in `ties`. Rows with equal or null keys share a shard but get distinct
    slots. Other columns pass through unchanged, and empty input returns no rows.
    """
    n_ranges = max(1, min(RANGES_PER_SHARD, MAX_RANGES // len(tree.shards)))
    hashed = df.select(
        tree.shard_of(col(key)).alias("shard"),
        xxhash64(key, *ties).alias("draw"),
        struct("*").alias("row"),
    ).withColumn("range", pmod("draw", lit(n_ranges)))
    index_in_range = (
        row_number().over(Window.partitionBy("shard", "range").orderBy("draw")) - 1
    )
    range_offsets = compute_group_offsets(hashed, "range", lit(1), within=["shard"])
    numbered = hashed.withColumn("in_range", index_in_range).join(
        range_offsets, ["shard", "range"]
    )
    slot = col("group_start") + col("in_range")
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame,
    tree: ShardTree,
    path: str,
    key: str = "doc_id",
    ties: Sequence[str | Column] = (),
) -> DataFrame:
    """Write the rows and their slots to a new directory, partitioned by shard, and read them back.

    For a skewed key, pass `ties` columns that differ between its rows to spread them across tasks.
    """
    sharded = assign_shards(df, tree, key, ties)
    sharded.write.partitionBy("shard").parquet(path)
    # Empty input writes no files to infer the schema from.
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _build_subtree(shards: Sequence[Shard], levels: Sequence[str], path: str) -> Column:
    """Build a literal array of the children at `levels[0]`, or the shard number at a leaf."""
    if not levels:
        return lit(shards[0].number)
    shards_by_child = defaultdict(list)
    for shard in shards:
        shards_by_child[f"{path}/{getattr(shard, levels[0])}"].append(shard)
    children = (
        struct(
            lit(name).alias("name"),
            lit(float(sum(shard.weight for shard in child_shards))).alias("weight"),
            _build_subtree(child_shards, levels[1:], name).alias("below"),
        )
        for name, child_shards in shards_by_child.items()
    )
    return array(*children)


def _select_child(children: Column, key_hash: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, child["name"]), 12) + 0.5
        ) / 2.0**52
        score = -ln(uniform) / child["weight"]
        return struct(score.alias("draw"), child["below"].alias("below"))

    return array_min(transform(children, score_child))["below"]
