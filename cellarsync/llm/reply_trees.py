"""Select the best root-to-leaf paths in reply trees, using pointer-doubling self-joins.

A tree of depth d takes log2(d) joins to score and as many to traverse. The joins shuffle only ids
and scores and are keyed by message, so a tree of any size is distributed across all tasks.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    lit,
    nanvl,
    row_number,
    struct,
)

from cellarsync.session import checkpoint_df

_NULL_TURN_SENTINEL = 2**63 - 1

# Turns are linked independently within buckets (the `stretch` column) of this many turn numbers.
STRETCH_TURNS = 1 << 16


def build_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to unscored messages linked to the previous turn.

    Rows with the same turn form one message, and a null turn sorts last. In a long conversation,
    only each bucket's last turn is compared across buckets, to become the next bucket's parent.
    """
    message_id = coalesce(col("turn").cast("bigint"), lit(_NULL_TURN_SENTINEL)).alias(
        "message_id"
    )
    messages = turns.select(tree_key(), "conv_id", message_id, "role", "text")
    messages = messages.withColumn("stretch", expr(f"message_id DIV {STRETCH_TURNS}"))
    bucket_parents = (
        messages.groupBy("tree", "stretch")
        .agg(F.max("message_id").alias("last"))
        .withColumn(
            "seam", lag("last").over(Window.partitionBy("tree").orderBy("stretch"))
        )
        .filter("seam IS NOT NULL")
    )
    bucket_window = Window.partitionBy("tree", "stretch").orderBy("message_id")
    previous_id = F.max("message_id").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return messages.join(bucket_parents, ["tree", "stretch"], "left").select(
        "conv_id",
        "message_id",
        "role",
        "text",
        coalesce(previous_id, "seam").alias("parent_id"),
        lit(None).cast("double").alias("score"),
    )


def tree_key() -> Column:
    """Return a null-safe join key that treats a null `conv_id` as its own conversation."""
    return struct("conv_id").alias("tree")


def select_best_paths(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the messages on the top `max_branches` paths of each tree, or on all paths if None.

    `messages` has conv_id, message_id, parent_id and score. The result has conv_id, `branch` (the
    path's 1-based rank), its `score`, message_id and `position` (0 for the root). A path's score is
    the mean of its message scores, counting null and NaN as 0. Ties go to the longer path, then
    the smaller leaf id.

    A message whose parent is null or missing is a root. Rows with the same id are merged, keeping
    the minimum parent id and maximum score. Messages with a null id, and those that cannot reach a
    root because their parents form a cycle, are excluded. Other columns are ignored.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    nodes = (
        messages.filter("message_id IS NOT NULL")
        .groupBy(tree_key(), col("message_id").alias("node"))
        .agg(F.min("parent_id").alias("ancestor"), F.max(score).alias("total"))
        .withColumn("length", lit(1).cast("bigint"))
    )
    levels = _build_ancestor_levels(checkpoint_df(nodes))
    parents = (
        levels[0]
        .selectExpr("tree", "ancestor AS node", "true AS is_answered")
        .distinct()
    )
    # Use a left join and filter, because Spark would repeat an anti join for every level.
    leaves = (
        _union_rooted_nodes(levels)
        .join(parents, ["tree", "node"], "left")
        .filter("is_answered IS NULL")
    )
    rank_window = Window.partitionBy("tree").orderBy(
        desc("score"), desc("length"), "node"
    )
    scored = leaves.withColumn("score", col("total") / col("length"))
    ranked = scored.withColumn("branch", row_number().over(rank_window))
    selected = (
        ranked if max_branches is None else ranked.filter(col("branch") <= max_branches)
    )
    selected_leaves = selected.selectExpr(
        "tree", "branch", "score", "node", "length - 1 AS position"
    )
    return _expand_ancestors(selected_leaves, levels).selectExpr(
        "tree.conv_id", "branch", "score", "node AS message_id", "position"
    )


def _build_ancestor_levels(nodes: DataFrame) -> list[DataFrame]:
    """Build the jump tables. For each node not yet resolved to a root, level k holds the ancestor
    2**k steps up (null if there is none) and the `total` score and `length` of the path to it.
    """
    levels, unresolved_count = [nodes], None
    while True:
        unresolved = levels[-1].filter("ancestor IS NOT NULL")
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        # Each level resolves at least one node to its root, unless only cycles remain.
        if unresolved_count in (0, previous_count):
            return levels
        ancestors = (
            _union_rooted_nodes(levels)
            .union(unresolved)
            .toDF("tree", "ancestor", "next", "gain", "steps")
        )
        next_level = unresolved.join(
            ancestors, ["tree", "ancestor"], "left"
        ).selectExpr(
            "tree",
            "node",
            "next AS ancestor",
            "total + coalesce(gain, 0) AS total",
            "length + coalesce(steps, 0) AS length",
        )
        levels.append(checkpoint_df(next_level))


def _union_rooted_nodes(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, levels).filter("ancestor IS NULL")


def _expand_ancestors(path_nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add every ancestor of the leaves. Taking long jumps first keeps the early joins small."""
    for exponent, level in reversed(list(enumerate(levels))):
        jumps = level.filter("ancestor IS NOT NULL").select("tree", "node", "ancestor")
        ancestor_sql = f"struct(ancestor AS node, position - {2**exponent} AS position)"
        expand_sql = f"inline(array(struct(node, position), {ancestor_sql}))"
        joined = path_nodes.join(jumps, ["tree", "node"], "left")
        path_nodes = joined.selectExpr("tree", "branch", "score", expand_sql).filter(
            "position >= 0"
        )
    return path_nodes
