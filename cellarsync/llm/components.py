"""Connected components for distributed edge tables and for small edge lists within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsync.session import checkpoint_df


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node id in its component.

    `edges` has two columns of node ids. Each iteration points every node at its minimum
    neighbour's minimum neighbour (pointer jumping) and reattaches its other edges to its minimum
    neighbour, until only star graphs remain. Path lengths halve per iteration, the edge count
    never grows, and a node's edges are never collected into a single task.
    """
    endpoints = edges.toDF("one", "other").filter("one <> other")
    edges = endpoints.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    while True:
        # Checkpoint to force a new shuffle in the joins below, so Spark can split a skewed root.
        min_neighbours = checkpoint_df(
            edges.groupBy("node").agg(F.min("root").alias("least"))
        )
        shortcut_edges = min_neighbours.join(
            min_neighbours.toDF("least", "further"), "least", "left"
        ).selectExpr(
            "node", "coalesce(further, least) AS root", "further IS NOT NULL AS moved"
        )
        reattached_edges = edges.join(min_neighbours, "node").filter("root <> least")
        next_edges = checkpoint_df(
            shortcut_edges.union(
                reattached_edges.selectExpr("root", "least", "true")
            ).distinct()
        )
        edges = next_edges.drop("moved")
        if not next_edges.filter("moved").count():
            return edges


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the component labels (minimum row indices) after adding the given edges."""
    labels = labels.copy()
    while len(left):
        left_labels = labels[left]
        right_labels = labels[right]
        np.minimum.at(
            labels,
            np.maximum(left_labels, right_labels),
            np.minimum(left_labels, right_labels),
        )
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        is_unmerged = labels[left] != labels[right]
        left = left[is_unmerged]
        right = right[is_unmerged]
    return labels
