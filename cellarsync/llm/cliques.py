"""Find a clique of near-duplicate texts in each large group without pairwise comparisons.

Take any shingle set C as a centroid. If two texts are missing m and m' of its shingles and have e
and e' extra ones, their intersection has at least |C| - m - m' shingles and their union at most
|C| + e + e'. That ratio lies between the two texts' values of (|C| - 2m) / (|C| + 2e). All texts
whose value meets the threshold are therefore pairwise linked, and each only has to be compared
with the centroid.

The centroid consists of the shingles found in a majority of the texts in a group's first block.
A poor centroid only makes the clique smaller.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsync.llm.minhash import BayesianMinHash
from cellarsync.session import checkpoint_df


def find_cliques(members: DataFrame, method: BayesianMinHash) -> DataFrame:
    """Return each clique member's doc_id, `clique` (the minimum id) and `n_links` in the clique.

    `members` has doc_id, text, a `copies` count, the group key `anchor`, and `part`, the block
    index among the group's `n_blocks`. Each task holds one block and its group's centroid.
    """
    members = checkpoint_df(
        members.select("anchor", "part", "n_blocks", "doc_id", "copies", "text")
    )

    def compute_centroid(block: pa.Table) -> pa.Table:
        shingle_sets = method.shingle_sets_in_runs(block["text"])
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        centroid = pa.array([shingles[2 * counts > len(shingle_sets)].tobytes()])
        return (
            block.select(["anchor", "n_blocks"])
            .slice(0, 1)
            .append_column("centre", centroid)
        )

    def filter_near_centroid(block: pa.Table, centroids: pa.Table) -> pa.Table:
        rows = block.select(["anchor", "doc_id", "copies"])
        if not len(block) or not len(centroids):
            return rows.slice(0, 0)
        centroid = np.frombuffer(centroids["centre"][0].as_py(), np.uint64)
        shingle_sets = method.shingle_sets_in_runs(block["text"])
        return rows.filter(
            similarity_lower_bounds(shingle_sets, centroid) >= method.threshold
        )

    centroids = (
        members.filter("part = 0")
        .groupBy("anchor")
        .applyInArrow(compute_centroid, "anchor long, n_blocks long, centre binary")
        .selectExpr("anchor", "explode(sequence(0, n_blocks - 1)) AS part", "centre")
    )
    blocks = members.groupBy("anchor", "part").cogroup(
        centroids.groupBy("anchor", "part")
    )
    clique_members = checkpoint_df(
        blocks.applyInArrow(
            filter_near_centroid, "anchor long, doc_id long, copies long"
        )
    )
    # Checkpoint to force a new shuffle in the join, so Spark can split a skewed clique.
    totals = checkpoint_df(
        clique_members.groupBy("anchor").agg(
            F.min("doc_id").alias("clique"), F.sum("copies").alias("total")
        )
    )
    return clique_members.join(totals, "anchor").selectExpr(
        "doc_id", "clique", "total - copies AS n_links"
    )


def similarity_lower_bounds(
    shingle_sets: list[np.ndarray], centroid: np.ndarray
) -> np.ndarray:
    """Return a bound per set; any pair's Jaccard similarity is at least its smaller bound."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    in_centroid = np.isin(np.concatenate(shingle_sets), centroid)
    n_shared = np.add.reduceat(in_centroid, np.cumsum(sizes) - sizes, dtype=np.int64)
    n_missing = len(centroid) - n_shared
    n_extra = sizes - n_shared
    return (len(centroid) - 2 * n_missing) / (len(centroid) + 2 * n_extra)
