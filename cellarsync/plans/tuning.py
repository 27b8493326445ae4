"""Recall and drift metrics for tuning an approximate index and deciding when to retrain it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr, lit

from cellarsync.operators.cells import with_centroid_distance
from cellarsync.operators.search import knn_search
from cellarsync.schemas import KEY
from cellarsync.session import checkpoint_df, create_small_df
from cellarsync.sources.vector_index import VectorIndex

CURVE_SCHEMA = "effort int, is_default boolean, mean_cells_read double, share_read double, recall double"
DRIFT_SCHEMA = (
    "cell_id int, entries_built bigint, entries_now bigint, "
    "distance_built double, distance_now double"
)


def compute_recall_curve(
    index: VectorIndex, queries: DataFrame, query_key: str, k: int
) -> DataFrame:
    """Compute recall and the fraction of vectors scanned, doubling effort until all cells are read.

    A hit counts as correct if it is no farther than the query's farthest exact hit, so ties do not
    affect recall. All effort levels share one scan, and the exact search needs one more.
    """
    spark, cells = queries.sparkSession, index.cells
    if cells is None:
        return create_small_df(spark, [], CURVE_SCHEMA)
    n_cells = len(cells)
    default_effort = min(cells.effort, n_cells)
    efforts = sorted(
        {2**power for power in range(n_cells.bit_length())} | {default_effort, n_cells}
    )
    trials = queries.withColumn("effort", explode(lit(efforts)))
    trials = checkpoint_df(index.route(trials, k, col("effort")))

    entries = index.entries.select(KEY, "vector", "cell_id")
    thresholds = (
        knn_search(entries, queries, k)
        .groupBy(query_key)
        .agg(F.max("distance").alias("reach"))
    )
    recall_by_effort = (
        knn_search(entries, trials, k)
        .join(thresholds, query_key)
        .groupBy("effort")
        .agg(expr("avg(int(distance <= reach))").alias("recall"))
    )
    n_queries = count_distinct(query_key)
    scan_stats = (
        trials.select(query_key, "effort", explode("cells").alias("cell_id"))
        .join(cells.to_frame(spark).select("cell_id", "n_entries"), "cell_id")
        .groupBy("effort")
        .agg(
            (col("effort") == default_effort).alias("is_default"),
            (count("*") / n_queries).alias("mean_cells_read"),
            (F.sum("n_entries") / n_queries / int(cells.sizes.sum())).alias(
                "share_read"
            ),
        )
    )
    return scan_stats.join(recall_by_effort, "effort")


def compute_cell_drift(index: VectorIndex) -> DataFrame:
    """Compare each cell's entry count and mean centroid distance at build time and now.

    Patches never update centroids. Oversized cells slow down searches, and entries far from their
    centroid are missed more often; either is a reason to retrain.
    """
    if not index.is_approximate:
        return create_small_df(index.entries.sparkSession, [], DRIFT_SCHEMA)
    baseline_entries = index.as_built().entries.selectExpr(
        "cell_id", "vector", "false AS is_now"
    )
    current_entries = index.entries.selectExpr("cell_id", "vector", "true AS is_now")
    assigned_entries = baseline_entries.union(current_entries).filter(
        "cell_id IS NOT NULL"
    )
    return (
        with_centroid_distance(assigned_entries, index.trained_cells.centres)
        .groupBy("cell_id")
        .agg(
            expr("count_if(NOT is_now)").alias("entries_built"),
            expr("count_if(is_now)").alias("entries_now"),
            expr("avg(centre_distance) FILTER (WHERE NOT is_now)").alias(
                "distance_built"
            ),
            expr("avg(centre_distance) FILTER (WHERE is_now)").alias("distance_now"),
        )
    )
