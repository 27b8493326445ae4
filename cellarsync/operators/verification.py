"""Verify that changes were applied to the index. Each check returns `wine_id` and `healthy`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from cellarsync.errors import VerificationFailed
from cellarsync.functions.vectors import cosine_distance, is_usable
from cellarsync.operators.keyed import prefilter_by_keys, never_broadcast
from cellarsync.operators.search import knn_search
from cellarsync.schemas import ENTRY_COLUMNS, KEY, WINE_COLUMNS
from cellarsync.session import checkpoint_df

_VALUES_STRUCT = f"struct({', '.join(WINE_COLUMNS)})"


def require_healthy(checks: DataFrame) -> None:
    """Raise if any row's `healthy` is false. Null means that there was nothing to check."""
    failure_count, first_failed_id = (
        checks.filter("NOT healthy").selectExpr("count(*)", f"min({KEY})").first()
    )
    if failure_count:
        raise VerificationFailed(
            f"{failure_count} checks failed, the first for wine {first_failed_id}"
        )


def compute_self_distances(changes: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the cosine distance between each searchable changed row and its index entry.

    Cosine distance is never negative, so an entry at distance 0 from its own text is a nearest
    neighbour of that text regardless of duplicates, provided that a search can reach it.
    `entries` should therefore come from `VectorIndex.findable_entries_for`.
    """
    joined = _join_stored_entries(changes.filter(is_usable()), entries)
    min_distances = joined.groupBy(KEY).agg(expr("min(own_distance) AS own_distance"))
    return min_distances.selectExpr("*", "own_distance <=> 0 AS healthy")


def check_changes(changes: DataFrame, entries: DataFrame) -> DataFrame:
    """Check that deleted wines are absent and upserted wines appear once with their new values.

    An upserted wine must also be a nearest neighbour of its own text; see `compute_self_distances`.
    """
    match_condition = f"{_VALUES_STRUCT} <=> stored_values AND own_distance <=> 0"
    applied_condition = f"if(vector IS NULL, stored_values IS NULL, {match_condition})"
    healthy = expr(f"count(*) = 1 AND every({applied_condition}) AS healthy")
    return _join_stored_entries(changes, entries).groupBy(KEY).agg(healthy)


def compare_indexes(entries: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Check that every wine appears once in each index with the same fields, text and vector."""
    row_hash = f"xxhash64({', '.join(ENTRY_COLUMNS)}) AS content"
    actual = entries.selectExpr(KEY, row_hash, "1 AS side")
    expected = rebuilt.selectExpr(KEY, row_hash, "-1 AS side")
    match_condition = "count(*) = 2 AND sum(side) = 0 AND min(content) = max(content)"
    return (
        actual.union(expected).groupBy(KEY).agg(expr(f"{match_condition} AS healthy"))
    )


def digest() -> Column:
    """Return an order-independent checksum aggregate of index rows. Assumes one row per wine."""
    checksum = f"bit_xor(xxhash64({', '.join(ENTRY_COLUMNS)}))"
    return expr(f"concat_ws(' ', count(*), 'rows with hash', {checksum}) AS digest")


def check_self_retrieval(entries: DataFrame, probes: DataFrame) -> DataFrame:
    """Search for each probe's `vector` and check that its `wine_id` is at the minimum distance.

    `probes` has one row per wine, may be routed and is read more than once. Each probe with a hit
    gets `top_wine_id` (the lowest ID at that `distance`) and `healthy`. Ties with the probe's own
    wine are resolved afterwards, so the search does not need to return every duplicate of a text.
    """
    is_routed = "cells" in probes.columns
    entries = (
        entries.select(KEY, "vector", "cell_id")
        if is_routed
        else entries.select(KEY, "vector")
    )
    candidates = entries.withColumnRenamed(KEY, "top_wine_id")
    top_hits = checkpoint_df(
        knn_search(candidates, probes, 1, ["top_wine_id"]).drop("hit_rank")
    )
    mismatched = top_hits.filter(f"top_wine_id != {KEY}").select(KEY, "distance")
    expected_entries = prefilter_by_keys(entries, mismatched).withColumnRenamed(
        "vector", "own_vector"
    )
    ties = (
        mismatched.join(probes, KEY)
        .join(expected_entries, KEY)
        .filter("array_contains(cells, cell_id)" if is_routed else "true")
        .filter(cosine_distance("vector", "own_vector") <= col("distance"))
        .selectExpr(KEY, "true AS ties")
        .distinct()
    )
    healthy = expr(f"top_wine_id = {KEY} OR ties IS NOT NULL")
    return top_hits.join(ties, KEY, "left").withColumn("healthy", healthy).drop("ties")


def confirm_by_search(entries: DataFrame, probes: DataFrame) -> DataFrame:
    """Run `check_self_retrieval`, breaking distance ties in favour of the probe's own wine."""
    top_wine_id = expr(f"if(healthy, {KEY}, top_wine_id)")
    return check_self_retrieval(entries, probes).withColumn("top_wine_id", top_wine_id)


def _join_stored_entries(changes: DataFrame, entries: DataFrame) -> DataFrame:
    stored = entries.selectExpr(
        KEY, f"{_VALUES_STRUCT} AS stored_values", "vector AS stored_vector"
    )
    joined = changes.join(never_broadcast(stored), KEY, "left")
    return joined.withColumn("own_distance", cosine_distance("vector", "stored_vector"))
