"""Structured search filters: exact country and variety, minimum points and maximum price.

A null filter matches everything. A filter that is set never matches if either side is null or NaN.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit, struct

from cellarsync.functions.neighbours import PairFilter
from cellarsync.operators.keyed import salted_join
from cellarsync.session import checkpoint_with_metrics

# Maximum number of distinct filters to broadcast. Above this, a shuffle join is used.
MAX_BROADCAST_FILTERS = 100_000


def filters_column() -> Column:
    """Pack a query's four filters into the `filters` struct column that searches expect."""
    return expr("struct(country, variety, min_points, max_price) AS filters")


def build_pushdown_filter(filters: pa.ChunkedArray) -> Column:
    """Build a pushdown predicate that keeps every entry that could match any of `filters`."""
    builders = {
        "country": lambda values: col("country").isin(values.unique().to_pylist()),
        "variety": lambda values: col("variety").isin(values.unique().to_pylist()),
        "min_points": lambda values: col("points") >= pc.min(values).as_py(),
        "max_price": lambda values: col("price") <= pc.max(values).as_py(),
    }
    predicate = lit(True)
    for name, build_condition in builders.items():
        values = pc.struct_field(filters, name)
        if not values.null_count:
            predicate &= build_condition(values)
    return predicate


def build_pair_filter(filters: pa.ChunkedArray, entries: pa.Table) -> PairFilter:
    """Build a function that computes, within a task, which entries match which filters."""
    conditions = []
    for filter_name, column, compare in (
        ("country", "country", np.equal),
        ("variety", "variety", np.equal),
        ("min_points", "points", np.less_equal),
        ("max_price", "price", np.greater_equal),
    ):
        filter_values, entry_values = (
            pc.struct_field(filters, filter_name),
            entries[column],
        )
        if compare is np.equal:
            categories = filter_values.drop_null().unique()
            filter_values, entry_values = pc.index_in(
                filter_values, categories
            ), pc.index_in(entry_values, categories)
        conditions.append(
            (
                filter_values.is_null().to_numpy(),
                filter_values.to_numpy(),
                entry_values.to_numpy(),
                compare,
            )
        )

    def match_pairs(query_indices: np.ndarray, entry_indices: np.ndarray) -> np.ndarray:
        mask = np.ones((len(query_indices), len(entry_indices)), bool)
        for is_unset, filter_values, entry_values, compare in conditions:
            mask &= is_unset[query_indices, None] | compare(
                filter_values[query_indices, None], entry_values[entry_indices]
            )
        return mask

    return match_pairs


def count_matches_by_cell(entries: DataFrame, queries: DataFrame) -> DataFrame:
    """Count matching entries per cell for each distinct `filters` value, returned as `passing`.

    Entries are filtered during the scan, so only counts by filter and cell are shuffled. To allow
    an equi-join, each entry is exploded into four join keys, with country and variety each either
    kept or set to null. Each `passing` list has at most one element per cell.
    """
    distinct_filters = queries.select("filters").distinct()
    filters, (n_filters,) = checkpoint_with_metrics(distinct_filters, count("*"))
    keyed_filters = filters.selectExpr(
        "filters", "struct(filters.country, filters.variety) AS kind"
    )
    join_keys = ", ".join(
        f"struct({country} AS country, {variety} AS variety)"
        for country in ("country", "string(NULL)")
        for variety in ("variety", "string(NULL)")
    )
    keyed_entries = entries.filter("cell_id IS NOT NULL").selectExpr(
        "cell_id",
        "points",
        "price",
        f"explode(array_distinct(array({join_keys}))) AS kind",
    )
    if n_filters <= MAX_BROADCAST_FILTERS:
        pairs = keyed_entries.join(broadcast(keyed_filters), "kind")
    else:
        entries_to_salt = keyed_entries.withColumn(
            "values", struct("cell_id", "points", "price")
        )
        pairs = salted_join(
            entries_to_salt, keyed_filters, ["kind"], spread_by="values"
        )
    # Spark orders NaN above every number, so exclude it from the greater side of each comparison.
    range_predicate = """
        (filters.min_points IS NULL OR nanvl(points, NULL) >= filters.min_points)
        AND (filters.max_price IS NULL OR price <= nanvl(filters.max_price, NULL))
    """
    return (
        pairs.filter(range_predicate)
        .groupBy("filters", "cell_id")
        .agg(expr("count(*) AS n"))
        .groupBy("filters")
        .agg(expr("collect_list(struct(cell_id, n)) AS passing"))
    )
