"""Deduplication and join helpers for data with skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cellarsync.schemas import KEY, VERSION_ORDER

# Maximum number of 64-bit keys to broadcast.
MAX_BROADCAST_KEYS = 2_000_000

# Target number of rows per task for a hot key in a salted join.
ROWS_PER_SALT = 100_000

# Maximum number of keys to salt. Larger tables use more rows per salt to stay within this limit.
MAX_SALTED_KEYS = 10_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str] = (KEY,), order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that ranks highest by `order`.

    Spark plans this filter as a group limit on both sides of the shuffle, so each map task emits
    at most one row per key and a hot key cannot overload a single task.
    """
    order_by = ", ".join(f"{name} DESC" for name in order)
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.withColumn("_rank", expr(rank_expr)).filter("_rank = 1").drop("_rank")


def prefilter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str = KEY) -> DataFrame:
    """Filter `df` to the keys in `lookup_df` during the scan, if those keys can be broadcast.

    This avoids shuffling a large table for a small change set. With too many keys, `df` is
    returned unfiltered, so the caller must still join on the key.
    """
    keys_df = lookup_df.select(key)
    return _broadcast_semi_join(df, keys_df, keys_df.count())


def prefilter_stored_versions(writes: DataFrame, stored: DataFrame) -> DataFrame:
    """Prune `stored`, keeping at least the rows that could supersede one of `writes`.

    Rows below the minimum `ts` or outside the key range of `writes` are dropped. Both predicates
    are pushed down to the scan, so files containing only such rows are skipped using statistics.
    """
    n_writes, min_ts, *key_range = writes.agg(
        count("*"), F.min("ts"), F.min(KEY), F.max(KEY)
    ).first()
    candidates = stored.filter((col("ts") >= min_ts) & col(KEY).between(*key_range))
    return _broadcast_semi_join(candidates, writes.select(KEY), n_writes)


def _broadcast_semi_join(df: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
    if n_keys > MAX_BROADCAST_KEYS:
        return df
    return df.join(broadcast(keys_df), keys_df.columns, "left_semi")


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for vector data, since Spark estimates each array as one element."""
    return df.hint("merge")


def filter_newer_records(
    incoming: DataFrame, stored: DataFrame, order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return each wine's latest incoming row, unless its single stored row is as new or newer."""
    version_expr = f"struct({', '.join(order)})"
    stored_versions = stored.selectExpr(
        f"{KEY} AS _held_key", f"{version_expr} AS _held_version"
    )
    is_superseded = expr(f"{KEY} = _held_key AND {version_expr} <= _held_version")
    return latest_per_key(incoming, order=order).join(
        stored_versions, is_superseded, "left_anti"
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join `skewed_df` to `lookup_df`, which has few rows per key, salting the hot keys.

    Rows of a hot key are distributed across tasks by the hash of `spread_by`, and matching lookup
    rows are replicated for each salt. Adaptive query execution cannot do this when `lookup_df`
    comes directly from an aggregation on the same key. `skewed_df` is counted eagerly, and its key
    columns are read twice.
    """
    rows_per_salt = max(rows_per_salt, math.ceil(skewed_df.count() / MAX_SALTED_KEYS))
    hot_keys = broadcast(
        skewed_df.groupBy(*join_keys)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
    )
    n_salts = coalesce("_salts", lit(1))
    salted_df = skewed_df.join(hot_keys, list(join_keys), "left").select(
        *skewed_df.columns, pmod(xxhash64(spread_by), n_salts).alias("_salt")
    )
    replicated_df = lookup_df.join(hot_keys, list(join_keys), "left").select(
        *lookup_df.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"]).drop("_salt")
