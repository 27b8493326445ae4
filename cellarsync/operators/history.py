"""Change history of each wine across commits.

Writes are reduced to one row per wine and commit before any per-wine window is applied, so even a
hot key has at most one row per commit in its window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lag,
    lead,
    row_number,
    sha2,
    substring,
)
from pyspark.sql.window import WindowSpec

from cellarsync.functions.stamps import DAY_DIGITS
from cellarsync.functions.text import display_id, preview
from cellarsync.operators.keyed import latest_per_key, salted_join
from cellarsync.schemas import KEY, VERSION_COLUMNS, VERSION_ORDER

_WINE_COMMIT_KEYS = (KEY, "commit_time")
_NOT_LATE = "stored_ts IS NULL OR ts >= stored_ts"


def precombine(writes: DataFrame) -> DataFrame:
    """Deduplicate by wine and commit, keeping the highest `ts`. The last write wins ties."""
    return latest_per_key(writes, _WINE_COMMIT_KEYS, ("ts", "write_id"))


def count_writes(writes: DataFrame) -> DataFrame:
    """Count distinct writes per wine and commit."""
    return writes.groupBy(*_WINE_COMMIT_KEYS).agg(
        count_distinct("write_id").alias("n_writes")
    )


def build_version_history(writes: DataFrame) -> DataFrame:
    """Return each version that was ever current, numbered, with the commit that replaced it."""
    versions = _with_stored_ts(precombine(writes)).filter(_NOT_LATE)
    return versions.select(
        *VERSION_COLUMNS,
        row_number().over(_commit_order_window()).cast("bigint").alias("version_no"),
        lead("commit_time").over(_commit_order_window()).alias("replaced_at"),
    )


def find_country_changes(writes: DataFrame) -> DataFrame:
    """Return the commits at which a wine's current version changed country."""
    return (
        build_version_history(writes)
        .withColumn("old_country", lag("country").over(_commit_order_window()))
        .filter("version_no > 1 AND old_country IS DISTINCT FROM country")
        .selectExpr(KEY, "commit_time", "old_country", "country AS new_country")
    )


def find_late_writes(writes: DataFrame) -> DataFrame:
    """Return late-arriving writes, ignored because an earlier commit had a higher `ts`."""
    timestamps = writes.select("write_id", *_WINE_COMMIT_KEYS, "ts")
    ts_ranges = timestamps.groupBy(*_WINE_COMMIT_KEYS).agg(
        F.min("ts").alias("least_ts"), F.max("ts").alias("ts")
    )
    late_groups = (
        _with_stored_ts(ts_ranges).filter("least_ts < stored_ts").drop("least_ts", "ts")
    )
    return (
        salted_join(timestamps, late_groups, _WINE_COMMIT_KEYS, spread_by="write_id")
        .filter("ts < stored_ts")
        .distinct()
        .selectExpr(
            *timestamps.columns,
            "stored_ts",
            "try_subtract(stored_ts, ts) AS seconds_behind",
        )
    )


def count_commit_outcomes(writes: DataFrame) -> DataFrame:
    """Count wines inserted, updated or ignored as late, and writes precombined, per commit."""
    write_stats = writes.groupBy(*_WINE_COMMIT_KEYS).agg(
        F.max("ts").alias("ts"), count_distinct("write_id").alias("n_writes")
    )
    return (
        _with_stored_ts(write_stats)
        .groupBy("commit_time")
        .agg(
            expr("count_if(stored_ts IS NULL)").alias("inserted"),
            expr("count_if(ts >= stored_ts)").alias("updated"),
            expr("count_if(ts < stored_ts)").alias("ignored_late"),
            expr("sum(n_writes - 1)").alias("precombined"),
        )
    )


def change_diff(changes: DataFrame, previous_snapshot: DataFrame) -> DataFrame:
    """Diff each changed wine's description. Compares the full text but returns only previews."""
    old_texts = previous_snapshot.selectExpr(
        KEY, "description AS old_description", "true AS existed"
    )
    return changes.join(old_texts, KEY, "left").select(
        KEY,
        display_id(KEY).alias("display_id"),
        "ts",
        "commit_time",
        isnull("existed").alias("is_new"),
        preview("old_description").alias("old_preview"),
        preview("description").alias("new_preview"),
        expr("old_description IS DISTINCT FROM description").alias("text_changed"),
    )


def compact_log(writes: DataFrame, timeline: DataFrame, bookmark: str) -> DataFrame:
    """Compact synced history into one base version per wine and drop writes from failed commits.

    Writes after `bookmark` and writes from commits that may still complete are retained.
    """
    is_base = expr("commit_state <=> 'completed'") & (col("commit_time") <= bookmark)
    retained_writes = (
        writes.join(
            timeline.select("commit_time", "commit_state"), "commit_time", "left"
        )
        .filter("commit_state IS DISTINCT FROM 'failed'")
        .select("write_id", *VERSION_COLUMNS, is_base.alias("is_base"))
    )
    # Deduplicate synced writes by wine, and all other writes by write_id.
    keyed_writes = retained_writes.withColumn(
        "_rival", expr(f"if(is_base, {KEY}, write_id)")
    )
    return latest_per_key(keyed_writes, ("_rival", "is_base")).drop("_rival")


def sync_cost_by_day(writes: DataFrame, commits: DataFrame) -> DataFrame:
    """Compare the rows embedded per day by a nightly full rebuild and by an incremental sync.

    The rebuild size is a running sum of wines gaining and losing a description, so daily snapshots
    are never materialized. Descriptions are hashed with SHA-256 before any shuffle.
    """
    day = substring("commit_time", 1, DAY_DIGITS).alias("commit_day")
    digests = writes.select(
        KEY, *VERSION_ORDER, day, sha2("description", 256).alias("text")
    )
    daily_counts = (
        _with_stored_ts(latest_per_key(digests, (KEY, "commit_day")))
        .filter(_NOT_LATE)
        .withColumn("old_text", lag("text").over(_commit_order_window()))
        .groupBy("commit_day")
        .agg(
            expr("count(text) - count(old_text)").alias("gained"),
            count("text").alias("sync_rows"),
            expr("count(nullif(text, old_text))").alias("new_text_rows"),
        )
    )
    return (
        commits.select(day)
        .distinct()
        .join(daily_counts, "commit_day", "left")
        .fillna(0)
        .withColumn("rebuild_rows", F.sum("gained").over(Window.orderBy("commit_day")))
        .selectExpr(
            "commit_day",
            "rebuild_rows",
            "sync_rows",
            "new_text_rows",
            "try_divide(sync_rows, rebuild_rows) AS sync_share",
        )
    )


def _commit_order_window() -> WindowSpec:
    return Window.partitionBy(KEY).orderBy("commit_time")


def _with_stored_ts(wine_commits: DataFrame) -> DataFrame:
    """Add `stored_ts`, the wine's maximum `ts` across strictly earlier commits."""
    preceding_window = _commit_order_window().rowsBetween(Window.unboundedPreceding, -1)
    return wine_commits.withColumn("stored_ts", F.max("ts").over(preceding_window))
