"""Reports on commits and bookmarks.

Writes are always aggregated to one row per commit first. The unpartitioned windows in this module
run over those rows only, so they scale with the number of commits rather than the data volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    last,
    lead,
    lit,
    sequence,
    substring,
)
from pyspark.sql.window import WindowSpec

from cellarsync.functions.predicates import is_in
from cellarsync.functions.stamps import (
    DAY_DIGITS,
    HOUR_DIGITS,
    stamp_to_millis,
    timestamp_to_stamp,
)
from cellarsync.schemas import KEY, NO_COMMIT

# Log2 of the number of HyperLogLog sketch buckets. 14 gives a standard error of 0.8%.
SKETCH_BITS = 14

# Up to this many commits are pushed down as a filter on the writes scan; more use a semi join.
MAX_LISTED_COMMITS = 10_000


def completed(timeline: DataFrame) -> DataFrame:
    """Return the completed commits, with empty bookmarks converted to null."""
    return timeline.filter("commit_state = 'completed'").selectExpr(
        "commit_time", "write_kind", "nullif(bookmark, '') AS bookmark"
    )


def filter_by_commits(writes: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the writes that belong to one of `commits`."""
    commit_times = commits.select("commit_time")
    collected_times = [
        row.commit_time for row in commit_times.coalesce(1).take(MAX_LISTED_COMMITS + 1)
    ]
    if len(collected_times) > MAX_LISTED_COMMITS:
        return writes.join(commit_times, "commit_time", "left_semi").select(
            *writes.columns
        )
    return writes.filter(is_in("commit_time", collected_times))


def compute_commit_sizes(writes: DataFrame) -> DataFrame:
    """Count the distinct writes and wines in each non-empty commit."""
    return writes.groupBy("commit_time").agg(
        count_distinct("write_id").alias("n_writes"),
        count_distinct(KEY).alias("n_wines"),
    )


def build_commit_log(commits: DataFrame, writes: DataFrame) -> DataFrame:
    """Number the commits chronologically and add their write and wine counts."""
    return commits.join(compute_commit_sizes(writes), "commit_time", "left").selectExpr(
        "commit_time",
        "bigint(row_number() OVER (ORDER BY commit_time)) AS commit_no",
        "write_kind",
        "coalesce(n_writes, 0) AS n_writes",
        "coalesce(n_wines, 0) AS n_wines",
        "bookmark",
    )


def position(commits: DataFrame, writes: DataFrame, bookmark: str) -> DataFrame:
    """Return one row comparing the index's bookmark with the table's latest commits."""
    data_commits = writes.selectExpr(
        "commit_time", "commit_time AS data_commit"
    ).distinct()
    return commits.join(data_commits, "commit_time", "left").agg(
        lit(bookmark).alias("bookmark"),
        expr("max(commit_time) FILTER (WHERE bookmark IS NOT NULL)").alias(
            "written_commit"
        ),
        coalesce(F.max("commit_time"), lit(NO_COMMIT)).alias("latest_commit"),
        coalesce(F.max("data_commit"), lit(NO_COMMIT)).alias("latest_data_commit"),
        count_if(col("data_commit") > bookmark).alias("commits_behind"),
    )


def bookmark_history(commits: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the direction of each bookmark update and the number of wines its sync covered.

    `versions` has a row for every version that was ever current, with `commit_time` and
    `replaced_at`. An update covers those written in its commit range and still current at its end.
    """
    previous_bookmark = lag("bookmark", 1, NO_COMMIT).over(
        Window.orderBy("commit_time")
    )
    bookmark_updates = commits.filter("bookmark IS NOT NULL").select(
        "commit_time", "bookmark", previous_bookmark.alias("previous_bookmark")
    )
    # Number the commits and range bounds together to turn the range join into an equi-join.
    range_bounds = bookmark_updates.selectExpr(
        "explode(array(previous_bookmark, bookmark)) AS stamp",
        "struct(commit_time, bookmark, previous_bookmark) AS save",
    )
    numbered = (
        commits.selectExpr("commit_time AS stamp")
        .unionByName(range_bounds, allowMissingColumns=True)
        .withColumn("commit_no", expr("count_if(save IS NULL) OVER (ORDER BY stamp)"))
    )
    commit_ranges = (
        numbered.filter("save IS NOT NULL")
        .groupBy("save")
        .agg(sequence(F.min("commit_no"), F.max("commit_no")).alias("commit_nos"))
        .selectExpr("save.*", "explode(commit_nos) AS commit_no")
    )
    validity_intervals = (
        versions.groupBy(col("commit_time").alias("stamp"), "replaced_at")
        .agg(count("*").alias("wines"))
        .join(numbered.filter("save IS NULL").drop("save"), "stamp")
    )
    in_range = "stamp > previous_bookmark AND stamp <= bookmark"
    still_current = "replaced_at IS NULL OR replaced_at > bookmark"
    return (
        commit_ranges.join(validity_intervals, "commit_no", "left")
        .groupBy("commit_time", "bookmark", "previous_bookmark")
        .agg(
            expr(f"sum(if({in_range} AND ({still_current}), wines, 0))").alias(
                "rows_covered"
            )
        )
        .selectExpr(
            "commit_time",
            "bookmark",
            "previous_bookmark",
            """CASE WHEN bookmark > previous_bookmark THEN 'advance'
                    WHEN bookmark = previous_bookmark THEN 'repeat'
                    ELSE 'rewind' END AS direction""",
            "rows_covered",
        )
    )


def sync_lag(commits: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the first later bookmark update that covers each non-empty commit, and the lag.

    An update covers every earlier commit up to its bookmark. It is sorted at the end of that range,
    so a running minimum in reverse time order finds the earliest update for each commit.
    """
    data_commits = writes.groupBy(col("commit_time").alias("stamp")).agg(
        lit(1).alias("turn"), count_distinct(KEY).alias("n_wines")
    )
    bookmark_updates = commits.filter("bookmark IS NOT NULL").selectExpr(
        "least(bookmark, commit_time) AS stamp",
        "if(bookmark < commit_time, 0, 2) AS turn",
        "commit_time AS saved_at",
    )
    return (
        data_commits.unionByName(bookmark_updates, allowMissingColumns=True)
        .withColumn(
            "synced_by",
            F.min("saved_at").over(_cumulative_window(desc("stamp"), "turn")),
        )
        .filter("saved_at IS NULL")
        .select(
            col("stamp").alias("commit_time"),
            "n_wines",
            "synced_by",
            (stamp_to_millis("synced_by") - stamp_to_millis("stamp")).alias("lag_ms"),
        )
    )


def estimate_backlog(commits: DataFrame, writes: DataFrame) -> DataFrame:
    """Estimate the number of distinct wines written after each commit.

    Only one HyperLogLog sketch per commit is shuffled; sketches are merged from newest to oldest.
    """
    sketches = writes.groupBy("commit_time").agg(
        hll_sketch_agg(KEY, SKETCH_BITS).alias("wines")
    )
    later_commits = Window.orderBy(desc("commit_time")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    estimate = hll_sketch_estimate(hll_union_agg("wines").over(later_commits))
    return commits.join(sketches, "commit_time", "left").select(
        "commit_time",
        count("wines").over(later_commits).alias("later_commits"),
        coalesce(estimate, lit(0)).alias("wines_after"),
    )


def backlog_by_commit(commits: DataFrame, writes: DataFrame) -> DataFrame:
    """Count the writes newer than the active bookmark, as of each commit."""
    write_counts = writes.groupBy("commit_time").agg(
        count_distinct("write_id").alias("n_writes")
    )
    active_bookmark = last("bookmark", ignorenulls=True).over(
        _cumulative_window("commit_time")
    )
    # The backlog is the running total of writes at the commit minus the total at its bookmark.
    signed_totals = (
        commits.join(write_counts, "commit_time", "left")
        .withColumn("bookmark", coalesce(active_bookmark, lit(NO_COMMIT)))
        .selectExpr(
            "commit_time",
            "stack(2, commit_time, coalesce(n_writes, 0), 1, bookmark, 0L, -1) AS (stamp, n, sign)",
        )
        .withColumn("total", expr("sign * sum(n) OVER (ORDER BY stamp)"))
    )
    return signed_totals.groupBy("commit_time").agg(
        expr("greatest(sum(total), 0)").alias("backlog")
    )


def searches_while_behind(requests: DataFrame, backlogs: DataFrame) -> DataFrame:
    """Count the searches per day that were served while there were unsynced writes.

    The timeline is split into intervals of constant backlog, each keyed to a single hour. Requests
    are matched to intervals with the hour as the join key, which avoids sorting the requests.
    """
    request_times = (
        requests.filter("requested_at IS NOT NULL")
        .select("request_id", timestamp_to_stamp("requested_at").alias("stamp"))
        .withColumn("hour", substring("stamp", 1, HOUR_DIGITS))
    )
    hour_starts = request_times.selectExpr("hour AS since").distinct()
    backlog_intervals = (
        backlogs.withColumnRenamed("commit_time", "since")
        .unionByName(hour_starts, allowMissingColumns=True)
        .select(
            substring("since", 1, HOUR_DIGITS).alias("hour"),
            "since",
            lead("since").over(Window.orderBy("since")).alias("until"),
            last("backlog", ignorenulls=True)
            .over(_cumulative_window("since"))
            .alias("backlog"),
        )
    )
    return (
        request_times.distinct()
        .join(backlog_intervals, "hour")
        .filter("stamp >= since AND (until IS NULL OR stamp < until)")
        .groupBy(substring("stamp", 1, DAY_DIGITS).alias("request_day"))
        .agg(
            count("*").alias("requests"),
            expr("count_if(backlog > 0)").alias("requests_behind"),
            expr("coalesce(max(backlog), 0)").alias("max_backlog"),
        )
    )


def update_running_backlog(
    new_writes: DataFrame, seen_writes: DataFrame, previous: DataFrame | None
) -> DataFrame:
    """Return each commit's size and the cumulative distinct wine count up to and including it.

    Incrementally updates the `previous` result with the deduplicated `new_writes`. `seen_writes`
    are the writes already counted; only those for wines in `new_writes` are needed.
    """
    existing_writes = seen_writes.withColumn("is_new", lit(False))
    all_writes = new_writes.withColumn("is_new", lit(True)).unionByName(existing_writes)
    per_wine = all_writes.groupBy(KEY, "commit_time").agg(
        count_if("is_new").alias("n_writes"), bool_and("is_new").alias("is_new")
    )
    window_sql = f"OVER (PARTITION BY {KEY})"
    deltas = per_wine.selectExpr(
        "commit_time",
        "n_writes",
        "bigint(is_new) AS n_wines",
        f"""bigint(commit_time = min(commit_time) {window_sql})
            - bigint(commit_time <=> min(if(is_new, NULL, commit_time)) {window_sql}) AS first_seen""",
    )
    if previous is not None:
        lagged_total = lag("wines_so_far", 1, 0).over(Window.orderBy("commit_time"))
        deltas = deltas.union(
            previous.withColumn("wines_so_far", col("wines_so_far") - lagged_total)
        )
    return (
        deltas.groupBy("commit_time")
        .agg(*(F.sum(name).alias(name) for name in deltas.columns[1:]))
        .withColumn(
            "wines_so_far", F.sum("first_seen").over(_cumulative_window("commit_time"))
        )
        .drop("first_seen")
    )


def _cumulative_window(*order) -> WindowSpec:
    return Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
