"""Queries on commits, bookmarks and the lag between the table and the index.

The bookmark is the commit time through which the index has been synced. A sync saves it in an empty
commit, and the most recently saved one applies. A wine is pending if its current version is newer.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from cellarsync.operators import history, timeline
from cellarsync.plans.sync import poll
from cellarsync.session import new_workspace
from cellarsync.sources.inputs import read_input
from cellarsync.sources.write_log import WriteLog


def commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed commits in order, with their write counts."""
    log = WriteLog.open(spark, data_dir)
    return timeline.build_commit_log(log.commits(), log.all_writes())


def commit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the wines inserted, updated or ignored as late, and the writes merged, per commit.

    Many ignored wines in a commit indicate a lagging writer.
    """
    return history.count_commit_outcomes(WriteLog.open(spark, data_dir).writes())


def bookmark_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the index bookmark and the table's latest commit.

    `commits_behind` is the gap between them. Only the commit times of the writes are read.
    """
    log = WriteLog.open(spark, data_dir)
    return timeline.position(log.commits(), log.all_writes(), log.bookmark())


def bookmark_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance and then rewind the bookmark on a copy of the log, returning the state at each stage.

    A rewind makes the next sync replay the changes. Neither save modifies any table rows.
    """
    log = WriteLog.open(spark, data_dir).copy_to(new_workspace(spark, "timeline"))
    states = [_summarize_log_state(log, "start")]
    for stage, bookmark in (
        ("advanced", log.latest_data_commit()),
        ("rewound", log.bookmark()),
    ):
        log.save_bookmark(bookmark)
        states.append(_summarize_log_state(log, stage))
    return reduce(DataFrame.union, states)


def _summarize_log_state(log: WriteLog, stage: str) -> DataFrame:
    bookmark = log.bookmark()
    return log.snapshot().agg(
        lit(stage).alias("stage"),
        lit(bookmark).alias("bookmark"),
        lit(log.commits().count()).cast("bigint").alias("completed_commits"),
        count("*").alias("table_rows"),
        count_if(col("commit_time") > bookmark).alias("pending_rows"),
    )


def bookmark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved bookmark with the direction it moved and the number of wines it covered.

    This is an audit trail of past syncs, in which replays appear as rewinds.
    """
    log = WriteLog.open(spark, data_dir)
    return timeline.bookmark_history(
        log.commits(), history.build_version_history(log.writes())
    )


def poll_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync status of the index and the number of pending wines.

    The query is read-only and scans no text, so a scheduler can poll it frequently.
    """
    return poll(WriteLog.open(spark, data_dir))


def sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between each commit and the first sync that indexed it.

    During that interval, searches could have been served from stale text.
    """
    log = WriteLog.open(spark, data_dir)
    return timeline.sync_lag(log.commits(), log.writes())


def sync_cost_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rows embedded per day by a nightly rebuild and by an incremental sync.

    `new_text_rows` counts the rows left to embed if the sync reuses vectors for unchanged text.
    """
    log = WriteLog.open(spark, data_dir)
    return history.sync_cost_by_day(log.writes(), log.commits())


def backlog_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many wines a sync would process when resuming from each commit.

    This gives the cost of rewinding to any commit in a single pass, to within a few percent.
    """
    log = WriteLog.open(spark, data_dir)
    return timeline.estimate_backlog(log.commits(), log.all_writes())


def searches_while_behind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user searches per day that were served while the index lagged behind the table.

    This measures the potential user impact of sync lag.
    """
    log = WriteLog.open(spark, data_dir)
    backlogs = timeline.backlog_by_commit(log.commits(), log.all_writes())
    return timeline.searches_while_behind(
        read_input(spark, data_dir, "search_requests"), backlogs
    )
