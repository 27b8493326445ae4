"""Queries that read and update the keyed table.

A wine's current version is its latest write across completed commits, ordered by `ts`, then
`commit_time`, then `write_id`. An as-of read applies the same rule to commits up to a given time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellarsync.operators import history, updates
from cellarsync.queries.common import create_keyed_table
from cellarsync.schemas import KEY, VERSION_COLUMNS, WINE_COLUMNS
from cellarsync.session import new_workspace
from cellarsync.sources.inputs import read_input
from cellarsync.sources.versioned import store_table
from cellarsync.sources.write_log import WriteLog


def snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of every wine."""
    return WriteLog.open(spark, data_dir).snapshot().select(*VERSION_COLUMNS)


def snapshot_at_bookmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table snapshot as of the bookmark, which the index is expected to reflect."""
    log = WriteLog.open(spark, data_dir)
    return log.snapshot(log.bookmark()).select(*VERSION_COLUMNS)


def incremental_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions committed after the bookmark.

    This is the input to the next sync. Late writes superseded by an earlier commit are excluded.
    """
    log = WriteLog.open(spark, data_dir)
    return log.changes_since(log.bookmark()).select(*VERSION_COLUMNS)


def point_lookup(spark: SparkSession, data_dir: str, wine_id: int = 0) -> DataFrame:
    """The current version of one wine."""
    return WriteLog.open(spark, data_dir).lookup(wine_id).select(*VERSION_COLUMNS)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version that was ever current, with the commit range in which it was valid.

    Filter on `commit_time` and `replaced_at` to reconstruct any past snapshot.
    """
    return history.build_version_history(WriteLog.open(spark, data_dir).writes())


def late_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the writes that were ignored because the table already held a greater `ts`.

    Upserts drop them silently. `seconds_behind` helps identify slow writers and clock skew.
    """
    return history.find_late_writes(WriteLog.open(spark, data_dir).writes())


def country_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserts that moved a wine to a different country partition.

    In each case, a partition-local merge would have left a duplicate of the wine.
    """
    return history.find_country_changes(WriteLog.open(spark, data_dir).writes())


def change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the old and new text of every wine in the next sync.

    Use this to preview a sync; `text_changed` flags the wines that need a new vector.
    """
    log = WriteLog.open(spark, data_dir)
    bookmark = log.bookmark()
    previous_versions = log.snapshot_for(log.written_since(bookmark), through=bookmark)
    return history.change_diff(log.changes_since(bookmark), previous_versions).drop(
        "ts"
    )


def precombine_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each incoming batch to one row per wine, with the number of writes merged.

    An upsert does this first, so a wine updated many times in a batch is written only once.
    """
    writes = WriteLog.open(spark, data_dir).all_writes()
    deduped = history.precombine(writes).join(
        history.count_writes(writes), [KEY, "commit_time"]
    )
    return deduped.select("commit_time", *WINE_COLUMNS, "ts", "write_id", "n_writes")


def edit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the corrections in `wine_edits` into full rows that supersede the current versions.

    An upsert replaces whole rows, so each edit gets its wine's other fields and a greater `ts`.
    """
    edits = read_input(spark, data_dir, "wine_edits")
    return updates.build_edited_rows(
        edits, WriteLog.open(spark, data_dir).snapshot_for(edits)
    )


def upsert_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table as of the bookmark, upsert the later commits and return the new snapshot.

    `outcome` indicates whether each wine was inserted, updated or kept unchanged.
    """
    log = WriteLog.open(spark, data_dir)
    bookmark = log.bookmark()
    table = create_keyed_table(log, through=bookmark)
    old_snapshot = table.snapshot()
    table.upsert(log.writes().filter(col("commit_time") > bookmark))
    return updates.classify_upsert_outcomes(
        table.snapshot().select(*VERSION_COLUMNS), old_snapshot
    )


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log's synced history to one version per wine, write the log and read it back.

    Read cost then stops growing with the commit count. Current versions and pending wines are
    unaffected.
    """
    log = WriteLog.open(spark, data_dir)
    compacted = history.compact_log(log.all_writes(), log.timeline(), log.bookmark())
    return store_table(compacted, new_workspace(spark, "compacted-log"), key="write_id")
