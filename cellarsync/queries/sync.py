"""Queries that build the index from the table and sync it incrementally.

Each query first builds its own index from the data directory. That directory is a static history,
so the queries sync through its last completed commit without waiting for in-flight commits. To sync
an existing live table and index, use `IndexSync` or the `sync` command.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cellarsync.operators.search import knn_search
from cellarsync.plans import drills, edit
from cellarsync.plans.ingest import load_export
from cellarsync.plans.sync import IndexSync, poll
from cellarsync.queries.common import (
    TOP_K,
    create_sync_with_index,
    create_sync,
    load_text_probes,
    create_keyed_table,
)
from cellarsync.schemas import ENTRY_COLUMNS, ENTRY_SCHEMA, KEY, NO_COMMIT
from cellarsync.session import checkpoint_df, new_workspace, create_small_df
from cellarsync.sources.inputs import read_input
from cellarsync.sources.keyed_table import KeyedTable
from cellarsync.sources.write_log import WriteLog

_SYNCED_SCHEMA = f"{ENTRY_SCHEMA}, resynced boolean, new_bookmark string"
_SEARCHED_SCHEMA = "wine_id bigint, top_wine_id bigint, distance double, healthy boolean, bookmark_after string"
_ACTIONS_SCHEMA = "wine_id bigint, commit_time string, sync_action string"


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every current description into a new approximate index and save its bookmark.

    The table is read as of a single commit, so anything committed during the build stays pending.
    """
    log = WriteLog.open(spark, data_dir)
    sync = create_sync_with_index(log, log.latest_commit())
    bookmark = lit(sync.table.bookmark()).alias("bookmark")
    return sync.index().entries.select(*ENTRY_COLUMNS, bookmark)


def sync_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index as of the bookmark, run one sync and return the index entries.

    Only wines flagged `resynced` are re-embedded, but the result matches a full rebuild.
    The result is empty if there is no bookmark.
    """
    log = WriteLog.open(spark, data_dir)
    if (bookmark := log.bookmark()) == NO_COMMIT:
        return create_small_df(spark, [], _SYNCED_SCHEMA)
    sync = create_sync_with_index(log, bookmark)
    sync.run(log.latest_commit())
    return sync.index().entries.select(
        *ENTRY_COLUMNS,
        (col("commit_time") > bookmark).alias("resynced"),
        lit(sync.table.bookmark()).alias("new_bookmark"),
    )


def sync_reusing_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync without re-embedding unchanged text and return the action taken for each wine.

    A price or score change then costs an index lookup instead of a model call.
    """
    log = WriteLog.open(spark, data_dir)
    if (bookmark := log.bookmark()) == NO_COMMIT:
        return create_small_df(spark, [], _ACTIONS_SCHEMA)
    batch = create_sync_with_index(log, bookmark).run(
        log.latest_commit(), reuse_vectors=True
    )
    return batch.rows.select(KEY, "commit_time", "sync_action")


def sync_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from a sync that crashed after updating the index but before saving its bookmark.

    Returns one row for each of three runs: the crashed run, the retry and a no-op run.
    """
    log = WriteLog.open(spark, data_dir)
    if (bookmark := log.bookmark()) == NO_COMMIT:
        return create_small_df(spark, [], drills.RESTART_SCHEMA)
    return drills.restart_after_crash(create_sync_with_index(log, bookmark))


def sync_verify_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that verification detects a lost index write and holds the bookmark until the retry.

    Returns one row per attempt and pulled wine, with the distance to its indexed vector.
    """
    log = WriteLog.open(spark, data_dir)
    if (bookmark := log.bookmark()) == NO_COMMIT:
        return create_small_df(spark, [], drills.GATE_SCHEMA)
    return drills.retry_after_lost_write(create_sync_with_index(log, bookmark))


def sync_verify_by_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one sync and verify each synced description by search before advancing the bookmark.

    Returns one row per searchable wine in the batch. A wine is healthy if no other wine is a
    closer match.
    """
    log = WriteLog.open(spark, data_dir)
    if (bookmark := log.bookmark()) == NO_COMMIT:
        return create_small_df(spark, [], _SEARCHED_SCHEMA)
    sync = create_sync_with_index(log, bookmark)
    batch = sync.pull(bookmark, log.latest_commit())
    sync.apply(batch)
    search_results = checkpoint_df(sync.verify_by_search(batch))
    sync.try_advance(
        batch, sync.verify(batch).union(search_results.select(KEY, "healthy"))
    )
    return search_results.withColumn("bookmark_after", lit(sync.table.bookmark()))


def sync_equals_rebuild(
    spark: SparkSession, data_dir: str, steps: int = 4
) -> DataFrame:
    """Replay the history as incremental syncs, comparing the index with a rebuild after each.

    This verifies that syncs can replace nightly rebuilds: `mismatches` must stay 0.
    """
    log = WriteLog.open(spark, data_dir)
    return drills.replay_history(
        create_sync(log), drills.evenly_spaced_commits(log.commits(), steps)
    )


def sync_with_concurrent_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync while concurrent writers commit the pending history and the search probes run.

    Returns one row, which should report no pending rows, no wine missing at any point and no
    mismatches.
    """
    log = WriteLog.open(spark, data_dir)
    bookmark = log.bookmark()
    sync = IndexSync(
        create_keyed_table(log, through=bookmark), new_workspace(spark, "index")
    )
    sync.build()
    return drills.run_concurrent_writers(
        sync, log, bookmark, load_text_probes(spark, data_dir)
    )


def search_before_after_sync(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Compare the exact top-k hits of each text probe before and after one sync.

    A null rank means the wine entered or left the top k as a result of the sync.
    """
    log = WriteLog.open(spark, data_dir)
    bookmark = log.bookmark()
    sync = create_sync_with_index(log, bookmark)
    probes = load_text_probes(spark, data_dir)

    def rank_hits(rank_column: str) -> DataFrame:
        hits = knn_search(sync.index().entries.select(KEY, "vector"), probes, k)
        return hits.select("probe_id", KEY, col("hit_rank").alias(rank_column))

    ranks_before = rank_hits("rank_before")
    # Run the steps individually so a missing bookmark means an empty initial index, not an error.
    batch = sync.pull(bookmark, log.latest_commit())
    sync.apply(batch)
    sync.advance(batch, sync.verify(batch))
    return ranks_before.join(rank_hits("rank_after"), ["probe_id", KEY], "full")


def edit_and_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the corrected descriptions, sync them and verify each probed edit by search.

    The bookmark advances only if every probe returns its own wine as the top hit.
    """
    sync = IndexSync(
        create_keyed_table(WriteLog.open(spark, data_dir)),
        new_workspace(spark, "index"),
    )
    sync.build()
    return edit.edit_and_sync(sync, read_input(spark, data_dir, "wine_edits")).wines


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export, build the index, commit the edits, poll, sync and poll again.

    Each stage relies only on what earlier stages persisted. Returns the final index.
    """
    workspace = new_workspace(spark, "end-to-end")
    table = KeyedTable(spark, f"{workspace}/table")
    sync = IndexSync(table, f"{workspace}/index")

    load_export(read_input(spark, data_dir, "review_csv"), table)
    sync.build()
    edit.commit_edits(table, read_input(spark, data_dir, "wine_edits"))
    pending_before = poll(table).first().pending_rows
    batch = sync.run()
    pending_after = poll(table).first().pending_rows

    return sync.index().entries.select(
        *ENTRY_COLUMNS,
        (col("commit_time") > batch.bookmark).alias("resynced"),
        lit(pending_before).cast("bigint").alias("pending_before"),
        lit(pending_after).cast("bigint").alias("pending_after"),
    )
