"""Streaming jobs that each process a full input table in micro-batches.

Results do not depend on arrival order or batch boundaries. Checkpoints and output are stored in
`workspace`, which defaults to a new directory. Pass the workspace of an interrupted run to resume
that run.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cellarsync.operators.patches import with_origin
from cellarsync.plans.sync import IndexSync, poll
from cellarsync.schemas import (
    ENTRY_COLUMNS,
    ENTRY_SCHEMA,
    INPUT_SCHEMAS,
    NO_COMMIT,
    VERSION_COLUMNS,
    WINE_COLUMNS,
)
from cellarsync.session import new_workspace, create_small_df
from cellarsync.sources.inputs import input_path, read_input
from cellarsync.sources.keyed_table import KeyedTable
from cellarsync.sources.vector_index import VectorIndex
from cellarsync.sources.versioned import read_table
from cellarsync.sources.write_log import WriteLog
from cellarsync.streaming import jobs
from cellarsync.streaming.arrivals import backfill, split_into_files
from cellarsync.streaming.runner import BatchJob


def stream_sync(spark: SparkSession, data_dir: str, workspace: str = "") -> DataFrame:
    """Stream all writes into an empty index and return it. The result matches a full build."""
    workspace = workspace or new_workspace(spark, "stream-sync")
    index_path = f"{workspace}/index"
    job = jobs.sync_index(WriteLog.open(spark, data_dir).commits, index_path)
    _backfill_input(spark, data_dir, "wine_writes", job, workspace)
    return VectorIndex.open(spark, index_path).entries.select(
        *ENTRY_COLUMNS, "commit_time"
    )


def stream_shared_bookmark(
    spark: SparkSession, data_dir: str, workspace: str = ""
) -> DataFrame:
    """Stream the commits after the bookmark into the index, advancing the table's own bookmark.

    Return the approximate index with the final poll result, or no rows if there is no bookmark.
    """
    workspace = workspace or new_workspace(spark, "stream-commits")
    source = WriteLog.open(spark, data_dir)
    if (start_bookmark := source.bookmark()) == NO_COMMIT:
        status_schema = "resynced boolean, saved_bookmark string, poll_status string"
        return create_small_df(spark, [], f"{ENTRY_SCHEMA}, {status_schema}")
    log = replace(
        source,
        timeline_path=split_into_files(source.timeline(), f"{workspace}/timeline", 1),
    )
    sync = IndexSync(log, f"{workspace}/index")
    if not VectorIndex.find(spark, sync.index_path):
        sync.build(start_bookmark)

    is_after_bookmark = col("commit_time") > start_bookmark
    sorted_commits = (
        source.timeline()
        .filter(is_after_bookmark)
        .coalesce(1)
        .sortWithinPartitions("commit_time")
    )
    landing_path = split_into_files(sorted_commits, f"{workspace}/arrivals")
    job = jobs.sync_commits(sync, wait_for_open=False)
    backfill(spark, landing_path, INPUT_SCHEMAS["commit_timeline"], job, workspace)
    bookmark, _, status = poll(log).first()
    return sync.index().entries.select(
        *ENTRY_COLUMNS,
        is_after_bookmark.alias("resynced"),
        lit(bookmark).alias("saved_bookmark"),
        lit(status).alias("poll_status"),
    )


def stream_upsert(spark: SparkSession, data_dir: str, workspace: str = "") -> DataFrame:
    """Stream all writes into an empty keyed table and return each wine's current version."""
    workspace = workspace or new_workspace(spark, "stream-upsert")
    table = KeyedTable(spark, f"{workspace}/table")
    job = jobs.upsert_writes(WriteLog.open(spark, data_dir).commits, table)
    _backfill_input(spark, data_dir, "wine_writes", job, workspace)
    return table.snapshot().select(*VERSION_COLUMNS)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, workspace: str = ""
) -> DataFrame:
    """Incrementally upsert CSV records and return the table with each wine's source file."""
    workspace = workspace or new_workspace(spark, "stream-ingest")
    table = KeyedTable(spark, f"{workspace}/table", {"file_name": "string"})
    job = jobs.ingest_records(table, f"{workspace}/counts")
    _backfill_input(spark, data_dir, "review_csv", job, workspace)
    return table.snapshot().select(*WINE_COLUMNS, "file_name")


def stream_poll(spark: SparkSession, data_dir: str, workspace: str = "") -> DataFrame:
    """Track the sync backlog for each commit after the bookmark and return the final counts."""
    workspace = workspace or new_workspace(spark, "stream-poll")
    log = WriteLog.open(spark, data_dir)
    counts_path = f"{workspace}/counts"
    job = jobs.count_backlog(
        log.commits, log.bookmark(), f"{workspace}/seen", counts_path
    )
    _backfill_input(spark, data_dir, "wine_writes", job, workspace)
    return read_table(spark, counts_path)


def stream_index_patches(
    spark: SparkSession, data_dir: str, workspace: str = ""
) -> DataFrame:
    """Stream the patches into a copy of the stored index and return the index."""
    workspace = workspace or new_workspace(spark, "stream-patches")
    index_path = f"{workspace}/index"
    if not VectorIndex.find(spark, index_path):
        VectorIndex.create(
            index_path, with_origin(read_input(spark, data_dir, "index_entries"))
        )
    job = jobs.patch_index(index_path, f"{workspace}/rejects")
    _backfill_input(spark, data_dir, "index_patches", job, workspace)
    return VectorIndex.open(spark, index_path).entries


def stream_search(spark: SparkSession, data_dir: str, workspace: str = "") -> DataFrame:
    """Run each search request once against the same approximate index and return the results."""
    workspace = workspace or new_workspace(spark, "stream-search")
    index_path = f"{workspace}/index"
    results_path = f"{workspace}/answers"
    index = VectorIndex.find(spark, index_path) or VectorIndex.create_approximate(
        index_path, read_input(spark, data_dir, "index_entries")
    )
    _backfill_input(
        spark,
        data_dir,
        "search_requests",
        jobs.answer_requests(index, results_path),
        workspace,
    )
    return read_table(spark, results_path)


def _backfill_input(
    spark: SparkSession, data_dir: str, name: str, job: BatchJob, workspace: str
) -> None:
    backfill(spark, input_path(data_dir, name), INPUT_SCHEMAS[name], job, workspace)
