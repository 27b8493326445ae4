"""Drills that use real history to verify that syncs tolerate crashes, lost writes and races.

Each drill writes bookmarks and an index, so run it on a copy of the table.
"""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import replace
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from cellarsync.operators import verification
from cellarsync.operators.embedding import filter_indexable
from cellarsync.operators.timeline import filter_by_commits
from cellarsync.plans.sync import SyncBatch, IndexSync, poll, require_bookmark
from cellarsync.schemas import KEY
from cellarsync.session import checkpoint_df, create_small_df
from cellarsync.sources.vector_index import VectorIndex
from cellarsync.sources.write_log import WriteLog

RESTART_SCHEMA = (
    "run_no int, bookmark_read string, rows_pulled bigint, bookmark_left string, "
    "index_rows bigint, index_wines bigint"
)
GATE_SCHEMA = "attempt int, wine_id bigint, own_distance double, healthy boolean, bookmark_after string"
REPLAY_SCHEMA = (
    "round_no int, through_commit string, rows_pulled bigint, index_rows bigint, "
    "text_length bigint, mismatches bigint"
)

_POLL_INTERVAL_SECONDS = 0.05


class _SimulatedCrash(Exception):
    """Raised to simulate a process crash during a sync."""

    def __init__(self, batch: SyncBatch):
        super().__init__("the sync was stopped")
        self.batch = batch


class _CrashingSync(IndexSync):
    """A sync that leaves one index write uncommitted and crashes before saving the bookmark."""

    def apply(self, batch: SyncBatch) -> VectorIndex:
        def simulate_crash(staged_index: VectorIndex) -> None:
            raise _SimulatedCrash(batch)

        with suppress(_SimulatedCrash):
            batch.index.replace(batch.rows, check=simulate_crash)
        return super().apply(batch)

    def advance(self, batch: SyncBatch, checks: DataFrame) -> None:
        verification.require_healthy(checks)
        raise _SimulatedCrash(batch)


def restart_after_crash(sync: IndexSync) -> DataFrame:
    """Sync three times, crashing the first run between the index write and the bookmark update.

    Each run starts from persisted state only, so the second pulls the same batch and the third
    finds no changes. The first also leaves a partial index write, which needs no cleanup because
    uncommitted files are never read. Raises if the final index differs from a full rebuild.
    """
    runs, through = [], sync.table.latest_commit()
    for run_no, sync_cls in enumerate((_CrashingSync, IndexSync, IndexSync), start=1):
        try:
            batch = sync_cls(sync.table, sync.index_path, sync.encoder).run(through)
        except _SimulatedCrash as crash:
            batch = crash.batch
        runs.append(
            sync.index().entries.agg(
                lit(run_no).alias("run_no"),
                lit(batch.bookmark).alias("bookmark_read"),
                lit(batch.size).cast("bigint").alias("rows_pulled"),
                lit(sync.table.bookmark()).alias("bookmark_left"),
                count("*").alias("index_rows"),
                count_distinct(KEY).alias("index_wines"),
            )
        )
    verification.require_healthy(_compare_with_rebuild(sync))
    return reduce(DataFrame.union, runs)


def retry_after_lost_write(sync: IndexSync) -> DataFrame:
    """Verify a batch twice: first with its index write skipped, then with the write applied.

    The failed attempt does not advance the bookmark, so the retry pulls the same wines.
    """
    initial_bookmark = require_bookmark(sync.table)
    through = sync.table.latest_commit()
    attempts = []
    for attempt, should_write in enumerate((False, True), start=1):
        # A batch that changes no vector passes even without its write; rewind to pull it again.
        if sync.table.bookmark() != initial_bookmark:
            sync.table.save_bookmark(initial_bookmark)
        batch = sync.pull(initial_bookmark, through)
        if should_write:
            sync.apply(batch)
        stored_entries = sync.index().findable_entries_for(batch.rows, batch.size)
        checks = checkpoint_df(
            verification.compute_self_distances(batch.rows, stored_entries)
        )
        sync.try_advance(batch, checks)
        bookmark_after = lit(sync.table.bookmark()).alias("bookmark_after")
        attempts.append(
            checks.select(lit(attempt).alias("attempt"), "*", bookmark_after)
        )
    return reduce(DataFrame.union, attempts)


def evenly_spaced_commits(commits: DataFrame, steps: int) -> list[str]:
    """Return the last commit time in each of `steps` equal ranges; empty if `commits` is empty."""
    numbered = commits.selectExpr(
        "commit_time",
        "row_number() OVER (ORDER BY commit_time) AS no",
        "count(*) OVER () AS n",
    )
    boundaries = numbered.withColumn(
        "step", expr(f"explode(sequence(1, {steps}))")
    ).filter(f"no = ceil(step * n / {steps})")
    return sorted(row.commit_time for row in boundaries.collect())


def replay_history(sync: IndexSync, commit_times: list[str]) -> DataFrame:
    """Build the index at the first commit, sync to each later one, and compare with rebuilds."""
    results = [create_small_df(sync.table.spark, [], REPLAY_SCHEMA)]
    for round_no, through in enumerate(commit_times, start=1):
        if round_no == 1:
            sync.build(through)
            rows_pulled = sync.table.snapshot(through).count()
        else:
            rows_pulled = sync.run(through).size
        text_lengths = sync.index().entries.select(
            char_length("description").alias("length")
        )
        results.append(
            text_lengths.unionByName(
                _compare_with_rebuild(sync, through), allowMissingColumns=True
            ).agg(
                lit(round_no),
                lit(through),
                lit(rows_pulled),
                count("length"),
                coalesce(F.sum("length"), lit(0)),
                count_if(~col("healthy")),
            )
        )
    return reduce(DataFrame.union, results)


def run_concurrent_writers(
    sync: IndexSync,
    log: WriteLog,
    since: str,
    queries: DataFrame,
    n_writers: int = 3,
    k: int = 10,
) -> DataFrame:
    """Upsert the log's commits after `since` from several threads while syncs and searches run.

    `sync` must point to a keyed table containing the log as of `since`, with its index built. A
    reader checks each index version it sees for the wines that always had a description. The single
    row returned should show no pending rows, no missing wines and no mismatches with the log.
    """
    table = sync.table
    later_commits = log.commits().filter(col("commit_time") > since)
    assignments = later_commits.withColumn(
        "writer", expr(f"ntile({n_writers}) OVER (ORDER BY commit_time)")
    )
    null_text_writes = filter_by_commits(log.all_writes(), later_commits).filter(
        "description IS NULL"
    )
    expected_wines = filter_indexable(table.snapshot()).join(
        null_text_writes.select(KEY).distinct(), KEY, "left_anti"
    )
    expected_wines = checkpoint_df(expected_wines.select(KEY))

    def run_writer(writer_id: int) -> None:
        assigned_writes = filter_by_commits(
            log.all_writes(), assignments.filter(col("writer") == writer_id)
        )
        table.upsert(assigned_writes, defer_rewrite=True)

    def run_sync_loop() -> None:
        last_seen_commit = None
        while not all(future.done() for future in writer_futures):
            if (latest_commit := table.latest_commit()) == last_seen_commit:
                time.sleep(_POLL_INTERVAL_SECONDS)
            else:
                last_seen_commit = latest_commit
                sync.run()
        sync.run()

    def run_search_loop() -> tuple[int, int]:
        last_seen_version = 0
        missing_counts = []
        hit_counts = []
        while True:
            sync_done = sync_future.done()
            index = sync.index()
            if index.version.number > last_seen_version:
                last_seen_version = index.version.number
                hit_counts.append(index.search(queries, k).count())
                missing_counts.append(
                    expected_wines.join(index.entries, KEY, "left_anti").count()
                )
            elif sync_done:
                return min(hit_counts), max(missing_counts)
            else:
                time.sleep(_POLL_INTERVAL_SECONDS)

    # Keep the threads' Spark jobs in the caller's job group, so that they are cancelled with it.
    with_job_group = inheritable_thread_target(table.spark)
    with ThreadPoolExecutor(n_writers + 2) as pool:
        writer_futures = [
            pool.submit(with_job_group(run_writer), writer_id)
            for writer_id in range(1, n_writers + 1)
        ]
        sync_future = pool.submit(with_job_group(run_sync_loop))
        search_future = pool.submit(with_job_group(run_search_loop))
    for future in (*writer_futures, sync_future):
        future.result()
    min_hits, max_missing = search_future.result()

    return _compare_with_rebuild(replace(sync, table=log)).agg(
        lit(n_writers).alias("writers"),
        count("*").alias("index_wines"),
        lit(poll(table).first().pending_rows).cast("bigint").alias("pending_rows"),
        lit(min_hits).cast("bigint").alias("fewest_hits"),
        lit(max_missing).cast("bigint").alias("wines_ever_absent"),
        count_if(~col("healthy")).alias("mismatches"),
    )


def _compare_with_rebuild(sync: IndexSync, through: str | None = None) -> DataFrame:
    return verification.compare_indexes(
        sync.index().entries, sync.rebuilt_entries(through)
    )
