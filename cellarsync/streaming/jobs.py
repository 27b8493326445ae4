"""Micro-batch handlers (`foreachBatch` jobs) for each stream.

Job state, such as each wine's latest version, is stored in the target table rather than a state
store. As a result, there is no watermark to drop late rows, hot keys are reduced before any
shuffle, and duplicate or replayed rows have no effect.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cellarsync.errors import VerificationFailed
from cellarsync.functions.encoders import DEFAULT_ENCODER, Encoder
from cellarsync.operators import reviews, timeline, verification
from cellarsync.operators.embedding import index_rows
from cellarsync.operators.keyed import (
    latest_per_key,
    prefilter_by_keys,
    filter_newer_records,
    prefilter_stored_versions,
)
from cellarsync.plans.ingest import merge_wines
from cellarsync.plans.maintenance import apply_patches, retrain
from cellarsync.plans.sync import IndexSync, require_bookmark
from cellarsync.schemas import KEY, NO_COMMIT, TABLE_TYPES
from cellarsync.session import checkpoint_df, create_small_df
from cellarsync.sources.keyed_table import KeyedTable
from cellarsync.sources.vector_index import VectorIndex
from cellarsync.sources.versioned import Version, merge_into_table, store_table
from cellarsync.streaming.runner import BatchJob

logger = logging.getLogger(__name__)

INGEST_COUNTS_SCHEMA = "batch_id bigint, records_kept bigint, records_dropped bigint"

# Returns the completed commits. Called for every batch; writes from any other commit are dropped.
# If writes can arrive before their commit completes, use `with_open_commit_buffering`.
CommitsProvider = Callable[[], DataFrame]


def with_open_commit_buffering(
    job: BatchJob, get_timeline: Callable[[], DataFrame], path: str
) -> BatchJob:
    """Buffer writes and replay them to `job` with each batch until their commit completes or fails.

    `get_timeline` returns the commit timeline. Buffered writes are stored at `path`.
    """

    def process_batch(writes_df: DataFrame, batch_id: int) -> None:
        # Read the timeline before the job does, so that writes whose commit completes between the
        # two reads are buffered rather than lost.
        closed_commits_df = checkpoint_df(
            get_timeline().filter("commit_state != 'inflight'").select("commit_time")
        )
        buffered = Version.latest(writes_df.sparkSession, path)
        combined_df = (
            writes_df.unionByName(buffered.rows) if buffered.number else writes_df
        )
        job(combined_df, batch_id)
        store_table(
            combined_df.join(closed_commits_df, "commit_time", "left_anti"), path
        )

    return process_batch


def with_cell_retraining(
    job: BatchJob, index_path: str, growth_factor: float = 4
) -> BatchJob:
    """Retrain the index that `job` writes as it grows, to keep approximate search effective.

    After each batch, cells are trained if the index has none, or if it has reached `growth_factor`
    times its vector count at the last training. This geometric schedule keeps the total retraining
    cost only slightly above that of the last run.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        job(batch_df, batch_id)
        index = VectorIndex.open(batch_df.sparkSession, index_path)
        trained_cells = index.trained_cells
        if (
            not trained_cells
            or index.cells.sizes.sum() >= growth_factor * trained_cells.sizes.sum()
        ):
            retrain(index)

    return process_batch


def sync_index(
    get_commits: CommitsProvider, index_path: str, encoder: Encoder = DEFAULT_ENCODER
) -> BatchJob:
    """Embed the wines that have a newer version in each batch and upsert them into the index.

    The patch is read back and verified before it is published. If verification fails, neither the
    index nor the checkpoint advances, and the batch is redelivered.
    """

    def process_batch(writes_df: DataFrame, batch_id: int) -> None:
        committed_df = timeline.filter_by_commits(writes_df, get_commits()).select(
            *TABLE_TYPES
        )
        if index := VectorIndex.find(writes_df.sparkSession, index_path):
            index.require_encoder(encoder)
            latest_df = filter_newer_records(
                committed_df, prefilter_stored_versions(committed_df, index.rows)
            )
        else:
            latest_df = latest_per_key(committed_df)
        observation = Observation()
        embedded_df = index_rows(latest_df, encoder).observe(
            observation, verification.digest()
        )

        def verify_digest(written_index: VectorIndex) -> None:
            (actual,) = (
                written_index.findable_changes().agg(verification.digest()).first()
            )
            if actual != (expected := observation.get["digest"]):
                raise VerificationFailed(
                    f"checks failed: wrote {expected}, but can find {actual}"
                )

        if index:
            index.replace(embedded_df, verify_digest)
        else:
            VectorIndex.create(
                index_path, embedded_df, encoder_name=encoder.name, check=verify_digest
            )

    return process_batch


def sync_commits(sync: IndexSync, wait_for_open: bool = True) -> BatchJob:
    """Sync through the latest completed commit in each batch of timeline rows, verifying by search.

    The sync starts from the table's bookmark and advances it, so `poll` sees the stream's progress
    and batch syncs can be interleaved with it. Commits are applied in full, and a batch behind the
    bookmark is a no-op. With `wait_for_open`, the sync stops before any in-flight commit.
    """

    def process_batch(commits_df: DataFrame, batch_id: int) -> None:
        end_commit = (
            timeline.completed(commits_df).agg(F.max("commit_time")).first()[0]
            or NO_COMMIT
        )
        if wait_for_open:
            end_commit = min(end_commit, sync.table.settled_commit())
        if end_commit > require_bookmark(sync.table):
            sync.run(end_commit, by_search=True)

    return process_batch


def upsert_writes(get_commits: CommitsProvider, table: KeyedTable) -> BatchJob:
    """Upsert each batch of committed writes into the keyed table."""

    def process_batch(writes_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            timeline.filter_by_commits(writes_df, get_commits()), defer_rewrite=True
        )

    return process_batch


def ingest_records(table: KeyedTable, counts_path: str) -> BatchJob:
    """Upsert each batch of CSV records as one commit, and store the kept and dropped counts.

    As in a batch load, `ts` is the load time. Conflicts between streamed records are resolved by
    export order, not arrival order: each wine's highest `record_id` so far is stored alongside the
    counts. Only wines that differ from the table are committed, so a replay commits nothing.
    """
    last_records_path = f"{counts_path}/last-records"

    def process_batch(records_df: DataFrame, batch_id: int) -> None:
        wines_df, n_read, n_dropped = reviews.clean_reviews_with_counts(records_df)
        if (last_records := Version.latest(table.spark, last_records_path)).number:
            wines_df = filter_newer_records(
                wines_df, prefilter_by_keys(last_records.rows, wines_df), ["record_id"]
            )
        wines_df = checkpoint_df(wines_df)
        if table.latest_commit() == NO_COMMIT:
            current_df = wines_df.limit(0).withColumnRenamed("record_id", "ts")
        else:
            current_df = table.snapshot_for(wines_df)
        merge_wines(wines_df, current_df, table)
        merge_into_table(wines_df.select(KEY, "record_id"), last_records_path, KEY)
        n_kept = n_read - n_dropped
        counts_df = create_small_df(
            table.spark, [(batch_id, n_kept, n_dropped)], INGEST_COUNTS_SCHEMA
        )
        merge_into_table(counts_df, counts_path, key="batch_id")
        logger.info(
            "batch %d: kept %d records and dropped %d", batch_id, n_kept, n_dropped
        )

    return process_batch


def patch_index(index_path: str, rejects_path: str) -> BatchJob:
    """Apply each batch of patches with precomputed embeddings to the index."""

    def process_batch(patches_df: DataFrame, batch_id: int) -> None:
        apply_patches(
            VectorIndex.open(patches_df.sparkSession, index_path),
            patches_df,
            rejects_path,
        )

    return process_batch


def count_backlog(
    get_commits: CommitsProvider, bookmark: str, seen_path: str, counts_path: str
) -> BatchJob:
    """After each batch, publish the backlog counts for every commit since the bookmark.

    Only the ids of those writes are stored, at `seen_path`, and each batch recounts only the wines
    it affects. Without a bookmark, the backlog is empty.
    """

    def process_batch(writes_df: DataFrame, batch_id: int) -> None:
        counts = Version.latest(writes_df.sparkSession, counts_path)
        is_pending = (col("commit_time") > bookmark) & lit(bookmark != NO_COMMIT)
        pending_df = timeline.filter_by_commits(
            writes_df.filter(is_pending), get_commits()
        )
        ids_df = pending_df.select(
            "write_id", KEY, "commit_time", lit(counts.number).alias("counted_in")
        )
        ids_df = checkpoint_df(ids_df.distinct())
        seen = Version.latest(writes_df.sparkSession, seen_path)
        # Writes that an interrupted attempt stored but did not count are treated as new.
        counted_df = prefilter_by_keys(seen.rows, ids_df) if seen.number else ids_df
        counted_df = checkpoint_df(counted_df.filter(col("counted_in") < counts.number))
        new_df = checkpoint_df(ids_df.join(counted_df, "write_id", "left_anti"))
        merge_into_table(new_df, seen_path, key="write_id")
        backlog_df = timeline.update_running_backlog(
            new_df, counted_df, counts.rows if counts.number else None
        )
        store_table(backlog_df, counts_path, key="commit_time")

    return process_batch


def answer_requests(index: VectorIndex, answers_path: str) -> BatchJob:
    """Search the index for each unanswered request and store the top hit."""

    def process_batch(requests_df: DataFrame, batch_id: int) -> None:
        queries_df = requests_df.selectExpr("request_id", "query_vector AS vector")
        queries_df = queries_df.dropDuplicates(["request_id"])
        answers = Version.latest(requests_df.sparkSession, answers_path)
        if answers.number:
            answered_df = prefilter_by_keys(answers.rows, requests_df, "request_id")
            queries_df = queries_df.join(answered_df, "request_id", "left_anti")
        hits_df = index.search(
            queries_df, 1, ("entry_id", KEY), tie_break=["entry_id"], recurring=True
        )
        merge_into_table(hits_df.drop("hit_rank"), answers_path, key="request_id")

    return process_batch
