"""Build a vector index from a keyed table and sync it at a cost proportional to the changes.

A sync pulls the rows committed after the bookmark, embeds them, patches the index, verifies the
write and only then advances the bookmark. If a run fails at any point, the next run recovers:
it pulls the same rows, and replacing a wine is idempotent.
"""

import logging
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from cellarsync.errors import MissingBookmark, VerificationFailed
from cellarsync.functions.encoders import DEFAULT_ENCODER, Encoder
from cellarsync.functions.vectors import is_usable
from cellarsync.operators import audit, verification
from cellarsync.operators.embedding import filter_indexable, embed_text, index_rows
from cellarsync.operators.training import train_cells
from cellarsync.schemas import KEY, NO_COMMIT, TABLE_TYPES
from cellarsync.session import checkpoint_with_metrics, checkpoint_df, create_small_df
from cellarsync.sources.vector_index import VectorIndex

logger = logging.getLogger(__name__)


class ChangeSource(Protocol):
    """The table interface required by a sync, implemented by `KeyedTable` and `WriteLog`."""

    spark: SparkSession

    def latest_commit(self) -> str: ...

    def settled_commit(self) -> str:
        """Return the latest commit time with no earlier commit still in flight."""

    def bookmark(self) -> str: ...

    def save_bookmark(self, bookmark: str) -> None: ...

    def snapshot(self, through: str | None = None) -> DataFrame: ...

    def changes_since(self, bookmark: str, through: str | None = None) -> DataFrame:
        """Return each changed row's current version, with `changed_at` as its commit time here."""


@dataclass(frozen=True)
class BuildReport:
    rows_embedded: int
    index_rows: int
    bookmark: str


@dataclass(frozen=True)
class SyncBatch:
    """The wines that changed after `bookmark`, as index rows embedded once and checkpointed.

    `index` is the version that was current before the pull. Writing against it makes the batch fail
    if a concurrent sync has committed first, instead of overwriting newer rows with stale ones.
    """

    bookmark: str
    next_bookmark: str
    size: int
    rows: DataFrame
    index: VectorIndex


@dataclass(frozen=True)
class IndexSync:
    """A stateless table-to-index sync. Every step reads the index and bookmark from storage."""

    table: ChangeSource
    index_path: str
    encoder: Encoder = DEFAULT_ENCODER

    def index(self) -> VectorIndex:
        index = VectorIndex.open(self.table.spark, self.index_path)
        index.require_encoder(self.encoder)
        return index

    def rebuilt_entries(self, through: str | None = None) -> DataFrame:
        """Return the entries that a full build from the table would write."""
        return index_rows(self._described_wines(through), self.encoder)

    def build(
        self, through: str | None = None, approximate: bool = True
    ) -> BuildReport:
        """Build a new index and then save its bookmark.

        The table is read as of `through`, which defaults to `settled_commit()`, so commits made
        during the build stay pending. `approximate` also clusters the entries into cells; without
        them every search is exact and scans all vectors. The index is published only if the entry
        count read back matches the number of rows embedded.
        """
        through = through or self.table.settled_commit()
        entries, (embedded_count,) = checkpoint_with_metrics(
            self.rebuilt_entries(through), count("*")
        )

        def validate_row_count(staged_index: VectorIndex) -> None:
            if (actual_count := staged_index.entries.count()) != embedded_count:
                raise VerificationFailed(
                    f"embedded {embedded_count} rows, but the index has {actual_count}"
                )

        cells = train_cells(entries) if approximate else None
        VectorIndex.create(
            self.index_path, entries, cells, self.encoder.name, validate_row_count
        )
        self.table.save_bookmark(through)
        report = BuildReport(embedded_count, embedded_count, through)
        logger.info("built %s: %s", self.index_path, report)
        return report

    def run(
        self,
        through: str | None = None,
        reuse_vectors: bool = False,
        by_search: bool = False,
    ) -> SyncBatch:
        """Sync one batch of changes from `pull`. Nothing is written if the batch is empty.

        With `by_search`, each changed text is also verified by an end-to-end search before the
        bookmark advances.
        """
        batch = self.pull(require_bookmark(self.table), through, reuse_vectors)
        if batch.size:
            self.apply(batch)
            checks = self.verify(batch)
            if by_search:
                checks = checks.union(
                    self.verify_by_search(batch).select(KEY, "healthy")
                )
            self.advance(batch, checks)
        logger.info(
            "synced %d wines; the bookmark is %s", batch.size, batch.next_bookmark
        )
        return batch

    def pull(
        self, bookmark: str, through: str | None = None, reuse_vectors: bool = False
    ) -> SyncBatch:
        """Fetch and embed the changes after `bookmark`, up to the commit `through`.

        `through` defaults to `settled_commit()`, so that the bookmark never skips an in-flight
        commit. With `reuse_vectors`, a wine whose indexed text is unchanged keeps its vector, and
        each row gets a `sync_action`. This adds an index lookup but avoids expensive model calls.
        """
        index = self.index()
        through = through or self.table.settled_commit()
        changes = self.table.changes_since(bookmark, through).select(
            *TABLE_TYPES, "changed_at"
        )
        if reuse_vectors:
            rows = self._reusing_vectors(checkpoint_df(changes), index)
        else:
            rows = index_rows(_repartition_evenly(changes), self.encoder)
        rows, (row_count, max_changed_at) = checkpoint_with_metrics(
            rows, count("*"), F.max("changed_at")
        )
        return SyncBatch(bookmark, max_changed_at or bookmark, row_count, rows, index)

    def apply(self, batch: SyncBatch) -> VectorIndex:
        rows = batch.rows
        if "sync_action" in rows.columns:
            rows = rows.filter("sync_action != 'skip'")
        return batch.index.replace(rows)

    def verify(self, batch: SyncBatch) -> DataFrame:
        """Check that each row of the batch is stored and reachable by a search for its text."""
        stored_entries = self.index().findable_entries_for(batch.rows, batch.size)
        return verification.check_changes(batch.rows, stored_entries)

    def verify_by_search(self, batch: SyncBatch) -> DataFrame:
        """Search the index for each changed text as a user would, at the default effort.

        Returns `top_wine_id`, its `distance`, and `healthy`, which is true if the wine itself is
        the top hit or ties with it.
        """
        index = self.index()
        queries = batch.rows.select(KEY, "vector").filter(is_usable())
        probes = checkpoint_df(index.route(queries, k=1))
        results = verification.check_self_retrieval(index.entries, probes)
        return probes.select(KEY).join(results, KEY, "left").fillna(False, "healthy")

    def advance(self, batch: SyncBatch, checks: DataFrame) -> None:
        """Advance the bookmark, or raise and leave it unchanged if any check fails."""
        verification.require_healthy(checks)
        if batch.size:
            self.table.save_bookmark(batch.next_bookmark)

    def try_advance(self, batch: SyncBatch, checks: DataFrame) -> bool:
        """Like `advance`, but log a warning and return False if a check fails."""
        try:
            self.advance(batch, checks)
        except VerificationFailed as error:
            logger.warning("the bookmark stays at %s: %s", batch.bookmark, error)
            return False
        return True

    def _described_wines(self, through: str | None) -> DataFrame:
        return filter_indexable(
            _repartition_evenly(self.table.snapshot(through).select(*TABLE_TYPES))
        )

    def _reusing_vectors(self, changes: DataFrame, index: VectorIndex) -> DataFrame:
        actions = audit.plan_sync_actions(changes, index.entries_for(changes))
        text_to_embed = expr(
            "if(sync_action IN ('insert', 'reembed'), description, NULL)"
        )
        reused_vector = expr(
            "if(sync_action IN ('update_fields', 'skip'), stored_vector, NULL)"
        )
        vector = coalesce(embed_text(text_to_embed, self.encoder), reused_vector)
        return actions.withColumn("vector", vector).drop("stored_vector")


def require_bookmark(table: ChangeSource) -> str:
    if (bookmark := table.bookmark()) == NO_COMMIT:
        raise MissingBookmark("the table has no bookmark; build the index first")
    return bookmark


def poll(table: ChangeSource) -> DataFrame:
    """Return one row with the bookmark, pending row count and sync status. Nothing is written."""
    bookmark = table.bookmark()
    if bookmark == NO_COMMIT:
        schema = "bookmark string, pending_rows bigint, status string"
        return create_small_df(table.spark, [(bookmark, None, "no_bookmark")], schema)
    return table.changes_since(bookmark).agg(
        lit(bookmark).alias("bookmark"),
        count("*").alias("pending_rows"),
        expr("if(count(*) = 0, 'in_sync', 'pending')").alias("status"),
    )


def _repartition_evenly(wines: DataFrame) -> DataFrame:
    """Repartition by key to balance partitions before embedding.

    Compressed text yields a few skewed input splits, and embedding makes each row ten times larger.
    Rows that come straight from a shuffle by key are not shuffled again.
    """
    return wines.repartition(KEY)
