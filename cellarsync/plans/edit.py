"""Commit description edits and sync them to the index."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cellarsync.operators import history, updates, verification
from cellarsync.operators.embedding import embed_text
from cellarsync.plans.sync import IndexSync, require_bookmark
from cellarsync.schemas import KEY
from cellarsync.session import checkpoint_df
from cellarsync.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class EditReport:
    """Result of an edit run. `wines` has each edited wine's old and new text and probe result."""

    wines: DataFrame
    confirmed: bool


def commit_edits(table: KeyedTable, edits: DataFrame) -> str | None:
    """Upsert the latest edit for each existing wine in one commit, and return the commit time."""
    edited_rows = checkpoint_df(
        updates.build_edited_rows(edits, table.snapshot_for(edits))
    )
    return table.upsert(edited_rows, defer_rewrite=True)


def edit_and_sync(sync: IndexSync, edits: DataFrame) -> EditReport:
    """Commit the edits to the sync's keyed table, sync, and search for each edit's `probe_text`.

    The bookmark advances only if every probe returns its own wine as the top hit. Otherwise the
    edits remain in the table and index but stay pending, so that an editor can review them before
    the next sync confirms them.
    """
    table = sync.table
    bookmark = require_bookmark(table)
    edits = checkpoint_df(updates.get_latest_edits(edits))
    original_rows = table.snapshot_for(edits)
    commit_edits(table, edits)

    batch = sync.pull(bookmark)
    index = sync.apply(batch)
    edited_rows = batch.rows.join(edits.select(KEY, "probe_text"), KEY)
    probes = edited_rows.filter("probe_text IS NOT NULL").select(
        KEY, embed_text("probe_text", sync.encoder).alias("vector")
    )
    results = checkpoint_df(
        verification.confirm_by_search(index.entries, checkpoint_df(probes))
    )
    confirmed = sync.try_advance(
        batch, sync.verify(batch).union(results.select(KEY, "healthy"))
    )

    diff = history.change_diff(edited_rows, original_rows)
    previews = diff.select(KEY, "display_id", "ts", "old_preview", "new_preview")
    return EditReport(previews.join(results, KEY, "left"), confirmed)
