"""Ingest CSV review exports into the keyed table."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cellarsync.operators import reviews, updates
from cellarsync.session import checkpoint_df
from cellarsync.sources.keyed_table import KeyedTable
from cellarsync.sources.versioned import store_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    records_read: int
    records_dropped: int
    records_superseded: int
    rows_kept: int
    commit_time: str


def load_export(
    records: DataFrame, table: KeyedTable, load_time: int | None = None
) -> IngestReport:
    """Overwrite the table with the exported wines in one commit, using the load time as `ts`.

    The existing table is replaced only if the row count read back matches the cleaned row count.
    """
    wines, read_count, dropped_count = reviews.clean_reviews_with_counts(records)
    row_count = wines.count()
    commit_time = table.load(
        wines.withColumn("ts", lit(_resolve_load_time(load_time)).cast("bigint")),
        row_count,
    )
    report = IngestReport(
        read_count,
        dropped_count,
        read_count - dropped_count - row_count,
        row_count,
        commit_time,
    )
    logger.info("loaded %s: %s", table.path, report)
    return report


def merge_export(
    records: DataFrame, table: KeyedTable, load_time: int | None = None
) -> DataFrame:
    """Upsert only the export's new or changed wines, so that the next sync stays small.

    Returns the rows that were committed.
    """
    return merge_wines(
        reviews.clean_reviews(records), table.snapshot(), table, load_time
    )


def merge_wines(
    wines: DataFrame,
    current: DataFrame,
    table: KeyedTable,
    load_time: int | None = None,
) -> DataFrame:
    """Upsert and return the rows of `wines` that differ from their `current` version in `table`."""
    changes = updates.detect_export_changes(
        wines, current, _resolve_load_time(load_time), list(table.extra_types)
    )
    changes = checkpoint_df(changes)
    table.upsert(changes, defer_rewrite=True)
    return changes


def quarantine_rejects(records: DataFrame, path: str) -> DataFrame:
    """Write rejected records to a quarantine table, so that they can be fixed and resubmitted."""
    return store_table(reviews.find_rejected_records(records), path, key="record_id")


def _resolve_load_time(load_time: int | None) -> int:
    return int(time.time()) if load_time is None else load_time
