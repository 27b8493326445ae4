"""Ingest the CSV review export into the keyed table.

A record is valid if it has an integer ID, a country and a description. Only the latest valid
record for each ID is loaded. Non-numeric points and prices become null.
"""

from pyspark.sql import DataFrame, SparkSession

from cellarsync.operators import reviews
from cellarsync.plans import ingest
from cellarsync.queries.common import create_keyed_table
from cellarsync.schemas import WINE_COLUMNS
from cellarsync.session import new_workspace
from cellarsync.sources.inputs import read_input
from cellarsync.sources.keyed_table import KeyedTable
from cellarsync.sources.write_log import WriteLog


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export into string columns, preserving embedded quotes, commas and line breaks.

    Values are not trimmed or cast, so the result shows the raw export data.
    """
    return reviews.parse_records(read_input(spark, data_dir, "review_csv"))


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's type from the full export and count values that would fail a numeric cast.

    Run this before loading a new export to detect changes in number formats.
    """
    return reviews.infer_types(csv_scan(spark, data_dir))


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into a new keyed table and return its snapshot.

    The table is partitioned by country and published only after a read-back completeness check.
    """
    table = KeyedTable(spark, new_workspace(spark, "table"))
    ingest.load_export(read_input(spark, data_dir, "review_csv"), table)
    return table.snapshot().select(*WINE_COLUMNS)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records and return them with their rejection reasons.

    Records are stored unchanged so that the producer can fix and resubmit them.
    """
    records = read_input(spark, data_dir, "review_csv")
    return ingest.quarantine_rejects(records, new_workspace(spark, "quarantine"))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's record count with its dropped, superseded and loaded counts.

    The three counts sum to the input count, confirming that no records were silently lost.
    """
    return reviews.count_outcomes_by_file(read_input(spark, data_dir, "review_csv"))


def export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into a copy of the current table and return the inserted or updated wines.

    Unchanged wines are not committed, so the next sync does not need to re-embed them.
    """
    table = create_keyed_table(WriteLog.open(spark, data_dir))
    return ingest.merge_export(read_input(spark, data_dir, "review_csv"), table).drop(
        "ts"
    )
