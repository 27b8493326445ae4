"""Exact k-NN search by vector or text.

Results are ranked by cosine distance rounded to six decimals, with ties broken by lowest ID. Query
and index vectors are skipped if they are null, non-finite, all zero or of the wrong dimension.
"""

from pyspark.sql import DataFrame, SparkSession

from cellarsync.operators import audit
from cellarsync.operators.embedding import filter_indexable, with_vectors
from cellarsync.operators.search import knn_search
from cellarsync.plans.single_table import SearchableTable
from cellarsync.queries.common import (
    TOP_K,
    create_sync_with_index,
    load_text_probes,
    load_vector_probes,
)
from cellarsync.schemas import FIELDS, KEY, WINE_COLUMNS
from cellarsync.session import checkpoint_df, new_workspace
from cellarsync.sources.inputs import read_input
from cellarsync.sources.write_log import WriteLog


def nearest_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest index entry and its metadata for each probe vector."""
    entries = read_input(spark, data_dir, "index_entries")
    return knn_search(
        entries, load_vector_probes(spark, data_dir), 1, ["entry_id"]
    ).drop("hit_rank")


def vector_topk(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return the `k` nearest index entries for each probe vector.

    All probes share one scan. The result is the ground truth for evaluating approximate search.
    """
    entries = read_input(spark, data_dir, "index_entries").select(
        "entry_id", KEY, "vector"
    )
    return knn_search(entries, load_vector_probes(spark, data_dir), k, ["entry_id"])


def vector_topk_filtered(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Return the `k` nearest entries per probe, filtered by country, variety, points and price.

    Filters are applied before ranking, so non-matching entries do not use up any of the `k` hits.
    """
    entries = read_input(spark, data_dir, "index_entries").drop("description")
    probes = load_vector_probes(spark, data_dir, filtered=True)
    return knn_search(entries, probes, k, ["entry_id"]).drop(*FIELDS)


def text_search(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return the `k` wines whose current descriptions are most similar to each probe's text."""
    wines = filter_indexable(WriteLog.open(spark, data_dir).snapshot()).select(
        KEY, "description"
    )
    return knn_search(with_vectors(wines), load_text_probes(spark, data_dir), k)


def single_table_search(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Run filtered text searches on a keyed table that stores its own vectors.

    Without a separate index, no bookmark is needed and the vectors cannot go stale.
    """
    return _create_searchable_table(spark, data_dir).search(
        load_text_probes(spark, data_dir, filtered=True), k
    )


def single_table_edit(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Commit edits to a table that stores its own vectors, then search it without a sync."""
    table = _create_searchable_table(spark, data_dir)
    table.edit(read_input(spark, data_dir, "wine_edits"))
    return table.search(load_text_probes(spark, data_dir, filtered=True), k)


def single_table_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the index's vectors into the table, embedding only text missing from the index.

    The index is first built as of the bookmark, so the migration embeds only pending changes.
    """
    log = WriteLog.open(spark, data_dir)
    target = SearchableTable(spark, new_workspace(spark, "table"))
    target.migrate(log.snapshot(), create_sync_with_index(log, log.bookmark()).index())
    return target.table.snapshot().select(
        *WINE_COLUMNS, "ts", "vector", "vector_source"
    )


def stale_search_hits(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Label each probe's hits as fresh, stale or orphan against the table's current descriptions.

    This shows how much index drift affects user-facing search results.
    """
    entries = read_input(spark, data_dir, "index_entries").drop(*FIELDS)
    hits = checkpoint_df(
        knn_search(entries, load_vector_probes(spark, data_dir), k, ["entry_id"])
    )
    current_wines = WriteLog.open(spark, data_dir).snapshot_for(hits)
    return audit.with_freshness(hits, current_wines, spread_by="probe_id").drop(
        "description"
    )


def _create_searchable_table(spark: SparkSession, data_dir: str) -> SearchableTable:
    table = SearchableTable(spark, new_workspace(spark, "table"))
    table.load(WriteLog.open(spark, data_dir).snapshot())
    return table
