"""Shared helpers for loading query inputs and creating working copies of tables and indexes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cellarsync.operators.embedding import embed_text
from cellarsync.operators.filters import filters_column
from cellarsync.plans.sync import IndexSync
from cellarsync.session import new_workspace
from cellarsync.sources.inputs import read_input
from cellarsync.sources.keyed_table import KeyedTable
from cellarsync.sources.vector_index import VectorIndex
from cellarsync.sources.write_log import WriteLog

TOP_K = 10


def load_vector_probes(
    spark: SparkSession, data_dir: str, filtered: bool = False
) -> DataFrame:
    """Load `search_probes` as queries, using their precomputed vectors."""
    return _load_probes(spark, data_dir, col("query_vector"), filtered)


def load_text_probes(
    spark: SparkSession, data_dir: str, filtered: bool = False
) -> DataFrame:
    """Load `search_probes` as queries, embedding their query text."""
    return _load_probes(spark, data_dir, embed_text("query_text"), filtered)


def _load_probes(
    spark: SparkSession, data_dir: str, vector: Column, filtered: bool
) -> DataFrame:
    probes = read_input(spark, data_dir, "search_probes")
    queries = probes.select("probe_id", vector.alias("vector"), filters_column())
    return queries if filtered else queries.drop("filters")


def create_approximate_index(spark: SparkSession, data_dir: str) -> VectorIndex:
    """Build a new approximate index from `index_entries`."""
    entries = read_input(spark, data_dir, "index_entries")
    return VectorIndex.create_approximate(new_workspace(spark, "index"), entries)


def create_keyed_table(log: WriteLog, through: str | None = None) -> KeyedTable:
    """Create a keyed table from the log's latest snapshot, or its snapshot as of `through`."""
    table = KeyedTable(log.spark, new_workspace(log.spark, "table"))
    table.load(log.snapshot(through))
    return table


def create_sync(log: WriteLog) -> IndexSync:
    """Create a sync without building its index. Bookmarks are saved to a copy of the log."""
    workspace = new_workspace(log.spark, "sync")
    return IndexSync(log.copy_to(f"{workspace}/timeline"), f"{workspace}/index")


def create_sync_with_index(log: WriteLog, through: str) -> IndexSync:
    """Create a sync and build its index as of commit time `through`."""
    sync = create_sync(log)
    sync.build(through)
    return sync
