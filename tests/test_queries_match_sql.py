"""Compare every query that has a deterministic result with its DuckDB reference SQL."""

import importlib.util

import pytest

from cellarsync.queries.catalog import QUERIES
from tests.support import assert_same_table, run_duckdb_sql


def get_reference_sql(query) -> str | None:
    """Look up the query's SQL by its uppercased name in the sibling `_sql` module, if any."""
    module_name = f"{query.__module__}_sql"
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERY_SQL_PAIRS = {
    name: (query, sql)
    for name, query in QUERIES.items()
    if (sql := get_reference_sql(query))
}
BOOKMARK_QUERIES = [
    "snapshot_at_bookmark",
    "incremental_pull",
    "change_diff",
    "upsert_commits",
    "log_compaction",
    "bookmark_read",
    "bookmark_write",
    "bookmark_history",
    "poll_pending",
    "sync_lag",
    "searches_while_behind",
    "embed_changed",
    "stale_entries",
    "index_audit",
    "sync_index",
    "sync_reusing_vectors",
    "sync_restart",
    "sync_verify_gate",
    "sync_verify_by_search",
    "search_before_after_sync",
    "single_table_migration",
    "stream_shared_bookmark",
    "stream_poll",
]
SIZE_LIMIT_QUERIES = [
    "upsert_commits",
    "index_lookup",
    "index_delete",
    "index_insert",
    "single_table_edit",
    "stale_search_hits",
    "sync_reusing_vectors",
    "sync_verify_by_search",
    "sync_equals_rebuild",
    "edit_and_sync",
    "end_to_end_run",
    "stream_sync",
    "stream_upsert",
    "stream_poll",
    "stream_index_patches",
]


def assert_query_matches_sql(spark, name: str, data_dir: str) -> int:
    query, statement = QUERY_SQL_PAIRS[name]
    result = query(spark, data_dir).toArrow()
    assert_same_table(result, run_duckdb_sql(statement, data_dir))
    return len(result)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert assert_query_matches_sql(spark, name, sample_dir) > 0


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert assert_query_matches_sql(spark, name, odd_dir) > 0


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", BOOKMARK_QUERIES)
def test_matches_sql_without_bookmark(spark, unsynced_dir, name):
    assert_query_matches_sql(spark, name, unsynced_dir)


@pytest.mark.parametrize("name", SIZE_LIMIT_QUERIES)
def test_matches_sql_above_all_size_limits(spark_at_scale, odd_dir, name):
    assert assert_query_matches_sql(spark_at_scale, name, odd_dir) > 0
