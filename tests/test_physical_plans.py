"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from cellarsync.operators.filters import count_matches_by_cell
from cellarsync.plans.sync import IndexSync
from cellarsync.queries import embedding, index, ingest, search, table, timeline
from cellarsync.queries.common import load_vector_probes
from cellarsync.sources.inputs import read_input
from cellarsync.sources.write_log import WriteLog
from tests.support import get_physical_plan

LAZY_QUERIES = [
    ingest.ingest_counts,
    table.late_writes,
    table.change_diff,
    timeline.bookmark_history,
    timeline.sync_lag,
    timeline.sync_cost_by_day,
    timeline.backlog_estimate,
    timeline.searches_while_behind,
    index.stale_entries,
    search.vector_topk_filtered,
]


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, tiny_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoop", get_physical_plan(query(spark, tiny_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        table.snapshot_read,
        table.version_history,
        timeline.poll_pending,
        search.vector_topk,
    ],
)
def test_hot_keys_are_reduced_before_shuffle(spark, tiny_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, tiny_dir))
    )


def test_incremental_pull_reads_descriptions_only_after_bookmark(spark, tiny_dir):
    plan = get_physical_plan(table.incremental_pull(spark, tiny_dir))
    scans = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*)", plan)
    text_scan_filters = [
        filters for filters, columns in scans if "description" in columns
    ]
    assert (
        len(text_scan_filters) == 1
        and "GreaterThan(commit_time" in text_scan_filters[0]
    )
    (history_scan_filters,) = [
        filters for filters, _ in scans if "LessThanOrEqual(commit_time" in filters
    ]
    assert "GreaterThanOrEqual(ts" in history_scan_filters


@pytest.mark.parametrize(
    "query",
    [
        timeline.poll_pending,
        timeline.bookmark_history,
        table.country_moves,
        search.vector_topk,
    ],
)
def test_unused_description_column_is_pruned(spark, tiny_dir, query):
    assert not re.search(
        "ReadSchema: .*description", get_physical_plan(query(spark, tiny_dir))
    )


def test_point_lookup_pushes_down_key_filter(spark, tiny_dir):
    assert "EqualTo(wine_id,7)" in get_physical_plan(
        table.point_lookup(spark, tiny_dir, wine_id=7)
    )


def test_exact_search_does_not_shuffle_vectors(spark, tiny_dir):
    exchanges = re.findall(
        r"\) Exchange\nInput.*", get_physical_plan(search.vector_topk(spark, tiny_dir))
    )
    assert len(exchanges) == 1 and "vector" not in exchanges[0]


def test_index_rebuild_shuffles_log_once_before_embedding(spark, tiny_dir, tmp_path):
    entries_df = IndexSync(
        WriteLog.open(spark, tiny_dir), str(tmp_path)
    ).rebuilt_entries()
    exchanges = re.findall(r"\) Exchange\nInput.*", get_physical_plan(entries_df))
    assert len(exchanges) == 1 and "vector" not in exchanges[0]


def test_csv_records_are_parsed_once(spark, tiny_dir):
    assert (
        get_physical_plan(ingest.ingest_counts(spark, tiny_dir)).count("from_csv") == 1
    )


def test_embedding_udf_is_evaluated_once(spark, tiny_dir):
    assert (
        get_physical_plan(embedding.embed_queries(spark, tiny_dir)).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_filtered_search_shuffles_only_counts_by_filter_and_cell(spark, tiny_dir):
    entries_df = read_input(spark, tiny_dir, "index_entries").selectExpr(
        "*", "wine_id % 9 AS cell_id"
    )
    plan = get_physical_plan(
        count_matches_by_cell(
            entries_df, load_vector_probes(spark, tiny_dir, filtered=True)
        )
    )
    exchange_inputs = " ".join(re.findall(r"\) Exchange\nInput.*", plan))
    assert set(re.findall(r"(\w+)#", exchange_inputs)) == {
        "filters",
        "cell_id",
        "count",
        "buf",
    }
