"""Recurring search batches must return the same hits without reshuffling the index."""

import re

import pytest

from cellarsync.operators import search
from cellarsync.queries.common import create_approximate_index, load_vector_probes
from cellarsync.session import checkpoint_df
from cellarsync.sources.vector_index import VectorIndex
from cellarsync.sources.versioned import merge_into_table, read_table
from cellarsync.streaming import jobs
from tests.support import (
    assert_same_table,
    clustered_vectors,
    get_physical_plan,
    create_vector_df,
)


def test_large_request_batches_do_not_shuffle_index(spark, tmp_path, monkeypatch):
    vectors, batches = clustered_vectors(200, 5), []
    entries_df = create_vector_df(spark, vectors).selectExpr(
        "*", "entry_id + 10 AS wine_id"
    )
    index = VectorIndex.create_approximate(f"{tmp_path}/index", entries_df)
    requests_df = create_vector_df(spark, vectors[:40], "request_id").toDF(
        "request_id", "query_vector"
    )

    def capture_and_merge(hits_df, root, key):
        batches.append(hits_df)
        merge_into_table(hits_df, root, key)

    monkeypatch.setattr(search, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(jobs, "merge_into_table", capture_and_merge)
    job = jobs.answer_requests(index, f"{tmp_path}/answers")
    job(requests_df.filter("request_id = 0"), 0)
    job(requests_df, 1)

    results = sorted(map(tuple, read_table(spark, f"{tmp_path}/answers").collect()))
    assert results == [(n, n, n + 10, 0.0) for n in range(40)]
    for hits_df in batches:
        exchanges = re.findall(r"\) Exchange\nInput.*", get_physical_plan(hits_df))
        assert exchanges and all("request_id" in exchange for exchange in exchanges)
    first_files, second_files = (sorted(hits_df.inputFiles()) for hits_df in batches)
    assert first_files and first_files == second_files
    assert not spark.catalog.listTables(pattern="cellarsync_*")


def test_hot_cells_are_split_across_tasks_without_changing_hits(spark, tmp_path):
    vectors = clustered_vectors(900, 12)
    vectors[::3] = vectors[0]
    index = VectorIndex.create_approximate(
        str(tmp_path), create_vector_df(spark, vectors, "wine_id")
    )
    queries_df = checkpoint_df(
        index.route(create_vector_df(spark, vectors[:150], "query"), 5, effort=2)
    )
    stored_tiles = search.store_tiles(index.entries, 5, tile_rows=30)

    assert len(stored_tiles.cogroups(queries_df, ["query"])) == 2
    hits_df = search.knn_join(index.entries, queries_df, 5, stored=stored_tiles)
    assert_same_table(
        hits_df.toArrow(), search.knn_search(index.entries, queries_df, 5).toArrow()
    )


@pytest.mark.parametrize("filtered", [False, True])
def test_recurring_search_matches_one_off_search(spark, odd_dir, monkeypatch, filtered):
    index = create_approximate_index(spark, odd_dir)
    probes_df = load_vector_probes(spark, odd_dir, filtered)
    expected = index.search(probes_df, 10, ["entry_id"], ["entry_id"]).toArrow()
    monkeypatch.setattr(search, "MAX_BROADCAST_BYTES", 0)
    hits_df = index.search(probes_df, 10, ["entry_id"], ["entry_id"], recurring=True)
    assert_same_table(hits_df.toArrow(), expected)
