"""Broadcast and join-based kNN search must return identical rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from cellarsync.functions.matrices import to_vectors, extract_usable_vectors
from cellarsync.functions.vectors import is_usable
from cellarsync.operators import search
from cellarsync.operators.cells import assign_cells
from cellarsync.operators.routing import route
from cellarsync.operators.search import knn_search, knn_join, knn_self_join
from cellarsync.operators.training import train_cells
from cellarsync.operators.verification import confirm_by_search
from cellarsync.queries import search_sql
from cellarsync.queries.common import load_vector_probes
from cellarsync.schemas import FIELDS, VECTOR_WIDTH
from cellarsync.session import checkpoint_df
from cellarsync.sources.inputs import read_input
from tests.support import (
    assert_same_table,
    clustered_vectors,
    get_physical_plan,
    run_duckdb_sql,
    to_unit_vector,
    create_vector_df,
)


@pytest.mark.parametrize(
    "filtered, statement",
    [(False, search_sql.VECTOR_TOPK), (True, search_sql.VECTOR_TOPK_FILTERED)],
    ids=["plain", "filtered"],
)
def test_knn_join_with_small_tiles_matches_sql(spark, odd_dir, filtered, statement):
    entries_df = read_input(spark, odd_dir, "index_entries").drop("description")
    probes_df = load_vector_probes(spark, odd_dir, filtered)
    hits_df = knn_join(entries_df, probes_df, 10, ["entry_id"], tile_rows=7).drop(
        *FIELDS
    )
    assert_same_table(hits_df.toArrow(), run_duckdb_sql(statement, odd_dir))


def test_search_falls_back_to_join_above_broadcast_limit(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(search, "MAX_BROADCAST_BYTES", 3 * 4 * VECTOR_WIDTH)
    entries_df = read_input(spark, odd_dir, "index_entries").select(
        "entry_id", "wine_id", "vector"
    )
    hits_df = knn_search(
        entries_df, load_vector_probes(spark, odd_dir), 10, ["entry_id"]
    )
    assert "CoGroups" in get_physical_plan(hits_df)
    assert_same_table(
        hits_df.toArrow(), run_duckdb_sql(search_sql.VECTOR_TOPK, odd_dir)
    )


def test_knn_join_matches_broadcast_search_with_many_duplicate_vectors(spark):
    vectors = clustered_vectors(1500, 12)
    vectors[::3] = vectors[0]
    vectors_df = create_vector_df(spark, vectors)
    cells = train_cells(vectors_df)
    entries_df = checkpoint_df(assign_cells(vectors_df, cells))
    queries_df = checkpoint_df(
        route(create_vector_df(spark, vectors[:300], "query"), cells, 5, effort=2)
    )

    join_hits = knn_join(
        entries_df, queries_df, 5, ["entry_id"], tile_rows=40
    ).toArrow()
    assert_same_table(
        join_hits, knn_search(entries_df, queries_df, 5, ["entry_id"]).toArrow()
    )
    duplicate_hit_ids = [
        row["entry_id"] for row in join_hits.to_pylist() if row["query"] == 297
    ]
    assert sorted(duplicate_hit_ids) == [0, 3, 6, 9, 12]


def test_self_join_excludes_self_matches_among_duplicate_vectors(spark):
    wines_df = create_vector_df(
        spark, np.repeat(clustered_vectors(1, 1), 100, axis=0), "wine_id"
    )
    hits_df = knn_self_join(checkpoint_df(route(wines_df, train_cells(wines_df), 3)), 2)
    ranked_hits = hits_df.orderBy("wine_id", "hit_rank").collect()
    assert [row.similar_wine_id for row in ranked_hits] == [1, 2, 0, 2, *[0, 1] * 98]


def test_probe_is_unhealthy_only_if_another_wine_is_strictly_nearer(spark):
    first_vector, second_vector = clustered_vectors(2, 2)
    entries_df = create_vector_df(
        spark, [first_vector, first_vector, second_vector], "wine_id"
    )
    probes_df = create_vector_df(spark, [first_vector] * 4, "wine_id")
    results = confirm_by_search(entries_df, probes_df).orderBy("wine_id").collect()
    actual = [(row.top_wine_id, row.healthy) for row in results]
    assert actual == [(0, True), (1, True), (0, False), (0, False)]


def test_spark_and_arrow_vector_validation_agree(spark, odd_dir):
    patches_df = read_input(spark, odd_dir, "index_patches")
    table = patches_df.select("vector", is_usable().alias("usable")).toArrow()
    expected = [
        to_unit_vector(vector) is not None for vector in table["vector"].to_pylist()
    ]
    usable_indices, _ = extract_usable_vectors(table["vector"])
    assert table["usable"].to_pylist() == expected
    assert usable_indices.tolist() == np.flatnonzero(expected).tolist()
    assert extract_usable_vectors(pa.array([], table["vector"].type))[0].size == 0


def test_search_returns_no_rows_when_filter_matches_nothing(spark, odd_dir):
    entries_df = read_input(spark, odd_dir, "index_entries")
    no_match_filter = col("filters").withField("country", lit("Nowhere"))
    probes_df = load_vector_probes(spark, odd_dir, filtered=True).withColumn(
        "filters", no_match_filter
    )
    assert knn_search(entries_df, probes_df, 10, ["entry_id"]).collect() == []


def test_task_keeps_only_top_k_across_batches():
    vectors = to_vectors(clustered_vectors(60, 3))
    entries = pa.table({"entry_id": range(60), "vector": vectors})
    queries = pa.table({"query": [7, 8], "vector": vectors[:2]})
    ranking = search._Ranking(4, ("entry_id",), ("query",), ("entry_id",))
    multi_batch_hits, single_batch_hits = (
        pa.Table.from_batches(
            ranking.running_best(entries.to_batches(batch_size), queries)
        )
        for batch_size in (5, 60)
    )
    assert len(multi_batch_hits) == 8 and multi_batch_hits == single_batch_hits
