import re

import numpy as np
import pytest

from cellarsync.errors import NotFoundError
from cellarsync.operators.filters import filters_column
from cellarsync.operators.search import knn_search, knn_search_sparse
from cellarsync.schemas import VECTOR_WIDTH
from cellarsync.sources.postings import search_postings, write_postings
from cellarsync.sources.vector_index import VectorIndex
from cellarsync.sources.versioned import read_table
from tests.support import assert_same_table, get_physical_plan, create_vector_df


def sparse_vectors(count: int, density: float, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    shape = count, VECTOR_WIDTH
    return rng.integers(-2, 3, shape) * (rng.random(shape) < density)


@pytest.fixture
def index(spark, tmp_path) -> VectorIndex:
    vectors = [*sparse_vectors(200, 0.1, seed=0), np.zeros(VECTOR_WIDTH)]
    index = VectorIndex.create(
        str(tmp_path), create_vector_df(spark, vectors, "wine_id")
    )
    write_postings(index)
    return index


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_postings_search_matches_exact_search_on_patched_index(request, index, session):
    spark = request.getfixturevalue(session)
    updates_df = create_vector_df(spark, sparse_vectors(20, 0.1, seed=1), "wine_id")
    patched_index = (
        VectorIndex.open(spark, index.path)
        .replace(updates_df)
        .delete(updates_df.limit(5))
    )
    queries_df = create_vector_df(spark, sparse_vectors(12, 0.02, seed=2), "query")
    expected = knn_search(patched_index.entries, queries_df, 10).toArrow()
    assert_same_table(
        search_postings(patched_index, queries_df, 10).toArrow(), expected
    )


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_postings_search_matches_exact_search_with_filters(request, tmp_path, session):
    spark = request.getfixturevalue(session)

    def create_wines_df(count: int, seed: int):
        return create_vector_df(
            spark, sparse_vectors(count, 0.1, seed), "wine_id"
        ).selectExpr(
            "*",
            f"string((wine_id + {seed}) % 3) AS country",
            "string(wine_id % 2) AS variety",
            "float(80 + wine_id % 20) AS points",
            "float(wine_id) AS price",
        )

    base_index = VectorIndex.create(str(tmp_path), create_wines_df(200, seed=0))
    write_postings(base_index)
    patched_index = base_index.replace(create_wines_df(20, seed=1))
    probes_df = create_vector_df(
        spark, sparse_vectors(12, 0.02, seed=2), "query"
    ).selectExpr(
        "*",
        "string(nullif(query % 5, 4)) AS country",
        "string(nullif(query % 3, 2)) AS variety",
        "double(80 + query) AS min_points",
        "double(nullif(query % 4, 0) * 30) AS max_price",
    )
    queries_df = probes_df.select("query", "vector", filters_column())
    expected = patched_index.search(queries_df, 10).toArrow()
    assert 0 < len(expected) < 120
    assert_same_table(
        search_postings(patched_index, queries_df, 10).toArrow(), expected
    )


def test_sparse_search_reads_only_nonzero_query_dimensions(spark, index):
    query_df = create_vector_df(spark, [np.isin(range(VECTOR_WIDTH), (3, 70))], "query")
    hits_df = knn_search_sparse(
        read_table(spark, f"{index.path}/postings"), index.entries, query_df, 3
    )
    (read_schema,) = re.findall("ReadSchema: (.*)", get_physical_plan(hits_df))
    assert read_schema == "struct<wine_id:bigint,length:double,at_3:float,at_70:float>"


def test_stale_postings_are_rejected_after_compaction(spark, index):
    query_df = create_vector_df(spark, sparse_vectors(1, 0.1, seed=3), "wine_id")
    with pytest.raises(NotFoundError):
        search_postings(index.replace(query_df).compact(), query_df, 1)
