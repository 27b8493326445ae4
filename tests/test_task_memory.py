"""A Python worker's peak memory usage must not grow with the number of rows in its task."""

import sys
import tracemalloc
from functools import wraps
from inspect import isgeneratorfunction

import numpy as np
import pyarrow as pa
import pytest
from pyspark import AccumulatorParam, cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, lit

from cellarsync.functions.encoders import HashedEncoder
from cellarsync.functions.matrices import to_vectors, normalize_rows
from cellarsync.functions.pieces import iter_tables
from cellarsync.llm.settings import ARROW_BATCH_BYTES, ARROW_BATCH_BYTES_KEY
from cellarsync.operators.cells import (
    Cells,
    assign_cells,
    compute_centroids,
    with_centroid_distance,
)
from cellarsync.operators.embedding import with_vectors
from cellarsync.operators.search import knn_search
from cellarsync.operators.training import train_cells
from cellarsync.schemas import VECTOR_WIDTH
from tests.support import clustered_vectors, create_vector_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_ROWS = 30_000
VECTOR_BYTES = 4 * VECTOR_WIDTH * NUM_ROWS


class MaxAccumulatorParam(AccumulatorParam):
    def zero(self, value):
        return 0

    def addInPlace(self, left, right):
        return max(left, right)


@pytest.fixture
def session(spark):
    """Return a session that sends all rows of a task to Python in a single Arrow batch."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", NUM_ROWS)
    session.conf.set(ARROW_BATCH_BYTES_KEY, "1g")
    return session


@pytest.fixture
def entries(session):
    table = pa.table(
        {
            "wine_id": range(NUM_ROWS),
            "vector": to_vectors(clustered_vectors(NUM_ROWS, 20)),
        }
    )
    return session.createDataFrame(table).coalesce(1)


@pytest.fixture
def cells():
    centroids = normalize_rows(clustered_vectors(20, 20), np.float32)
    return Cells(centroids, np.arange(20) // 5, np.ones(20, int), np.zeros(20))


@pytest.fixture
def peak(spark, monkeypatch):
    """Track the peak Python and NumPy memory, in bytes, of any Arrow UDF or mapInArrow call."""
    peak_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())

    def trace_memory(func):
        def wrapper(*args):
            tracemalloc.start()
            result = func(*args)
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
            return result

        def generator_wrapper(batches):
            input_batches = list(batches)
            # PyArrow imports pandas on first array creation; exclude that from the measurement.
            pa.array([0])
            tracemalloc.start()
            yield from func(iter(input_batches))
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

        return wraps(func)(generator_wrapper if isgeneratorfunction(func) else wrapper)

    def traced_map_in_arrow(df, func, schema):
        def map_batches(batches):
            yield from func(batches)

        return original_map_in_arrow(df, trace_memory(map_batches), schema)

    df_class = type(spark.range(0))
    original_udf = arrow_udf
    original_map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda dtype: lambda func: original_udf(dtype)(trace_memory(func)),
    )
    monkeypatch.setattr(df_class, "mapInArrow", traced_map_in_arrow)
    return peak_bytes


def test_embedding_does_not_materialize_full_batch_of_vectors(session, peak):
    texts_df = session.range(0, NUM_ROWS, 1, 1).selectExpr(
        "'lot ' || id AS description"
    )
    assert with_vectors(texts_df).agg(count("vector")).first()[0] == NUM_ROWS
    assert 0 < peak.value < VECTOR_BYTES


def test_assign_cells_does_not_copy_full_batch(entries, cells, peak):
    assert assign_cells(entries, cells).agg(count("cell_id")).first()[0] == NUM_ROWS
    assert 0 < peak.value < VECTOR_BYTES


def test_assign_cells_limits_arrow_batch_size_by_default(spark, cells):
    session = spark.newSession()
    assign_cells(session.sql("SELECT array(1F) AS vector"), cells)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == str(ARROW_BATCH_BYTES)


def test_knn_search_does_not_copy_full_batch(session, entries, peak):
    queries_df = create_vector_df(
        session, clustered_vectors(NUM_ROWS, 20)[[0, NUM_ROWS // 2, -1]], "query"
    )
    hits = knn_search(entries, queries_df, 1).collect()
    assert {hit.query: hit.wine_id for hit in hits} == {
        0: 0,
        1: NUM_ROWS // 2,
        2: NUM_ROWS - 1,
    }
    assert 0 < peak.value < VECTOR_BYTES


def test_iter_tables_combines_small_batches_without_losing_rows():
    input_table = pa.table({"number": range(25)})
    tables = list(iter_tables(input_table.to_batches(4), 10))
    assert (
        list(map(len, tables)) == [12, 12, 1]
        and pa.concat_tables(tables) == input_table
    )


def test_long_texts_are_tokenized_incrementally():
    encode = HashedEncoder().load()
    texts = [f"lot {i} " + "dry red " * 4000 for i in range(300)]
    expected = np.vstack([encode([text]) for text in texts])
    tracemalloc.start()
    vectors = encode(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_array_equal(vectors, expected)
    assert peak_bytes < sum(map(len, texts))


def test_train_cells_does_not_copy_full_batch(session, entries, peak):
    session.conf.set("spark.sql.shuffle.partitions", 1)
    assert train_cells(entries).sizes.sum() == NUM_ROWS
    assert 0 < peak.value < VECTOR_BYTES


def test_centroid_distance_does_not_copy_full_batch(entries, peak):
    assigned_df = entries.withColumn("cell_id", lit(0))
    distances = (
        with_centroid_distance(assigned_df, compute_centroids(assigned_df, 1))
        .drop("vector")
        .toArrow()
    )
    unit_vectors = normalize_rows(clustered_vectors(NUM_ROWS, 20))
    expected = (
        1 - unit_vectors @ normalize_rows(unit_vectors.sum(axis=0, keepdims=True))[0]
    )
    np.testing.assert_allclose(
        distances.sort_by("wine_id")["centre_distance"], expected, atol=1e-6
    )
    assert 0 < peak.value < VECTOR_BYTES
