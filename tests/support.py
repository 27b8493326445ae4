"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cellarsync.schemas import INPUT_SCHEMAS, VECTOR_WIDTH
from cellarsync.session import create_small_df
from cellarsync.sources.layout import PartitionLayout

WINE_SCHEMA = (
    "wine_id bigint, country string, variety string, points double, price double, "
    "description string, ts bigint"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "float": pa.float32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def write_input(path: Path, table_name: str, rows: list[dict]) -> None:
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for table_name in INPUT_SCHEMAS:
        write_input(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. NaNs compare equal."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = _row_counts(actual)
    expected_rows = _row_counts(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def _row_counts(table: pa.Table) -> Counter:
    return Counter(_to_comparable(list(row.values())) for row in table.to_pylist())


def _to_comparable(value):
    if isinstance(value, list):
        return tuple(map(_to_comparable, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def wine(
    wine_id, description="dry red", ts=100, country="Valdoria", price=20.0
) -> tuple:
    return wine_id, country, "Zelbalino", 90.0, price, description, ts


def wines(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_small_df(spark, rows, WINE_SCHEMA)


def texts_by_wine(df: DataFrame) -> dict:
    pairs = df.select("wine_id", "description").collect()
    assert len(dict(pairs)) == len(pairs), "a wine occurs twice"
    return dict(pairs)


def to_unit_vector(vector) -> np.ndarray | None:
    """Return the L2-normalized vector, or None if the vector is invalid or all zeros."""
    if vector is None or len(vector) != VECTOR_WIDTH:
        return None
    values = np.array(vector, dtype=np.float64)
    return (
        values / np.linalg.norm(values)
        if np.isfinite(values).all() and values.any()
        else None
    )


def clustered_vectors(count: int, clusters: int, seed: int = 0) -> np.ndarray:
    """Generate random vectors around centroids that do not depend on the seed."""
    centroids = np.random.default_rng(0).standard_normal((clusters, VECTOR_WIDTH))
    rng = np.random.default_rng(seed + 1)
    noise = 0.5 * rng.standard_normal((count, VECTOR_WIDTH))
    return (centroids[rng.integers(clusters, size=count)] + noise).astype(np.float32)


def create_vector_df(
    spark: SparkSession, vectors, id_column: str = "entry_id"
) -> DataFrame:
    rows = [(i, list(map(float, vector))) for i, vector in enumerate(vectors)]
    return create_small_df(spark, rows, f"{id_column} bigint, vector array<float>")


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without truncation."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def corrupt_writes(monkeypatch, column: str, value: str) -> None:
    """Patch subsequent writes to replace `column`, if present, with the SQL expression `value`."""
    original_write = PartitionLayout.write

    def write_corrupted(layout: PartitionLayout, df: DataFrame, path: str) -> None:
        has_column = column in df.columns
        original_write(
            layout, df.withColumn(column, expr(value)) if has_column else df, path
        )

    monkeypatch.setattr(PartitionLayout, "write", write_corrupted)
