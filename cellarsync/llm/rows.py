"""Small DataFrame helpers shared by the corpus jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from cellarsync.sources.inputs import input_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table_name))


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit("")).alias(col_name)


def content_key(id_col: Column, *content_cols: Column) -> Column:
    """Build a non-null join key that distinguishes rows with the same id by their content hash."""
    return struct(id_col.alias("id"), xxhash64(*content_cols).alias("content"))


def sample_by_hash(df: DataFrame, max_rows: int, *columns: str) -> DataFrame:
    """Deterministically sample up to `max_rows` rows, taking the smallest hashes of `columns`.

    Rows are prefiltered by a hash threshold; otherwise every task would send `max_rows` rows.
    """
    fraction = (1.5 * max_rows + 100) / max(1, df.count())
    row_hash = xxhash64(*columns)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def compute_group_offsets(
    df: DataFrame, group_col: str, size: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Compute `group_start`, the exclusive prefix sum of `size` ordered by `group_col`.

    The result is marked for broadcast, so `group_col` must be a partition id or a hash bucket: a
    column whose cardinality is set by the job rather than the data.
    """
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(group_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    group_sizes = df.groupBy(*within, group_col).agg(F.sum(size).alias("size"))
    group_start = coalesce(F.sum("size").over(preceding_window), lit(0)).alias(
        "group_start"
    )
    return broadcast(group_sizes.select(*within, group_col, group_start))
