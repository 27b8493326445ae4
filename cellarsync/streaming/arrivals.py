"""Structured Streaming file source and backfill helpers for Parquet directories."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cellarsync.sources.files import Folder
from cellarsync.streaming.runner import BatchJob, Stream

# Streams checkpoint after each batch, so this bounds the input reprocessed after a restart.
MAX_BATCH_BYTES = 256 << 30

# By default, Spark silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

_FINISHED_MARKER = "finished"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files under `path` in batches of whole files up to `max_batch_bytes`."""
    reader = _create_stream_reader(spark, schema, max_batch_bytes)
    return reader.option("recursiveFileLookup", True).parquet(path)


def backfill(
    spark: SparkSession,
    path: str,
    schema: str,
    job: BatchJob,
    workspace: str,
    num_batches: int = 3,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> None:
    """Run a streaming job over every row of the Parquet table at `path`.

    Each batch reads whole files, up to the smaller of `max_batch_bytes` and the table size divided
    by `num_batches`. The table is streamed in place unless it has fewer than `num_batches` files,
    in which case it is split first. The checkpoint is stored in `workspace`, so a backfill
    interrupted at any point resumes on the next call.
    """
    source_df = spark.read.schema(schema).parquet(path)
    if len(source_df.inputFiles()) < num_batches:
        path = split_into_files(source_df, f"{workspace}/pieces", num_batches)
    batch_bytes = math.ceil(Folder(spark, path).total_bytes() / num_batches)
    stream_df = _create_stream_reader(
        spark, schema, min(max_batch_bytes, max(1, batch_bytes))
    ).parquet(path)
    Stream(stream_df, job, f"{workspace}/progress").drain()


def split_into_files(df: DataFrame, path: str, num_files: int = 3) -> str:
    """Write `df` as roughly `num_files` files in a subdirectory of `path` and return its path.

    Subsequent calls reuse the same subdirectory.
    """
    folder = Folder(df.sparkSession, path)
    if not folder.exists(_FINISHED_MARKER):
        attempt_id = uuid.uuid4().hex
        rows_per_file = math.ceil(df.count() / num_files)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            folder.path_of(attempt_id)
        )
        folder.create(_FINISHED_MARKER, attempt_id.encode())
    return folder.path_of(folder.read_bytes(_FINISHED_MARKER).decode())


def _create_stream_reader(
    spark: SparkSession, schema: StructType | str, max_bytes: int
) -> DataStreamReader:
    return spark.readStream.schema(schema).options(
        maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=max_bytes
    )
