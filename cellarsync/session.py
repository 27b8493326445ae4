"""Spark session setup and helpers for storing intermediate results in the checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellarsync.errors import CellarSyncError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A megabyte of text is thousands of rows to embed, so coalesce partitions less aggressively.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A sync reruns the same few dozen plans; these settings reduce planning and codegen time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the project defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("cellarsync")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise CellarSyncError(
                f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cellarsync-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint `df` like `checkpoint_df` and also return aggregates computed in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(f"value_{i}") for i, aggregate in enumerate(aggregates))
    return checkpoint_df(df.observe(observation, *metrics)), list(
        observation.get.values()
    )


def write_bucketed(df: DataFrame, column: str, num_buckets: int) -> DataFrame:
    """Write `df` bucketed by `column` and read it back, so grouping by `column` avoids a shuffle.

    The files go in the checkpoint directory. Spark supports bucketing only for catalog tables,
    so a table is registered until the files have been opened.
    """
    spark = df.sparkSession
    table_name = f"cellarsync_{uuid.uuid4().hex}"
    num_buckets = max(
        1,
        min(num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))),
    )
    path = new_workspace(spark, "buckets")
    df.write.bucketBy(num_buckets, column).saveAsTable(
        table_name, format="parquet", path=path
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count that uses every core, allowing for dynamic allocation to scale up."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return max(cores, shuffle_partitions) if dynamic_allocation else cores


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few tuples, using Arrow to avoid a Python task per core."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
