"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from cellarsync.schemas import INPUT_SCHEMAS


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_as(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory using the declared schema of the input table `name`."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_as(spark, input_path(data_dir, name), name)
