"""Partitioning and clustering for Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cellarsync.schemas import KEY

_WRITE_OPTIONS = {
    # Cap files at about 400 MB of vectors, because a lookup reads at least one whole file.
    "maxRecordsPerFile": "250000",
    # Vector values rarely repeat, so dictionary encoding only adds overhead.
    "parquet.enable.dictionary#vector.list.element": "false",
}

# Use small pages to limit read amplification when reading a single cluster of rows.
_CLUSTERED_WRITE_OPTIONS = _WRITE_OPTIONS | {"parquet.page.row.count.limit": "256"}


@dataclass(frozen=True)
class PartitionLayout:
    """A table's key, partition column (`folder_column`) and clustering column (`run_column`).

    Partitioned writes are range-partitioned by partition column and key, which splits skewed
    partitions evenly but makes Spark evaluate the input twice. If the skewed partitions are known,
    avoid this by setting `salt` to a SQL expression that spreads them across several tasks.
    """

    key: str = KEY
    folder_column: str | None = None
    run_column: str | None = None
    salt: str | None = None

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` as Parquet. If the layout needs a sort, include the key for faster lookups."""
        partition_cols = [self.folder_column] if self.folder_column else []
        cluster_cols = [self.run_column] if self.run_column else []
        if partition_cols or cluster_cols:
            df = self._gathered(df).sortWithinPartitions(
                *partition_cols, *cluster_cols, self.key
            )
        options = _CLUSTERED_WRITE_OPTIONS if cluster_cols else _WRITE_OPTIONS
        df.write.options(**options).partitionBy(*partition_cols).parquet(path)

    def _gathered(self, df: DataFrame) -> DataFrame:
        if not self.folder_column:
            return df
        if not self.salt:
            return df.repartitionByRange(self.folder_column, self.key)
        salted_df = df.withColumn("_salt", expr(self.salt))
        return salted_df.hint("rebalance", self.folder_column, "_salt").drop("_salt")
