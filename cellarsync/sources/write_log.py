"""Keyed table backed by a log of all writes and a timeline of commit states."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from cellarsync.errors import CellarSyncError
from cellarsync.functions.stamps import next_commit_stamp
from cellarsync.operators import timeline
from cellarsync.operators.keyed import (
    latest_per_key,
    prefilter_by_keys,
    prefilter_stored_versions,
)
from cellarsync.schemas import INPUT_SCHEMAS, KEY, NO_COMMIT, VERSION_ORDER
from cellarsync.session import create_small_df
from cellarsync.sources.files import Folder
from cellarsync.sources.inputs import input_path, read_as


@dataclass(frozen=True)
class WriteLog:
    spark: SparkSession
    writes_path: str
    timeline_path: str

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "WriteLog":
        return cls(
            spark,
            input_path(data_dir, "wine_writes"),
            input_path(data_dir, "commit_timeline"),
        )

    def copy_to(self, path: str) -> "WriteLog":
        """Return a copy with independent bookmarks. Writes are immutable, so files are shared."""
        self.timeline().write.parquet(path)
        return replace(self, timeline_path=path)

    def timeline(self) -> DataFrame:
        return read_as(self.spark, self.timeline_path, "commit_timeline")

    def commits(self) -> DataFrame:
        return timeline.completed(self.timeline())

    def all_writes(self) -> DataFrame:
        """Return all writes, regardless of commit state."""
        return read_as(self.spark, self.writes_path, "wine_writes")

    def writes(self, through: str | None = None) -> DataFrame:
        """Return writes from completed commits, up to and including the timestamp `through`."""
        writes_df = timeline.filter_by_commits(self.all_writes(), self.commits())
        return (
            writes_df
            if through is None
            else writes_df.filter(col("commit_time") <= through)
        )

    def snapshot(self, through: str | None = None) -> DataFrame:
        """Return the latest record for each wine, optionally as of the timestamp `through`."""
        return latest_per_key(self.writes(through))

    def snapshot_for(self, keys_df: DataFrame, through: str | None = None) -> DataFrame:
        """Return a partial snapshot covering at least `keys_df`. Cheap for small key sets."""
        return latest_per_key(prefilter_by_keys(self.writes(through), keys_df))

    def lookup(self, wine_id: int) -> DataFrame:
        versions_df = self.writes().filter(col(KEY) == wine_id)
        return versions_df.orderBy(*VERSION_ORDER, ascending=False).limit(1)

    def written_since(self, bookmark: str) -> DataFrame:
        """Return the key of every write after the bookmark, a cheap superset of changed keys."""
        return self.all_writes().filter(col("commit_time") > bookmark).select(KEY)

    def changes_since(self, bookmark: str, through: str | None = None) -> DataFrame:
        """Return the current records that were committed strictly after the bookmark.

        A late-arriving write is ignored if an earlier commit has a greater `ts`. Earlier commits
        must therefore be read, but only for the key, commit time and `ts` of writes that could
        supersede a recent one.
        """
        writes_df = self.writes(through)
        is_recent = col("commit_time") > bookmark
        earlier_df = prefilter_stored_versions(
            writes_df.filter(is_recent), writes_df.filter(~is_recent)
        )
        stored_ts_df = earlier_df.groupBy(KEY).agg(F.max("ts").alias("stored_ts"))
        return (
            latest_per_key(writes_df.filter(is_recent))
            .join(stored_ts_df, KEY, "left")
            .filter("stored_ts IS NULL OR ts >= stored_ts")
            .drop("stored_ts")
            .withColumn("changed_at", col("commit_time"))
        )

    def bookmark(self) -> str:
        """Return the most recently saved bookmark, which is not the maximum after a rewind."""
        return _get_latest_value(
            self.commits().filter("bookmark IS NOT NULL"), "bookmark"
        )

    def latest_commit(self) -> str:
        return _get_latest_value(self.commits(), "commit_time")

    def latest_data_commit(self) -> str:
        return _get_latest_value(self.writes(), "commit_time")

    def settled_commit(self) -> str:
        """Return the latest completed commit with no in-flight commit before it.

        With concurrent writers, sync only up to this timestamp. Otherwise, an earlier commit that
        completes after the bookmark has advanced past it would never be read.
        """
        commits_df = self.timeline()
        inflight_df = commits_df.filter("commit_state = 'inflight'")
        earliest_inflight = inflight_df.agg(F.min("commit_time")).first()[0]
        if earliest_inflight is not None:
            commits_df = commits_df.filter(col("commit_time") < earliest_inflight)
        return _get_latest_value(timeline.completed(commits_df), "commit_time")

    def save_bookmark(self, bookmark: str) -> None:
        """Save the bookmark as a completed, metadata-only commit at the end of the timeline."""
        if not Folder(self.spark, self.timeline_path).is_folder():
            raise CellarSyncError(
                f"{self.timeline_path} must be a folder to take a bookmark"
            )
        commit_time = next_commit_stamp(
            _get_latest_value(self.timeline(), "commit_time")
        )
        commit_rows = [(commit_time, "completed", "upsert", bookmark)]
        commit_df = create_small_df(
            self.spark, commit_rows, INPUT_SCHEMAS["commit_timeline"]
        )
        commit_df.write.mode("append").parquet(self.timeline_path)


def _get_latest_value(commits_df: DataFrame, column: str) -> str:
    row = commits_df.orderBy(desc("commit_time")).select(column).first()
    return row[0] if row else NO_COMMIT
