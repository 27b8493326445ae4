"""Source-of-truth table with one row per wine, partitioned by country."""

import itertools
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    substring,
    xxhash64,
)

from cellarsync.errors import (
    CommitConflict,
    NotFoundError,
    SchemaMismatchError,
    VerificationFailed,
)
from cellarsync.operators.keyed import (
    latest_per_key,
    filter_newer_records,
    prefilter_stored_versions,
)
from cellarsync.schemas import INPUT_SCHEMAS, KEY, NO_COMMIT, TABLE_TYPES, WINE_COLUMNS
from cellarsync.session import create_small_df
from cellarsync.sources.layout import PartitionLayout
from cellarsync.sources.versioned import Version

logger = logging.getLogger(__name__)

PARTITION_COLUMN = "country_folder"
REQUIRED_COLUMNS = (KEY, "ts")
MAX_COMMIT_ATTEMPTS = 20
COUNTRY_LAYOUT = PartitionLayout(KEY, PARTITION_COLUMN)

_COMMIT_FIELDS = (
    "number bigint, stamp string, is_overwrite boolean, "
    "notes struct<bookmark: string, bookmark_commit: bigint>"
)


def country_folder(country: Column) -> Column:
    """Return a readable, filesystem-safe partition value that is unique per country.

    The country is also stored as a data column, because directory names cannot distinguish null
    from an empty string and are case-insensitive on some filesystems.
    """
    slug = regexp_replace(substring(country, 1, 40), "[^A-Za-z0-9]+", "_")
    partition_value = concat(slug, lit("-"), F.hex(xxhash64(country)))
    return coalesce(partition_value, lit("none"))


@dataclass(frozen=True)
class KeyedTable:
    """Keyed table with atomic commits and optimistic concurrency control.

    On a commit conflict, the writer retries against the latest version. Commits therefore become
    visible in timestamp order, and reading from a bookmark never skips one.
    """

    spark: SparkSession
    path: str
    extra_types: Mapping[str, str] = field(default_factory=dict)
    layout: PartitionLayout = COUNTRY_LAYOUT

    def load(
        self,
        wines_df: DataFrame,
        expected_rows: int | None = None,
        constraint: str = "true",
    ) -> str:
        """Overwrite the table with `wines_df` (one row per wine) and return the commit timestamp.

        Clears the bookmark, since any index of the previous table must be rebuilt. If
        `expected_rows` is set, the new files are read back and published only if the row count
        matches and every row satisfies the SQL predicate `constraint`.
        """

        def build_draft(head: Version) -> Version:
            draft = head.draft(bookmark=None)
            draft = draft.overwritten(self._conform(wines_df, draft.stamp), self.layout)
            if expected_rows is not None:
                row_count, valid_count = draft.rows.selectExpr(
                    "count(*)", f"count_if({constraint})"
                ).first()
                if not row_count == valid_count == expected_rows:
                    message = f"wrote {row_count} rows to {self.path}, {valid_count} of them sound"
                    raise VerificationFailed(f"{message}, not {expected_rows}")
            return draft

        return self._commit(build_draft)

    def upsert(self, updates_df: DataFrame, defer_rewrite: bool = False) -> str | None:
        """Insert new wines and update those whose incoming version is newer than the stored one.

        By default, only partitions containing an updated wine are rewritten (copy-on-write). This
        also removes a wine from its old partition if its country changed. With `defer_rewrite`,
        only new and updated rows are written, and stale rows are filtered out on read until enough
        accumulate to trigger compaction (merge-on-read). This suits frequent small commits.

        Returns the commit timestamp, or None if no rows were inserted or updated.
        """

        def build_draft(head: Version) -> Version | None:
            draft = head.draft()
            incoming_df = self._conform(updates_df, draft.stamp)
            if not head.types:
                return draft.overwritten(latest_per_key(incoming_df), self.layout)
            draft = draft.patched(
                filter_newer_records(
                    incoming_df, prefilter_stored_versions(updates_df, head.rows)
                )
            )
            if not draft.own_patch:
                return None
            return draft if defer_rewrite else draft.folded()

        return self._commit(build_draft)

    def compact(self) -> str | None:
        """Merge deferred upserts into the data files without changing the table contents."""
        return self._commit(
            lambda head: head.draft().folded() if head.patches else None
        )

    def save_bookmark(self, bookmark: str) -> None:
        """Save the bookmark in a metadata-only commit. Pass an older timestamp to rewind."""
        self._commit(
            lambda head: head.draft(bookmark=bookmark, bookmark_commit=head.number + 1)
        )

    def bookmark(self) -> str:
        return self._head().notes.get("bookmark") or NO_COMMIT

    def latest_commit(self) -> str:
        return self._head().stamp

    def settled_commit(self) -> str:
        """Return the latest commit timestamp, since no earlier commit can still complete."""
        return self.latest_commit()

    def timeline(self) -> DataFrame:
        """Return one row per commit, with `bookmark` set only on commits that saved one."""
        head = self._head()
        if not head.number:
            return create_small_df(self.spark, [], INPUT_SCHEMAS["commit_timeline"])
        commits_df = self.spark.read.json(
            f"{head.root}/commits", _COMMIT_FIELDS, multiLine=True
        )
        return commits_df.selectExpr(
            "stamp AS commit_time",
            "'completed' AS commit_state",
            "if(is_overwrite, 'bulk_insert', 'upsert') AS write_kind",
            "if(notes.bookmark_commit = number, notes.bookmark, NULL) AS bookmark",
        )

    def snapshot(self, through: str | None = None) -> DataFrame:
        """Return the latest snapshot, or the snapshot as of commit `through` (inclusive)."""
        return self._as_of(through).rows.drop(PARTITION_COLUMN)

    def snapshot_for(self, keys_df: DataFrame, through: str | None = None) -> DataFrame:
        """Return the snapshot rows for `keys_df`, reading only the files that contain them."""
        return self._as_of(through).rows_for(keys_df).drop(PARTITION_COLUMN)

    def lookup(self, wine_id: int) -> DataFrame:
        return self.snapshot().filter(col(KEY) == wine_id)

    def of_country(self, country: str | None) -> DataFrame:
        """Return the wines for one country, using partition pruning to skip the others."""
        country_lit = lit(country).cast("string")
        partition_df = self._head().rows.filter(
            col(PARTITION_COLUMN) == country_folder(country_lit)
        )
        return partition_df.filter(country_lit.eqNullSafe(col("country"))).drop(
            PARTITION_COLUMN
        )

    def changes_since(self, bookmark: str, through: str | None = None) -> DataFrame:
        """Return the current records that were committed strictly after the bookmark.

        Each upsert stores its changed rows in its own patch directory, so only those are read.
        """
        end_version = self._as_of(through)
        new_versions = itertools.takewhile(
            lambda version: version.stamp > bookmark, end_version.history()
        )
        data_versions = [
            version
            for version in new_versions
            if version.is_overwrite or version.own_patch
        ]
        if any(version.is_overwrite for version in data_versions):
            changes_df = end_version.rows.withColumn(
                "changed_at", lit(data_versions[0].stamp)
            )
        else:
            changes_df = end_version.read_patches(
                [version.own_patch for version in data_versions]
            )
        return changes_df.drop(PARTITION_COLUMN)

    def _head(self) -> Version:
        return Version.latest(self.spark, self.path)

    def _as_of(self, through: str | None) -> Version:
        """Return the latest version at or before `through`, or an empty one if there is none."""
        head = self._head()
        if not head.types:
            raise NotFoundError(f"there is no table at {self.path}")
        versions = (
            version
            for version in head.history()
            if through is None or version.stamp <= through
        )
        return next(versions, Version(self.spark, head.root, types=head.types))

    def _commit(self, build_draft: Callable[[Version], Version | None]) -> str | None:
        for attempt in range(1, MAX_COMMIT_ATTEMPTS + 1):
            draft = build_draft(self._head())
            try:
                return draft.publish().stamp if draft else None
            except CommitConflict:
                logger.info(
                    "attempt %d to commit to %s lost a race", attempt, self.path
                )
        raise CommitConflict(
            f"gave up committing to {self.path} after {attempt} attempts"
        )

    def _conform(self, df: DataFrame, commit_time: str) -> DataFrame:
        """Validate the schema of `df`, then add the partition column and any missing metadata."""
        expected_types = TABLE_TYPES | dict(self.extra_types)
        defaults = {
            "commit_time": lit(commit_time),
            "write_id": xxhash64(*WINE_COLUMNS),
        }
        actual_types = {name: expected_types[name] for name in defaults} | dict(
            df.dtypes
        )
        mismatches = [
            f"{name} {dtype}"
            for name, dtype in expected_types.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"rows for {self.path} need the columns {', '.join(mismatches)}"
            )
        columns = {
            name: value for name, value in defaults.items() if name not in df.columns
        }
        for name in REQUIRED_COLUMNS:
            columns[name] = coalesce(
                name, raise_error(f"{name} is required in every row")
            )
        columns[PARTITION_COLUMN] = country_folder(col("country"))
        return df.withColumns(columns).select(*expected_types, PARTITION_COLUMN)
