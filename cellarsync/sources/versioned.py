"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes old files before the new ones are complete. Here every write goes
to a new directory, and a small numbered JSON commit file lists the directories in the table:

    <root>/commits/0000000007.json
    <root>/data/write=<stamp>-<id>/[<partition column>=<value>/]*.parquet
    <root>/patches/<stamp>-<id>/*.parquet

A job that fails before writing its commit file leaves the table unchanged, and readers get
snapshot isolation. Files are never deleted. A patch contains one new row per key; readers drop
superseded rows with an anti join (merge-on-read). Commits list directories, never individual files.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from functools import cached_property, lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, regexp_extract

from cellarsync.errors import CommitConflict, NotFoundError
from cellarsync.functions.stamps import next_commit_stamp
from cellarsync.operators.bitmaps import split_by_keys, anti_join_keys
from cellarsync.operators.keyed import MAX_BROADCAST_KEYS, latest_per_key
from cellarsync.schemas import KEY, NO_COMMIT
from cellarsync.session import create_small_df
from cellarsync.sources.files import Folder
from cellarsync.sources.layout import PartitionLayout

# Merge patches into one above this count, so reads do not slow down with every commit.
MAX_PATCHES = 32

# Compact patches once their keys are too many to broadcast and they exceed this fraction of the
# base row count. This bounds amortized write amplification to a few rows per changed row.
FOLD_SHARE = 0.2

# Scanning up to this many extra patch rows is cheaper than working out which patches to skip.
MAX_NEEDLESS_ROWS = 50_000

# Lookups fall back to a full scan when their keys span more than this many data files.
MAX_LOOKUP_FILES = 1000

# Spark's partition directory name for null values.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """Immutable snapshot of a table.

    `draft()` starts the next version. `overwritten`, `patched` and `folded` write files and return
    a draft that includes them, which can be read and validated before `publish()` commits it.
    """

    spark: SparkSession
    root: str
    number: int = 0
    stamp: str = NO_COMMIT
    layout: PartitionLayout = PartitionLayout()
    types: dict[str, str] = field(default_factory=dict)
    data: Sequence[str] = ()
    patches: Sequence[str] = ()
    patch_rows: int = 0
    notes: dict[str, str | int | None] = field(default_factory=dict)
    # This commit's operation: a full overwrite, or adding the patch at this path.
    is_overwrite: bool = False
    own_patch: str | None = None

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "Version":
        """Return the latest published version, or version 0 if there are no commits."""
        root = str(root).rstrip("/")
        number = _find_latest_commit(Folder(spark, f"{root}/commits"))
        return cls._load(spark, root, number) if number else cls(spark, root)

    @classmethod
    def _load(cls, spark: SparkSession, root: str, number: int) -> "Version":
        metadata = json.loads(
            Folder(spark, f"{root}/commits").read_bytes(_commit_file_name(number))
        )
        return cls(
            spark, root, layout=PartitionLayout(**metadata.pop("layout")), **metadata
        )

    def history(self) -> Iterator["Version"]:
        """Lazily yield this version and all earlier ones, newest first."""
        if self.number:
            yield self
        for number in range(self.number - 1, 0, -1):
            yield self._load(self.spark, self.root, number)

    def draft(self, **notes: str | int | None) -> "Version":
        """Start the next version with the same rows. Notes are inherited unless overridden."""
        return replace(
            self,
            number=self.number + 1,
            stamp=next_commit_stamp(self.stamp),
            notes=self.notes | notes,
            is_overwrite=False,
            own_patch=None,
        )

    def publish(self) -> "Version":
        """Commit this draft. Fails if another writer already committed the same version number."""
        metadata = {item.name: getattr(self, item.name) for item in fields(self)}
        del metadata["spark"], metadata["root"]
        content = json.dumps(metadata, indent=1, default=asdict).encode()
        commits_dir = Folder(self.spark, f"{self.root}/commits")
        if not commits_dir.create(_commit_file_name(self.number), content):
            raise CommitConflict(f"{self.root} already has a commit {self.number}")
        return self

    @cached_property
    def rows(self) -> DataFrame:
        """The base rows merged with the latest patch row for each patched key."""
        if not self.types:
            raise NotFoundError(f"nothing is stored at {self.root}")
        unpatched_df = self.unpatched(self._scan_data()).select(*self.types)
        if not self.patches:
            return unpatched_df
        return unpatched_df.union(self.current_patch_rows().select(*self.types))

    @property
    def own_rows(self) -> DataFrame:
        """The rows written by this commit."""
        if self.is_overwrite:
            return self.rows
        return self._scan_patches([self.own_patch] if self.own_patch else []).select(
            *self.types
        )

    def rows_for(self, lookup_df: DataFrame, key_count: int | None = None) -> DataFrame:
        """Return the rows whose key is in `lookup_df`. Pass `key_count` if known to skip a count.

        Only files containing matching rows are read in full.
        """
        key = self.layout.key
        keys_df = lookup_df.select(key)
        key_count = keys_df.count() if key_count is None else key_count
        prepare_keys = (
            broadcast if key_count <= MAX_BROADCAST_KEYS else DataFrame.distinct
        )
        pruned = replace(
            self, data=self._files_holding(prepare_keys(self.unpatched(keys_df)))
        )
        if self.patch_rows > key_count + MAX_NEEDLESS_ROWS:
            pruned = replace(
                pruned, patches=self._patches_deciding(prepare_keys(keys_df))
            )
        return pruned.rows.join(prepare_keys(keys_df), key, "left_semi").select(
            *self.types
        )

    def unpatched(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key does not appear in any patch."""
        if not self.patches:
            return df
        if self.patch_rows > MAX_BROADCAST_KEYS:
            return anti_join_keys(df, col(self.layout.key), self._patched_keys())
        return df.join(self._patched_keys(), self.layout.key, "left_anti")

    def current_patch_rows(self) -> DataFrame:
        """Return the latest patch row per key.

        Deduplicates with an anti join rather than a window to avoid shuffling the vectors.
        """
        patches_df = self._scan_patches(self.patches)
        if len(self.patches) == 1:
            return patches_df
        versions_df = self._patched_keys("changed_at").toDF("rival", "rival_changed_at")
        is_superseded = expr(
            f"{self.layout.key} = rival AND changed_at < rival_changed_at"
        )
        if self.patch_rows <= MAX_BROADCAST_KEYS:
            return patches_df.join(versions_df, is_superseded, "left_anti")
        duplicate_keys_df = (
            versions_df.groupBy("rival").count().filter("count > 1").select("rival")
        )
        duplicates_df, unique_df = split_by_keys(
            patches_df, col(self.layout.key), duplicate_keys_df
        )
        return unique_df.union(
            duplicates_df.join(versions_df, is_superseded, "left_anti")
        )

    def without_patches(self) -> "Version":
        """Return a view of the base data files only, including rows superseded by patches."""
        return replace(self, patches=(), patch_rows=0)

    def read_patches(self, patches: Sequence[str]) -> DataFrame:
        """Return the latest row per key in `patches`, with its commit timestamp as `changed_at`."""
        df = self._scan_patches(patches)
        return (
            latest_per_key(df, [self.layout.key], ["changed_at"])
            if len(patches) > 1
            else df
        )

    def overwritten(
        self, df: DataFrame, layout: PartitionLayout = PartitionLayout()
    ) -> "Version":
        """Write `df` and return a draft in which it replaces the table's data and schema."""
        empty_draft = replace(
            self, data=(), patches=(), patch_rows=0, is_overwrite=True
        )
        return replace(empty_draft, layout=layout, types=dict(df.dtypes))._appended(df)

    def patched(self, df: DataFrame) -> "Version":
        """Upsert `df` (one row per key) as a patch and return the resulting draft.

        Only `df` is written, unless the accumulated patches trigger compaction.
        """
        path, row_count = self._write_patch(
            df.withColumn("changed_at", lit(self.stamp))
        )
        if not row_count:
            return self
        draft = replace(
            self,
            patches=(*self.patches, path),
            patch_rows=self.patch_rows + row_count,
            own_patch=path,
        )
        if draft._is_due_for_folding():
            return draft.folded()
        if len(draft.patches) > MAX_PATCHES:
            merged_path, row_count = self._write_patch(
                draft.current_patch_rows().hint("rebalance")
            )
            return replace(draft, patches=(merged_path,), patch_rows=row_count)
        return draft

    def folded(self) -> "Version":
        """Compact patches into the data files, rewriting only partitions with a patched key."""
        if not self.patches:
            return self
        base_df = self._scan_data()
        affected_dirs = self._folders_of(
            base_df.join(self._patched_keys(), self.layout.key, "left_semi")
        )
        unaffected_dirs = sorted(self._folders_of(base_df) - affected_dirs)
        merged_df = replace(self, data=sorted(affected_dirs)).rows
        return replace(self.without_patches(), data=unaffected_dirs)._appended(
            merged_df
        )

    def _is_due_for_folding(self) -> bool:
        if self.patch_rows <= MAX_BROADCAST_KEYS:
            return False
        return self.patch_rows > FOLD_SHARE * self._scan_data().count()

    def _appended(self, df: DataFrame) -> "Version":
        path = f"data/write={self._new_name()}"
        self.layout.write(df, f"{self.root}/{path}")
        return replace(self, data=(*self.data, path))

    def _write_patch(self, df: DataFrame) -> tuple[str, int]:
        path = f"patches/{self._new_name()}"
        unpartitioned_layout = replace(self.layout, folder_column=None)
        unpartitioned_layout.write(
            df.select(*self.types, "changed_at"), f"{self.root}/{path}"
        )
        return path, self._scan_patches([path]).count()

    def _new_name(self) -> str:
        return f"{self.stamp}-{uuid.uuid4().hex[:12]}"

    def _folders_of(self, data: DataFrame) -> set[str]:
        path_parts = ["'data/write='", "write"]
        if column := self.layout.folder_column:
            path_parts += [
                f"'/{column}='",
                f"coalesce(string({column}), '{_NULL_FOLDER}')",
            ]
        return {
            row[0]
            for row in data.selectExpr(" || ".join(path_parts)).distinct().collect()
        }

    def _files_holding(self, keys_df: DataFrame) -> Sequence[str]:
        """Return paths covering all data files with these keys, scanning only the key column."""
        locations_df = self._scan_data().select(self.layout.key, "_metadata.file_path")
        files_df = (
            locations_df.join(keys_df, self.layout.key, "left_semi")
            .select("file_path")
            .distinct()
        )
        paths = [
            _to_relative_path(row.file_path)
            for row in files_df.take(MAX_LOOKUP_FILES + 1)
        ]
        return sorted(paths) if len(paths) <= MAX_LOOKUP_FILES else self.data

    def _patches_deciding(self, keys_df: DataFrame) -> list[str]:
        """Return the patches that contain the latest row for any of these keys."""
        key = self.layout.key
        patch_col = regexp_extract(
            "_metadata.file_path", "(patches/[^/]+)/[^/]+$", 1
        ).alias("patch")
        locations_df = self._scan_patches(self.patches).select(
            key, "changed_at", patch_col
        )
        latest_df = latest_per_key(
            locations_df.join(keys_df, key, "left_semi"), [key], ["changed_at"]
        )
        return sorted(
            row.patch for row in latest_df.select("patch").distinct().collect()
        )

    def _patched_keys(self, *extra_cols: str) -> DataFrame:
        keys_df = self._scan_patches(self.patches).select(self.layout.key, *extra_cols)
        return broadcast(keys_df) if self.patch_rows <= MAX_BROADCAST_KEYS else keys_df

    def _scan_data(self) -> DataFrame:
        schema = _to_ddl_schema(self.types | {"write": "string"})
        return _scan(self.spark, self.root, tuple(self.data), schema, base="data")

    def _scan_patches(self, patches: Sequence[str]) -> DataFrame:
        schema = _to_ddl_schema(self.types | {"changed_at": "string"})
        return _scan(self.spark, self.root, tuple(patches), schema).drop("_metadata")


def store_table(df: DataFrame, root: str, key: str = KEY) -> DataFrame:
    """Atomically overwrite the table at `root` with `df` and return the new snapshot."""
    draft = Version.latest(df.sparkSession, root).draft()
    return draft.overwritten(df, PartitionLayout(key)).publish().rows


def merge_into_table(df: DataFrame, root: str, key: str) -> DataFrame:
    """Idempotently upsert `df` (one row per key) into the table at `root`."""
    draft = Version.latest(df.sparkSession, root).draft()
    if not draft.types:
        return draft.overwritten(df, PartitionLayout(key)).publish().rows
    draft = draft.patched(df)
    return (draft.publish() if draft.own_patch else draft).rows


def read_table(spark: SparkSession, root: str) -> DataFrame:
    return Version.latest(spark, root).rows


@lru_cache(maxsize=16)
def _scan(
    spark: SparkSession,
    root: str,
    paths: tuple[str, ...],
    schema: str,
    base: str | None = None,
) -> DataFrame:
    """Read Parquet from `paths`. Files are immutable, so versions can share a cached listing."""
    if not paths:
        return create_small_df(
            spark, [], f"{schema}, _metadata struct<file_path: string>"
        )
    reader = spark.read.schema(schema)
    if base:
        reader = reader.option("basePath", f"{root}/{base}")
    return reader.parquet(*(f"{root}/{path}" for path in paths))


def _to_ddl_schema(types: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())


def _commit_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _find_latest_commit(commits_dir: Folder) -> int:
    """Find the latest commit number by exponential search.

    Commit numbers are contiguous, so no directory listing is needed.
    """

    def is_missing(number: int) -> bool:
        return not commits_dir.exists(_commit_file_name(number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def _to_relative_path(file_uri: str) -> str:
    return unquote(file_uri[file_uri.rindex("/data/write=") + 1 :])
