import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cellarsync.errors import CommitConflict, NotFoundError
from cellarsync.sources import versioned
from cellarsync.sources.layout import PartitionLayout
from cellarsync.sources.versioned import (
    Version,
    merge_into_table,
    read_table,
    store_table,
)
from tests.support import get_physical_plan, texts_by_wine, wine, wines


@pytest.fixture
def root(spark, tmp_path) -> str:
    """Write a table of three wines, one per file, and return its path."""
    path = str(tmp_path / "a table")
    df = wines(spark, wine(1, "one"), wine(2, "two"), wine(3, "three"))
    store_table(df.repartitionByRange(3, "wine_id"), path)
    return path


def test_reading_missing_table_raises_not_found(spark, tmp_path):
    with pytest.raises(NotFoundError):
        read_table(spark, str(tmp_path))


def test_draft_is_visible_only_after_publish(spark, root):
    draft = Version.latest(spark, root).draft().patched(wines(spark, wine(2, "new")))
    assert texts_by_wine(draft.rows)[2] == "new"
    assert texts_by_wine(read_table(spark, root))[2] == "two"
    draft.publish()
    assert texts_by_wine(read_table(spark, root)) == {1: "one", 2: "new", 3: "three"}


def test_failed_overwrite_leaves_table_unchanged(spark, root):
    failing_df = wines(spark, wine(7)).selectExpr(
        "wine_id", "string(raise_error('lost')) AS description"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        store_table(failing_df, root)
    assert texts_by_wine(read_table(spark, root)) == {1: "one", 2: "two", 3: "three"}


def test_reader_keeps_snapshot_after_overwrite(spark, root):
    snapshot_df = read_table(spark, root)
    store_table(wines(spark, wine(9, "nine")), root)
    assert set(texts_by_wine(snapshot_df)) == {1, 2, 3}
    assert texts_by_wine(read_table(spark, root)) == {9: "nine"}


def test_second_concurrent_draft_raises_commit_conflict(spark, root):
    head = Version.latest(spark, root)
    first, second = (
        head.draft().patched(wines(spark, wine(1, text))) for text in ("won", "lost")
    )
    first.publish()
    with pytest.raises(CommitConflict):
        second.publish()
    assert texts_by_wine(read_table(spark, root))[1] == "won"


def test_compaction_rewrites_only_affected_partition_and_tracks_directories(
    spark, root
):
    rows = (
        wine(1, "one", country=None),
        wine(2, "two", country="A"),
        wine(3, "three", country="B"),
    )
    draft = Version.latest(spark, root).draft()
    head = draft.overwritten(
        wines(spark, *rows), PartitionLayout(folder_column="country")
    ).publish()
    compacted = (
        head.draft().patched(wines(spark, wine(2, "new"), wine(4, "four"))).folded()
    )
    assert not compacted.patches and not any(
        path.endswith(".parquet") for path in compacted.data
    )
    assert len(set(head.rows.inputFiles()) - set(compacted.rows.inputFiles())) == 1
    assert texts_by_wine(compacted.rows) == {1: "one", 2: "new", 3: "three", 4: "four"}


def test_latest_version_is_resolved_after_each_commit(spark, root):
    for expected_version in range(2, 20):
        assert Version.latest(spark, root).draft().publish().number == expected_version


def test_only_candidate_matches_are_shuffled_above_broadcast_threshold(
    spark_at_scale, root
):
    store_table(wines(spark_at_scale, *(wine(key, "old") for key in range(40))), root)
    merged_df = merge_into_table(wines(spark_at_scale, wine(1, "new")), root, "wine_id")
    assert texts_by_wine(merged_df) == dict.fromkeys(range(40), "old") | {1: "new"}
    plan = get_physical_plan(read_table(spark_at_scale, root))
    assert len(re.findall(r"\) Exchange\nInput.*description", plan)) == 1
    assert re.search(r"Exchange \(\d+\)\n.*BroadcastHashJoin LeftSemi", plan)


def test_lookup_reads_only_files_with_matching_keys(spark, root):
    draft = Version.latest(spark, root).draft().patched(wines(spark, wine(2, "new")))
    matched_df = draft.rows_for(wines(spark, wine(2), wine(3), wine(3), wine(8)))
    assert texts_by_wine(matched_df) == {2: "new", 3: "three"}
    assert sum("/data/" in path for path in matched_df.inputFiles()) == 1


def test_patches_too_large_to_broadcast_are_compacted(spark, root, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_BROADCAST_KEYS", 1)
    merge_into_table(wines(spark, wine(1, "a")), root, "wine_id")
    assert Version.latest(spark, root).patch_rows == 1
    merged_df = merge_into_table(
        wines(spark, wine(1, "b"), wine(2, "c")), root, "wine_id"
    )
    assert Version.latest(spark, root).patch_rows == 0
    assert texts_by_wine(merged_df) == {1: "b", 2: "c", 3: "three"}


def test_low_patch_ratio_does_not_rewrite_base_files(spark, root, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_BROADCAST_KEYS", 1)
    base_files = store_table(
        wines(spark, *(wine(key, "old") for key in range(40))), root
    ).inputFiles()
    merge_into_table(wines(spark, wine(1, "a"), wine(2, "a")), root, "wine_id")
    merged_df = merge_into_table(
        wines(spark, wine(2, "b"), wine(3, "b")), root, "wine_id"
    )
    assert set(base_files) < set(merged_df.inputFiles())
    assert texts_by_wine(merged_df) == dict.fromkeys(range(40), "old") | {
        1: "a",
        2: "b",
        3: "b",
    }

    matched_df = Version.latest(spark, root).rows_for(wines(spark, wine(1), wine(2)))
    assert texts_by_wine(matched_df) == {1: "a", 2: "b"}
    assert not set(base_files) & set(matched_df.inputFiles())


def test_lookup_reads_only_latest_patch_for_each_key(spark, root, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_NEEDLESS_ROWS", 0)
    for keys, text in (((1, 2), "a"), ((1, 2, 4), "b"), ((1, 4), "c"), ((4, 5), "d")):
        merge_into_table(
            wines(spark, *(wine(key, text) for key in keys)), root, "wine_id"
        )
    matched_df = Version.latest(spark, root).rows_for(
        wines(spark, wine(1), wine(2), wine(3))
    )
    assert texts_by_wine(matched_df) == {1: "c", 2: "b", 3: "three"}
    assert (
        len(
            {
                path.split("/")[-2]
                for path in matched_df.inputFiles()
                if "/patches/" in path
            }
        )
        == 2
    )


def test_merge_on_read_does_not_shuffle(spark, root):
    for text in ("a", "b", "c"):
        merged_df = merge_into_table(wines(spark, wine(1, text)), root, "wine_id")
    assert ") Exchange" not in get_physical_plan(merged_df)
    assert texts_by_wine(merged_df) == {1: "c", 2: "two", 3: "three"}


def test_patches_are_merged_when_count_exceeds_limit(spark, root, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PATCHES", 2)
    for wine_id, text in ((1, "a"), (2, "b"), (1, "c"), (2, "d")):
        merged_df = merge_into_table(wines(spark, wine(wine_id, text)), root, "wine_id")
    assert len(Version.latest(spark, root).patches) == 2
    assert texts_by_wine(merged_df) == {1: "c", 2: "d", 3: "three"}
