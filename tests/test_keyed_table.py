import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from cellarsync.errors import NotFoundError, SchemaMismatchError, VerificationFailed
from cellarsync.sources.keyed_table import KeyedTable
from cellarsync.sources.versioned import Version
from tests.odd_tables import COUNTRIES
from tests.support import texts_by_wine, wine, wines


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(spark, str(tmp_path / "table"))
    table.load(
        wines(
            spark, wine(1, "one"), wine(2, "two"), wine(3, "three", country="Brenmark")
        )
    )
    return table


def read_wines_by_partition(table: KeyedTable) -> dict[str, set]:
    """Return the wine IDs in each partition, reading the snapshot's files directly with PyArrow."""
    ids_by_partition = {}
    for uri in table.snapshot().inputFiles():
        path = Path(uri.removeprefix("file://"))
        ids = pq.ParquetFile(path).read()["wine_id"].to_pylist()
        ids_by_partition.setdefault(path.parent.name, set()).update(ids)
    return ids_by_partition


def test_table_is_partitioned_by_country(spark, table):
    countries = list(dict.fromkeys(COUNTRIES))
    table.load(
        wines(spark, *(wine(n, country=country) for n, country in enumerate(countries)))
    )
    assert len(read_wines_by_partition(table)) == len(countries)
    assert [
        row.country for row in table.snapshot().orderBy("wine_id").collect()
    ] == countries
    for country in (None, "", "Valdoria", "Côte d'Ulmer"):
        assert list(texts_by_wine(table.of_country(country))) == [
            countries.index(country)
        ]


def test_country_change_removes_row_from_old_partition(spark, table):
    target_partition_files = {
        uri for uri in table.snapshot().inputFiles() if "Brenmark" in uri
    }
    table.upsert(wines(spark, wine(1, "moved", country="Brenmark")))
    assert [ids for _, ids in sorted(read_wines_by_partition(table).items())] == [
        {1, 3},
        {2},
    ]
    assert target_partition_files < set(table.snapshot().inputFiles())


def test_deferred_rewrite_is_merged_on_read_and_applied_by_compaction(spark, table):
    table.upsert(wines(spark, wine(1, "moved", country="Brenmark")), defer_rewrite=True)
    assert texts_by_wine(table.of_country("Valdoria")) == {2: "two"}
    assert table.compact() and not table.compact()
    assert [ids for _, ids in sorted(read_wines_by_partition(table).items())] == [
        {1, 3},
        {2},
    ]


def test_upsert_ignores_late_writes_and_overwrites_on_equal_ts(spark, table):
    assert table.upsert(wines(spark, wine(1, "late", ts=99))) is None
    writes = wine(1, "late", ts=99), wine(2, "equal", ts=100), wine(4, "new", ts=1)
    table.upsert(wines(spark, *writes))
    assert texts_by_wine(table.snapshot()) == {
        1: "one",
        2: "equal",
        3: "three",
        4: "new",
    }


@pytest.mark.parametrize("row", [wine(None), wine(5, ts=None)])
def test_key_and_ts_are_required(spark, table, row):
    previous_commit = table.latest_commit()
    with pytest.raises(Exception, match="is required in every row"):
        table.upsert(wines(spark, wine(1, "changed"), row))
    assert table.latest_commit() == previous_commit


def test_upsert_rejects_schema_mismatch(spark, table):
    invalid_df = wines(spark, wine(1)).drop("variety").withColumn("price", lit("cheap"))
    with pytest.raises(SchemaMismatchError, match="variety string, price double"):
        table.upsert(invalid_df)


def test_load_with_row_count_mismatch_is_not_published(spark, table):
    with pytest.raises(VerificationFailed):
        table.load(wines(spark, wine(9)), expected_rows=2)
    assert set(texts_by_wine(table.snapshot())) == {1, 2, 3}


def test_write_interrupted_before_commit_leaves_snapshot_unchanged(
    spark, table, monkeypatch
):
    def interrupt_publish(draft):
        raise KeyboardInterrupt

    monkeypatch.setattr(Version, "publish", interrupt_publish)
    with pytest.raises(KeyboardInterrupt):
        table.upsert(wines(spark, wine(1, "changed")))
    assert texts_by_wine(table.snapshot()) == {1: "one", 2: "two", 3: "three"}


def test_bookmarks_are_metadata_only_commits(spark, table):
    load_commit = table.latest_commit()
    files = table.snapshot().inputFiles()
    assert table.bookmark() == "0"
    table.save_bookmark(load_commit)
    table.save_bookmark("20200101000000000")
    reopened = KeyedTable(spark, table.path)
    assert reopened.bookmark() == "20200101000000000"
    commits = reopened.timeline().orderBy("commit_time").collect()
    assert [commit.bookmark for commit in commits] == [
        None,
        load_commit,
        "20200101000000000",
    ]
    assert reopened.changes_since(load_commit).count() == 0
    assert reopened.snapshot().inputFiles() == files


def test_reload_resets_bookmark(spark, table):
    table.save_bookmark(table.latest_commit())
    table.load(wines(spark, wine(9)))
    assert table.bookmark() == "0"


def test_incremental_read_scans_only_patch_files(spark, table):
    load_commit = table.latest_commit()
    commit_time = table.upsert(wines(spark, wine(2, "changed")))
    changes_df = table.changes_since(load_commit)
    assert [(row.wine_id, row.changed_at) for row in changes_df.collect()] == [
        (2, commit_time)
    ]
    assert all("/patches/" in uri for uri in changes_df.inputFiles())
    assert table.changes_since("0").count() == 3


def test_reading_missing_table_raises_not_found(spark, tmp_path):
    with pytest.raises(NotFoundError):
        KeyedTable(spark, str(tmp_path / "nowhere")).snapshot()


def test_concurrent_upserts_all_commit(spark, table):
    def run_upsert(writer_id: int) -> str:
        df = wines(
            spark, wine(10 + writer_id), wine(1, f"by {writer_id}", ts=200 + writer_id)
        )
        return table.upsert(df, defer_rewrite=writer_id % 2 == 0)

    with ThreadPoolExecutor(3) as pool:
        assert len(set(pool.map(run_upsert, range(3)))) == 3
    texts = texts_by_wine(table.snapshot())
    assert (set(texts), texts[1]) == ({1, 2, 3, 10, 11, 12}, "by 2")


def test_random_upserts_match_reference_model(spark, tmp_path):
    rng = random.Random(3)
    table = KeyedTable(spark, str(tmp_path / "table"))
    model, snapshots = {}, {}
    for batch_id in range(6):
        keys = rng.sample(
            [(wine_id, ts) for wine_id in range(8) for ts in range(batch_id + 2)], 7
        )
        rows = [
            wine(key, f"{batch_id}/{ts}", ts, rng.choice(COUNTRIES)) for key, ts in keys
        ]
        commit_time = table.upsert(
            wines(spark, *rows), defer_rewrite=rng.random() < 0.6
        )
        for key, ts in sorted(keys):
            if key not in model or ts >= model[key][0]:
                model[key] = ts, f"{batch_id}/{ts}", commit_time
        snapshots[table.latest_commit()] = {
            key: text for key, (_, text, _) in model.items()
        }

    for commit_time, expected_snapshot in snapshots.items():
        assert texts_by_wine(table.snapshot(commit_time)) == expected_snapshot
        expected_changes = {
            key: text
            for key, (_, text, changed_at) in model.items()
            if changed_at > commit_time
        }
        assert texts_by_wine(table.changes_since(commit_time)) == expected_changes
