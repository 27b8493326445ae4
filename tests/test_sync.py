from dataclasses import replace

import pytest

from cellarsync.errors import (
    CommitConflict,
    EncoderMismatch,
    MissingBookmark,
    VerificationFailed,
)
from cellarsync.functions.encoders import DEFAULT_ENCODER
from cellarsync.operators.verification import compare_indexes, require_healthy
from cellarsync.plans import maintenance
from cellarsync.plans.edit import edit_and_sync
from cellarsync.plans.single_table import SearchableTable
from cellarsync.plans.sync import IndexSync, poll
from cellarsync.queries import sync as sync_queries
from cellarsync.queries.catalog import QUERIES
from cellarsync.schemas import INPUT_SCHEMAS
from cellarsync.session import create_small_df
from cellarsync.sources.keyed_table import KeyedTable
from cellarsync.sources.vector_index import VectorIndex
from cellarsync.sources.versioned import Version
from cellarsync.sources.write_log import WriteLog
from tests.encoders import ConstantEncoder, RecordingEncoder
from tests.support import corrupt_writes, texts_by_wine, wine, wines, write_input

TEXTS = {
    1: "ripe plum and oak",
    2: "lemon and wet slate",
    3: "tar and roses",
    4: "honeyed quince",
}


def built(spark, folder, approximate=False) -> IndexSync:
    table = KeyedTable(spark, str(folder / "table"))
    table.load(wines(spark, *(wine(*item) for item in TEXTS.items()), wine(5, None)))
    sync = IndexSync(table, str(folder / "index"))
    report = sync.build(approximate=approximate)
    assert (report.rows_embedded, report.index_rows, report.bookmark) == (
        4,
        4,
        table.bookmark(),
    )
    return sync


@pytest.fixture
def sync(spark, tmp_path) -> IndexSync:
    return built(spark, tmp_path)


def commit(sync: IndexSync, *rows: tuple) -> str:
    return sync.table.upsert(wines(sync.table.spark, *rows), defer_rewrite=True)


def pending(sync: IndexSync) -> int:
    return poll(sync.table).first().pending_rows


def assert_equals_rebuild(sync: IndexSync) -> None:
    require_healthy(compare_indexes(sync.index().entries, sync.rebuilt_entries()))


@pytest.mark.parametrize("approximate", [False, True])
def test_a_sync_embeds_and_writes_only_what_changed(spark, tmp_path, approximate):
    sync = built(spark, tmp_path, approximate)
    files = set(sync.index().entries.inputFiles())
    writes = (
        wine(1, "fig"),
        wine(2, None),
        wine(3, "late", ts=1),
        wine(5, ""),
        wine(6, "pear"),
    )
    stamp = commit(sync, *writes)
    assert pending(sync) == 4

    encoder = RecordingEncoder(tmp_path)
    assert replace(sync, encoder=encoder).run().size == 4
    assert encoder.texts() == ["", "fig", "pear"]
    assert files < set(sync.index().entries.inputFiles())
    assert (sync.table.bookmark(), pending(sync)) == (stamp, 0)
    assert_equals_rebuild(sync)


def test_unchanged_text_keeps_its_vector(sync, tmp_path):
    same_text = wine(1, TEXTS[1]), wine(2, TEXTS[2], price=9.0)
    commit(sync, *same_text, wine(3, "Tar"), wine(4, None), wine(6, "fig"))
    encoder = RecordingEncoder(tmp_path)
    batch = replace(sync, encoder=encoder).run(reuse_vectors=True)
    actions = dict(batch.rows.select("wine_id", "sync_action").collect())
    assert actions == {
        1: "skip",
        2: "update_fields",
        3: "reembed",
        4: "remove",
        6: "insert",
    }
    assert encoder.texts() == ["Tar", "fig"]
    assert_equals_rebuild(sync)


def test_without_changes_nothing_is_written(sync):
    before = sync.table.latest_commit(), sync.index().version.number
    assert sync.run().size == 0
    assert poll(sync.table).first().status == "in_sync"
    assert (sync.table.latest_commit(), sync.index().version.number) == before


def test_a_sync_needs_a_bookmark(spark, sync):
    sync.table.load(wines(spark, wine(1)))
    assert tuple(poll(sync.table).first()) == ("0", None, "no_bookmark")
    with pytest.raises(MissingBookmark):
        sync.run()


def test_a_sync_refuses_another_encoder(sync):
    with pytest.raises(EncoderMismatch):
        replace(sync, encoder=ConstantEncoder()).run()


@pytest.mark.parametrize(
    "change", [wine(1, "fig"), wine(1, None), wine(1, TEXTS[1], price=9.0), wine(6, "")]
)
def test_a_lost_index_write_holds_the_bookmark(sync, monkeypatch, change):
    commit(sync, change)
    monkeypatch.setattr(VectorIndex, "replace", lambda index, rows: index)
    with pytest.raises(VerificationFailed):
        sync.run()
    assert pending(sync) == 1


def test_a_stop_inside_the_index_write_is_repaired_by_the_next_run(sync, monkeypatch):
    def stop(draft):
        raise KeyboardInterrupt

    commit(sync, wine(1, "fig"), wine(2, None))
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(Version, "publish", stop)
        sync.run()
    assert texts_by_wine(sync.index().entries) == TEXTS
    assert sync.run().size == 2
    assert_equals_rebuild(sync)


def test_a_rewind_replays_without_doubling(sync):
    start = sync.table.bookmark()
    commit(sync, wine(1, "fig"), wine(6, "pear"))
    sync.run()
    sync.table.save_bookmark(start)
    assert sync.run().size == 2
    assert_equals_rebuild(sync)


def test_an_overtaken_sync_cannot_put_back_older_rows(sync):
    commit(sync, wine(1, "older"))
    slow = sync.pull(sync.table.bookmark())
    commit(sync, wine(1, "newer"))
    sync.run()
    with pytest.raises(CommitConflict):
        sync.apply(slow)
    assert texts_by_wine(sync.index().entries)[1] == "newer"


def test_a_commit_during_the_build_stays_pending(sync, monkeypatch):
    create = VectorIndex.create

    def create_after_a_commit(*args, **options):
        commit(sync, wine(1, "meanwhile"))
        return create(*args, **options)

    monkeypatch.setattr(VectorIndex, "create", create_after_a_commit)
    sync.build(approximate=False)
    assert (texts_by_wine(sync.index().entries), pending(sync)) == (TEXTS, 1)


def test_a_failed_build_keeps_index_and_bookmark(sync):
    bookmark = sync.table.bookmark()
    with pytest.raises(Exception, match="the encoder returned shape"):
        replace(sync, encoder=ConstantEncoder(width=383)).build(approximate=False)
    assert (texts_by_wine(sync.index().entries), sync.table.bookmark()) == (
        TEXTS,
        bookmark,
    )


def test_the_comparison_with_a_rebuild_finds_every_kind_of_drift(sync):
    entries = sync.index().entries
    drifted = entries.filter("wine_id != 1").union(entries.filter("wine_id = 2"))
    drifted = drifted.selectExpr(
        "* EXCEPT (vector)", "if(wine_id = 3, reverse(vector), vector) AS vector"
    )
    healthy = dict(compare_indexes(drifted, entries).collect())
    assert healthy == {1: False, 2: False, 3: False, 4: True}


@pytest.mark.parametrize(
    "probe, confirmed", [("green apple", True), ("tar roses", False)]
)
def test_an_edit_is_confirmed_only_if_its_probe_finds_it(spark, sync, probe, confirmed):
    edits = create_small_df(
        spark, [(1, 1, "crisp green apple", probe)], INPUT_SCHEMAS["wine_edits"]
    )
    report = edit_and_sync(sync, edits)
    (row,) = report.wines.collect()
    assert (row.display_id, row.ts, row.old_preview) == ("wine_1", 1100, TEXTS[1])
    assert (report.confirmed, row.healthy, pending(sync)) == (
        confirmed,
        confirmed,
        1 - confirmed,
    )


def test_a_log_commit_that_completes_late_is_not_missed(spark, tmp_path):
    stamps = [f"2026030100000000{number}" for number in range(3)]
    writes = [
        {
            "write_id": n,
            "commit_time": stamp,
            "wine_id": n,
            "description": "fig",
            "ts": 1,
        }
        for n, stamp in enumerate(stamps)
    ]

    def set_states(*states: str) -> None:
        commits = [
            {"commit_time": stamp, "commit_state": state, "write_kind": "upsert"}
            for stamp, state in zip(stamps, states)
        ]
        write_input(
            tmp_path / "timeline" / "writers.parquet", "commit_timeline", commits
        )

    write_input(tmp_path / "writes.parquet", "wine_writes", writes)
    log = WriteLog(spark, str(tmp_path / "writes.parquet"), str(tmp_path / "timeline"))
    sync = IndexSync(log, str(tmp_path / "index"))
    set_states("completed", "inflight", "completed")
    assert sync.build(approximate=False).bookmark == stamps[0]
    assert (sync.run().size, log.bookmark()) == (0, stamps[0])
    set_states("completed", "completed", "completed")
    assert sync.run().size == 2
    assert_equals_rebuild(sync)


@pytest.mark.parametrize(
    "column, value",
    [
        ("cell_id", "int(NULL)"),
        ("cell_id", "1 - cell_id"),
        ("cell_group", "cell_group + 1"),
    ],
)
def test_a_row_where_no_search_looks_first_holds_the_bookmark(
    spark, tmp_path, monkeypatch, column, value
):
    sync = built(spark, tmp_path, approximate=True)
    commit(sync, wine(1, "fig"))
    corrupt_writes(monkeypatch, column, value)
    with pytest.raises(VerificationFailed):
        sync.run()
    edits = create_small_df(
        spark, [(1, 1, "pear", "pear")], INPUT_SCHEMAS["wine_edits"]
    )
    assert not edit_and_sync(sync, edits).confirmed
    assert pending(sync) == 1


def test_a_search_does_not_confirm_a_row_that_it_cannot_reach(
    spark, tmp_path, monkeypatch
):
    sync = built(spark, tmp_path, approximate=True)
    commit(sync, wine(6, TEXTS[2]), wine(7, TEXTS[2]), wine(8, ""))
    batch = sync.pull(sync.table.bookmark())
    corrupt_writes(monkeypatch, "cell_id", "if(wine_id = 7, NULL, cell_id)")
    sync.apply(batch)
    assert sorted(sync.verify_by_search(batch).collect()) == [
        (6, 2, 0, True),
        (7, 2, 0, False),
    ]


def test_a_build_that_loses_a_row_publishes_nothing(sync, monkeypatch):
    commit(sync, wine(1, "fig"))
    corrupt_writes(monkeypatch, "removed", "wine_id = 2")
    with pytest.raises(
        VerificationFailed, match="embedded 4 rows, but the index has 3"
    ):
        sync.build(approximate=False)
    assert (texts_by_wine(sync.index().entries), pending(sync)) == (TEXTS, 1)


@pytest.mark.parametrize(
    "rewrite",
    [maintenance.retrain, lambda index: maintenance.reembed(index, DEFAULT_ENCODER)],
)
def test_a_rewrite_cannot_undo_a_sync_that_ran_meanwhile(sync, rewrite):
    opened = sync.index()
    commit(sync, wine(1, "fig"))
    sync.run()
    with pytest.raises(CommitConflict):
        rewrite(opened)
    assert_equals_rebuild(sync)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if query.__module__ == sync_queries.__name__
    ],
)
def test_every_sync_query_starts_by_learning_cells(spark, tiny_dir, monkeypatch, name):
    def stop(entries):
        raise KeyboardInterrupt

    monkeypatch.setattr("cellarsync.plans.sync.train_cells", stop)
    with pytest.raises(KeyboardInterrupt):
        QUERIES[name](spark, tiny_dir)


def test_a_migration_embeds_only_text_that_the_index_lacks(spark, sync, tmp_path):
    commit(sync, wine(1, TEXTS[1].upper()), wine(2, TEXTS[2], price=9.0), wine(3, None))
    encoder = RecordingEncoder(tmp_path)
    merged = SearchableTable(spark, str(tmp_path / "merged"), encoder)
    merged.migrate(sync.table.snapshot(), sync.index())
    sources = dict(merged.table.snapshot().select("wine_id", "vector_source").collect())
    assert sources == {1: "embedded", 2: "index", 3: "none", 4: "index", 5: "none"}
    assert encoder.texts() == [TEXTS[1].upper()]
    query = (
        sync.index().entries.filter("wine_id = 2").selectExpr("0 AS query", "vector")
    )
    assert merged.search(query, 1).select("wine_id", "price").collect() == [(2, 9.0)]
