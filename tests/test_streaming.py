import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import reverse

from cellarsync.operators.reviews import HEADER
from cellarsync.plans.ingest import load_export
from cellarsync.plans.maintenance import retrain
from cellarsync.queries import streams
from cellarsync.schemas import INPUT_SCHEMAS
from cellarsync.session import create_small_df
from cellarsync.sources.files import Folder
from cellarsync.sources.keyed_table import KeyedTable
from cellarsync.sources.layout import PartitionLayout
from cellarsync.sources.vector_index import VectorIndex
from cellarsync.sources.versioned import Version, read_table
from cellarsync.streaming import jobs
from cellarsync.streaming.arrivals import backfill, read_file_stream
from cellarsync.streaming.runner import Stream
from tests.encoders import RecordingEncoder
from tests.support import (
    clustered_vectors,
    corrupt_writes,
    texts_by_wine,
    create_vector_df,
    write_input,
)

COMMIT_TIMES = [f"2026030100000000{i}" for i in range(4)]


def write(write_id: int, wine_id: int, description: str | None, commit: int) -> dict:
    return {
        "write_id": write_id,
        "commit_time": COMMIT_TIMES[commit],
        "wine_id": wine_id,
        "description": description,
        "ts": commit,
    }


class FileStreamHarness:
    """An input directory and a file stream over it that is restarted on each `deliver` call."""

    def __init__(self, spark, base_dir, job, table="wine_writes"):
        self.folder = base_dir / "inbox"
        self.table = table
        self.folder.mkdir()
        stream_df = read_file_stream(spark, str(self.folder), INPUT_SCHEMAS[table])
        self.stream = Stream(stream_df, job, str(base_dir / "progress"))

    def put(self, *rows: dict) -> None:
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        write_input(self.folder / f".{filename}", self.table, list(rows))
        (self.folder / f".{filename}").rename(self.folder / filename)

    def deliver(self, *rows: dict) -> None:
        self.put(*rows)
        self.stream.drain()


@pytest.fixture
def commits(spark):
    return lambda: create_small_df(spark, zip(COMMIT_TIMES), "commit_time string")


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "target")


def test_late_writes_do_not_overwrite_or_restore_entries(
    spark, tmp_path, commits, path
):
    encoder = RecordingEncoder(tmp_path)
    harness = FileStreamHarness(
        spark, tmp_path, jobs.sync_index(commits, path, encoder)
    )
    newer_writes = write(1, 1, "newer", commit=2), write(2, 2, None, commit=2)
    harness.deliver(*newer_writes)
    harness.deliver(
        write(3, 1, "older", commit=1), write(4, 2, "older", commit=1), *newer_writes
    )
    harness.deliver()
    index = VectorIndex.open(spark, path)
    assert (texts_by_wine(index.entries), index.version.number) == ({1: "newer"}, 1)
    assert encoder.texts() == ["newer"]


def test_stream_trains_cells_and_retrains_after_index_growth(
    spark, tmp_path, commits, path
):
    harness = FileStreamHarness(
        spark, tmp_path, jobs.with_cell_retraining(jobs.sync_index(commits, path), path)
    )
    texts = {n: f"{'lime ' * n}chalk" for n in range(1, 21)}
    harness.deliver(write(0, 0, None, commit=2))
    training_sizes = []
    for wine_ids in (range(1, 6), range(6, 11), range(11, 21)):
        late_write = write(100 + wine_ids[0], 0, "older", commit=1)
        harness.deliver(
            late_write, *(write(n, n, texts[n], commit=1) for n in wine_ids)
        )
        training_sizes.append(VectorIndex.open(spark, path).trained_cells.sizes.sum())
    assert training_sizes == [5, 5, 20]
    assert texts_by_wine(VectorIndex.open(spark, path).entries) == texts


def test_batch_is_replayed_after_failed_verification(
    spark, tmp_path, commits, path, monkeypatch
):
    def write_corrupted(layout, df, target, original_write=PartitionLayout.write):
        original_write(layout, df.withColumn("vector", reverse("vector")), target)

    harness = FileStreamHarness(spark, tmp_path, jobs.sync_index(commits, path))
    harness.deliver(write(1, 1, "first", commit=0))
    with monkeypatch.context() as patcher:
        patcher.setattr(PartitionLayout, "write", write_corrupted)
        with pytest.raises(StreamingQueryException, match="checks failed"):
            harness.deliver(write(2, 1, "second", commit=1))
    assert texts_by_wine(VectorIndex.open(spark, path).entries) == {1: "first"}
    harness.stream.drain()
    assert texts_by_wine(VectorIndex.open(spark, path).entries) == {1: "second"}


def test_writes_are_buffered_until_commit_completes_or_fails(spark, tmp_path, path):
    commit_states = dict(zip(COMMIT_TIMES, ["completed", "inflight", "inflight"]))

    def get_timeline():
        return create_small_df(
            spark, commit_states.items(), "commit_time string, commit_state string"
        )

    table = KeyedTable(spark, path)
    buffer_path = f"{path}-held"
    upsert_job = jobs.upsert_writes(
        lambda: get_timeline().filter("commit_state = 'completed'"), table
    )
    harness = FileStreamHarness(
        spark,
        tmp_path,
        jobs.with_open_commit_buffering(upsert_job, get_timeline, buffer_path),
    )
    harness.deliver(*(write(i, i, "fig", commit=i) for i in range(4)))
    assert set(texts_by_wine(table.snapshot())) == {0}

    commit_states |= {COMMIT_TIMES[1]: "completed", COMMIT_TIMES[2]: "failed"}
    harness.deliver()
    assert set(texts_by_wine(table.snapshot())) == {0, 1}
    assert set(texts_by_wine(read_table(spark, buffer_path))) == {3}


def test_streamed_records_are_counted_once_per_batch(spark, path):
    # Synthetic test records.
    csv_lines = [HEADER, "1,Valdoria,old", "", "x,Valdoria,bad id", "1,Valdoria,new"]
    rows = [
        (line_number, "reviews.csv", line) for line_number, line in enumerate(csv_lines)
    ]
    job = jobs.ingest_records(KeyedTable(spark, path), f"{path}-counts")
    for batch_id, batch in ((0, rows[3:]), (1, rows[:3]), (1, rows[:3])):
        job(create_small_df(spark, batch, INPUT_SCHEMAS["review_csv"]), batch_id)
    assert texts_by_wine(KeyedTable(spark, path).snapshot()) == {1: "new"}
    counts = read_table(spark, f"{path}-counts").collect()
    assert sorted(map(tuple, counts)) == [(0, 1, 1), (1, 1, 0)]


def test_polling_stream_processes_new_files(spark, tmp_path, commits, path):
    table = KeyedTable(spark, path)
    harness = FileStreamHarness(spark, tmp_path, jobs.upsert_writes(commits, table))
    query = harness.stream.poll_every("100 milliseconds")
    try:
        for write_id, text in ((0, "first"), (1, "second"), (1, "second")):
            harness.put(write(write_id, 1, text, commit=write_id))
            query.processAllAvailable()
            assert texts_by_wine(table.snapshot()) == {1: text}
    finally:
        query.stop()
    assert table.timeline().count() == 2


def test_backlog_counts_are_published_per_batch_and_updated_for_late_data(
    spark, tmp_path, commits, path
):
    def read_counts() -> list[tuple]:
        return sorted(map(tuple, read_table(spark, path).collect()))

    harness = FileStreamHarness(
        spark,
        tmp_path,
        jobs.count_backlog(commits, COMMIT_TIMES[0], f"{path}-seen", path),
    )
    first_batch = (
        write(1, 1, "", commit=2),
        write(2, 2, "", commit=2),
        write(3, 3, "", commit=0),
    )
    harness.deliver(*first_batch)
    assert read_counts() == [(COMMIT_TIMES[2], 2, 2, 2)]
    harness.deliver(*first_batch, write(4, 1, "", commit=1), write(5, 1, "", commit=1))
    assert read_counts() == [(COMMIT_TIMES[1], 2, 1, 1), (COMMIT_TIMES[2], 2, 2, 2)]


def test_search_requests_are_deduplicated(spark, tmp_path, path):
    vectors = clustered_vectors(3, 3)
    entries_df = create_vector_df(spark, vectors).selectExpr(
        "*", "entry_id + 10 AS wine_id"
    )
    job = jobs.answer_requests(VectorIndex.create(f"{path}-index", entries_df), path)
    harness = FileStreamHarness(spark, tmp_path, job, "search_requests")
    requests = [
        {"request_id": n, "query_vector": vector}
        for n, vector in enumerate(vectors.tolist())
    ]
    harness.deliver(requests[0], requests[0], requests[1])
    harness.deliver(*requests)
    harness.deliver(*requests)
    results = sorted(map(tuple, read_table(spark, path).collect()))
    assert results == [(n, n, n + 10, 0.0) for n in range(3)]
    assert Version.latest(spark, path).number == 2


@pytest.mark.parametrize("files, n_batches", [(1, 3), (4, 4), (8, 4)])
def test_resumed_backfill_delivers_each_row_exactly_once(spark, path, files, n_batches):
    batches = []

    def collect_batch(df, batch_id):
        batches.append(df.collect())

    def fail_after_first_batch(df, batch_id):
        if batches:
            raise RuntimeError("stopped")
        collect_batch(df, batch_id)

    spark.range(0, 60, 1, files).write.parquet(f"{path}-table")
    with pytest.raises(StreamingQueryException, match="stopped"):
        backfill(spark, f"{path}-table", "id bigint", fail_after_first_batch, path)
    backfill(spark, f"{path}-table", "id bigint", collect_batch, path)
    assert len(batches) == n_batches
    assert sorted(row.id for batch in batches for row in batch) == list(range(60))


def test_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    counts = []
    harness = FileStreamHarness(
        spark, tmp_path, lambda df, _: counts.append(df.count())
    )
    harness.deliver(write(1, 1, "new", commit=1))
    harness.put(write(2, 2, "old", commit=0))
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(harness.folder / "1.parquet", (one_year_ago, one_year_ago))
    harness.stream.drain()
    assert counts == [1, 1]


@pytest.mark.parametrize("query", [streams.stream_index_patches, streams.stream_search])
def test_rerunning_query_in_same_workspace_is_idempotent(spark, odd_dir, path, query):
    first_df = query(spark, odd_dir, path)
    second_df = query(spark, odd_dir, path)
    assert sorted(second_df.inputFiles()) == sorted(first_df.inputFiles())


def stop(*args, **options):
    raise RuntimeError("stopped")


@pytest.mark.parametrize("step", [(Folder, "create"), (Stream, "drain")])
def test_backfill_recovers_from_failure_before_first_batch(
    spark, path, monkeypatch, step
):
    ids = []
    spark.range(0, 9, 1, 1).write.parquet(f"{path}-table")
    with monkeypatch.context() as patcher, pytest.raises(RuntimeError):
        patcher.setattr(*step, stop)
        backfill(spark, f"{path}-table", "id bigint", stop, path)
    backfill(
        spark,
        f"{path}-table",
        "id bigint",
        lambda df, _: ids.extend(df.collect()),
        path,
    )
    assert sorted(ids) == list(zip(range(9)))


def test_backfill_batches_respect_byte_limit(spark, path):
    batch_sizes, table_path = [], f"{path}-table"
    spark.range(0, 10, 1, 5).write.parquet(table_path)
    backfill(
        spark,
        table_path,
        "id bigint",
        lambda df, _: batch_sizes.append(df.count()),
        path,
        1,
        100,
    )
    assert batch_sizes == [2] * 5


def test_null_cell_id_fails_batch_without_advancing_checkpoint(
    spark, tmp_path, commits, path, monkeypatch
):
    harness = FileStreamHarness(spark, tmp_path, jobs.sync_index(commits, path))
    harness.deliver(write(1, 1, "first", commit=0))
    retrain(VectorIndex.open(spark, path))
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="checks"
    ):
        corrupt_writes(patcher, "cell_id", "int(NULL)")
        harness.deliver(
            write(2, 1, "second", commit=1), write(3, 2, "", 1), write(4, 3, None, 1)
        )
    harness.stream.drain()
    assert texts_by_wine(VectorIndex.open(spark, path).entries) == {1: "second", 2: ""}


def test_streamed_record_updates_loaded_table_exactly_once(spark, path, monkeypatch):
    def create_export_df(text: str):
        # Synthetic test record.
        return create_small_df(
            spark, [(1, "a.csv", f"7,Valdoria,{text}")], INPUT_SCHEMAS["review_csv"]
        )

    table = KeyedTable(spark, path)
    load_export(create_export_df("old"), table)
    job = jobs.ingest_records(table, f"{path}-counts")
    with monkeypatch.context() as patcher, pytest.raises(RuntimeError):
        patcher.setattr(jobs, "merge_into_table", stop)
        job(create_export_df("new"), 0)
    update_commit = table.latest_commit()
    for _ in range(2):
        job(create_export_df("new"), 0)
    (row,) = table.snapshot().collect()
    assert (row.description, table.latest_commit()) == ("new", update_commit)
    assert row.ts == pytest.approx(time.time(), abs=600)


def test_backlog_recovers_from_failure_between_storing_and_counting_writes(
    spark, commits, path, monkeypatch
):
    def create_batch_df(*writes: tuple):
        return create_small_df(
            spark, writes, "write_id bigint, wine_id bigint, commit_time string"
        )

    job = jobs.count_backlog(commits, COMMIT_TIMES[0], f"{path}-seen", path)
    job(create_batch_df((1, 1, COMMIT_TIMES[2])), 0)
    second_batch_df = create_batch_df((1, 1, COMMIT_TIMES[2]), (2, 1, COMMIT_TIMES[1]))
    with monkeypatch.context() as patcher, pytest.raises(RuntimeError):
        patcher.setattr(jobs, "store_table", stop)
        job(second_batch_df, 1)
    for _ in range(2):
        job(second_batch_df, 1)
    assert sorted(read_table(spark, path).collect()) == [
        (COMMIT_TIMES[1], 1, 1, 1),
        (COMMIT_TIMES[2], 1, 1, 1),
    ]
