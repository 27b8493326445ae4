import pytest

from cellarsync import cli
from cellarsync.operators.reviews import HEADER
from cellarsync.queries import streams_sql
from cellarsync.sources.vector_index import VectorIndex
from tests.support import read_rows, run_duckdb_sql, write_input

# Synthetic reviews for testing.
EXPORT_CSV = f"""{HEADER}
0,Valdoria,"A dark red, all damson and cedar.",,90,25,,Zelbalino,
1,Brenmark,"A sweet amber with honey
and dried apricot.",,88,N/A,,Dreorlet,
oops,Brenmark,This one has no id.,,85,12,,Dreorlet,
"""


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)

    def run_cli(*args, status: int = 0) -> str:
        assert cli.main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_end_to_end_from_csv_to_synced_index(run, tmp_path):
    (tmp_path / "reviews.csv").write_text(EXPORT_CSV)
    input_args = "--input", tmp_path / "reviews.csv"
    table_args = ("--table", tmp_path / "table")
    index_args = ("--index", tmp_path / "index")

    ingest_output = run(
        "ingest", *input_args, *table_args, "--quarantine", tmp_path / "rejects"
    )
    assert (
        "read 3 records, dropped 1" in ingest_output and "set aside 1" in ingest_output
    )
    assert "build the index first" in run("poll", *table_args, status=1)
    bookmark = run("build", *table_args, *index_args).split()[-1]

    edit_args = "--set", 0, "A taut white with lime and chalk."
    assert "A dark red" in run(
        "edit", *table_args, *index_args, *edit_args, "--probe", "lime chalk"
    )
    assert run("poll", *table_args).startswith("in_sync: 0")
    assert "A taut white" in run("lookup", *table_args, 0)
    assert "A taut white" in run("lookup", *index_args, 0)
    assert "A taut white" in run("search", *index_args, "lime", "-k", 1)
    assert "A sweet amber" in run(
        "search", *index_args, "lime", "-k", 1, "--country", "Brenmark"
    )

    run("rewind", *table_args, bookmark)
    assert "1 wrong_text" in run("audit", *table_args, *index_args, status=1)
    assert "committed 1" in run("ingest", *input_args, *table_args, "--merge")
    assert run("poll", *table_args).startswith("pending: 1")
    assert "synced 1 wines" in run("sync", *table_args, *index_args, "--reuse-vectors")
    assert "folded 2" in run("compact", *index_args)
    assert "folded 2" in run("compact", *table_args)
    assert "embedded 2" in run("reembed", *index_args)
    assert "learnt 2 cells" in run("retrain", *index_args)
    assert "matches the table" in run("audit", *table_args, *index_args)
    assert "A dark red" in run("search", *index_args, "damson", "-k", 1)
    run("invert", *index_args)
    assert "A dark red" in run("search", *index_args, "damson", "-k", 1)
    assert "bulk_insert" in run("log", *table_args)
    run("log", *table_args, "--output", tmp_path / "log.parquet")
    assert bookmark in {row["bookmark"] for row in read_rows(tmp_path, "log")}
    assert "index|    2" in run(
        "migrate", *table_args, *index_args, "--target", tmp_path / "merged"
    )


def test_write_log_supports_poll_but_rejects_ingest_and_rewind(run, odd_dir):
    assert run("poll", "--table", odd_dir).startswith("pending")
    export_path = f"{odd_dir}/review_csv.parquet"
    assert "needs a keyed table" in run(
        "ingest", "--input", export_path, "--table", odd_dir, status=1
    )
    assert "must be a folder" in run("rewind", "--table", odd_dir, "0", status=1)


def test_stream_processes_all_available_writes(run, spark, odd_dir, tmp_path):
    writes = read_rows(odd_dir, "wine_writes")
    write_input(tmp_path / "writes" / "all.parquet", "wine_writes", writes)
    source_args = (
        "--writes",
        tmp_path / "writes",
        "--timeline",
        f"{odd_dir}/commit_timeline.parquet",
    )
    run(
        "stream",
        *source_args,
        "--index",
        tmp_path / "index",
        "--progress",
        tmp_path / "progress",
    )
    index = VectorIndex.open(spark, str(tmp_path / "index"))
    assert index.is_approximate
    assert index.entries.count() == len(
        run_duckdb_sql(streams_sql.STREAM_SYNC, odd_dir)
    )


def test_follow_shares_bookmark_with_sync_and_waits_for_inflight_commits(run, tmp_path):
    log_dir = tmp_path / "log"
    index_args = ("--index", tmp_path / "index")
    follow_args = (
        "follow",
        "--log",
        log_dir,
        *index_args,
        "--progress",
        tmp_path / "progress",
    )

    def write_commit(commit_id: int, state: str = "completed") -> None:
        commit_key = {"commit_time": f"2026030100000000{commit_id}"}
        write_row = commit_key | {
            "write_id": commit_id,
            "wine_id": commit_id,
            "description": "fig",
            "ts": 1,
        }
        write_input(
            log_dir / "wine_writes.parquet" / f"{commit_id}.parquet",
            "wine_writes",
            [write_row],
        )
        timeline_row = commit_key | {"commit_state": state, "write_kind": "upsert"}
        write_input(
            log_dir / "commit_timeline.parquet" / f"{commit_id}.parquet",
            "commit_timeline",
            [timeline_row],
        )

    write_commit(0)
    run("build", "--table", log_dir, *index_args)
    write_commit(1)
    run("sync", "--table", log_dir, *index_args)
    write_commit(2, "inflight")
    write_commit(3)
    run(*follow_args)
    assert len(list(tmp_path.glob("index/commits/*.json"))) == 2
    assert run("poll", "--table", log_dir).startswith("pending: 1")
    write_commit(2)
    write_commit(4)
    run(*follow_args)
    assert run("poll", "--table", log_dir).startswith("in_sync")
    assert "matches the table" in run("audit", "--table", log_dir, *index_args)


def test_runs_query_by_name(run, odd_dir, tmp_path):
    assert "The current version of one wine." in run("queries")
    lookup_args = "query", "--data", odd_dir, "point_lookup"
    run(*lookup_args, "wine_id=7", "--output", tmp_path / "result.parquet")
    assert [row["wine_id"] for row in read_rows(tmp_path, "result")] == [7]
    assert "point_lookup takes wine_id" in run(*lookup_args, "wine=7", status=1)
