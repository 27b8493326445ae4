"""Test approximate and nondeterministic queries against brute-force results."""

import math
from collections import defaultdict

import numpy as np
import pytest
from cellarsync.queries import (
    streams,
    sync,
    timeline,
    timeline_sql,
)
from cellarsync.queries.common import create_sync_with_index, load_text_probes
from cellarsync.sources.write_log import WriteLog
from tests.support import read_rows, run_duckdb_sql, to_unit_vector

ROUNDING_TOLERANCE = 1.01e-6


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def usable(rows: list[dict], key_fn, vector_column: str = "vector") -> dict:
    """Map `key_fn(row)` to the row's unit vector, skipping rows without a usable vector."""
    unit_vectors = ((key_fn(row), to_unit_vector(row[vector_column])) for row in rows)
    return {key: vector for key, vector in unit_vectors if vector is not None}


def entry_id(row: dict) -> tuple:
    return row["entry_id"], row["wine_id"]


def origin(row: dict) -> tuple:
    return row["origin"], row["origin_id"], row["wine_id"]


def read_query_vectors(data_dir: str, table_name: str, id_column: str) -> dict:
    return usable(
        read_rows(data_dir, table_name), lambda row: row[id_column], "query_vector"
    )


def recall(
    result_df, query_key: str, entry_key_fn, queries: dict, get_candidates, k: int
) -> float:
    """Validate hit counts, ranks and distances, then return recall@k."""
    hits_by_query = defaultdict(list)
    for row in result_df.toArrow().to_pylist():
        hits_by_query[row[query_key]].append(
            (row.get("hit_rank", 1), row["distance"], entry_key_fn(row))
        )
    assert set(hits_by_query) <= set(queries)
    in_top_k = []
    for query_id, query in queries.items():
        exact_distances = {
            entry: 1 - query @ vector
            for entry, vector in get_candidates(query_id).items()
        }
        hits = sorted(hits_by_query[query_id])
        assert [rank for rank, _, _ in hits] == list(
            range(1, min(k, len(exact_distances)) + 1)
        )
        assert [hit[1:] for hit in hits] == sorted({hit[1:] for hit in hits})
        assert all(
            abs(distance - exact_distances[entry]) <= ROUNDING_TOLERANCE / 2
            for _, distance, entry in hits
        )
        kth_distance = max(sorted(exact_distances.values())[:k], default=0)
        in_top_k += [
            distance <= kth_distance + ROUNDING_TOLERANCE for _, distance, _ in hits
        ]
    return np.mean(in_top_k)


def approximate_text_search(spark, data_dir: str):
    log = WriteLog.open(spark, data_dir)
    return (
        create_sync_with_index(log, log.latest_commit())
        .index()
        .search(load_text_probes(spark, data_dir), 10)
    )


def test_stream_search_answers_each_request_once(spark, data_dir):
    entries = usable(read_rows(data_dir, "index_entries"), entry_id)
    requests = read_query_vectors(data_dir, "search_requests", "request_id")
    result_df = streams.stream_search(spark, data_dir)
    assert (
        recall(result_df, "request_id", entry_id, requests, lambda _: entries, 1)
        >= 0.97
    )


def test_backlog_estimate_is_within_tolerance(spark, data_dir):
    exact_rows = run_duckdb_sql(timeline_sql.EXACT_BACKLOG, data_dir).to_pylist()
    expected = {row["commit_time"]: row for row in exact_rows}
    estimates = timeline.backlog_estimate(spark, data_dir).collect()
    assert sorted(row.commit_time for row in estimates) == sorted(expected)
    for commit_time, later_commits, wines_after in estimates:
        assert later_commits == expected[commit_time]["later_commits"]
        tolerance = (
            max(3, 0.05 * expected[commit_time]["wines_after"]) if later_commits else 0
        )
        assert abs(wines_after - expected[commit_time]["wines_after"]) <= tolerance


def test_concurrent_writers_cause_no_data_loss(spark, data_dir):
    (result,) = sync.sync_with_concurrent_writers(spark, data_dir).collect()
    assert (result.pending_rows, result.wines_ever_absent, result.mismatches) == (
        0,
        0,
        0,
    )
    assert result.index_wines > 0 and result.fewest_hits > 0


def test_concurrent_writers_on_empty_tables(spark, empty_dir):
    (result,) = sync.sync_with_concurrent_writers(spark, empty_dir).collect()
    assert (result.index_wines, result.pending_rows, result.mismatches) == (0, 0, 0)
