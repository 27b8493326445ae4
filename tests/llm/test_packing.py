import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cellarsync.llm import packing, queries
from cellarsync.llm.packing import (
    OpenWindowPool,
    PackingConfig,
    Piece,
    pack_documents,
    explode_pieces,
)
from cellarsync.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    edge_case_documents,
    reference_token_ids,
)
from tests.support import read_rows


def packed(lengths: list[int], config: PackingConfig) -> list[list[tuple]]:
    """Pack documents and return each window's (doc_id, start, length) pieces in emission order."""
    pool, closed_windows = OpenWindowPool(config), []
    for doc_id, length in enumerate(lengths):
        closed_windows += pool.place(
            Piece(doc_id, 0, length, np.arange(length)), config.open_windows
        )
        assert len(pool.windows) <= config.open_windows
    closed_windows += pool.drain()
    return [
        [(piece.doc_id, piece.start, len(piece.ids)) for piece in window.pieces]
        for window in closed_windows
    ]


def test_uses_best_fit_and_evicts_fullest_window():
    windows = packed(
        [5, 7, 2, 6, 4], PackingConfig(length=10, open_windows=2, max_padding=10)
    )
    assert windows == [[(1, 0, 7), (2, 0, 2)], [(3, 0, 6), (4, 0, 4)], [(0, 0, 5)]]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 50)), st.integers(1, 5), st.sampled_from([0, 3, 20]))
def test_packs_each_token_once_with_bounded_padding(lengths, open_windows, max_padding):
    windows = packed(lengths, PackingConfig(20, open_windows, max_padding))
    pieces = [piece for window in windows for piece in window]
    token_positions = sorted(
        (n, start + i) for n, start, size in pieces for i in range(size)
    )
    assert token_positions == [
        (n, i) for n, length in enumerate(lengths) for i in range(length)
    ]
    paddings = [20 - sum(size for _, _, size in window) for window in windows]
    assert (
        all(padding >= 0 for padding in paddings)
        and sum(padding > max_padding for padding in paddings) <= 1
    )
    if max_padding == 20:
        assert all(start % 20 == 0 for _, start, _ in pieces)


def test_packs_sample_corpus_losslessly_with_high_utilization(spark, sample_dir):
    ids_by_doc = {
        row["doc_id"]: reference_token_ids(row["text"], 1)
        for row in read_rows(sample_dir, "documents")
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in queries.packed_sequences(spark, sample_dir).toArrow().to_pylist():
        ids, start, length = (
            ids_by_doc[piece["doc_id"]],
            piece["start"],
            piece["length"],
        )
        assert piece["ids_crc32"] == zlib.crc32(ids[4 * start : 4 * (start + length)])
        assert piece["doc_tokens"] == len(ids) // 4
        spans_by_doc[piece["doc_id"]].append((start, length))
        spans_by_sequence[piece["sequence_id"]].append((piece["offset"], length))

    def sum_contiguous_spans(spans: list[tuple]) -> int:
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == [0, *accumulate(lengths[:-1])]
        return sum(lengths)

    assert all(
        sum_contiguous_spans(spans_by_doc[doc_id]) == len(ids) // 4
        for doc_id, ids in ids_by_doc.items()
    )
    sizes = [
        sum_contiguous_spans(spans_by_sequence[sequence_id])
        for sequence_id in range(len(spans_by_sequence))
    ]
    assert max(sizes) <= 2048 and np.mean(sizes) > 0.99 * 2048


def test_packs_edge_case_rows_across_multiple_tasks_and_merges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(packing, "TASKS_PER_MERGE", 3)
    encoder = DocumentEncoder.from_file(
        spark, resolve_tokenizer_path(queries.VOCABULARY), 1
    )
    corpus = edge_case_documents(spark).repartition(6)
    sequences_df = pack_documents(
        corpus, encoder, f"{tmp_path}/packed", PackingConfig(500, 2, 10)
    )
    actual = [
        (piece.doc_id, piece.start + i, token)
        for piece in explode_pieces(sequences_df).collect()
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    ]
    expected = [
        (doc_id, *indexed_token)
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for indexed_token in enumerate(
            np.frombuffer(reference_token_ids(text, 1), "<u4").tolist()
        )
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert sequences_df.filter("length(ids) < 4 * 490").count() <= 2


def test_handles_empty_input(spark):
    assert queries.pack_and_list_pieces(documents(spark, [])).collect() == []
