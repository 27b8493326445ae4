import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from cellarsync.llm import queries, tokenizing
from cellarsync.llm.token_files import TokenFiles, decode_planes, encode_planes
from cellarsync.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    edge_case_documents,
    reference_token_ids,
    generate_text,
)
from tests.support import read_rows

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*"aÉßΣ's1.! \n\v́ \x1c", "<|endoftext|>"])
).map("".join)


@pytest.fixture(scope="module")
def encoder(spark) -> DocumentEncoder:
    return DocumentEncoder.from_file(
        spark, resolve_tokenizer_path(queries.VOCABULARY), 2
    )


def encode_to_bytes(encoder: DocumentEncoder, texts: list) -> list[bytes]:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return [ids.tobytes() for _, ids in encoder.documents([batch])]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.none() | st.text() | EDGE_CASE_TEXTS))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.by_words
    assert encode_to_bytes(encoder, texts) == [
        reference_token_ids(text, 2) for text in texts
    ]


def test_worker_word_cache_is_bounded(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_BYTES", 500)
    for seed in range(3):
        assert encode_to_bytes(encoder, [generate_text(seed)]) == [
            reference_token_ids(generate_text(seed), 2)
        ]
        assert sum(entry.nbytes for entry in encoder.shared.value[1].values()) <= 500


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    tokenizer_file = "byte_bpe_50k.json"
    texts = ["two  words\n", None]
    encoder = DocumentEncoder.from_file(
        spark, resolve_tokenizer_path(tokenizer_file), 50256
    )
    assert encode_to_bytes(encoder, texts) == [
        reference_token_ids(text, 50256, tokenizer_file) for text in texts
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from(["byte", "bit"])
)
def test_plane_encoding_round_trips(ids, plane_type):
    ids = np.array(ids, "<u4")
    assert decode_planes(encode_planes(ids, plane_type), len(ids)) == ids.tobytes()


def test_each_plane_stores_one_byte_or_bit_per_id():
    ids = np.array([0x0201, 0x0402], "<u4")
    byte_planes, bit_planes = (
        map(zstandard.decompress, encode_planes(ids, kind)) for kind in ("byte", "bit")
    )
    assert list(byte_planes) == [b"\1\2", b"\2\4", b"\0\0", b"\0\0"]
    assert list(bit_planes)[:3] == [b"\x80", b"\x40", b"\0"]


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_edge_case_rows_round_trip_across_blocks_and_shards(
    spark, encoder, tmp_path, planes
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    files = TokenFiles.write(
        edge_case_documents(session), encoder, f"{tmp_path}/ids", planes, 1001
    )
    rows = files.documents().orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        -9,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        7,
        8,
        None,
        None,
    ]
    expected = to_multiset(
        (n, reference_token_ids(text, 2)) for n, text, *_ in EDGE_CASE_ROWS
    )
    assert to_multiset((row.doc_id, bytes(row.ids)) for row in rows) == expected
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) // 4 for row in rows[:-1]),
    ]

    index = files.index().orderBy("start").collect()
    assert len({block.shard for block in index}) > 1
    for block, next_block in zip(index, index[1:]):
        assert next_block.start == block.start + block.n_ids
        assert block.n_ids == 1001 or next_block.shard > block.shard
    stream = b"".join(row.ids for row in rows)
    for start, stop in ((3, 2500), (10**9, 10**9 + 1)):
        chunks = files.between(start, stop).orderBy("start").collect()
        assert b"".join(chunk.ids for chunk in chunks) == stream[4 * start : 4 * stop]


def test_sample_corpus_round_trips(spark, sample_dir):
    expected, start = [], 0
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = reference_token_ids(row["text"], 2)
        expected.append((row["doc_id"], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert to_multiset(queries.token_stream(spark, sample_dir)) == to_multiset(expected)


def test_handles_empty_input(spark, encoder, tmp_path):
    files = TokenFiles.write(documents(spark, []), encoder, f"{tmp_path}/ids")
    assert files.documents().collect() == files.index().collect() == []
