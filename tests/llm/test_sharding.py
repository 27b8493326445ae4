import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from cellarsync.llm import queries
from cellarsync.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    to_multiset,
    documents,
    edge_case_documents,
)
from tests.support import read_rows

TREE = ShardTree.regular(8)
NUM_KEYS = 40_000


def count_shard_moves(spark, old_tree: ShardTree, new_tree: ShardTree) -> Counter:
    shard_cols = (tree.shard_of(col("id")) for tree in (old_tree, new_tree))
    counts = spark.range(NUM_KEYS).groupBy(*shard_cols).count().collect()
    return Counter({(old, new): count for old, new, count in counts})


def assert_contiguous_slots(rows) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(expected)


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = ShardTree(
        tuple(replace(shard, weight=shard.number + 1) for shard in TREE.shards[:7])
    )
    for (shard, _), count in count_shard_moves(spark, tree, tree).items():
        assert count / NUM_KEYS == pytest.approx((shard + 1) / 28, rel=0.1)


def test_adding_region_moves_rows_only_to_new_region(spark):
    moves = [
        (pair, n)
        for pair, n in count_shard_moves(spark, TREE, ShardTree.regular(9)).items()
    ]
    assert {new for (old, new), _ in moves if old != new} == {8}
    assert sum(n for (_, new), n in moves if new == 8) / NUM_KEYS == pytest.approx(
        1 / 9, rel=0.1
    )


def test_shifting_weight_within_rack_moves_no_rows_across_racks(spark):
    first, second, *others = TREE.shards
    reweighted_tree = ShardTree(
        (replace(first, weight=1.5), replace(second, weight=0.5), *others)
    )
    assert {
        pair
        for pair in count_shard_moves(spark, TREE, reweighted_tree)
        if pair[0] != pair[1]
    } == {(1, 0)}


def test_increasing_shard_weight_moves_no_rows_between_unchanged_subtrees(spark):
    reweighted_tree = ShardTree((replace(TREE.shards[0], weight=3), *TREE.shards[1:]))
    for old, new in count_shard_moves(spark, TREE, reweighted_tree):
        allowed_targets = {0} if old < 2 else {0, 1} if old < 4 else {0, 1, 2, 3}
        assert new == old or new in allowed_targets


def test_shards_entire_sample_corpus_without_python_udfs(spark, sample_dir):
    placement_df = queries.shard_placement(spark, sample_dir)
    assert_no_python_udfs(placement_df)
    rows = placement_df.collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "key") for n, text in texts.items()
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_placement_is_read_from_shard_files_containing_full_documents(
    spark, tmp_path, monkeypatch, rows
):
    monkeypatch.setattr(
        queries, "new_workspace", lambda spark, purpose: f"{tmp_path}/shards"
    )
    corpus = documents(spark, rows)
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    placement_df = queries.shard_placement(spark, str(tmp_path))
    schema = f"{corpus.schema.toDDL()}, slot bigint, shard int"
    stored_df = spark.read.schema(schema).parquet(f"{tmp_path}/shards")
    assert to_multiset(stored_df.select(corpus.columns)) == to_multiset(rows)
    assert sorted(placement_df.inputFiles()) == sorted(stored_df.inputFiles())
    texts = [(row, (row.text or "").encode()) for row in stored_df.collect()]
    expected = [
        (r.doc_id, len(text) + 1, zlib.crc32(text), r.shard, r.slot)
        for r, text in texts
    ]
    assert to_multiset(placement_df.drop("law", "grown_shard")) == to_multiset(expected)


def test_edge_case_rows_round_trip(spark, tmp_path):
    corpus = edge_case_documents(spark)
    write_shards(corpus.withColumn("slot", lit("clash")), TREE, f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert to_multiset(stored_df.drop("shard", "slot")) == to_multiset(corpus)
    rows = stored_df.select("doc_id", "shard", "slot").collect()
    assert_contiguous_slots(rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), TREE).collect() == []


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, "a", "b", 0),), (Shard(0, "a", "b"),) * 2]
)
def test_rejects_invalid_shard_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


@pytest.mark.parametrize("limit", [1, 20])
def test_slots_are_contiguous_with_low_range_limit(spark, monkeypatch, limit):
    monkeypatch.setattr("cellarsync.llm.sharding.MAX_RANGES", limit)
    rows = assign_shards(spark.range(500), TREE, key="id").collect()
    assert sorted(row.id for row in rows) == list(range(500))
    assert_contiguous_slots(rows)
