import pytest

from cellarsync.functions.predicates import is_in
from cellarsync.operators import bitmaps, keyed, timeline
from cellarsync.operators.keyed import (
    prefilter_by_keys,
    filter_newer_records,
    salted_join,
)
from cellarsync.queries import table, table_sql
from cellarsync.session import create_small_df
from tests.support import assert_same_table, run_duckdb_sql


@pytest.mark.parametrize("most_salted_keys", [1, 100])
def test_salted_join_matches_plain_join(spark, monkeypatch, most_salted_keys):
    monkeypatch.setattr(keyed, "MAX_SALTED_KEYS", most_salted_keys)
    skewed_df = spark.range(900).selectExpr("id", "if(id < 600, id DIV 300, id) AS key")
    lookup_df = spark.range(1400).selectExpr("id DIV 2 AS key", "id AS partner")
    salted_df = salted_join(
        skewed_df, lookup_df, ["key"], spread_by="id", rows_per_salt=40
    )
    assert_same_table(salted_df.toArrow(), skewed_df.join(lookup_df, "key").toArrow())


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(3000).selectExpr("id", "0L AS key")
    lookup_df = session.range(1).selectExpr("id AS key")
    joined_df = salted_join(
        skewed_df, lookup_df, ["key"], spread_by="id", rows_per_salt=100
    )
    sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < 1000


def test_filter_newer_records_keeps_new_keys_and_strictly_newer_versions(spark):
    schema = "wine_id bigint, ts bigint"
    stored_df = create_small_df(spark, [(1, 5), (2, 5), (3, 5)], schema)
    incoming_df = create_small_df(
        spark, [(1, 4), (2, 5), (3, 4), (3, 6), (4, 1)], schema
    )
    assert sorted(
        map(tuple, filter_newer_records(incoming_df, stored_df, ["ts"]).collect())
    ) == [(3, 6), (4, 1)]


def test_prefilter_is_skipped_above_broadcast_limit(spark, monkeypatch):
    df = spark.range(10).toDF("wine_id")
    assert prefilter_by_keys(df, df.filter("wine_id < 3")).count() == 3
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 2)
    assert prefilter_by_keys(df, df.filter("wine_id < 3")) is df


def test_change_diff_matches_sql_without_key_broadcast(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 0)
    result = table.change_diff(spark, odd_dir).toArrow()
    assert_same_table(result, run_duckdb_sql(table_sql.CHANGE_DIFF, odd_dir))


def test_snapshot_read_matches_sql_above_listed_commit_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(timeline, "MAX_LISTED_COMMITS", 3)
    result = table.snapshot_read(spark, odd_dir).toArrow()
    assert_same_table(result, run_duckdb_sql(table_sql.SNAPSHOT_READ, odd_dir))


def test_is_in_handles_special_characters_and_empty_list(spark):
    values = ["it's", "back\\slash\\", "two\nlines", "", "%_", "\\u0041"]
    df = create_small_df(spark, zip([*values, "its", "A", None]), "text string")
    matches = df.filter(is_in("text", values)).collect()
    assert sorted(row.text for row in matches) == sorted(values)
    assert df.filter(is_in("text", [])).isEmpty()


@pytest.mark.parametrize(
    "words, most_possible", [(1, 1000), (bitmaps.BITMAP_WORDS, 101)]
)
def test_bitmap_filter_has_no_false_negatives(spark, monkeypatch, words, most_possible):
    monkeypatch.setattr(bitmaps, "BITMAP_WORDS", words)
    df = spark.range(1000).selectExpr("nullif(id, 7) AS id")
    keys_df = spark.range(0, 1000, 10)
    candidates_df, unmatched_df = bitmaps.split_by_keys(df, df.id, keys_df)
    assert 100 <= candidates_df.count() == 1000 - unmatched_df.count() <= most_possible
    remaining_ids = {
        row.id for row in bitmaps.anti_join_keys(df, df.id, keys_df).collect()
    }
    assert remaining_ids == {
        None,
        *(key for key in range(1000) if key % 10 and key != 7),
    }
