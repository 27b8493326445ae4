"""Tests for CSV export ingestion. All records are synthetic; some are intentionally malformed."""

import csv
import io
import random

import pytest

from cellarsync.operators import reviews
from cellarsync.operators.reviews import CSV_FIELDS, HEADER
from cellarsync.plans import ingest
from cellarsync.schemas import INPUT_SCHEMAS
from cellarsync.session import create_small_df
from cellarsync.sources import csv_files
from cellarsync.sources.csv_files import read_csv_records
from cellarsync.sources.keyed_table import KeyedTable
from tests.support import texts_by_wine, wine, wines

FIELD_FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    "\n",
    "\r\n",
    "\r",
    "\\",
    "#",
    "é",
    "\t",
    "'",
    "\0",
    "🍷",
]


def random_rows(count: int) -> list[list[str]]:
    rng = random.Random(0)
    return [
        [
            "".join(rng.choices(FIELD_FRAGMENTS, k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 12))
        ]
        for _ in range(count)
    ]


def as_record(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def records(spark, *texts: str):
    rows = [(record_id, "reviews.csv", text) for record_id, text in enumerate(texts)]
    return create_small_df(spark, rows, INPUT_SCHEMAS["review_csv"])


def test_fields_round_trip_through_csv(spark):
    rows = random_rows(2000)
    parsed_df = reviews.parse_records(records(spark, *map(as_record, rows))).orderBy(
        "record_id"
    )
    expected = [[field or None for field in (row + [""] * 9)[:9]] for row in rows]
    assert [list(row) for row in parsed_df.select(*CSV_FIELDS).collect()] == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_records_across_input_splits(spark, tmp_path, line_end):
    texts = [
        *map(as_record, random_rows(400)),
        "",
        as_record(["1", "many\nlines\n" * 500]),
    ]
    files = {
        "a.csv": [HEADER, *texts[:150]],
        "b.csv": [HEADER, *texts[150:]],
        "c.csv": [HEADER],
    }
    for name, content in files.items():
        (tmp_path / name).write_text(
            line_end.join(content) + line_end, "utf-8", newline=""
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    actual = read_csv_records(session, str(tmp_path)).orderBy("record_id").collect()
    expected = [(name, text) for name, content in files.items() for text in content]
    assert [(row.file_name, row.csv_text) for row in actual] == expected


def test_maps_reordered_columns_by_header_name(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(
        ",country,taster,variety,description,points\n"
        '7,Valdoria,x,Dreorlet," say ""dry"",\nok ",88\n'
    )
    (row,) = reviews.clean_reviews(read_csv_records(spark, str(tmp_path))).collect()
    assert row[:6] == (7, "Valdoria", "Dreorlet", 88.0, None, ' say "dry",\nok ')


def test_unterminated_quote_raises(spark, tmp_path):
    (tmp_path / "broken.csv").write_text(
        f'{HEADER}\n1,Valdoria,"open\n2,Valdoria,fine\n'
    )
    with pytest.raises(Exception, match="a quote is never closed in .*broken.csv"):
        read_csv_records(spark, str(tmp_path))


def test_oversized_quoted_field_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_QUOTED_BYTES", 1500)
    (tmp_path / "stray.csv").write_text(
        f'{HEADER}\n1,"x\n' + "2,Valdoria,fine\n" * 300 + '3,"y\n'
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    with pytest.raises(Exception, match="implausibly long in .*stray.csv"):
        read_csv_records(session, str(tmp_path))


def test_headerless_file_keeps_first_record(spark, tmp_path):
    (tmp_path / "bare.csv").write_text("7,Valdoria,dry\n")
    reviews_df = reviews.clean_reviews(read_csv_records(spark, str(tmp_path)))
    assert texts_by_wine(reviews_df) == {7: "dry"}


def test_load_reports_counts_and_overwrites_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path))
    table.load(wines(spark, wine(99)))
    texts = (
        HEADER,
        "1,Valdoria,old",
        "",
        "x,Valdoria,bad id",
        "2,,no country",
        "+1,Valdoria,new",
    )
    export_df = records(spark, *texts)
    report = ingest.load_export(export_df, table, load_time=1234)
    assert report == ingest.IngestReport(4, 2, 1, 1, table.latest_commit())
    (row,) = table.snapshot().collect()
    assert (row.wine_id, row.description, row.ts) == (1, "new", 1234)


def test_merge_upserts_regardless_of_ts_and_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path))
    table.load(
        wines(
            spark,
            wine(1, "old", ts=2**63 - 1),
            wine(2, "same"),
            wine(3, "not exported"),
        )
    )
    export_df = records(
        spark, "1,Valdoria,new,,90,20,,Zelbalino,", "2,Valdoria,same,,90,20,,Zelbalino,"
    )
    assert texts_by_wine(ingest.merge_export(export_df, table)) == {1: "new"}
    assert texts_by_wine(table.snapshot()) == {1: "new", 2: "same", 3: "not exported"}
    merge_commit = table.latest_commit()
    assert ingest.merge_export(export_df, table).count() == 0
    assert table.latest_commit() == merge_commit
