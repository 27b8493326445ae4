from datetime import UTC, datetime

import pytest

from cellarsync.functions.stamps import (
    next_commit_stamp,
    stamp_to_millis,
    timestamp_to_stamp,
)
from cellarsync.session import create_small_df


@pytest.mark.parametrize(
    "latest", ["0", "20200101000000000", "29991231235959999", "9" * 17, "junk"]
)
def test_next_commit_stamp_sorts_after_latest(latest):
    assert next_commit_stamp(latest) > latest


def test_future_commit_stamp_rolls_over_to_valid_timestamp():
    assert next_commit_stamp("29991231235959999") == "30000101000000000"


@pytest.mark.parametrize(
    "instant, stamp",
    [
        (datetime(2026, 3, 8, 2, 30, 0, 120999, UTC), "20260308023000120"),
        (datetime(2026, 11, 1, 5, 30, tzinfo=UTC), "20261101053000000"),
        (datetime(1969, 12, 31, 23, 59, 59, 999999, UTC), "19691231235959999"),
    ],
)
def test_stamps_use_utc_and_truncate_to_milliseconds(spark, instant, stamp):
    df = create_small_df(spark, [(instant,)], "at timestamp")
    assert df.select(timestamp_to_stamp("at")).first()[0] == stamp


def test_stamp_to_millis_returns_null_for_invalid_stamps(spark):
    invalid_stamps = [
        "20260230000000000",
        "20260101240000000",
        "20260101000060000",
        "2026",
        "0",
    ]
    stamps = ["19700101000001002", *invalid_stamps]
    rows = (
        create_small_df(spark, zip(stamps), "stamp string")
        .select(stamp_to_millis("stamp"))
        .collect()
    )
    assert [row[0] for row in rows] == [1002, None, None, None, None, None]
