"""Commit stamps: 17 digits, yyyyMMddHHmmssSSS in UTC, that sort lexically in commit order."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    rpad,
    timestamp_add,
    translate,
    unix_micros,
    unix_millis,
    when,
)

DAY_DIGITS = 8
HOUR_DIGITS = 10
STAMP_DIGITS = 17

_STAMP_FORMAT = "%Y%m%d%H%M%S%f"


def next_commit_stamp(latest: str) -> str:
    """Return the current time as a stamp if it is after `latest`; otherwise increment `latest`."""
    now = _format_stamp(datetime.now(UTC))
    if now > latest:
        return now
    try:
        next_stamp = _format_stamp(
            datetime.strptime(latest, _STAMP_FORMAT) + timedelta(milliseconds=1)
        )
    except (ValueError, OverflowError):
        next_stamp = latest
    return next_stamp if next_stamp > latest else latest + "0"


def _format_stamp(timestamp: datetime) -> str:
    return timestamp.strftime(_STAMP_FORMAT)[:STAMP_DIGITS]


def timestamp_to_stamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a UTC stamp, truncated to milliseconds, in any session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return rpad(translate(utc_timestamp.cast("string"), "-:. ", ""), STAMP_DIGITS, "0")


def stamp_to_millis(stamp_col: str) -> Column:
    """Convert a stamp column to epoch milliseconds. Invalid stamps become null."""
    pattern = r"\A(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)(\d{3})\z"
    iso = regexp_replace(stamp_col, pattern, "$1-$2-$3T$4:$5:$6.$7Z")
    return when(col(stamp_col).rlike(pattern), unix_millis(iso.try_cast("timestamp")))
