"""Column expressions for description text and for parsing numeric strings."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, regexp_count, when

# Display format for wine IDs and descriptions in change reports.
DISPLAY_PREFIX = "wine_"
PREVIEW_LENGTH = 75

_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def display_id(key_col: str) -> Column:
    return concat(lit(DISPLAY_PREFIX), col(key_col).cast("string"))


def preview(text_col: str) -> Column:
    return F.substring(text_col, 1, PREVIEW_LENGTH)


def token_count(text_col: str) -> Column:
    """Count the runs of ASCII letters and digits in the text."""
    return regexp_count(text_col, lit("[A-Za-z0-9]+")).cast("bigint")


def contains_ignore_case(text_col: str, substring: str) -> Column:
    """Check whether the text contains `substring`, ignoring case for ASCII letters only."""
    return col(text_col).rlike(f"(?i){re.escape(substring)}")


def parse_integer(text_col: str) -> Column:
    """Parse a 64-bit integer with optional sign and surrounding spaces. Return null if invalid."""
    value = col(text_col)
    return when(value.rlike(_INTEGER_PATTERN), value.try_cast("bigint"))


def parse_decimal(text_col: str) -> Column:
    """Parse a decimal number, or return null. A plain cast would also accept 'NaN' or '12d'."""
    value = col(text_col)
    return when(value.rlike(_DECIMAL_PATTERN), value.try_cast("double"))
