"""Expressions over vector columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, nullif, xxhash64

from cellarsync.schemas import DISTANCE_DECIMALS, VECTOR_WIDTH


def search_rejection_reason(vector_col: str = "vector") -> Column:
    """Return the reason the vector is invalid for cosine search, or null if it is valid."""
    # array_contains returns null, not false, when the array lacks the value but contains a null.
    # Spark orders NaN above infinity, so array_max detects both. Spark interprets lambdas, so only
    # the check that short-circuits uses one.
    return expr(f"""
        CASE WHEN {vector_col} IS NULL THEN 'missing'
             WHEN size({vector_col}) != {VECTOR_WIDTH} THEN 'wrong_width'
             WHEN array_contains({vector_col}, float('-Infinity')) IS NOT FALSE
                 OR array_max({vector_col}) >= float('Infinity') THEN 'not_finite'
             WHEN forall({vector_col}, value -> value = 0) THEN 'zero' END
    """)


def is_usable(vector_col: str = "vector") -> Column:
    """Check that the vector has the index's width, contains only finite values and is non-zero."""
    return search_rejection_reason(vector_col).isNull()


def storage_rejection_reason(vector_col: str = "vector") -> Column:
    """Return the reason the index rejects the vector, or null if it is accepted.

    Zero vectors are accepted because empty text encodes to all zeros.
    """
    return nullif(search_rejection_reason(vector_col), lit("zero"))


def cosine_distance(left: str, right: str) -> Column:
    """Compute one minus cosine similarity in double precision, rounded.

    Returns 0 for identical vectors, and otherwise null unless both are finite and non-zero.
    """
    similarity = f"try_divide({_dot(left, right)}, sqrt({_dot(left, left)} * {_dot(right, right)}))"
    distance = f"nanvl(round(1 - {similarity}, {DISTANCE_DECIMALS}), NULL)"
    return expr(f"if({left} = {right}, 0D, {distance})")


def fingerprint(*columns: Column | str) -> Column:
    """Compute a 128-bit hash so equal vectors can be grouped without sorting on 384 values."""
    return concat_ws("-", *(F.hex(xxhash64(lit(seed), *columns)) for seed in (1, 2)))


def _dot(left: str, right: str) -> str:
    products = f"zip_with({left}, {right}, (x, y) -> double(x) * y)"
    return f"aggregate({products}, 0D, (total, product) -> total + product)"
