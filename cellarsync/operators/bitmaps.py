"""Bitmap prefilters that avoid shuffling wide rows when few of them can match a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Bitmap size in 64-bit words. It is independent of the key count, which bounds the broadcast size.
BITMAP_WORDS = 1 << 21


def split_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches for the single-column `keys_df`.

    Each key sets a bit in a hash bitmap, and rows are tested against it without a shuffle. False
    positives are possible, so the first DataFrame still needs an exact join. A very large key set
    only adds false positives. `key` must have the same type as the column in `keys_df`. Rows with
    a null key are returned as non-matches.
    """
    word_index, bit_index = _bitmap_position(keys_df[0])
    bits = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))
    bitmap = broadcast(
        keys_df.groupBy(word_index.alias("word")).agg(bits.alias("bits"))
    )
    word_index, bit_index = _bitmap_position(key)
    is_set = (
        key.isNotNull()
        & (word_index == bitmap["word"])
        & (bit_get(bitmap["bits"], bit_index) == 1)
    )
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def anti_join_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Anti-join `df` to the single-column `keys_df` on `key`, shuffling only possible matches."""
    candidates, unmatched = split_by_keys(df, key, keys_df)
    excluded = keys_df.toDF("unwanted")
    return unmatched.union(
        candidates.join(excluded, key == excluded["unwanted"], "left_anti")
    )


def _bitmap_position(key: Column) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    return pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS)), key_hash.bitwiseAND(
        63
    ).cast("int")
