"""Bloom-style membership test against a key set of any size, without shuffling the input rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words, one per row, in a broadcast bitmap.
BITMAP_WORDS = 2**22


def mark_candidate_rows(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Add ``_marked``, which is true for every row whose ``key`` is also in ``keys_df``.

    The keys are hashed into a bitmap of bounded size, so false positives occur and become more
    likely as it fills. Use the flag only as a prefilter before a shuffle, never as an exact match.
    """
    bit_index = F.pmod(F.xxhash64(key), F.lit(64 * BITMAP_WORDS)).cast("int")
    word_index = F.shiftright(bit_index, 6).alias("_word")
    bit_mask = F.call_function("shiftleft", F.expr("1L"), bit_index % 64)
    bitmap_df = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    return (
        df.select("*", word_index)
        .join(F.broadcast(bitmap_df), "_word", "left")
        .withColumn("_marked", F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0)
        .drop("_word", "_bits")
    )
