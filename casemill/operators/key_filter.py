"""Prefilter a large table by a batch's join keys on the map side, so that only candidate rows are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from casemill.functions.nested import quoted
from casemill.session import fits_broadcast

# The filter has one row per non-zero word, so this caps the broadcast size regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 22


def bloom_prefilter(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return all rows whose `key` is in the batch, plus false positives that an exact join must still remove.

    Uses a Bloom filter in which each key sets three bits of one 64-bit word. The false positive rate is negligible
    for a million keys and about 4% for 30 million. If the keys fit in a broadcast, they are joined directly instead.
    """
    return _join_bloom_filter(df, batch, key, "left_semi")


def split_by_bloom_filter(
    df: DataFrame, batch: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that pass `bloom_prefilter` and the rest, whose `key` is definitely not in the batch."""
    return bloom_prefilter(df, batch, key), _join_bloom_filter(
        df, batch, key, "left_anti"
    )


def _join_bloom_filter(
    df: DataFrame, batch: DataFrame, key: str, how: str
) -> DataFrame:
    if fits_broadcast(keys := batch.select(col(quoted(key)).alias("_key"))):
        return df.join(broadcast(keys), col(quoted(key)).eqNullSafe(col("_key")), how)
    hash_expr = f"xxhash64({quoted(key)})"
    word_index = expr(f"shiftright({hash_expr}, 18) & {_BLOOM_FILTER_WORDS - 1}")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = batch.groupBy(word_index.alias("_cell")).agg(
        bit_or(bitmask).alias("_marks")
    )
    might_contain = (word_index == col("_cell")) & (
        bitmask.bitwiseOR(col("_marks")) == col("_marks")
    )
    return df.join(broadcast(bloom_filter), might_contain, how)
