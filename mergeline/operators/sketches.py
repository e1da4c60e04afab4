"""Single-pass, fixed-memory estimates for checks that must be cheaper than the sync."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.functions.values import approx_most_frequent

# 2**14 HyperLogLog registers give a standard error below 1%.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
# The count error is at most about 3.5 / _FREQUENCY_SKETCH_SIZE of the total row count.
_FREQUENCY_SKETCH_SIZE = 8_192


def estimate_distinct_keys(df: DataFrame, key: Column) -> DataFrame:
    """Return one row with the exact non-null key count and the approximate distinct count."""
    sketch = F.hll_sketch_agg(F.xxhash64(key), _DISTINCT_SKETCH_BITS)
    return df.filter(key.isNotNull()).agg(
        F.count("*").alias("keyed_rows"),
        F.hll_sketch_estimate(sketch).alias("approx_keys"),
    )


def estimate_length_percentiles(
    df: DataFrame, column: str, permilles: Sequence[int]
) -> DataFrame:
    """Return a text column's ``approx_length`` at each ``permille`` and its exact ``value_count``."""
    quantiles = [permille / 1000 for permille in permilles]
    summary_df = df.agg(
        F.count(column).alias("value_count"),
        F.percentile_approx(F.length(column), quantiles, _RANK_ACCURACY).alias(
            "lengths"
        ),
    )
    exploded_permilles = F.posexplode(F.lit(list(permilles))).alias("index", "permille")
    length = F.get("lengths", "index").alias("approx_length")
    return summary_df.select("*", exploded_permilles).select(
        "permille", "value_count", length
    )


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values whose estimated count is at least ``min_share`` of the non-null rows."""
    top_k = math.ceil(1 / min_share)
    sketch = approx_most_frequent(
        F.col(column), top_k, max(_FREQUENCY_SKETCH_SIZE, top_k)
    )
    return (
        df.filter(F.isnotnull(column))
        .agg(sketch.alias("heaviest"), F.count("*").alias("all_rows"))
        .select("all_rows", F.inline("heaviest"))
        .filter(F.col("count") >= F.col("all_rows") * min_share)
        .select(
            F.col("item").cast("string").alias("key_value"),
            F.col("count").alias("approx_rows"),
        )
    )


class KeyFilter:
    """A blocked Bloom filter stored as a DataFrame, so that it has no size limit.

    Each key sets a few bits in one 64-bit word. At two bytes per key, the false positive rate is
    about 0.5%. The words are joined like any lookup table: broadcast if small, else shuffled.
    """

    KEYS_PER_WORD = 4
    BITS_PER_KEY = 6
    MIN_WORDS = 64

    def __init__(self, words: DataFrame, word_count: int):
        self.words = words
        self.word_count = word_count

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "KeyFilter":
        """Build a filter of the non-null values of ``column``, sized by an initial HLL pass."""
        key_count = estimate_distinct_keys(df, F.col(column)).first()["approx_keys"]
        word_count = max(cls.MIN_WORDS, math.ceil(key_count / cls.KEYS_PER_WORD))
        word_index, bitmask = cls._position(column, word_count)
        words = (
            df.filter(F.isnotnull(column))
            .groupBy(word_index)
            .agg(F.bit_or(bitmask).alias("_bits"))
        )
        return cls(words, word_count)

    def mark(self, df: DataFrame, column: str, flag_column: str) -> DataFrame:
        """Add a flag to ``df`` (one row per value) that is false only for definite non-members."""
        word_index, bitmask = self._position(column, self.word_count)
        all_bits_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
        joined_df = df.select("*", word_index).join(self.words, "_word", "left")
        return joined_df.select(
            *df.columns, (F.isnotnull(column) & all_bits_set).alias(flag_column)
        )

    @classmethod
    def _position(cls, column: str, word_count: int) -> tuple[Column, Column]:
        """Return a value's word index and bitmask, hashing it as a string so integer types agree."""
        text = F.col(column).cast("string")
        word_index = F.pmod(F.xxhash64(text), F.lit(word_count)).alias("_word")
        bit_hash = F.xxhash64(F.lit("bits"), text)
        bitmask = F.lit(0).cast("long")
        for index in range(cls.BITS_PER_KEY):
            bit_position = F.shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int")
            bitmask = bitmask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
            )
        return word_index, bitmask
