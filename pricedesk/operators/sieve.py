"""Bloom filter for prefiltering wide rows by a key set of any size, without shuffling the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words. The false positive rate stays low up to about ten million keys.
BLOOM_FILTER_WORDS = 1 << 20
# Offsets into a key's hash that determine which bits it sets within its word.
_BIT_SHIFTS = (40, 46, 52)


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    also: Column | None = None,
    n_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return all rows whose key is in ``keys_df`` or that satisfy ``also``, plus possible false positives.

    Use this to skip work on rows that a later exact join would drop. The broadcast never exceeds ``n_words``
    pairs of numbers; additional keys only raise the false positive rate.
    """
    key_hash = F.xxhash64(F.col(key).cast(df.schema[key].dataType))
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_idx = F.pmod(key_hash, F.lit(n_words))
    bloom_filter = keys_df.groupBy(word_idx.alias("sieve_word")).agg(
        F.bit_or(bitmask).alias("sieve_bits")
    )
    might_contain = F.col("sieve_bits").bitwiseAND(bitmask) == bitmask
    joined = df.join(F.broadcast(bloom_filter), word_idx == F.col("sieve_word"), "left")
    return joined.filter(might_contain if also is None else also | might_contain).drop(
        *bloom_filter.columns
    )
