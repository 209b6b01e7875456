"""A blocked Bloom filter stored as a table of 64-bit words, so it can scale beyond one machine.

All bits for a key are in one word, so building is a ``bit_or`` aggregation and probing is an
equi-join. At four keys per word, the false positive rate is about 0.5%.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    expr,
    lit,
    pmod,
    xxhash64,
)

from shiftline.functions.columns import is_true

KEYS_PER_WORD = 4
BITS_PER_KEY = 6

# A filter of this many words takes about 100 MB once it is broadcast.
MAX_BROADCAST_WORDS = 2_500_000


def required_filter_words(n_keys: int) -> int:
    """Return the number of 64-bit words needed for a filter of ``n_keys`` keys."""
    return n_keys // KEYS_PER_WORD + 1


def build_bloom_filter(df: DataFrame, keys: Sequence[str], n_words: int) -> DataFrame:
    """Build a Bloom filter (word_no, bits) over the ``keys`` of ``df``."""
    return (
        _with_word_and_mask(df, keys, n_words)
        .groupBy("word_no")
        .agg(bit_or("_mask").alias("bits"))
    )


def probe_bloom_filter(
    df: DataFrame,
    bloom_filter: DataFrame,
    keys: Sequence[str],
    n_words: int,
    output_col: str,
) -> DataFrame:
    """Add the boolean ``output_col``, false if the row's ``keys`` are definitely not in the filter."""
    return (
        _with_word_and_mask(df, keys, n_words)
        .join(bloom_filter, "word_no", "left")
        .withColumn(output_col, is_true(expr("(bits & _mask) = _mask")))
        .drop("word_no", "bits", "_mask")
    )


def bloom_prefilter(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str], n_small: int
) -> DataFrame:
    """Drop most rows of ``large_df`` with no match in ``small_df``, which has ``n_small`` rows.

    A subsequent join then shuffles few unmatched rows. If the filter would be too big to
    broadcast, ``large_df`` is returned unchanged.
    """
    n_words = required_filter_words(n_small)
    if n_words > MAX_BROADCAST_WORDS:
        return large_df
    bloom_filter = broadcast(build_bloom_filter(small_df, keys, n_words))
    return (
        probe_bloom_filter(large_df, bloom_filter, keys, n_words, "_hit")
        .filter("_hit")
        .drop("_hit")
    )


def _with_word_and_mask(df: DataFrame, keys: Sequence[str], n_words: int) -> DataFrame:
    """Add each key's word index and its bitmask within that word."""
    one = lit(1).cast("bigint")
    # Only the low six bits of the shift amount are used, which selects one of 64 bit positions.
    positions = (F.hash("_hash", lit(bit)) for bit in range(BITS_PER_KEY))
    bits = (call_function("shiftleft", one, position) for position in positions)
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    return (
        df.withColumn("_hash", xxhash64(*keys))
        .withColumns({"word_no": pmod("_hash", lit(n_words)), "_mask": mask})
        .drop("_hash")
    )
