"""A size-bounded Bloom filter for dropping non-matching rows before a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    flatten,
    floor,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

# Cap the filter size at 32 MiB.
_MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 2
_WORDS_PER_PAGE = 4096
_BITS_PER_KEY = 3


def bloom_might_contain(
    keys_df: DataFrame, *values: Column, expected_keys: int
) -> Column:
    """Test whether `values` may match a row of `keys_df`, with false positives but no false negatives.

    Value and key types must match. Exceeding `expected_keys` or the size cap only raises the false positive rate.
    """
    num_words = min(max(expected_keys // _KEYS_PER_WORD, _WORDS_PER_PAGE), _MAX_WORDS)

    def hash_key(*columns: Column | str) -> tuple[Column, Column]:
        """Return the key's word index and its bit mask within that word."""
        hashed = xxhash64(*columns)
        one = lit(1).cast("long")
        shifts = [
            shiftrightunsigned(hashed, 58 - 6 * n).bitwiseAND(63).cast("int")
            for n in range(_BITS_PER_KEY)
        ]
        mask = reduce(
            lambda a, b: a.bitwiseOR(b),
            [call_function("shiftleft", one, shift) for shift in shifts],
        )
        return pmod(hashed, lit(num_words)), mask

    def collect_sorted(order_col: str, value_col: str) -> Column:
        return sort_array(collect_list(struct(order_col, value_col)))[value_col]

    zero_words = keys_df.sparkSession.range(num_words).select(
        col("id").alias("word"), lit(0).alias("bits")
    )
    bitmap = (
        zero_words.union(keys_df.select(*hash_key(*keys_df.columns)))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(floor(col("word") / _WORDS_PER_PAGE).alias("page"))
        .agg(collect_sorted("word", "bits").alias("words"))
        .agg(flatten(collect_sorted("page", "words")))
    )
    word_index, mask = hash_key(*values)
    return get(bitmap.scalar(), word_index.cast("int")).bitwiseAND(mask) == mask
