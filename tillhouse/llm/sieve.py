"""Bloom filter pre-filtering, so rows that cannot match a join are not shuffled.

When an operation affects only a few documents, joining their keys back to the corpus would
shuffle every text. A blocked Bloom filter of those keys identifies definite non-matches on the map
side. The filter has a fixed maximum size: more keys send more false positives to the exact join,
but never change the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, zeroifnull

from tillhouse.llm.columns import hash_bits, row_to_struct

# At most 2 ** 20 64-bit words. The false positive rate is 1% at 5 million keys, 22% at 20 million.
WORD_BITS = 20

_BITS_PER_KEY = 3


def split_by_bloom_filter(
    df: DataFrame, members: DataFrame, key: str, word_bits: int = WORD_BITS
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `members` and the rest.

    Every row appears unchanged in exactly one output. The key must have the same type in both
    inputs. Null is treated like any other key. If `members` is empty, so is the first output.
    """
    word_index = hash_bits(word_bits, key).alias("word")
    positions = (
        hash_bits(6, key, lit(seed)).cast("int") for seed in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    mask = reduce(Column.bitwiseOR, bits)

    bloom_filter = members.groupBy(word_index).agg(bit_or(mask).alias("bits"))
    probed = df.select(word_index, mask.alias("mask"), row_to_struct(df).alias("row"))
    probed = probed.join(broadcast(bloom_filter), "word", "left")
    might_match = zeroifnull("bits").bitwiseAND(col("mask")) == col("mask")
    return probed.filter(might_match).select("row.*"), probed.filter(
        ~might_match
    ).select("row.*")
