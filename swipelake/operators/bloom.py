"""Split-block Bloom filters, represented as DataFrames with one row per block.

Building and probing are distributed, so a filter never has to fit on one machine.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, lit, pmod, shiftright, xxhash64

from swipelake.functions.bits import bit_mask
from swipelake.schemas import LONG, columns

_WORD_COLUMNS = [f"word_{n}" for n in range(8)]
FILTER_SCHEMA = columns(
    block=LONG, block_count=LONG, **dict.fromkeys(_WORD_COLUMNS, LONG)
)
# 32 keys per 512-bit block: two bytes per key, with a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32


def required_block_count(key_count: int) -> int:
    return max(1, math.ceil(key_count / _KEYS_PER_BLOCK))


def build(distinct_keys: DataFrame, block_count: int) -> DataFrame:
    """Build a Bloom filter of at most `block_count` rows from `distinct_keys`."""
    # A task rarely sees the same block twice, so shuffling hashes is cheaper than pre-aggregating.
    hashes = _with_hash_and_block(
        distinct_keys, distinct_keys.columns, block_count
    ).select("block", "hash")
    words = [bit_or(mask).alias(word) for word, mask in _bit_masks().items()]
    block_count_col = lit(block_count).cast("long").alias("block_count")
    return hashes.repartition("block").groupBy("block").agg(block_count_col, *words)


def probe(
    df: DataFrame, keys: Sequence[str], blocks: DataFrame, block_count: int
) -> DataFrame:
    """Add `maybe_held`, which is false only for keys definitely absent from the filter `blocks`."""
    all_set = reduce(
        and_, (col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items())
    )
    probed = _with_hash_and_block(df, keys, block_count).join(blocks, "block", "left")
    return probed.select(*df.columns, all_set.eqNullSafe(True).alias("maybe_held"))


def _with_hash_and_block(
    df: DataFrame, keys: Sequence[str], block_count: int
) -> DataFrame:
    hashed = df.withColumn("hash", xxhash64(*keys))
    return hashed.withColumn("block", pmod("hash", lit(block_count)))


def _bit_masks() -> dict[str, Column]:
    """Return a single-bit mask for each word of a block, derived from the key's `hash`."""
    rehash = xxhash64("hash")
    return {
        word: bit_mask(shiftright(rehash, 6 * n))
        for n, word in enumerate(_WORD_COLUMNS)
    }
