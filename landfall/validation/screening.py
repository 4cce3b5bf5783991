"""Approximate pre-load foreign key checks against Bloom filters of the parent keys.

Each filter is a split-block Bloom filter stored as a table with one row per block. Unlike a single large bit
array, it is built and probed in parallel and has no size limit. An existing key is never reported as an orphan;
about one orphan key in 2,000 is missed because of false positives in the filter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import all_of, bit_mask
from landfall.functions.text import cleaned
from landfall.operators.joins import lookup_join

# A block is eight 64-bit words, and a key sets one bit in each. The filter uses about 18 bits per key.
WORD_COLUMNS = [f"word_{index}" for index in range(8)]
KEYS_PER_BLOCK = 28


def _block_index(key: Column, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).alias("block")


def _bit_masks(key: Column) -> dict[str, Column]:
    """Return the key's single-bit mask for each word in a block."""
    key_hash = F.xxhash64(F.lit("bits"), key)
    return {
        word: bit_mask(F.shiftright(key_hash, 6 * index))
        for index, word in enumerate(WORD_COLUMNS)
    }


def build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a Bloom filter from a single-column DataFrame of keys, which may contain duplicates."""
    key = F.col(keys.columns[0])
    num_blocks = max(1, math.ceil(keys.count() / KEYS_PER_BLOCK))
    words = (F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items())
    return (
        keys.groupBy(_block_index(key, num_blocks))
        .agg(*words)
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def find_unknown_keys(df: DataFrame, field: str, bloom_filter: DataFrame) -> DataFrame:
    """Return the trimmed values of ``field`` that are definitely not in the Bloom filter, with exact record counts."""
    size_row = bloom_filter.select("blocks").first()
    key = F.col("orphan_key")
    num_blocks = size_row.blocks if size_row else 1
    probe_df = (
        df.select(cleaned(field).alias("orphan_key"))
        .dropna()
        .select(key, _block_index(key, num_blocks))
    )
    might_contain = all_of(
        F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(key).items()
    )
    orphans = lookup_join(probe_df, bloom_filter, "block").filter(
        ~might_contain.eqNullSafe(True)
    )
    return orphans.groupBy(F.lit(field).alias("field"), key).agg(
        F.count("*").alias("record_count")
    )
