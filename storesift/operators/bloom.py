"""A Bloom filter stored as a DataFrame, so it has no size limit and is never broadcast.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): a key's hash selects one row
and one bit in each of that row's words. It is built with an aggregation and probed with an
equi-join. At about 21 bits per key, the false positive rate is below 0.1%.

A full filter grows by adding a layer at least four times as large (Almeida et al., 2007), so keys
can be added indefinitely without a rebuild. Each layer is identified by its number of `blocks`.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storesift.sources.scratch import stage_and_aggregate

KEYS_PER_BLOCK = 24
GROWTH_FACTOR = 4
_WORD_COLUMNS = [f"word_{index}" for index in range(8)]

_COLUMNS = ["block", "blocks", "keys", *_WORD_COLUMNS]
FILTER_SCHEMA = StructType([StructField(name, LongType()) for name in _COLUMNS])


def build_filter(df: DataFrame, keys: Sequence[str], capacity: int) -> DataFrame:
    """Build a single-layer Bloom filter from `df`, which should have at most `capacity` keys."""
    num_blocks = max(1, math.ceil(capacity / KEYS_PER_BLOCK))
    word_aggs = [
        F.bit_or(_bit_mask(index)).alias(word)
        for index, word in enumerate(_WORD_COLUMNS)
    ]
    layer_id = F.lit(num_blocks).cast("bigint").alias("blocks")
    by_block = _with_key_hashes(df, keys, num_blocks).groupBy(
        F.col("_block").alias("block"), layer_id
    )
    return by_block.agg(F.count("*").alias("keys"), *word_aggs)


def add_keys(bloom_filter: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the stored `bloom_filter` with the keys of `df` added."""
    absent_keys = filter_definitely_absent(
        df.select(*keys).distinct(), keys, bloom_filter
    )
    new_keys, new_count = stage_and_aggregate(absent_keys, F.count("*"))
    num_blocks, stored_count = max(_layers(bloom_filter).items(), default=(0, 0))
    capacity = num_blocks * KEYS_PER_BLOCK
    if stored_count + new_count > capacity:
        capacity = max(new_count, GROWTH_FACTOR * capacity)
    by_block = bloom_filter.unionByName(build_filter(new_keys, keys, capacity)).groupBy(
        "block", "blocks"
    )
    return by_block.agg(
        F.sum("keys").alias("keys"),
        *(F.bit_or(word).alias(word) for word in _WORD_COLUMNS),
    )


def with_seen_flag(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Add a `seen` column, true for all keys in the stored `bloom_filter` and a few false positives."""
    bits_set = [
        F.col(word).bitwiseAND(_bit_mask(index)) != 0
        for index, word in enumerate(_WORD_COLUMNS)
    ]
    seen = F.col("seen") | reduce(and_, bits_set).eqNullSafe(True)
    result = df.withColumn("seen", F.lit(False))
    for num_blocks in _layers(bloom_filter):
        layer = bloom_filter.filter(F.col("blocks") == num_blocks).select(
            "block", *_WORD_COLUMNS
        )
        probes = _with_key_hashes(result, keys, num_blocks)
        joined = probes.join(layer, F.col("_block") == F.col("block"), "left")
        result = joined.select(*df.columns, seen.alias("seen"))
    return result


def filter_definitely_absent(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Return rows whose key is not in the stored `bloom_filter`. False positives are dropped too."""
    return with_seen_flag(df, keys, bloom_filter).filter("NOT seen").drop("seen")


def _layers(bloom_filter: DataFrame) -> dict[int, int]:
    """Collect the key count of each layer. Layers grow fourfold, so there are fewer than 32."""
    key_count = F.coalesce("keys", F.lit(KEYS_PER_BLOCK))
    return dict(bloom_filter.groupBy("blocks").agg(F.sum(key_count)).collect())


def _with_key_hashes(df: DataFrame, keys: Sequence[str], num_blocks: int) -> DataFrame:
    block = F.pmod(F.xxhash64(*keys), F.lit(num_blocks))
    return df.withColumns({"_block": block, "_bits": F.xxhash64(F.lit("bits"), *keys)})


def _bit_mask(word_index: int) -> Column:
    """Return the key's single-bit mask for one word, selected by six bits of its hash."""
    shift = F.shiftrightunsigned("_bits", 6 * word_index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), shift)
