"""Exact top-k items per user, scored by a weighted sum over lists that may span the catalogue.

The scores are the product of two sparse matrices, users by lists and lists by items. A join would
emit one row per partial product. Block multiplication avoids storing or shuffling those rows:

1. Users are packed into blocks and items into shards, both of bounded size and written once.
2. Each block-shard pair is scored in a task, which emits only each user's top items.
3. Shards are processed in rounds, starting with the items on the most lists. A user's current
   k-th best score is the threshold that items in later shards must reach.

Long lists of equal weights, such as a tag's new games, cannot be pruned. Computation then scales
with users times items, but each task still emits only the top items and their ties.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.operators import score_tiles
from storesift.operators.groups import join_lookup, top_per_key
from storesift.sources.scratch import (
    broadcast_if_small,
    stage,
    stage_and_aggregate,
    workspace,
)

# Approximate number of interests and exclusions per block, and of entries per shard.
BLOCK_SIZE = 1 << 20
SHARD_SIZE = 1 << 20
# Per-item overhead added to its entry count, which also bounds the number of items per shard.
_ITEM_SIZE = 32
# Each round processes this many times as many shards as all previous rounds combined.
_ROUND_GROWTH_FACTOR = 16
_VOTER_ITEM_KEY = ["voter", "item"]


def get_top_items(
    interests: DataFrame, entries: DataFrame, exclusions: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` items per user (`voter`), as `place`, `item` and `score`.

    `interests` has one row per `voter` and `list`, with a positive `factor`. `entries` has one row
    per `list` and `item`, with a non-negative `weight`. A score is the sum of factor times weight.
    `exclusions` has the `voter` and `item` pairs to omit. Scores are exact, and ties at the cutoff
    are broken by hash.
    """
    with workspace(entries.sparkSession) as work_dir:
        entries = stage(entries, work_dir)
        tails = _find_tail_boundaries(entries, 2 * count)
        sharded, num_shards = _assign_shards(entries, work_dir)
        in_head = F.col("tail").isNull() | (_list_sort_key() < F.col("tail"))
        sharded = (
            sharded.join(tails, "list", "left")
            .withColumn("in_head", in_head)
            .drop("tail")
        )
        size = F.sum(F.size("interests") + F.size("vetoes"))
        users, size = stage_and_aggregate(
            _voters(interests, exclusions, tails, count), size, work_dir
        )
        parallelism = entries.sparkSession.sparkContext.defaultParallelism
        num_blocks = parallelism * math.ceil((size or 1) / BLOCK_SIZE / parallelism)

        def score_round(
            thresholds: DataFrame, first_shard: int, last_shard: int
        ) -> DataFrame:
            selected = sharded.filter(F.col("shard").between(first_shard, last_shard))
            return _score_shard_candidates(
                _pack_blocks(thresholds, num_blocks, work_dir),
                _pack_shards(selected, work_dir),
                count,
            )

        order = [F.desc("units"), F.xxhash64(*_VOTER_ITEM_KEY), "item"]
        candidates, next_shard = score_round(users.withColumn("bar", F.lit(0)), 0, 0), 1
        while next_shard < num_shards:
            top_items = stage(
                top_per_key(candidates, ["voter"], order, count), work_dir
            )
            thresholds = top_items.filter(F.col("place") == count).select(
                "voter", F.col("units").alias("bar")
            )
            thresholds = users.join(thresholds, "voter", "left").fillna({"bar": 0})
            first_shard, next_shard = next_shard, next_shard * (
                _ROUND_GROWTH_FACTOR + 1
            )
            candidates = top_items.drop("place").union(
                score_round(thresholds, first_shard, next_shard - 1)
            )
        top_items = top_per_key(candidates, ["voter"], order, count)
        score = (F.col("units") / score_tiles.FIXED_POINT_SCALE).alias("score")
        return stage(top_items.select("voter", "place", "item", score))


def _list_sort_key() -> Column:
    return F.struct((-F.col("weight")).alias("loss"), F.xxhash64("item").alias("hash"))


def _find_tail_boundaries(entries: DataFrame, head_size: int) -> DataFrame:
    """Return each `list` longer than `head_size`, with the sort key where its `tail` starts."""
    order = [F.desc("weight"), F.xxhash64("item")]
    boundaries = top_per_key(entries, ["list"], order, head_size + 1).filter(
        F.col("place") > head_size
    )
    return broadcast_if_small(boundaries.select("list", _list_sort_key().alias("tail")))


def _assign_shards(entries: DataFrame, work_dir: str) -> tuple[DataFrame, int]:
    """Return the entries with their item's `shard`, and the number of shards.

    Items are bucketed into levels by log2 of their list count, then spread evenly by hash in each.
    """
    entries = entries.withColumn("hash", F.xxhash64("item"))
    items = (
        entries.groupBy("hash").count().withColumn("level", F.floor(F.log2("count")))
    )
    items = stage(items, work_dir)
    level_sizes = dict(
        items.groupBy("level").agg(F.sum(F.col("count") + _ITEM_SIZE)).collect()
    )
    position, total = F.lit(0), 0
    for level in sorted(level_sizes, reverse=True):
        level_position = F.pmod("hash", F.lit(level_sizes[level])) + total
        position = F.when(F.col("level") == level, level_position).otherwise(position)
        total += level_sizes[level]
    shards = items.select("hash", F.floor(position / SHARD_SIZE).alias("shard"))
    return join_lookup(entries, shards, ["hash"], "inner").drop("hash"), math.ceil(
        total / SHARD_SIZE
    )


def _voters(
    interests: DataFrame, exclusions: DataFrame, tails: DataFrame, count: int
) -> DataFrame:
    """Return one row per `voter` with `interests`, exclusions (`vetoes`) and `heads_suffice`.

    If at most one of a user's lists has nonzero tail weights, an item outside all heads cannot
    outscore any in that list's head. It can be skipped unless too many head items are excluded.
    """
    with_tails = interests.join(tails, "list", "left")
    rows = with_tails.unionByName(
        exclusions.select(*_VOTER_ITEM_KEY), allowMissingColumns=True
    )
    interest = F.when(F.col("factor").isNotNull(), F.struct("list", "factor"))
    users = rows.groupBy("voter").agg(
        F.collect_list(interest).alias("interests"),
        F.collect_list("item").alias("vetoes"),
        ((F.count_if(F.col("tail.loss") < 0) <= 1) & (F.count("item") <= count)).alias(
            "heads_suffice"
        ),
    )
    return users.filter(F.size("interests") > 0)


def _pack_blocks(users: DataFrame, num_blocks: int, work_dir: str) -> DataFrame:
    """Pack each block of users into one row of arrays."""
    schema = users.select(
        F.array("voter").alias("voters"),
        F.array(F.col("bar").cast("bigint")).alias("bars"),
        F.array("heads_suffice").alias("heads_suffice"),
        F.array(F.lit(0)).alias("interest_counts"),
        F.col("interests.list").alias("interests"),
        F.array(F.lit(0.0)).alias("factors"),
        F.array(F.lit(0)).alias("veto_counts"),
        "vetoes",
    ).schema.toNullable()
    repartitioned = users.repartition(num_blocks, "voter")
    return stage(repartitioned.mapInArrow(score_tiles.pack_block, schema), work_dir)


def _pack_shards(entries: DataFrame, work_dir: str) -> DataFrame:
    """Pack each shard of items into one row of arrays."""
    schema = entries.select(
        F.array("item").alias("items"),
        F.array("list").alias("lists"),
        *(
            F.array(F.lit(0)).alias(name)
            for name in ("lengths", "head_lengths", "listed")
        ),
        F.array(F.lit(0.0)).alias("weights"),
    ).schema.toNullable()
    return stage(
        entries.groupBy("shard").applyInArrow(score_tiles.pack_shard, schema), work_dir
    )


def _score_shard_candidates(
    blocks: DataFrame, shards: DataFrame, count: int
) -> DataFrame:
    """Return each `voter`'s top items per shard that reach their threshold, scored in `units`."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                arrays = {name: batch[name][row].values for name in batch.column_names}
                yield from score_tiles.Tile(arrays, count).contenders()

    tiles = blocks.crossJoin(shards.hint("shuffle_replicate_nl"))
    schema = tiles.selectExpr(
        "voters[0] AS voter", "items[0] AS item", "0L AS units"
    ).schema
    return tiles.mapInArrow(score_batches, schema.toNullable())
