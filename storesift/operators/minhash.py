"""Approximate nearest neighbour search over sets, using MinHash LSH banding (Broder, 1997).

The search starts with long bands, whose buckets stay small even when a set's tokens are common.
Sets that already have enough close neighbours stop early, and the rest continue with shorter
bands. Buckets are never truncated.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.operators.groups import distinct_top_per_key, top_per_key
from storesift.operators.rows import get_task_count
from storesift.sources.scratch import stage, stage_and_aggregate, workspace

MIN_BAND_LENGTH = 3
# Probability of finding a neighbour right at the similarity threshold. It is higher for closer ones.
RECALL_AT_THRESHOLD = 0.97


def find_nearest_sets(sets: DataFrame, k: int, min_similarity: float) -> DataFrame:
    """Find up to `k` nearest neighbours per item, given rows of `item` and distinct `tokens`.

    Returns `item`, `other`, `place` and the exact Jaccard `similarity`, which is at least
    `min_similarity`. Only `k` + 1 representatives of identical sets are kept as candidates, since
    no item's top `k` can use more.
    """
    band_miss_probability = 1 - min(min_similarity, 0.99) ** MIN_BAND_LENGTH
    num_bands = math.ceil(math.log(1 - RECALL_AT_THRESHOLD, band_miss_probability))
    token_hashes = F.sort_array(F.transform("tokens", lambda token: F.xxhash64(token)))
    hashed_sets = sets.filter(F.size("tokens") > 0).select(
        "item", token_hashes.alias("tokens")
    )
    with workspace(sets.sparkSession) as work_dir:
        queries, num_sets = stage_and_aggregate(hashed_sets, F.count("*"), work_dir)
        representatives = top_per_key(queries, ["tokens"], ["item"], k + 1).drop(
            "place"
        )
        neighbours = None
        for band_length in _band_lengths(num_sets):
            matches = score_candidate_pairs(
                queries, representatives, num_bands, band_length
            )
            matches = matches.filter(F.col("similarity") >= min_similarity)
            matches = (
                matches
                if neighbours is None
                else matches.union(neighbours.drop("place"))
            )
            top_k = distinct_top_per_key(
                matches, ["item"], [F.desc("similarity"), "other"], k
            )
            neighbours = stage(
                top_k, work_dir if band_length > MIN_BAND_LENGTH else None
            )
            # At this threshold, these bands have the same recall as the shortest at `min_similarity`.
            meets_threshold = F.col("similarity") >= min_similarity ** (
                MIN_BAND_LENGTH / band_length
            )
            completed = neighbours.filter((F.col("place") == k) & meets_threshold)
            queries = queries.join(completed, "item", "anti")
        return neighbours


def score_candidate_pairs(
    queries: DataFrame, targets: DataFrame, num_bands: int, band_length: int
) -> DataFrame:
    """Return `item`, `other` and `similarity` for each candidate pair, once per matching band."""

    def with_buckets(sets: DataFrame) -> DataFrame:
        partitioned = sets.repartition(get_task_count(sets), "item")
        return partitioned.withColumn(
            "bucket", F.explode(_lsh_buckets(num_bands, band_length))
        )

    # Force a sort-merge join: the planner's size estimate ignores the explode, so it would broadcast.
    bucketed_targets = (
        with_buckets(targets).toDF("other", "other_tokens", "bucket").hint("merge")
    )
    intersection_size = F.size(F.array_intersect("tokens", "other_tokens"))
    similarity = intersection_size / (
        F.size("tokens") + F.size("other_tokens") - intersection_size
    )
    pairs = (
        with_buckets(queries).join(bucketed_targets, "bucket").filter("item != other")
    )
    return pairs.select("item", "other", similarity.alias("similarity"))


def _band_lengths(num_sets: int) -> list[int]:
    """Return halving band lengths, starting at one where even 50%-similar sets rarely collide."""
    lengths = [MIN_BAND_LENGTH]
    while 4 ** lengths[0] <= num_sets:
        lengths.insert(0, 2 * lengths[0])
    return lengths


def _lsh_buckets(num_bands: int, band_length: int) -> Column:
    """Return an array with the set's LSH bucket for each band."""

    def compute_minhash(band: Column, seed: int) -> Column:
        return F.array_min(
            F.transform("tokens", lambda token: F.xxhash64(band, F.lit(seed), token))
        )

    def compute_bucket(band: Column) -> Column:
        return F.xxhash64(*(compute_minhash(band, seed) for seed in range(band_length)))

    return F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), compute_bucket)
