"""Exact co-occurrence counts, and exact nearest neighbour search based on them.

The input is a DataFrame of distinct (`owner`, `item`) rows, such as games and their tags, or users
and the games they like. The counts are the product of that sparse matrix with its transpose.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.operators.groups import distinct_top_per_key, join_lookup, top_per_key
from storesift.operators.mask_search import MaskIndex
from storesift.operators.rows import get_task_count
from storesift.session import setting
from storesift.sources.scratch import broadcast_if_small, checkpoint, stage

CHUNK_SIZE = 256
# The largest owners are excluded from the matrix product and encoded as one bit each in a long.
MASK_BITS = 64

_MATCH_COLUMNS = ["item", "other", "shared", "similarity"]


def count_cooccurrences(
    owner_items: DataFrame,
    owner_sizes: DataFrame | None = None,
    masks: DataFrame | None = None,
) -> DataFrame:
    """Count the owners common to each pair of items (`item` < `other`), as `shared`.

    Each owner's items are split into chunks of about CHUNK_SIZE. The unit of work is a pair of
    chunks, so large owners are spread across the cluster, and each task pre-aggregates its
    counts before they are shuffled.

    `owner_sizes` is an optional precomputed result of `get_large_owner_sizes`. If `masks` is given
    for some items, each pair also gets `common_bits`, the number of bits set in both masks.
    """
    owner_sizes = (
        get_large_owner_sizes(owner_items) if owner_sizes is None else owner_sizes
    )
    chunk_counts = owner_sizes.select(
        "owner", F.ceil(F.col("count") / CHUNK_SIZE).alias("chunks")
    )
    element = F.col("item")
    item_a = F.col("a")
    item_b = F.col("b")
    extra_columns = []
    if masks is not None:
        owner_items = join_lookup(
            owner_items.filter("item IS NOT NULL"), masks, ["item"]
        ).fillna({"mask": 0})
        element = F.struct("item", "mask")
        item_a = F.col("a.item")
        item_b = F.col("b.item")
        extra_columns = [F.expr("bit_count(a.mask & b.mask)").alias("common_bits")]
    chunk = F.pmod(F.xxhash64("item"), F.col("chunks"))
    other_chunk = F.col("partner")
    tile_key = ["owner", "low", "high"]
    tiles = (
        join_lookup(owner_items, chunk_counts, ["owner"])
        .fillna({"chunks": 1})
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumns(
            {"low": F.least(chunk, other_chunk), "high": F.greatest(chunk, other_chunk)}
        )
        .repartition(get_task_count(owner_items), *tile_key)
        .groupBy(*tile_key)
        .agg(
            F.collect_list(F.when(chunk == F.col("low"), element)).alias("left"),
            F.collect_list(F.when(chunk == F.col("high"), element)).alias("right"),
        )
    )
    pairs = (
        tiles.select("low", "high", "right", F.explode("left").alias("a"))
        .select("low", "high", "a", F.explode("right").alias("b"))
        .filter((F.col("low") != F.col("high")) | (item_a < item_b))
    )
    pair_key = F.least(item_a, item_b).alias("item"), F.greatest(item_a, item_b).alias(
        "other"
    )
    return pairs.groupBy(*pair_key, *extra_columns).agg(F.count("*").alias("shared"))


def nearest_by_owners(owner_items: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Find each item's `k` nearest neighbours by the Jaccard similarity of their owner sets.

    Returns `item`, `other`, `shared`, `similarity` and `place`; ties go to the smallest `other`.
    `owner_items` is read more than once and should be staged.

    All owners are counted, but an owner of every item does not make the cost quadratic. The
    largest owners are encoded as a bitmask per item, which is used to correct the pair counts
    from the remaining owners. Pairs that share only large owners are found by mask search:
    first among nearby masks, then among all that could beat the current k-th neighbour.
    """
    owner_sizes = broadcast_if_small(get_large_owner_sizes(owner_items))
    large_owners = get_largest_owners(owner_sizes)
    items, pair_counts = compute_masks_and_counts(
        owner_items, large_owners, owner_sizes, min_shared
    )
    top_k = top_per_key(
        _add_large_owner_counts(pair_counts, items), ["item"], _similarity_order(), k
    )
    # The final join sorts each pair in both directions. Coalescing its partitions by input size
    # would make its tasks use too much memory.
    with setting(
        owner_items.sparkSession,
        "spark.sql.adaptive.coalescePartitions.enabled",
        "false",
    ):
        neighbours = stage(top_k)
    if len(large_owners) < min_shared:
        return neighbours.drop("bits")

    # Mask search cannot change the neighbours of an item with too few large owners.
    may_change = F.col("bits") >= min_shared
    finalised = neighbours.filter(~may_change).drop("bits")
    top_k = neighbours.filter(may_change).drop("bits")
    eligible = stage(items.filter(F.bit_count("mask") >= min_shared))
    index = MaskIndex.of(eligible, len(large_owners), k)
    for search in (index.nearby, index.reaching):
        top_k = stage(top_k)
        thresholds = top_k.filter(F.col("place") == k).select(
            "item", F.col("similarity").alias("bar")
        )
        queries = eligible.join(thresholds, "item", "left").fillna({"bar": 0.0})
        candidates = _with_similarity(
            search(queries.filter("bit_count(mask) / size >= bar")), F.lit(0)
        )
        # Mask-only scores underestimate pairs that were already counted, so keep the higher score.
        qualifying = candidates.filter(
            f"shared >= {min_shared} AND similarity >= bar"
        ).select(*_MATCH_COLUMNS)
        matches = (
            top_k.union(
                distinct_top_per_key(qualifying, ["item"], _similarity_order(), k)
            )
            .groupBy("item", "other")
            .agg(
                F.max("shared").alias("shared"), F.max("similarity").alias("similarity")
            )
        )
        top_k = top_per_key(matches, ["item"], _similarity_order(), k)
    return finalised.union(top_k)


def get_large_owner_sizes(owner_items: DataFrame) -> DataFrame:
    """Return each `owner` with more than CHUNK_SIZE items, along with its item `count`."""
    return owner_items.groupBy("owner").count().filter(F.col("count") > CHUNK_SIZE)


def get_largest_owners(owner_sizes: DataFrame) -> list[str]:
    """Return up to MASK_BITS owners from the result of `get_large_owner_sizes`, largest first."""
    return [
        row["owner"]
        for row in owner_sizes.orderBy(F.desc("count"), "owner").take(MASK_BITS)
    ]


def compute_masks_and_counts(
    owner_items: DataFrame,
    large_owners: list[str],
    owner_sizes: DataFrame | None = None,
    min_shared: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Return each item's `size` and `mask` of `large_owners`, plus pair counts for other owners.

    Pairs that share fewer than `min_shared` owners, including the large ones, are dropped.
    """
    owner_bit = (
        F.array_position(F.lit(large_owners).cast("array<string>"), F.col("owner")) - 1
    )
    with_bits = owner_items.withColumn(
        "bit", F.when(owner_bit >= 0, owner_bit.cast("int"))
    )
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit")))
    items = with_bits.groupBy("item").agg(
        F.count("*").alias("size"), F.coalesce(mask, F.lit(0)).alias("mask")
    )
    remaining = with_bits.filter("bit IS NULL").drop("bit")
    if min_shared <= 1 or not large_owners:
        return items, count_cooccurrences(remaining, owner_sizes).filter(
            F.col("shared") >= min_shared
        )

    # Most pairs share a single owner. Carrying the masks lets us filter them out before any join.
    items = checkpoint(items)
    masks = broadcast_if_small(items.filter("mask != 0").select("item", "mask"))
    meets_min_shared = F.col("shared") + F.col("common_bits") >= min_shared
    return items, count_cooccurrences(remaining, owner_sizes, masks).filter(
        meets_min_shared
    ).drop("common_bits")


def _similarity_order() -> list[Column]:
    return [F.desc("similarity"), F.asc("other")]


def _add_large_owner_counts(pair_counts: DataFrame, items: DataFrame) -> DataFrame:
    """Return each pair in both directions, with large owners counted in `shared` and `similarity`.

    `bits` is the number of large owners that have `item`.
    """
    other_items = items.toDF("other", "other_size", "other_mask")
    pairs = join_lookup(
        join_lookup(pair_counts, items, ["item"], "inner"),
        other_items,
        ["other"],
        "inner",
    )
    forward = "item", "other", F.bit_count("mask")
    reverse = "other", "item", F.bit_count("other_mask")
    directions = F.stack(F.lit(2), *forward, *reverse).alias("item", "other", "bits")
    return _with_similarity(pairs, F.col("shared")).select(
        directions, "shared", "similarity"
    )


def _with_similarity(pairs: DataFrame, base_count: Column) -> DataFrame:
    shared = (
        base_count + F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask")))
    ).cast("bigint")
    similarity = shared / (F.col("size") + F.col("other_size") - shared)
    return pairs.withColumns({"shared": shared, "similarity": similarity})
