"""Item-to-item recommenders (Deshpande and Karypis, 2004).

A user's score for a game is the sum of their liked games' similarities to it. The models are
not pruned, and `get_top_items` finds each user's exact top games without scoring every
user-game pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storesift.models.content import ItemSimilarityModel, build_tag_model, list_id
from storesift.models.likes import HoldOutSplit
from storesift.operators.best_items import get_top_items
from storesift.operators.cooccurrence import (
    count_cooccurrences,
    get_large_owner_sizes,
    get_largest_owners,
    compute_masks_and_counts,
    nearest_by_owners,
)
from storesift.operators.groups import join_lookup
from storesift.sources.scratch import stage

# A single shared user is treated as noise.
MIN_SHARED_USERS = 2

# The hybrid model sums three estimates of the probability that a game is a user's next like.
# Popularity (the game's share of all likes) has weight 1; these are the weights of the other two.
TAG_WEIGHT = 1.5
COLLABORATIVE_WEIGHT = 0.4
# Smoothing prior: co-occurrence counts are shrunk as if this many more users liked the game.
PRIOR_USERS = 10

# Similarity measures over the `shared` user count and per-game user counts (`fans`, `other_fans`).
_JACCARD_EXPR = "shared / (fans + other_fans - shared)"
_SMOOTHED_CONFIDENCE_EXPR = f"(shared - 1) / (fans + {PRIOR_USERS})"


def find_similar_games(likes: DataFrame, count: int) -> DataFrame:
    """Find each game's `count` nearest games by shared users: `place`, `shared`, `similarity`."""
    nearest = nearest_by_owners(_to_owner_items(likes), count, MIN_SHARED_USERS)
    return nearest.withColumnsRenamed({"item": "app_id", "other": "other_app_id"})


def build_collaborative_model(likes: DataFrame) -> ItemSimilarityModel:
    """Build a model from the Jaccard similarity of the sets of users who like each game."""
    return _build_cooccurrence_model(likes, _JACCARD_EXPR)


def build_hybrid_model(split: HoldOutSplit, games: DataFrame) -> ItemSimilarityModel:
    """Combine co-occurrence with tag similarity, which also covers games without reviews."""
    candidates = games.join(split.ranking.select("app_id", "likes"), "app_id", "left")
    tag_model = build_tag_model(
        games, candidates.withColumn("appeal", F.zeroifnull("likes") + 1)
    )
    return (
        _build_cooccurrence_model(split.training, _SMOOTHED_CONFIDENCE_EXPR)
        .times(COLLABORATIVE_WEIGHT)
        .plus(tag_model.times(TAG_WEIGHT))
    )


def recommend(
    split: HoldOutSplit,
    model: ItemSimilarityModel,
    count: int,
    popularity_weight: float,
) -> DataFrame:
    """Return the top `count` unseen games for each user, with `place` and `score`.

    A popularity term is added to each model score: the game's weighted share of all likes,
    multiplied by (the user's number of likes + 1).
    """
    popularity = F.col("likes") * (popularity_weight / max(split.training.count(), 1))
    seen = split.reviews.filter("NOT held_out")
    return _rank_games(
        split.training, seen, model, split.ranking.select("app_id", popularity), count
    )


def recommend_unreviewed(
    likes: DataFrame, games: DataFrame, releases: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` `releases` per user in `likes`, by tag similarity to their `games`.

    Users with too few tag matches are backfilled with non-matching releases.
    """
    model = build_tag_model(games, releases.withColumn("appeal", F.lit(1)))
    return _rank_games(
        likes, likes.limit(0), model, releases.select("app_id", F.lit(0.0)), count
    )


def _to_owner_items(likes: DataFrame) -> DataFrame:
    return likes.select(
        F.col("miniprofile").alias("owner"), F.col("app_id").alias("item")
    )


def _build_cooccurrence_model(
    likes: DataFrame, similarity_expr: str
) -> ItemSimilarityModel:
    """Link all games with enough shared users. `similarity_expr` must increase with that count.

    All users count equally, but just two who like most of the catalogue make the matrix dense.
    Games with the same heavy users and the same total user count are therefore grouped, with one
    list per group for the similarity due to those users alone. Each game's own list holds the
    residual from the remaining users, so the two sum to the exact similarity.
    """
    owner_items = _to_owner_items(likes)
    heavy_users = get_largest_owners(get_large_owner_sizes(owner_items))
    games, counts = compute_masks_and_counts(owner_items, heavy_users)
    games = stage(games.withColumnRenamed("size", "fans"))
    others = games.toDF("other", "other_fans", "other_mask")
    weight = F.when(
        F.col("shared") >= MIN_SHARED_USERS, F.expr(similarity_expr)
    ).otherwise(0.0)

    # Most pairs share too few users, so filter before expanding them to both directions.
    pair_cols = ["item", "fans", "other_fans", "other"]
    both_directions = F.stack(F.lit(2), *pair_cols, *reversed(pair_cols)).alias(
        *pair_cols
    )
    counts = counts.filter(F.col("shared") >= MIN_SHARED_USERS - len(heavy_users))
    pairs = counts.withColumnRenamed("shared", "counted")
    pairs = (
        join_lookup(
            join_lookup(pairs, games, ["item"], "inner"), others, ["other"], "inner"
        )
        .withColumn(
            "shared", F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask")))
        )
        .filter(F.col("shared") + F.col("counted") >= MIN_SHARED_USERS)
        .select(both_directions, "shared", "counted")
        .withColumn("from_group", weight)
        .withColumn("shared", F.col("shared") + F.col("counted"))
    )
    game_list_id = list_id("game", "item")
    group_list_id = list_id("group", "mask", "fans")
    links = games.select("item", game_list_id, F.lit(1.0))
    lists = pairs.select(game_list_id, "other", weight - F.col("from_group"))

    if len(heavy_users) >= MIN_SHARED_USERS:
        grouped = games.filter(F.bit_count("mask") >= MIN_SHARED_USERS)
        group_pairs = _find_cooccurring_groups(
            owner_items.filter(F.col("owner").isin(heavy_users)), grouped
        )
        entries = join_lookup(
            group_pairs, others, ["other_mask", "other_fans"], "inner"
        )
        links = links.union(grouped.select("item", group_list_id, F.lit(1.0)))
        lists = lists.union(entries.select(group_list_id, "other", weight))
    return ItemSimilarityModel(
        links.toDF("app_id", "list", "factor"),
        lists.toDF("list", "other_app_id", "weight"),
    )


def _find_cooccurring_groups(
    heavy_user_items: DataFrame, games: DataFrame
) -> DataFrame:
    """Return the pairs of game groups that share enough heavy users, including self-pairs.

    Co-occurrences are counted on one representative game per group.
    """
    groups = stage(games.groupBy("mask", "fans").agg(F.min("item").alias("item")))
    counts = count_cooccurrences(heavy_user_items.join(groups, "item", "semi"))
    both_directions = F.stack(F.lit(2), "item", "other", "other", "item").alias(
        "item", "other"
    )
    pairs = counts.filter(F.col("shared") >= MIN_SHARED_USERS).select(
        both_directions, "shared"
    )
    pairs = pairs.union(groups.select("item", "item", F.bit_count("mask")))
    others = groups.toDF("other_mask", "other_fans", "other")
    pairs = join_lookup(
        join_lookup(pairs, groups, ["item"], "inner"), others, ["other"], "inner"
    )
    return pairs.drop("item", "other")


def _rank_games(
    likes: DataFrame,
    seen: DataFrame,
    model: ItemSimilarityModel,
    candidates: DataFrame,
    count: int,
) -> DataFrame:
    """Rank games per user. `candidates` has every game and its baseline weight for all users."""
    factors = likes.join(model.links, "app_id").groupBy("miniprofile", "list")
    # Sum as decimals so the result does not depend on row order.
    user_factors = factors.agg(
        F.sum(F.col("factor").cast("decimal(28, 18)")).cast("double")
    )
    users = likes.groupBy("miniprofile").count()
    interests = user_factors.union(
        users.select("miniprofile", list_id("all"), F.col("count") + 1)
    )
    top_items = get_top_items(
        interests.toDF("voter", "list", "factor"),
        model.lists.union(candidates.select(list_id("all"), "*")).toDF(
            "list", "item", "weight"
        ),
        seen.select("miniprofile", "app_id").toDF("voter", "item"),
        count,
    )
    return top_items.toDF("miniprofile", "place", "app_id", "score")
