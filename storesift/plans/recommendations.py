"""Jobs that publish the recommender dataset and train recommenders on the feeds.

The training jobs hold out some likes and report the hit rate of their recommendations on them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storesift.catalogue.games import get_latest_games, clean_tags, get_game_tags
from storesift.catalogue.reviews import (
    REVIEW_KEY,
    get_latest_reviews,
    parse_posted_date,
    parse_recommendation,
)
from storesift.models import neighbours
from storesift.models.content import ItemSimilarityModel
from storesift.models.likes import HoldOutSplit, get_current_likes, compute_hit_rate
from storesift.operators.groups import join_lookup
from storesift.operators.ordered import with_index
from storesift.plans.text_models import is_test_item
from storesift.sources.folders import version_parts
from storesift.sources.scratch import checkpoint, resolve_output_folder, stage
from storesift.sources.snapshots import write_snapshot
from storesift.sources.tables import read_table, write_table

# Small enough that popularity only ranks the games that have no collaborative score.
_POPULARITY_TIE_BREAK_WEIGHT = 1e-4


def interactions_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `interactions`, `games` and `users` under `dataset`, and return `interactions`.

    Games and users get contiguous zero-based indexes, and no profile id or link is written.
    The three tables are published atomically, after their indexes have been validated.
    """
    titles = get_latest_games(read_table(spark, data_dir, "game_feed"), "title")
    feed = read_table(spark, data_dir, "review_feed", spread=True)
    reviews = get_latest_reviews(
        feed, is_recommended=parse_recommendation(), posted_on=parse_posted_date()
    )
    labelled_reviews = reviews.filter("is_recommended IS NOT NULL")
    ratings = checkpoint(
        join_lookup(labelled_reviews, titles.select("app_id"), ["app_id"], "semi")
    )

    reviewed_games = titles.join(ratings.select("app_id").distinct(), "app_id")
    games = with_index(reviewed_games, ["app_id"], "game_index")
    interaction_counts = ratings.groupBy("miniprofile").agg(
        F.count("*").alias("interactions")
    )
    users = with_index(interaction_counts, ["miniprofile"], "user_index")
    interactions = (
        ratings.join(users, "miniprofile")
        .join(games, "app_id")
        .select("user_index", "game_index", "app_id", "is_recommended", "posted_on")
    )
    tables = {
        "interactions": interactions,
        "games": games.select("game_index", "app_id", "title"),
        "users": users.select("user_index", "interactions"),
    }
    dataset = version_parts(
        spark, f"{resolve_output_folder(spark, output_dir)}/dataset"
    )
    with dataset.publish() as pending_path:
        written = {
            name: write_table(df, f"{pending_path}/{name}")
            for name, df in tables.items()
        }
        validate_indexes(**written)
    return spark.read.schema(interactions.schema).parquet(
        f"{dataset.latest_path()}/interactions"
    )


def validate_indexes(
    interactions: DataFrame, games: DataFrame, users: DataFrame
) -> None:
    """Raise ValueError if an interaction references an index missing from `games` or `users`."""
    unknown_games, unknown_users = (
        interactions.select(index_col).distinct().join(lookup_df, index_col, "anti")
        for index_col, lookup_df in (("game_index", games), ("user_index", users))
    )
    if not unknown_games.union(unknown_users).isEmpty():
        raise ValueError("the export holds an index that is not in its table")


def co_recommended_games(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """For each game, list the games most often recommended by the same users.

    `similarity` is the Jaccard similarity of the users who like each game. Every user counts,
    however many games they like, and a pair of games needs at least two users in common.
    """
    likes = stage(get_current_likes(read_table(spark, data_dir, "review_feed")))
    similar_games = neighbours.find_similar_games(likes, count)
    return similar_games.select(
        "app_id", "place", "other_app_id", "shared", "similarity"
    )


def recommend_popular(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Recommend the most liked games that each user has not reviewed (the popularity baseline).

    `hit` flags the game that matches the user's held-out like.
    """
    split = _build_holdout_split(spark, data_dir)
    held_out = split.held_out.withColumnRenamed("app_id", "hidden")
    recs = split.most_popular(count).join(held_out, "miniprofile", "left")
    is_hit = F.col("app_id").eqNullSafe(F.col("hidden"))
    return recs.select("miniprofile", "place", "app_id", "likes", is_hit.alias("hit"))


def recommend_collaborative(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Recommend games to each user with item-based collaborative filtering.

    Writes `model`, `recommendations` and `report` under `collaborative`.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/collaborative"
    split = _build_holdout_split(spark, data_dir)
    model = _save_model(
        neighbours.build_collaborative_model(split.training), f"{folder}/model"
    )
    recs = neighbours.recommend(split, model, count, _POPULARITY_TIE_BREAK_WEIGHT)
    recs = write_snapshot(recs, f"{folder}/recommendations")
    write_snapshot(
        compute_hit_rate("collaborative", recs, split.held_out), f"{folder}/report"
    )
    return recs


def recommend_hybrid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Recommend games by combining collaborative filtering, tag similarity and popularity.

    Writes `model`, `popularity`, `recommendations` and `report` under `hybrid`. The report
    compares the hit rate with the popularity baseline.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/hybrid"
    games = stage(get_game_tags(read_table(spark, data_dir, "game_feed")))
    split = _build_holdout_split(spark, data_dir, catalogue=games.select("app_id"))
    model = _save_model(neighbours.build_hybrid_model(split, games), f"{folder}/model")
    write_snapshot(split.ranking, f"{folder}/popularity")
    recs = neighbours.recommend(split, model, count, popularity_weight=1.0)
    recs = write_snapshot(recs, f"{folder}/recommendations")
    baseline = compute_hit_rate("popular", split.most_popular(count), split.held_out)
    write_snapshot(
        compute_hit_rate("hybrid", recs, split.held_out).union(baseline),
        f"{folder}/report",
    )
    return recs


def recommend_new_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Recommend games with no reviews yet (cold start), using their store page tags.

    A fifth of the catalogue simulates new releases, and its likes are held out. Writes
    `recommendations` and `report` under `new_games`.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/new_games"
    feed = read_table(spark, data_dir, "game_feed")
    games = stage(
        get_latest_games(feed.withColumn("tags", clean_tags()), "item_id", "tags")
    )
    all_likes = get_current_likes(read_table(spark, data_dir, "review_feed"))
    likes = stage(all_likes.join(games.drop("tags"), "app_id"))
    is_new = is_test_item()
    recs = neighbours.recommend_unreviewed(
        likes.filter(~is_new).select(*REVIEW_KEY),
        games.filter(~is_new),
        games.filter(is_new),
        count,
    )
    recs = write_snapshot(recs, f"{folder}/recommendations")
    write_snapshot(
        compute_hit_rate("new_games", recs, likes.filter(is_new)), f"{folder}/report"
    )
    return recs


def _build_holdout_split(
    spark: SparkSession, data_dir: str, catalogue: DataFrame | None = None
) -> HoldOutSplit:
    return HoldOutSplit.of(
        read_table(spark, data_dir, "review_feed", spread=True), catalogue
    )


def _save_model(model: ItemSimilarityModel, folder: str) -> ItemSimilarityModel:
    """Write the model's `links` and `lists` tables, and return the model reloaded from them."""
    tables = model._asdict().items()
    return ItemSimilarityModel._make(
        write_snapshot(df, f"{folder}/{name}") for name, df in tables
    )
