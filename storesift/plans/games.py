"""Jobs that build a typed catalogue from the latest raw row of each game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storesift.catalogue.games import (
    parse_advertised_rating,
    get_latest_games,
    explode_offers,
    get_game_tags,
)
from storesift.functions import markup
from storesift.functions.basics import null_if_empty, trimmed
from storesift.functions.values import written_date
from storesift.operators.cooccurrence import count_cooccurrences
from storesift.operators.groups import join_lookup
from storesift.operators.minhash import find_nearest_sets
from storesift.sources.scratch import resolve_output_folder, stage_and_aggregate
from storesift.sources.snapshots import write_snapshot
from storesift.sources.tables import read_table

_ROLES = ("developer", "publisher")
_LINKED_NAMES = markup.each("a", markup.plain())


def games_typed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `games_typed`: each game's cleaned text fields, release date and rating.

    Imprecise or invalid dates and other unparseable values become null; the game is not dropped.
    """
    feed = read_table(spark, data_dir, "game_feed")
    positive_pct, review_count = parse_advertised_rating()
    typed_games = get_latest_games(
        feed, "title", "about", "description", "date_release", "rating"
    ).select(
        "app_id",
        null_if_empty(trimmed("title")).alias("title"),
        null_if_empty(markup.plain_text("about")).alias("about"),
        null_if_empty(markup.plain_text("description")).alias("description"),
        written_date(trimmed("date_release")).alias("release_date"),
        positive_pct.alias("positive_pct"),
        review_count.alias("review_count"),
    )
    return write_snapshot(
        typed_games, f"{resolve_output_folder(spark, output_dir)}/games_typed"
    )


def game_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each game's purchase section into offers with platforms, prices and discount.

    Prices are in cents, and null for currencies other than dollars. `discount` is the saving as a
    fraction of the old price.
    """
    games = get_latest_games(read_table(spark, data_dir, "game_feed"), "products")
    discount_cents = F.col("old_price_cents") - F.col("price_cents")
    discount = F.try_divide(discount_cents, "old_price_cents")
    return explode_offers(games, "app_id").withColumn("discount", discount)


def game_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the developer and publisher markup into one row per game, role and name.

    Each link is one name, so a comma inside it does not split the name.
    """
    games = get_latest_games(read_table(spark, data_dir, "game_feed"), *_ROLES)
    roles = games.unpivot("app_id", list(_ROLES), "role", "links")
    names = F.array_distinct(F.array_remove(markup.read("links", _LINKED_NAMES), ""))
    credits = roles.select("app_id", "role", F.posexplode(names).alias("index", "name"))
    return credits.select(
        "app_id", "role", "name", (F.col("index") + 1).alias("position")
    )


def game_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each game's tags with their IDF weight: ln(total games / games with the tag)."""
    feed = read_table(spark, data_dir, "game_feed")
    games, total_games = stage_and_aggregate(get_game_tags(feed), F.count("*"))
    exploded_tags = games.select("app_id", F.posexplode("tags").alias("index", "tag"))
    tag_counts = exploded_tags.groupBy("tag").agg(F.count("*").alias("tag_games"))
    return join_lookup(exploded_tags, tag_counts, ["tag"], "inner").select(
        "app_id",
        "tag",
        (F.col("index") + 1).alias("position"),
        "tag_games",
        F.ln(total_games / F.col("tag_games")).alias("weight"),
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games that share each pair of tags, keeping pairs with at least two games.

    `lift` is that count divided by the count expected under independence among tagged games.
    """
    games = get_game_tags(read_table(spark, data_dir, "game_feed")).filter(
        "size(tags) > 0"
    )
    games, total_games = stage_and_aggregate(games, F.count("*"))
    exploded_tags = games.select(
        F.col("app_id").alias("owner"), F.explode("tags").alias("item")
    )
    tag_counts = exploded_tags.groupBy("item").count()
    pairs = (
        count_cooccurrences(exploded_tags)
        .filter("shared >= 2")
        .toDF("tag_a", "tag_b", "games")
    )
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs,
            tag_counts.toDF(f"tag_{side}", f"games_{side}"),
            [f"tag_{side}"],
            "inner",
        )
    tag_count_product = F.col("games_a").cast("double") * F.col("games_b")
    lift = F.col("games").cast("double") * total_games / tag_count_product
    return pairs.select("tag_a", "tag_b", "games", lift.alias("lift"))


def approx_similar_games(
    spark: SparkSession, data_dir: str, count: int = 10, min_similarity: float = 0.5
) -> DataFrame:
    """Find each game's approximate nearest neighbours by tags, for a "more like this" list.

    Similarities are exact. A few neighbours near the threshold may be missed.
    """
    tag_sets = get_game_tags(read_table(spark, data_dir, "game_feed")).toDF(
        "item", "tokens"
    )
    neighbours = find_nearest_sets(tag_sets, count, min_similarity)
    return neighbours.select(
        F.col("item").alias("app_id"),
        F.col("other").alias("other_app_id"),
        "similarity",
    )
