"""Jobs that maintain the latest version of games and reviews, and track their change history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storesift.catalogue.games import (
    SCRAPE_ORDER,
    get_latest_games,
    explode_offers,
    get_game_snapshots,
)
from storesift.catalogue.reviews import (
    AUTHOR_FIRST_KEY,
    REVIEW_KEY,
    get_latest_reviews,
    has_review_key,
    parse_recommendation,
)
from storesift.crawl.captures import FETCH_ORDER
from storesift.crawl.readings import captured_games, explode_cards, review_pages
from storesift.crawl.storefront import CARD_FIELDS, GAME_FIELDS
from storesift.operators.groups import first_per_key, latest_per_key, merge_latest
from storesift.operators.ordered import OrderedGroups
from storesift.sources.scratch import resolve_output_folder
from storesift.sources.snapshots import has_snapshot, read_snapshot, write_snapshot
from storesift.sources.tables import read_table

_GAME_VALUE_COLUMNS = [name for name in GAME_FIELDS if name != "app_id"]
_REVIEW_VALUE_COLUMNS = [name for name in CARD_FIELDS if name not in REVIEW_KEY]


def games_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the captured game pages into the `catalogue` table, which has one row per game.

    A missing table is seeded with the latest games in `game_feed`. The more recent row replaces
    the other in full, and `outcome` records the merge result. Rows are never deleted.
    """
    feed_games = get_latest_games(
        read_table(spark, data_dir, "game_feed"), *_GAME_VALUE_COLUMNS, "scraped_at"
    )
    games = captured_games(
        read_table(spark, data_dir, "captures", spread=True), *FETCH_ORDER
    )
    updates = latest_per_key(games, ["app_id"], FETCH_ORDER)
    return _upsert(
        f"{resolve_output_folder(spark, output_dir)}/catalogue",
        ["app_id"],
        initial=feed_games.select(*GAME_FIELDS, F.col("scraped_at").alias("seen_at")),
        fresh=updates.select(*GAME_FIELDS, F.col("fetched_at").alias("seen_at")),
    )


def reviews_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the captured cards into `stored_reviews`, which has one row per game and author.

    A missing table is seeded with the latest reviews in `review_feed`. The more recent row
    replaces the other in full, and `outcome` records the merge result.
    """
    feed = read_table(spark, data_dir, "review_feed")
    feed_reviews = get_latest_reviews(feed, *_REVIEW_VALUE_COLUMNS, "scraped_at")
    captures = read_table(spark, data_dir, "captures", spread=True)
    requests = read_table(spark, data_dir, "crawl_requests", spread=True)
    pages = review_pages(captures, requests, "fetched_at")
    order_cols = [*FETCH_ORDER, "card_no"]
    cards = explode_cards(pages, *order_cols, "app_id").filter(has_review_key())
    updates = latest_per_key(cards, AUTHOR_FIRST_KEY, order_cols)
    return _upsert(
        f"{resolve_output_folder(spark, output_dir)}/stored_reviews",
        AUTHOR_FIRST_KEY,
        initial=feed_reviews.select(
            "app_id", *CARD_FIELDS, F.col("scraped_at").alias("seen_at")
        ),
        fresh=updates.select(
            "app_id", *CARD_FIELDS, F.col("fetched_at").alias("seen_at")
        ),
    )


def reviews_feed_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `compacted_reviews`: each review's latest record, first-seen time and record count.

    Rows without a game or an author cannot be matched, so each is kept as a separate review.
    """
    feed = read_table(spark, data_dir, "review_feed").drop("run_id")
    compacted = latest_per_key(
        feed.withColumn("lone_item", F.when(~has_review_key(), F.col("item_id"))),
        [*AUTHOR_FIRST_KEY, "lone_item"],
        SCRAPE_ORDER,
        first_seen_at=F.min("scraped_at"),
        copies=F.count("*"),
    ).select("item_id", "scraped_at", "app_id", *CARD_FIELDS, "first_seen_at", "copies")
    return write_snapshot(
        compacted, f"{resolve_output_folder(spark, output_dir)}/compacted_reviews"
    )


def game_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `game_history`: an SCD Type 2 table with every version of each game's fields.

    A version is valid from its first scrape until the next version's. Reverting to earlier
    values creates a new version.
    """
    feed = read_table(spark, data_dir, "game_feed")
    details = F.struct(*_GAME_VALUE_COLUMNS)
    has_changed = ~details.eqNullSafe(F.col("earlier"))
    versioned_snapshots = (
        OrderedGroups.of(
            get_game_snapshots(feed, *_GAME_VALUE_COLUMNS),
            ["app_id"],
            ["scraped_at"],
            feed.select("app_id"),
        )
        .with_previous("earlier", details)
        .with_running_sum("version_no", has_changed.cast("int"))
        .rows
    )
    # A version's first row sets its `valid_from` and the previous version's `valid_to`.
    version = F.col("version_no")
    closes_previous = has_changed & (version > 1)
    affected_versions = F.when(
        closes_previous, F.array(version, version - 1)
    ).otherwise(F.array(version))
    events = versioned_snapshots.select(
        "app_id",
        "scraped_at",
        "version_no",
        F.when(has_changed, details).alias("opens_with"),
        F.explode(affected_versions).alias("touched"),
    )
    is_same_version = F.col("touched") == version
    history = (
        events.groupBy("app_id", F.col("touched").cast("int").alias("version_no"))
        .agg(
            F.any_value(F.when(is_same_version, F.col("opens_with")), True).alias(
                "details"
            ),
            F.min("scraped_at").alias("valid_from"),
            F.max(F.when(~is_same_version, F.col("scraped_at"))).alias("valid_to"),
            F.count_if(is_same_version).alias("sightings"),
        )
        .select(
            "app_id", "details.*", "version_no", "valid_from", "valid_to", "sightings"
        )
    )
    return write_snapshot(
        history, f"{resolve_output_folder(spark, output_dir)}/game_history"
    )


def offer_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change in an offer's dollar price between consecutive observations."""
    feed = read_table(spark, data_dir, "game_feed")
    offers = explode_offers(
        get_game_snapshots(feed, "products"), "app_id", "scraped_at"
    ).filter("offer_id != ''")
    key_cols = ["app_id", "offer_id", "scraped_at"]
    prices = first_per_key(
        offers.select(*key_cols, "offer_no", "price_cents"), key_cols, ["offer_no"]
    )
    series = OrderedGroups.of(
        prices.filter("price_cents IS NOT NULL"),
        ["app_id", "offer_id"],
        ["scraped_at"],
        sized_by=feed.select("app_id"),
    )
    lagged = series.with_previous(
        "previous", F.struct("scraped_at", "price_cents")
    ).rows
    return lagged.filter("price_cents != previous.price_cents").select(
        "app_id",
        "offer_id",
        F.col("scraped_at").alias("changed_at"),
        F.col("previous.scraped_at").alias("previous_at"),
        "price_cents",
        F.col("previous.price_cents").alias("previous_cents"),
    )


def review_verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change in an author's recommendation of a game between crawls."""
    feed = read_table(spark, data_dir, "review_feed").filter(has_review_key())
    key_cols = [*AUTHOR_FIRST_KEY, "scraped_at"]
    recommendations = feed.select(
        *key_cols, "item_id", parse_recommendation().alias("is_recommended")
    )
    valid_recommendations = latest_per_key(
        recommendations, key_cols, ["item_id"]
    ).filter("is_recommended IS NOT NULL")
    series = OrderedGroups.of(
        valid_recommendations,
        AUTHOR_FIRST_KEY,
        ["scraped_at"],
        feed.select(*REVIEW_KEY),
    )
    lagged = series.with_previous(
        "previous", F.struct("scraped_at", "is_recommended")
    ).rows
    return lagged.filter("is_recommended != previous.is_recommended").select(
        "item_id",
        *REVIEW_KEY,
        F.col("scraped_at").alias("changed_at"),
        F.col("previous.scraped_at").alias("previous_at"),
        "is_recommended",
    )


def _upsert(
    path: str, keys: Sequence[str], initial: DataFrame, fresh: DataFrame
) -> DataFrame:
    spark = fresh.sparkSession
    if not has_snapshot(spark, path):
        write_snapshot(initial, path)
    existing = read_snapshot(spark, path, fresh.schema)
    return write_snapshot(merge_latest(existing, fresh, keys), path)
