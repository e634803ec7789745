"""Parse raw game fields into typed values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.functions import markup
from storesift.functions.basics import trimmed
from storesift.functions.values import NUMBER, number_in, price_cents
from storesift.operators.groups import latest_per_key

SCRAPE_ORDER = ("scraped_at", "item_id")

_OFFERS = markup.each(
    ".offer",
    markup.record(
        offer_id=markup.attribute("", "data-offer"),
        name=markup.plain("h2"),
        platforms=markup.each(".platform", markup.plain()),
        price=markup.plain(".price"),
        old_price=markup.plain(".old_price"),
    ),
)


def get_latest_games(feed: DataFrame, *columns: str) -> DataFrame:
    """Return `app_id` and `columns` from the latest feed row for each game."""
    projected = feed.select(*dict.fromkeys(["app_id", *SCRAPE_ORDER, *columns]))
    return latest_per_key(projected, ["app_id"], SCRAPE_ORDER).select(
        "app_id", *columns
    )


def get_game_snapshots(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by game and `scraped_at`, keeping `columns` from the last item written."""
    keys = ["app_id", "scraped_at"]
    projected = feed.select(*keys, "item_id", *columns)
    return latest_per_key(projected, keys, ["item_id"]).drop("item_id")


def clean_tags() -> Column:
    """Trim a game's tags and remove nulls, blanks and duplicates, preserving order."""
    return F.array_distinct(
        F.filter(F.transform("tags", trimmed), lambda tag: tag != "")
    )


def get_game_tags(feed: DataFrame) -> DataFrame:
    """Return `app_id` and the latest cleaned `tags` for each game, including untagged games."""
    return get_latest_games(feed.withColumn("tags", clean_tags()), "tags")


def parse_advertised_rating() -> tuple[Column, Column]:
    """Parse the percentage and count in `87% of 1,234 player reviews ...`; both null if invalid."""
    rating = trimmed("rating")
    percent = number_in(rating, rf"^({NUMBER})% of {NUMBER} player reviews", "int")
    review_count = number_in(rating, rf"^{NUMBER}% of ({NUMBER}) player reviews")
    return F.when(percent <= 100, percent), F.when(percent <= 100, review_count)


def explode_offers(games: DataFrame, *columns: str) -> DataFrame:
    """Explode `products` to one row per offer, keeping `columns`. Only dollar prices are parsed."""
    offers = F.posexplode(markup.read("products", _OFFERS)).alias("index", "offer")
    return games.select(*columns, offers).select(
        *columns,
        (F.col("index") + 1).alias("offer_no"),
        "offer.offer_id",
        "offer.name",
        "offer.platforms",
        price_cents(F.col("offer.price")).alias("price_cents"),
        price_cents(F.col("offer.old_price")).alias("old_price_cents"),
    )
