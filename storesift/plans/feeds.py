"""Jobs that append to the JSON Lines feeds and load them into tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storesift.catalogue.feed_lines import (
    FEED_SCHEMAS,
    validate_feed_lines,
    get_invalid_lines,
    get_unknown_feed_lines,
)
from storesift.crawl.hooks import ItemHook, keep_items
from storesift.crawl.readings import captured_games, review_items, review_pages
from storesift.sources.feeds import (
    append_items,
    append_new_captures,
    has_feed,
    read_feed,
    read_lines,
)
from storesift.sources.schemas import GAME_ITEM_SCHEMA, REVIEW_ITEM_SCHEMA
from storesift.sources.scratch import (
    shuffle_cleanup,
    resolve_output_folder,
    stage,
    workspace,
)
from storesift.sources.snapshots import write_snapshot
from storesift.sources.tables import read_small_table, read_table


def games_feed_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    item_hook: ItemHook = keep_items,
) -> DataFrame:
    """Append the games captured by games runs to the `games` feed, and return the full feed.

    If the feed does not exist, it is seeded from the `game_feed` table.
    """
    feed_path = f"{resolve_output_folder(spark, output_dir)}/games"
    runs = read_small_table(spark, data_dir, "crawl_runs").filter("job = 'games'")
    captures = read_table(spark, data_dir, "captures", spread=True).join(
        runs, "run_id", "semi"
    )

    if not has_feed(spark, feed_path):
        append_items(
            read_table(spark, data_dir, "game_feed"), feed_path, GAME_ITEM_SCHEMA
        )
    games = stage(captured_games(captures, "capture_id").distinct())
    append_new_captures(games, feed_path, GAME_ITEM_SCHEMA, item_hook)
    return read_feed(spark, feed_path, GAME_ITEM_SCHEMA)


def reviews_feed_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    item_hook: ItemHook = keep_items,
) -> DataFrame:
    """Append the captured review cards to the `reviews` feed, and return the full feed.

    If the feed does not exist, it is seeded from the `review_feed` table.
    """
    feed_path = f"{resolve_output_folder(spark, output_dir)}/reviews"
    captures = read_table(spark, data_dir, "captures", spread=True)
    requests = read_table(spark, data_dir, "crawl_requests", spread=True)

    if not has_feed(spark, feed_path):
        append_items(
            read_table(spark, data_dir, "review_feed"), feed_path, REVIEW_ITEM_SCHEMA
        )
    with workspace(spark) as scratch, shuffle_cleanup(spark):
        pages = review_pages(captures, requests, within=scratch)
        append_new_captures(
            pages, feed_path, REVIEW_ITEM_SCHEMA, lambda df: item_hook(review_items(df))
        )
    return read_feed(spark, feed_path, REVIEW_ITEM_SCHEMA)


def games_feed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load game records from `feed_lines`, or from the JSON Lines `files`, into `games_loaded`.

    A line is valid if it is exactly one JSON object with correctly typed fields and an
    `app_id`. Invalid lines are written unchanged to `games_quarantine`, with the reason.
    """
    return _load_feed(
        spark, data_dir, resolve_output_folder(spark, output_dir), "games", files
    )


def reviews_feed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load review records from `feed_lines`, or from the JSON Lines `files`, into `reviews_loaded`.

    A line is valid if it is exactly one JSON object whose fields are strings or null. Invalid
    lines are written unchanged to `reviews_quarantine`, with the reason.
    """
    return _load_feed(
        spark, data_dir, resolve_output_folder(spark, output_dir), "reviews", files
    )


def feed_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the invalid lines of all feeds to `feed_quarantine`, with the rejection reason.

    The reasons are `unknown_feed`, `blank`, `not_an_object`, `wrong_type` and `no_app_id`.
    """
    lines = read_table(spark, data_dir, "feed_lines", spread=True)
    invalid_per_feed = (
        get_invalid_lines(validate_feed_lines(lines, feed)) for feed in FEED_SCHEMAS
    )
    invalid_lines = reduce(
        DataFrame.unionByName, invalid_per_feed, get_unknown_feed_lines(lines)
    )
    return write_snapshot(
        invalid_lines, f"{resolve_output_folder(spark, output_dir)}/feed_quarantine"
    )


def _load_feed(
    spark: SparkSession, data_dir: str, folder: str, feed: str, files: str | None
) -> DataFrame:
    if files:
        lines = read_lines(spark, files, feed)
    else:
        lines = read_table(spark, data_dir, "feed_lines", spread=True)
    # Stage valid lines without their raw text, which would only duplicate the parsed fields.
    invalid_raw_line = F.when(F.col("reason").isNotNull(), F.col("raw_line"))
    validated_lines = stage(
        validate_feed_lines(lines, feed).withColumn("raw_line", invalid_raw_line)
    )
    write_snapshot(get_invalid_lines(validated_lines), f"{folder}/{feed}_quarantine")
    valid_records = validated_lines.filter("reason IS NULL").select(
        "line_id", *FEED_SCHEMAS[feed].names
    )
    return write_snapshot(valid_records, f"{folder}/{feed}_loaded")
