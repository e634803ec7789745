"""Streaming jobs that extract items from captures using the same logic as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from storesift.crawl.captures import PAGE_KEY, select_with_page_key
from storesift.crawl.hooks import ItemHook, keep_items
from storesift.crawl.readings import extract_review_cards, captured_games, explode_cards
from storesift.crawl.requests import QUEUE_ORDER, get_first_requests
from storesift.crawl.storefront import CARDS
from storesift.operators.groups import join_lookup, semi_join
from storesift.sources.feeds import read_feed
from storesift.sources.schemas import REVIEW_ITEM_SCHEMA
from storesift.sources.scratch import checkpoint, resolve_output_folder, stage
from storesift.sources.tables import read_table, stream_table
from storesift.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    deduplicate_stream,
    run_stream,
)
from storesift.streaming.sinks import KeyedTable, feed_sink

_STREAMED_REVIEW_SCHEMA = StructType(
    [
        StructField("capture_id", LongType()),
        StructField("card_no", IntegerType()),
        *REVIEW_ITEM_SCHEMA,
    ]
)


def stream_games_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    item_hook: ItemHook = keep_items,
) -> DataFrame:
    """Append each arriving game capture to `games_stream/feed` once, and read the feed back."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/games_stream"
    captures = stream_table(
        spark, data_dir, "captures", pace.max_files_per_batch, spread=True
    )
    games = deduplicate_stream(captured_games(captures, "capture_id"), ["capture_id"])
    run_stream(
        games, feed_sink(f"{job_dir}/feed", item_hook), f"{job_dir}/checkpoint", pace
    )
    return read_feed(spark, f"{job_dir}/feed", games.schema)


def stream_reviews_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    item_hook: ItemHook = keep_items,
) -> DataFrame:
    """Append the cards of each arriving review capture to `reviews_stream/feed` once.

    Their `app_id` comes from the request log as it is when the stream starts, and a feed line
    cannot be corrected. While the log still grows, use `stream_live_context`. Returns the feed.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/reviews_stream"
    requests = get_first_requests(
        read_table(spark, data_dir, "crawl_requests", spread=True), "app_id"
    )
    app_id_lookup = stage(requests.filter("app_id IS NOT NULL"))
    append_to_feed = feed_sink(f"{job_dir}/feed", item_hook)

    def append_reviews(batch_df: DataFrame, batch_id: int) -> None:
        pages = checkpoint(batch_df)
        # A join runs in its left side's session, so keep the lookup on the left. A stateful
        # stream's session has adaptive query execution disabled and cannot split a skewed URL key.
        enriched_pages = semi_join(app_id_lookup, pages, PAGE_KEY).join(
            pages, list(PAGE_KEY), "right"
        )
        append_to_feed(
            explode_cards(enriched_pages, "capture_id", "card_no", "app_id"), batch_id
        )

    captures = stream_table(
        spark, data_dir, "captures", pace.max_files_per_batch, spread=True
    )
    review_pages = select_with_page_key(
        extract_review_cards(captures, "run_id", "url"), "capture_id", "cards"
    )
    deduplicated_pages = deduplicate_stream(review_pages, ["capture_id"])
    run_stream(deduplicated_pages, append_reviews, f"{job_dir}/checkpoint", pace)
    return read_feed(spark, f"{job_dir}/feed", _STREAMED_REVIEW_SCHEMA)


def stream_live_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Stream review cards to `live_cards`, resolving `app_id` from a growing request log.

    The output is split into two tables: `pages` holds the cards, and `context` holds the earliest
    request seen for each page key. A late-arriving request therefore upserts one small row without
    rewriting any cards. Returns the result of `read_live_cards`.
    """
    output_root = resolve_output_folder(spark, output_dir)
    request_log = stream_table(
        spark, data_dir, "crawl_requests", pace.max_files_per_batch, spread=True
    )
    captures = stream_table(
        spark, data_dir, "captures", pace.max_files_per_batch, spread=True
    )
    first_request_expr = F.min(F.struct(*QUEUE_ORDER, "app_id")).alias("request")
    first_requests = (
        select_with_page_key(request_log, *QUEUE_ORDER, "app_id")
        .groupBy(*PAGE_KEY)
        .agg(first_request_expr)
    )
    review_pages = select_with_page_key(
        extract_review_cards(captures, "run_id", "url"), "capture_id", "cards"
    )
    pages_table, context_table = _live_tables(spark, output_root)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = checkpoint(batch_df)
        pages_table.upsert(
            updates.filter("size(cards) > 0").dropDuplicates(["capture_id"]), batch_id
        )
        context_table.upsert(
            updates.filter("request IS NOT NULL").select("*", "request.*"), batch_id
        )

    events = first_requests.unionByName(review_pages, allowMissingColumns=True)
    run_stream(
        events,
        upsert_batch,
        f"{output_root}/live_cards/checkpoint",
        pace,
        output_mode="update",
    )
    return read_live_cards(spark, output_root)


def read_live_cards(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the cards written by `stream_live_context`. Safe to call while the stream is running."""
    pages_table, context_table = _live_tables(spark, output_dir)
    enriched_pages = join_lookup(pages_table.read(), context_table.read(), PAGE_KEY)
    return explode_cards(
        enriched_pages, "capture_id", "card_no", "run_id", "request_id", "app_id"
    )


def _live_tables(spark: SparkSession, output_dir: str) -> tuple[KeyedTable, KeyedTable]:
    pages_schema = StructType.fromDDL(
        "run_id bigint, url_key string, capture_id bigint"
    )
    context_schema = StructType.fromDDL(
        "run_id bigint, url_key string, request_id bigint, app_id string"
    )
    job_dir = f"{output_dir}/live_cards"
    return (
        KeyedTable(
            spark,
            f"{job_dir}/pages",
            ["capture_id"],
            pages_schema.add("cards", CARDS.data_type),
        ),
        KeyedTable(spark, f"{job_dir}/context", PAGE_KEY, context_schema),
    )
