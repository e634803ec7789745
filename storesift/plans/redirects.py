"""Jobs that resolve redirects, including those caused by a change of game id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storesift.catalogue.games import SCRAPE_ORDER
from storesift.catalogue.reviews import (
    REVIEW_KEY,
    has_review_key,
    parse_recommendation,
    count_recommendations,
)
from storesift.crawl import redirects, storefront
from storesift.crawl.captures import (
    FETCH_ORDER,
    first_per_page,
    is_successful,
    is_redirect,
    select_with_page_key,
    location,
)
from storesift.crawl.requests import with_request
from storesift.functions import urls
from storesift.functions.basics import regexp_extract_or_null
from storesift.operators.groups import latest_per_key, join_lookup
from storesift.operators.links import connected_components
from storesift.sources.scratch import checkpoint, stage
from storesift.sources.tables import read_table


def redirect_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each redirect with the URL to request next and its original request context.

    A redirect to a game's new store page is `rewritten` to request that game's reviews.
    """
    captures = read_table(spark, data_dir, "captures")
    redirects_df = select_with_page_key(
        captures.filter(is_redirect()),
        "capture_id",
        location().alias("location"),
        redirects.redirected_app_id().isNotNull().alias("rewritten"),
        redirects.resolve_redirect_url().alias("new_url"),
    )
    requests = read_table(spark, data_dir, "crawl_requests", spread=True)
    return with_request(redirects_df.distinct(), requests, "snr", "app_id").select(
        "capture_id", "run_id", "location", "rewritten", "new_url", "snr", "app_id"
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect chain to its final target within the same run.

    The `outcome` is `good`, `unanswered`, or `too_many` for loops and chains over twenty hops.
    """
    captures = read_table(spark, data_dir, "captures")
    responses = captures.filter(is_successful() | is_redirect())
    first_responses = first_per_page(
        select_with_page_key(responses, *FETCH_ORDER, is_successful().alias("good")),
        FETCH_ORDER,
    )
    redirect_edges = captures.filter(is_redirect()).select(
        "run_id",
        *FETCH_ORDER,
        urls.url_key(redirects.resolve_redirect_url()).alias("leads_to")
    )
    resolved = redirects.follow_redirects(
        redirect_edges.distinct(), stage(first_responses)
    )
    outcome = (
        F.when(F.col("hops").isNull(), "too_many")
        .when(F.col("final_capture_id").isNull(), "unanswered")
        .otherwise("good")
    )
    return resolved.select(
        "capture_id",
        "run_id",
        outcome.alias("outcome"),
        F.col("hops").cast("int"),
        "final_url_key",
        "final_capture_id",
    )


def app_id_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the app ids that belong to the same game, using redirects from all runs.

    `group_id` is the group's minimum id, and `is_final` flags ids with no outgoing redirect.
    """
    captures = read_table(spark, data_dir, "captures").filter("status = 302")
    old_id = regexp_extract_or_null(urls.path("url"), storefront.GAME_PATH)
    edges = captures.select(
        old_id.alias("a"), redirects.redirected_app_id().alias("b")
    ).filter("a != b")
    edges = checkpoint(edges.distinct())

    components = connected_components(edges).toDF("app_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    replaced_ids = edges.select(
        F.col("a").alias("app_id"), F.lit(True).alias("replaced")
    ).distinct()
    return (
        join_lookup(components, group_sizes, ["group_id"], "inner")
        .join(replaced_ids, "app_id", "left")
        .select(
            "app_id",
            "group_id",
            "group_size",
            F.col("replaced").isNull().alias("is_final"),
        )
    )


def merged_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each game's reviews across all of its app ids.

    `group_id` is as in `app_id_aliases`, or the game's own id if that never changed. Reviews
    collected under several ids are deduplicated by author, keeping the latest recommendation.
    """
    feed = read_table(spark, data_dir, "review_feed").filter(has_review_key())
    reviews = feed.select(
        *REVIEW_KEY, *SCRAPE_ORDER, parse_recommendation().alias("liked")
    )
    aliases = app_id_aliases(spark, data_dir).select("app_id", "group_id")
    merged = join_lookup(reviews, aliases, ["app_id"]).withColumn(
        "group_id", F.coalesce("group_id", "app_id")
    )
    latest_reviews = latest_per_key(
        merged.drop("app_id"), ["miniprofile", "group_id"], SCRAPE_ORDER
    )
    return latest_reviews.groupBy("group_id").agg(*count_recommendations())
