"""Audit reports for replayed crawls, listing every requested URL and its outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storesift.crawl.captures import PAGE_KEY, select_with_page_key
from storesift.crawl.redirects import MAX_REDIRECTS
from storesift.crawl.replay import GamesCrawl, Listing, ReviewsCrawl
from storesift.crawl.requests import is_allowed
from storesift.crawl.runs import planned_pages
from storesift.sources.scratch import stage, stage_and_aggregate, workspace

_REQUEST_KEY = ["run_id", "stage", "url_key"]


def build_games_audit(crawl: GamesCrawl) -> DataFrame:
    """Return one row per run, `stage` and `url_key`, with `outcome`, `capture_id` and `items`."""
    item_counts = crawl.game_pages.filter("app_id != ''").select(
        F.lit("game"), "capture_id", F.lit(1)
    )
    return _build_audit(
        _get_listing_requests(crawl.listing), crawl.listing, item_counts, "games"
    )


def build_reviews_audit(crawl: ReviewsCrawl) -> DataFrame:
    """Like `build_games_audit`, but add a `review` stage and count review cards as the items."""
    review_requests = select_with_page_key(
        crawl.review_requests.filter("url IS NOT NULL"), F.lit("review").alias("stage")
    )
    item_counts = crawl.chained.select(F.lit("review"), "capture_id", "card_count")
    requests = _get_listing_requests(crawl.listing).unionByName(review_requests)
    return _build_audit(requests, crawl.listing, item_counts, "reviews")


def _get_listing_requests(listing: Listing) -> DataFrame:
    """Return the requests for planned search pages, their links and all redirect targets."""
    search_requests = select_with_page_key(
        planned_pages(listing.settings), F.lit("search").alias("stage")
    )
    initial_requests = search_requests.unionByName(
        listing.links.withColumn("stage", F.lit("game"))
    )
    url_chain = F.array_prepend(F.coalesce("trail", F.array()), F.col("url_key"))
    joined = initial_requests.join(
        _build_redirect_chains(listing.answers), list(PAGE_KEY), "left"
    )
    return joined.select("run_id", "stage", F.explode(url_chain).alias("url_key"))


def _build_redirect_chains(first_responses: DataFrame) -> DataFrame:
    """Return each redirected URL with its chain of up to MAX_REDIRECTS targets in `trail`."""
    chains = first_responses.filter("NOT good").select(
        *PAGE_KEY, F.array("leads_to").alias("trail")
    )
    doubled_chain = F.slice(
        F.concat("trail", F.coalesce("onward", F.array())), 1, MAX_REDIRECTS
    )
    with workspace(first_responses.sparkSession) as work_dir:
        hop_limit = max_length = 1
        while max_length == hop_limit < MAX_REDIRECTS:
            joined = chains.withColumn("end", F.element_at("trail", -1)).join(
                chains.toDF("run_id", "end", "onward"), ["run_id", "end"], "left"
            )
            extended = joined.select(*PAGE_KEY, doubled_chain.alias("trail"))
            chains, max_length = stage_and_aggregate(
                extended, F.max(F.size("trail")), work_dir
            )
            hop_limit *= 2
        return stage(chains)


def _build_audit(
    requests: DataFrame, listing: Listing, item_counts: DataFrame, job: str
) -> DataFrame:
    outcome = (
        F.when(F.col("good"), "good")
        .when(~F.col("good"), "redirect")
        .when(is_allowed("url_key", F.lit(job)), "unanswered")
        .otherwise("offsite")
    )
    return (
        requests.distinct()
        .join(listing.answers, list(PAGE_KEY), "left")
        .join(
            item_counts.toDF("stage", "capture_id", "items"),
            ["stage", "capture_id"],
            "left",
        )
        .withColumns(
            {"outcome": outcome, "items": F.zeroifnull("items").cast("bigint")}
        )
        .select(*_REQUEST_KEY, "outcome", "capture_id", "items")
    )
