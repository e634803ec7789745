"""Chains of review pages linked by their pagination forms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.crawl import storefront
from storesift.crawl.captures import (
    FETCH_ORDER,
    body_for_kind,
    first_per_page,
    is_successful,
    is_redirect,
    select_with_page_key,
    page_id,
)
from storesift.crawl.readings import next_url
from storesift.functions import markup, urls
from storesift.operators.chains import Chains
from storesift.operators.rows import with_columns_no_pushdown
from storesift.sources.scratch import checkpoint

_PAGE_SUMMARY_FIELDS = markup.record(
    paging=storefront.PAGING, cards=markup.count(f".{storefront.CARD_CLASS}")
)


def chain_sort_key() -> Column:
    """Return a (run, game, fetch time) sort key that usually keeps a chain's pages adjacent."""
    app_id = F.regexp_extract(urls.path("url_key"), storefront.GAME_PATH, 1)
    return F.struct("run_id", app_id.alias("game"), "fetched_at")


def url_to_page_id(url_column: str) -> Column:
    """Return the `page_id` of the URL in `url_column`, or null if the URL is null."""
    return F.when(F.col(url_column).isNotNull(), page_id(urls.url_key(url_column)))


def build_review_chains(captures: DataFrame) -> Chains:
    """Build pagination chains from the review pages that are the first response for their URL.

    A chain starts at each game's first review page and is labelled by its `capture_id`.
    Redirects are not followed. Nodes include `run_id`, `capture_id`, `cards` and `next_url`.
    """
    responses = captures.filter(is_successful() | is_redirect())
    parsed = with_columns_no_pushdown(
        responses, outline=markup.read(body_for_kind("review"), _PAGE_SUMMARY_FIELDS)
    )
    page_links = select_with_page_key(
        parsed.withColumn("next_url", next_url("url", "outline.paging")),
        *FETCH_ORDER,
        "outline.cards",
        "next_url",
        url_to_page_id("next_url").alias("next"),
    )
    is_first_page = urls.path("url_key").rlike(storefront.FIRST_REVIEW_PATH)
    pages = first_per_page(page_links, FETCH_ORDER).filter("cards IS NOT NULL")
    nodes = pages.select(
        page_id("url_key").alias("node"),
        "next",
        F.when(is_first_page, F.col("capture_id")).alias("start"),
        chain_sort_key().alias("place"),
        "run_id",
        "capture_id",
        "cards",
        "next_url",
    )
    return Chains.among(checkpoint(nodes))
