"""Replay a crawl from its captures to determine which pages each run reached.

A live crawl sends requests sequentially. Here each level of requests (search pages, game
pages, review pages) is a join against the run's first responses. Bodies are parsed once, during
the scan, and the results are persisted for later replays. The joins carry only keys, and the
parsed fields are joined back for the pages reached.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.crawl import redirects, storefront
from storesift.crawl.captures import (
    FETCH_ORDER,
    PAGE_KEY,
    first_per_page,
    successful_body,
    is_successful,
    is_redirect,
    page_id,
)
from storesift.crawl.frontier import game_links, review_seeds
from storesift.crawl.readings import envelope, next_request_url, extract_result_hrefs
from storesift.crawl.requests import is_allowed
from storesift.crawl.review_chains import chain_sort_key, url_to_page_id
from storesift.crawl.runs import (
    opening,
    planned_among,
    run_filter,
    settings_from_openings,
)
from storesift.functions import markup, urls
from storesift.operators.chains import Chains
from storesift.operators.rows import get_task_count, with_columns_no_pushdown
from storesift.sources.readings import parse_incrementally
from storesift.sources.scratch import broadcast_if_small, checkpoint, stage

_PAGE_COLUMNS = ("run_id", "capture_id", "url")
# A capture may be delivered twice. The first response identifies a single copy, so the
# parsed fields can be deduplicated without a shuffle.
_COPY_KEY = ["capture_id", "copy"]

# Requests are matched to responses regardless of the capture's `kind`, so a reviews run
# extracts all of these fields from every page.
_REVIEW_RUN_FIELDS = markup.record(
    app_id=storefront.GAME_ID, cards=storefront.CARDS, paging=storefront.PAGING
)


class Listing(NamedTuple):
    """Replay results shared by the games and reviews jobs.

    Holds each run's `settings`, the first response for each URL (`answers`), the page keys of the
    `links` on its search pages, and the captures those links resolve to (`reached`).
    """

    settings: DataFrame
    answers: DataFrame
    links: DataFrame
    reached: DataFrame


class GamesCrawl(NamedTuple):
    """Games replay result: the `listing` and the game pages reached, with their parsed fields."""

    listing: Listing
    game_pages: DataFrame


class ReviewsCrawl(NamedTuple):
    """Reviews replay result: the `listing`, game pages with `app_id`, and their pagination chains.

    `chained` holds the captures in those chains, including redirects, each with the minimum
    `app_id` that reaches it. `review_pages` holds their `cards`. `review_requests` holds each
    chain's seed `url` and the next URL for each chained `capture_id` (null after the last page).
    """

    listing: Listing
    game_pages: DataFrame
    chained: DataFrame
    review_pages: DataFrame
    review_requests: DataFrame

    def dead_ends(self) -> DataFrame:
        """Return each chain's last `capture_id` (if any), next `url` and termination `reason`.

        Chains that enter a cycle are omitted.
        """
        reason = (
            F.when(F.col("url").isNull(), "last_page")
            .when(is_allowed("url", job=F.lit("reviews")), "no_answer")
            .otherwise("not_allowed")
        )
        return (
            with_columns_no_pushdown(self.review_requests, url_key=urls.url_key("url"))
            .join(self.listing.answers.select(*PAGE_KEY), list(PAGE_KEY), "anti")
            .select(*self.review_requests.columns, reason.alias("reason"))
        )


def replay_games(runs: DataFrame, captures: DataFrame, cache_dir: str) -> GamesCrawl:
    """Replay games `runs` from their arguments, following search page links to game pages."""
    game = markup.read(successful_body(), storefront.GAME)
    fields = {name: game[name] for name in storefront.GAME_FIELDS}
    responses = _parse_responses(runs, captures, "games", cache_dir, fields)
    listing = _listing(runs, responses, _select_first_responses(responses))
    return GamesCrawl(listing, _get_reached_pages(responses, listing.reached, *fields))


def replay_reviews(
    runs: DataFrame, captures: DataFrame, cache_dir: str
) -> ReviewsCrawl:
    """Replay reviews `runs` to game pages as in `replay_games`, then follow review pagination."""
    page = markup.read(successful_body(), _REVIEW_RUN_FIELDS)
    fields = {
        "app_id": page["app_id"],
        "cards": page["cards"],
        "card_count": F.array_size(page["cards"]),
        "onward_url": next_request_url(page["paging"]),
    }
    responses = _parse_responses(runs, captures, "reviews", cache_dir, fields)
    listing = _listing(
        runs, responses, _select_first_responses(responses, "onward_url", "card_count")
    )

    game_pages = _get_reached_pages(responses, listing.reached, "app_id")
    seeds = review_seeds(game_pages.select("run_id", "app_id"), listing.settings)
    reachable = _get_reachable_captures(listing.answers, seeds)
    review_pages = _get_reached_pages(
        responses, reachable.select(*_COPY_KEY, "app_id"), "cards"
    )
    next_requests = reachable.select(
        "run_id", "app_id", "capture_id", F.col("onward_url").alias("url")
    )
    requests = next_requests.unionByName(seeds.distinct(), allowMissingColumns=True)
    return ReviewsCrawl(listing, game_pages, reachable, review_pages, requests)


def _parse_responses(
    runs: DataFrame,
    captures: DataFrame,
    job: str,
    cache_dir: str,
    fields: dict[str, Column],
) -> DataFrame:
    """Return the runs' successful and redirect captures, with parsed fields replacing the body."""

    def parse_captures(unparsed: DataFrame) -> DataFrame:
        return unparsed.select(
            *_PAGE_COLUMNS,
            F.monotonically_increasing_id().alias("copy"),
            "fetched_at",
            "kind",
            urls.url_key("url").alias("url_key"),
            is_allowed("url", F.lit(job)).alias("allowed"),
            is_successful().alias("good"),
            F.when(is_redirect(), urls.url_key(redirects.target())).alias("leads_to"),
            opening().alias("opening"),
            extract_result_hrefs(envelope(successful_body())).alias("hrefs"),
            *(field.alias(name) for name, field in fields.items()),
        )

    # Safe to collect: `runs` has one row per crawler launch, regardless of crawl size.
    run_predicate = run_filter(
        [row["run_id"] for row in runs.select("run_id").collect()]
    )
    responses = parse_incrementally(
        captures, parse_captures, f"{cache_dir}/{job}", run_predicate
    )
    return responses.filter("good OR leads_to IS NOT NULL")


def _select_first_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Return the first response for each URL that its run is allowed to visit."""
    # URLs with the same key share a host, so a disallowed request never matches a response.
    allowed = responses.filter("allowed")
    projected = allowed.select(
        *PAGE_KEY, *FETCH_ORDER, "copy", "good", "leads_to", *columns
    )
    return stage(first_per_page(projected, FETCH_ORDER))


def _listing(
    runs: DataFrame, responses: DataFrame, first_responses: DataFrame
) -> Listing:
    settings = broadcast_if_small(settings_from_openings(runs, responses))
    final_captures = _resolve_final_captures(first_responses)
    planned_capture_ids = (
        planned_among(final_captures, settings).select("capture_id").distinct()
    )
    search_pages = (
        responses.select(*_PAGE_COLUMNS, "hrefs")
        .filter("hrefs IS NOT NULL")
        .join(planned_capture_ids, "capture_id", "semi")
        .join(settings.select("run_id", "snr"), "run_id")
        .repartition(get_task_count(responses))
    )
    links = game_links(search_pages).select(*PAGE_KEY).distinct()
    # Force a sort-merge join: the planner estimates one link per page and would broadcast them.
    linked_captures = final_captures.join(links.hint("merge"), list(PAGE_KEY), "semi")
    reached = first_responses.select(*_COPY_KEY).join(
        linked_captures, "capture_id", "semi"
    )
    return Listing(settings, first_responses, links, reached)


def _get_reached_pages(
    responses: DataFrame, reached: DataFrame, *columns: str
) -> DataFrame:
    """Return the capture copies listed in `reached`, with the given parsed `columns`."""
    pages = responses.select(*_PAGE_COLUMNS, "copy", *columns).join(
        broadcast_if_small(reached), _COPY_KEY
    )
    return pages.drop("copy")


def _resolve_final_captures(first_responses: DataFrame) -> DataFrame:
    """Map each URL to its final successful capture, if any, after following redirects."""
    redirect_responses = first_responses.filter("NOT good").select(
        *PAGE_KEY, *FETCH_ORDER, "leads_to"
    )
    redirected = redirects.follow_redirects(redirect_responses, first_responses).select(
        *PAGE_KEY, F.col("final_capture_id").alias("capture_id")
    )
    direct = first_responses.filter("good").select(*PAGE_KEY, "capture_id")
    return direct.unionByName(redirected.filter("capture_id IS NOT NULL"))


def _get_reachable_captures(first_responses: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each response reachable from `seeds`, with the minimum `app_id` that reaches it."""
    passthrough_columns = ["run_id", *_COPY_KEY, "onward_url", "card_count"]
    start_nodes = seeds.groupBy(page_id(urls.url_key("url")).alias("node")).agg(
        F.min("app_id").alias("start")
    )
    nodes = first_responses.select(
        page_id("url_key").alias("node"),
        url_to_page_id("onward_url").alias("next"),
        chain_sort_key().alias("place"),
        *passthrough_columns,
    )
    chains = Chains.among(checkpoint(nodes.join(start_nodes, "node", "left")))
    return chains.least_starts().select(
        *passthrough_columns, F.col("start").alias("app_id")
    )
