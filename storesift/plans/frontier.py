"""Jobs that build the crawl frontier for the fetcher, and match responses to requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storesift.crawl import storefront
from storesift.crawl.captures import (
    FETCH_ORDER,
    PAGE_KEY,
    body_for_kind,
    first_per_page,
    filter_successful_captures,
    select_with_page_key,
)
from storesift.crawl.frontier import game_frontier, review_seeds, search_pages
from storesift.crawl.readings import (
    extract_game_ids,
    envelope,
    next_request_url,
    extract_result_hrefs,
)
from storesift.crawl.requests import (
    QUEUE_ORDER,
    get_first_requests,
    is_allowed,
    with_job,
    with_request,
)
from storesift.crawl.runs import (
    checked_arguments,
    chosen_runs,
    opening,
    planned_pages,
    run_filter,
    settings_from_openings,
)
from storesift.functions import markup, urls
from storesift.operators.groups import first_per_key
from storesift.plans.search import read_run_settings
from storesift.sources.readings import parse_incrementally
from storesift.sources.scratch import broadcast_if_small, resolve_output_folder
from storesift.sources.snapshots import write_snapshot
from storesift.sources.tables import list_existing_tables, read_small_table, read_table

# Retryable HTTP status codes, and the maximum number of fetch attempts per URL.
RETRY_STATUSES = (408, 429, 500, 502, 503, 504, 522, 524)
MAX_ATTEMPTS = 3


def landing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the landing page request for every run that has not started yet.

    A run has started once it has a successful landing capture or a feed row. Runs that have
    ended or have invalid arguments are skipped. Failed attempts follow the retry policy of
    `crawl_resume`. `next_crawl_round` continues from the response.
    """
    runs = checked_arguments(
        read_table(spark, data_dir, "crawl_runs").filter("ended_at IS NULL")
    )
    landing_captures = read_table(spark, data_dir, "captures").filter(
        "kind = 'landing'"
    )
    started_runs = filter_successful_captures(landing_captures, "landing").select(
        "run_id"
    )
    for feed in ("game_feed", "review_feed"):
        if feed in list_existing_tables(spark, data_dir):
            started_runs = started_runs.union(
                read_table(spark, data_dir, feed).select("run_id")
            )
    pending_runs = runs.filter("problem IS NULL").join(
        started_runs.distinct(), "run_id", "anti"
    )
    request_cols = {"kind": F.lit("landing"), "url": F.lit(storefront.LANDING_URL)}
    requests = select_with_page_key(
        pending_runs.withColumns(request_cols), "kind", "url"
    )
    return _filter_retryable_requests(requests, landing_captures).drop("attempts")


def next_crawl_round(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Write `frontier`: every allowed follow-up request that has not been attempted yet.

    Probes, search pages, game pages, review pages and redirect targets are deduplicated to one
    row per run and `url_key`. Each execution overwrites the table. Parsed results are cached in
    `readings/frontier`, so each round parses only new captures. `run_ids` limits the job to the
    given runs.
    """
    folder = resolve_output_folder(spark, output_dir)
    run_predicate = run_filter(run_ids)
    runs = chosen_runs(read_table(spark, data_dir, "crawl_runs"), run_ids)
    captures = read_table(spark, data_dir, "captures", spread=True)
    pages = parse_incrementally(
        captures, _extract_request_sources, f"{folder}/readings/frontier", run_predicate
    )
    settings = broadcast_if_small(settings_from_openings(runs, pages))
    requests = read_table(spark, data_dir, "crawl_requests", spread=True).filter(
        run_predicate
    )
    frontier = (
        _build_candidate_requests(pages, settings, requests)
        .join(settings.select("run_id", "job"), "run_id")
        .filter(is_allowed("url"))
        .groupBy("run_id", urls.url_key("url").alias("url_key"))
        .agg(
            F.min(F.struct("kind", "url")).alias("request"),
            F.min("app_id").alias("app_id"),
        )
        .join(pages.select(*PAGE_KEY).distinct(), list(PAGE_KEY), "anti")
        .select(*PAGE_KEY, "request.*", "app_id")
    )
    return write_snapshot(frontier, f"{folder}/frontier")


def crawl_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `restart_queue`: the logged requests that still need fetching, with their context.

    A request is pending while it has fewer than three attempts and none of them received a
    non-retryable response, such as a success, a redirect or a 404.
    """
    context_cols = ("request_id", "kind", "url", "snr", "app_id")
    requests = with_job(
        read_table(spark, data_dir, "crawl_requests", spread=True),
        read_small_table(spark, data_dir, "crawl_runs"),
    )
    first_requests = get_first_requests(
        requests.filter(is_allowed("url")), *context_cols
    )
    pending = _filter_retryable_requests(
        first_requests, read_table(spark, data_dir, "captures")
    )
    return write_snapshot(
        pending, f"{resolve_output_folder(spark, output_dir)}/restart_queue"
    )


def frontier_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one allowed game request per run and page from the search responses.

    Each URL includes the store's fixed query parameters and the run's search token.
    """
    pages = search_pages(read_table(spark, data_dir, "captures", spread=True))
    return game_frontier(pages, broadcast_if_small(read_run_settings(spark, data_dir)))


def review_seed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request for the first review page of every game that a reviews run found.

    The URL includes the run's search token and language.
    """
    settings = broadcast_if_small(read_run_settings(spark, data_dir))
    captures = read_table(spark, data_dir, "captures", spread=True)
    review_run_captures = captures.join(
        settings.filter("job = 'reviews'"), "run_id", "semi"
    )
    games = extract_game_ids(review_run_captures, "run_id", *FETCH_ORDER)
    unique_games = first_per_key(games, ["run_id", "app_id"], FETCH_ORDER).drop(
        "fetched_at"
    )
    return review_seeds(unique_games, settings)


def frontier_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the request log, keeping the first request per run and page.

    `requests` counts the page's distinct requests and `spellings` its distinct URL variants.
    """
    request_log = read_table(spark, data_dir, "crawl_requests").distinct()
    url_variants = first_per_key(
        request_log, ["run_id", "url"], QUEUE_ORDER, times=F.count("*")
    )
    pages = first_per_page(
        url_variants.withColumn("url_key", urls.url_key("url")),
        QUEUE_ORDER,
        requests=F.sum("times"),
        spellings=F.count("*"),
    )
    request_cols = ("request_id", "queued_at", "kind", "url", "snr", "app_id")
    return pages.select(*PAGE_KEY, *request_cols, "requests", "spellings")


def attach_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each capture with the context of its run's first request for the same page, if any.

    Context fields missing from that request stay null; they are not backfilled from later requests.
    """
    captures = read_table(spark, data_dir, "captures")
    requests = read_table(spark, data_dir, "crawl_requests", spread=True)
    context_cols = ("request_id", "queued_at", "snr", "app_id")
    enriched = with_request(
        select_with_page_key(captures, "capture_id").distinct(), requests, *context_cols
    )
    return enriched.select("capture_id", *PAGE_KEY, *context_cols)


def host_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every request's host against the allowlist for its run's job.

    All runs may visit the store and its subdomains; reviews runs may also visit the review site.
    """
    runs = read_small_table(spark, data_dir, "crawl_runs")
    requests = with_job(read_table(spark, data_dir, "crawl_requests"), runs)
    return requests.select(
        "request_id",
        "run_id",
        urls.host("url").alias("host"),
        is_allowed("url").alias("allowed"),
    ).distinct()


def _filter_retryable_requests(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the page-keyed requests under the `attempts` limit with no non-retryable response."""
    is_retryable = F.col("status").isNull() | F.col("status").isin(*RETRY_STATUSES)
    attempt_stats = (
        select_with_page_key(captures, "capture_id", "status")
        .distinct()
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("attempts"), F.bool_and(is_retryable).alias("may_retry")
        )
    )
    return (
        requests.join(attempt_stats, list(PAGE_KEY), "left")
        .fillna({"attempts": 0, "may_retry": True})
        .filter(F.col("may_retry") & (F.col("attempts") < MAX_ATTEMPTS))
        .select(*requests.columns, F.col("attempts").cast("int"))
    )


def _build_candidate_requests(
    pages: DataFrame, settings: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build all follow-up requests, including duplicates, with the `app_id` to propagate."""
    listings = pages.select("run_id", *FETCH_ORDER, "url", "hrefs")
    requests_by_kind = {
        "probe": settings.select("run_id", F.col("probe_url").alias("url")).dropna(),
        "search": planned_pages(settings).select("run_id", "url"),
        "game": game_frontier(listings, settings).select("run_id", "url"),
        "review": review_seeds(pages.select("run_id", "app_id"), settings),
    }
    # Next-page and redirect requests inherit `kind` and `app_id` from the referring page.
    referring_pages = with_request(
        pages.filter("onward_url IS NOT NULL").drop("app_id"), requests, "app_id"
    )
    candidates = referring_pages.select(
        "run_id", "kind", F.col("onward_url").alias("url"), "app_id"
    )
    for kind, df in requests_by_kind.items():
        labelled = df.withColumn("kind", F.lit(kind))
        candidates = candidates.unionByName(labelled, allowMissingColumns=True)
    return candidates


def _extract_request_sources(captures: DataFrame) -> DataFrame:
    """Extract all capture fields that can produce a follow-up request, in a single scan."""
    return select_with_page_key(
        captures,
        *FETCH_ORDER,
        "kind",
        "url",
        opening().alias("opening"),
        extract_result_hrefs(envelope(body_for_kind("search"))).alias("hrefs"),
        markup.read(body_for_kind("game"), storefront.GAME_ID).alias("app_id"),
        next_request_url(markup.read(body_for_kind("review"), storefront.PAGING)).alias(
            "onward_url"
        ),
    )
