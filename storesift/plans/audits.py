"""Data quality reports on crawl health and feed completeness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storesift.catalogue.games import parse_advertised_rating, get_latest_games
from storesift.catalogue.reviews import has_review_key
from storesift.crawl import storefront
from storesift.crawl.captures import (
    FETCH_ORDER,
    PAGE_KEY,
    body_for_kind,
    filter_successful_captures,
    is_successful,
    is_redirect,
    select_with_page_key,
)
from storesift.crawl.frontier import (
    answers_with_links,
    link_rows,
    link_url,
    search_pages,
)
from storesift.crawl.readings import (
    extract_game_ids,
    envelope,
    is_followable,
    extract_result_hrefs,
)
from storesift.crawl.requests import is_allowed
from storesift.crawl.runs import planned_pages
from storesift.functions import markup, urls
from storesift.functions.basics import regexp_extract_or_null
from storesift.operators.rows import with_columns_no_pushdown
from storesift.plans.search import read_run_settings
from storesift.sources.scratch import (
    broadcast_if_small,
    checkpoint,
    resolve_output_folder,
)
from storesift.sources.snapshots import write_snapshot
from storesift.sources.tables import read_small_table, read_table


def crawl_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write captures that jobs skip or can only partially use to `rejects`, with the reason.

    The first matching `reason` is reported: `no_response`, `http_error`, `no_body`,
    `bad_envelope`, `no_total`, `link_without_href` or `no_app_id`. Redirects are not rejected.
    """
    kind, status = F.col("kind"), F.col("status")
    has_envelope = kind.isin("probe", "search")
    captures = read_table(spark, data_dir, "captures", spread=True)
    candidates = captures.filter(
        ~is_redirect() & (~is_successful() | has_envelope | (kind == "game"))
    )
    decoded = candidates.withColumn(
        "envelope", envelope(F.when(has_envelope, F.col("body")))
    )
    hrefs = extract_result_hrefs(F.when(kind == "search", F.col("envelope")))
    parsed = with_columns_no_pushdown(
        decoded,
        blank_links=F.array_size(F.filter(hrefs, lambda href: ~is_followable(href))),
        app_id=markup.read(body_for_kind("game"), storefront.GAME_ID),
    )
    reason = (
        F.when(status.isNull(), "no_response")
        .when(~status.between(200, 299), "http_error")
        .when(F.col("body").isNull(), "no_body")
        .when(has_envelope & F.col("envelope").isNull(), "bad_envelope")
        .when(
            (kind == "probe") & (F.coalesce("envelope.total_count", F.lit(0)) < 1),
            "no_total",
        )
        .when(F.col("blank_links") > 0, "link_without_href")
        .when((kind == "game") & (F.coalesce("app_id", F.lit("")) == ""), "no_app_id")
    )
    occurrences = F.when(
        F.col("reason") == "link_without_href", F.col("blank_links")
    ).otherwise(1)
    rejects = (
        parsed.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .select(
            "capture_id",
            "run_id",
            "kind",
            "url",
            "reason",
            occurrences.alias("occurrences"),
        )
    )
    return write_snapshot(
        rejects.distinct(), f"{resolve_output_folder(spark, output_dir)}/rejects"
    )


def crawl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch attempts and their outcomes per run and page kind.

    Each attempt counts as successful, redirected or failed. `unanswered_urls` is the number of
    pages for which every attempt failed.
    """
    attempts = select_with_page_key(
        read_table(spark, data_dir, "captures"),
        "capture_id",
        "kind",
        "fetched_at",
        is_successful().alias("good"),
        is_redirect().alias("redirect"),
        F.coalesce(F.octet_length("body"), F.lit(0)).alias("body_bytes"),
    )
    page_stats = (
        attempts.distinct()
        .groupBy("run_id", "kind", "url_key")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("good").alias("good"),
            F.count_if("redirect").alias("redirects"),
            F.sum("body_bytes").alias("body_bytes"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )
    non_failed_count = F.col("good") + F.col("redirects")
    return page_stats.groupBy("run_id", "kind").agg(
        F.sum("attempts").alias("attempts"),
        F.count("*").alias("urls"),
        F.sum("good").alias("good"),
        F.sum("redirects").alias("redirects"),
        F.sum(F.col("attempts") - non_failed_count).alias("failed"),
        F.count_if(non_failed_count == 0).alias("unanswered_urls"),
        F.sum("body_bytes").alias("body_bytes"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each run's listing by comparing its planned pages with its captures.

    The `state` of a page is `missing`, `redirected`, `unreadable`, `empty` or `ok`.
    """
    planned = planned_pages(read_run_settings(spark, data_dir))
    captures = read_table(spark, data_dir, "captures")
    responses = answers_with_links(
        captures.filter(F.col("url").contains(storefront.SEARCH_PATH))
    )
    link_counts = responses.withColumn(
        "links", F.array_size(F.filter("hrefs", is_followable))
    )
    pages = planned.withColumn("url_key", urls.url_key("url")).join(
        link_counts, list(PAGE_KEY), "left"
    )
    state = (
        F.when(F.col("capture_id").isNull(), "missing")
        .when(~F.col("good"), "redirected")
        .when(F.col("links").isNull(), "unreadable")
        .when(F.col("links") == 0, "empty")
        .otherwise("ok")
    )
    num_links = F.coalesce("links", F.lit(0))
    return pages.select(
        "run_id",
        "page_id",
        "capture_id",
        num_links.alias("links"),
        state.alias("state"),
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the games `added` to or `removed` from the listing since the previous full crawl.

    A full crawl is a completed games run with no `total_count` limit and at least one listed game.
    """
    runs = read_small_table(spark, data_dir, "crawl_runs")
    unlimited_runs = runs.filter(
        "job = 'games' AND ended_at IS NOT NULL AND total_count IS NULL"
    )
    captures = read_table(spark, data_dir, "captures", spread=True)
    pages = search_pages(captures.join(unlimited_runs, "run_id", "semi"))
    links = with_columns_no_pushdown(link_rows(pages), url=link_url()).filter(
        is_allowed("url", F.lit("games"))
    )
    app_id = regexp_extract_or_null(urls.path("url"), storefront.GAME_PATH).alias(
        "app_id"
    )
    listed_games = checkpoint(links.select("run_id", app_id).dropna().distinct())

    # The window partition is small: one row per run.
    prev_run = F.lag("run_id").over(
        Window.partitionBy("job").orderBy("started_at", "run_id")
    )
    full_runs = unlimited_runs.join(listed_games.select("run_id").distinct(), "run_id")
    run_pairs = full_runs.select(
        F.col("run_id").alias("later"), prev_run.alias("earlier")
    ).dropna()
    exploded_pairs = run_pairs.withColumn(
        "run_id", F.explode(F.array("later", "earlier"))
    )
    is_added = F.bool_and(F.col("run_id") == F.col("later"))
    return (
        listed_games.join(broadcast_if_small(exploded_pairs), "run_id")
        .groupBy("later", "earlier", "app_id")
        .agg(
            F.count("*").alias("listings"),
            F.when(is_added, "added").otherwise("removed"),
        )
        .filter("listings = 1")
        .drop("listings")
        .toDF("run_id", "previous_run_id", "app_id", "change")
    )


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's fill rate per run, to help detect site layout changes.

    Records are game pages with an app ID, and review cards. A blank string counts as filled;
    an empty tag list does not.
    """
    return _compute_fill_rates(spark, data_dir).filter(
        ~F.col("field_name").isin("app_id", "cards")
    )


def layout_alerts(
    spark: SparkSession, data_dir: str, min_drop: float = 0.25
) -> DataFrame:
    """Flag fields whose fill rate in a run is well below the combined rate of all earlier runs.

    Such a drop indicates a site layout change. The most severe changes produce no records, so
    `app_id` is measured over all successful game pages, and `cards` over all successful review
    pages. A drop is reported if it is at least `min_drop` and is statistically significant given
    the run's record count.
    """
    runs = read_small_table(spark, data_dir, "crawl_runs").select(
        "run_id", "started_at"
    )
    # Each window partition is small: one row per run.
    field_window = Window.partitionBy("kind", "field_name").orderBy(
        "started_at", "run_id"
    )
    history = field_window.rowsBetween(Window.unboundedPreceding, -1)
    # Three standard errors at the worst-case rate of 0.5.
    error_margin = 3 * 0.5 / F.sqrt("records")
    return (
        _compute_fill_rates(spark, data_dir)
        .join(runs, "run_id")
        .withColumn(
            "usual_rate", F.sum("filled").over(history) / F.sum("records").over(history)
        )
        .filter(
            F.col("usual_rate") - F.col("fill_rate")
            >= F.greatest(F.lit(min_drop), error_margin)
        )
        .select("run_id", "kind", "field_name", "records", "fill_rate", "usual_rate")
    )


def duplicate_game_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that a run captured under multiple URLs and therefore wrote more than once."""
    captures = read_table(spark, data_dir, "captures", spread=True)
    pages = extract_game_ids(captures, "run_id", *FETCH_ORDER, "url")
    url_stats = (
        pages.withColumn("url", urls.url_key("url"))
        .distinct()
        .groupBy("run_id", "app_id", F.col("url").alias("url_key"))
        .agg(
            F.count("*").alias("captures"), F.min(F.struct(*FETCH_ORDER)).alias("first")
        )
    )
    game_stats = url_stats.groupBy("run_id", "app_id").agg(
        F.count("*").alias("urls"),
        F.sum("captures").alias("captures"),
        F.min("first")["capture_id"].alias("first_capture_id"),
        F.sort_array(F.collect_list("url_key")).alias("url_keys"),
    )
    return game_stats.filter("urls > 1")


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each game's collected review count with the count advertised in the game feed.

    The `state` is `both`, `game_only` or `reviews_only`. `coverage` can exceed 1, since the
    advertised count may be older than the reviews.
    """
    _, advertised_count = parse_advertised_rating()
    games = get_latest_games(read_table(spark, data_dir, "game_feed"), "rating").select(
        "app_id", F.lit(True).alias("listed"), advertised_count.alias("advertised")
    )
    reviews = read_table(spark, data_dir, "review_feed").filter(has_review_key())
    counts = reviews.groupBy("app_id").agg(
        F.count_distinct("miniprofile").alias("collected")
    )
    state = (
        F.when(F.col("listed").isNull(), "reviews_only")
        .when(F.col("collected") == 0, "game_only")
        .otherwise("both")
    )
    return (
        games.join(counts, "app_id", "full")
        .fillna({"collected": 0})
        .select("app_id", state.alias("state"), "collected", "advertised")
        .withColumn("coverage", F.try_divide("collected", "advertised"))
    )


def _compute_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rates per run, page kind and field.

    The `app_id` and `cards` rows report the fraction of pages that produce records.
    """
    game_fields = [name for name in storefront.GAME_FIELDS if name != "app_id"]
    pages = with_columns_no_pushdown(
        filter_successful_captures(
            read_table(spark, data_dir, "captures", spread=True), "game", "review"
        ),
        game=markup.read(body_for_kind("game"), storefront.GAME),
        cards=markup.read(body_for_kind("review"), storefront.CARDS),
    )
    counts = F.when(
        F.col("game.app_id") != "", _fill_counts(F.array("game"), game_fields)
    ).when(F.size("cards") > 0, _fill_counts(F.col("cards"), storefront.CARD_FIELDS))
    page_counts = F.struct(
        F.when(F.col("kind") == "game", "app_id")
        .otherwise("cards")
        .alias("field_name"),
        F.lit(1).alias("records"),
        F.col("tallies").isNotNull().cast("int").alias("filled"),
    )
    all_counts = F.coalesce(
        F.concat("tallies", F.array(page_counts)), F.array(page_counts)
    )
    return (
        pages.select("capture_id", "run_id", "kind", counts.alias("tallies"))
        .dropDuplicates(["capture_id"])
        .select("run_id", "kind", F.inline(all_counts))
        .groupBy("run_id", "kind", "field_name")
        .agg(F.sum("records").alias("records"), F.sum("filled").alias("filled"))
        .withColumn("fill_rate", F.col("filled") / F.col("records"))
    )


def _fill_counts(records: Column, fields: Sequence[str]) -> Column:
    """Return a page's total and filled record counts for each field."""

    def count_field(name: str) -> Column:
        is_filled = (lambda tags: F.size(tags) > 0) if name == "tags" else F.isnotnull
        return F.struct(
            F.lit(name).alias("field_name"),
            F.size(records).alias("records"),
            F.size(F.filter(records[name], is_filled)).alias("filled"),
        )

    return F.array(*map(count_field, fields))
