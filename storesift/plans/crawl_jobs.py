"""End-to-end crawl jobs that build the two feeds from run arguments and captured responses.

Under `output_dir` they append to the `games` and `reviews` feeds, and overwrite their reports.
Rerunning a job with the same folder appends only the missing items. Replays cache their parsed
results in `readings`, so only new captures are parsed.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storesift.crawl import storefront
from storesift.crawl.accounts import build_games_audit, build_reviews_audit
from storesift.crawl.captures import body_for_kind, filter_successful_captures
from storesift.crawl.hooks import CLEAN_TITLES, ItemHook, OrderedHooks, keep_items
from storesift.crawl.readings import explode_cards
from storesift.crawl.replay import (
    GamesCrawl,
    ReviewsCrawl,
    replay_games,
    replay_reviews,
)
from storesift.crawl.requests import map_captures_to_games, with_job
from storesift.crawl.runs import aborted_runs, chosen_runs, with_arguments
from storesift.functions import markup
from storesift.operators.rows import with_columns_no_pushdown
from storesift.sources.feeds import append_new_captures
from storesift.sources.folders import batch_parts
from storesift.sources.schemas import GAME_ITEM_SCHEMA, REVIEW_ITEM_SCHEMA
from storesift.sources.scratch import resolve_output_folder, stage
from storesift.sources.snapshots import write_snapshot
from storesift.sources.tables import create_empty_df, read_small_table, read_table

_CRAWL_OUTCOME_SCHEMA = "run_id bigint, stage string, url_key string, outcome string, capture_id bigint, items bigint"


def games_crawl_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    total_count: int | str | None = None,
    per_page: int | str | None = None,
    item_hook: ItemHook = keep_items,
    run_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Replay each games run's search pagination and links, and append its games to the feed.

    Returns one row per visited capture that has an `app_id`. `run_ids` limits the job to the given
    runs, and `total_count` and `per_page` override their recorded arguments. Runs without a total
    are reported in `games_reports/aborted_runs`, and pages without an id in
    `games_reports/skipped_pages`.
    """
    runs = with_arguments(_read_runs(spark, data_dir, run_ids), total_count, per_page)
    crawl = _crawl_games(
        runs, data_dir, resolve_output_folder(spark, output_dir), item_hook
    )
    return item_hook(_extract_game_items(crawl.game_pages))


def reviews_crawl_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    filter_language: str | None = None,
    total_count: int | str | None = None,
    per_page: int | str | None = None,
    item_hook: ItemHook = keep_items,
    run_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Replay each reviews run's game pages and pagination, and append its reviews to the feed.

    Returns one row per card on each visited page, with the lowest `app_id` whose chain reaches it.
    `run_ids` limits the job to the given runs, and the crawl arguments override the recorded ones.
    Writes `aborted_runs`, `skipped_pages` and `ended_chains` to `reviews_reports`. A chain ends
    at its `last_page`, or at a request marked `not_allowed` or `no_answer`.
    """
    runs = with_arguments(
        _read_runs(spark, data_dir, run_ids), total_count, per_page, filter_language
    )
    crawl = _crawl_reviews(
        runs, data_dir, resolve_output_folder(spark, output_dir), item_hook
    )
    return item_hook(_extract_review_items(crawl.review_pages))


def launch_crawl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ids: Sequence[int] | None = None,
    total_count: int | str | None = None,
    per_page: int | str | None = None,
    filter_language: str | None = None,
    item_hook: ItemHook = keep_items,
) -> DataFrame:
    """Launch the given runs (all by default) and return an audit of every page they request.

    Each run is replayed as in its own crawl job, with the same feed and reports. The arguments
    apply only to the launched runs, and pages of other runs are not read. The audit has one row
    per run, `stage` and `url_key`, with the `outcome` (`good`, `redirect`, `unanswered` or
    `offsite`), the response's `capture_id` and its number of `items`. Each launch appends a batch
    to `accounts`; a run's current audit is in the latest batch that contains the run.
    """
    runs = with_arguments(
        _read_runs(spark, data_dir, run_ids), total_count, per_page, filter_language
    )
    folder = resolve_output_folder(spark, output_dir)
    jobs = {row["job"] for row in runs.select("job").distinct().collect()}
    audit = create_empty_df(spark, StructType.fromDDL(_CRAWL_OUTCOME_SCHEMA))
    if "games" in jobs:
        audit = audit.union(
            build_games_audit(_crawl_games(runs, data_dir, folder, item_hook))
        )
    if "reviews" in jobs:
        audit = audit.union(
            build_reviews_audit(_crawl_reviews(runs, data_dir, folder, item_hook))
        )
    audit_batches = batch_parts(spark, f"{folder}/accounts")
    with audit_batches.publish() as staging_path:
        audit.write.parquet(staging_path)
    return spark.read.schema(_CRAWL_OUTCOME_SCHEMA).parquet(audit_batches.latest_path())


def crawl_both_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    item_hook: ItemHook = keep_items,
) -> DataFrame:
    """Build both feeds from all successful captures, whether or not they are reachable by links.

    Writes and returns `run_log`, which counts the items and skipped game pages of each run.
    Those pages are listed in `skipped_pages`. Captures of unknown runs are ignored.
    """
    folder = resolve_output_folder(spark, output_dir)
    pages = stage(_read_item_pages(spark, data_dir))
    _append_to_both_feeds(pages, folder, item_hook)
    game_pages = pages.filter("kind = 'game'")
    skipped_pages = write_snapshot(
        _skipped_pages(game_pages), f"{folder}/skipped_pages"
    )
    run_log = _count_per_run(
        read_table(spark, data_dir, "crawl_runs"),
        game_items=item_hook(_extract_game_items(pages.filter("job = 'games'"))),
        review_items=item_hook(_extract_review_items(pages)),
        skipped_pages=skipped_pages,
    )
    return write_snapshot(run_log, f"{folder}/run_log")


def item_hook_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hooks: OrderedHooks = CLEAN_TITLES,
) -> DataFrame:
    """Apply ordered hooks to the items of `crawl_both_feeds`, and append those that pass.

    The default hooks require a game, trim the title and require a title; `OrderedHooks()` is a
    no-op. Dropped items are written to `dropped_items/games` and `dropped_items/reviews` as they
    were when dropped, with the responsible hook in `dropped_by`. Returns a row for every item.
    """
    folder = resolve_output_folder(spark, output_dir)
    pages = stage(_read_item_pages(spark, data_dir))
    _append_to_both_feeds(pages, folder, hooks)

    def audit_items(feed: str, items: DataFrame, item_no: Column) -> DataFrame:
        traced_items = hooks.traced(items)
        write_snapshot(
            traced_items.filter("dropped_by IS NOT NULL"),
            f"{folder}/dropped_items/{feed}",
        )
        labelled = traced_items.withColumns({"feed": F.lit(feed), "item_no": item_no})
        return labelled.select(
            "feed", "capture_id", "item_no", "app_id", "title", "dropped_by"
        )

    games = audit_items(
        "games", _extract_game_items(pages.filter("job = 'games'")), F.lit(1)
    )
    return games.union(
        audit_items("reviews", _extract_review_items(pages), F.col("card_no"))
    )


def _crawl_games(
    runs: DataFrame, data_dir: str, folder: str, item_hook: ItemHook
) -> GamesCrawl:
    captures = read_table(runs.sparkSession, data_dir, "captures", spread=True)
    crawl = replay_games(runs.filter("job = 'games'"), captures, f"{folder}/readings")
    append_new_captures(
        _extract_game_items(crawl.game_pages),
        f"{folder}/games",
        GAME_ITEM_SCHEMA,
        item_hook,
    )
    _write_reports(
        f"{folder}/games_reports",
        aborted_runs=aborted_runs(crawl.listing.settings),
        skipped_pages=_skipped_pages(crawl.game_pages),
    )
    return crawl


def _crawl_reviews(
    runs: DataFrame, data_dir: str, folder: str, item_hook: ItemHook
) -> ReviewsCrawl:
    captures = read_table(runs.sparkSession, data_dir, "captures", spread=True)
    crawl = replay_reviews(
        runs.filter("job = 'reviews'"), captures, f"{folder}/readings"
    )
    _append_reviews(crawl.review_pages, folder, item_hook)
    _write_reports(
        f"{folder}/reviews_reports",
        aborted_runs=aborted_runs(crawl.listing.settings),
        skipped_pages=_skipped_pages(crawl.game_pages),
        ended_chains=crawl.dead_ends(),
    )
    return crawl


def _append_to_both_feeds(pages: DataFrame, folder: str, item_hook: ItemHook) -> None:
    games = _extract_game_items(pages.filter("job = 'games'"))
    append_new_captures(games, f"{folder}/games", GAME_ITEM_SCHEMA, item_hook)
    _append_reviews(pages.filter("kind = 'review'"), folder, item_hook)


def _append_reviews(pages: DataFrame, folder: str, item_hook: ItemHook) -> None:
    feed_path = f"{folder}/reviews"
    append_new_captures(
        pages,
        feed_path,
        REVIEW_ITEM_SCHEMA,
        lambda df: item_hook(_extract_review_items(df)),
    )


def _extract_game_items(pages: DataFrame) -> DataFrame:
    return pages.filter("app_id != ''").select(
        "run_id", "capture_id", *GAME_ITEM_SCHEMA.names
    )


def _extract_review_items(pages: DataFrame) -> DataFrame:
    return explode_cards(pages, "run_id", "capture_id", "card_no", "app_id")


def _read_item_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read game pages with their fields, and reviews runs' review pages with `app_id` and cards."""
    captures = read_table(spark, data_dir, "captures", spread=True)
    requests = read_table(spark, data_dir, "crawl_requests", spread=True)
    runs = read_small_table(spark, data_dir, "crawl_runs")
    pages = with_job(filter_successful_captures(captures, "game", "review"), runs)
    parsed_pages = with_columns_no_pushdown(
        pages.filter("job IS NOT NULL AND (kind = 'game' OR job = 'reviews')"),
        game=markup.read(body_for_kind("game"), storefront.GAME),
        cards=markup.read(body_for_kind("review"), storefront.CARDS),
    )
    request_app_ids = map_captures_to_games(captures, requests).withColumnRenamed(
        "app_id", "carried_id"
    )
    return (
        parsed_pages.select(
            "run_id", "job", "capture_id", "kind", "url", "game.*", "cards"
        )
        .dropDuplicates(["capture_id"])
        .join(request_app_ids, "capture_id", "left")
        .withColumn("app_id", F.coalesce("app_id", "carried_id"))
        .drop("carried_id")
    )


def _count_per_run(runs: DataFrame, **tables: DataFrame) -> DataFrame:
    """Return each run's `job` and its row count in each table."""
    labelled_dfs = (
        df.select("run_id", F.lit(name).alias("table")) for name, df in tables.items()
    )
    count_exprs = (F.count_if(F.col("table") == name).alias(name) for name in tables)
    run_counts = (
        reduce(DataFrame.union, labelled_dfs).groupBy("run_id").agg(*count_exprs)
    )
    return runs.select("run_id", "job").join(run_counts, "run_id", "left").fillna(0)


def _write_reports(folder: str, **reports: DataFrame) -> None:
    for name, report in reports.items():
        write_snapshot(report, f"{folder}/{name}")


def _read_runs(
    spark: SparkSession, data_dir: str, run_ids: Sequence[int] | None
) -> DataFrame:
    return chosen_runs(read_table(spark, data_dir, "crawl_runs"), run_ids)


def _skipped_pages(game_pages: DataFrame) -> DataFrame:
    pages_without_id = game_pages.filter("app_id IS NULL OR app_id = ''")
    return pages_without_id.select(
        "run_id", "capture_id", "url", F.lit("no_app_id").alias("reason")
    )
