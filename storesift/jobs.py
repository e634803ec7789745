"""Registry of all jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from storesift.plans import (
    addresses,
    archive,
    audits,
    crawl_jobs,
    extraction,
    feeds,
    frontier,
    games,
    history,
    pagination,
    recommendations,
    redirects,
    reviews,
    screening,
    search,
    text_models,
)
from storesift.streaming.feeds import (
    stream_games_feed,
    stream_live_context,
    stream_reviews_feed,
)
from storesift.streaming.frontier import stream_frontier_dedupe
from storesift.streaming.monitoring import stream_fetch_health, stream_overdue_requests
from storesift.streaming.tallies import stream_review_tallies

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        crawl_jobs.games_crawl_job,
        crawl_jobs.reviews_crawl_job,
        crawl_jobs.launch_crawl,
        crawl_jobs.crawl_both_feeds,
        crawl_jobs.item_hook_feeds,
        extraction.extract_games,
        extraction.extract_reviews,
        extraction.reviews_language_filter,
        extraction.extract_by_rules,
        extraction.page_fields,
        extraction.page_links,
        extraction.page_link_frontier,
        search.run_arguments,
        search.landing_snr,
        search.search_envelopes,
        search.page_plan,
        search.page_aligned_limit,
        search.search_result_links,
        frontier.landing_requests,
        frontier.next_crawl_round,
        frontier.crawl_resume,
        frontier.frontier_games,
        frontier.review_seed_urls,
        frontier.frontier_dedupe,
        frontier.attach_context,
        frontier.host_filter,
        screening.robots_filter,
        screening.unseen_requests,
        screening.approx_unseen_requests,
        screening.approx_seen_set_rounds,
        addresses.url_parts,
        addresses.query_params,
        addresses.url_upsert,
        redirects.redirect_rewrite,
        redirects.resolve_redirects,
        redirects.app_id_aliases,
        redirects.merged_review_counts,
        pagination.review_next_url,
        pagination.follow_review_chains,
        pagination.review_chain_ends,
        archive.capture_ingest,
        feeds.games_feed_append,
        feeds.reviews_feed_append,
        feeds.games_feed_load,
        feeds.reviews_feed_load,
        feeds.feed_quarantine,
        history.games_upsert,
        history.reviews_upsert,
        history.reviews_feed_compact,
        history.game_history,
        history.offer_price_changes,
        history.review_verdict_changes,
        audits.crawl_rejects,
        audits.crawl_run_report,
        audits.search_coverage,
        audits.listing_changes,
        audits.field_fill_rates,
        audits.layout_alerts,
        audits.duplicate_game_pages,
        audits.feed_reconciliation,
        games.games_typed,
        games.game_offers,
        games.game_credits,
        games.game_tags,
        games.tag_cooccurrence,
        games.approx_similar_games,
        reviews.reviews_typed,
        reviews.review_texts,
        reviews.reviewer_profiles,
        reviews.game_review_summary,
        reviews.monthly_review_trend,
        reviews.top_helpful_reviews,
        reviews.game_review_keywords,
        reviews.approx_reviewers_per_tag,
        reviews.approx_playtime_quantiles,
        recommendations.interactions_export,
        recommendations.co_recommended_games,
        recommendations.recommend_popular,
        recommendations.recommend_collaborative,
        recommendations.recommend_hybrid,
        recommendations.recommend_new_games,
        text_models.review_verdict_model,
        text_models.game_tag_model,
        stream_games_feed,
        stream_reviews_feed,
        stream_live_context,
        stream_frontier_dedupe,
        stream_fetch_health,
        stream_overdue_requests,
        stream_review_tallies,
    )
}


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB SQL used to validate a job's output, or None if SQL cannot express it."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
