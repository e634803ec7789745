"""Streaming job that deduplicates crawl requests into the fetcher's frontier."""

from pyspark.sql import DataFrame, SparkSession

from storesift.crawl.captures import PAGE_KEY, select_with_page_key
from storesift.crawl.requests import is_allowed, with_job
from storesift.sources.folders import batch_parts
from storesift.sources.scratch import resolve_output_folder
from storesift.sources.tables import create_empty_df, read_small_table, stream_table
from storesift.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    deduplicate_stream,
    run_stream,
)
from storesift.streaming.sinks import publish_once


def stream_frontier_dedupe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append each allowed page to `frontier_stream/frontier` once per run and return the table.

    Seen page keys are kept in the state store, so deduplication persists across restarts.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/frontier_stream"
    frontier = batch_parts(spark, f"{job_dir}/frontier")
    requests = with_job(
        stream_table(
            spark, data_dir, "crawl_requests", pace.max_files_per_batch, spread=True
        ),
        read_small_table(spark, data_dir, "crawl_runs"),
    )
    pages = select_with_page_key(
        requests.filter(is_allowed("url")), "request_id", "kind", "url"
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish_once(frontier, batch_id, batch_df)

    run_stream(
        deduplicate_stream(pages, PAGE_KEY), append_batch, f"{job_dir}/checkpoint", pace
    )
    if not frontier.numbers():
        return create_empty_df(spark, pages.schema)
    return (
        spark.read.schema(pages.schema)
        .parquet(f"{job_dir}/frontier")
        .select(*pages.columns)
    )
