"""Streaming jobs that monitor a running crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storesift.crawl.captures import is_successful, is_redirect, page_id
from storesift.functions import urls
from storesift.operators.rows import (
    deduplicate_within_batches,
    with_columns_no_pushdown,
)
from storesift.sources.scratch import resolve_output_folder
from storesift.sources.tables import stream_table
from storesift.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    deduplicate_stream,
    run_stream,
)
from storesift.streaming.sinks import KeyedTable

HEALTH_WINDOW = "10 minutes"
RESPONSE_TIMEOUT = "30 minutes"
TASKS_PER_URL = 8

_SALTED_PAGE_KEY = ["page", "share"]


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert fetch outcome counts per host and ten-minute window into `fetch_health/windows`.

    Duplicate captures are counted once, and late-arriving captures still update their window.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/fetch_health"
    attempts = stream_table(
        spark, data_dir, "captures", pace.max_files_per_batch
    ).select(
        "capture_id",
        F.coalesce(urls.host("url"), F.lit("")).alias("host"),
        "fetched_at",
        "status",
        is_successful().alias("good"),
        is_redirect().alias("redirect"),
    )
    status = F.col("status")
    window_start = F.window("fetched_at", HEALTH_WINDOW)["start"].alias("window_start")
    health_metrics = (
        deduplicate_stream(attempts, ["capture_id"])
        .groupBy("host", window_start)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("good").alias("good"),
            F.count_if("redirect").alias("redirects"),
            F.count_if(status == 429).alias("throttled"),
            F.count_if(status.between(500, 599)).alias("server_errors"),
            F.count_if(status.isNull()).alias("no_response"),
        )
    )
    windows_table = KeyedTable(
        spark, f"{job_dir}/windows", ["host", "window_start"], health_metrics.schema
    )
    run_stream(
        health_metrics,
        windows_table.upsert,
        f"{job_dir}/checkpoint",
        pace,
        output_mode="update",
    )
    return windows_table.read()


def stream_overdue_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Track requests with no response within 30 minutes in `overdue_requests/unmet`.

    A response fetched before the request was queued also counts. Because responses can arrive
    late, each request is recorded on arrival and marked `met` once a matching response arrives.
    Both sides of the join are buffered in the state store, so a batch touches only its own URLs
    and writes only new or newly matched requests. Returns the unmatched requests.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/overdue_requests"
    request_log = stream_table(
        spark, data_dir, "crawl_requests", pace.max_files_per_batch, spread=True
    )
    captures = stream_table(spark, data_dir, "captures", pace.max_files_per_batch)
    columns = ["request_id", "run_id", "kind", "url", "queued_at"]
    requests = with_columns_no_pushdown(request_log, page=page_id(urls.url_key("url")))
    responses = captures.filter(is_successful() | is_redirect()).select(
        page_id(urls.url_key("url")).alias("page"), "fetched_at"
    )
    # Salt the join key to spread a URL's requests across tasks; replicate responses to every salt.
    earliest_responses = deduplicate_within_batches(
        responses, ["page"], fetched_at="ascending"
    )
    matched_requests = (
        requests.withColumn("share", F.pmod(F.hash("request_id"), F.lit(TASKS_PER_URL)))
        .join(
            earliest_responses.withColumn(
                "share", F.explode(F.lit([*range(TASKS_PER_URL)]))
            ),
            _SALTED_PAGE_KEY,
        )
        .filter(f"fetched_at <= queued_at + INTERVAL {RESPONSE_TIMEOUT}")
    )
    new_requests = request_log.select(*columns, F.lit(False).alias("met"))
    events = new_requests.union(matched_requests.select(*columns, F.lit(True)))
    status_table = KeyedTable(spark, f"{job_dir}/unmet", ["request_id"], events.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        status_table.upsert(
            batch_df.groupBy(*columns).agg(F.bool_or("met").alias("met")), batch_id
        )

    run_stream(events, upsert_batch, f"{job_dir}/checkpoint", pace)
    return status_table.read().filter("NOT met").drop("met")
