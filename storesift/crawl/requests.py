"""Request log helpers: allowed-host checks and request metadata lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.crawl.captures import PAGE_KEY, first_per_page, select_with_page_key
from storesift.crawl.storefront import REVIEW_HOST, STORE_HOST
from storesift.functions import urls
from storesift.functions.basics import ColumnOrName, bind
from storesift.operators.groups import join_lookup

QUEUE_ORDER = ("queued_at", "request_id")


def with_job(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the `job` of each row's run; null if the run is unknown."""
    return df.join(runs.select("run_id", "job"), "run_id", "left")


def is_allowed(url: ColumnOrName, job: ColumnOrName = "job") -> Column:
    """Return whether a run of `job` may visit `url`. Only reviews runs leave the store domain."""

    def is_allowed_host(host: Column) -> Column:
        allowed_for_reviews = F.equal_null(job, F.lit("reviews")) & urls.is_in_domain(
            host, REVIEW_HOST
        )
        return F.coalesce(
            urls.is_in_domain(host, STORE_HOST) | allowed_for_reviews, F.lit(False)
        )

    return bind(urls.host(url), is_allowed_host)


def get_first_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return the page key and `columns` of the earliest request for each run and `url_key`."""
    required_columns = dict.fromkeys([*QUEUE_ORDER, *columns])
    return first_per_page(
        select_with_page_key(requests, *required_columns), QUEUE_ORDER
    ).select(*PAGE_KEY, *columns)


def with_request(df: DataFrame, requests: DataFrame, *columns: str) -> DataFrame:
    """Add `columns` from the first request for each row's run and `url_key`; null if unmatched."""
    # Force a sort-merge join: URLs compress so well that the planner would broadcast a large log.
    return join_lookup(
        df, get_first_requests(requests, *columns).hint("merge"), PAGE_KEY
    )


def map_captures_to_games(captures: DataFrame, requests: DataFrame) -> DataFrame:
    """Map each review capture's `capture_id` to the `app_id` of its request, if any.

    Bodies are not read. Joining the result on `capture_id` avoids shuffling the cards by URL.
    """
    capture_keys = select_with_page_key(
        captures.filter("kind = 'review'"), "capture_id"
    )
    matched = with_request(capture_keys, requests, "app_id").filter(
        "app_id IS NOT NULL"
    )
    return matched.select("capture_id", "app_id").dropDuplicates(["capture_id"])
