"""Column expressions that classify fetch outcomes in the captures table.

A capture is *successful* if it has a 2xx status and a body, and a *redirect* if it has a redirect
status and a readable Location header. The *first response* for a URL in a run is the earliest
successful or redirect capture with its URL key. Rows may be delivered twice; jobs deduplicate
after parsing the bodies into fields, to avoid shuffling the bodies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.functions import urls
from storesift.functions.basics import ColumnOrName, trimmed
from storesift.operators.groups import first_per_key

REDIRECT_STATUSES = (301, 302, 303, 307, 308)

PAGE_KEY = ("run_id", "url_key")
FETCH_ORDER = ("fetched_at", "capture_id")


def is_successful() -> Column:
    """Return whether the capture has a 2xx status and a body; never null."""
    status = F.col("status")
    return status.isNotNull() & status.between(200, 299) & F.col("body").isNotNull()


def location() -> Column:
    """Return the Location header as a string, or null if it is missing or not valid UTF-8."""
    return F.try_validate_utf8(F.col("location").cast("string"))


def is_redirect() -> Column:
    """Return whether the capture is a redirect; never null."""
    status = F.col("status")
    has_location = F.coalesce(trimmed(location()) != "", F.lit(False))
    return status.isNotNull() & status.isin(*REDIRECT_STATUSES) & has_location


def filter_successful_captures(captures: DataFrame, *kinds: str) -> DataFrame:
    """Return the successful captures of the given kinds."""
    return captures.filter(F.col("kind").isin(*kinds) & is_successful())


def successful_body() -> Column:
    """Return the body if the capture is successful, otherwise null."""
    return F.when(is_successful(), F.col("body"))


def body_for_kind(kind: str) -> Column:
    """Return the body if the capture is successful and matches `kind`, otherwise null.

    This allows several kinds to be parsed in a single scan.
    """
    return F.when((F.col("kind") == kind) & is_successful(), F.col("body"))


def select_with_page_key(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the page key and `columns` from captures or requests."""
    return df.select("run_id", urls.url_key("url").alias("url_key"), *columns)


def first_per_page(
    df: DataFrame, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by page key using `first_per_key`.

    Given successful and redirect captures, this returns the first response for each URL.
    """
    # URLs in a run share a common prefix, so sorting by their hash first is much faster.
    hashed = df.withColumn("_hash", F.xxhash64(*PAGE_KEY))
    return first_per_key(hashed, ["_hash", *PAGE_KEY], order_by, **aggregates).drop(
        "_hash"
    )


def page_id(url_key: ColumnOrName) -> Column:
    """Hash the run ID and URL key into a compact key for repeated joins; null for null input."""
    return F.unhex(
        F.sha2(F.concat(F.col("run_id").cast("string"), F.lit(" "), url_key), 224)
    )
