"""HTTP redirect resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.crawl.captures import location
from storesift.crawl.storefront import MOVED_GAME_LOCATION, MOVED_GAME_SUFFIX
from storesift.functions import urls
from storesift.functions.basics import built_once, regexp_extract_or_null
from storesift.operators.links import follow_links

MAX_REDIRECTS = 20


@built_once
def target() -> Column:
    """Resolve a redirect's Location header against the fetched URL."""
    return urls.resolve("url", location())


def redirected_app_id() -> Column:
    """Return the game's new ID if the redirect indicates an ID change, otherwise null."""
    return F.when(
        F.col("status") == 302, regexp_extract_or_null(location(), MOVED_GAME_LOCATION)
    )


def redirected_reviews_url() -> Column:
    """Return the game's new reviews URL if the redirect indicates an ID change, otherwise null."""
    game_url = F.rtrim(location(), F.lit("/"))
    return F.when(
        redirected_app_id().isNotNull(), F.concat(game_url, F.lit(MOVED_GAME_SUFFIX))
    )


def resolve_redirect_url() -> Column:
    """Return the next URL to request: a moved game's reviews URL, otherwise the redirect target."""
    return F.coalesce(redirected_reviews_url(), target())


def follow_redirects(redirects: DataFrame, first_responses: DataFrame) -> DataFrame:
    """Follow each redirect chain for up to MAX_REDIRECTS hops, including the initial redirect.

    `redirects` has one row per `capture_id`, with `run_id`, `fetched_at` and the target URL key
    in `leads_to`, and must include every redirect in `first_responses`. `first_responses` has
    `run_id`, `url_key`, `capture_id` and `good`, and should be staged.

    Adds `hops`, `final_url_key` and, if that URL has a successful response, `final_capture_id`.
    All three are null if the limit is exceeded, which includes any redirect loop.
    """
    target_responses = first_responses.select(
        "run_id",
        F.col("url_key").alias("leads_to"),
        F.struct("capture_id", "good").alias("answer"),
    )
    response = F.col("answer")
    destination = F.struct(
        F.col("leads_to").alias("url_key"), response["capture_id"].alias("capture_id")
    )
    nodes = redirects.join(
        target_responses, ["run_id", "leads_to"], "left"
    ).withColumns(
        {
            "node": F.col("capture_id"),
            "next": F.when(~response["good"], response["capture_id"]),
            "end": destination,
            "place": F.struct("run_id", "fetched_at"),
        }
    )
    resolved = follow_links(
        nodes.drop("answer", "leads_to"), max_hops=MAX_REDIRECTS - 1
    )
    output_columns = {
        "hops": F.col("hops") + 1,
        "final_url_key": F.col("end.url_key"),
        "final_capture_id": F.col("end.capture_id"),
    }
    return resolved.withColumns(output_columns).drop("node", "end")
