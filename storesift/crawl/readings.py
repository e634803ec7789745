"""Parsers for each kind of crawl response body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.crawl import redirects, storefront
from storesift.crawl.captures import filter_successful_captures, is_redirect
from storesift.crawl.requests import map_captures_to_games
from storesift.functions import json_objects, markup, urls
from storesift.functions.basics import ColumnOrName, bind, built_once, trimmed
from storesift.operators.rows import with_columns_no_pushdown
from storesift.sources.scratch import stage_and_aggregate


@built_once
def envelope(body: ColumnOrName) -> Column:
    """Parse `total_count` and `results_html` from a search response; null if not a JSON object."""

    def extract_fields(parsed: Column) -> Column:
        total_count = json_objects.as_integer(parsed["total_count"])
        results_html = F.coalesce(
            json_objects.as_string(parsed["results_html"]), F.lit("")
        )
        fields = F.struct(
            total_count.alias("total_count"), results_html.alias("results_html")
        )
        return F.when(parsed.isNotNull(), fields)

    return bind(
        json_objects.parse_object(body, ["total_count", "results_html"]), extract_fields
    )


def extract_result_hrefs(search_envelope: Column) -> Column:
    """Extract each link's href (null if missing) from an envelope; null for a null envelope."""
    return markup.read(search_envelope["results_html"], storefront.LINKS)


def is_followable(href: ColumnOrName) -> Column:
    """Return whether an href or form action is neither null nor blank."""
    return F.coalesce(trimmed(href) != "", F.lit(False))


@built_once
def next_url(page_url: ColumnOrName, paging: ColumnOrName) -> Column:
    """Build the next page URL from a page's pagination forms; null on the last page."""

    def fill_null_value(field: Column) -> Column:
        return field.withField("value", F.coalesce(field["value"], F.lit("")))

    def build_form_url(forms: Column) -> Column:
        named_inputs = F.filter(forms["inputs"], lambda field: field["name"] != "")
        query_params = urls.last_value_per_name(
            F.transform(named_inputs, fill_null_value)
        )
        url = urls.with_query(urls.resolve(page_url, forms["action"]), query_params)
        return F.when(is_followable(forms["action"]), url)

    return bind(paging, build_form_url)


def next_request_url(paging: Column) -> Column:
    """Return the next URL to request: the redirect URL for a redirect, otherwise the next page."""
    return F.when(is_redirect(), redirects.resolve_redirect_url()).otherwise(
        next_url("url", paging)
    )


def captured_games(captures: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` and the parsed fields of each successful game capture with an `app_id`.

    Captures are not deduplicated, so this also works on streaming DataFrames.
    """
    pages = with_columns_no_pushdown(
        filter_successful_captures(captures, "game"),
        game=markup.read("body", storefront.GAME),
    )
    return pages.select(*columns, "game.*").filter("app_id != ''")


def extract_game_ids(captures: DataFrame, *columns: str) -> DataFrame:
    """Like `captured_games`, but parse only `app_id`."""
    pages = filter_successful_captures(captures, "game")
    parsed = with_columns_no_pushdown(
        pages, app_id=markup.read("body", storefront.GAME_ID)
    )
    return parsed.select(*columns, "app_id").filter("app_id != ''")


def extract_review_cards(captures: DataFrame, *columns: str) -> DataFrame:
    """Return `capture_id`, `columns` and `cards` for each successful review capture.

    Captures are not deduplicated.
    """
    cards = markup.read("body", storefront.CARDS)
    pages = with_columns_no_pushdown(
        filter_successful_captures(captures, "review"), cards=cards
    )
    return pages.select("capture_id", *columns, "cards")


def explode_cards(pages: DataFrame, *columns: str) -> DataFrame:
    """Explode `cards` into rows with `columns` (which may include `card_no`) and the card fields."""
    cards = pages.select("*", F.posexplode("cards").alias("card_index", "card"))
    return cards.withColumn("card_no", F.col("card_index") + 1).select(
        *columns, "card.*"
    )


def review_items(pages: DataFrame) -> DataFrame:
    """Build review feed items from pages with `app_id` and `cards` columns."""
    return explode_cards(pages, "app_id")


def review_pages(
    captures: DataFrame, requests: DataFrame, *columns: str, within: str | None = None
) -> DataFrame:
    """Deduplicate `extract_review_cards` output and add the `app_id` from each page's request.

    Jobs that read the result more than once pass a `workspace` as `within`. The cards and URLs are
    then staged there in a single scan of `captures`, and only the requests for their runs are read.
    """
    pages = extract_review_cards(
        captures, *dict.fromkeys([*columns, "run_id", "kind", "url"])
    )
    if within:
        pages, run_ids = stage_and_aggregate(pages, F.collect_set("run_id"), within)
        game_lookup = map_captures_to_games(
            pages, requests.filter(F.col("run_id").isin(run_ids))
        )
    else:
        game_lookup = map_captures_to_games(captures, requests)
    deduplicated = pages.select("capture_id", *columns, "cards").dropDuplicates(
        ["capture_id"]
    )
    return deduplicated.join(game_lookup, "capture_id", "left")
