"""Jobs that extract fields from pages. Values stay raw: nothing is trimmed, cast or cleaned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storesift.crawl import storefront
from storesift.crawl.frontier import game_links, link_rows, link_url
from storesift.crawl.readings import captured_games, explode_cards, review_pages
from storesift.crawl.rules import apply_rules, load_rules
from storesift.crawl.runs import ALL_LANGUAGES
from storesift.functions import markup, urls
from storesift.functions.basics import trimmed
from storesift.operators.groups import first_per_key
from storesift.operators.rows import with_columns_no_pushdown
from storesift.session import small_arrow_batches
from storesift.sources.scratch import resolve_output_folder
from storesift.sources.snapshots import write_snapshot
from storesift.sources.tables import read_table

_PAGE_SUMMARY = markup.record(
    lang=markup.attribute("html", "lang"),
    title=markup.text("title"),
    h1_html=markup.html("h1"),
    link_texts=markup.texts("a"),
)


def extract_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the eleven game fields from every successful game capture that has an `app_id`."""
    captures = read_table(spark, data_dir, "captures", spread=True)
    return captured_games(captures, "capture_id", "run_id").distinct()


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one review per card from every successful review capture.

    Cards do not identify their game, so `app_id` comes from the page's request.
    """
    captures = read_table(spark, data_dir, "captures", spread=True)
    requests = read_table(spark, data_dir, "crawl_requests", spread=True)
    pages = review_pages(captures, requests, "run_id")
    return explode_cards(pages, "capture_id", "run_id", "card_no", "app_id")


def reviews_language_filter(
    spark: SparkSession, data_dir: str, filter_language: str | None = "german"
) -> DataFrame:
    """Extract the reviews served for one language; `all`, `""` or `None` disables the filter.

    The language comes from the page's URL, so pages for other languages are never parsed.
    """
    url_language = urls.first_value(
        urls.query_pairs("url", keep_empty=False), "filterLanguage"
    )
    captures = read_table(spark, data_dir, "captures", spread=True).filter(
        "kind = 'review'"
    )
    language_captures = with_columns_no_pushdown(
        captures, language=F.coalesce(url_language, F.lit(ALL_LANGUAGES))
    )
    if filter_language not in (None, "", ALL_LANGUAGES):
        language_captures = language_captures.filter(
            F.col("language") == filter_language
        )
    requests = read_table(spark, data_dir, "crawl_requests", spread=True)
    pages = review_pages(language_captures, requests, "language")
    return explode_cards(pages, "capture_id", "card_no", "language", "app_id")


def extract_by_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each rule in `field_rules` to the pages of its kind, and write `extracted_fields`.

    Invalid rules produce no rows; they are logged and written to `invalid_rules` with their error.
    """
    folder = resolve_output_folder(spark, output_dir)
    rules, invalid_rules = load_rules(read_table(spark, data_dir, "field_rules"))
    extracted_fields = apply_rules(
        read_table(spark, data_dir, "captures", spread=True), rules
    )
    write_snapshot(invalid_rules, f"{folder}/invalid_rules")
    with small_arrow_batches(spark):
        return write_snapshot(extracted_fields, f"{folder}/extracted_fields")


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the language, title, first heading and link texts from arbitrary web pages."""
    summary = markup.read(F.coalesce("html", F.lit("")), _PAGE_SUMMARY)
    pages = with_columns_no_pushdown(
        read_table(spark, data_dir, "pages", spread=True), summary=summary
    )
    return pages.select("page_id", "summary.*")


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link graph of arbitrary web pages: one row per link, with its resolved URL.

    The URL is null if the link has no `href`, or if it is relative and its page has no `url`.
    """
    links = link_rows(_read_pages_with_links(spark, data_dir))
    is_resolvable = F.col("page_url").isNotNull() | (urls.scheme(trimmed("href")) != "")
    return links.select(
        "page_id", "link_no", "href", F.when(is_resolvable, link_url()).alias("url")
    )


def page_link_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode, rewrite and deduplicate the links of arbitrary web pages, regardless of host.

    Returns one row per `url_key`, with its first link and the link count in `links`.
    """
    pages = _read_pages_with_links(spark, data_dir).filter("url IS NOT NULL")
    links = game_links(pages.withColumn("snr", F.lit("")))
    order_cols = ["page_id", "link_no"]
    links_with_host = links.filter(urls.host("url").isNotNull()).select(
        "url_key", "url", *order_cols
    )
    return first_per_key(
        links_with_host, ["url_key"], order_cols, links=F.count("*")
    ).drop("link_no")


def _read_pages_with_links(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "pages", spread=True).filter("html IS NOT NULL")
    return with_columns_no_pushdown(
        pages, hrefs=markup.read("html", storefront.LINKS)
    ).drop("html")
