"""Jobs that follow the pagination forms of review pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storesift.crawl import storefront
from storesift.crawl.captures import filter_successful_captures
from storesift.crawl.readings import next_url
from storesift.crawl.review_chains import build_review_chains
from storesift.functions import markup
from storesift.sources.tables import read_table


def review_next_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next-page URL for each successful review capture, or null on the last page.

    The pagination form's inputs replace the query string of its action, as in a browser submission.
    """
    pages = filter_successful_captures(
        read_table(spark, data_dir, "captures", spread=True), "review"
    )
    next_page_url = next_url("url", markup.read("body", storefront.PAGING))
    return pages.select(
        "capture_id", "run_id", next_page_url.alias("next_url")
    ).distinct()


def follow_review_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each game's captured review pages in pagination order, for chains of any length.

    A chain stops before revisiting a page. When chains merge, each includes the shared pages.
    """
    chains = build_review_chains(read_table(spark, data_dir, "captures", spread=True))
    return chains.positions().select(
        "run_id",
        F.col("start").alias("start_capture_id"),
        "capture_id",
        F.col("position").alias("page_no"),
    )


def review_chain_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review chain as `finished`, `cycle` or `broken`, with a resume URL if broken.

    A chain is broken if its last page links to a next page that was not captured as a review page.
    """
    chains = build_review_chains(read_table(spark, data_dir, "captures", spread=True))
    chain_ends = chains.ends(
        F.col("cards"), F.struct("run_id", "capture_id", "next_url")
    )
    return chain_ends.select(
        "last.run_id",
        F.col("start").alias("start_capture_id"),
        F.col("last.capture_id").alias("last_capture_id"),
        F.col("length").alias("pages"),
        F.col("amount").alias("cards"),
        "ending",
        F.when(F.col("ending") == "broken", F.col("last.next_url")).alias("resume_url"),
    )
