"""Parse raw review fields into typed values. Malformed text yields null instead of an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.catalogue.games import SCRAPE_ORDER
from storesift.functions import markup
from storesift.functions.basics import ColumnOrName, bind, trimmed, utc_date
from storesift.functions.values import NUMBER, month_first_date, number_in
from storesift.operators.groups import latest_per_key

REVIEW_KEY = ("app_id", "miniprofile")
# REVIEW_KEY reordered for grouping: sorting by author first produces far fewer ties.
AUTHOR_FIRST_KEY = ("miniprofile", "app_id")

REVIEW_TEXT = markup.plain(without=[".date_posted", ".notice"])
NOTICE = markup.plain(".notice")
_DATE_LINE = markup.plain(".date_posted")
_DATE_PREFIX = "Written "


def has_review_key() -> Column:
    """Return whether both the game and author IDs are non-null."""
    return F.col("app_id").isNotNull() & F.col("miniprofile").isNotNull()


def get_latest_reviews(feed: DataFrame, *columns: str, **exprs: Column) -> DataFrame:
    """Return the key, `columns` and `exprs` from the latest feed row for each game and author.

    `exprs` are evaluated before the shuffle, so that numbers are shuffled instead of raw markup.
    """
    required_columns = dict.fromkeys([*REVIEW_KEY, *SCRAPE_ORDER, *columns, *exprs])
    projected = (
        feed.filter(has_review_key()).withColumns(exprs).select(*required_columns)
    )
    return latest_per_key(projected, AUTHOR_FIRST_KEY, SCRAPE_ORDER).select(
        *REVIEW_KEY, *columns, *exprs
    )


def parse_recommendation() -> Column:
    """Return true for a positive review, false for a negative one, and null otherwise."""
    title = trimmed("title")
    return F.when(title == "Recommended", True).when(title == "Not Recommended", False)


def count_recommendations() -> list[Column]:
    """Return the `reviews`, `positive` and `negative` count aggregates for the `liked` column."""
    return [
        F.count("*").alias("reviews"),
        F.count_if("liked").alias("positive"),
        F.count_if(~F.col("liked")).alias("negative"),
    ]


def parse_hours_played() -> Column:
    """The hours in `1,204.5 hours played`."""
    return number_in(
        trimmed("hours"), rf"^({NUMBER}(?:\.[0-9]+)?) hours played\z", "double"
    )


def parse_products_owned() -> Column:
    """The number in `1,310 products owned`."""
    return number_in(trimmed("products_in_account"), rf"^({NUMBER}) products? owned\z")


def extract_vote_text() -> Column:
    """Extract a review card's vote summary as plain text."""
    return markup.plain_text("found_helpful")


def parse_vote_count(text: ColumnOrName, vote_type: str) -> Column:
    """Parse the `helpful` or `funny` vote count from `extract_vote_text` output; 0 if absent."""
    phrase = f" reader found it {vote_type}"

    def extract_count(line: Column) -> Column:
        token = F.substring_index(F.substring_index(line, phrase, 1), " ", -1)
        return F.when(~line.contains(phrase), 0).otherwise(
            number_in(token, rf"^({NUMBER})\z")
        )

    return bind(
        F.replace(text, F.lit(f" readers found it {vote_type}"), F.lit(phrase)),
        extract_count,
    )


def parse_posted_date() -> Column:
    """Parse the date from text such as `Written Mar 5, 2021`.

    The site omits the current year, so a missing year is taken from `scraped_at`.
    """

    def fill_missing_year(line: Column) -> Column:
        date_text = F.when(
            line.startswith(_DATE_PREFIX), F.substr(line, F.lit(len(_DATE_PREFIX) + 1))
        )
        year = F.when(~line.contains(","), F.year(utc_date("scraped_at")))
        return F.concat_ws(", ", date_text, year)

    return month_first_date(bind(markup.read("content", _DATE_LINE), fill_missing_year))
