"""Small expressions that the rest of the library shares."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str

WHITE_SPACE = " \t\r\n"
# A word for the text models. Chinese is written without spaces, so each character counts.
WORD = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"
SECONDS_PER_DAY = 86_400


def bind(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, which may mention it many times.

    Catalyst copies an expression to every place that mentions it, so without this the
    cost of nested URL functions would multiply rather than add up.
    """
    return F.transform(F.array(value), body)[0]


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Reuse a large expression that is asked for again with the same column names.

    Every node of an expression costs calls to the JVM, which add up to tenths of a second.
    """

    @cache
    def for_names(context: SparkContext, names: tuple[str, ...]) -> Column:
        return build(*names)

    @wraps(build)
    def expression(*columns: ColumnOrName) -> Column:
        if all(isinstance(column, str) for column in columns):
            return for_names(SparkSession.active().sparkContext, columns)
        return build(*columns)

    return expression


def trimmed(text: ColumnOrName) -> Column:
    """The text without leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Null in place of the empty string."""
    return bind(text, lambda value: F.when(value != "", value))


def regexp_extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """The first group of the first match of `pattern`; null if it is absent or empty."""
    return null_if_empty(F.regexp_extract(text, pattern, 1))


def utc_date(instant: ColumnOrName) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
