"""Explicit schemas for the input tables and feeds. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_GAME_FIELDS = dict(
    app_id=_TEXT,
    img_href=_TEXT,
    title=_TEXT,
    about=_TEXT,
    description=_TEXT,
    date_release=_TEXT,
    products=_TEXT,
    rating=_TEXT,
    developer=_TEXT,
    publisher=_TEXT,
    tags=ArrayType(_TEXT),
)
_REVIEW_FIELDS = dict(
    app_id=_TEXT,
    found_helpful=_TEXT,
    title=_TEXT,
    hours=_TEXT,
    content=_TEXT,
    user_href=_TEXT,
    products_in_account=_TEXT,
    miniprofile=_TEXT,
)

GAME_ITEM_SCHEMA = _schema(**_GAME_FIELDS)
REVIEW_ITEM_SCHEMA = _schema(**_REVIEW_FIELDS)

TABLE_SCHEMAS = {
    "crawl_runs": _schema(
        run_id=_ID,
        job=_TEXT,
        started_at=_TIME,
        ended_at=_TIME,
        total_count=_TEXT,
        per_page=_TEXT,
        filter_language=_TEXT,
    ),
    "crawl_requests": _schema(
        request_id=_ID,
        run_id=_ID,
        queued_at=_TIME,
        kind=_TEXT,
        url=_TEXT,
        snr=_TEXT,
        app_id=_TEXT,
    ),
    "captures": _schema(
        capture_id=_ID,
        run_id=_ID,
        fetched_at=_TIME,
        kind=_TEXT,
        url=_TEXT,
        status=IntegerType(),
        location=BinaryType(),
        body=_TEXT,
    ),
    "robots_captures": _schema(
        fetch_id=_ID,
        run_id=_ID,
        fetched_at=_TIME,
        url=_TEXT,
        status=IntegerType(),
        body=_TEXT,
    ),
    "game_feed": _schema(item_id=_ID, run_id=_ID, scraped_at=_TIME, **_GAME_FIELDS),
    "review_feed": _schema(item_id=_ID, run_id=_ID, scraped_at=_TIME, **_REVIEW_FIELDS),
    "feed_lines": _schema(line_id=_ID, feed=_TEXT, raw_line=_TEXT),
    "field_rules": _schema(
        rule_id=_ID,
        kind=_TEXT,
        field_name=_TEXT,
        scope_css=_TEXT,
        css=_TEXT,
        take=_TEXT,
        attr_name=_TEXT,
    ),
    "pages": _schema(page_id=_ID, url=_TEXT, html=_TEXT),
}
