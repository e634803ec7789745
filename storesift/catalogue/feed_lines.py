"""Validation and parsing of JSON Lines feeds, which interruptions and restarts can corrupt."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from storesift.functions import json_objects
from storesift.functions.basics import trimmed
from storesift.operators.rows import with_columns_no_pushdown
from storesift.sources.schemas import GAME_ITEM_SCHEMA, REVIEW_ITEM_SCHEMA

FEED_SCHEMAS = {"games": GAME_ITEM_SCHEMA, "reviews": REVIEW_ITEM_SCHEMA}
QUARANTINE_COLUMNS = ("line_id", "feed", "reason", "raw_line")


def validate_feed_lines(lines: DataFrame, feed_name: str) -> DataFrame:
    """Return one feed's lines with their decoded fields and a rejection `reason` if invalid."""
    schema = FEED_SCHEMAS[feed_name]
    parsed = with_columns_no_pushdown(
        lines.filter(F.col("feed") == feed_name),
        item=json_objects.parse_object("raw_line", schema.names),
    )
    decoded = with_columns_no_pushdown(
        parsed, **{field.name: _decode_field(field) for field in schema}
    )
    type_mismatches = [
        F.col(name).isNull() & ~json_objects.is_absent(F.col("item")[name])
        for name in schema.names
    ]
    reason = (
        F.when(trimmed("raw_line") == "", "blank")
        .when(F.col("item").isNull(), "not_an_object")
        .when(reduce(or_, type_mismatches), "wrong_type")
    )
    if feed_name == "games":
        reason = reason.when(F.coalesce("app_id", F.lit("")) == "", "no_app_id")
    fields = [_with_default(field) for field in schema]
    return decoded.withColumn("reason", reason).select(*QUARANTINE_COLUMNS, *fields)


def get_invalid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their rejection reason."""
    return validated_lines.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)


def get_unknown_feed_lines(lines: DataFrame) -> DataFrame:
    """Return lines from unknown feeds, with the same schema as `get_invalid_lines`."""
    unknown_lines = lines.filter(~F.col("feed").isin(*FEED_SCHEMAS))
    return unknown_lines.withColumn("reason", F.lit("unknown_feed")).select(
        *QUARANTINE_COLUMNS
    )


def _decode_field(field: StructField) -> Column:
    json_value = F.col("item")[field.name]
    is_array = isinstance(field.dataType, ArrayType)
    return (
        json_objects.as_strings(json_value)
        if is_array
        else json_objects.as_string(json_value)
    )


def _with_default(field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType):
        return F.coalesce(field.name, F.array()).alias(field.name)
    return F.col(field.name)
