"""Append-only JSON Lines feeds: UTF-8, one object per item, with all keys in schema order.

A feed is a folder of batches (`batch=000000`, `batch=000001`, ...) that any JSON reader
can read. Each batch is published atomically.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storesift.functions.json_objects import NO_LIMITS
from storesift.sources.folders import batch_parts
from storesift.sources.tables import create_empty_df

WRITE_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8", "lineSep": "\n"}

# Records the capture ids processed in a batch. JSON readers skip names that begin with "_".
_CAPTURE_LEDGER_PATH = "_ledger/captures"


def append_items(items: DataFrame, path: str, schema: StructType) -> None:
    """Append each row to the feed as a JSON line with the fields of `schema`."""
    with batch_parts(items.sparkSession, path).publish() as pending_path:
        _write_lines(items, pending_path, schema)


def append_new_captures(
    pages: DataFrame,
    path: str,
    schema: StructType,
    extract_items: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append the items of the `pages` that are not in the feed yet.

    Items and capture ids are published atomically, so rerunning a job, even with additional
    captures, never drops or duplicates an item. `pages` has one row per `capture_id`; it
    is read more than once and should be staged.
    """
    spark = pages.sparkSession
    feed = batch_parts(spark, path)
    ledger_paths = feed.paths_with(_CAPTURE_LEDGER_PATH)
    if ledger_paths:
        processed_ids = spark.read.schema("capture_id bigint").parquet(*ledger_paths)
        pages = pages.join(processed_ids, "capture_id", "anti")
        if pages.isEmpty():
            return
    with feed.publish() as pending_path:
        _write_lines(extract_items(pages), pending_path, schema)
        pages.select("capture_id").write.parquet(
            f"{pending_path}/{_CAPTURE_LEDGER_PATH}"
        )


def read_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all items of a feed. A malformed line fails the read rather than producing nulls."""
    if not has_feed(spark, path):
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).options(mode="FAILFAST", **NO_LIMITS)
    return reader.json(path).select(*schema.names)


def read_lines(spark: SparkSession, path: str, feed_name: str) -> DataFrame:
    """Read raw JSON Lines, including malformed lines, into the `feed_lines` schema.

    `path` is a file, a folder or a glob. Line ids increase within a file's splits, with gaps.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(feed_name).alias("feed"),
        F.col("value").alias("raw_line"),
    )


def has_feed(spark: SparkSession, path: str) -> bool:
    """Return whether any batch has been published at `path`."""
    return bool(batch_parts(spark, path).numbers())


def _write_lines(items: DataFrame, path: str, schema: StructType) -> None:
    items.select(*schema.names).write.options(**WRITE_OPTIONS).json(path)
