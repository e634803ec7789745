"""Ingestion job that validates incoming captures and writes them to the archive."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storesift.crawl.requests import with_job
from storesift.crawl.storefront import PAGE_KINDS
from storesift.functions import urls
from storesift.functions.basics import utc_date
from storesift.sources.folders import batch_parts
from storesift.sources.scratch import broadcast_if_small, resolve_output_folder
from storesift.sources.tables import (
    create_empty_df,
    read_small_table,
    read_table,
    require_columns,
)

CAPTURES_PER_FILE = 20_000

_ARCHIVE = "archive/captures.parquet"
_QUARANTINE = "quarantine"
_ARCHIVE_PARTITION_COLUMNS = ("fetch_date", "kind")


def capture_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each incoming capture once, unchanged, and return metadata for all stored captures.

    Valid rows, including failed fetches, go to `archive/captures.parquet`, partitioned by
    `batch`, `fetch_date` and `kind`, so jobs that read `archive` can prune partitions by kind.
    Invalid rows go to `quarantine` with the reason in `problem`. Ingestion is idempotent:
    captures that are already stored are skipped, so an interrupted job can be rerun.
    """
    require_columns(spark, data_dir, "captures")
    folder = resolve_output_folder(spark, output_dir)
    runs = read_small_table(spark, data_dir, "crawl_runs")
    incoming = (
        with_job(read_table(spark, data_dir, "captures"), runs)
        .withColumns(
            {"fetch_date": utc_date("fetched_at"), "problem": _validation_error()}
        )
        .drop("job")
    )
    existing = _read_stored_captures(spark, folder, incoming.schema)
    # Find duplicates by ID only. There are usually few enough to broadcast, which avoids
    # shuffling the response bodies.
    duplicate_ids = incoming.select("capture_id").join(existing, "capture_id", "semi")
    new_captures = incoming.join(
        broadcast_if_small(duplicate_ids), "capture_id", "anti"
    )
    if not new_captures.isEmpty():
        _write_captures(new_captures, folder)

    return _read_stored_captures(spark, folder, incoming.schema).select(
        "capture_id",
        "run_id",
        "kind",
        "fetch_date",
        urls.url_key("url").alias("url_key"),
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        "problem",
    )


def repartition_and_deduplicate(captures: DataFrame) -> DataFrame:
    """Deduplicate captures and repartition them into as many files as each archive partition needs.

    Duplicates map to the same partition and file, so both steps share one shuffle of the bodies.
    """
    num_files = F.ceil(F.count("*") / CAPTURES_PER_FILE).alias("files")
    file_counts = broadcast_if_small(
        captures.groupBy(*_ARCHIVE_PARTITION_COLUMNS).agg(num_files)
    )
    return (
        captures.join(file_counts, list(_ARCHIVE_PARTITION_COLUMNS))
        .withColumn("file", F.pmod(F.xxhash64("capture_id"), "files"))
        .repartition(*_ARCHIVE_PARTITION_COLUMNS, "file")
        .dropDuplicates([*_ARCHIVE_PARTITION_COLUMNS, "file", "capture_id"])
        .select(*captures.columns)
    )


def _validation_error() -> Column:
    is_http_url = (
        urls.scheme("url").isin("http", "https") & urls.host("url").isNotNull()
    )
    return (
        F.when(F.col("job").isNull(), "unknown_run")
        .when(~F.col("kind").isin(*PAGE_KINDS), "bad_kind")
        .when(~is_http_url, "bad_url")
        .when(~F.col("status").between(100, 599), "bad_status")
    )


def _write_captures(captures: DataFrame, folder: str) -> None:
    spark = captures.sparkSession
    valid_captures = repartition_and_deduplicate(
        captures.filter("problem IS NULL").drop("problem")
    )
    with batch_parts(spark, f"{folder}/{_ARCHIVE}").publish() as tmp_dir:
        valid_captures.write.partitionBy(*_ARCHIVE_PARTITION_COLUMNS).parquet(tmp_dir)
    with batch_parts(spark, f"{folder}/{_QUARANTINE}").publish() as tmp_dir:
        captures.filter("problem IS NOT NULL").dropDuplicates(
            ["capture_id"]
        ).write.parquet(tmp_dir)


def _read_stored_captures(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    tables = [
        spark.read.schema(schema).parquet(f"{folder}/{name}").select(*schema.names)
        for name in (_ARCHIVE, _QUARANTINE)
        if batch_parts(spark, f"{folder}/{name}").numbers()
    ]
    return reduce(DataFrame.unionByName, tables, create_empty_df(spark, schema))
