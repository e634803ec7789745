"""Versioned Parquet tables, written as full snapshots.

Each write adds a version (`<table>/v000000`, `<table>/v000001`, ...), and the highest one
is current. An interrupted write therefore leaves the previous version readable, and a job
can read the table that it is about to replace.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storesift.sources.folders import version_parts


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new snapshot at `path` and read it back."""
    versions = version_parts(df.sparkSession, path)
    with versions.publish() as pending_path:
        df.write.parquet(pending_path)
    return df.sparkSession.read.schema(df.schema).parquet(versions.latest_path())


def has_snapshot(spark: SparkSession, path: str) -> bool:
    """Return whether any snapshot has been published at `path`."""
    return bool(version_parts(spark, path).numbers())


def read_snapshot(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the latest snapshot at `path`, limited to the columns of `schema` if given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_parts(spark, path).latest_path())
