"""Input tables at `<data_dir>/<name>.parquet`, each a file or an optionally partitioned folder."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storesift.sources.folders import Folder
from storesift.sources.schemas import TABLE_SCHEMAS

# By default Spark gives a scan task at least 4 MB, which takes seconds to parse as HTML.
_MIN_SPLIT_BYTES = 4 << 20
_PARSING_TASK_BYTES = 128 << 10
SMALL_TABLE_BYTES = 4 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set `spread` for jobs with expensive per-row work. A table too small to give every core an
    input split is then repartitioned across the cores; larger tables are not shuffled.
    """
    return read_with_schema(spark, _path(data_dir, name), TABLE_SCHEMAS[name], spread)


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType, spread: bool = False
) -> DataFrame:
    """Read any Parquet table with the given schema. See `read_table` for `spread`."""
    df = spark.read.schema(schema).parquet(path).select(*schema.names)
    return _repartition_if_small(df, Folder(spark, path)) if spread else df


def read_small_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a lookup table, adding a broadcast hint only if it is small on disk."""
    df = read_table(spark, data_dir, name)
    size_bytes = Folder(spark, _path(data_dir, name)).size_up_to(SMALL_TABLE_BYTES)
    return F.broadcast(df) if size_bytes < SMALL_TABLE_BYTES else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int,
    spread: bool = False,
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    `spread` works as in `read_table`, but only for single-file tables, which cannot grow.
    """
    path = _path(data_dir, name)
    # Without maxFileAge, Spark would ignore a file that is a week older than the newest one.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    )
    location = Folder(spark, path)
    if not location.is_file():
        return reader.parquet(path)
    # A file stream source accepts a folder or a glob, but not a plain file path.
    df = reader.parquet(f"{path[:-1]}[{path[-1]}]")
    return _repartition_if_small(df, location) if spread else df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def list_existing_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the declared tables that exist in `data_dir`."""
    children = Folder(spark, data_dir).names()
    return [name for name in TABLE_SCHEMAS if f"{name}.parquet" in children]


def require_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ValueError if a declared column is missing, since it would be read as all nulls."""
    path = _path(data_dir, name)
    actual_cols = spark.read.parquet(path).columns
    missing_cols = [
        column for column in TABLE_SCHEMAS[name].names if column not in actual_cols
    ]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns: {', '.join(missing_cols)}")


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _repartition_if_small(df: DataFrame, folder: Folder) -> DataFrame:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    threshold = num_cores * _MIN_SPLIT_BYTES
    size_bytes = folder.size_up_to(threshold)
    num_partitions = min(num_cores, math.ceil(size_bytes / _PARSING_TASK_BYTES))
    return (
        df.repartition(num_partitions)
        if size_bytes < threshold and num_partitions > 1
        else df
    )
