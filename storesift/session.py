"""Spark session configuration tuned for these jobs. They also run on any other session."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams checkpoint every batch, so have Spark delete unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Markup and URLs compress about 10x, which broadcast join size estimates must account for.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Page bodies are large, so read fewer rows per batch to fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # A Python worker holds several copies of each batch of pages and of the parsed output.
    _ARROW_BATCH_BYTES_KEY: "4m",
    # Loops and streams generate the same code each iteration, more than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Under spark-submit, leave `master` unset."""
    builder = SparkSession.builder.appName("storesift").config(
        map=SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    # Spark's default of 200 shuffle partitions is meant for a cluster.
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for the actions that run inside the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size."""
    configured_size = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None)
    return setting(
        spark,
        _ARROW_BATCH_BYTES_KEY,
        configured_size or SETTINGS[_ARROW_BATCH_BYTES_KEY],
    )
