"""Shared streaming utilities: trigger configuration, exact deduplication and query execution.

No job sets a watermark, because crawl data can arrive arbitrarily late and must not be
dropped. State therefore grows with the crawl and is kept on disk rather than on the heap.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storesift.operators.rows import deduplicate_within_batches
from storesift.session import small_arrow_batches

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_DEFAULTS = {
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available files and then stops; it can be resumed
    later. With an `interval` such as "1 minute" it keeps running until it is stopped.
    """

    max_files_per_batch: int = 10_000
    interval: str | None = None


DEFAULT_TRIGGER = Pace()


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row to arrive for each key, no matter how late its duplicates arrive."""
    return deduplicate_within_batches(df, keys).dropDuplicates(list(keys))


def run_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_config: Pace,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch to `write_batch`, resuming from the checkpoint in `checkpoint_dir`.

    After a restart, the last batch may be replayed with the same ID and the same rows.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _rocksdb_state_store(df.sparkSession), small_arrow_batches(df.sparkSession):
        query = writer.option("checkpointLocation", checkpoint_dir).start()
    query.awaitTermination()


@contextmanager
def _rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to RocksDB state for queries started in this context; session settings take priority."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
