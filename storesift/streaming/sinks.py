"""Idempotent sinks that publish each micro-batch under its batch ID for exactly-once output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storesift.crawl.hooks import ItemHook, keep_items
from storesift.operators.groups import latest_per_key, semi_join
from storesift.sources.feeds import WRITE_OPTIONS
from storesift.sources.folders import NumberedParts, batch_parts
from storesift.sources.scratch import checkpoint
from storesift.sources.tables import create_empty_df

BATCHES_PER_COMPACTION = 32


def publish_once(
    parts: NumberedParts,
    batch_id: int,
    df: DataFrame,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Write `df` to the partition for `batch_id`, unless an earlier attempt already published it."""
    if parts.has(batch_id):
        # A replayed batch must still be evaluated, or the state store would miss its updates.
        df.write.format("noop").mode("append").save()
        return
    with parts.publish(batch_id) as staging_path:
        df.write.format(file_format).options(**options).save(staging_path)


def feed_sink(path: str, item_hook: ItemHook) -> Callable[[DataFrame, int], None]:
    """Return a batch writer that applies `item_hook` and appends to the JSON Lines feed at `path`."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A hook may read its input twice or not at all, so checkpoint to evaluate it exactly once.
        output_df = (
            batch_df if item_hook is keep_items else item_hook(checkpoint(batch_df))
        )
        publish_once(
            batch_parts(batch_df.sparkSession, path),
            batch_id,
            output_df,
            "json",
            **WRITE_OPTIONS,
        )

    return append_batch


class KeyedTable:
    """A merge-on-read Parquet table for streaming upserts that writes only changed rows.

    Each batch adds a partition, and reads take the latest version of each key. To limit read
    amplification, the last of every BATCHES_PER_COMPACTION partitions compacts the whole group,
    and compacted partitions are merged the same way. A row is thus rewritten only O(log n) times.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._schema = schema

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Keys must be unique within `updates`."""
        df = updates.select(*self._schema.names)
        covered_ids = _covered_batch_ids(batch_id)
        if len(covered_ids) > 1:
            current_batch = df.withColumn("batch", F.lit(batch_id))
            df = self._latest(
                current_batch.unionByName(self._versions(covered_ids[:-1]))
            )
        publish_once(batch_parts(self._spark, self._path), batch_id, df)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        batch_ids = batch_parts(self._spark, self._path).numbers()
        if not batch_ids:
            return create_empty_df(self._spark, self._schema)
        return self._latest(self._versions(range(batch_ids[-1] + 1)))

    def before(self, batch_id: int, wanted: DataFrame) -> DataFrame:
        """Return the rows for the keys in `wanted` as they were before `batch_id`, even on replay."""
        if not batch_id:
            return create_empty_df(self._spark, self._schema)
        return self._latest(
            semi_join(self._versions(range(batch_id)), wanted, self._keys)
        )

    def _versions(self, wanted: range) -> DataFrame:
        """Read the row versions for the given batch IDs from the fewest partitions covering them."""
        parts = batch_parts(self._spark, self._path)
        paths = []
        while wanted:
            paths.append(parts.path_of(wanted[-1]))
            wanted = range(wanted.start, _covered_batch_ids(wanted[-1]).start)
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, self._keys, ["batch"]).select(
            *self._schema.names
        )


def _covered_batch_ids(batch_id: int) -> range:
    """Return the IDs of the batches whose changes are stored in this batch's partition."""
    span = 1
    while (batch_id + 1) % (span * BATCHES_PER_COMPACTION) == 0:
        span *= BATCHES_PER_COMPACTION
    return range(batch_id + 1 - span, batch_id + 1)
