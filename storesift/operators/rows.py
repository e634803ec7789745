"""Row-level operators that avoid redundant computation and data skew."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANGE_CHUNK_SIZE = 65_536


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and joins do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression, which
    would parse every page twice. Using a generator blocks that predicate pushdown.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def get_task_count(df: DataFrame) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size.

    Adaptive query execution sizes tasks by input bytes, so such a stage needs an explicit count.
    """
    spark = df.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def explode_range(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row with `index_col` ranging from 0 to `count_col` - 1.

    Long ranges are split into chunks and distributed across tasks.
    """
    last_index = F.col(count_col).cast("bigint") - 1
    chunk_starts = F.sequence(
        F.lit(0).cast("bigint"), last_index, F.lit(_RANGE_CHUNK_SIZE)
    )
    chunks = df.filter(last_index >= 0).withColumn("_first", F.explode(chunk_starts))
    indices = F.sequence(
        "_first", F.least(F.col("_first") + (_RANGE_CHUNK_SIZE - 1), last_index)
    )
    repartitioned = chunks.repartition(get_task_count(df))
    return repartitioned.withColumn(index_col, F.explode(indices)).drop("_first")


def deduplicate_within_batches(
    df: DataFrame, keys: Sequence[str], **order: str
) -> DataFrame:
    """Keep the first row per key within each Arrow batch, without a shuffle or state.

    Stateful streaming operators have no map-side combine, so all duplicates of a key go to one
    task. Applying this first shuffles only one row per key and batch. `order` maps column names
    to `ascending` or `descending`; by default, rows are taken in arrival order.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            batch = input_batch.sort_by(list(order.items())) if order else input_batch
            row_indices = pa.array(np.arange(batch.num_rows))
            indexed = pa.table(batch.select(keys)).append_column("_row", row_indices)
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)
