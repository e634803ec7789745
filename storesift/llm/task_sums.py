"""Sum fixed-size arrays, such as sketches or model weights, across partitions."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SLICES = 64
TASKS_PER_SUBTOTAL = 512

_SLICE_SCHEMA = "start bigint, values binary"


def sum_over_partitions(
    df: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
    dtype: type = np.float64,
) -> np.ndarray:
    """Apply `aggregate_fn` to each partition's batches and sum the resulting arrays.

    The arrays are sliced and summed on the executors in a two-level tree aggregation, so only the
    total is collected to the driver. Empty input returns zeros.
    """
    slice_size = -(-length // NUM_SLICES)

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            partition_result = aggregate_fn(chain([first_batch], batches)).astype(
                dtype, copy=False
            )
            for start in range(0, length, slice_size):
                yield _serialize_slice(
                    start, partition_result[start : start + slice_size]
                )

    def sum_slices(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        slices = (values.as_buffer() for batch in batches for values in batch["values"])
        yield _serialize_slice(
            key[0].as_py(), sum(np.frombuffer(values, dtype) for values in slices)
        )

    subtotal_id = F.floor(F.spark_partition_id() / TASKS_PER_SUBTOTAL)
    slices = df.mapInArrow(emit_slices, _SLICE_SCHEMA).withColumn(
        "subtotal", subtotal_id
    )
    subtotals = slices.groupBy("start", "subtotal").applyInArrow(
        sum_slices, _SLICE_SCHEMA
    )
    total = np.zeros(length, dtype)
    for start, values in (
        subtotals.groupBy("start").applyInArrow(sum_slices, _SLICE_SCHEMA).collect()
    ):
        total[start : start + slice_size] = np.frombuffer(values, dtype)
    return total


def _serialize_slice(start: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "values": [values.tobytes()]})
