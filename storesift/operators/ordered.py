"""Skew-resistant row numbering, lag and running sums over ordered groups.

A window function sorts each group in a single task. To avoid that, large groups are first
range-partitioned into slices. The window then runs within each slice, and one aggregate row
per slice carries the state across slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storesift.operators.groups import join_lookup
from storesift.sources.scratch import checkpoint

MAX_UNSLICED_ROWS = 4096

_SLICE_COLUMN = "_slice"
# Number of low bits that monotonically_increasing_id uses for the row number in a partition.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a group."""

    _rows: DataFrame
    keys: list[str]
    order: list[str]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> Self:
        """Create ordered groups, range-partitioning only if a group is too large for one task.

        If `df` is expensive to compute, pass a cheaper DataFrame of key columns as `sized_by`.
        Its groups must be at least as large as those of `df`.
        """
        keys_df = df.select(*keys) if sized_by is None else sized_by
        group_sizes = keys_df.groupBy(F.xxhash64(*keys_df.columns)).count()
        sliced = not group_sizes.filter(F.col("count") > MAX_UNSLICED_ROWS).isEmpty()
        if sliced:
            partitioned = df.repartitionByRange(*keys, *order)
            df = checkpoint(
                partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
            )
        return cls(df, list(keys), list(order), sliced)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, without the internal slice column."""
        return self._rows.drop(_SLICE_COLUMN)

    def with_previous(self, name: str, value: Column) -> Self:
        """Add a column with the previous row's `value`, or null for a group's first row."""
        window = self._within_slice()
        if not self.sliced:
            return replace(
                self, _rows=self._rows.withColumn(name, F.lag(value).over(window))
            )
        df = self._with_carry(
            F.max_by(value, F.struct(*self.order)),
            F.lag("_summary").over(self._across_slices()),
        )
        is_slice_start = F.row_number().over(window) == 1
        previous = F.when(is_slice_start, F.col("_carry")).otherwise(
            F.lag(value).over(window)
        )
        return replace(self, _rows=df.withColumn(name, previous).drop("_carry"))

    def with_running_sum(self, name: str, value: Column) -> Self:
        """Add the running sum of `value`, including the current row. `value` must not be null."""
        window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sum = F.sum(value).over(window)
        if not self.sliced:
            return replace(self, _rows=self._rows.withColumn(name, running_sum))
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        df = self._with_carry(F.sum(value), F.sum("_summary").over(preceding_slices))
        running_sum += F.coalesce("_carry", F.lit(0))
        return replace(self, _rows=df.withColumn(name, running_sum).drop("_carry"))

    def _within_slice(self) -> WindowSpec:
        partition_keys = [*self.keys, _SLICE_COLUMN] if self.sliced else self.keys
        return Window.partitionBy(*partition_keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)

    def _with_carry(self, summary: Column, carry: Column) -> DataFrame:
        """Add `_carry`, the state carried over from a group's preceding slices.

        At most one group spans each slice boundary, so few groups have a carry.
        """
        slice_keys = [*self.keys, _SLICE_COLUMN]
        carry_df = (
            self._rows.groupBy(*slice_keys)
            .agg(summary.alias("_summary"))
            .select(*slice_keys, carry.alias("_carry"))
            .filter(F.col("_carry").isNotNull())
        )
        return self._rows.join(carry_df, slice_keys, "left")


def with_index(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add a consecutive zero-based row index in `order`, avoiding a single-partition sort."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = checkpoint(sorted_df.withColumn("_id", F.monotonically_increasing_id()))
    partition_id = F.shiftright("_id", _ROW_NUMBER_BITS).cast("int")
    # Safe to collect: one count per partition, regardless of the number of rows.
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0
    )
    offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[partition_id]
    return indexed.withColumn(name, offset + F.col("_id") % 2**_ROW_NUMBER_BITS).drop(
        "_id"
    )


def exact_median(histogram: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """Compute the exact `median` per key from distinct values and their counts in `weight`.

    Null values are ignored. `histogram` is read more than once and should be checkpointed.
    """
    non_null = histogram.select(key, value, weight).filter(F.col(value).isNotNull())
    group_sizes = non_null.groupBy(key).agg(F.sum(weight).alias("_size"))
    ranked = OrderedGroups.of(non_null, [key], [value]).with_running_sum(
        "_through", F.col(weight)
    )
    midpoint = F.col("_size") / 2
    running_count = F.col("_through")
    spans_midpoint = (running_count >= midpoint) & (
        running_count - F.col(weight) <= midpoint
    )
    median_rows = join_lookup(ranked.rows, group_sizes, [key], "inner").filter(
        spans_midpoint
    )
    return median_rows.groupBy(key).agg(F.avg(value).alias("median"))
