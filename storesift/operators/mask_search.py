"""Exact nearest neighbour search over bitmasks, using multi-index hashing (Norouzi et al., 2012).

Each item has a `mask` encoding some of its owners, and the `size` of its full owner set. Masks are
split into a few parts, and items are indexed by the bit pattern of each part. A match that is similar
enough overall must also be so in at least one part, so each item only probes patterns close to its
own. Part width grows logarithmically with the item count, so the fraction compared keeps falling.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.operators.groups import top_per_key
from storesift.operators.rows import get_task_count
from storesift.sources.scratch import stage_and_aggregate

ITEMS_PER_PATTERN = 8

_PATTERNS_PER_BATCH = 1 << 21
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MaskIndex:
    """An index of candidate neighbours (`targets`), keyed on bit ranges (`parts`) of their masks."""

    targets: DataFrame
    parts: list[range]

    @classmethod
    def of(cls, items: DataFrame, num_bits: int, k: int) -> Self:
        """Build an index for top-`k` search over masks that are `num_bits` wide.

        Among items with identical masks, those with the smallest `size` are the most similar, so
        only the `k` + 1 smallest need to be indexed.
        """
        smallest = top_per_key(items, ["mask"], ["size", "item"], k + 1)
        smallest = smallest.select("item", "size", "mask").toDF(
            "other", "other_size", "other_mask"
        )
        targets, num_targets = stage_and_aggregate(smallest, F.count("*"))
        num_parts = math.ceil(
            num_bits / math.log2(max(num_targets / ITEMS_PER_PATTERN, 16))
        )
        boundaries = [num_bits * i // num_parts for i in range(num_parts + 1)]
        return cls(targets, [range(*bounds) for bounds in pairwise(boundaries)])

    def nearby(self, items: DataFrame) -> DataFrame:
        """Pair each item with the targets within Hamming distance 1 in at least one part."""

        def get_nearby_patterns(part: range) -> Column:
            flips = F.lit([0, *(_to_bitmask([bit]) for bit in part)]).cast(
                "array<bigint>"
            )
            return F.transform(
                flips, lambda flip: flip.bitwiseXOR(_extract_bit_pattern("mask", part))
            )

        patterns = F.explode(F.concat(*map(get_nearby_patterns, self.parts)))
        partitioned = items.repartition(get_task_count(items), "item")
        return self._meet(partitioned.withColumn("pattern", patterns))

    def reaching(self, items: DataFrame) -> DataFrame:
        """Pair each item with a superset of the targets that meet its similarity threshold, `bar`."""
        parts = self.parts

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in parts:
                    slice_size = max(_PATTERNS_PER_BATCH >> len(part), 1)
                    for start in range(0, len(batch), slice_size):
                        yield _with_probe_patterns(batch.slice(start, slice_size), part)

        partitioned = items.select("item", "size", "mask", "bar").repartition(
            get_task_count(items), "item"
        )
        probes = partitioned.mapInArrow(
            generate_probes, f"{partitioned.schema.toDDL()}, patterns array<bigint>"
        )
        return self._meet(
            probes.withColumn("pattern", F.explode("patterns")).drop("patterns")
        )

    def _meet(self, probes: DataFrame) -> DataFrame:
        patterns = F.explode(
            F.array(*(_extract_bit_pattern("other_mask", part) for part in self.parts))
        )
        indexed_targets = self.targets.withColumn("pattern", patterns).filter(
            "pattern != 0"
        )
        return probes.join(indexed_targets, "pattern").filter("item != other")


def _to_bitmask(positions: range | list[int]) -> int:
    """Return a signed long with the given bit positions set."""
    return int.from_bytes(sum(1 << bit for bit in positions).to_bytes(8), signed=True)


def _extract_bit_pattern(mask_column: str, part: range) -> Column:
    return F.col(mask_column).bitwiseAND(_to_bitmask(part))


def _with_probe_patterns(items: pa.RecordBatch, part: range) -> pa.RecordBatch:
    """Add the probe `patterns` that fit within this part's share of each item's mismatch budget.

    A match that lacks a of the item's b bits and has c extra bits meets the threshold `bar` only if
    a + bar * c <= b - bar * size. Patterns are enumerated by flipping bits while within that budget.
    """
    mask = items["mask"].to_numpy().view(np.uint64)
    threshold = items["bar"].to_numpy()
    part_bits = mask & np.uint64(_to_bitmask(part) % 2**64)
    budget = np.bitwise_count(part_bits) * (
        1 - threshold * items["size"].to_numpy() / np.bitwise_count(mask)
    )
    row_index = np.flatnonzero((part_bits != 0) & (budget >= -_ROUNDING_TOLERANCE))
    pattern = part_bits[row_index]
    budget = budget[row_index] + _ROUNDING_TOLERANCE
    for bit in (np.uint64(1 << position) for position in part):
        remaining = budget - np.where(pattern & bit, 1, threshold[row_index])
        in_budget = remaining >= 0
        row_index = np.append(row_index, row_index[in_budget])
        budget = np.append(budget, remaining[in_budget])
        pattern = np.append(pattern, pattern[in_budget] ^ bit)
    order = np.flatnonzero(pattern & part_bits[row_index])
    order = order[np.argsort(row_index[order], kind="stable")]
    offsets = row_index[order].searchsorted(np.arange(len(items) + 1))
    patterns = pa.ListArray.from_arrays(offsets, pattern[order].view(np.int64))
    return items.append_column("patterns", patterns)
