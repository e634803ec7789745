"""Top-k items per key, ranked by the sum of weighted votes.

This is the final step of the tagger and the popularity baseline, where each word or page
contributes a list of weighted items. The lists are shuffled as arrays and summed in Arrow,
which avoids shuffling and sorting one row per vote.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.functions.basics import ColumnOrName
from storesift.operators.groups import top_per_key
from storesift.operators.rows import get_task_count

MAX_GATHERED_BALLOTS = 1000

# Weights are summed as fixed-point integers. Floating-point rounding depends on row order,
# which would make tie-breaking nondeterministic.
_FIXED_POINT_SCALE = 10**9


def vote(item: ColumnOrName, weight: Column) -> Column:
    """Build a vote: a struct of an item and its fixed-point weight."""
    units = (weight.cast("double") * _FIXED_POINT_SCALE).cast("bigint")
    return F.named_struct(F.lit("item"), item, F.lit("units"), units)


def exclude_item(item: ColumnOrName) -> Column:
    """Build a vote that excludes an item for its key, regardless of any other votes."""
    return vote(item, F.lit(None))


def aggregate_top_items(
    vote_lists: DataFrame, key: str, count: int, size: str
) -> DataFrame:
    """Return the top `count` items per `key`, as `place`, `item` and `score`.

    Each input row has a short array of `votes`. The `size` column is the approximate row count
    of the key and must be constant within it. Keys with too many rows to collect in one task fall
    back to a regular aggregation with the same result. Ties are broken by ascending item.
    """
    is_small = F.col(size) <= MAX_GATHERED_BALLOTS
    small_key_top = (
        vote_lists.filter(is_small)
        .repartition(get_task_count(vote_lists), key, size)
        .groupBy(key, size)
        .agg(F.flatten(F.collect_list("votes")).alias("votes"))
        .select(key, F.inline(_select_top_items("votes", count)))
    )
    sums = (
        vote_lists.filter(~is_small)
        .select(key, F.inline("votes"))
        .groupBy(key, "item")
        .agg(F.when(F.count("units") == F.count("*"), F.sum("units")).alias("units"))
        .filter("units IS NOT NULL")
    )
    top_items = small_key_top.unionByName(
        top_per_key(sums, [key], [F.desc("units"), "item"], count)
    )
    return top_items.select(
        key, "place", "item", (F.col("units") / _FIXED_POINT_SCALE).alias("score")
    )


def _select_top_items(votes: ColumnOrName, count: int) -> Column:
    @F.arrow_udf("array<struct<place: int, item: string, units: bigint>>")
    def rank_items(vote_lists: pa.Array) -> pa.Array:
        ranked = (
            pa.Table.from_struct_array(vote_lists.flatten())
            .append_column("voter", vote_lists.value_parent_indices())
            .group_by(["voter", "item"], use_threads=False)
            .aggregate([("units", "sum", pc.ScalarAggregateOptions(skip_nulls=False))])
            .drop_null()
            .sort_by(
                [
                    ("voter", "ascending"),
                    ("units_sum", "descending"),
                    ("item", "ascending"),
                ]
            )
        )
        row_indices = ranked["voter"].to_numpy()
        ranks = np.arange(1, len(row_indices) + 1) - row_indices.searchsorted(
            row_indices
        )
        table = pa.table(
            {"place": ranks, "item": ranked["item"], "units": ranked["units_sum"]}
        )
        offsets = row_indices[ranks <= count].searchsorted(
            np.arange(len(vote_lists) + 1)
        )
        top_items = table.filter(ranks <= count).to_struct_array().combine_chunks()
        return pa.ListArray.from_arrays(offsets, top_items)

    return rank_items(votes)
