"""Per-key row selection and join helpers. Groups are reduced map-side before each shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storesift.functions.basics import ColumnOrName
from storesift.sources.scratch import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    stage_and_aggregate,
)

MAX_PUSHDOWN_IDS = 256
MIN_ROWS_PER_TASK = 4096

# Memory used by each row of a broadcast counts table, excluding its key string.
_BROADCAST_ROW_BYTES = 96


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the full row with the minimum `order_by` for each key, plus any `aggregates`."""
    return _select_row_per_key(F.min_by, df, keys, order_by, aggregates)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the full row with the maximum `order_by` for each key, plus any `aggregates`."""
    return _select_row_per_key(F.max_by, df, keys, order_by, aggregates)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows per key by `order_by`, with their 1-based rank in `place`.

    Spark plans this as a window group limit, so each task shuffles at most `k` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def distinct_top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Like `top_per_key`, for input that may contain duplicates. Deduplicates after the limit."""
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k).distinct()


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup_df` that was aggregated by `keys`.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle,
    which an aggregate on the join keys does not. Adding the keys' hash to the join forces that
    shuffle, and lets the sort compare integers rather than long, similar strings.
    """
    key_hash = F.xxhash64(*keys)
    hashed_df, hashed_lookup = (
        side.withColumn("_hash", key_hash) for side in (df, lookup_df)
    )
    return hashed_df.join(hashed_lookup, ["_hash", *keys], how).drop("_hash")


def join_counts(
    df: DataFrame, counts: DataFrame, key: str, count_column: str
) -> DataFrame:
    """Inner join `df` to `counts`, whose `count_column` holds its row count per string `key`.

    Broadcasts at most MAX_BROADCAST_BYTES, regardless of key cardinality. If not all keys fit, a key
    is broadcast when its share of that limit does not exceed its share of the rows, and only rows
    with rarer keys are shuffled. Both DataFrames are read more than once and should be staged.
    """
    row_bytes = F.octet_length(key) + _BROADCAST_ROW_BYTES
    total_rows, total_bytes = counts.agg(F.sum(count_column), F.sum(row_bytes)).first()
    if (total_bytes or 0) <= MAX_BROADCAST_BYTES:
        return join_lookup(df, F.broadcast(counts), [key], "inner")
    is_common = row_bytes / MAX_BROADCAST_BYTES <= F.col(count_column) / total_rows
    common_counts = F.broadcast(counts.filter(is_common))
    rare_counts = counts.filter(~is_common)
    rare_rows = df.join(common_counts, key, "anti")
    return df.join(common_counts, key).unionByName(
        join_lookup(rare_rows, rare_counts, [key], "inner")
    )


def repartition_and_split_hot_keys(
    df: DataFrame, key: str, most_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into regular rows, repartitioned by `key`, and hot-key rows, left unshuffled.

    The first DataFrame can be grouped repeatedly by `key` and any other columns without another
    shuffle. A key is hot if it exceeds one task's share of the rows, so there are fewer hot keys
    than tasks. Both outputs read `df`, after an initial scan of just `key`, which must not be null.
    """
    key_counts, total_rows = stage_and_aggregate(
        df.groupBy(key).count(), F.zeroifnull(F.sum("count"))
    )
    num_tasks = max(min(most_tasks, total_rows // MIN_ROWS_PER_TASK), 1)
    hot_keys = [
        row[key]
        for row in key_counts.filter(F.col("count") > total_rows / num_tasks).collect()
    ]
    is_hot = F.col(key).isin(hot_keys)
    return df.filter(~is_hot).repartition(num_tasks, key), df.filter(is_hot)


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a large `df` whose key is in `keys_df`. Few keys need no shuffle of `df`."""
    return df.join(
        broadcast_if_small(keys_df.select(*keys).distinct()), list(keys), "semi"
    )


def filter_by_ids(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Like `semi_join` for a single id column, using predicate pushdown to skip files and pages.

    Up to MAX_PUSHDOWN_IDS ids are pushed down as an IN filter. Beyond that, only their range is.
    """
    ids = broadcast_if_small(ids_df.select(key).distinct())
    collected_ids = [row[key] for row in ids.take(MAX_PUSHDOWN_IDS + 1)]
    if len(collected_ids) <= MAX_PUSHDOWN_IDS:
        return df.filter(F.col(key).isin(collected_ids))
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    return df.filter(F.col(key).between(min_id, max_id)).join(ids, key, "semi")


def merge_latest(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `incoming` into `existing`, both unique by key, keeping the latest row by `seen_at`.

    Ties go to the incoming row. The added `outcome` column is `inserted`, `updated`,
    `confirmed` (the incoming row was applied but changed no field) or `kept`.
    """
    value_columns = [
        name for name in existing.columns if name not in (*keys, "seen_at")
    ]
    version = F.struct(F.struct(*value_columns).alias("fields"), "seen_at")
    joined = existing.select(*keys, version.alias("old")).join(
        incoming.select(*keys, version.alias("new")), list(keys), "full"
    )
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull() | (new["seen_at"] < old["seen_at"]), "kept")
        .when(new["fields"] == old["fields"], "confirmed")
        .otherwise("updated")
    )
    latest = F.when(outcome == "kept", old).otherwise(new)
    return (
        joined.select(*keys, latest.alias("winner"), outcome.alias("outcome"))
        .select(*keys, "winner.fields.*", "winner.seen_at", "outcome")
        .select(*existing.columns, "outcome")
    )


def _select_row_per_key(
    selector: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_row = selector(F.struct(*value_columns), F.struct(*order_by)).alias(
        "_picked"
    )
    agg_columns = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(selected_row, *agg_columns)
        .select(*keys, "_picked.*", *aggregates)
    )
