"""Tests for ordered groups, row numbering, ranges and lookups, with a third of the rows on one hot key."""

import random
from collections import Counter
from itertools import accumulate, chain
from statistics import median

import pytest
from pyspark.sql import functions as F

from storesift.jobs import JOBS
from storesift.operators import ballots, ordered
from storesift.operators.groups import (
    repartition_and_split_hot_keys,
    first_per_key,
    join_lookup,
    join_counts,
)
from storesift.operators.ordered import OrderedGroups, exact_median, with_index
from storesift.operators.rows import deduplicate_within_batches, explode_range
from storesift.sources import scratch, tables
from tests.support.feeds_by_hand import FeedsByHand
from tests.support.plans import get_executed_plan
from tests.support.tables import assert_rows, group_rows

COLUMNS = ["key", "time", "value"]


@pytest.fixture
def slicing(monkeypatch, many_tasks):
    """Treat any group of more than two rows as too large for one task."""
    monkeypatch.setattr(ordered, "MAX_UNSLICED_ROWS", 2)


def generate_skewed_rows():
    rng = random.Random(1)
    keys = ["hot"] * 200 + [f"key{rng.randrange(90)}" for _ in range(400)]
    return [(key, time, rng.choice([None, 1, 2, 7])) for time, key in enumerate(keys)]


def test_lag_and_running_sum_cross_slice_boundaries(spark, slicing):
    rows, expected = generate_skewed_rows(), []
    for group in group_rows(rows, lambda row: row[0]).values():
        values = [value for *_, value in group]
        running_sums = accumulate(value or 0 for value in values)
        expected += [
            (*row, *window_values)
            for row, *window_values in zip(group, [None, *values], running_sums)
        ]

    groups = OrderedGroups.of(spark.createDataFrame(rows, COLUMNS), ["key"], ["time"])
    result = groups.with_previous("previous", F.col("value")).with_running_sum(
        "sum", F.coalesce("value", F.lit(0))
    )

    assert groups.sliced
    assert_rows(result.rows, expected)


@pytest.mark.parametrize(
    ("name", "by_hand"),
    [
        ("game_history", FeedsByHand),
        ("offer_price_changes", FeedsByHand),
        ("review_verdict_changes", FeedsByHand),
        ("interactions_export", FeedsByHand),
    ],
)
def test_jobs_match_reference_with_sliced_groups(
    spark, odd_dir, slicing, name, by_hand
):
    assert_rows(JOBS[name](spark, odd_dir), getattr(by_hand(odd_dir), name)())


def test_exact_median_of_odd_even_and_empty_groups(spark, slicing):
    rows = generate_skewed_rows()
    histogram_df = spark.createDataFrame(rows, COLUMNS).groupBy("key", "value").count()
    non_null_groups = group_rows(
        [row for row in rows if row[2] is not None], lambda row: row[0]
    )
    expected = [
        (key, float(median(row[2] for row in group)))
        for key, group in non_null_groups.items()
    ]
    assert_rows(exact_median(histogram_df, "key", "value", weight="count"), expected)


def test_with_index_is_consecutive_across_partitions(spark, many_tasks):
    names_df = spark.range(5_000).select(F.col("id").cast("string").alias("name"))
    expected = [
        (name, index) for index, name in enumerate(sorted(map(str, range(5_000))))
    ]
    assert_rows(with_index(names_df, ["name"], "index"), expected)


def test_explode_range_distributes_large_range_across_partitions(spark):
    sizes_df = spark.createDataFrame(
        [(1_000_000,), (1,), (0,), (-4,), (None,)], "size long"
    )
    exploded_df = explode_range(sizes_df, "size", "n").withColumn(
        "task", F.spark_partition_id()
    )
    summary_df = exploded_df.groupBy("size").agg(
        F.count_distinct("n"), F.max("n"), F.count_distinct("task") > 4
    )
    assert_rows(summary_df, [(1_000_000, 1_000_000, 999_999, True), (1, 1, 0, False)])


def test_deduplicate_within_batches_keeps_first_row_per_key(spark):
    df = spark.range(90, numPartitions=1).select((F.col("id") % 3).alias("key"), "id")
    assert_rows(deduplicate_within_batches(df, ["key"]), [(0, 0), (1, 1), (2, 2)])


@pytest.mark.parametrize("max_gathered", [0, 10, 1000])
def test_aggregate_top_items_sums_weights_and_applies_exclusions(
    spark, monkeypatch, max_gathered
):
    monkeypatch.setattr(ballots, "MAX_GATHERED_BALLOTS", max_gathered)
    rng = random.Random(2)
    items = ["", "a", "b", "c", "d", "é", "😀", "～"]
    rows = [("abstains", 1, []), ("only vetoes", 1, [("a", None)])]
    expected = []
    for key, group in group_rows(generate_skewed_rows(), lambda row: row[0]).items():
        entry_lists = [
            [(item, rng.randrange(3) / 4) for item in rng.sample(items, 3)]
            for _ in group
        ]
        excluded_item, totals = rng.choice(items), Counter()
        for item, weight in chain(*entry_lists):
            totals[item] += weight
        top_items = sorted(
            totals.keys() - {excluded_item}, key=lambda item: (-totals[item], item)
        )[:4]
        rows += [
            (key, len(group), entries)
            for entries in [*entry_lists, [(excluded_item, None)]]
        ]
        expected += [
            (key, rank, item, totals[item]) for rank, item in enumerate(top_items, 1)
        ]
    schema = (
        "voter string, size int, entries array<struct<item: string, weight: double>>"
    )
    df = spark.createDataFrame(rows, schema)
    votes = F.transform(
        "entries", lambda entry: ballots.vote(entry["item"], entry["weight"])
    )

    assert_rows(
        ballots.aggregate_top_items(
            df.withColumn("votes", votes), "voter", 4, size="size"
        ),
        expected,
    )


def test_join_lookup_allows_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(90_000).withColumn("key", join_key)
    lookup_df = first_per_key(df.withColumnRenamed("id", "first"), ["key"], ["first"])
    assert "skew=true" in get_executed_plan(join_lookup(df, lookup_df, ["key"]))


def test_repartition_isolates_hot_key_and_colocates_other_rows_by_key(
    spark, monkeypatch
):
    monkeypatch.setattr("storesift.operators.groups.MIN_ROWS_PER_TASK", 1)
    rows = generate_skewed_rows()

    partitioned_df, hot_df = repartition_and_split_hot_keys(
        spark.createDataFrame(rows, COLUMNS), "key", most_tasks=8
    )

    assert_rows(hot_df, [row for row in rows if row[0] == "hot"])
    assert_rows(partitioned_df, [row for row in rows if row[0] != "hot"])
    key_partitions = set(partitioned_df.select("key", F.spark_partition_id()).collect())
    assert (
        len(dict(key_partitions)) == len(key_partitions)
        and len({partition for _, partition in key_partitions}) == 8
    )


@pytest.mark.parametrize("rare_keys", [20, 2_000])
def test_join_counts_broadcasts_only_frequent_keys_regardless_of_cardinality(
    spark, monkeypatch, rare_keys
):
    monkeypatch.setattr("storesift.operators.groups.MAX_BROADCAST_BYTES", 1_000)
    broadcast_rows = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_rows.extend(df.collect()) or original_broadcast(df),
    )
    keys = ["common", "long" * 300] * rare_keys + [f"rare{n}" for n in range(rare_keys)]
    df = spark.createDataFrame(zip(keys), ["key"])
    counts = Counter(keys)

    result_df = join_counts(df, df.groupBy("key").count(), "key", "count")

    assert_rows(result_df, [(key, counts[key]) for key in keys])
    assert broadcast_rows == [("common", rare_keys)]


def test_broadcast_if_small_respects_size_threshold(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 1_000)

    def get_join_plan(row_count):
        right_df = scratch.broadcast_if_small(spark.range(row_count))
        return get_executed_plan(spark.range(9).join(right_df, "id"))

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "BroadcastHashJoin" not in get_join_plan(1_000)


def test_read_small_table_broadcasts_only_below_file_size_threshold(
    spark, odd_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_join_plan():
        runs_df = tables.read_small_table(spark, odd_dir, "crawl_runs")
        return get_executed_plan(spark.range(9).toDF("run_id").join(runs_df, "run_id"))

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", 100)
    assert "BroadcastHashJoin" not in get_join_plan()
