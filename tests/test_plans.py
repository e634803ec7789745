"""Query plan tests: minimal scans, one parse per page and no unnecessary page body shuffles."""

import re

import pytest

from storesift.jobs import JOBS
from tests.support.plans import get_executed_plan, get_physical_plan
from tests.support.tables import (
    HUB_URL,
    assert_rows,
    make_capture,
    make_request,
    make_review,
    write_tables,
)


@pytest.fixture
def plan_of(spark, odd_dir, configure):
    """Provide a job's formatted plan, with auto-broadcast disabled to simulate large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return lambda name: get_physical_plan(JOBS[name](spark, odd_dir), "formatted")


@pytest.fixture
def plans(spark, plan_of, monkeypatch):
    """Record the physical plan of every DataFrame written or checkpointed during the test."""
    recorded_plans = []
    df_class = type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def with_plan_recording(action):
        return lambda df: recorded_plans.append(
            get_physical_plan(df, "formatted")
        ) or action(df)

    monkeypatch.setattr(df_class, "write", property(with_plan_recording(write)))
    monkeypatch.setattr(df_class, "checkpoint", with_plan_recording(checkpoint))
    return recorded_plans


def get_body_scan_filters(plans):
    """Return the pushed filters of each scan that reads the body column."""
    return re.findall(r"(.*)\nReadSchema: .*body:", "".join(plans))


def get_shuffle_keys(plan):
    """Return the partition keys of each hash-partitioned shuffle."""
    return re.findall(r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan))


@pytest.mark.parametrize(
    "name",
    [
        "extract_games",
        "extract_reviews",
        "reviews_language_filter",
        "review_next_url",
        "duplicate_game_pages",
    ],
)
def test_bodies_are_filtered_in_the_scan_parsed_once_and_not_shuffled(plan_of, name):
    plan = plan_of(name)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)

    assert re.search(
        r"PushedFilters: .*EqualTo\(kind,.*GreaterThanOrEqual\(status,200\)", plan
    )
    assert plan.count("read_markup(") == 1
    assert shuffle_inputs and not any("body#" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("attach_context", "body"),
        ("redirect_rewrite", "body"),
        ("unseen_requests", "body"),
        ("feed_reconciliation", "description"),
        ("game_offers", "description"),
    ],
)
def test_unused_large_columns_are_pruned(plan_of, name, unread):
    schemas = re.findall("ReadSchema: .*", plan_of(name))
    assert schemas and not any(f"{unread}:" in schema for schema in schemas)


@pytest.mark.parametrize("name", ["games_crawl_job", "next_crawl_round"])
def test_run_id_filter_is_pushed_down(spark, odd_dir, plans, name):
    JOBS[name](spark, odd_dir, run_ids=[1, 3])

    filters = get_body_scan_filters(plans)
    assert len(filters) == 1 and "In(run_id, [1,3])" in filters[0]


def test_ingest_shuffles_each_body_once(spark, odd_dir, plans):
    JOBS["capture_ingest"](spark, odd_dir)

    shuffle_counts = [
        len(re.findall(r"\) Exchange\nInput .*(?:body|first)#", plan)) for plan in plans
    ]
    assert [count for count in shuffle_counts if count] == [
        1,
        1,
    ], "one for sound rows, one for the rest"


def test_review_append_scans_captures_once_and_filters_requests_by_run(
    spark, tmp_path, plans
):
    pages = [
        make_capture(1, "review", HUB_URL, "", run_id=2),
        make_capture(2, "game", HUB_URL, ""),
    ]
    input_dir = write_tables(
        tmp_path, captures=pages, crawl_requests=[make_request(1, "game", HUB_URL)]
    )

    JOBS["reviews_feed_append"](spark, input_dir)

    scans = re.findall(
        r"Location: .*/(captures|crawl_requests)\.parquet.*\n(.*)", "".join(plans)
    )
    assert [table for table, _ in scans] == ["captures", "crawl_requests"]
    assert "EqualTo(run_id,2)" in dict(scans)["crawl_requests"]


def test_skewed_url_join_key_is_split_across_tasks(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    for start_id in range(0, 24_000, 6_000):
        urls = {
            n: f"{HUB_URL}/{n if n % 3 else 'hot'}"
            for n in range(start_id, start_id + 6_000)
        }
        input_dir = write_tables(
            tmp_path,
            captures=[make_capture(n, "review", url) for n, url in urls.items()],
            crawl_requests=[make_request(n, "review", url) for n, url in urls.items()],
        )

    joined_df = JOBS["attach_context"](spark, input_dir).select(
        "capture_id", "request_id"
    )

    assert "skew=true" in get_executed_plan(joined_df)
    assert_rows(joined_df, [(n, n if n % 3 else 0) for n in range(24_000)])
