"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from storesift.streaming import runner, sinks
from storesift.streaming.feeds import (
    stream_games_feed,
    stream_live_context,
    stream_reviews_feed,
)
from storesift.streaming.frontier import stream_frontier_dedupe
from storesift.streaming.monitoring import stream_fetch_health, stream_overdue_requests
from storesift.streaming.runner import Pace
from storesift.streaming.tallies import stream_review_tallies
from tests.support import plain_urls
from tests.support.crawl_by_hand import CrawlByHand
from tests.support.feeds_by_hand import FeedsByHand
from tests.support.odd_tables import (
    make_review_card,
    make_game_page,
    generate_edge_case_tables,
)
from tests.support.tables import (
    STORE,
    assert_rows,
    make_timestamp,
    make_capture,
    collect_records,
    make_request,
    make_review,
    write_tables,
)

NUM_DELIVERIES = 5
ONE_FILE_PER_BATCH = Pace(max_files_per_batch=1)


@pytest.fixture
def run_with_trouble(spark, tmp_path, stop_before, monkeypatch):
    """Provide a runner that streams edge-case data as out-of-order files with two failures."""
    monkeypatch.setattr(sinks, "BATCHES_PER_COMPACTION", 3)
    tables = generate_edge_case_tables(seed=1)
    input_dir = str(tmp_path / "tables")
    output_dir = tmp_path / "output"

    def run(stream, streamed_tables, last_sink):
        def get_chunk(index):
            return {
                name: tables[name][index::NUM_DELIVERIES] for name in streamed_tables
            }

        write_tables(input_dir, **tables | get_chunk(0))
        write_tables(input_dir, **get_chunk(1))
        stream(spark, input_dir, output_dir, ONE_FILE_PER_BATCH)

        # Simulate a failure after the last batch is written but before its checkpoint commit.
        for commit_file in output_dir.glob("*/checkpoint/commits/*1*"):
            commit_file.unlink()
        stream(spark, input_dir, output_dir, ONE_FILE_PER_BATCH)

        for index in range(2, NUM_DELIVERIES):
            write_tables(input_dir, **get_chunk(index))
        with stop_before(last_sink):
            stream(spark, input_dir, output_dir, ONE_FILE_PER_BATCH)
        return stream(spark, input_dir, output_dir, ONE_FILE_PER_BATCH)

    return run


@pytest.mark.parametrize(
    ("stream", "streamed", "last_sink", "by_hand"),
    [
        (stream_games_feed, ["captures"], "feed", CrawlByHand),
        (stream_reviews_feed, ["captures"], "feed", CrawlByHand),
        (stream_live_context, ["captures", "crawl_requests"], "context", CrawlByHand),
        (stream_fetch_health, ["captures"], "windows", CrawlByHand),
        (stream_overdue_requests, ["captures", "crawl_requests"], "unmet", CrawlByHand),
        (stream_review_tallies, ["review_feed"], "games", FeedsByHand),
    ],
)
def test_stream_matches_batch_result(
    run_with_trouble, odd_dir, stream, streamed, last_sink, by_hand
):
    expected = getattr(by_hand(odd_dir), stream.__name__)()
    assert_rows(run_with_trouble(stream, streamed, last_sink), expected)


def test_frontier_contains_each_allowed_page_exactly_once(run_with_trouble, odd_dir):
    crawl = CrawlByHand(odd_dir)
    allowed_keys = [
        key
        for key in crawl.asked
        if plain_urls.is_allowed_domain(key[1], crawl.jobs.get(key[0]))
    ]

    rows = collect_records(
        run_with_trouble(stream_frontier_dedupe, ["crawl_requests"], "frontier")
    )

    assert sorted((row.run_id, row.url_key) for row in rows) == sorted(allowed_keys)
    for row in rows:
        requests = [
            (r.request_id, r.kind, r.url) for r in crawl.asked[row.run_id, row.url_key]
        ]
        assert (row.request_id, row.kind, row.url) in requests


def test_review_tallies_write_only_changed_games(spark, tmp_path):
    initial_reviews = [make_review(1, "a", "x"), make_review(2, "b", "x")]
    input_dir = write_tables(tmp_path / "tables", review_feed=initial_reviews)
    stream_review_tallies(spark, input_dir, tmp_path)
    newer_review = make_review(
        3, "a", "x", "Not Recommended", scraped_at=make_timestamp(5)
    )
    stale_review = make_review(
        4, "b", "x", "Not Recommended", scraped_at=make_timestamp(-5)
    )
    write_tables(input_dir, review_feed=[newer_review, stale_review])

    counts_df = stream_review_tallies(spark, input_dir, tmp_path)

    assert_rows(
        counts_df,
        [("a", 1, 0, 1, make_timestamp(5)), ("b", 1, 1, 0, make_timestamp(0))],
    )
    second_batch_df = spark.read.parquet(
        f"{tmp_path}/review_tallies/games/batch=000001"
    )
    assert_rows(second_batch_df.select("app_id"), [("a",)])


def test_review_tallies_avoid_per_review_python_calls(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_run_stream(df, *args, **kwargs):
        df.explain(extended=True)
        runner.run_stream(df, *args, **kwargs)

    monkeypatch.setattr(
        "storesift.streaming.tallies.run_stream", explain_and_run_stream
    )
    reviews = [make_review(n, "a", str(n % 50)) for n in range(100)]

    counts_df = stream_review_tallies(
        spark, write_tables(tmp_path, review_feed=reviews)
    )

    assert_rows(counts_df, [("a", 50, 50, 0, make_timestamp(0))])
    plan = capsys.readouterr().out
    assert "miniprofile" in plan and "InPandas" not in plan


def test_replayed_batch_reads_same_state_as_first_attempt(spark, tmp_path):
    df = spark.range(3).selectExpr("id", "0 AS version")
    table = sinks.KeyedTable(spark, str(tmp_path), ["id"], df.schema)
    table.upsert(df, 0)
    table.upsert(df.selectExpr("id", "1 AS version"), 1)

    assert_rows(table.before(0, df), [])
    assert_rows(table.before(1, df.where("id > 0")), [(1, 0), (2, 0)])


def test_batch_writes_only_new_or_fulfilled_requests(spark, tmp_path):
    requests = [make_request(n, "game", f"{STORE}/{n}") for n in range(4)]
    input_dir = write_tables(tmp_path / "tables", crawl_requests=requests[:3])
    stream_overdue_requests(spark, input_dir, tmp_path)
    late_capture = make_capture(
        2, "game", f"{STORE}/2", "", fetched_at=make_timestamp(33)
    )
    on_time_capture = make_capture(1, "game", f"{STORE}/1", "")
    write_tables(
        input_dir, crawl_requests=requests[3:], captures=[on_time_capture, late_capture]
    )

    overdue_df = stream_overdue_requests(spark, input_dir, tmp_path)

    assert_rows(overdue_df.select("request_id"), [(0,), (2,), (3,)])
    second_batch_df = spark.read.parquet(
        f"{tmp_path}/overdue_requests/unmet/batch=000001"
    )
    assert_rows(second_batch_df.select("request_id", "met"), [(1, True), (3, False)])


def test_stream_parses_large_pages_in_small_batches(
    plain_spark, tmp_path, small_page_batches
):
    pages = [
        make_capture(n, "review", STORE, make_review_card("a") + " " * 200_000)
        for n in range(60)
    ]
    requests = [make_request(1, "review", STORE, app_id="5")]

    input_dir = write_tables(tmp_path, captures=pages, crawl_requests=requests)
    cards_df = stream_live_context(plain_spark, input_dir)

    assert_rows(cards_df.select("capture_id", "app_id"), [(n, "5") for n in range(60)])


def test_late_requests_backfill_and_update_context_of_stored_cards(spark, tmp_path):
    def ingest_and_get_context(**tables):
        cards_df = stream_live_context(
            spark, write_tables(tmp_path / "tables", **tables), tmp_path
        )
        return [tuple(row) for row in cards_df.select("request_id", "app_id").collect()]

    assert ingest_and_get_context(
        captures=[make_capture(1, "review", STORE, make_review_card("a"))]
    ) == [(None, None)]
    assert ingest_and_get_context(
        crawl_requests=[make_request(5, "review", STORE, app_id="5")]
    ) == [(5, "5")]
    assert ingest_and_get_context(
        crawl_requests=[make_request(4, "review", STORE)]
    ) == [(4, None)]


def test_keyed_table_compaction_rewrites_only_recent_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "BATCHES_PER_COMPACTION", 2)
    batches = [
        spark.range(n, n + 2, 1, 1).selectExpr("id", f"{n} AS seen") for n in range(7)
    ]
    table = sinks.KeyedTable(spark, str(tmp_path), ["id"], batches[0].schema)

    for batch_id, batch_df in enumerate(batches):
        table.upsert(batch_df, batch_id)

    assert_rows(table.read(), [(n, min(n, 6)) for n in range(8)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/batch=000005"), [(4, 4), (5, 5), (6, 5)]
    )


def test_stream_with_trigger_interval_processes_files_until_stopped(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "tables",
        captures=[make_capture(1, "game", STORE, make_game_page(1))],
    )
    write_tables(
        tmp_path / "later", captures=[make_capture(2, "game", STORE, make_game_page(2))]
    )

    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 90
        while not (tmp_path / f"games_stream/checkpoint/commits/{batch_id}").exists():
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_games_feed, spark, input_dir, tmp_path, Pace(interval="1 second")
        )
        try:
            wait_for_commit(0)
            # Use a hard link so the file appears atomically, as the file source requires.
            new_file = tmp_path / "tables/captures.parquet/part-001.parquet"
            new_file.hardlink_to(tmp_path / "later/captures.parquet/part-000.parquet")
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()

    assert_rows(future.result().select("app_id"), [("1",), ("2",)])
