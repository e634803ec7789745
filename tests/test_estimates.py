"""Tests that approximate jobs stay within their error bounds of the exact results."""

import math

from storesift.crawl.captures import PAGE_KEY
from storesift.operators.bloom import filter_definitely_absent
from storesift.plans.games import approx_similar_games
from storesift.plans.screening import approx_seen_set_rounds, approx_unseen_requests
from storesift.sources.snapshots import read_snapshot
from tests.support.crawl_by_hand import CrawlByHand
from tests.support.feeds_by_hand import FeedsByHand, hours, tag_set
from tests.support.tables import (
    HUB_URL,
    assert_rows,
    make_capture,
    group_rows,
    make_request,
    write_tables,
)


def test_unseen_requests_have_full_precision_and_high_recall(spark, data_dir):
    expected = CrawlByHand(data_dir).unseen_requests()

    actual = [tuple(row) for row in approx_unseen_requests(spark, data_dir).collect()]

    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= 0.98 * len(expected) > 0


def test_saved_bloom_filter_excludes_seen_requests_without_storing_urls(
    spark, odd_dir, tmp_path
):
    approx_unseen_requests(spark, odd_dir, tmp_path)
    bloom_df = read_snapshot(spark, f"{tmp_path}/seen_summary")
    requests_df = spark.createDataFrame(
        [*CrawlByHand(odd_dir).attempts, (1, "new")], list(PAGE_KEY)
    )

    assert_rows(filter_definitely_absent(requests_df, PAGE_KEY, bloom_df), [(1, "new")])
    assert {data_type for _, data_type in bloom_df.dtypes} == {"bigint"}


def test_incremental_round_needs_only_bloom_filter_and_new_captures(
    spark, tmp_path, stop_before
):
    requests = [make_request(n, "review", f"{HUB_URL}/{n}") for n in range(3)]

    def run_round(n):
        new_captures = [make_capture(n, "review", f"{HUB_URL}/{n}")]
        data_dir = write_tables(
            tmp_path / f"round{n}", crawl_requests=requests, captures=new_captures
        )
        unseen_df = approx_unseen_requests(spark, data_dir, tmp_path)
        return sorted(row.url_key[-1] for row in unseen_df.collect())

    assert run_round(0) == ["1", "2"]
    with stop_before("seen_summary"):
        run_round(2)
    assert run_round(1) == run_round(1) == ["2"]


def test_seen_set_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    crawl = CrawlByHand(data_dir)
    capture_rounds = {
        page: [c.capture_id % 3 + 1 for c in captures]
        for page, captures in crawl.attempts.items()
    }
    expected_rounds = {page: min(capture_rounds.get(page, [4])) for page in crawl.asked}

    rows = approx_seen_set_rounds(spark, data_dir).collect()

    assert sorted(row[:2] for row in rows) == sorted(expected_rounds)
    assert all((row.seen_round or 4) <= expected_rounds[row[:2]] for row in rows)
    assert sum((row.seen_round or 4) < expected_rounds[row[:2]] for row in rows) <= 5


def test_similar_games_have_exact_scores_and_high_recall(spark, data_dir):
    tags = {
        app_id: set(tag_set(game))
        for app_id, game in FeedsByHand(data_dir).games.items()
    }

    def jaccard_similarity(a, b):
        return len(tags[a] & tags[b]) / max(len(tags[a] | tags[b]), 1) * (a != b)

    top_scores = {
        a: sorted(s for b in tags if (s := jaccard_similarity(a, b)) >= 0.5)[-10:]
        for a in tags
    }

    rows = approx_similar_games(spark, data_dir).collect()

    assert len(set(rows)) == len(rows)
    assert all(score == jaccard_similarity(a, b) >= 0.5 for a, b, score in rows)
    assert max(map(len, group_rows(rows, lambda row: row.app_id).values())) <= 10
    assert sum(score >= top_scores[a][0] for a, _, score in rows) >= 0.95 * sum(
        map(len, top_scores.values())
    )
