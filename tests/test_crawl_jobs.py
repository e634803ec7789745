"""End-to-end tests of crawl job feeds and reports, covering arguments, hooks and restarts."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from storesift.crawl.hooks import Hook, OrderedHooks
from storesift.jobs import JOBS
from storesift.plans.crawl_jobs import (
    crawl_both_feeds,
    games_crawl_job,
    item_hook_feeds,
    launch_crawl,
    reviews_crawl_job,
)
from storesift.plans.frontier import landing_requests, next_crawl_round
from storesift.sources.schemas import GAME_ITEM_SCHEMA, REVIEW_ITEM_SCHEMA
from storesift.sources.snapshots import read_snapshot
from tests.support import plain_urls
from tests.support.crawl_by_hand import LANDING_URL, first_review_url, search_url
from tests.support.odd_tables import (
    make_review_card,
    make_game_page,
    make_landing_page,
    make_paged_url,
    make_paging_form,
    make_search_page,
)
from tests.support.tables import (
    HUB_URL,
    STORE,
    assert_rows,
    make_timestamp,
    make_capture,
    make_game,
    make_request,
    run,
    write_tables,
)


def feed_lines(feed_dir):
    """Read a feed's published JSON lines without Spark."""
    files = sorted(Path(feed_dir).glob("batch=*/*.json"))
    return [
        line
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")
        if line
    ]


def read_feed_values(feed_dir, field):
    return sorted(json.loads(line)[field] for line in feed_lines(feed_dir))


def make_game_capture(capture_id, app_id, body=None):
    url = plain_urls.rewrite_url(f"{STORE}/app/{app_id}/", "T")
    return make_capture(
        capture_id, "game", url, body or make_game_page(app_id, f"Gämé {app_id}")
    )


def write_small_crawl(base_dir, job):
    """Write a crawl whose run 1 lists games 1-4 on two pages; 3 is age-gated and 4 is not captured yet."""
    redirect_location = f"{HUB_URL}/app/9".encode()
    return write_tables(
        base_dir / "tables",
        crawl_runs=[
            run(1, job, per_page="2"),
            run(2, job),
            run(3, job, per_page="ten"),
        ],
        crawl_requests=[make_request(1, "review", make_paged_url(2), app_id="1")],
        captures=[
            make_capture(1, "landing", f"{STORE}/search/", make_landing_page("T")),
            make_capture(
                2, "probe", search_url(0, 1, "T"), make_search_page([], total=4)
            ),
            make_capture(
                3,
                "search",
                search_url(0, 2, "T"),
                make_search_page(["/app/1/", "/app/3/"]),
            ),
            make_capture(
                4,
                "search",
                search_url(2, 2, "T"),
                make_search_page(["/app/2/", "/app/4/"]),
            ),
            make_game_capture(5, 1),
            make_game_capture(6, 2, '<div data-appid="2">'),
            make_game_capture(7, 3, "<p>How old are you?</p>"),
            make_capture(
                8, "landing", f"{STORE}/search/", make_landing_page("U"), run_id=2
            ),
            make_capture(
                9,
                "probe",
                search_url(0, 1, "U"),
                make_search_page([], total=0),
                run_id=2,
            ),
            make_capture(
                10,
                "review",
                first_review_url(1, "T"),
                make_review_card("a") + make_paging_form("/more/", 2),
            ),
            make_capture(11, "review", make_paged_url(2), make_review_card("b")),
            make_capture(
                12, "review", first_review_url(1, "T", "german"), make_review_card("g")
            ),
            make_capture(
                13,
                "review",
                first_review_url(2, "T"),
                status=302,
                location=redirect_location,
            ),
            make_capture(
                14,
                "review",
                f"{HUB_URL}/app/9/reviews/?filterLanguage=all&l=english",
                make_review_card("m"),
            ),
        ],
    )


def test_games_job_writes_feed_and_reports(spark, tmp_path):
    games_crawl_job(spark, write_small_crawl(tmp_path, "games"), tmp_path)

    full_line, minimal_line = sorted(feed_lines(tmp_path / "games"))
    assert '"title":"Gämé 1"' in full_line and "😀" in full_line
    assert list(json.loads(minimal_line).items()) == list(
        (dict.fromkeys(GAME_ITEM_SCHEMA.names) | {"app_id": "2", "tags": []}).items()
    )
    aborted_df = read_snapshot(spark, f"{tmp_path}/games_reports/aborted_runs")
    assert_rows(aborted_df, [(2, "no_total"), (3, "bad_per_page")])
    skipped_df = read_snapshot(spark, f"{tmp_path}/games_reports/skipped_pages")
    assert_rows(skipped_df.select("capture_id", "reason"), [(7, "no_app_id")])


def test_games_job_accepts_arguments_and_item_hook(spark, tmp_path):
    def uppercase_title(items_df):
        return items_df.withColumn("title", F.upper("title"))

    data_dir = write_small_crawl(tmp_path, "games")
    games_crawl_job(
        spark,
        data_dir,
        tmp_path,
        total_count="1",
        per_page=2,
        item_hook=uppercase_title,
    )

    assert read_feed_values(tmp_path / "games", "title") == ["GÄMÉ 1"]


def test_games_job_scales_to_large_total_count(spark, tmp_path):
    data_dir = write_small_crawl(tmp_path, "games")
    games_df = games_crawl_job(spark, data_dir, total_count=999_999_999, per_page=2)
    assert_rows(games_df.select("app_id"), [("1",), ("2",)])


@pytest.mark.parametrize("job", [games_crawl_job, reviews_crawl_job])
@pytest.mark.parametrize(
    "arguments", [{"total_count": -5}, {"per_page": "ten"}, {"per_page": 1.5}]
)
def test_invalid_arguments_raise_before_writing_output(spark, tmp_path, job, arguments):
    with pytest.raises(
        ValueError, match=f"{next(iter(arguments))} must be a whole number"
    ):
        job(spark, write_small_crawl(tmp_path, "games"), tmp_path / "out", **arguments)
    assert not (tmp_path / "out").exists()


def test_games_job_writes_items_exactly_once_across_restarts(
    spark, tmp_path, stop_before
):
    data_dir = write_small_crawl(tmp_path, "games")
    with stop_before("games"):
        games_crawl_job(spark, data_dir, tmp_path)
    assert feed_lines(tmp_path / "games") == []
    with stop_before("skipped_pages"):
        games_crawl_job(spark, data_dir, tmp_path)
    assert read_feed_values(tmp_path / "games", "app_id") == ["1", "2"]

    write_tables(data_dir, captures=[make_game_capture(20, 4)])
    games_crawl_job(spark, data_dir, tmp_path)

    assert read_feed_values(tmp_path / "games", "app_id") == ["1", "2", "4"]


def test_reviews_job_follows_pagination_and_redirects_without_duplicates(
    spark, tmp_path, stop_before
):
    data_dir = write_small_crawl(tmp_path, "reviews")
    with stop_before("ended_chains"):
        reviews_crawl_job(spark, data_dir, tmp_path)

    reviews_crawl_job(spark, data_dir, tmp_path)

    items = [json.loads(line) for line in feed_lines(tmp_path / "reviews")]
    assert sorted(item["app_id"] + item["miniprofile"] for item in items) == [
        "1a",
        "1b",
        "2m",
    ]
    assert all(list(item) == REVIEW_ITEM_SCHEMA.names for item in items)
    reports_dir = f"{tmp_path}/reviews_reports"
    ended_chains_df = read_snapshot(spark, f"{reports_dir}/ended_chains")
    assert_rows(
        ended_chains_df,
        [(1, "1", 11, None, "last_page"), (1, "2", 14, None, "last_page")],
    )
    assert_rows(
        read_snapshot(spark, f"{reports_dir}/skipped_pages").select("capture_id"),
        [(7,)],
    )
    assert_rows(
        read_snapshot(spark, f"{reports_dir}/aborted_runs").select("run_id"),
        [(2,), (3,)],
    )


def test_reviews_job_filters_by_language(spark, tmp_path):
    reviews_crawl_job(
        spark,
        write_small_crawl(tmp_path, "reviews"),
        tmp_path,
        filter_language="german",
    )
    assert read_feed_values(tmp_path / "reviews", "miniprofile") == ["g"]


def test_reviews_job_reports_incomplete_pagination_chains(spark, tmp_path):
    body = (
        make_review_card("f")
        + '<form id="MoreContentForm" action="https://ads.test/"></form>'
    )
    first_page = make_capture(20, "review", first_review_url(1, "T", "french"), body)
    data_dir = write_tables(
        write_small_crawl(tmp_path, "reviews"), captures=[first_page]
    )

    reviews_crawl_job(spark, data_dir, tmp_path, filter_language="french")

    assert_rows(
        read_snapshot(spark, f"{tmp_path}/reviews_reports/ended_chains"),
        [
            (1, "1", 20, "https://ads.test/", "not_allowed"),
            (1, "2", None, first_review_url(2, "T", "french"), "no_answer"),
        ],
    )


def test_feed_line_counts_match_crawl_log(spark, odd_dir, tmp_path, stop_before):
    with stop_before("reviews"):
        crawl_both_feeds(spark, odd_dir, tmp_path)

    log_df = crawl_both_feeds(spark, odd_dir, tmp_path)

    totals = log_df.agg(
        *map(F.sum, ["game_items", "review_items", "skipped_pages"])
    ).first()
    line_counts = [len(feed_lines(tmp_path / feed)) for feed in ("games", "reviews")]
    assert min(totals) > 0
    assert [
        *line_counts,
        read_snapshot(spark, f"{tmp_path}/skipped_pages").count(),
    ] == list(totals)


def test_frontier_keeps_first_url_of_duplicate_game_links(spark, tmp_path):
    search_capture = make_capture(
        1, "search", f"{STORE}/search/", make_search_page(["/app/1/#z", "/app/1/#a"])
    )
    data_dir = write_tables(tmp_path, crawl_runs=[run(1)], captures=[search_capture])
    first_url = plain_urls.rewrite_url(f"{STORE}/app/1/#z", "")
    assert_rows(next_crawl_round(spark, data_dir).select("url"), [(first_url,)])


def test_fetching_until_frontier_is_empty_collects_all_reviews(spark, tmp_path):
    pages_by_url = {
        LANDING_URL: make_landing_page("T"),
        search_url(0, 1, "T"): make_search_page([], total=2),
        search_url(0, 100, "T"): make_search_page(
            ["/app/1/", "/app/2/", "https://ads.test/"]
        ),
        plain_urls.rewrite_url(f"{STORE}/app/1/", "T"): make_game_page(1),
        plain_urls.rewrite_url(f"{STORE}/app/2/", "T"): make_game_page(2),
        first_review_url(1, "T"): make_review_card("a") + make_paging_form("/more/", 2),
        first_review_url(2, "T"): make_review_card("b"),
        make_paged_url(2): make_review_card("c") + make_paging_form("/more/", 2),
    }
    unfetched = {
        plain_urls.canonicalise_url(url): body for url, body in pages_by_url.items()
    }
    data_dir = write_tables(tmp_path / "tables", crawl_runs=[run(1, "reviews")])

    frontier = landing_requests(spark, data_dir).collect()
    while frontier:
        fetched = [
            make_capture(len(unfetched), row.kind, row.url, unfetched.pop(row.url_key))
            for row in frontier
        ]
        frontier = next_crawl_round(
            spark, write_tables(data_dir, captures=fetched)
        ).collect()

    assert not unfetched and landing_requests(spark, data_dir).isEmpty()
    reviews_df = reviews_crawl_job(spark, data_dir).select("app_id", "miniprofile")
    assert_rows(reviews_df, [("1", "a"), ("2", "b"), ("1", "c")])


def test_only_pending_runs_get_landing_requests(spark, tmp_path):
    statuses_by_run = {4: [404] * 5, 5: [503, None], 6: [503] * 3, 7: [200]}
    attempts = [
        make_capture(
            10 * run_id + n, "landing", LANDING_URL, "", run_id=run_id, status=status
        )
        for run_id, statuses in statuses_by_run.items()
        for n, status in enumerate(statuses)
    ]
    runs = [
        run(1),
        run(2, ended_at=make_timestamp(9)),
        *map(run, range(3, 8)),
        run(8, per_page="ten"),
    ]
    existing_games = [make_game(1, "10", run_id=3)]
    data_dir = write_tables(
        tmp_path, crawl_runs=runs, captures=attempts, game_feed=existing_games
    )

    assert_rows(landing_requests(spark, data_dir).select("run_id"), [(1,), (5,)])


def test_second_round_parses_only_new_captures(spark, tmp_path):
    data_dir = write_small_crawl(tmp_path, "games")
    missing_game_url = plain_urls.rewrite_url(f"{STORE}/app/4/", "T")
    assert_rows(
        next_crawl_round(spark, data_dir, tmp_path).select("url"), [(missing_game_url,)]
    )
    write_tables(data_dir, captures=[make_game_capture(0, 4), make_game_capture(5, 1)])

    assert next_crawl_round(spark, data_dir, tmp_path).isEmpty()

    second_batch_df = spark.read.parquet(f"{tmp_path}/readings/frontier/batch=000001")
    assert_rows(second_batch_df.select("capture_id"), [(0,)])


def test_launch_crawl_processes_only_selected_runs_without_duplicates(spark, tmp_path):
    data_dir = write_small_crawl(tmp_path, "games")
    with pytest.raises(ValueError, match="unknown run ids: 44"):
        launch_crawl(spark, data_dir, tmp_path, run_ids=[1, 44])

    limited_df = launch_crawl(spark, data_dir, tmp_path, run_ids=[1], total_count=2)
    full_df = launch_crawl(spark, data_dir, tmp_path, run_ids=[1, 3])

    first_page_rows = [
        (1, "search", "good", 3, 0),
        (1, "game", "good", 5, 1),
        (1, "game", "good", 7, 0),
    ]
    assert_rows(limited_df.drop("url_key"), first_page_rows)
    assert_rows(
        full_df.groupBy("outcome").sum("items"), [("good", 2), ("unanswered", 0)]
    )
    assert read_feed_values(tmp_path / "games", "app_id") == ["1", "2"]
    parsed_df = spark.read.parquet(f"{tmp_path}/readings/games")
    assert_rows(parsed_df.select("run_id").distinct(), [(1,)])
    aborted_df = read_snapshot(spark, f"{tmp_path}/games_reports/aborted_runs")
    assert_rows(aborted_df, [(3, "bad_per_page")])


def test_hooks_run_in_order_and_skip_dropped_items(spark, tmp_path):
    hooks = OrderedHooks(
        Hook("shout", {"miniprofile": "upper(miniprofile)"}, drop_if="app_id = '1'"),
        Hook("copy", {"hours": F.col("miniprofile"), "title": "'changed'"}),
    )

    items_df = item_hook_feeds(
        spark, write_small_crawl(tmp_path, "reviews"), tmp_path, hooks
    )

    assert read_feed_values(tmp_path / "reviews", "hours") == ["A", "G", "M"]
    dropped_df = read_snapshot(spark, f"{tmp_path}/dropped_items/reviews")
    dropped_values_df = dropped_df.select("miniprofile", "title", "dropped_by")
    assert_rows(dropped_values_df, [("B", "Recommended", "shout")])
    assert items_df.filter("dropped_by IS NULL").count() == 3


@pytest.mark.parametrize(
    ("writer", "job", "feed"),
    [
        ("crawl_both_feeds", "reviews", "reviews"),
        ("games_feed_append", "games", "games"),
        ("reviews_feed_append", "reviews", "reviews"),
        ("stream_games_feed", "games", "games_stream/feed"),
        ("stream_reviews_feed", "reviews", "reviews_stream/feed"),
    ],
)
def test_every_feed_writer_applies_item_hook(spark, tmp_path, writer, job, feed):
    hook = OrderedHooks(Hook("first_game", {"title": "'hooked'"}, "NOT app_id <=> '1'"))
    JOBS[writer](spark, write_small_crawl(tmp_path, job), tmp_path, item_hook=hook)
    assert read_feed_values(tmp_path / feed, "title") == ["hooked"]
