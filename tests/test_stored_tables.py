"""Jobs that keep tables: their layout, their side outputs, and what reruns and stops do."""

import re
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storesift.plans import (
    archive,
    extraction,
    feeds,
    frontier,
    history,
    recommendations,
)
from storesift.sources.folders import Folder
from storesift.sources.scratch import get_shared_folder, stage, workspace
from storesift.sources.snapshots import read_snapshot
from storesift.streaming.feeds import stream_games_feed
from tests.support.crawl_by_hand import CrawlByHand
from tests.support.feeds_by_hand import FeedsByHand
from tests.support.odd_tables import make_review_card, make_game_page
from tests.support.plans import get_physical_plan
from tests.support.tables import (
    HUB_URL,
    STORE,
    assert_rows,
    make_timestamp,
    make_capture,
    make_game,
    collect_records,
    make_request,
    make_review,
    run,
    write_tables,
)


def test_ingest_files_captures_by_day_and_kind_exactly_once(
    spark, tmp_path, stop_before
):
    sound = make_capture(1, "game", f"{STORE}/a", "é", location=b"\xff")
    failed = make_capture(
        2, "review", f"{STORE}/b", status=None, fetched_at=make_timestamp(120)
    )
    tables = write_tables(
        tmp_path / "tables",
        crawl_runs=[run(1)],
        captures=[sound, sound, make_capture(3, "../x", "?")],
    )
    with stop_before("quarantine"):
        archive.capture_ingest(spark, tables, tmp_path)
    write_tables(tables, captures=[failed, sound])

    archive.capture_ingest(spark, tables, tmp_path)
    stored = archive.capture_ingest(spark, tables, tmp_path)

    assert_rows(
        stored.select("capture_id", "problem"), [(1, None), (2, None), (3, "bad_kind")]
    )
    folders = {
        "/".join(path.parts[-2:])
        for path in tmp_path.glob("archive/*/batch=*/*/kind=*")
    }
    assert folders == {
        "fetch_date=2024-12-31/kind=game",
        "fetch_date=2025-01-01/kind=review",
    }
    archived = spark.read.parquet(f"{tmp_path}/archive/captures.parquet").filter(
        "kind = 'game'"
    )
    assert collect_records(archived.select(*sound)) == [sound]


def test_jobs_read_only_their_kind_of_page_from_the_archive(spark, tmp_path):
    delivery = [
        make_capture(1, "game", STORE, make_game_page(7)),
        make_capture(2, "review", STORE, make_game_page(8)),
    ]
    tables = write_tables(tmp_path / "tables", crawl_runs=[run(1)], captures=delivery)
    archive.capture_ingest(spark, tables, tmp_path)

    games = extraction.extract_games(spark, f"{tmp_path}/archive")

    assert re.search(
        r"PartitionFilters: .*= game", get_physical_plan(games, "formatted")
    )
    assert_rows(games.select("app_id"), [("7",)])
    assert_rows(
        stream_games_feed(spark, f"{tmp_path}/archive").select("app_id"), [("7",)]
    )


def test_ingest_names_a_missing_column(spark, tmp_path):
    pq.write_table(
        pa.table({"capture_id": [1], "url": ["x"]}), tmp_path / "captures.parquet"
    )
    with pytest.raises(
        ValueError, match="lacks the columns: run_id, fetched_at, kind, status"
    ):
        archive.capture_ingest(spark, str(tmp_path))


def test_upsert_outcomes(spark, tmp_path):
    def page(capture_id, app_id, minutes, body=None):
        body = body or f'<p data-appid="{app_id}">'
        return make_capture(
            capture_id,
            "game",
            f"{STORE}/{app_id}",
            body,
            fetched_at=make_timestamp(minutes),
        )

    tables = write_tables(
        tmp_path,
        game_feed=[
            make_game(1, "same"),
            make_game(2, "changed"),
            make_game(3, "late"),
            make_game(4, "absent"),
        ],
        captures=[
            page(1, "same", 0),
            page(2, "changed", 5, make_game_page("changed")),
            page(3, "late", -5, make_game_page("late")),
            page(4, "new", -5),
        ],
    )
    assert_rows(
        history.games_upsert(spark, tables).select("app_id", "title", "outcome"),
        [
            ("same", None, "confirmed"),
            ("changed", "A game", "updated"),
            ("late", None, "kept"),
            ("absent", None, "kept"),
            ("new", None, "inserted"),
        ],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (history.games_upsert, "catalogue"),
        (history.reviews_upsert, "stored_reviews"),
        (history.reviews_feed_compact, "compacted_reviews"),
        (frontier.next_crawl_round, "frontier"),
    ],
)
def test_neither_a_stop_nor_a_rerun_changes_a_table(
    spark, odd_dir, tmp_path, stop_before, job, table
):
    def stored():
        return read_snapshot(spark, f"{tmp_path}/{table}").drop("outcome")

    job(spark, odd_dir, tmp_path)
    before = [tuple(row.values()) for row in collect_records(stored())]

    with stop_before(table):
        job(spark, odd_dir, tmp_path)
    assert_rows(stored(), before)
    job(spark, odd_dir, tmp_path)
    assert_rows(stored(), before)


@pytest.mark.parametrize("job", [feeds.games_feed_append, feeds.reviews_feed_append])
def test_appending_again_adds_nothing_and_rewrites_nothing(
    spark, odd_dir, tmp_path, job
):
    def files():
        return {
            path: path.stat().st_mtime_ns for path in tmp_path.glob("*/batch=*/*.json")
        }

    job(spark, odd_dir, tmp_path)
    before = files()

    assert_rows(
        job(spark, odd_dir, tmp_path), getattr(FeedsByHand(odd_dir), job.__name__)()
    )
    assert files() == before


def test_each_review_page_is_appended_once_with_the_game_of_its_first_request(
    spark, tmp_path
):
    def page(number, path, **columns):
        return make_capture(
            number,
            "review",
            f"{HUB_URL}/{path}",
            make_review_card(f"author{number}"),
            **columns,
        )

    def append(**rows):
        feed = feeds.reviews_feed_append(
            spark, write_tables(tmp_path / "in", **rows), tmp_path
        )
        return feed.select("miniprofile", "app_id")

    pages = [
        page(1, "a"),
        page(2, "b"),
        page(3, "a", run_id=2),
        page(4, "a", run_id=None),
    ]
    without_cards = [page(5, "a", status=500), make_capture(6, "review", None, "")]
    requests = [
        make_request(1, "game", f"{HUB_URL}/a", app_id="first"),
        make_request(2, "review", f"{HUB_URL}/a", app_id="second"),
        make_request(3, "review", f"{HUB_URL}/b"),
        make_request(4, "review", f"{HUB_URL}/b", app_id="second"),
        make_request(5, "review", f"{HUB_URL}/a", app_id="no run", run_id=None),
        make_request(6, "review", f"{HUB_URL}/a", app_id="later run", run_id=3),
    ]
    items = [
        ("author1", "first"),
        ("author2", None),
        ("author3", None),
        ("author4", None),
    ]

    assert_rows(
        append(captures=pages * 2 + without_cards, crawl_requests=requests * 2), items
    )
    items.append(("author7", "later run"))
    assert_rows(append(captures=[*pages, page(7, "a", run_id=3)] * 2), items)
    ledgers = map(str, tmp_path.glob("reviews/batch=*/_ledger/captures"))
    assert_rows(spark.read.parquet(*ledgers), zip([1, 2, 3, 4, 6, 7]))


def test_load_sets_damaged_lines_aside_unchanged(spark, odd_dir, tmp_path):
    feeds.games_feed_load(spark, odd_dir, tmp_path)
    damaged = [
        line for line in FeedsByHand(odd_dir).feed_quarantine() if line[1] == "games"
    ]
    assert_rows(read_snapshot(spark, f"{tmp_path}/games_quarantine"), damaged)


def test_load_reads_json_lines_files_from_any_writer(spark, tmp_path):
    # Made up for the test: the last line was torn by a stop.
    lines = (
        '{"app_id": "1", "title": "é\u2028"}\r\n\n{"app_id": "2"}\n{"app_id": "3", "ti'
    )
    (tmp_path / "games.jl").write_text(lines, encoding="utf-8", newline="")

    loaded = feeds.games_feed_load(
        spark, str(tmp_path), tmp_path, files=f"{tmp_path}/games.jl"
    )

    assert_rows(loaded.select("app_id", "title"), [("1", "é\u2028"), ("2", None)])
    assert_rows(
        read_snapshot(spark, f"{tmp_path}/games_quarantine").select(
            "reason", "raw_line"
        ),
        [("blank", ""), ("not_an_object", '{"app_id": "3", "ti')],
    )


@pytest.mark.parametrize("language", [None, "", "all"])
def test_no_language_keeps_every_review(spark, odd_dir, language):
    expected = CrawlByHand(odd_dir).reviews_language_filter("all")
    assert_rows(extraction.reviews_language_filter(spark, odd_dir, language), expected)


def test_rules_read_long_pages_a_few_at_a_time(
    plain_spark, tmp_path, small_page_batches
):
    pages = [
        make_capture(n, "game", STORE, f"<h1>{n}</h1>" + " " * 200_000)
        for n in range(60)
    ]
    rule = {
        "rule_id": 1,
        "kind": "game",
        "field_name": "heading",
        "css": "h1",
        "take": "text",
    }
    tables = write_tables(tmp_path, captures=pages * 4, field_rules=[rule])

    found = extraction.extract_by_rules(plain_spark, tables)

    assert_rows(
        found.selectExpr("capture_id", "found[0]"), [(n, str(n)) for n in range(60)]
    )


def test_invalid_rules_are_reported(spark, odd_dir, tmp_path):
    extraction.extract_by_rules(spark, odd_dir, tmp_path)
    assert_rows(
        read_snapshot(spark, f"{tmp_path}/invalid_rules").select("rule_id", "problem"),
        [
            (7, "unsupported selector: 'div > a'"),
            (8, "unsupported selector: 'a, b div'"),
            (9, "unsupported selector: 'a:first-child'"),
            (10, "blank selector"),
            (11, "attr_name is not set"),
            (12, "unknown take: 'TEXT'"),
        ],
    )


def test_export_has_three_consistent_tables_and_no_profiles(spark, odd_dir, tmp_path):
    recommendations.interactions_export(spark, odd_dir, tmp_path)

    interactions, games, users = (
        spark.read.parquet(f"{tmp_path}/dataset/v000000/{name}")
        for name in ("interactions", "games", "users")
    )
    assert games.columns == ["game_index", "app_id", "title"]
    assert users.columns == ["user_index", "interactions"]
    assert not {"miniprofile", "user_href"} & set(interactions.columns)
    assert_rows(users, interactions.groupBy("user_index").count().collect())
    with pytest.raises(ValueError, match="not in its table"):
        recommendations.validate_indexes(
            interactions, games, users.filter("user_index > 0")
        )


def test_intermediate_results_lie_in_the_shared_folder(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("job", [feeds.games_feed_append, feeds.reviews_feed_append])
def test_a_very_long_value_survives_the_feed(spark, tmp_path, job):
    title = "x" * 21_000_000
    items = dict(
        game_feed=[make_game(1, "1", title=title)],
        review_feed=[make_review(1, "1", "a", title)],
    )
    feed = job(spark, write_tables(tmp_path, **items))
    assert_rows(feed.selectExpr("length(title)"), [(len(title),)])


def test_any_number_of_rules(spark, tmp_path):
    rules = [
        dict(rule_id=n, kind="game", field_name=f"field {n}", css=f"#n{n}", take="text")
        for n in range(1_001)
    ]
    page = make_capture(1, "game", STORE, "<b id=n0>first</b><b id=n1000>last</b>")

    tables = write_tables(tmp_path, field_rules=rules, captures=[page])
    found = extraction.extract_by_rules(spark, tables)

    texts = {0: ["first"], 1_000: ["last"]}
    assert_rows(found, [(1, n, f"field {n}", texts.get(n, [])) for n in range(1_001)])


def test_a_workspace_removes_its_own_tables_and_no_others(spark):
    with workspace(spark) as work:
        lasting = stage(stage(spark.range(3), work))
        assert Folder(spark, work).names()
    assert not Folder(spark, work).names() and lasting.count() == 3
