"""Tests for robots.txt rules, layout alerts and the link graph, with hard-coded expectations."""

from storesift.plans.audits import layout_alerts
from storesift.plans.extraction import page_links
from storesift.plans.screening import robots_filter
from storesift.sources.snapshots import read_snapshot
from tests.support.odd_tables import make_review_card, make_game_page
from tests.support.tables import (
    HUB_URL,
    STORE,
    assert_rows,
    make_timestamp,
    make_capture,
    make_request,
    run,
    write_tables,
)

ROBOTS_TXT = """\ufeffDisallow: /early
User-agent: *
Disallow: /
User-agent: tester
Crawl-delay: 1
User-agent: other

user-AGENT: TesterBot # ours
Disallow: /shop
Allow: /shop/open
Allow: /tie
Disallow: /t*e
Disallow:
User-agent: other
Disallow: /foreign
User-agent: testerbot
Disallow: /*.pdf$
Disallow: /a*a*a$
Disallow: /caf%c3%a9/%7Ex
Disallow: /$
Disallow: /q?
"""
EXPECTED_ROBOTS_DECISIONS = {
    "/early": (None, True),
    "/foreign": (None, True),
    "/shopping": ("/shop", False),
    "/Shop": (None, True),
    "/%73hop/open#x": ("/shop/open", True),
    "/tie": ("/tie", True),
    "/x.pdf.pdf": ("/*.pdf$", False),
    "/x.pdf?page=1": (None, True),
    "/aa": (None, True),
    "/aaaa": ("/a*a*a$", False),
    "/café/~x": ("/caf%c3%a9/%7Ex", False),
    "": ("/$", False),
    "/q?": (None, True),
    "/q?a": ("/q?", False),
}


def test_robots_filter_applies_longest_rule_of_best_matching_user_agent(
    spark, tmp_path
):
    requests = [
        make_request(n, "game", STORE + path, snr="kept")
        for n, path in enumerate(EXPECTED_ROBOTS_DECISIONS)
    ]
    requests += [
        make_request(50, "game", f"{STORE}:8080/shop"),
        make_request(51, "game", "/shop"),
    ]
    robots_capture = dict(
        fetch_id=7,
        run_id=1,
        fetched_at=make_timestamp(99),
        url=STORE,
        status=200,
        body=ROBOTS_TXT,
    )
    input_dir = write_tables(
        tmp_path / "tables", crawl_requests=requests, robots_captures=[robots_capture]
    )

    decisions_df = robots_filter(spark, input_dir, tmp_path, user_agent="testerBOT/1.0")

    expected = [
        (n, 7, *decision)
        for n, decision in enumerate(EXPECTED_ROBOTS_DECISIONS.values())
    ]
    expected += [(50, None, None, True), (51, None, None, True)]
    assert_rows(decisions_df.drop("run_id", "site"), expected)
    permitted_df = read_snapshot(spark, f"{tmp_path}/robots/permitted").filter(
        "snr = 'kept'"
    )
    forbidden_df = read_snapshot(spark, f"{tmp_path}/robots/forbidden")
    assert (permitted_df.count(), forbidden_df.count()) == (8, 6)
    missing_robots_df = read_snapshot(spark, f"{tmp_path}/robots/sites_without_file")
    assert_rows(missing_robots_df, [(1, "store.shop.example:8080", 1)])


def test_alerts_when_layout_change_yields_no_records(spark, tmp_path):
    layouts = {
        (1, "game"): make_game_page(1),
        (1, "review"): make_review_card("a"),
        (2, "game"): make_game_page(1).lower().replace("data-appid", "data-game"),
        (2, "review"): make_review_card("a").replace('"apphub_Card"', '"tile"'),
    }
    pages = [
        make_capture(n, kind, STORE, body, run_id=run_id)
        for n, ((run_id, kind), body) in enumerate([*layouts.items()] * 100)
    ]
    input_dir = write_tables(tmp_path, crawl_runs=[run(1), run(2)], captures=pages)

    assert_rows(
        layout_alerts(spark, input_dir),
        [(2, "game", "app_id", 100, 0.0, 1.0), (2, "review", "cards", 100, 0.0, 1.0)],
    )


def test_extracts_links_from_page_with_null_url(spark, tmp_path):
    page = dict(
        page_id=1,
        url=None,
        html=f'<a href="{HUB_URL}/a/../b"></a><a href="/c"></a><a></a>',
    )

    links_df = page_links(spark, write_tables(tmp_path, pages=[page]))

    assert_rows(
        links_df.select("link_no", "url"), [(1, f"{HUB_URL}/b"), (2, None), (3, None)]
    )
