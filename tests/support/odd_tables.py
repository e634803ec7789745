"""A small crawl dataset in which nearly every row covers an edge case.

All pages, users and malformed lines are synthetic test data.
"""

import json
import random
from html import escape

from tests.support import plain_urls as urls
from tests.support.crawl_by_hand import first_review_url, search_url
from tests.support.tables import (
    HUB_URL,
    STORE,
    make_timestamp,
    make_capture,
    make_game,
    make_request,
    make_review,
    run,
)

RUNS = [
    run(1, ended_at=make_timestamp(90)),
    run(2, "reviews", total_count=" 7\t", per_page="3", filter_language=" german "),
    run(3, per_page="4", ended_at=make_timestamp(90)),
    run(4, "reviews", total_count="000", per_page="", filter_language=""),
    run(5, total_count="1234567890", per_page="ten"),
    run(6, per_page="+5", ended_at=make_timestamp(90)),
    run(7, "reviews", total_count="٣"),
    run(8, total_count="3"),
    run(9, ended_at=make_timestamp(90)),
    run(10, "other", total_count="2"),
]
TOKENS = {
    1: "1_7",
    2: "a b&c=é",
    3: "",
    4: "4_7",
    6: "%zz#",
    9: "9",
    10: "10",
    99: "unknown run",
}
PAGE_OFFSETS = {
    1: (100, [0]),
    2: (3, [0, 3, 6]),
    3: (4, [0, 4, 8]),
    4: (100, [0]),
    99: (1, [0]),
}

URLS = [
    "",
    "?",
    "#?a=1",
    "store.shop.example/app/1/",
    "//store.shop.example/no-scheme?b=1&a=2",
    "HTTPS://User:Pw@STORE.shop.example:8443?b=2&a=%7e*&a=+&=x&flag#",
    "https://store.shop.example@evil.test/a;x/b;p=1;q?l=fr&l=de&t=%E9&t=%zz%&snr=#f#g",
    "https://store.shop.example.evil.test/?é=1&z=2&%F0%9F%98%80=3&%EF%BD%9E=4",
    "https://mystore.shop.example/?a-b=1&a=2&a%00=3",
    "https://eu.hub.example/app/1/reviews/?filterLanguage=&filterLanguage=german",
    "https://[::1]:80/x?a=b=c&&",
    "https://@:80/hostless?b&a",
    "ftp://store.shop.example/file?x=%ED%A0%80",
    "javascript:void(0)",
    "https://store.shop.example/line\nbreak?a=1\n#x\n",
]
HREFS = [
    "../../app/3/./x/../?t=a&e=&t=b",
    "//EU.store.shop.example/app/4/#top",
    " /app/5/?copy=1&reg=2 ",
    "?only=query",
    "#fragment",
    f"{HUB_URL}/app/6/",
    "mailto:nobody@example.test",
    "https://ads.test/app/7/",
    "",
    " \n",
]
SEARCH_RESPONSES = [
    "",
    "null",
    "[{}]",
    "{}",
    '{"total_count": "5", "results_html": 7}',
    '{"total_count": 5.0, "results_html": null}',
    '{"total_count": 9223372036854775808}',
    '{"total_count": 1, "total_count": -3, "Results_Html": "<a href=x>"}',
    '{"total_count": 5}{"total_count": 6}',
    '{"total_count": 5}]',
    '{"total_count": 5},{}',
    "{'total_count': 5}",
    '{"total_count": NaN}',
    ' \n{"nested": {"total_count": 4}, "results_html": "<a href=\\"/app/8/\\">\\u00e9"} ',
]
TITLES = [
    "Recommended",
    "\n Recommended\t",
    "Not Recommended",
    "Recommended",
    "recommended",
    None,
]
HOURS = [
    "0 hours played",
    " 1,204.5 hours played\n",
    "2.25 hours played",
    "12,34 hours played",
    None,
]
PRODUCTS = [
    "1 product owned",
    " 1,310 products owned",
    "1234567890 products owned",
    "many",
    None,
]
VOTES = [
    '<div class="found_helpful">1,020 readers found it helpful<br>1 reader found it funny</div>',
    '<div class="found_helpful">7&#32;readers\n found <b>it</b> helpful</div>',
    '<div class="found_helpful">3&nbsp;readers found it helpful</div>',
    '<div class="found_helpful">x readers found it helpful, 2 readers found it helpful</div>',
    '<div class="found_helpful"><!-- 9 readers found it funny -->No votes yet</div>',
    '<div class="found_helpful" title="a > b"><script>"<p>"</script>7 readers found it helpful',
    "",
    None,
]
CONTENTS = [
    '<div class="date_posted">Written Mar 5, 2021</div> good &lt;3 &amp;lt; 😀',
    '<div class="date_posted">Written Feb 29</div><div class="notice">Free <i>copy</i></div>ok',
    '<div class="date_posted">Written  Dec&#32;31</div>"quoted" \\ back\u2028slash',
    "<P CLASS='x date_posted'>Written Feb 30, 2021</P><p class=notice><b class=notice>a</b>b",
    '<div class="date_posted">Written Jan 1, 0000</div><style>p{}</style>',
    '<div class="date_posted">Written Apr 7<b>, 1999</b></div>never <b>closed',
    '<div class="date_posted">Written Apr 07, 1999</div>',
    "no date",
]
DATES = [
    "Mar 5, 2021",
    " 05 Mar, 2021\n",
    "Feb 29, 2023",
    "mar 5, 2021",
    "Mar 2021",
    "",
    None,
]
RATINGS = [
    " 87% of 1,234 player reviews are favourable.",
    "100% of 0 player reviews",
    "101% of 5 player reviews",
    "5% of 12,34 player reviews",
    None,
]
OFFER_IDS = ["data-offer=1"] * 4 + ["data-offer=2", "data-offer", ""]
PRICES = [
    "Free",
    "$1,219.99",
    "\n$4.99 ",
    "$0.00",
    "$4.<b>99</b>",
    "&#36;5.00",
    "4,99€",
    "$5",
]
TAGS = [
    "\n\tAction\t",
    "Action",
    "action",
    "Co-op & Run",
    "Ünï  code",
    "😀",
    "～",
    " ",
    None,
]
CREDITS = [
    '<div>by <a href="x">Fivam, Ltd.</a>, <a> </a><a>B &amp; <i>C</i></a><A>Fivam, Ltd.</A></div>',
    "<a>open <a>nested",
    "no links",
    None,
]
FEED_LINES = [
    "",
    " \t",
    "null",
    "[]",
    "{}",
    '{"app_id": ""}',
    '{"app_id": 7}',
    '{"app_id": "1"}{"app_id": "2"}',
    '{"app_id": "1"} trailing',
    '{"app_id": "1", "title": "to',
    '{"app_id": 1, "app_id": "2", "App_Id": 3, "extra": {"a": 1, "a": 2}, "_seal": [1]}',
    '{"app_id": "2", "app_id": null}',
    ' {"app_id": "3", "title": "\\u00e9\\ud83d\\ude00\\n\\"", "tags": null, "hours": "null"} ',
    '{"app_id": "4", "tags": ["a", null]}',
    '{"app_id": "4", "tags": ["a", 1]}',
    '{"app_id": "4", "tags": ["a", ull]}',
    '{"app_id": "4", "tags": [["a"]]}',
    '{"app_id": "4", "tags": "[\\"a\\"]"}',
    '{"app_id": "5", "tags": [" a", "", " a"], "title": "{}"}',
    '{"app_id": "5", "tags": [], "title": true}',
    '{"app_id": "5", "title": {"a": 1, "a": 2}}',
    '{"app_id": "5", "title": "raw\ttab"}',
]
EXTRACTION_RULES = [
    ("game", None, "DIV[DATA-APPID]", "attr", "Data-AppId"),
    ("game", "div", "div *", "texts", None),
    ("game", None, "script", "text", None),
    ("game", "#userReviews", ":last-child", "html", None),
    ("review", ".apphub_Card", "div:not(#x).title", "texts", "ignored"),
    ("review", "form", "input[name*='cur']", "attr", "value"),
    ("Game", None, "div", "html", None),
    ("game", None, "div > a", "text", None),
    ("game", "a, b", "div", "text", None),
    ("game", None, "a:first-child", "text", None),
    ("game", None, "", "html", None),
    ("game", None, "a", "attr", None),
    ("game", None, "a", "TEXT", None),
]
ROBOTS = [
    (1, STORE, 500, "User-agent: *\nDisallow: /"),
    (
        1,
        STORE,
        200,
        "Disallow: /search\nUser-agent: *\nDisallow: /app/*1/\nAllow: /app/1/",
    ),
    (1, STORE, 200, "User-agent: *\nDisallow: /"),
    (
        2,
        HUB_URL.upper(),
        200,
        "\ufeffUSER-AGENT: glean\r\nDisallow: /*cursor= # paging",
    ),
    (2, STORE, 200, ""),
    (3, STORE + ":443", 200, "User-agent: *\nDisallow: /"),
    (4, "nowhere", 200, "User-agent: *\nDisallow: *"),
    (4, HUB_URL, 200, None),
]


def generate_edge_case_tables(seed):
    """Return the generated rows for each table, keyed by table name."""
    rng = random.Random(seed)
    crawl = _EdgeCaseCrawlSimulator(rng)
    rule_columns = ("kind", "scope_css", "css", "take", "attr_name")
    return dict(
        crawl_runs=RUNS,
        captures=_shuffle_with_duplicates(rng, crawl.captures),
        crawl_requests=_shuffle_with_duplicates(rng, crawl.requests),
        robots_captures=[
            dict(
                fetch_id=n,
                run_id=run_id,
                fetched_at=make_timestamp(n),
                url=url,
                status=status,
                body=body,
            )
            for n, (run_id, url, status, body) in [*enumerate(ROBOTS)] * 2
        ],
        game_feed=[_generate_feed_game(rng, item_id) for item_id in range(150)],
        review_feed=[_generate_feed_review(rng, item_id) for item_id in range(700)],
        feed_lines=[
            dict(line_id=100 * index + offset, feed=feed, raw_line=line)
            for index, line in enumerate(FEED_LINES)
            for offset, feed in enumerate(["games", "reviews", "Games"])
        ],
        field_rules=[
            dict(
                zip(rule_columns, rule), rule_id=index, field_name=f"field {index // 2}"
            )
            for index, rule in enumerate(EXTRACTION_RULES)
        ],
        pages=[_generate_web_page(rng, page_id) for page_id in range(60)],
    )


def make_landing_page(token):
    token_input = f'<input id="search_snr_value" value="{escape(token)}">'
    return f'<input id="search_snr_value" value="decoy"><div id=hidden_searchform_elements>{token_input}'


def make_search_page(hrefs, total=None):
    return json.dumps(dict(total_count=total, results_html=_render_anchors(hrefs)))


def make_game_page(app_id, title="A game", after_rating=""):
    return (
        "<script>'<b data-appid=0>'</script><!-- <b data-appid=0> -->"
        f"<DIV title='a > b' DATA-APPID=\"{app_id}\"><div id=appHubAppName>{title}</div>"
        '<div id="game_highlights"><p id="gameHeaderImageCtn"><img><img src="h.jpg?a=1&amp;b"></p>'
        '<div class="game_description_snippet">Short &amp; "sweet"\\ é😀</div><div id="userReviews">'
        f'<div class="user_reviews_summary_row" data-tooltip-html="9% of 9"></div>{after_rating}'
        '</div><div class="release_date"><i class="date"></i><i class="date"> 5 Mar, 2021</i></div>'
        '<div class="dev_row"><div class="summary" id="developers_list"><a>Maker</a></div></div>'
        '<div class="dev_row"><p class="x summary"><a>Seller</div></div>'
        '<div id="glanceCtnResponsiveRight"><a class="app_tag">\n One<br>Two </a></div>'
        '<div id="game_area_purchase"></div><div id="game_area_description"><ul><li>a<li>b</ul>'
        '</span></div><a data-appid="decoy"></a></div>'
    )


def make_review_card(miniprofile, title="Recommended", content="Fine", votes=""):
    return (
        f'<div class="apphub_Card">{votes}<div class="vote_header"><div class="title">{title}</div>'
        f'<div class="hours">1.5 hours played</div></div>{_render_card_content(content)}'
        '<div class="apphub_CardContentAuthorBlock"><div class="apphub_friend_block_container">'
        f'<a></a><a href="/id/{miniprofile}/"></a>'
        f'<div class="apphub_friend_block" data-miniprofile="{miniprofile}">'
        '<div class="apphub_CardContentMoreLink">2 products owned</div></div></div></div></div>'
    )


def make_paging_form(action, cursor):
    return (
        '<form id="Search" action="/find"><input name="q"></form>'
        '<form id="MoreContentForm0"><input name="cursor" value="stale"><input value="nameless">'
        f'</form><form id="xMoreContentForm1" action="{action}"><input name="empty">'
        f'<input name="cursor" value="{cursor} &amp;="><input name="" value="x">'
        '<input name="filterLanguage" value="german"></form>'
    )


def make_paged_url(cursor, base_url=HUB_URL):
    """Return a non-canonical form of the URL that `make_paging_form("/more/", cursor)` requests."""
    return f"{base_url}/more/?filterLanguage=german&empty&cursor={cursor}%20%26%3d"


class _EdgeCaseCrawlSimulator:
    """Simulate a crawl with failed fetches, redirects, duplicates and malformed responses."""

    def __init__(self, rng):
        self.dice = rng
        self.captures = []
        self.requests = []
        for self.run_id, token in TOKENS.items():
            self._add(
                "landing",
                f"{STORE}/search/",
                make_landing_page(token),
                fetched_at=make_timestamp(-9),
            )
            probe_body = (
                rng.choice(SEARCH_RESPONSES)
                if self.run_id == 9
                else make_search_page([], total=17)
            )
            self._add(
                "probe",
                search_url(0, 1, token),
                probe_body,
                fetched_at=make_timestamp(-9),
            )
            self._visit("landing", f"{STORE}/search/", make_landing_page("later"))
            per_page, offsets = PAGE_OFFSETS.get(self.run_id, (100, [0]))
            for offset in offsets:
                self._listing(search_url(offset, per_page, token), token)
            self._strays()
            if self.run_id in (1, 2, 4):
                self._reviews(token, "german" if self.run_id == 2 else "all")
        self.run_id = 3
        self._add("search", search_url(12, 4, ""), rng.choice(SEARCH_RESPONSES))

    def _add(self, kind, url, body=None, **columns):
        columns = (
            dict(
                run_id=self.run_id,
                fetched_at=make_timestamp(self.dice.randrange(20) * 10),
            )
            | columns
        )
        capture_id = len(self.captures) * 7919 % 10007
        self.captures.append(make_capture(capture_id, kind, url, body, **columns))

    def _visit(self, kind, url, body=None, app_id=None, **columns):
        """Log a request and its capture, randomly adding failures and a conflicting fetch."""
        rng = self.dice
        url_variants = [
            url,
            url,
            url.replace("https", "HTTPS"),
            url.partition("#")[0] + "#again",
        ]
        for _ in range(rng.choice([0, 1, 1, 2])):
            context = dict(
                snr=rng.choice([None, "", "s r"]), app_id=rng.choice([None, app_id])
            )
            request_columns = dict(
                run_id=self.run_id, queued_at=make_timestamp(rng.randrange(20) * 10)
            )
            request_url = rng.choice(url_variants)
            request = make_request(
                len(self.requests), kind, request_url, **context, **request_columns
            )
            self.requests.append(request)
        for _ in range(rng.choice([0, 0, 0, 1, 3])):
            status = rng.choice([None, 404, 429, 503, 999, 99])
            self._add(kind, url, rng.choice([None, body]), status=status)
        if rng.random() < 0.05:
            self._add(
                kind, url, rng.choice([None, "", make_game_page("rival")]), status=204
            )
        if rng.random() < 0.9:
            capture_kind = rng.choice(
                [kind] * 12 + ["game", "review", "search", "Game"]
            )
            self._add(capture_kind, rng.choice(url_variants), body, **columns)

    def _detour(self, kind, url, hops):
        """Record a chain of `hops` redirects from `url` and return the final URL."""
        for hop in range(hops):
            location = f" /detour/{len(self.captures)}/./{hop}/é?b=1&a=2 "
            status = self.dice.choice([301, 302, 303, 307, 308])
            self._add(kind, url, "ignored", status=status, location=location.encode())
            url = urls.resolve_url(url, location)
        return url

    def _listing(self, url, token):
        rng = self.dice
        url = self._detour("search", url, rng.choice([0, 0, 1]))
        app_ids = rng.sample(range(5, 25), 12)
        hrefs = [f"/app/{app_id}/?l=fr" for app_id in app_ids] + HREFS
        self._add(
            rng.choice(["search"] * 5 + ["game"]),
            url,
            make_search_page([None, *hrefs, *hrefs]),
        )
        for href, hops in zip(hrefs, [20, 21, 1, 2] + [0] * len(hrefs)):
            final_url = self._detour(
                "game", urls.rewrite_url(urls.resolve_url(url, href), token), hops
            )
            page = make_game_page(
                rng.choice([*app_ids, "", "a b"]),
                rng.choice([" Padded &amp; é ", "<b>Wrapped</b>", "<!-- x -->After"]),
                rng.choice(["", "<!-- x --></b> text", "<br>"]),
            )
            if self.run_id == 10:
                page = page.replace("gameHeaderImageCtn", "new_layout")
            self._visit(
                "game", final_url, page[: rng.choice([None, None, rng.randrange(900)])]
            )

    def _reviews(self, token, language):
        rng = self.dice

        def generate_review_page():
            cards = [
                make_review_card(
                    rng.randrange(9), *map(rng.choice, (TITLES, CONTENTS, VOTES))
                )
                for _ in range(rng.randrange(4))
            ]
            action = rng.choice(
                ["/more/"] * 9 + [" ", "/more/?old=1#f", "//off.test/more/"]
            )
            form = make_paging_form(action, rng.randrange(45)) * (rng.random() < 0.9)
            return (
                form + "".join(cards) + rng.choice(["", '<p class="apphub_Card"></p>'])
            )

        for app_id in map(str, range(5, 25)):
            redirected_url = (
                f"{HUB_URL}/app/{app_id}/reviews/?l=english&filterLanguage=all"
            )
            for url in (first_review_url(app_id, token, language), redirected_url):
                suffix = rng.choice(["", "/", "/", "//", "/?x=1", "\n"])
                location = f"{HUB_URL}/app/{rng.randrange(5, 25)}{suffix}".encode()
                status = rng.choice([200] * 6 + [302, 302, 301])
                self._visit(
                    "review",
                    url,
                    generate_review_page(),
                    app_id,
                    status=status,
                    location=location,
                )
        for cursor in range(40):
            url = make_paged_url(
                cursor, rng.choice([HUB_URL] * 9 + ["https://off.test"])
            )
            url = self._detour("review", url, rng.choice([0] * 20 + [1, 23]))
            self._visit("review", url, generate_review_page(), str(rng.randrange(5, 9)))

    def _strays(self):
        rng = self.dice
        for url in rng.sample(URLS, 8):
            location = rng.choice([None, b" ", b"\xe9", b"?", b"../x", url.encode()])
            status = rng.choice([200, 302])
            self._visit(
                "game", url, make_game_page(3), status=status, location=location
            )
        for body in rng.sample(SEARCH_RESPONSES, 6):
            offset = rng.choice(["", "x", "007", "1" * 19, "2&start=1"])
            self._visit("search", f"{STORE}/search/results/?start={offset}", body)


def _render_anchors(hrefs):
    links = (
        "<a>none</a>" if href is None else f'<a href="{escape(href)}">x</a>'
        for href in hrefs
    )
    return '<!-- <a href="/old/"> --><div>' + "".join(links)


def _render_card_content(text):
    return f'<div class="apphub_CardTextContent">{text}</div>'


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _generate_feed_game(rng, item_id):
    app_id = rng.choice([*map(str, range(3, 25)), "", "a b"])
    scraped_at = make_timestamp(rng.randrange(6) * 40)
    # Limit each game to three variants so its history has repeated and reverted versions.
    variant_rng = random.Random(f"{app_id} {rng.randrange(3)}")
    offers = "".join(
        f'<div class="offer" {variant_rng.choice(OFFER_IDS)}>'
        f'<h2>Deluxe <i>&amp;</i> more</h2><b class="platform">desk</b><b class="platform"></b>'
        f'<s class="old_price">{variant_rng.choice(PRICES)}</s>'
        f'<p class="price">{variant_rng.choice(PRICES)}</div>'
        for _ in range(variant_rng.randrange(4))
    )
    return make_game(
        item_id,
        app_id,
        scraped_at=scraped_at,
        title=variant_rng.choice([" Padded\n", "\u00a0kept", " ", None]),
        about=variant_rng.choice([*CONTENTS, "<p> </p>", "a < b <3 <", None]),
        description=variant_rng.choice([*VOTES, "cut <a href='x>"]),
        date_release=variant_rng.choice(DATES),
        products=variant_rng.choice(
            [offers, offers, offers + '<p class="offer">', None]
        ),
        rating=variant_rng.choice(RATINGS),
        developer=variant_rng.choice(CREDITS),
        publisher=variant_rng.choice(CREDITS),
        tags=variant_rng.choices(TAGS, k=variant_rng.randrange(7)),
    )


def _generate_feed_review(rng, item_id):
    return make_review(
        item_id,
        rng.choice([*map(str, range(5, 30)), *"5" * 12, "", None]),
        rng.choice([*map(str, range(25)), *"0" * 12, "", "😀", "～", None]),
        rng.choice(TITLES),
        scraped_at=make_timestamp(rng.randrange(6) * 40),
        found_helpful=rng.choice(VOTES),
        hours=rng.choice(HOURS),
        content=rng.choice(
            [*map(_render_card_content, CONTENTS), *CONTENTS[:3], "", None]
        ),
        user_href=rng.choice([f"/id/{item_id}", "", None]),
        products_in_account=rng.choice(PRODUCTS),
    )


def _generate_web_page(rng, page_id):
    html = (
        "<!DOCTYPE html><html><HTML LANG=de><title><!-- x -->A &amp B &notit; &#x80;</title>"
        f"<h1 class=x>Big <b>open</h1>{_render_anchors(rng.sample(HREFS + URLS, 6))}<a>1<i>2</i>3"
    )
    return dict(
        page_id=page_id,
        url=rng.choice([*URLS, "http://a.test", "http://a.test/b/c/d;p?q", None]),
        html=rng.choice([html, html, html[: rng.randrange(len(html))], "", None]),
    )
