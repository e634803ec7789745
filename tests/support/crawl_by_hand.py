"""Sequential, pure-Python reference implementations used to verify the Spark crawl jobs.

Each public method named after a job produces that job's expected rows.
"""

import json
import re
from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import pairwise

from tests.support import plain_robots as robots
from tests.support import plain_urls as urls
from tests.support.plain_html import first, parse
from tests.support.plain_urls import trim
from tests.support.tables import HUB_URL, STORE, Record, group_rows, load

LANDING_URL = (
    f"{STORE}/search/?category1=998&ndl=1&ignore_preferences=1&cc=us&l=english"
)

_HUB_REDIRECT_PATTERN = re.compile(r"hub\.example/app/([0-9]+)/?\Z")
_CSS_IDENTIFIER_PATTERN = r"[A-Za-z_][\w-]*"
_COMPOUND_SELECTOR_PATTERN = rf"(\*|{_CSS_IDENTIFIER_PATTERN})?([#.]{_CSS_IDENTIFIER_PATTERN}|\[{_CSS_IDENTIFIER_PATTERN}(\*='[^']*')?\]|:last-child|:not\(#{_CSS_IDENTIFIER_PATTERN}\))*"


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_good(capture):
    return capture.status in range(200, 300) and capture.body is not None


def location(capture):
    try:
        return capture.location and capture.location.decode()
    except UnicodeDecodeError:
        return None


def is_redirect(capture):
    return capture.status in (301, 302, 303, 307, 308) and bool(
        trim(location(capture) or "")
    )


def is_move(capture):
    return (
        is_redirect(capture)
        and capture.status == 302
        and bool(_HUB_REDIRECT_PATTERN.search(location(capture)))
    )


def redirect_url(capture):
    if is_move(capture):
        return (
            location(capture).removesuffix("/")
            + "/reviews/?filterLanguage=all&l=english"
        )
    return urls.resolve_url(capture.url, location(capture))


def page_of(row):
    return row.run_id, urls.canonicalise_url(row.url)


def total_of(capture):
    total = (parse_json_object(capture.body) or {}).get("total_count")
    return total if type(total) is int and -(2**63) <= total < 2**63 else None


def extract_results_html(capture):
    results = (parse_json_object(capture.body) or {}).get("results_html")
    return results if isinstance(results, str) else ""


def extract_hrefs(capture):
    return [
        link.attributes.get("href")
        for link in parse(extract_results_html(capture)).select("a")
    ]


def extract_links(capture):
    return [
        urls.resolve_url(capture.url, href)
        for href in extract_hrefs(capture)
        if trim(href)
    ]


@cache
def game_fields(body):
    page = parse(body)
    return Record(
        app_id=page.attr("[data-appid]", "data-appid"),
        img_href=page.attr("#gameHeaderImageCtn img", "src"),
        title=page.text("#appHubAppName"),
        about=page.html("#game_highlights .game_description_snippet"),
        description=page.html("#game_area_description"),
        date_release=page.text("#game_highlights .release_date .date"),
        products=page.html("#game_area_purchase"),
        rating=page.attr(
            "#userReviews .user_reviews_summary_row:last-child", "data-tooltip-html"
        ),
        developer=page.html("#game_highlights .dev_row .summary#developers_list"),
        publisher=page.html("#game_highlights .dev_row .summary:not(#developers_list)"),
        tags=page.texts("#glanceCtnResponsiveRight a.app_tag"),
    )


@cache
def cards(body):
    author_selector = ".apphub_CardContentAuthorBlock .apphub_friend_block_container"
    profile_selector = f"{author_selector} .apphub_friend_block"
    return [
        Record(
            found_helpful=card.html("div.found_helpful"),
            title=card.text(".vote_header .title"),
            hours=card.text(".vote_header .hours"),
            content=card.html(".apphub_CardTextContent"),
            user_href=card.attr(f"{author_selector} a", "href"),
            products_in_account=card.text(
                f"{profile_selector} .apphub_CardContentMoreLink"
            ),
            miniprofile=card.attr(profile_selector, "data-miniprofile"),
        )
        for card in parse(body).select(".apphub_Card")
    ]


def next_url(capture):
    page = parse(capture.body)
    form_selector = "form[id*='MoreContentForm']"
    action = page.attr(form_selector, "action")
    if not trim(action):
        return None
    inputs = [field.attributes for field in page.select(f"{form_selector} input")]
    params = {
        field["name"]: field.get("value", "") for field in inputs if field.get("name")
    }
    return urls.replace_query(urls.resolve_url(capture.url, action), params)


def search_url(start, count, token):
    return (
        f"{STORE}/search/results/?query&start={start}&count={count}&category1=998&ndl=1"
        f"&ignore_preferences=1&sort_by=_ASC&snr={token}&infinite=1&l=english&cc=us"
    )


def first_review_url(app_id, token, language="all"):
    return f"{HUB_URL}/app/{app_id}/reviews/?snr={token}&filterLanguage={language}&l=english"


def parse_count_argument(text):
    """Parse a count argument, returning 0 if it is unset or None if it is invalid."""
    text = trim(text or "")
    return int(text or 0) if re.fullmatch("[0-9]{0,9}", text) else None


class CrawlByHand:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.runs = {run.run_id: run for run in load(data_dir, "crawl_runs")}
        self.jobs = {run_id: run.job for run_id, run in self.runs.items()}
        captures = load(data_dir, "captures")
        requests = load(data_dir, "crawl_requests")
        self.captures = sorted(captures, key=lambda c: (c.fetched_at, c.capture_id))
        self.requests = sorted(requests, key=lambda r: (r.queued_at, r.request_id))
        self.attempts = group_rows(self.captures, page_of)
        self.asked = group_rows(self.requests, page_of)
        self.redirects = [c for c in self.captures if is_redirect(c)]
        self._good = group_rows(filter(is_good, self.captures), lambda c: c.kind)

    def good(self, kind, run_id=None):
        return [c for c in self._good.get(kind, []) if run_id in (None, c.run_id)]

    def named_games(self):
        games = ((c, game_fields(c.body)) for c in self.good("game"))
        return [(c, fields) for c, fields in games if fields.app_id]

    def context(self, capture):
        empty_context = Record(request_id=None, queued_at=None, snr=None, app_id=None)
        return self.asked.get(page_of(capture), [empty_context])[0]

    def _answer(self, run_id, url):
        attempts = self.attempts.get((run_id, urls.canonicalise_url(url)), [])
        return first(c for c in attempts if is_good(c) or is_redirect(c))

    def _is_pending(self, page_key):
        retryable_statuses = (None, 408, 429, 500, 502, 503, 504, 522, 524)
        attempts = self.attempts.get(page_key, [])
        return len(attempts) < 3 and all(
            c.status in retryable_statuses for c in attempts
        )

    def _token(self, run_id):
        landing = first(self.good("landing", run_id))
        selector = "#hidden_searchform_elements #search_snr_value"
        return (landing and parse(landing.body).attr(selector, "value")) or ""

    def _seed(self, run_id, app_id):
        language = trim(self.runs[run_id].filter_language) or "all"
        return first_review_url(app_id, self._token(run_id), language)

    def _fetch(self, run_id, url):
        for _ in range(21):
            response = (
                self._answer(run_id, url)
                if urls.is_allowed_domain(url, self.jobs[run_id])
                else None
            )
            if response is None or is_good(response):
                return response
            url = urls.resolve_url(response.url, location(response))
        return None

    def _reached_games(self, job):
        game_pages = {}
        for run_id, *_, url in self.page_plan():
            listing = self.jobs[run_id] == job and self._fetch(run_id, url)
            for link in extract_links(listing) if listing else []:
                page = self._fetch(run_id, urls.rewrite_url(link, self._token(run_id)))
                if page and game_fields(page.body).app_id:
                    game_pages[page.capture_id] = page
        return game_pages.values()

    def _chains(self):
        pages = {
            page_of(c): c
            for c in self.good("review")
            if self._answer(c.run_id, c.url) is c
        }
        for start in pages.values():
            chain = {}
            page = re.fullmatch("/app/[0-9]+/reviews/", urls.path(start.url)) and start
            while page and page.capture_id not in chain:
                chain[page.capture_id] = page
                next_page_url = next_url(page)
                page = next_page_url and pages.get(
                    (page.run_id, urls.canonicalise_url(next_page_url))
                )
            if chain:
                yield list(chain.values()), bool(page)

    def games_crawl_job(self):
        for page in self._reached_games("games"):
            yield page.run_id, page.capture_id, *game_fields(page.body).values()

    def reviews_crawl_job(self):
        review_pages = {}
        for game in self._reached_games("reviews"):
            app_id = game_fields(game.body).app_id
            visited = set()
            url = self._seed(game.run_id, app_id)
            while url and urls.is_allowed_domain(url, "reviews"):
                page = self._answer(game.run_id, url)
                if page is None or page.capture_id in visited:
                    break
                visited.add(page.capture_id)
                if is_good(page):
                    review_pages.setdefault(page.capture_id, (page, set()))[1].add(
                        app_id
                    )
                url = next_url(page) if is_good(page) else redirect_url(page)
        for page, app_ids in review_pages.values():
            for position, card in enumerate(cards(page.body), 1):
                yield page.run_id, page.capture_id, position, min(
                    app_ids
                ), *card.values()

    def crawl_both_feeds(self):
        for run_id, job in self.jobs.items():
            pages = self.good("game", run_id)
            game_count = sum(bool(game_fields(c.body).app_id) for c in pages)
            review_count = sum(len(cards(c.body)) for c in self.good("review", run_id))
            item_counts = game_count * (job == "games"), review_count * (
                job == "reviews"
            )
            yield run_id, job, *item_counts, len(pages) - game_count

    def launch_crawl(self):
        request_log = {}

        def record_request(run_id, stage, url, count_items=lambda body: 0):
            allowed = urls.is_allowed_domain(url, self.jobs[run_id])
            response = self._answer(run_id, url) if allowed else None
            if response is None:
                row = "unanswered" if allowed else "offsite", None, 0
            elif is_good(response):
                row = "good", response.capture_id, count_items(response.body)
            else:
                row = "redirect", response.capture_id, 0
            request_log[run_id, stage, urls.canonicalise_url(url)] = row
            return response

        def fetch(run_id, stage, url, **kwargs):
            for _ in range(21):
                response = record_request(run_id, stage, url, **kwargs)
                if response is None or is_good(response):
                    return response
                url = urls.resolve_url(response.url, location(response))
            return None

        def visit_game(run_id, url):
            if self.jobs[run_id] == "games":
                fetch(
                    run_id,
                    "game",
                    url,
                    count_items=lambda body: int(bool(game_fields(body).app_id)),
                )
            elif (game := fetch(run_id, "game", url)) and game_fields(game.body).app_id:
                url = self._seed(run_id, game_fields(game.body).app_id)
                while (
                    url
                    and (run_id, "review", urls.canonicalise_url(url))
                    not in request_log
                ):
                    page = record_request(
                        run_id, "review", url, lambda body: len(cards(body))
                    )
                    url = page and (
                        next_url(page) if is_good(page) else redirect_url(page)
                    )

        for run_id, *_, url in self.page_plan():
            listing = self.jobs[run_id] in ("games", "reviews") and fetch(
                run_id, "search", url
            )
            for link in extract_links(listing) if listing else []:
                visit_game(run_id, urls.rewrite_url(link, self._token(run_id)))
        return [request + outcome for request, outcome in request_log.items()]

    def item_hook_feeds(self):
        def apply_hooks(app_id, title):
            if not app_id:
                return app_id, title, "require_game"
            return (
                (app_id, trim(title), None)
                if trim(title)
                else (app_id, None, "require_title")
            )

        for c, fields in self.named_games():
            if self.jobs.get(c.run_id) == "games":
                yield "games", c.capture_id, 1, *apply_hooks(
                    fields.app_id, fields.title
                )
        for c in self.good("review"):
            for n, card in enumerate(
                cards(c.body) if self.jobs.get(c.run_id) == "reviews" else []
            ):
                yield "reviews", c.capture_id, n + 1, *apply_hooks(
                    self.context(c).app_id, card.title
                )

    def robots_filter(self):
        fetches = sorted(
            load(self.data_dir, "robots_captures"), key=lambda f: f.fetch_id
        )
        successful_fetches = sorted(
            filter(is_good, fetches), key=lambda fetch: fetch.fetched_at
        )
        robots_files = group_rows(
            successful_fetches, lambda fetch: (fetch.run_id, robots.get_site(fetch.url))
        )
        for r in self.requests:
            site = robots.get_site(r.url)
            robots_file = first(robots_files.get((r.run_id, site), []) if site else [])
            permission = robots.check_url_permission(
                robots_file.body if robots_file else "", "Gleaner/2.12.0", r.url
            )
            yield r.request_id, r.run_id, site, robots_file and robots_file.fetch_id, *permission

    def landing_requests(self):
        items = load(self.data_dir, "game_feed") + load(self.data_dir, "review_feed")
        started_run_ids = {row.run_id for row in items + self.good("landing")}
        for run_id, *_, error in self.run_arguments():
            page_key = run_id, urls.canonicalise_url(LANDING_URL)
            needs_landing_page = (
                not error
                and run_id not in started_run_ids
                and not self.runs[run_id].ended_at
            )
            if needs_landing_page and self._is_pending(page_key):
                yield *page_key, "landing", LANDING_URL

    def next_crawl_round(self):
        follow_ups = [(c, next_url(c)) for c in self.good("review")]
        follow_ups += [(c, redirect_url(c)) for c in self.redirects]
        candidates = [
            *((run_id, "probe", url, None) for run_id, *_, url in self.landing_snr()),
            *((run_id, "search", url, None) for run_id, *_, url in self.page_plan()),
            *(
                (run_id, "game", url, None)
                for run_id, _, url, *_ in self.frontier_games()
            ),
            *(
                (run_id, "review", url, app)
                for run_id, app, _, url in self.review_seed_urls()
            ),
            *((c.run_id, c.kind, url, self.context(c).app_id) for c, url in follow_ups),
        ]
        rows = [
            Record(zip(("run_id", "kind", "url", "app_id"), row)) for row in candidates
        ]
        valid_rows = [r for r in rows if r.url and r.run_id in self.jobs]
        for page_key, group in group_rows(valid_rows, page_of).items():
            if page_key not in self.attempts and urls.is_allowed_domain(
                group[0].url, self.jobs[page_key[0]]
            ):
                app_id = min(
                    (r.app_id for r in group if r.app_id is not None), default=None
                )
                yield *page_key, *min((r.kind, r.url) for r in group), app_id

    def crawl_resume(self):
        for page_key, (r, *_) in self.asked.items():
            attempts = self.attempts.get(page_key, [])
            if self._is_pending(page_key) and urls.is_allowed_domain(
                r.url, self.jobs.get(r.run_id)
            ):
                yield *page_key, r.request_id, r.kind, r.url, r.snr, r.app_id, len(
                    attempts
                )

    def capture_ingest(self):
        for c in self.captures:
            scheme = (urls.split(c.url)[0] or "").lower()
            error_flags = dict(
                unknown_run=c.run_id not in self.runs,
                bad_kind=c.kind not in ("landing", "probe", "search", "game", "review"),
                bad_url=not urls.get_host(c.url) or scheme not in ("http", "https"),
                bad_status=c.status is not None and not 100 <= c.status <= 599,
            )
            error = first(filter(error_flags.get, error_flags))
            body_size = None if c.body is None else len(c.body.encode())
            fetch_date = c.fetched_at.date()
            yield c.capture_id, c.run_id, c.kind, fetch_date, urls.canonicalise_url(
                c.url
            ), body_size, error

    def crawl_rejects(self):
        def classify_rejection(c):
            if not is_good(c):
                reason = "no_body" if c.status in range(200, 300) else "http_error"
                return "no_response" if c.status is None else reason, 1
            if c.kind in ("probe", "search") and parse_json_object(c.body) is None:
                return "bad_envelope", 1
            if c.kind == "search":
                return "link_without_href", sum(
                    not trim(href) for href in extract_hrefs(c)
                )
            if c.kind == "probe":
                return "no_total", int((total_of(c) or 0) < 1)
            return "no_app_id", int(c.kind == "game" and not game_fields(c.body).app_id)

        for c in self.captures:
            if not is_redirect(c) and classify_rejection(c)[1]:
                yield c.capture_id, c.run_id, c.kind, c.url, *classify_rejection(c)

    def run_arguments(self):
        for run in self.runs.values():
            total = parse_count_argument(run.total_count)
            per_page = parse_count_argument(run.per_page)
            language = (
                (trim(run.filter_language) or "all") if run.job == "reviews" else None
            )
            error_flags = dict(
                bad_total_count=total is None, bad_per_page=per_page is None
            )
            error = first(filter(error_flags.get, error_flags))
            yield run.run_id, total or None, (
                100 if per_page == 0 else per_page
            ), language, error

    def landing_snr(self):
        for run_id, run in self.runs.items():
            for landing in self.good("landing", run_id)[:1]:
                token = self._token(run_id)
                probe_url = (
                    search_url(0, 1, token)
                    if parse_count_argument(run.total_count) == 0
                    else None
                )
                yield run_id, landing.capture_id, token, probe_url

    def search_envelopes(self):
        for c in self.good("probe") + self.good("search"):
            is_json = parse_json_object(c.body) is not None
            yield c.capture_id, c.run_id, c.kind, is_json, total_of(
                c
            ), extract_results_html(c)

    def page_plan(self):
        for run_id, total, per_page, _, error in self.run_arguments():
            total = total or first(map(total_of, self.good("probe", run_id))) or 0
            if not error and self.good("landing", run_id):
                for page_id, start in enumerate(range(0, total, per_page)):
                    url = search_url(start, per_page, self._token(run_id))
                    yield run_id, page_id, start, per_page, url

    def page_aligned_limit(self, limit=200, per_page=100):
        def sort_key(c):
            start = (
                first(
                    value
                    for name, value in urls.parse_query_pairs(c.url)
                    if name == "start"
                )
                or ""
            )
            return (
                int(start) if re.fullmatch("[0-9]{1,18}", start) else 10**19
            ), c.capture_id

        pages = [c for c in self.good("search") if self._answer(c.run_id, c.url) is c]
        for run_id, listing in group_rows(
            sorted(pages, key=sort_key), lambda c: c.run_id
        ).items():
            links = [(c.capture_id, href) for c in listing for href in extract_hrefs(c)]
            for index, link in enumerate(links[:limit]):
                yield run_id, index + 1, index // per_page, *link

    def search_result_links(self):
        for c in self.good("search"):
            for position, href in enumerate(extract_hrefs(c), 1):
                url = urls.resolve_url(c.url, href) if trim(href) else None
                yield c.capture_id, c.run_id, position, href, url

    def frontier_games(self):
        frontier = {}
        for run_id, job in self.jobs.items():
            token = self._token(run_id)
            for c in self.good("search", run_id):
                for url in (urls.rewrite_url(link, token) for link in extract_links(c)):
                    if urls.is_allowed_domain(url, job):
                        frontier.setdefault(
                            (run_id, urls.canonicalise_url(url)),
                            (url, token, c.capture_id),
                        )
        return [page_key + request for page_key, request in frontier.items()]

    def frontier_dedupe(self):
        for page_key, group in self.asked.items():
            r, counts = group[0], (len(group), len({r.url for r in group}))
            yield *page_key, r.request_id, r.queued_at, r.kind, r.url, r.snr, r.app_id, *counts

    def attach_context(self):
        for c in self.captures:
            r = self.context(c)
            yield c.capture_id, *page_of(c), r.request_id, r.queued_at, r.snr, r.app_id

    def host_filter(self):
        for r in self.requests:
            allowed = urls.is_allowed_domain(r.url, self.jobs.get(r.run_id))
            yield r.request_id, r.run_id, urls.get_host(r.url), allowed

    def unseen_requests(self):
        return self.asked.keys() - self.attempts.keys()

    def extract_games(self):
        return [
            (c.capture_id, c.run_id, *fields.values())
            for c, fields in self.named_games()
        ]

    def extract_reviews(self):
        for c in self.good("review"):
            for position, card in enumerate(cards(c.body), 1):
                yield c.capture_id, c.run_id, position, self.context(
                    c
                ).app_id, *card.values()

    def extract_by_rules(self):
        for rule in load(self.data_dir, "field_rules"):
            selector = f"{rule.scope_css or ''} {rule.css}"
            is_supported = rule.css and all(
                re.fullmatch(_COMPOUND_SELECTOR_PATTERN, part)
                for part in selector.split()
            )
            attr_names = [rule.attr_name] if rule.take == "attr" else []
            if (
                is_supported
                and rule.take in ("attr", "text", "texts", "html")
                and all(attr_names)
            ):
                for c in self.good(rule.kind):
                    extracted = getattr(parse(c.body), rule.take)(
                        selector, *map(str.lower, attr_names)
                    )
                    if rule.take != "texts":
                        extracted = [] if extracted is None else [extracted]
                    yield c.capture_id, rule.rule_id, rule.field_name, extracted

    def reviews_language_filter(self, target_language="german"):
        for c in self.good("review"):
            language = urls.parse_query_params(c.url).get("filterLanguage", ["all"])[0]
            for position, card in enumerate(
                cards(c.body) if target_language in ("all", language) else [], 1
            ):
                yield c.capture_id, position, language, self.context(
                    c
                ).app_id, *card.values()

    def review_seed_urls(self):
        games = group_rows(
            self.named_games(), lambda game: (game[0].run_id, game[1].app_id)
        )
        for (run_id, app_id), ((c, _), *_) in games.items():
            if self.jobs.get(run_id) == "reviews":
                yield run_id, app_id, c.capture_id, self._seed(run_id, app_id)

    def review_next_url(self):
        return [(c.capture_id, c.run_id, next_url(c)) for c in self.good("review")]

    def page_fields(self):
        for row in load(self.data_dir, "pages"):
            page = parse(row.html)
            lang = page.attr("html", "lang")
            yield row.page_id, lang, page.text("title"), page.html("h1"), page.texts(
                "a"
            )

    def page_links(self):
        for page in load(self.data_dir, "pages"):
            links = parse(page.html).select("a")
            for position, href in enumerate(
                (link.attributes.get("href") for link in links), 1
            ):
                resolvable = trim(href) and (
                    page.url is not None or urls.split(trim(href))[0]
                )
                url = urls.resolve_url(page.url or "", href) if resolvable else None
                yield page.page_id, position, href, url

    def page_link_frontier(self):
        links = [
            (
                urls.rewrite_url(
                    urls.resolve_url(page.url, link.attributes["href"]), ""
                ),
                page.page_id,
            )
            for page in sorted(
                load(self.data_dir, "pages"), key=lambda page: page.page_id
            )
            for link in parse(page.html).select("a")
            if page.url is not None and trim(link.attributes.get("href"))
        ]
        for key, group in group_rows(
            links, lambda link: urls.canonicalise_url(link[0])
        ).items():
            if urls.get_host(key):
                yield key, *group[0], len(group)

    def url_parts(self):
        for r in self.requests:
            scheme, authority, path, query, fragment = (
                part or "" for part in urls.split(r.url)
            )
            directory, slash, last_segment = path.rpartition("/")
            name, _, params = last_segment.partition(";")
            path = directory + slash + name
            yield r.request_id, scheme.lower(), authority, path, params, query, fragment

    def query_params(self):
        for r in self.requests:
            for position, (name, values) in enumerate(
                urls.parse_query_params(r.url).items(), 1
            ):
                yield r.request_id, name, position, values

    def url_upsert(self):
        return [
            (r.request_id, urls.rewrite_url(r.url, r.snr or "")) for r in self.requests
        ]

    def redirect_rewrite(self):
        for c in self.redirects:
            r = self.context(c)
            yield c.capture_id, c.run_id, location(c), is_move(c), redirect_url(
                c
            ), r.snr, r.app_id

    def resolve_redirects(self):
        def follow_redirects(capture):
            for hops in range(1, 21):
                url = redirect_url(capture)
                capture = self._answer(capture.run_id, url)
                if capture is None:
                    return "unanswered", hops, urls.canonicalise_url(url), None
                if is_good(capture):
                    return "good", hops, urls.canonicalise_url(url), capture.capture_id
            return "too_many", None, None, None

        return [(c.capture_id, c.run_id, *follow_redirects(c)) for c in self.redirects]

    def follow_review_chains(self):
        for chain, _ in self._chains():
            for position, page in enumerate(chain, 1):
                yield page.run_id, chain[0].capture_id, page.capture_id, position

    def review_chain_ends(self):
        for chain, has_cycle in self._chains():
            first_page, last_page = chain[0], chain[-1]
            status = (
                "cycle"
                if has_cycle
                else "broken" if next_url(last_page) else "finished"
            )
            counts = len(chain), sum(len(cards(page.body)) for page in chain)
            resume_url = next_url(last_page) if status == "broken" else None
            yield first_page.run_id, first_page.capture_id, last_page.capture_id, *counts, status, resume_url

    def app_id_aliases(self):
        components, replaced_ids = {}, set()
        for c in filter(is_move, self.captures):
            source = re.match("/app/([0-9]+)/", urls.path(c.url))
            target = _HUB_REDIRECT_PATTERN.search(location(c))
            if source and source[1] != target[1]:
                merged = components.get(source[1], {source[1]}) | components.get(
                    target[1], {target[1]}
                )
                components.update(dict.fromkeys(merged, merged))
                replaced_ids.add(source[1])
        return [
            (app_id, min(ids), len(ids), app_id not in replaced_ids)
            for app_id, ids in components.items()
        ]

    def crawl_run_report(self):
        for key, group in group_rows(
            self.captures, lambda c: (c.run_id, c.kind)
        ).items():
            page_keys = set(map(page_of, group))
            valid_responses = [c for c in group if is_good(c) or is_redirect(c)]
            yield (
                *key,
                len(group),
                len(page_keys),
                sum(map(is_good, group)),
                sum(map(is_redirect, group)),
                len(group) - len(valid_responses),
                len(page_keys - set(map(page_of, valid_responses))),
                sum(len((c.body or "").encode()) for c in group),
                group[0].fetched_at,
                group[-1].fetched_at,
            )

    def search_coverage(self):
        for run_id, page_id, *_, url in self.page_plan():
            c = self._answer(run_id, url)
            if c is None:
                yield run_id, page_id, None, 0, "missing"
            elif is_redirect(c):
                yield run_id, page_id, c.capture_id, 0, "redirected"
            elif parse_json_object(c.body) is None:
                yield run_id, page_id, c.capture_id, 0, "unreadable"
            else:
                link_count = len(extract_links(c))
                yield run_id, page_id, c.capture_id, link_count, (
                    "ok" if link_count else "empty"
                )

    def listing_changes(self):
        listings = []
        for run in sorted(
            self.runs.values(), key=lambda run: (run.started_at, run.run_id)
        ):
            links = [
                url for c in self.good("search", run.run_id) for url in extract_links(c)
            ]
            paths = [
                urls.path(url) for url in links if urls.is_allowed_domain(url, run.job)
            ]
            app_ids = {
                match for path in paths for match in re.findall("^/app/([0-9]+)/", path)
            }
            if (
                run.job == "games"
                and run.ended_at
                and run.total_count is None
                and app_ids
            ):
                listings.append((run.run_id, app_ids))
        for (previous_run_id, old_ids), (run_id, new_ids) in pairwise(listings):
            for app_id in old_ids ^ new_ids:
                yield run_id, previous_run_id, app_id, (
                    "added" if app_id in new_ids else "removed"
                )

    def field_fill_rates(self):
        items = self.named_games() + [
            (c, x) for c in self.good("review") for x in cards(c.body)
        ]
        record_counts = Counter()
        filled_counts = Counter()
        for c, fields in items:
            for name in fields.keys() - {"app_id"}:
                record_counts[c.run_id, c.kind, name] += 1
                filled_counts[c.run_id, c.kind, name] += fields[name] not in (None, [])
        return [
            (*key, total, filled_counts[key], filled_counts[key] / total)
            for key, total in record_counts.items()
        ]

    def layout_alerts(self, min_drop=0.25):
        rates = self.field_fill_rates()
        for kind, name in (("game", "app_id"), ("review", "cards")):
            for run_id, pages in group_rows(
                self.good(kind), lambda c: c.run_id
            ).items():
                extract = (
                    cards if kind == "review" else lambda body: game_fields(body).app_id
                )
                extracted = [extract(c.body) for c in pages]
                filled_count = sum(map(bool, extracted))
                rates.append(
                    (
                        run_id,
                        kind,
                        name,
                        len(pages),
                        filled_count,
                        filled_count / len(pages),
                    )
                )
        rates = [row for row in rates if row[0] in self.runs]
        rates.sort(key=lambda row: (self.runs[row[0]].started_at, row[0]))
        for history in group_rows(rates, lambda row: row[1:3]).values():
            for index, (*field_key, record_count, _, rate) in enumerate(history[1:], 1):
                previous_rows = history[:index]
                baseline_rate = sum(row[4] for row in previous_rows) / sum(
                    row[3] for row in previous_rows
                )
                if baseline_rate - rate >= max(min_drop, 1.5 / record_count**0.5):
                    yield *field_key, record_count, rate, baseline_rate

    def duplicate_game_pages(self):
        games = group_rows(
            self.named_games(), lambda game: (game[0].run_id, game[1].app_id)
        )
        for game_key, group in games.items():
            canonical_urls = sorted({urls.canonicalise_url(c.url) for c, _ in group})
            if len(canonical_urls) > 1:
                yield *game_key, len(canonical_urls), len(group), group[0][
                    0
                ].capture_id, canonical_urls

    def stream_games_feed(self):
        return [
            (capture_id, *fields) for capture_id, _, *fields in self.extract_games()
        ]

    def stream_reviews_feed(self):
        return [
            (capture_id, *fields) for capture_id, _, *fields in self.extract_reviews()
        ]

    def stream_live_context(self):
        for c in self.good("review"):
            r = self.context(c)
            for position, card in enumerate(cards(c.body), 1):
                yield c.capture_id, position, c.run_id, r.request_id, r.app_id, *card.values()

    def stream_fetch_health(self):
        def window_key(c):
            minute = c.fetched_at.minute // 10 * 10
            window_start = c.fetched_at.replace(minute=minute, second=0, microsecond=0)
            return urls.get_host(c.url) or "", window_start

        for key, group in group_rows(self.captures, window_key).items():
            statuses = [c.status for c in group]
            server_error_count = sum(status in range(500, 600) for status in statuses)
            response_counts = sum(map(is_good, group)), sum(map(is_redirect, group))
            yield *key, len(group), *response_counts, statuses.count(
                429
            ), server_error_count, statuses.count(None)

    def stream_overdue_requests(self):
        for r in self.requests:
            response = self._answer(r.run_id, r.url)
            if response is None or response.fetched_at > r.queued_at + timedelta(
                minutes=30
            ):
                yield r.request_id, r.run_id, r.kind, r.url, r.queued_at
