"""Site-specific crawl configuration: hosts, URLs and CSS selectors."""

import re

from storesift.functions.markup import attribute, each, html, record, text, texts

STORE_HOST = "store.shop.example"
REVIEW_HOST = "hub.example"

PAGE_KINDS = ("landing", "probe", "search", "game", "review")

# Every run starts at the landing page, which provides the run's search token.
LANDING_URL = f"https://{STORE_HOST}/search/?category1=998&ndl=1&ignore_preferences=1&cc=us&l=english"

# URL templates. Values are interpolated unescaped to match what the fetcher sends.
# SEARCH_URL takes start, count and token; REVIEWS_URL (first page) takes game id, token and language.
SEARCH_URL = (
    f"https://{STORE_HOST}/search/results/?query&start=%s&count=%s&category1=998&ndl=1"
    "&ignore_preferences=1&sort_by=_ASC&snr=%s&infinite=1&l=english&cc=us"
)
REVIEWS_URL = (
    f"https://{REVIEW_HOST}/app/%s/reviews/?snr=%s&filterLanguage=%s&l=english"
)

# Query parameter overrides for every game URL, so all pages use the same currency and language.
GAME_URL_PARAMS = {
    "cc": "us",
    "l": "english",
    "category1": "998",
    "ndl": "1",
    "ignore_preferences": "1",
}

# When a game's id changes, its review URL redirects to the new id's home page, which has no reviews.
MOVED_GAME_LOCATION = rf"{re.escape(REVIEW_HOST)}/app/([0-9]+)/?\z"
MOVED_GAME_SUFFIX = "/reviews/?filterLanguage=all&l=english"

# URL paths for search results, any page of a game, and a game's first review page.
SEARCH_PATH = "/search/results/"
GAME_PATH = r"^/app/([0-9]+)/"
FIRST_REVIEW_PATH = r"^/app/[0-9]+/reviews/\z"

# Fields to extract from the site's pages.
SEARCH_TOKEN = attribute("#hidden_searchform_elements #search_snr_value", "value")

LINKS = each("a", attribute("", "href"))

GAME_ID = attribute("[data-appid]", "data-appid")
GAME = record(
    app_id=GAME_ID,
    img_href=attribute("#gameHeaderImageCtn img", "src"),
    title=text("#appHubAppName"),
    about=html("#game_highlights .game_description_snippet"),
    description=html("#game_area_description"),
    date_release=text("#game_highlights .release_date .date"),
    products=html("#game_area_purchase"),
    rating=attribute(
        "#userReviews .user_reviews_summary_row:last-child", "data-tooltip-html"
    ),
    developer=html("#game_highlights .dev_row .summary#developers_list"),
    publisher=html("#game_highlights .dev_row .summary:not(#developers_list)"),
    tags=texts("#glanceCtnResponsiveRight a.app_tag"),
)

CARD_CLASS = "apphub_Card"
_AUTHOR = ".apphub_CardContentAuthorBlock .apphub_friend_block_container"
CARD = record(
    found_helpful=html("div.found_helpful"),
    title=text(".vote_header .title"),
    hours=text(".vote_header .hours"),
    content=html(".apphub_CardTextContent"),
    user_href=attribute(f"{_AUTHOR} a", "href"),
    products_in_account=text(
        f"{_AUTHOR} .apphub_friend_block .apphub_CardContentMoreLink"
    ),
    miniprofile=attribute(f"{_AUTHOR} .apphub_friend_block", "data-miniprofile"),
)
CARDS = each(f".{CARD_CLASS}", CARD)

_PAGING_FORM = "form[id*='MoreContentForm']"
PAGING = record(
    action=attribute(_PAGING_FORM, "action"),
    inputs=each(
        f"{_PAGING_FORM} input",
        record(name=attribute("", "name"), value=attribute("", "value")),
    ),
)

GAME_FIELDS = tuple(GAME.data_type.names)
CARD_FIELDS = tuple(CARD.data_type.names)
