"""Pure-Python reference implementations of the feed jobs, used to verify the Spark jobs.

Each method named after a job produces that job's expected rows.
"""

import math
import re
import unicodedata
from collections import Counter
from datetime import datetime
from itertools import combinations, groupby, islice, pairwise, permutations
from statistics import median

from tests.support.crawl_by_hand import (
    CrawlByHand,
    cards,
    game_fields,
    parse_json_object,
)
from tests.support.plain_html import first, parse
from tests.support.plain_urls import trim
from tests.support.tables import Record, group_rows, load

GAME_FIELDS = list(game_fields(""))
REVIEW_FIELDS = ["app_id", *cards('<p class="apphub_Card">')[0]]


def parse_number(text):
    digits = text.replace(",", "")
    has_valid_grouping = "," not in text or re.fullmatch(
        r"[0-9]{1,3}(,[0-9]{3})+", text
    )
    return (
        int(digits)
        if has_valid_grouping and re.fullmatch("[0-9]{1,9}", digits)
        else None
    )


def date(text, pattern=r"[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}", date_format="%b %d, %Y"):
    try:
        return (
            datetime.strptime(text, date_format).date()
            if re.fullmatch(pattern, text)
            else None
        )
    except ValueError:
        return None


def parse_price_cents(text):
    match = re.fullmatch(r"\$([0-9,]+)\.([0-9]{2})", text or "")
    if match and parse_number(match[1]) is not None:
        return parse_number(match[1]) * 100 + int(match[2])
    return 0 if text == "Free" else None


def rating(game):
    match = re.match("([0-9,]+)% of ([0-9,]+) player reviews", trim(game.rating or ""))
    values = (parse_number(match[1]), parse_number(match[2])) if match else (None, None)
    return values if None not in values and values[0] <= 100 else (None, None)


def tag_set(game):
    return list(dict.fromkeys(filter(None, map(trim, game.tags))))


def parse_recommendation(review):
    return {"Recommended": True, "Not Recommended": False}.get(trim(review.title))


def hours(review):
    match = re.fullmatch(r"([0-9,]+)(\.[0-9]+)? hours played", trim(review.hours or ""))
    if match and parse_number(match[1]) is not None:
        return float(f"{parse_number(match[1])}{match[2] or ''}")
    return None


def products(review):
    match = re.fullmatch(
        "([0-9,]+) products? owned", trim(review.products_in_account or "")
    )
    return match and parse_number(match[1])


def parse_vote_count(review, vote_type):
    if review.found_helpful is None:
        return None
    before, *after = re.split(
        f" readers? found it {vote_type}", parse(review.found_helpful).plain()
    )
    return parse_number(before.split(" ")[-1]) if after else 0


def parse_posted_date(review):
    text = parse(review.content).first_plain(".date_posted") or ""
    date_text = text.removeprefix("Written ") if text.startswith("Written ") else ""
    return date(date_text) or date(f"{date_text}, {review.scraped_at.year}")


def drop_nulls(values):
    return [value for value in values if value is not None]


def get_column_values(row, columns):
    return tuple(row[column] for column in columns)


def count_recommendations(reviews):
    recommendations = [parse_recommendation(review) for review in reviews]
    return (
        len(recommendations),
        recommendations.count(True),
        recommendations.count(False),
    )


def validate_line(line):
    """Return a feed line's rejection reason (None if it is valid) and its field values."""
    field_names = {"games": GAME_FIELDS, "reviews": REVIEW_FIELDS}.get(line.feed)
    record = parse_json_object(line.raw_line)
    if not field_names:
        return "unknown_feed", None
    if record is None:
        return "not_an_object" if trim(line.raw_line) else "blank", None
    fields = {name: record.get(name) for name in field_names}
    tags = fields.pop("tags", None)
    has_valid_tags = tags is None or (
        type(tags) is list and all(type(tag) is str for tag in tags)
    )
    if not has_valid_tags or not all(
        type(value) is str for value in drop_nulls(fields.values())
    ):
        return "wrong_type", None
    if line.feed == "reviews":
        return None, [*fields.values()]
    return None if fields["app_id"] else "no_app_id", [*fields.values(), tags or []]


def merge_records(existing, incoming):
    """Upsert incoming records into existing ones. Both map a key to (fields, seen_at)."""
    for key in existing.keys() | incoming.keys():
        old, new = existing.get(key), incoming.get(key)
        if old and (not new or new[1] < old[1]):
            yield *old[0], old[1], "kept"
        elif old:
            yield *new[0], new[1], "confirmed" if new[0] == old[0] else "updated"
        else:
            yield *new[0], new[1], "inserted"


class FeedsByHand:
    def __init__(self, data_dir):
        def load_sorted(table):
            return sorted(
                load(data_dir, table), key=lambda row: (row.scraped_at, row.item_id)
            )

        self.crawl = CrawlByHand(data_dir)
        self.lines = load(data_dir, "feed_lines")
        self.game_rows = load_sorted("game_feed")
        self.review_rows = load_sorted("review_feed")
        self.games = {game.app_id: game for game in self.game_rows}
        keyed_reviews = [
            r for r in self.review_rows if None not in (r.app_id, r.miniprofile)
        ]
        self.copies = group_rows(keyed_reviews, lambda r: (r.app_id, r.miniprofile))
        self.reviews = [
            r for r in keyed_reviews if self.copies[r.app_id, r.miniprofile][-1] is r
        ]
        self.reviews_of = group_rows(self.reviews, lambda r: r.app_id)
        self.likes = [review for review in self.reviews if parse_recommendation(review)]
        self.likes_by = group_rows(self.likes, lambda r: r.miniprofile)

    def hidden_likes(self):
        """Return the held-out game for each user with at least three likes."""
        return {
            user_id: max(
                (parse_posted_date(like) or datetime.min.date(), like.app_id)
                for like in likes
            )[1]
            for user_id, likes in self.likes_by.items()
            if len(likes) >= 3
        }

    def ranking(self):
        """Return (app_id, like count) pairs for the training set, most liked first."""
        holdout = self.hidden_likes()
        counts = Counter(
            r.app_id for r in self.likes if holdout.get(r.miniprofile) != r.app_id
        )
        return sorted(counts.items(), key=lambda item: (-item[1], item[0]))

    def _sightings(self):
        snapshots = {(game.app_id, game.scraped_at): game for game in self.game_rows}
        return group_rows(snapshots.values(), lambda game: game.app_id).values()

    def _loaded(self, feed):
        validated = (
            (line, *validate_line(line)) for line in self.lines if line.feed == feed
        )
        return [
            (line.line_id, *fields) for line, reason, fields in validated if not reason
        ]

    def games_feed_append(self):
        new_games = [
            g
            for c, g in self.crawl.named_games()
            if self.crawl.jobs.get(c.run_id) == "games"
        ]
        return [
            get_column_values(game, GAME_FIELDS) for game in self.game_rows + new_games
        ]

    def reviews_feed_append(self):
        new_reviews = [row[3:] for row in self.crawl.extract_reviews()]
        return [
            get_column_values(review, REVIEW_FIELDS) for review in self.review_rows
        ] + new_reviews

    def games_feed_load(self):
        return self._loaded("games")

    def reviews_feed_load(self):
        return self._loaded("reviews")

    def feed_quarantine(self):
        for line in self.lines:
            if reason := validate_line(line)[0]:
                yield line.line_id, line.feed, reason, line.raw_line

    def games_upsert(self):
        existing = {
            g.app_id: (get_column_values(g, GAME_FIELDS), g.scraped_at)
            for g in self.game_rows
        }
        incoming = {
            g.app_id: (tuple(g.values()), c.fetched_at)
            for c, g in self.crawl.named_games()
        }
        return merge_records(existing, incoming)

    def reviews_upsert(self):
        def index_by_key(reviews):
            return {
                (r.app_id, r.miniprofile): (
                    get_column_values(r, REVIEW_FIELDS),
                    r.scraped_at,
                )
                for r in reviews
                if None not in (r.app_id, r.miniprofile)
            }

        incoming = [
            Record(card, app_id=self.crawl.context(c).app_id, scraped_at=c.fetched_at)
            for c in self.crawl.good("review")
            for card in cards(c.body)
        ]
        return merge_records(index_by_key(self.reviews), index_by_key(incoming))

    def reviews_feed_compact(self):
        null_key_groups = [
            [r] for r in self.review_rows if None in (r.app_id, r.miniprofile)
        ]
        for snapshots in [*self.copies.values(), *null_key_groups]:
            latest = get_column_values(
                snapshots[-1], ["item_id", "scraped_at", *REVIEW_FIELDS]
            )
            yield *latest, snapshots[0].scraped_at, len(snapshots)

    def game_history(self):
        for snapshots in self._sightings():
            runs = groupby(snapshots, lambda game: get_column_values(game, GAME_FIELDS))
            versions = [
                (fields, [game.scraped_at for game in group]) for fields, group in runs
            ]
            start_times = [times[0] for _, times in versions] + [None]
            for index, (fields, times) in enumerate(versions):
                yield *fields, index + 1, start_times[index], start_times[
                    index + 1
                ], len(times)

    def interactions_export(self):
        valid_reviews = [
            r
            for r in self.reviews
            if parse_recommendation(r) is not None and r.app_id in self.games
        ]
        user_index = {
            user_id: index
            for index, user_id in enumerate(
                sorted({r.miniprofile for r in valid_reviews})
            )
        }
        game_index = {
            app_id: index
            for index, app_id in enumerate(sorted({r.app_id for r in valid_reviews}))
        }
        for r in valid_reviews:
            yield user_index[r.miniprofile], game_index[
                r.app_id
            ], r.app_id, parse_recommendation(r), parse_posted_date(r)

    def feed_reconciliation(self):
        for app_id in self.games.keys() | self.reviews_of.keys():
            game = self.games.get(app_id)
            collected_count = len(self.reviews_of.get(app_id, []))
            match_status = (
                "reviews_only"
                if not game
                else "both" if collected_count else "game_only"
            )
            advertised_count = game and rating(game)[1]
            coverage = collected_count / advertised_count if advertised_count else None
            yield app_id, match_status, collected_count, advertised_count, coverage

    def merged_review_counts(self):
        group_ids = {
            app_id: group_id for app_id, group_id, *_ in self.crawl.app_id_aliases()
        }
        latest = {
            (group_ids.get(r.app_id, r.app_id), r.miniprofile): r for r in self.reviews
        }
        for group_id, keys in group_rows(latest, lambda key: key[0]).items():
            yield group_id, *count_recommendations(map(latest.get, keys))

    def offer_price_changes(self):
        for snapshots in self._sightings():
            last_seen = {}
            for game in snapshots:
                offers = parse(game.products).select(".offer")
                offers_by_id = group_rows(
                    offers, lambda offer: offer.attributes.get("data-offer")
                )
                for offer_id, (offer, *_) in offers_by_id.items():
                    price = parse_price_cents(offer.first_plain(".price"))
                    if offer_id and price is not None:
                        prev_scraped_at, prev_price = last_seen.get(
                            offer_id, (None, price)
                        )
                        if price != prev_price:
                            yield game.app_id, offer_id, game.scraped_at, prev_scraped_at, price, prev_price
                        last_seen[offer_id] = game.scraped_at, price

    def review_verdict_changes(self):
        for key, snapshots in self.copies.items():
            deduplicated = {snapshot.scraped_at: snapshot for snapshot in snapshots}
            for old, new in pairwise(
                r for r in deduplicated.values() if parse_recommendation(r) is not None
            ):
                if parse_recommendation(old) != parse_recommendation(new):
                    yield new.item_id, *key, new.scraped_at, old.scraped_at, parse_recommendation(
                        new
                    )

    def games_typed(self):
        for g in self.games.values():
            texts = trim(g.title), parse(g.about).plain(), parse(g.description).plain()
            date_text = trim(g.date_release or "")
            release_date = date(date_text) or date(
                date_text, "[0-9]{1,2} [A-Z][a-z]{2}, [0-9]{4}", "%d %b, %Y"
            )
            yield g.app_id, *(text or None for text in texts), release_date, *rating(g)

    def game_offers(self):
        for game in self.games.values():
            for offer_no, offer in enumerate(parse(game.products).select(".offer"), 1):
                price, old_price = (
                    parse_price_cents(offer.first_plain(css))
                    for css in (".price", ".old_price")
                )
                discount = (
                    (old_price - price) / old_price
                    if old_price and price is not None
                    else None
                )
                platforms = [platform.plain() for platform in offer.select(".platform")]
                id_and_name = offer.attributes.get("data-offer"), offer.first_plain(
                    "h2"
                )
                yield game.app_id, offer_no, *id_and_name, platforms, price, old_price, discount

    def game_credits(self):
        for game in self.games.values():
            for role in ("developer", "publisher"):
                names = dict.fromkeys(
                    link.plain() for link in parse(game[role]).select("a")
                )
                for position, name in enumerate(filter(None, names), 1):
                    yield game.app_id, role, name, position

    def game_tags(self):
        tag_counts = Counter(
            tag for game in self.games.values() for tag in tag_set(game)
        )
        for game in self.games.values():
            for position, tag in enumerate(tag_set(game), 1):
                yield game.app_id, tag, position, tag_counts[tag], math.log(
                    len(self.games) / tag_counts[tag]
                )

    def tag_cooccurrence(self):
        tag_lists = [sorted(tags) for tags in map(tag_set, self.games.values()) if tags]
        tag_counts = Counter(tag for tags in tag_lists for tag in tags)
        pair_counts = Counter(
            pair for tags in tag_lists for pair in combinations(tags, 2)
        )
        for (a, b), game_count in pair_counts.items():
            if game_count >= 2:
                yield a, b, game_count, game_count * len(tag_lists) / (
                    tag_counts[a] * tag_counts[b]
                )

    def reviews_typed(self):
        for r in self.review_rows:
            vote_counts = parse_vote_count(r, "helpful"), parse_vote_count(r, "funny")
            yield r.item_id, r.app_id, r.miniprofile, parse_recommendation(r), hours(
                r
            ), *vote_counts, parse_posted_date(r)

    def review_texts(self):
        for r in self.reviews:
            root = parse(r.content)
            text = root.plain(
                without=root.select(".date_posted") + root.select(".notice")
            )
            values = (
                text,
                root.first_plain(".notice"),
                len(text.split(" ")) if text else 0,
            )
            yield r.app_id, r.miniprofile, *(
                values if r.content is not None else [None] * 3
            )

    def game_review_keywords(self):
        term_freq = Counter()
        for app_id, _, text, *_ in self.review_texts():
            runs = groupby(
                text or "", lambda char: unicodedata.category(char)[0] in "LM"
            )
            term_freq.update(
                {(app_id, "".join(run).lower()) for is_word, run in runs if is_word}
            )
        game_count = len({app_id for app_id, _ in term_freq})
        doc_freq = Counter(word for _, word in term_freq)
        tfidf_rows = [
            (
                app_id,
                word,
                review_count,
                doc_freq[word],
                review_count * math.log(game_count / doc_freq[word]),
            )
            for (app_id, word), review_count in term_freq.items()
            if doc_freq[word] < game_count
        ]
        tfidf_rows.sort(key=lambda row: (-round(row[-1], 6), row[1]))
        for app_id, rows in group_rows(tfidf_rows, lambda row: row[0]).items():
            yield from (
                (app_id, rank, *row[1:]) for rank, row in enumerate(rows[:10], 1)
            )

    def reviewer_profiles(self):
        for user_id, reviews in group_rows(
            reversed(self.reviews), lambda r: r.miniprofile
        ).items():
            hours_played = drop_nulls(map(hours, reviews))
            hrefs = (r.user_href for r in reviews)
            product_counts = map(products, reviews)
            latest = first(drop_nulls(hrefs)), first(drop_nulls(product_counts))
            yield user_id, *count_recommendations(reviews), (
                sum(hours_played) if hours_played else None
            ), *latest

    def game_review_summary(self):
        for game in self.games.values():
            reviews = self.reviews_of.get(game.app_id, [])
            counts = count_recommendations(reviews)
            hours_played = drop_nulls(map(hours, reviews))
            positive_ratio = counts[1] / sum(counts[1:]) if sum(counts[1:]) else None
            yield game.app_id, trim(game.title), *counts, positive_ratio, (
                median(hours_played) if hours_played else None
            )

    def monthly_review_trend(self):
        for app_id, reviews in self.reviews_of.items():
            dated_reviews = [
                r
                for r in reviews
                if parse_recommendation(r) is not None and parse_posted_date(r)
            ]
            cumulative = []
            for month, group in sorted(
                group_rows(
                    dated_reviews, lambda r: parse_posted_date(r).replace(day=1)
                ).items()
            ):
                recommendations = [parse_recommendation(review) for review in group]
                cumulative += recommendations
                yield app_id, month, len(recommendations), sum(recommendations), len(
                    cumulative
                ), sum(cumulative) / len(cumulative)

    def top_helpful_reviews(self):
        helpful_reviews = [
            r
            for r in self.reviews
            if parse_recommendation(r) is not None and parse_vote_count(r, "helpful")
        ]
        helpful_reviews.sort(
            key=lambda r: (-parse_vote_count(r, "helpful"), r.miniprofile)
        )
        for key, reviews in group_rows(
            helpful_reviews, lambda r: (r.app_id, parse_recommendation(r))
        ).items():
            for rank, r in enumerate(reviews[:3], 1):
                yield *key, rank, r.miniprofile, r.item_id, parse_vote_count(
                    r, "helpful"
                )

    def co_recommended_games(self):
        like_counts = Counter(like.app_id for like in self.likes)
        games_per_user = (
            [like.app_id for like in likes] for likes in self.likes_by.values()
        )
        pair_counts = Counter(
            pair for games in games_per_user for pair in permutations(games, 2)
        )
        scored_pairs = [
            (-n / (like_counts[a] + like_counts[b] - n), b, a, n)
            for (a, b), n in pair_counts.items()
            if n >= 2
        ]
        for app_id, neighbours in group_rows(
            sorted(scored_pairs), lambda pair: pair[2]
        ).items():
            for rank, (neg_jaccard, other_app_id, _, count) in enumerate(
                neighbours[:10], 1
            ):
                yield app_id, rank, other_app_id, count, -neg_jaccard

    def recommend_popular(self):
        holdout = self.hidden_likes()
        ranking = self.ranking()
        for user_id in self.likes_by:
            holdout_app_id = holdout.get(user_id)
            candidates = (
                g
                for g in ranking
                if g[0] == holdout_app_id or (g[0], user_id) not in self.copies
            )
            for rank, (app_id, like_count) in enumerate(islice(candidates, 10), 1):
                yield user_id, rank, app_id, like_count, app_id == holdout_app_id

    def stream_review_tallies(self):
        for app_id, reviews in self.reviews_of.items():
            yield app_id, *count_recommendations(reviews), reviews[-1].scraped_at
