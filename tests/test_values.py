"""Fuzz number, price and date parsing against a Python reference, using synthetic corrupt text."""

import random

from storesift.plans.games import game_offers, games_typed
from tests.support.feeds_by_hand import FeedsByHand
from tests.support.tables import assert_rows, make_game, write_tables

NUMBERS = [
    "0",
    "7",
    "007",
    "100",
    "101",
    "1,234",
    "1234",
    "999,999,999",
    "1,234,567,890",
]
DATES = [
    "Mar 5, 2021",
    "05 Mar, 2021",
    "Feb 29, 2023",
    "Feb 29",
    "Dec 31",
    "Oct 10, 1582",
]
CORRUPTION_TOKENS = [*"0019,. \n\t-+e٣ ", *[""] * 12]


def generate_corrupted_text(rng, *templates):
    text = rng.choice(templates).format(*rng.choices(NUMBERS, k=2))
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(CORRUPTION_TOKENS)
        + text[position + (rng.random() < 0.2) :]
    )


def test_game_value_parsing_matches_reference_on_fuzzed_input(spark, tmp_path):
    rng = random.Random(1)
    games = [
        make_game(
            item_id,
            str(item_id),
            date_release=generate_corrupted_text(rng, *DATES),
            rating=generate_corrupted_text(rng, "{}% of {} player reviews."),
            products=f'<p class="offer"><i class="price">{generate_corrupted_text(rng, "${}.99", "Free")}',
        )
        for item_id in range(5_000)
    ]
    input_dir = write_tables(tmp_path, game_feed=games)

    assert_rows(games_typed(spark, input_dir), FeedsByHand(input_dir).games_typed())
    assert_rows(game_offers(spark, input_dir), FeedsByHand(input_dir).game_offers())
