"""Tests for the ML jobs: valid ranked output, held-out accuracy and no data leakage."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from storesift.models import content, neighbours, tagging, verdicts
from storesift.plans.recommendations import (
    recommend_collaborative,
    recommend_hybrid,
    recommend_new_games,
)
from storesift.plans.text_models import game_tag_model, review_verdict_model
from storesift.sources.snapshots import read_snapshot
from tests.support.feeds_by_hand import FeedsByHand, tag_set, parse_recommendation
from tests.support.tables import (
    assert_rows,
    make_game,
    group_rows,
    make_review,
    write_tables,
)


def collect_validated_lists(df):
    """Collect the ranked list for each key, validating ranks, scores and item uniqueness."""
    ranked_lists = {}
    for key, rows in group_rows(sorted(df.collect()), lambda row: row[0]).items():
        _, ranks, ranked_lists[key], scores = zip(*rows)
        assert list(ranks) == list(range(1, len(set(ranked_lists[key])) + 1))
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
    return ranked_lists


def write_modified_feeds(output_dir, feeds, alter_game=dict, alter_review=dict):
    return write_tables(
        output_dir,
        game_feed=map(alter_game, feeds.games.values()),
        review_feed=map(alter_review, feeds.reviews),
    )


def is_test_item(row):
    return row.item_id % 5 == 0


@pytest.mark.parametrize("job", [recommend_collaborative, recommend_hybrid])
def test_every_user_gets_full_list_of_unseen_games(spark, data_dir, job):
    feeds = FeedsByHand(data_dir)
    held_out = feeds.hidden_likes()
    candidates = set(dict(feeds.ranking())) | set(
        feeds.games if job is recommend_hybrid else []
    )

    recs = collect_validated_lists(job(spark, data_dir))

    assert recs.keys() <= feeds.likes_by.keys()
    for user in feeds.likes_by:
        held_out_game = held_out.get(user)
        unseen = {
            g for g in candidates if (g, user) not in feeds.copies or g == held_out_game
        }
        recommended = set(recs.get(user, []))
        assert recommended <= unseen and len(recommended) == min(10, len(unseen))


def test_collaborative_model_recalls_held_out_long_tail_likes(
    spark, sample_dir, tmp_path
):
    feeds = FeedsByHand(sample_dir("sf0.01"))
    held_out = feeds.hidden_likes()
    ranking = feeds.ranking()

    recs = collect_validated_lists(
        recommend_collaborative(spark, sample_dir("sf0.01"), tmp_path)
    )

    hits = {user: app_id in recs[user] for user, app_id in held_out.items()}
    tail_hits = [
        hits[user] for user in held_out if held_out[user] not in dict(ranking[:20])
    ]
    assert np.mean(tail_hits) >= 4 * 10 / len(ranking)
    report = read_snapshot(spark, f"{tmp_path}/collaborative/report").first()
    assert (report.hidden_likes, report.hits) == (len(hits), sum(hits.values()))


def test_hybrid_model_beats_popularity_baseline(spark, sample_dir, tmp_path):
    feeds = FeedsByHand(sample_dir("sf0.01"))
    baseline = sum(hit for *_, hit in feeds.recommend_popular())

    recs = collect_validated_lists(
        recommend_hybrid(spark, sample_dir("sf0.01"), tmp_path)
    )

    hits = sum(app_id in recs[user] for user, app_id in feeds.hidden_likes().items())
    assert hits >= 1.5 * baseline
    report_df = read_snapshot(spark, f"{tmp_path}/hybrid/report")
    assert_rows(
        report_df.select("model", "hits"), [("hybrid", hits), ("popular", baseline)]
    )


def test_hybrid_model_recommends_cold_start_games(spark, tmp_path):
    games = [
        make_game(1, "known", tags=["Quest"]),
        make_game(2, "alike", tags=["Quest"]),
        make_game(3, "a bare one"),
    ]
    input_dir = write_tables(
        tmp_path, game_feed=games, review_feed=[make_review(1, "known", "x")]
    )
    assert collect_validated_lists(recommend_hybrid(spark, input_dir)) == {
        "x": ("alike", "a bare one")
    }


def test_unreviewed_exact_tag_match_outranks_popular_partial_matches(spark, tmp_path):
    tags = ["Quest", "Space", "Cards"]
    games = [
        make_game(n, f"favourite{n}", tags=[tags[n % 3], f"own{n}"]) for n in range(90)
    ]
    games += [
        make_game(100, "known", tags=tags),
        make_game(101, "unreviewed", tags=tags),
    ]
    likes = [make_review(n, f"favourite{n % 90}", f"fan{n}") for n in range(450)]
    likes.append(make_review(999, "known", "x"))
    input_dir = write_tables(tmp_path, game_feed=games, review_feed=likes)

    assert (
        collect_validated_lists(recommend_hybrid(spark, input_dir))["x"][0]
        == "unreviewed"
    )


def test_weak_similarities_accumulate_across_likes(spark, tmp_path):
    """Each of the three liked games has 25 neighbours more similar than their common one."""
    co_likes = [(f"liked{n}", f"close{n}.{m}") for n in range(3) for m in range(25)] * 3
    co_likes += [(f"liked{n}", "common") for n in range(3)] * 2
    likes = [
        (app_id, f"fan{user}") for user, pair in enumerate(co_likes) for app_id in pair
    ]
    likes += [(app_id, "x") for app_id in ("liked0", "liked1", "liked2", "zz hidden")]
    input_dir = write_tables(
        tmp_path, review_feed=[make_review(n, *like) for n, like in enumerate(likes)]
    )

    assert (
        collect_validated_lists(recommend_collaborative(spark, input_dir))["x"][0]
        == "common"
    )


@pytest.mark.parametrize("job", [recommend_collaborative, recommend_hybrid])
def test_users_are_weighted_equally_regardless_of_like_count(spark, tmp_path, job):
    rng = random.Random(1)
    like_counts = [255, 256, 257, 258, 300, *[2, 5, 20] * 10]
    like_matrix = np.zeros((len(like_counts), 500))
    for user, like_count in enumerate(like_counts):
        like_matrix[user, rng.sample(range(500), like_count)] = 1
    likes = [(str(app_id), str(user)) for user, app_id in np.argwhere(like_matrix)]
    likes += [("zz hidden", str(user)) for user in range(len(like_counts))]
    reviews = [make_review(n, *like) for n, like in enumerate(likes)]
    input_dir = write_tables(
        tmp_path, game_feed=[make_game(1, "0")], review_feed=reviews
    )

    recs = group_rows(
        sorted(job(spark, input_dir).collect()), lambda row: int(row.miniprofile)
    )

    cooccurrence = like_matrix.T @ like_matrix
    support = like_matrix.sum(axis=0)
    if job is recommend_collaborative:
        similarities = cooccurrence / np.maximum(
            support[:, None] + support - cooccurrence, 1
        )
        popularity_weight = 1e-4
    else:
        similarities = 0.4 * (cooccurrence - 1) / (support[:, None] + 10)
        popularity_weight = 1
    scores = like_matrix @ np.where(cooccurrence >= 2, similarities, 0)
    scores += np.outer(
        np.add(like_counts, 1), popularity_weight * support / support.sum()
    )
    for user, expected in enumerate(np.where(like_matrix, -1, scores)):
        actual = pytest.approx([row.score for row in recs[user]], abs=1e-8)
        assert sorted(expected, reverse=True)[:10] == actual
        assert [expected[int(row.app_id)] for row in recs[user]] == actual


@pytest.mark.parametrize("size", [256, 257, 2_000])
def test_games_liked_by_same_two_users_have_similarity_one(spark, size):
    likes = [(str(n), user) for n in range(size) for user in "ab"]

    model = neighbours.build_collaborative_model(
        spark.createDataFrame(likes, ["app_id", "miniprofile"])
    )

    contributions_df = model.links.filter("app_id = '0'").join(
        model.lists.filter("other_app_id != '0'"), "list"
    )
    similarities_df = contributions_df.groupBy("other_app_id").agg(
        F.sum(F.col("factor") * F.col("weight"))
    )
    assert_rows(similarities_df, [(str(n), 1.0) for n in range(1, size)])
    assert size <= 256 or model.lists.count() == size


@pytest.mark.parametrize("job", [recommend_collaborative, recommend_hybrid])
def test_held_out_likes_do_not_leak_into_recommendations(spark, odd_dir, tmp_path, job):
    feeds = FeedsByHand(odd_dir)
    held_out = feeds.hidden_likes()

    def replace_held_out_like(row):
        return (
            row | {"app_id": "zzz"}
            if held_out.get(row.miniprofile) == row.app_id
            else row
        )

    modified_dir = write_modified_feeds(
        tmp_path, feeds, alter_review=replace_held_out_like
    )
    assert_rows(job(spark, modified_dir), job(spark, odd_dir).collect())


def test_new_games_are_recommended_to_every_user_who_likes_an_older_game(
    spark, data_dir
):
    feeds = FeedsByHand(data_dir)
    new_ids = {app_id for app_id, row in feeds.games.items() if is_test_item(row)}
    users = {
        like.miniprofile
        for like in feeds.likes
        if like.app_id in feeds.games.keys() - new_ids
    }

    recs = collect_validated_lists(recommend_new_games(spark, data_dir))

    assert recs.keys() == users
    assert all(
        set(games) <= new_ids and len(games) == min(5, len(new_ids))
        for games in recs.values()
    )


def test_new_game_recommendations_beat_random_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    feeds = FeedsByHand(sample_dir("sf0.01"))
    new_ids = {app_id for app_id, row in feeds.games.items() if is_test_item(row)}

    def dislike_new_games(row):
        return row | {"title": "Not Recommended"} if row.app_id in new_ids else row

    recs = collect_validated_lists(recommend_new_games(spark, sample_dir("sf0.01")))

    likes = [
        like
        for like in feeds.likes
        if like.app_id in new_ids and like.miniprofile in recs
    ]
    assert np.mean(
        [like.app_id in recs[like.miniprofile] for like in likes]
    ) >= 3 * 5 / len(new_ids)
    modified_dir = write_modified_feeds(tmp_path, feeds, alter_review=dislike_new_games)
    assert collect_validated_lists(recommend_new_games(spark, modified_dir)) == recs


@pytest.mark.parametrize("releases", [50, 2_000])
def test_new_game_with_identical_tags_ranks_first_at_any_catalogue_size(
    spark, tmp_path, releases
):
    tag_sets = random.Random(1).sample(
        [*combinations("abcdefghijklmnopqrst", 4)], releases
    )
    games = [make_game(5 * n, f"new{n}", tags=tags) for n, tags in enumerate(tag_sets)]
    games += [
        make_game(5 * n + 1, f"old{n}", tags=tags) for n, tags in enumerate(tag_sets)
    ]
    likes = [make_review(n, f"old{n}", str(n)) for n in range(releases)]
    input_dir = write_tables(tmp_path, game_feed=games, review_feed=likes)

    recs = collect_validated_lists(recommend_new_games(spark, input_dir))

    assert all(recs[str(n)][0] == f"new{n}" for n in range(releases))


def test_content_model_includes_every_new_game_with_a_frequent_tag(spark):
    games_df = spark.range(1_000).select(F.col("id").cast("string").alias("app_id"))
    games_df = games_df.withColumns({"tags": F.lit(["Crowded"]), "appeal": F.lit(1)})
    is_new = F.col("app_id").cast("int") < 100

    model = content.build_tag_model(games_df.filter(~is_new), games_df.filter(is_new))

    assert model.lists.select("other_app_id").distinct().count() == 100
    assert model.links.select("app_id").distinct().count() == 900


def test_verdict_model_scores_exactly_the_test_and_unlabelled_reviews(spark, data_dir):
    reviews = FeedsByHand(data_dir).reviews

    scores_df = review_verdict_model(spark, data_dir)

    expected = [
        (r.item_id, parse_recommendation(r))
        for r in reviews
        if parse_recommendation(r) is None or is_test_item(r)
    ]
    assert_rows(
        scores_df.filter("probability BETWEEN 0 AND 1").drop("probability"), expected
    )


def test_verdict_model_meets_auc_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    def mask_title(row):
        return row | {"title": None} if is_test_item(row) else row

    rows = review_verdict_model(spark, sample_dir("sf0.01"), tmp_path).collect()

    positive_scores = [row.probability for row in rows if row.label is True]
    negative_scores = [row.probability for row in rows if row.label is False]
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc >= 0.8
    report = read_snapshot(spark, f"{tmp_path}/verdicts/report").first()
    assert report.area_under_roc == pytest.approx(auc, abs=0.01)

    saved_model = PipelineModel.load(f"{tmp_path}/verdicts/model/v000000")
    assert (
        0
        < verdicts.score(saved_model, spark.sql("SELECT '' AS text"))
        .first()
        .probability
        < 1
    )

    feeds = FeedsByHand(sample_dir("sf0.01"))
    masked_dir = write_modified_feeds(
        tmp_path / "blind", feeds, alter_review=mask_title
    )
    masked_scores_df = review_verdict_model(spark, masked_dir)
    assert_rows(
        masked_scores_df.drop("label"), [(row.item_id, row.probability) for row in rows]
    )


def test_tag_model_predicts_training_tags_for_test_and_untagged_games(spark, data_dir):
    games = FeedsByHand(data_dir).games.values()
    training_tags = {
        tag for row in games if not is_test_item(row) for tag in tag_set(row)
    }

    predictions = collect_validated_lists(game_tag_model(spark, data_dir))

    assert predictions.keys() == {
        row.app_id for row in games if is_test_item(row) or not tag_set(row)
    }
    assert all(
        set(tags) <= training_tags and len(tags) == 5 for tags in predictions.values()
    )


def test_tag_model_beats_frequency_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    feeds = FeedsByHand(sample_dir("sf0.01"))
    training_games = [row for row in feeds.games.values() if not is_test_item(row)]
    tag_counts = Counter(tag for row in training_games for tag in tag_set(row))
    top_tags = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))[:5]

    def mask_tags(row):
        return row | {"tags": []} if is_test_item(row) else row

    predictions = collect_validated_lists(
        game_tag_model(spark, sample_dir("sf0.01"), tmp_path)
    )

    true_tags = {app_id: set(tag_set(feeds.games[app_id])) for app_id in predictions}
    num_correct = sum(
        len(true_tags[app_id].intersection(tags))
        for app_id, tags in predictions.items()
    )
    assert num_correct >= 2 * sum(
        len(tags.intersection(top_tags)) for tags in true_tags.values()
    )
    assert (
        read_snapshot(spark, f"{tmp_path}/tagging/report").first().correct
        == num_correct
    )
    masked_dir = write_modified_feeds(tmp_path / "blind", feeds, alter_game=mask_tags)
    assert collect_validated_lists(game_tag_model(spark, masked_dir)) == predictions


def test_tag_model_retains_all_tags_associated_with_a_word(spark):
    tags = [f"tag{n}" for n in range(30)]
    games = [("a", ["word"], tags), ("b", ["other"], ["rare"])]
    training_df = spark.createDataFrame(games, ["app_id", "words", "tags"])

    model = tagging.train(training_df, tagging.compute_tag_priors(training_df))

    assert_rows(model.filter("word = 'word'").select("tag"), [(tag,) for tag in tags])
