"""Jobs that train text models to predict missing review verdicts and game tags."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storesift.catalogue.games import get_latest_games, clean_tags
from storesift.catalogue.reviews import (
    REVIEW_TEXT,
    get_latest_reviews,
    parse_recommendation,
)
from storesift.functions import markup
from storesift.models import tagging, verdicts
from storesift.sources.folders import version_parts
from storesift.sources.scratch import checkpoint, resolve_output_folder, stage
from storesift.sources.snapshots import write_snapshot
from storesift.sources.tables import read_table

_TEST_SPLIT_MODULUS = 5


def is_test_item() -> Column:
    """Return whether a feed row belongs to the 20% test split held out from training."""
    return F.col("item_id") % _TEST_SPLIT_MODULUS == 0


def review_verdict_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each test or unlabelled review is positive.

    The model is trained on the text of all other reviews. Writes `model`, `scores` and
    `report` under `verdicts`.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/verdicts"
    feed = read_table(spark, data_dir, "review_feed")
    text = F.coalesce(markup.read("content", REVIEW_TEXT), F.lit(""))
    latest_reviews = get_latest_reviews(
        feed, "item_id", "content", label=parse_recommendation()
    )
    reviews = checkpoint(latest_reviews.select("item_id", "label", text.alias("text")))
    should_score = F.col("label").isNull() | is_test_item()

    model = verdicts.train(reviews.filter(~should_score))
    with version_parts(spark, f"{folder}/model").publish() as pending_path:
        model.save(pending_path)
    scores = verdicts.score(model, reviews.filter(should_score)).drop("text")
    scores = write_snapshot(scores, f"{folder}/scores")
    write_snapshot(verdicts.evaluate(scores), f"{folder}/report")
    return scores


def game_tag_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Suggest tags for the untagged games and the test games, based on their descriptions.

    The model is trained on all other games. Writes `model`, `suggestions` and `report` under
    `tagging`.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/tagging"
    feed = read_table(spark, data_dir, "game_feed")
    games = stage(
        get_latest_games(feed, "item_id", "about", "description", "tags").select(
            "app_id",
            "item_id",
            clean_tags().alias("tags"),
            tagging.extract_page_words().alias("words"),
        )
    )
    should_score = (F.size("tags") == 0) | is_test_item()
    training_df = games.filter(~should_score)
    scoring_df = games.filter(should_score)

    tag_priors = tagging.compute_tag_priors(training_df)
    model = write_snapshot(tagging.train(training_df, tag_priors), f"{folder}/model")
    suggestions = tagging.suggest_tags(
        scoring_df.drop("tags"), model, tag_priors, count
    )
    suggestions = write_snapshot(suggestions, f"{folder}/suggestions")
    write_snapshot(
        tagging.compute_precision(suggestions, scoring_df), f"{folder}/report"
    )
    return suggestions
