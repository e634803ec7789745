"""A model that suggests tags from the words on a game's page.

The model is a table of word-tag weights. Each weight is the increase in the tag's
probability when the page contains the word, and a game's score for a tag is the sum of
the weights over its words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.functions import markup
from storesift.functions.basics import WORD
from storesift.operators.ballots import aggregate_top_items, vote
from storesift.operators.groups import join_lookup
from storesift.operators.rows import get_task_count

# Smoothing prior: added to each word's document frequency to downweight rare words.
PRIOR_GAMES = 5


def extract_page_words() -> Column:
    """Extract the distinct words from a game's `about` and `description`."""
    texts = (markup.plain_text(name) for name in ("about", "description"))
    return F.array_distinct(
        F.regexp_extract_all(F.lower(F.concat_ws(" ", *texts)), F.lit(WORD), 0)
    )


def compute_tag_priors(training: DataFrame) -> DataFrame:
    """Compute the `share` of training games that have each `tag`."""
    tags = training.select(F.explode("tags").alias("tag"))
    return tags.groupBy("tag").agg(
        (F.count("*") / max(training.count(), 1)).alias("share")
    )


def train(training: DataFrame, priors: DataFrame) -> DataFrame:
    """Learn the positive `weight` of `word`-`tag` pairs from games with `words` and `tags`."""
    repartitioned = training.repartition(get_task_count(training), "app_id")
    word_tags = repartitioned.select(F.explode("words").alias("word"), "tags")
    word_counts = word_tags.groupBy("word").agg(F.count("*").alias("games"))
    pairs = (
        word_tags.select("word", F.explode("tags").alias("tag"))
        .groupBy("word", "tag")
        .count()
    )
    counts = join_lookup(
        join_lookup(pairs, word_counts, ["word"], "inner"), priors, ["tag"], "inner"
    )
    excess_count = F.col("count") - F.col("games") * F.col("share")
    weight = excess_count / (F.col("games") + PRIOR_GAMES)
    return counts.select("word", "tag", weight.alias("weight")).filter("weight > 0")


def suggest_tags(
    games: DataFrame, model: DataFrame, priors: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` tags for each game's `words`, backfilled with the most common tags."""
    most_common = priors.orderBy(F.desc("share"), "tag").take(count)
    prior_votes = F.zip_with(
        F.lit([row["tag"] for row in most_common]).cast("array<string>"),
        F.lit([row["share"] for row in most_common]).cast("array<double>"),
        vote,
    )
    lookup = model.groupBy("word").agg(
        F.collect_list(vote("tag", F.col("weight"))).alias("votes")
    )
    pages = games.select("app_id", "words", F.size("words").alias("size"))
    word_lists = join_lookup(
        pages.withColumn("word", F.explode("words")), lookup, ["word"], "inner"
    )
    prior_lists = pages.select("app_id", "size", prior_votes.alias("votes"))
    vote_lists = prior_lists.union(word_lists.select(*prior_lists.columns))
    return aggregate_top_items(
        vote_lists, "app_id", count, size="size"
    ).withColumnRenamed("item", "tag")


def compute_precision(suggestions: DataFrame, games: DataFrame) -> DataFrame:
    """Return one row with the precision of the suggestions for games that already have tags."""
    labelled = suggestions.join(games.filter("size(tags) > 0"), "app_id")
    correct = F.count_if(F.array_contains("tags", F.col("tag")))
    return labelled.agg(
        F.count("*").alias("suggestions"),
        correct.alias("correct"),
        F.try_divide(correct, F.count("*")).alias("precision"),
    )
