"""Content-based game similarity, which needs no reviews of the recommended games.

The weights are the probabilities of a two-step random walk from a game. The walk picks one of
the game's features, favouring rare ones, and then one of the games that have that feature.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.operators.groups import join_lookup


class ItemSimilarityModel(NamedTuple):
    """A directed game-to-game similarity matrix, stored as two factors to keep it sparse.

    `links` has `app_id`, `list` and `factor`; `lists` has `list`, `other_app_id` and `weight`.
    One game's similarity to another is the sum of factor times weight over the lists linking them.
    """

    links: DataFrame
    lists: DataFrame

    def times(self, factor: float) -> Self:
        """Return the model with all similarities scaled by `factor`."""
        return self._replace(
            links=self.links.withColumn("factor", F.col("factor") * factor)
        )

    def plus(self, other: Self) -> Self:
        """Return the sum of two models with disjoint list IDs."""
        return self._make(
            left.unionByName(right) for left, right in zip(self, other, strict=True)
        )


def build_tag_model(games: DataFrame, candidates: DataFrame) -> ItemSimilarityModel:
    """Link `games` to all `candidates` that share tags with them, weighted by candidate `appeal`.

    The features are a game's individual tags, its full tag set and each leave-one-out subset.
    The set features stay rare in a catalogue of any size and identify the closest matches.
    """
    games = _extract_tag_features(games)
    candidates = _extract_tag_features(candidates)
    feature_stats = candidates.groupBy("list").agg(
        F.pow(F.count("*"), -0.5).alias("rarity"),
        F.sum("appeal").alias("total_appeal"),
        F.when(F.count("*") == 1, F.min("app_id")).alias("only_game"),
    )
    game_features = join_lookup(
        games.select("app_id", "list"), feature_stats, ["list"], "inner"
    )
    game_features = game_features.filter(~F.equal_null("app_id", "only_game"))
    totals = game_features.groupBy("app_id").agg(F.sum("rarity").alias("total_rarity"))
    factor = (F.col("rarity") / F.col("total_rarity")).alias("factor")
    weight = (F.col("appeal") / F.col("total_appeal")).alias("weight")
    return ItemSimilarityModel(
        join_lookup(game_features, totals, ["app_id"], "inner").select(
            "app_id", "list", factor
        ),
        join_lookup(candidates, feature_stats, ["list"], "inner").select(
            "list", F.col("app_id").alias("other_app_id"), weight
        ),
    )


def list_id(namespace: str, *key: Column | str) -> Column:
    """Hash `key` into a list ID, using `namespace` to distinguish different kinds of list."""
    return F.xxhash64(F.lit(namespace), *key).alias("list")


def _extract_tag_features(games: DataFrame) -> DataFrame:
    """Return one row per game and feature (`list`). A tag set's ID is the XOR of its tag IDs."""
    hashes = F.transform("tags", lambda tag: list_id("tag", tag))
    set_hash = F.aggregate(
        "hashes", F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    leave_one_out = F.transform(
        "hashes", lambda tag_hash: tag_hash.bitwiseXOR(F.col("whole"))
    )
    features = F.array_distinct(F.concat("hashes", F.array("whole"), leave_one_out))
    return (
        games.withColumn("hashes", hashes)
        .withColumn("whole", set_hash)
        .withColumn("list", F.explode(F.array_remove(features, 0)))
        .drop("tags", "hashes", "whole")
    )
