"""Extract user likes and split them into training and held-out sets."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storesift.catalogue.reviews import (
    REVIEW_KEY,
    get_latest_reviews,
    parse_posted_date,
    parse_recommendation,
)
from storesift.operators.ballots import aggregate_top_items, exclude_item, vote
from storesift.operators.groups import join_lookup
from storesift.operators.ordered import with_index
from storesift.operators.rows import explode_range
from storesift.sources.scratch import checkpoint, stage

MIN_LIKES_TO_HOLD_OUT = 3

# The popularity ranking is joined to users in pages of this many games.
GAMES_PER_PAGE = 16
FRONT_PAGES = 64


def get_current_likes(feed: DataFrame) -> DataFrame:
    """Return the `app_id` and `miniprofile` of every review whose latest version is positive."""
    return (
        get_latest_reviews(feed, liked=parse_recommendation())
        .filter("liked")
        .drop("liked")
    )


@dataclass(frozen=True)
class HoldOutSplit:
    """The reviews of all users with at least one like, with each user's latest like held out.

    A like is held out only for users with at least three. `reviews` has the review key, `liked`,
    `held_out` and `own_reviews`, the user's review count excluding the held-out one. Games in
    `catalogue` can be recommended even if they have no likes yet.
    """

    reviews: DataFrame
    catalogue: DataFrame | None

    @classmethod
    def of(cls, feed: DataFrame, catalogue: DataFrame | None = None) -> Self:
        """Build a split from the latest version of each review in a feed."""
        reviews = checkpoint(
            get_latest_reviews(
                feed, liked=parse_recommendation(), posted_on=parse_posted_date()
            )
        )
        user_stats = reviews.groupBy("miniprofile").agg(
            F.count("*").alias("reviews"),
            F.count_if("liked").alias("likes"),
            F.max(F.when(F.col("liked"), F.struct("posted_on", "app_id"))).alias(
                "last"
            ),
        )
        has_holdout = F.col("likes") >= MIN_LIKES_TO_HOLD_OUT
        split = join_lookup(
            reviews, user_stats.filter("likes > 0"), ["miniprofile"], "inner"
        ).select(
            *REVIEW_KEY,
            "liked",
            (has_holdout & (F.col("app_id") == F.col("last.app_id"))).alias("held_out"),
            (F.col("reviews") - has_holdout.cast("int")).alias("own_reviews"),
        )
        return cls(stage(split), catalogue)

    @property
    def training(self) -> DataFrame:
        """The likes used for training."""
        return self.reviews.filter("liked AND NOT held_out").drop("liked", "held_out")

    @property
    def held_out(self) -> DataFrame:
        """The likes held out for evaluation."""
        return self.reviews.filter("held_out").select(*REVIEW_KEY)

    @cached_property
    def ranking(self) -> DataFrame:
        """The games with their number of training `likes` and zero-based popularity `rank`."""
        game_rows = self.training
        if self.catalogue is not None:
            game_rows = game_rows.unionByName(self.catalogue, allowMissingColumns=True)
        games = game_rows.groupBy("app_id").agg(F.count("miniprofile").alias("likes"))
        return with_index(games, [F.desc("likes"), "app_id"], "rank")

    def most_popular(self, count: int) -> DataFrame:
        """Return the `count` most liked unseen games for each user, with their `likes`.

        Games that the user has reviewed are excluded, except for the held-out one.
        """
        exclusions = self.reviews.filter("NOT held_out").select(
            "miniprofile", "own_reviews", F.array(exclude_item("app_id")).alias("votes")
        )
        vote_lists = exclusions.union(self._popularity_ballots(count))
        top_items = aggregate_top_items(
            vote_lists, "miniprofile", count, size="own_reviews"
        )
        liked = top_items.withColumn("likes", F.round("score").cast("bigint")).filter(
            "likes > 0"
        )
        return liked.withColumnRenamed("item", "app_id")

    def _popularity_ballots(self, count: int) -> DataFrame:
        """Return enough pages of `ranking` per user to cover `count` unseen games."""
        page = F.floor(F.col("rank") / GAMES_PER_PAGE).alias("page")
        games = F.collect_list(F.struct("app_id", "likes")).alias("games")
        pages = self.ranking.groupBy(page).agg(games)
        users = self.reviews.select("miniprofile", "own_reviews").distinct()
        num_pages = F.ceil((F.col("own_reviews") + count) / GAMES_PER_PAGE)
        user_pages = explode_range(
            users.withColumn("pages", num_pages), "pages", "page"
        )

        # Broadcast the first pages, which are hot keys. Few users need the later pages.
        is_hot = F.col("page") < FRONT_PAGES
        hot_rows = user_pages.filter(is_hot).join(
            F.broadcast(pages.filter(is_hot)), "page"
        )
        cold_rows = join_lookup(user_pages.filter(~is_hot), pages, ["page"], "inner")
        votes = F.transform("games", lambda game: vote(game["app_id"], game["likes"]))
        return hot_rows.unionByName(cold_rows).select(
            "miniprofile", "own_reviews", votes.alias("votes")
        )


def compute_hit_rate(
    model_name: str, recommendations: DataFrame, held_out: DataFrame
) -> DataFrame:
    """Return one row with the count and fraction of held-out likes recommended to their user."""
    recommended = recommendations.select(*REVIEW_KEY, "place")
    return held_out.join(recommended, list(REVIEW_KEY), "left").agg(
        F.lit(model_name).alias("model"),
        F.count("*").alias("hidden_likes"),
        F.count("place").alias("hits"),
        F.try_divide(F.count("place"), F.count("*")).alias("hit_rate"),
    )
