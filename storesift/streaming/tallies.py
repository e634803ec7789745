"""Streaming job that incrementally maintains positive and negative review counts per game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storesift.catalogue.reviews import REVIEW_KEY, has_review_key, parse_recommendation
from storesift.operators.groups import latest_per_key
from storesift.sources.scratch import resolve_output_folder, stage, workspace
from storesift.sources.tables import stream_table
from storesift.streaming.runner import DEFAULT_TRIGGER, Pace, run_stream
from storesift.streaming.sinks import KeyedTable

_COUNT_COLUMNS = ("reviewers", "positive", "negative")
_REVIEW_COUNTS_SCHEMA = "app_id string, reviewers bigint, positive bigint, negative bigint, updated_at timestamp"
_ORDER_COLUMNS = ("scraped_at", "item_id")


def stream_review_tallies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Update the counts in `review_tallies/games` from new and changed reviews and return the table.

    Only a review's latest version counts; its recommendation is stored in `review_tallies/reviews`.
    Each batch scans that table for its own review keys and upserts only changed reviews and games.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/review_tallies"
    feed = stream_table(spark, data_dir, "review_feed", pace.max_files_per_batch)
    review_versions = feed.filter(has_review_key()).select(
        *REVIEW_KEY, *_ORDER_COLUMNS, parse_recommendation().alias("liked")
    )
    reviews_table = KeyedTable(
        spark, f"{job_dir}/reviews", REVIEW_KEY, review_versions.schema
    )
    games_table = KeyedTable(
        spark, f"{job_dir}/games", ["app_id"], StructType.fromDDL(_REVIEW_COUNTS_SCHEMA)
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(spark) as scratch_dir:
            incoming = stage(
                latest_per_key(batch_df, REVIEW_KEY, _ORDER_COLUMNS), scratch_dir
            )
            updates = stage(
                _get_review_updates(incoming, reviews_table.before(batch_id, incoming)),
                scratch_dir,
            )
            deltas = stage(
                _aggregate_per_game(_compute_count_deltas(updates)), scratch_dir
            )
            reviews_table.upsert(updates, batch_id)
            games_table.upsert(
                _aggregate_per_game(
                    deltas.unionByName(games_table.before(batch_id, deltas))
                ),
                batch_id,
            )

    run_stream(review_versions, update_counts, f"{job_dir}/checkpoint", pace)
    return games_table.read()


def _get_review_updates(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new reviews and newer versions of existing ones, with any previous version in `old`."""
    previous = F.struct(F.struct(*_ORDER_COLUMNS).alias("version"), "liked").alias(
        "old"
    )
    joined = incoming.join(
        existing.select(*REVIEW_KEY, previous), list(REVIEW_KEY), "left"
    )
    return joined.filter(
        F.col("old").isNull() | (F.struct(*_ORDER_COLUMNS) > F.col("old.version"))
    )


def _compute_count_deltas(updates: DataFrame) -> DataFrame:
    """Compute how each review update changes its game's counts."""
    positive_delta, negative_delta = (
        F.col("liked").eqNullSafe(value).cast("int")
        - F.col("old.liked").eqNullSafe(value).cast("int")
        for value in (True, False)
    )
    deltas = updates.select(
        "app_id",
        F.isnull("old").cast("int"),
        positive_delta,
        negative_delta,
        "scraped_at",
    )
    return deltas.toDF("app_id", *_COUNT_COLUMNS, "updated_at")


def _aggregate_per_game(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return counts.groupBy("app_id").agg(*sums, F.max("updated_at").alias("updated_at"))
