"""A persistent cache of parse results, so that each capture's body is parsed only once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from storesift.operators.groups import filter_by_ids
from storesift.sources.folders import batch_parts


def parse_incrementally(
    captures: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    path: str,
    run_filter: str = "true",
) -> DataFrame:
    """Apply `parse`, which must return one row per capture with its `run_id` and `capture_id`.

    Results are cached at `path`, and only uncached captures are parsed. `run_filter` applies to
    both the captures and the cached rows. Captures are immutable, but the parsing rules are not:
    use a new folder when they change.
    """
    spark = captures.sparkSession
    batches = batch_parts(captures.sparkSession, path)
    unparsed = captures.filter(run_filter)
    if batches.numbers():
        cached_ids = spark.read.schema("run_id bigint, capture_id bigint").parquet(path)
        processed_ids = cached_ids.filter(run_filter)
        new_ids = unparsed.select("capture_id").join(
            processed_ids, "capture_id", "anti"
        )
        unparsed = filter_by_ids(unparsed, new_ids, "capture_id")
    parsed = parse(unparsed)
    with batches.publish() as pending_path:
        parsed.write.parquet(pending_path)
    return (
        spark.read.schema(parsed.schema).parquet(path).filter(run_filter).drop("batch")
    )
