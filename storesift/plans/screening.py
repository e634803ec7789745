"""Jobs that filter out requests that were already fetched or are disallowed by robots.txt."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storesift.crawl import robots
from storesift.crawl.captures import PAGE_KEY, select_with_page_key
from storesift.operators import bloom
from storesift.operators.rows import with_columns_no_pushdown
from storesift.sources.scratch import broadcast_if_small, resolve_output_folder, stage
from storesift.sources.snapshots import has_snapshot, read_snapshot, write_snapshot
from storesift.sources.tables import create_empty_df, read_table

DEFAULT_USER_AGENT = "Gleaner/2.12.0"


def robots_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_agent: str = DEFAULT_USER_AGENT,
) -> DataFrame:
    """Check each request against the first robots.txt successfully fetched for its run and site.

    The longest matching pattern applies, and allow wins a tie. A site without such a file allows
    everything. Under `robots`, writes the `permitted` requests with their context, the `forbidden`
    ones with the matching pattern, and each run's `sites_without_file`.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/robots"
    rules = robots.parse_site_rules(
        read_table(spark, data_dir, "robots_captures"), user_agent
    )
    requests = read_table(spark, data_dir, "crawl_requests", spread=True)
    with_rules = with_columns_no_pushdown(
        requests, site=robots.extract_site("url")
    ).join(broadcast_if_small(rules), robots.SITE_KEY, "left")
    is_permitted = ~F.col("rule.forbids").eqNullSafe(True)
    result_cols = {"pattern": F.col("rule.written"), "permitted": is_permitted}
    evaluated = with_columns_no_pushdown(
        with_rules, rule=robots.find_matching_rule("url", "rules")
    )
    evaluated = stage(
        evaluated.withColumns(result_cols).drop("rules", "rule").distinct()
    )

    write_snapshot(
        evaluated.filter("permitted").select(*requests.columns), f"{folder}/permitted"
    )
    write_snapshot(
        evaluated.filter("NOT permitted").drop("permitted"), f"{folder}/forbidden"
    )
    missing_robots = evaluated.filter("site IS NOT NULL AND fetch_id IS NULL").groupBy(
        *robots.SITE_KEY
    )
    write_snapshot(
        missing_robots.agg(F.count("*").alias("requests")),
        f"{folder}/sites_without_file",
    )
    return evaluated.select(
        "request_id", "run_id", "site", "fetch_id", "pattern", "permitted"
    )


def unseen_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact set of requested pages in each run that have no capture of any status."""
    seen_pages = select_with_page_key(
        read_table(spark, data_dir, "captures")
    ).distinct()
    return _read_keyed_requests(spark, data_dir).join(
        seen_pages, list(PAGE_KEY), "anti"
    )


def approx_unseen_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the captures to the `seen_summary` Bloom filter and write the `unseen` requests.

    This is one crawl round. Any existing filter in `output_dir` is updated, so `captures` only
    needs the new captures. Captured pages are never listed. Fewer than 1 in 1,000 unseen pages are
    dropped as false positives, and that bound rises by as much each time the filter quadruples.
    """
    folder = resolve_output_folder(spark, output_dir)
    bloom_filter = add_to_seen_set(
        read_table(spark, data_dir, "captures"), f"{folder}/seen_summary"
    )
    unseen = bloom.filter_definitely_absent(
        _read_keyed_requests(spark, data_dir), PAGE_KEY, bloom_filter
    )
    return write_snapshot(unseen, f"{folder}/unseen")


def approx_seen_set_rounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rounds: int = 3
) -> DataFrame:
    """Add the captures to `seen_summary` in batches, checking the requests after each batch.

    Captures are assigned to batches by id. Writes `seen_rounds`: every requested page with the
    first round (1-based) in which the Bloom filter reports it as seen, or null if it never does.
    """
    folder = resolve_output_folder(spark, output_dir)
    captures = read_table(spark, data_dir, "captures")
    unseen = _read_keyed_requests(spark, data_dir)
    seen_by_round = []
    for round_index in range(rounds):
        batch = captures.filter(F.pmod("capture_id", F.lit(rounds)) == round_index)
        bloom_filter = add_to_seen_set(batch, f"{folder}/seen_summary")
        flagged = stage(bloom.with_seen_flag(unseen, PAGE_KEY, bloom_filter))
        seen_by_round.append(
            flagged.filter("seen").select(*PAGE_KEY, F.lit(round_index + 1))
        )
        unseen = flagged.filter("NOT seen").drop("seen")
    never_seen = unseen.withColumn("seen_round", F.lit(None).cast("int"))
    return write_snapshot(
        reduce(DataFrame.union, seen_by_round, never_seen), f"{folder}/seen_rounds"
    )


def add_to_seen_set(captures: DataFrame, path: str) -> DataFrame:
    """Add the captures' page keys to the Bloom filter at `path` (created if absent) and return it.

    Adding a batch is idempotent, and an interrupted write leaves the previous filter intact.
    """
    spark = captures.sparkSession
    if has_snapshot(spark, path):
        bloom_filter = read_snapshot(spark, path, bloom.FILTER_SCHEMA)
    else:
        bloom_filter = create_empty_df(spark, bloom.FILTER_SCHEMA)
    return write_snapshot(
        bloom.add_keys(bloom_filter, select_with_page_key(captures), PAGE_KEY), path
    )


def _read_keyed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_with_page_key(
        read_table(spark, data_dir, "crawl_requests", spread=True)
    ).distinct()
