"""Jobs that parse and rewrite request URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storesift.crawl.frontier import game_url
from storesift.functions import urls
from storesift.sources.tables import read_table


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request URL into six components, using an empty string for missing ones.

    The scheme is lowercased and the other components are unchanged. Malformed URLs are parsed
    on a best-effort basis.
    """
    path, params = urls.split_params(urls.path("url"))
    return _read_distinct_requests(spark, data_dir).select(
        "request_id",
        urls.scheme("url").alias("scheme"),
        urls.authority("url").alias("authority"),
        path.alias("path"),
        params.alias("params"),
        urls.query("url").alias("query"),
        urls.fragment("url").alias("fragment"),
    )


def query_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each request's query parameters in order, with their decoded, non-empty values."""
    param_groups = urls.group_by_name(urls.query_pairs("url", keep_empty=False))
    exploded_params = _read_distinct_requests(spark, data_dir).select(
        "request_id", F.posexplode(param_groups).alias("index", "pairs")
    )
    return exploded_params.select(
        "request_id",
        F.col("pairs")[0]["name"].alias("name"),
        (F.col("index") + 1).alias("position"),
        F.col("pairs.value").alias("vals"),
    )


def url_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the store's country, language and search parameters into each request URL.

    This ensures all pages use the same currency and language. Other parameters are kept if
    they are non-empty.
    """
    new_url = game_url("url", "snr")
    return _read_distinct_requests(spark, data_dir, "snr").select(
        "request_id", new_url.alias("new_url")
    )


def _read_distinct_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    requests = read_table(spark, data_dir, "crawl_requests")
    return requests.select("request_id", "url", *columns).distinct()
