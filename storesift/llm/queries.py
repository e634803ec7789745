"""Queries that run each operator on a directory of corpus tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storesift.llm import (
    language_model,
    licences,
    mixing,
    pieces,
    quality,
    vector_search,
)
from storesift.llm.corpus import read_corpus
from storesift.llm.line_dedup import remove_similar_lines
from storesift.llm.near_duplicates import cluster_near_duplicates
from storesift.llm.substring_dedup import remove_repeated_substrings
from storesift.sources.scratch import stage

COMMON_LICENCE_PHRASES = ["mit license", "apache license", "general public license"]
QUERY_ID_STEP = 100
FOLDS, HELD_OUT_FOLD = 7, 2
MIX_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2, "junk": 0.0}


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing duplicate substrings of 100 bytes or more."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return remove_repeated_substrings(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    deduplicated = remove_similar_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    n_removed = F.size("removed_lines").alias("n_removed")
    return deduplicated.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document declares, with their restriction level as `score`.

    `n_base`, `first_word`, `last_word` and `base_labels` cover only `COMMON_LICENCE_PHRASES`.
    """
    scanned = licences.scan_licences(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    common_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(COMMON_LICENCE_PHRASES)
    )
    common_labels = F.sort_array(F.array_distinct(F.flatten("common.labels")))
    return scanned.withColumn("common", common_findings).select(
        "doc_id",
        "n_words",
        F.size("common").cast("bigint").alias("n_base"),
        F.array_min("common.word").alias("first_word"),
        F.array_max("common.word").alias("last_word"),
        F.array_join(common_labels, ",").alias("base_labels"),
        F.array_join("licences", ",").alias("labels"),
        F.col("restriction").alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the standard policy.

    `base_failed` is true if the document also fails the minimal policy.
    """
    results = quality.apply_policy(
        _stage_quality_ledger(spark, data_dir), quality.STANDARD
    )
    results = results.withColumn("base_failed", ~quality.passes_policy(quality.MINIMAL))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words affected by dropping or adding each quality rule."""
    return quality.compute_rule_ablations(
        _stage_quality_ledger(spark, data_dir), quality.STANDARD
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds.

    `base_score` is the unigram baseline, for comparison on the `held_out` fold.
    """
    docs = read_corpus(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = language_model.train(docs.filter(~is_held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for `MIX_TARGETS`."""
    docs = read_corpus(spark, data_dir)
    plan = mixing.plan_mix(docs, domain_labels(docs, data_dir), MIX_TARGETS)
    return plan.select("doc_id", "n_tokens", "domain", "posteriors", "rate", "copies")


def domain_labels(docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each labelled document's `domain`: its language if `quality` is 1, `junk` if 0."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    domain = F.when(F.col("quality") == 1, F.col("lang")).when(
        F.col("quality") == 0, "junk"
    )
    labelled = labels.join(docs.select("doc_id", "lang"), "doc_id")
    return labelled.select("doc_id", domain.alias("domain"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches among all embeddings for each id that is a multiple of 100."""
    vectors = stage(
        vector_search.quantise_embeddings(read_corpus(spark, data_dir, "embeddings"))
    )
    return vector_search.search_top_k(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    clusters = cluster_near_duplicates(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return clusters.select("doc_id", "class_id", "n_links", "class_size")


def sampled_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled SentencePiece ids and whether they decode to its text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return pieces.encode(docs, pieces.load_vocabulary()).drop("text")


def _stage_quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return stage(quality.compute_quality_metrics(docs).drop("text"))
