"""Corpus preprocessing pipeline that converts raw documents to token IDs for training.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last return only the columns of `documents`. Each stage's output is
written to Parquet and read back, so losing an executor recomputes at most one stage.
All stages handle nulls, empty and very long texts, duplicate rows and empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storesift.llm import mixing, pieces, quality
from storesift.llm.corpus import read_corpus
from storesift.llm.line_dedup import remove_similar_lines
from storesift.llm.near_duplicates import keep_first_per_cluster
from storesift.llm.queries import MIX_TARGETS, domain_labels
from storesift.llm.words import ALPHANUMERIC_WORD_PATTERN
from storesift.session import build_session
from storesift.sources.scratch import stage, workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the standard quality policy. Null and empty texts are dropped."""
    metrics = quality.compute_quality_metrics(docs.select(*COLUMNS))
    return metrics.filter(quality.passes_policy(quality.STANDARD)).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop rows left with no words as a result.

    `n_chars` is recomputed for modified texts. Rows with a null ID or text pass through unchanged.
    """
    is_modified = F.size("removed_lines") > 0
    return (
        remove_similar_lines(docs.select(*COLUMNS))
        .filter(~is_modified | F.col("text").rlike(ALPHANUMERIC_WORD_PATTERN))
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with no ID or no words are always kept."""
    return keep_first_per_cluster(docs.select(*COLUMNS))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample rows to match the target domain weights.

    If no document is labelled, every row is kept exactly once.
    """
    plan = mixing.plan_mix(docs, domain_labels(docs, sf_dir), MIX_TARGETS)
    return mixing.apply_mix(docs.select(*COLUMNS), plan)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled token IDs, verified by decoding. Null texts have no tokens."""
    return pieces.encode(docs.select(*COLUMNS), pieces.load_vocabulary()).drop("text")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("mixing", mix_domains),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the final output."""
    docs = read_corpus(spark, sf_dir)
    with workspace(spark) as work_dir:
        for stage_number, (_, transform) in enumerate(STAGES, 1):
            docs = stage(
                transform(spark, docs, sf_dir),
                work_dir if stage_number < len(STAGES) else None,
            )
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)
