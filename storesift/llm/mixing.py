"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, fitted on a labelled table, gives each document a posterior over the
domains. A document with sampling rate r and n tokens contributes r * n * posterior to each domain's
expected token count. Projected gradient descent fits the rates to the targets, and hash-based
stochastic rounding converts each rate to a copy count. Uses only built-in expressions and aggregates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from storesift.llm.words import WHITESPACE_WORD_PATTERN
from storesift.sources.scratch import stage

WORD_BUCKETS = 1 << 16
MAX_LABELLED = 20_000
# Interpolation weight of the cross-domain average in each domain's word probabilities.
SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes log `priors` and per-`bucket` log `weights` for `domains` with labelled words."""

    domains: list[str]
    priors: list[float]
    weights: DataFrame


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_labelled: int = MAX_LABELLED,
) -> DomainClassifier:
    """Fit a naive Bayes classifier for `domains`, using `labels` to map `doc_id` to `domain`.

    At most `max_labelled` labels are used, sampled by hash. Null labels, labels outside `domains`
    and domains with no labelled words are ignored.
    """
    valid_labels = labels.filter(F.col("domain").isin(list(domains))).select(
        "doc_id", "domain"
    )
    sample = (
        valid_labels.orderBy(F.xxhash64("doc_id"), "domain")
        .limit(max_labelled)
        .distinct()
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    counts = stage(
        _explode_word_buckets(texts, "domain")
        .filter("place IS NOT NULL")
        .groupBy("domain", "bucket")
        .agg(F.count("*").alias("words"), F.count_if(F.col("place") == 0).alias("docs"))
    )
    # Collects only one row per domain.
    domain_stats = sorted(
        counts.groupBy("domain").agg(F.sum("words"), F.log(F.sum("docs"))).collect()
    )
    words, domain = F.col("words"), F.col("domain")
    word_probs = [
        F.sum(F.when(domain == name, words).otherwise(0)) / n_words
        for name, n_words, _ in domain_stats
    ]
    mean_prob = sum(word_probs) / max(len(word_probs), 1)
    weights = [
        F.log((1 - SMOOTHING) * prob + SMOOTHING * mean_prob) for prob in word_probs
    ]
    bucket_weights = counts.groupBy("bucket").agg(F.array(*weights).alias("weights"))
    return DomainClassifier(
        [row[0] for row in domain_stats],
        [row[2] for row in domain_stats],
        bucket_weights,
    )


def classify(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return each document's key, `n_rows`, `n_tokens` (word count) and domain `posteriors`.

    Words in a text are highly correlated, so the log-likelihood is divided by the square root of
    the word count. A text with no words gets the priors.
    """
    domain_indices = range(len(classifier.domains))
    n_rows = F.count_if(F.coalesce("place", F.lit(0)) == 0)
    n_tokens = (F.count("place") / n_rows).cast("bigint")
    scale = n_rows * F.sqrt(F.greatest(n_tokens, F.lit(1)))
    log_likelihoods = [
        F.zeroifnull(F.sum(F.col("weights")[i])) / scale for i in domain_indices
    ]
    scores = F.array(
        *(log_likelihoods[i] + classifier.priors[i] for i in domain_indices)
    )
    exp_scores = [
        F.exp(F.col("scores")[i] - F.array_max("scores")) for i in domain_indices
    ]
    return (
        _explode_word_buckets(select_keyed_texts(docs), *DOCUMENT_KEY)
        .join(F.broadcast(classifier.weights), "bucket", "left")
        .groupBy(*DOCUMENT_KEY)
        .agg(n_rows.alias("n_rows"), n_tokens.alias("n_tokens"), scores.alias("scores"))
        .withColumn(
            "posteriors",
            F.array(*(x / sum(exp_scores) for x in exp_scores)).cast("array<double>"),
        )
        .drop("scores")
    )


def fit_sampling_rates(
    classified: DataFrame,
    weights: Sequence[float],
    total_tokens: float | None = None,
    max_rate: float | None = None,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Column:
    """Fit a sampling rate for each `classify` row by least squares on expected tokens per domain.

    All rates start at 1. Each step subtracts the dot product of the row's posteriors and the
    domains' excess tokens, scaled by their baseline token counts, then clips the rate at 0. This
    scaling keeps a step size of 1 stable. Each step runs one aggregate over `classified`, and the
    rates are a fold over the previous steps, so no data is rewritten. The descent stops when no
    domain changes by more than `tolerance` of the total. If no weight is positive, the rates stay 1.

    Rates have no upper bound unless `max_rate` is set, which can leave a rare domain below target.
    """

    def build_rate_column(steps: list[list[float]]) -> Column:
        def apply_step(rate: Column, residuals: Column) -> Column:
            gradient = sum(
                F.col("posteriors")[i] * residuals[i] for i in domain_indices
            )
            rate = F.greatest(rate - gradient, F.lit(0.0))
            return rate if max_rate is None else F.least(rate, F.lit(float(max_rate)))

        return (
            F.aggregate(F.lit(steps), F.lit(1.0), apply_step) if steps else F.lit(1.0)
        )

    def compute_expected_tokens(rate: Column) -> list[float]:
        tokens = classified.withColumn(
            "tokens", rate * F.col("n_rows") * F.col("n_tokens")
        )
        sums = (F.sum(F.col("tokens") * F.col("posteriors")[i]) for i in domain_indices)
        return list(tokens.agg(*map(F.zeroifnull, sums)).first())

    domain_indices, steps = range(len(weights)), []
    if not any(weights):
        return build_rate_column(steps)
    baseline = current = compute_expected_tokens(build_rate_column(steps))
    total = sum(baseline) if total_tokens is None else total_tokens
    targets = [total * weight / sum(weights) for weight in weights]
    while len(steps) < max_steps:
        steps.append(
            [(current[i] - targets[i]) / (baseline[i] or 1) for i in domain_indices]
        )
        previous, current = current, compute_expected_tokens(build_rate_column(steps))
        if all(
            abs(current[i] - previous[i]) <= tolerance * total for i in domain_indices
        ):
            break
    return build_rate_column(steps)


def plan_mix(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document are needed to match the domain weights in `targets`.

    Returns one row per document key, with `n_rows`, `n_tokens`, the `posteriors` map, the most
    likely `domain` (ties go to the first by name), the sampling `rate`, and `copies`: the rate after
    unbiased, hash-based stochastic rounding. The target size is `total_tokens`, which defaults to
    the corpus token count. If the targets are infeasible, the rates give the closest fit.

    The weight of a domain with no labelled words is redistributed to the others; if no domain has
    any, every rate is 1. Null text is treated as empty, and null ids as ordinary ids. Duplicate rows
    share one plan row and all count towards the token totals. Other columns are ignored, and empty
    input produces empty output.
    """
    if any(weight < 0 for weight in targets.values()):
        raise ValueError("target weights must not be negative")
    classifier = fit_classifier(docs, labels, list(targets))
    classified = stage(classify(docs, classifier))
    weights = [targets[name] for name in classifier.domains]
    rate = fit_sampling_rates(classified, weights, total_tokens, max_rate)
    uniform_draw = F.pmod(F.xxhash64(F.lit(seed), *DOCUMENT_KEY), F.lit(2**40)) / 2**40
    domain_names = F.lit(classifier.domains).cast("array<string>")
    argmax_position = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    return classified.withColumn("rate", rate).withColumns(
        {
            "posteriors": F.map_from_arrays(domain_names, "posteriors"),
            "domain": F.get(domain_names, argmax_position - 1),
            "copies": F.floor(F.col("rate") + uniform_draw).cast("int"),
        }
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs`, unchanged, according to its `copies` in `plan`."""
    rows = pack_rows(docs)
    copy_counts = plan.select(F.struct(*DOCUMENT_KEY).alias("key"), "copies")
    join_condition = [
        rows[name].eqNullSafe(copy_counts["key"][name]) for name in DOCUMENT_KEY
    ]
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return unpack_rows(
        rows.join(copy_counts, join_condition).withColumn("repeat", repeats)
    )


def _explode_word_buckets(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode words with their position (`place`) and hash `bucket`; no words gives one null row."""
    words = F.posexplode_outer(
        F.regexp_extract_all("text", F.lit(WHITESPACE_WORD_PATTERN), 0)
    )
    bucket = F.when(
        F.col("word").isNotNull(), F.hash("word").bitwiseAND(WORD_BUCKETS - 1)
    )
    return texts.select(*passthrough_cols, words.alias("place", "word")).withColumn(
        "bucket", bucket
    )
