"""Tests for mixing to target domain weights: classification, rate fitting and resampling."""

import random
from collections import Counter

import numpy as np
import pytest

from storesift.llm import mixing
from storesift.llm.queries import MIX_TARGETS, mixing_plan
from tests.llm.support import (
    to_multiset,
    make_documents,
    preserves_extra_columns,
    edge_case_rows,
    random_text,
    read_sample_rows,
)

LABEL_SCHEMA = "doc_id bigint, domain string"


def expected_shares(plan, weight_fn=lambda row: 1):
    domain_tokens = Counter()
    for row in plan:
        for domain, posterior in row["posteriors"].items():
            domain_tokens[domain] += (
                weight_fn(row) * row["rate"] * row["n_tokens"] * posterior
            )
    total_tokens = sum(weight_fn(row) * row["n_tokens"] for row in plan)
    return {domain: count / total_tokens for domain, count in domain_tokens.items()}


def run_rate_fit(spark, posteriors, weights, **options):
    rows = [(1, 10 + n % 7, posterior) for n, posterior in enumerate(posteriors)]
    df = spark.createDataFrame(
        rows, "n_rows long, n_tokens long, posteriors array<double>"
    )
    df = df.coalesce(1).checkpoint()
    result = df.withColumn(
        "rate", mixing.fit_sampling_rates(df, weights, **options)
    ).collect()
    domain_tokens = sum(
        row["rate"] * row["n_tokens"] * np.array(row["posteriors"]) for row in result
    )
    return [row["rate"] for row in result], domain_tokens / sum(row[1] for row in rows)


def test_soft_assignments_meet_targets_requiring_zero_rates(spark):
    rng = random.Random(1)
    posteriors = [
        [prob, 1 - prob] for prob in (rng.betavariate(0.4, 0.4) for _ in range(200))
    ]

    rates, shares = run_rate_fit(spark, posteriors, [0.85, 0.15], tolerance=1e-3)

    assert shares == pytest.approx([0.85, 0.15], abs=0.015)
    assert min(rates) == 0 and max(rates) > 2


def test_rare_domain_upsampling_is_capped_at_max_rate(spark):
    rates, shares = run_rate_fit(
        spark, [[1.0, 0.0]] * 99 + [[0.0, 1.0]], [1, 1], max_rate=3
    )

    assert max(rates) == 3 and shares[0] == pytest.approx(0.5)


def test_rare_domain_reaches_target_by_default(spark):
    domains = ["a"] * 198 + ["b"] * 2
    rows = [
        (n, random_text(n, 80, vocabulary=50).replace("w", domain))
        for n, domain in enumerate(domains)
    ]
    docs = make_documents(spark, rows)
    labels = spark.createDataFrame(
        [(n, domains[n]) for n in (0, 1, 198, 199)], LABEL_SCHEMA
    )

    plan = mixing.plan_mix(docs, labels, {"a": 0.8, "b": 0.2})

    assert expected_shares(plan.collect()) == pytest.approx(
        {"a": 0.8, "b": 0.2}, abs=0.001
    )
    assert mixing.apply_mix(docs, plan).filter(
        "doc_id >= 198"
    ).count() == pytest.approx(40, abs=2)


def test_handles_mixed_domain_texts_and_edge_cases(spark):
    def make_text(domain, seed):
        return random_text(seed, 80, vocabulary=50).replace("w", domain)

    rows = [(n, make_text("a" if n < 150 else "b", n)) for n in range(200)]
    rows += [(300, f"{make_text('a', 0)} {make_text('b', 0)}"), *edge_case_rows()]
    valid_labels = [(n, "a") for n in range(20)] + [(n, "b") for n in range(180, 200)]
    edge_case_labels = [
        (None, "a"),
        (30, None),
        (31, "unwanted"),
        (777, "c"),
        (9001, "c"),
        (0, "a"),
    ]
    docs = make_documents(spark, rows)
    labels = spark.createDataFrame(valid_labels + edge_case_labels, LABEL_SCHEMA)

    plan_df = mixing.plan_mix(docs, labels, {"a": 4, "b": 5, "c": 9})
    plan = plan_df.collect()
    mixed_rows = mixing.apply_mix(docs, plan_df).collect()

    shares = expected_shares(plan, lambda row: row["n_rows"])
    assert shares == pytest.approx({"a": 4 / 9, "b": 5 / 9}, abs=0.005)
    by_id = {row["doc_id"]: row for row in plan}
    assert all(by_id[n]["domain"] == ("a" if n < 150 else "b") for n in range(200))
    assert by_id[300]["posteriors"]["a"] == pytest.approx(0.5, abs=0.1)
    assert (
        by_id[9001]["posteriors"] == {"a": 0.5, "b": 0.5}
        and by_id[9001]["domain"] == "a"
    )
    assert (by_id[9010]["n_rows"], by_id[9010]["n_tokens"]) == (2, 60)
    expected_counts = Counter(
        (row["doc_id"],) for row in plan for _ in range(row["copies"] * row["n_rows"])
    )
    assert to_multiset(
        mixed_rows, "doc_id"
    ) == expected_counts and preserves_extra_columns(mixed_rows)


def test_empty_labels_and_empty_input(spark):
    empty_labels = spark.createDataFrame([], LABEL_SCHEMA)
    for rows in ([(1, "some text"), (None, None)], []):
        plan = mixing.plan_mix(make_documents(spark, rows), empty_labels, {"a": 1})
        assert [(row["domain"], row["copies"]) for row in plan.collect()] == [
            (None, 1)
        ] * len(rows)


def test_sample_data_meets_mix_targets(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    plan = mixing_plan(spark, data_dir).collect()

    assert expected_shares(plan) == pytest.approx(MIX_TARGETS, abs=0.005)
    sampled_count = sum(row["copies"] for row in plan)
    assert sampled_count == pytest.approx(sum(row["rate"] for row in plan), rel=0.05)
    languages = dict(read_sample_rows(data_dir, columns=("doc_id", "lang")))
    labels = dict(read_sample_rows(data_dir, "labels", ("doc_id", "quality")))
    held_out = [
        row for row in plan if row["doc_id"] not in labels and row["domain"] != "junk"
    ]
    assert (
        np.mean([row["domain"] == languages[row["doc_id"]] for row in held_out]) > 0.93
    )
