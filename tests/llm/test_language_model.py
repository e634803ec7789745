"""Tests for the log-bilinear model's gradient, normalisation and held-out performance."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from storesift.llm.language_model import ModelConfig, score, train
from storesift.llm.log_bilinear import LogBilinearModel, Trainer
from storesift.llm.queries import language_model_scores
from tests.llm.support import (
    to_multiset,
    run_reference_sql,
    make_documents,
    edge_case_rows,
    read_sample_rows,
    spaced_words,
)

NETWORK = LogBilinearModel(
    6, np.array([0.4, 0.3, 0.1, 0.1, 0.1]), context=2, dimensions=4
)


def random_weights(scale):
    size = len(NETWORK.initial_weights(0))
    return np.random.default_rng(1).normal(0, scale, size)


@pytest.mark.parametrize("scale", [0.5, 5])
def test_probabilities_sum_to_one(scale):
    weights = random_weights(scale).astype(np.float32)
    log_probs = NETWORK.log_probabilities(weights, np.array([[3, 5]] * 5), np.arange(5))
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    contexts = rng.integers(6, size=(6, 2))
    targets = rng.integers(5, size=6)
    noise = rng.integers(5, size=(2, 3))
    weights = random_weights(0.5)

    def objective(weights):
        embeddings, projection, target_embeddings = np.split(
            weights.reshape(-1, 4), [6, 14]
        )
        odds = np.exp(
            embeddings[contexts].reshape(6, 8) @ projection @ target_embeddings.T
        )
        data_probs = odds / (odds + 3)
        noise_probs = np.take_along_axis(
            1 - data_probs, np.repeat(noise, 3, axis=0), axis=1
        )
        return (
            np.log(data_probs[np.arange(6), targets]).sum() + np.log(noise_probs).sum()
        )

    perturbations = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (objective(weights + delta) - objective(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert NETWORK.gradient(weights, contexts, targets, noise) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_training_learns_dependency_on_second_to_last_token():
    rng = np.random.default_rng(3)
    targets = rng.choice(5, 400_000, p=NETWORK.frequencies)
    contexts = np.column_stack([rng.integers(6, size=len(targets)), targets])
    trainer = Trainer(NETWORK, NETWORK.initial_weights(0), 0)

    trainer.learn(contexts, targets)

    assert (
        np.exp(NETWORK.log_probabilities(trainer.weights, contexts, targets).mean())
        > 0.8
    )


def test_counts_are_exact_beyond_broadcast_limit_and_for_edge_cases(spark):
    training_rows = [*edge_case_rows(), (1, "The cat, the CAT and the dog")]
    rows = [*training_rows, (2, "the unseen cat")]
    counts = Counter(
        token for _, text in training_rows for token in [*spaced_words(text), " "]
    )
    smoothed_total = counts.total() + len(counts) + 1

    model = train(make_documents(spark, training_rows), ModelConfig(broadcast_words=20))
    result = score(make_documents(spark, rows), model).collect()

    def reference_score(doc_id, text):
        token_counts = np.array([counts[token] for token in [*spaced_words(text), " "]])
        return (
            doc_id,
            len(token_counts),
            sum(token_counts > 0),
            round(np.log10((token_counts + 1) / smoothed_total).sum(), 4),
        )

    actual = Counter((*row[:3], round(row["unigram_score"], 4)) for row in result)
    assert actual == Counter(reference_score(*row) for row in rows)
    assert 0 < len(model.lexicon.value.tokens) <= 20
    assert model.class_shares.sum() == smoothed_total - 1 + ModelConfig().shapes
    assert all(-np.inf < row["score"] < 0 for row in result)


def test_empty_input(spark):
    model = train(make_documents(spark, []))

    assert score(make_documents(spark, []), model).collect() == []
    row = score(make_documents(spark, [(1, "two words")]), model).first()
    assert (row["n_known"], row["unigram_score"]) == (0, 0)
    assert row["perplexity"] == pytest.approx(ModelConfig().shapes, rel=1e-4)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    ids = [doc_id for doc_id, _ in read_sample_rows(data_dir)]
    folds = pa.table(
        {
            "doc_id": ids,
            "held_out": [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in ids],
        }
    )
    expected = run_reference_sql("unigram_scores", data_dir, folds=folds)

    result = language_model_scores(spark, data_dir).collect()

    exact_columns = ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens")
    assert to_multiset(result, *exact_columns) == to_multiset(expected, *exact_columns)
    base_scores = {row["doc_id"]: row["base_score"] for row in expected}
    assert {row["doc_id"]: row["base_score"] for row in result} == pytest.approx(
        base_scores
    )
    held_out = [row for row in result if row["held_out"]]
    assert sum(row["score"] > row["base_score"] for row in held_out) > 0.8 * len(
        held_out
    )
