"""A log-bilinear language model (Mnih and Hinton), trained by noise-contrastive estimation (NCE).

The model predicts a vector as a linear function of the context embeddings. A target's score is the
dot product of its output embedding with that prediction, plus its log frequency. Training contrasts
each observed target with a few noise samples from the unigram distribution, avoiding a sum over the
vocabulary. Scoring computes the full softmax with one matrix multiplication per batch, so its
probabilities sum to one.
"""

from dataclasses import dataclass
from math import prod

import numpy as np

NOISE_SAMPLES = 8
LEARNING_RATE = 0.1
# Each training step uses this many groups of examples. Examples in a group share noise samples.
GROUPS_PER_STEP, GROUP_SIZE = 64, 64

_ROWS_PER_PRODUCT = 256


@dataclass(frozen=True)
class LogBilinearModel:
    """A model architecture with `symbols` input symbols and one target per entry of `frequencies`.

    Weights are stored in a single flat array so they can be averaged across tasks.
    """

    symbols: int
    frequencies: np.ndarray
    context: int
    dimensions: int

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialize weights so that the model predicts the unigram distribution."""
        size = sum(map(prod, self._shapes()))
        weights = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        self._layers(weights)[2][:] = 0
        return weights

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its row of context symbols."""
        embeddings, projection, output_embeddings = self._layers(weights)
        output_embeddings = output_embeddings.T.copy()
        frequencies = self.frequencies.astype(np.float32)
        # Logits are bounded by the prediction's norm times this, so most batches skip the max shift.
        max_norm = np.linalg.norm(output_embeddings, axis=0).max()
        log_probs = np.log(self.frequencies)[targets]
        for start in range(0, len(targets), _ROWS_PER_PRODUCT):
            rows = slice(start, start + _ROWS_PER_PRODUCT)
            predictions = (
                embeddings.take(contexts[rows], axis=0).reshape(-1, len(projection))
                @ projection
            )
            logits = predictions @ output_embeddings
            if np.abs(predictions).max() * max_norm * self.dimensions**0.5 > 60:
                logits -= logits.max(axis=1, keepdims=True)
            target_logits = logits[np.arange(len(logits)), targets[rows]]
            log_probs[rows] += target_logits - np.log(
                np.exp(logits, out=logits) @ frequencies
            )
        return log_probs

    def gradient(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood.

        Examples are split into equal-sized groups, one per row of `noise`.
        """
        embeddings, projection, output_embeddings = self._layers(weights)
        context_vectors = embeddings.take(contexts, axis=0).reshape(len(targets), -1)
        predictions = context_vectors @ projection
        grouped_predictions = predictions.reshape(len(noise), -1, self.dimensions)
        target_vectors = output_embeddings.take(targets, axis=0)
        noise_vectors = output_embeddings.take(noise, axis=0)
        n_noise = noise.shape[1]
        target_error = (
            1
            - _nce_probability(
                np.einsum("ij,ij->i", predictions, target_vectors), n_noise
            )[:, None]
        )
        noise_error = _nce_probability(
            grouped_predictions @ noise_vectors.transpose(0, 2, 1), n_noise
        )
        grad_predictions = target_error * target_vectors - (
            noise_error @ noise_vectors
        ).reshape(predictions.shape)

        gradient = np.zeros_like(weights)
        grad_embeddings, grad_projection, grad_output_embeddings = self._layers(
            gradient
        )
        grad_projection[:] = context_vectors.T @ grad_predictions
        _scatter_add(grad_embeddings, contexts, grad_predictions @ projection.T)
        _scatter_add(grad_output_embeddings, targets, target_error * predictions)
        _scatter_add(
            grad_output_embeddings,
            noise,
            -(noise_error.transpose(0, 2, 1) @ grouped_predictions),
        )
        return gradient

    def _shapes(self) -> list[tuple[int, int]]:
        row_counts = (
            self.symbols,
            self.context * self.dimensions,
            len(self.frequencies),
        )
        return [(count, self.dimensions) for count in row_counts]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, context projection and output embeddings."""
        row_offsets = np.cumsum([count for count, _ in self._shapes()])
        return np.split(weights.reshape(-1, self.dimensions), row_offsets[:-1])


class Trainer:
    """Streaming Adagrad trainer that starts from a copy of the given weights."""

    def __init__(self, model: LogBilinearModel, weights: np.ndarray, seed: int):
        self.weights, self.examples = weights.copy(), 0
        self._model = model
        self._random = np.random.default_rng(seed)
        self._squares = np.ones_like(weights)

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Train on all the given examples in shuffled mini-batches."""
        self.examples += len(targets)
        n_groups = -(-len(targets) // GROUP_SIZE)
        groups = np.resize(
            self._random.permutation(len(targets)), (n_groups, GROUP_SIZE)
        )
        frequencies = self._model.frequencies
        noise = self._random.choice(
            len(frequencies), (n_groups, NOISE_SAMPLES), p=frequencies
        )
        for start in range(0, n_groups, GROUPS_PER_STEP):
            batch_slice = slice(start, start + GROUPS_PER_STEP)
            rows = groups[batch_slice].ravel()
            gradient = self._model.gradient(
                self.weights,
                contexts.take(rows, axis=0),
                targets[rows],
                noise[batch_slice],
            )
            self._squares += gradient * gradient
            self.weights += LEARNING_RATE * gradient / np.sqrt(self._squares)


def _nce_probability(logits: np.ndarray, n_noise: int) -> np.ndarray:
    """Return the probability that a sample is data rather than noise. The unigram terms cancel."""
    return 1 / (1 + n_noise * np.exp(np.minimum(-logits, 60)))


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    flat_indices = np.arange(table.size).reshape(table.shape).take(rows, axis=0)
    # np.add.at is ten times slower on arrays that were unpickled in the task.
    table += np.bincount(flat_indices.ravel(), values.ravel(), table.size).reshape(
        table.shape
    )
