"""Log-bilinear model that predicts the next token class from the last two (Mnih and Teh, 2012).

Each class has a context embedding and a target embedding. The two context embeddings are projected
by position-specific matrices and summed into a prediction vector. A class's score is the dot
product of its target embedding with that vector. The score adjusts the class's unigram probability,
and the unigram distribution is also the noise distribution for noise-contrastive estimation (NCE).
"""

import math
from dataclasses import dataclass

import numpy as np

from reelforge.llm.logistic import sigmoid

# Class of the end-of-text token, which also pads the context before a text's first token.
END_CLASS = 0

_NOISE_SAMPLES = 4
_NOISE_TABLE_SIZE = 2**20
# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SMOOTHING = 0.8, 0.98


@dataclass(frozen=True)
class LogBilinear:
    """Model weights, flattened into one array for averaging, and per-class noise counts."""

    parameters: np.ndarray
    noise_counts: np.ndarray
    dimensions: int

    @classmethod
    def untrained(cls, class_priors: np.ndarray, dimensions: int) -> "LogBilinear":
        """Initialise a model that predicts `class_priors` regardless of context."""
        noise_counts = np.maximum(np.rint(class_priors * _NOISE_TABLE_SIZE), 1).astype(
            np.int64
        )
        n_parameters = len(class_priors) * (2 * dimensions + 1) + 2 * dimensions**2
        model = cls(np.zeros(n_parameters, np.float32), noise_counts, dimensions)
        contexts, positions, _, _ = model._weights()
        contexts[:] = np.random.default_rng(0).normal(0, 0.1, contexts.shape)
        positions[:] = np.eye(dimensions)
        return model

    def with_parameters(self, parameters: np.ndarray) -> "LogBilinear":
        """Return a new model with its weights replaced by a copy of `parameters`."""
        return LogBilinear(
            parameters.astype(np.float32), self.noise_counts, self.dimensions
        )

    def trained(
        self, classes: np.ndarray, n_steps: int, rate: float, seed: int
    ) -> "LogBilinear":
        """Return a copy trained with Adam for one epoch of whole texts in `n_steps` minibatches."""
        model = self.with_parameters(self.parameters)
        rng = np.random.default_rng(seed)
        noise = np.repeat(
            np.arange(len(self.noise_counts), dtype=classes.dtype), self.noise_counts
        )
        histories = _get_context_classes(classes)
        n_steps = min(n_steps, len(classes))
        first_moment, second_moment = np.zeros((2, len(self.parameters)), np.float32)
        for step in range(n_steps):
            positives = classes[step::n_steps]
            negatives = noise[
                rng.integers(len(noise), size=(_NOISE_SAMPLES, len(positives)))
            ]
            gradient = model.nce_gradient(
                histories[:, step::n_steps], np.vstack([positives, negatives])
            )
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - _SMOOTHING ** (step + 1))) + 1 / len(
                positives
            )
            model.parameters[:] -= rate * (1 - step / n_steps) * first_moment / denom
        return model

    def nce_gradient(self, histories: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Compute the NCE loss gradient. Row 0 of `candidates` holds positives; the rest are noise.

        A minibatch has more candidates than there are class pairs, so scores are looked up in
        pairwise tables and errors are aggregated per pair before backpropagation.
        """
        contexts, positions, targets, _ = self._weights()
        n_classes, (n_candidates, n_tokens) = len(targets), candidates.shape
        pair_indices = [
            history.astype(np.int64) * n_classes + candidates for history in histories
        ]
        scores = sum(
            table.take(idx) for table, idx in zip(self.score_tables(), pair_indices)
        )
        errors = sigmoid(scores - math.log(n_candidates - 1))
        errors[0] -= 1

        errors = errors.ravel().astype(np.float64) / n_tokens
        pair_grads = [
            np.bincount(idx.ravel(), errors, n_classes * n_classes)
            for idx in pair_indices
        ]
        pair_grads = np.array(pair_grads, self.parameters.dtype).reshape(
            2, n_classes, n_classes
        )
        prediction_grads = pair_grads @ targets
        weight_grads = (
            (prediction_grads @ positions.mT).sum(axis=0),
            contexts.T @ prediction_grads,
            (pair_grads.mT @ (contexts @ positions)).sum(axis=0),
            pair_grads[0].sum(axis=0),
        )
        return np.concatenate([grad.ravel() for grad in weight_grads])

    def score_tables(self) -> np.ndarray:
        """Return score contributions indexed by context position, context class and target."""
        contexts, positions, targets, biases = self._weights()
        tables = contexts @ positions @ targets.T
        tables[0] += biases
        return tables

    def _weights(self) -> list[np.ndarray]:
        """Return views of context embeddings, position matrices, target embeddings and biases."""
        n_classes = len(self.noise_counts)
        dim = self.dimensions
        shapes = (n_classes, dim), (2, dim, dim), (n_classes, dim), (n_classes,)
        parts = np.split(
            self.parameters, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]


class NormalisedModel:
    """Exact softmax probabilities for a log-bilinear model.

    A score is the sum of one term per context position, so the softmax denominators for all
    possible histories can be computed as one matrix product of the two exponentiated score tables.
    """

    def __init__(self, model: LogBilinear):
        tables = model.score_tables().astype(np.float64)
        tables[0] += np.log(model.noise_counts)
        self._last, self._before = tables - tables.max(axis=2, keepdims=True)
        self._normalisers = np.log(np.exp(self._last) @ np.exp(self._before).T)

    def log_probabilities(self, classes: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each class in a sequence of whole texts."""
        last, second_last = _get_context_classes(classes)
        scores = self._last[last, classes] + self._before[second_last, classes]
        return scores - self._normalisers[last, second_last]


def _get_context_classes(classes: np.ndarray) -> np.ndarray:
    """Return the last and second-last class before each token, within text boundaries."""
    last = np.roll(classes, 1)
    return np.stack([last, np.where(last == END_CLASS, END_CLASS, np.roll(last, 1))])
