"""A small neural network that predicts a token from its surrounding context window.

The context embeddings feed one hidden layer. A full-vocabulary softmax would be too slow to run
on every word of a corpus, so a hierarchical softmax predicts the token ID digit by digit. Each
digit has a 16-way softmax whose prior is its corpus frequency given the preceding digits. The
product is a normalized distribution over the vocabulary, initially the unigram distribution.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

# Number of context tokens on each side. Token 0 is the padding at text boundaries.
CONTEXT_RADIUS = 2
# Embedding size, and also the row width of the single matrix that stores all parameters.
EMBEDDING_DIM = 16

_BASE, _DIGITS = 16, 4
VOCAB_SIZE = _BASE**_DIGITS

_HIDDEN_DIM = 32
# Token IDs are ordered by frequency. Frequent tokens have dedicated embeddings; the rest share.
_OWN_EMBEDDINGS, _SHARED_EMBEDDINGS = 7168, 1024
_CONTEXT_OFFSETS = np.array([*range(-CONTEXT_RADIUS, 0), *range(1, CONTEXT_RADIUS + 1)])
_PARAMETER_SHAPES = (
    (_OWN_EMBEDDINGS + _SHARED_EMBEDDINGS, EMBEDDING_DIM),
    (len(_CONTEXT_OFFSETS) * EMBEDDING_DIM, _HIDDEN_DIM),
    (1, _HIDDEN_DIM),
    (_HIDDEN_DIM, _DIGITS * _BASE),
)
# Hidden activations are in [-1, 1], so this bound prevents exp(logit) from overflowing.
_MAX_OUTPUT_WEIGHT = 64 / _HIDDEN_DIM
_SCORING_BATCH_SIZE = 1024
# Adding this to a float32's bit pattern increments the exponent, doubling the value.
_FLOAT32_EXPONENT_SCALE = 1 << 23


class _Layers(NamedTuple):
    """Per-layer views into a parameter matrix."""

    embeddings: np.ndarray
    hidden: np.ndarray
    bias: np.ndarray
    output: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray) -> Self:
        ends = np.cumsum([rows * columns for rows, columns in _PARAMETER_SHAPES])
        parts = np.split(parameters.reshape(-1), ends[:-1])
        return cls(
            *[part.reshape(shape) for part, shape in zip(parts, _PARAMETER_SHAPES)]
        )


class _ForwardPass(NamedTuple):
    """Intermediate values of a forward pass.

    ``odds`` holds unnormalized probabilities, with one row per token and digit. ``answers`` holds
    the flat indices of the target digits in ``odds``.
    """

    neighbours: np.ndarray
    inputs: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    answers: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Model weights. ``priors`` holds the next-digit distribution per prefix, shortest first."""

    parameters: np.ndarray
    priors: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, seed: int) -> Self:
        """Initialize a network to predict unigram frequencies, smoothed for unseen tokens."""
        size = sum(rows * columns for rows, columns in _PARAMETER_SHAPES)
        parameters = np.random.default_rng(seed).normal(
            0, 0.1, (size // EMBEDDING_DIM, EMBEDDING_DIM)
        )
        _Layers.of(parameters).output[:] = 0
        smoothed, priors = counts + 1 / _BASE**2, []
        for digit in range(_DIGITS):
            counts_by_prefix = smoothed.reshape(-1, _BASE, _BASE**digit).sum(axis=0).T
            priors.append(
                counts_by_prefix / counts_by_prefix.sum(axis=1, keepdims=True)
            )
        return cls(
            parameters.astype(np.float32),
            np.vstack(priors).astype(np.float32, order="C"),
        )


class NetworkRunner:
    """A task-local copy of a network, used for inference and for training with Adam."""

    def __init__(self, network: WindowNetwork):
        self.parameters = network.parameters.copy()
        self._priors = network.priors
        self._gradient, self._momentum, self._scale = np.zeros(
            (3, *self.parameters.shape), "f4"
        )
        self._layers, self._slopes = _Layers.of(self.parameters), _Layers.of(
            self._gradient
        )
        self._steps = 0

        tokens = np.arange(VOCAB_SIZE)
        powers = _BASE ** np.arange(_DIGITS)
        shared_ids = _OWN_EMBEDDINGS + tokens % _SHARED_EMBEDDINGS
        self._embedding_of = np.where(tokens < _OWN_EMBEDDINGS, tokens, shared_ids)
        self._priors_of = tokens[:, None] % powers + (powers - 1) // (_BASE - 1)
        self._digits_of = (tokens[:, None] // powers % _BASE).astype(np.uint8)

    def log_probabilities(
        self, tokens: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of the token at each position, given only its context."""
        result = np.empty(len(positions))
        for start in range(0, len(positions), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            forward = self._forward(tokens, positions[batch])
            digit_log_probs = np.log(
                forward.odds.take(forward.answers) / forward.totals.astype(np.float64)
            )
            result[batch] = digit_log_probs.reshape(-1, _DIGITS) @ np.ones(_DIGITS)
        return result

    def learn(
        self, tokens: np.ndarray, positions: np.ndarray, learning_rate: float
    ) -> None:
        """Run one Adam step, using the tokens at ``positions`` as targets."""
        layers = self._layers
        grads = self._slopes
        forward = self._forward(tokens, positions)
        errors = np.divide(
            forward.odds, forward.totals[:, None], out=forward.odds
        ).reshape(-1)
        errors[forward.answers] -= 1
        errors = errors.reshape(len(positions), -1)
        np.matmul(forward.hidden.T, errors, out=grads.output)
        errors = errors @ layers.output.T
        errors *= 1 - forward.hidden * forward.hidden
        np.matmul(forward.inputs.T, errors, out=grads.hidden)
        grads.bias[:] = np.ones(len(positions), np.float32) @ errors
        _scatter_sum(
            grads.embeddings, forward.neighbours.ravel(), errors @ layers.hidden.T
        )

        self._steps += 1
        self._momentum += 0.1 * (self._gradient - self._momentum)
        self._scale += 0.01 * (self._gradient * self._gradient - self._scale)
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        self.parameters -= step_size * self._momentum / np.sqrt(self._scale + 1e-4)
        np.clip(
            layers.output, -_MAX_OUTPUT_WEIGHT, _MAX_OUTPUT_WEIGHT, out=layers.output
        )

    def _forward(self, tokens: np.ndarray, positions: np.ndarray) -> _ForwardPass:
        layers = self._layers
        targets = tokens.take(positions)
        context_ids = self._embedding_of.take(
            tokens.take(positions[:, None] + _CONTEXT_OFFSETS)
        )
        inputs = layers.embeddings.take(context_ids, axis=0).reshape(len(positions), -1)
        hidden = np.tanh(inputs @ layers.hidden + layers.bias)
        scores = _fast_exp(hidden @ layers.output).reshape(-1, _BASE)
        scores *= self._priors.take(
            self._priors_of.take(targets, axis=0).ravel(), axis=0
        )
        target_indices = (
            np.arange(0, scores.size, _BASE)
            + self._digits_of.take(targets, axis=0).ravel()
        )
        return _ForwardPass(
            context_ids,
            inputs,
            hidden,
            scores,
            scores @ np.ones(_BASE, np.float32),
            target_indices,
        )


def _fast_exp(logits: np.ndarray) -> np.ndarray:
    """Approximate exp by linear interpolation between powers of two (Schraudolph, 1999).

    Each logit is written into the exponent bits of a float. The results are normalized afterwards,
    and training and scoring use the same approximation, so probabilities still sum to exactly one.
    """
    bits = np.multiply(
        logits, _FLOAT32_EXPONENT_SCALE / np.log(np.float32(2)), out=logits
    ).astype(np.int32)
    bits += np.float32(1).view(np.int32)
    return bits.view(np.float32)


def _scatter_sum(out: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Overwrite each row of ``out`` with the sum of the ``rows`` that ``indices`` maps to it."""
    # View as complex numbers to add two columns at a time.
    pairs = rows.view(np.complex64).reshape(len(indices), -1)
    totals = np.zeros((pairs.shape[1], len(out)), np.complex64)
    for total, column in zip(totals, pairs.T):
        np.add.at(total, indices, column)
    out.view(np.complex64)[:] = totals.T
