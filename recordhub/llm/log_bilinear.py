"""A log-bilinear language model trained by noise-contrastive estimation (NCE).

A *unit* is an integer vocabulary id. The embeddings of the preceding units predict a vector for the
next. Units of similar frequency form a *class*, and a unit's probability is factored as
P(class) * P(unit | class). Each factor is proportional to the corpus frequency times the
exponentiated dot product of an output embedding and the prediction (Mnih and Teh, "A Fast and
Simple Algorithm for Training Neural Probabilistic Language Models", ICML 2012; Goodman, "Classes
for Fast Maximum Entropy Training", ICASSP 2001).

A *stream* concatenates the units of several documents, each left-padded with ``CONTEXT_SIZE``
copies of ``START``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

CONTEXT_SIZE = 4
DIMENSIONS = 16
START = 0

_NOISE_SAMPLES = 16
_LEARNING_RATE = 0.15
_NOISE_BATCH_SIZE = 1 << 20
_SCORING_BATCH_SIZE = 1 << 16
_MAX_MATRIX_CELLS = 1 << 17


def iter_windows(stream: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield windows of up to ``size`` target units, each prefixed with its context."""
    for start in range(0, len(stream) - CONTEXT_SIZE, size):
        yield stream[start : start + CONTEXT_SIZE + size]


def assign_frequency_classes(frequencies: np.ndarray) -> np.ndarray:
    """Bin units into classes of equal total sqrt frequency, so frequent units get small classes."""
    order = np.argsort(-frequencies, kind="stable")
    cumulative_sqrt = np.cumsum(np.sqrt(frequencies[order]))
    bins = np.ceil(cumulative_sqrt / cumulative_sqrt[-1] * math.isqrt(len(order)))
    classes = np.empty(len(order), np.uint16)
    classes[order] = np.unique(bins, return_inverse=True)[1]
    return classes


class Network:
    """Input embeddings, output embeddings and the context projection, stacked in one matrix."""

    def __init__(self, weights: np.ndarray, n_units: int) -> None:
        self.weights, self.units = weights, n_units

    @classmethod
    def untrained(cls, n_units: int, rng: np.random.Generator) -> Network:
        """Initialise a network that predicts the unigram distribution."""
        n_rows = 2 * n_units + math.isqrt(n_units) + CONTEXT_SIZE * DIMENSIONS
        network = cls(
            rng.normal(0, 0.1, (n_rows, DIMENSIONS)).astype(np.float32), n_units
        )
        network.outputs[:] = 0
        network.mixer[:] = np.tile(np.eye(DIMENSIONS), (CONTEXT_SIZE, 1)) / 2
        return network

    @property
    def outputs(self) -> np.ndarray:
        """The output embeddings of the units, followed by those of the classes."""
        return self.weights[self.units : -CONTEXT_SIZE * DIMENSIONS]

    @property
    def mixer(self) -> np.ndarray:
        return self.weights[-CONTEXT_SIZE * DIMENSIONS :]

    def predict(self, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the predicted vector for each target.

        The last component of a prediction is fixed at 1, so the last output weight acts as a bias.
        """
        embeddings = self.weights.take(window[:-1], axis=0).ravel()
        contexts = np.lib.stride_tricks.sliding_window_view(
            embeddings, CONTEXT_SIZE * DIMENSIONS
        )
        contexts = np.ascontiguousarray(contexts[::DIMENSIONS])
        predicted = contexts @ self.mixer
        predicted[:, -1] = 1
        return contexts, predicted


class Trainer:
    """Trains a network with AdaGrad to distinguish target units and classes from noise samples."""

    def __init__(
        self,
        network: Network,
        frequencies: np.ndarray,
        grad_squares: np.ndarray,
        seed: int,
    ):
        self.network = Network(network.weights.copy(), network.units)
        self.squares = grad_squares.copy()
        self._class_outputs = network.units + assign_frequency_classes(
            frequencies
        ).astype(np.int32)
        self._rng = np.random.default_rng(seed)
        self._frequencies = frequencies
        self._noise = np.empty(0, np.int32)
        self._places = np.empty(len(network.weights), np.int64)

    def step(self, window: np.ndarray) -> None:
        """Run one update. Every ``_NOISE_SAMPLES`` targets share that many unigram noise samples."""
        network = self.network
        window = np.pad(
            window,
            (0, -(len(window) - CONTEXT_SIZE) % _NOISE_SAMPLES),
            constant_values=START,
        )
        targets = window[CONTEXT_SIZE:]
        noise = self._draw_noise(len(targets))
        contexts, predicted = network.predict(window)
        mask = (targets != START).astype(np.float32)[:, None]
        group_shape = (-1, _NOISE_SAMPLES, DIMENSIONS)

        rows = []
        gradients = []
        grad_predicted = np.zeros_like(predicted)
        unit_ids = np.stack([targets, noise])
        for output_ids in (unit_ids, self._class_outputs.take(unit_ids)):
            pos_emb, neg_emb = network.outputs.take(output_ids, axis=0)
            grad_pos = mask * (
                1 - _nce_posterior(np.einsum("ij,ij->i", predicted, pos_emb)[:, None])
            )
            grad_neg = _nce_posterior(
                predicted.reshape(group_shape) @ neg_emb.reshape(group_shape).mT
            )
            grad_neg *= -mask.reshape(-1, _NOISE_SAMPLES, 1)
            grad_predicted += grad_pos * pos_emb + (
                grad_neg @ neg_emb.reshape(group_shape)
            ).reshape(pos_emb.shape)
            rows.append(network.units + output_ids.ravel())
            gradients += [
                grad_pos * predicted,
                (grad_neg.mT @ predicted.reshape(group_shape)).reshape(pos_emb.shape),
            ]
        grad_predicted[:, -1] = 0
        grad_input = np.zeros((len(window) - 1, DIMENSIONS), np.float32)
        for offset, projection in enumerate(np.split(network.mixer, CONTEXT_SIZE)):
            grad_input[offset : offset + len(targets)] += grad_predicted @ projection.T

        rows += [window[:-1], np.arange(-len(network.mixer), 0) + len(network.weights)]
        gradients += [grad_input, contexts.T @ grad_predicted]
        self._update(np.concatenate(rows), np.vstack(gradients))

    def _draw_noise(self, count: int) -> np.ndarray:
        """Draw fresh noise samples, as a fixed table would miss rare units in a large vocabulary."""
        if len(self._noise) < count:
            draws = self._rng.multinomial(
                max(count, _NOISE_BATCH_SIZE), self._frequencies
            )
            self._noise = self._rng.permutation(
                np.arange(len(draws), dtype=np.int32).repeat(draws)
            )
        noise, self._noise = self._noise[:count], self._noise[count:]
        return noise

    def _update(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        # Deduplicate rows without scanning the vocabulary: only one write per row survives.
        slots = self._places
        positions = np.arange(len(rows))
        slots[rows] = positions
        unique_rows = rows[slots[rows] == positions]
        slots[unique_rows] = np.arange(len(unique_rows))
        # View float pairs as complex numbers to accumulate two values at a time.
        flat_indices = slots[rows][:, None] * (DIMENSIONS // 2) + np.arange(
            DIMENSIONS // 2
        )
        grad_sums = np.zeros((len(unique_rows), DIMENSIONS), np.float32)
        np.add.at(
            grad_sums.view("c8").ravel(),
            flat_indices.ravel(),
            gradients.view("c8").ravel(),
        )
        self.squares[unique_rows] += (
            np.einsum("ij,ij->i", grad_sums, grad_sums) / DIMENSIONS
        )
        rates = np.where(
            unique_rows < 2 * self.network.units, _LEARNING_RATE, _LEARNING_RATE / 4
        ).astype(np.float32)
        self.network.weights[unique_rows] += (
            grad_sums * (rates / np.sqrt(self.squares[unique_rows]))[:, None]
        )


def _nce_posterior(scores: np.ndarray) -> np.ndarray:
    """Return the probability that a unit with each score is a true target rather than noise."""
    return 1 / (1 + _NOISE_SAMPLES * np.exp(-np.maximum(scores, -30)))


class Scorer:
    """Computes exactly normalised probabilities from each target's own predicted vector.

    Scoring a unit takes one sum over all classes and one over the units of its class, so the cost
    grows with the square root of the vocabulary size.
    """

    def __init__(self, network: Network, frequencies: np.ndarray):
        self._network = network
        self._classes = assign_frequency_classes(frequencies)
        class_freqs = np.bincount(self._classes, frequencies)
        self._between = _Softmax(
            network.outputs[network.units :][: len(class_freqs)], class_freqs
        )
        self._within = {
            class_id: _Softmax(network.outputs[unit_ids], frequencies[unit_ids])
            for class_id, unit_ids in _group_by_class(self._classes)
        }

    def log_gains(self, stream: np.ndarray) -> np.ndarray:
        """Return ln(model probability / unigram frequency) for each unit in the stream."""
        network = self._network
        gains = [np.zeros(CONTEXT_SIZE)]
        for window in iter_windows(stream, _SCORING_BATCH_SIZE):
            predicted = network.predict(window)[1]
            classes = self._classes.take(window[CONTEXT_SIZE:])
            target_emb = network.outputs.take(window[CONTEXT_SIZE:], axis=0)
            target_emb += network.outputs[network.units :].take(classes, axis=0)
            gain = np.einsum(
                "ij,ij->i", predicted, target_emb
            ) - self._between.log_sums(predicted)
            for class_id, indices in _group_by_class(classes):
                gain[indices] -= self._within[class_id].log_sums(
                    predicted.take(indices, axis=0)
                )
            gains.append(gain)
        return np.where(stream == START, 0.0, np.concatenate(gains))


class _Softmax:
    """The normaliser of a frequency-weighted softmax over a set of output embeddings."""

    def __init__(self, embeddings: np.ndarray, frequencies: np.ndarray) -> None:
        self._columns = embeddings.T.copy()
        self._shares = (frequencies / frequencies.sum()).astype(np.float32)

    def log_sums(self, predicted: np.ndarray) -> np.ndarray:
        """Return the frequency-weighted log-sum-exp of the logits for each prediction."""
        sums = np.empty(len(predicted), np.float32)
        step = max(1, _MAX_MATRIX_CELLS // len(self._shares))
        with np.errstate(all="ignore"):
            for start in range(0, len(predicted), step):
                logits = predicted[start : start + step] @ self._columns
                sums[start : start + step] = np.log(
                    np.exp(logits, out=logits) @ self._shares
                )
            # Recompute in log space any sums close to float32 overflow or underflow.
            for row in np.flatnonzero(~(np.abs(sums) < 60)):
                logits = predicted[row].astype(np.float64) @ self._columns
                sums[row] = np.logaddexp.reduce(logits + np.log(self._shares))
        return sums


def _group_by_class(classes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (class id, member indices) for each non-empty class."""
    groups = np.split(
        np.argsort(classes, kind="stable"), np.cumsum(np.bincount(classes))
    )
    return (
        (class_id, indices) for class_id, indices in enumerate(groups) if len(indices)
    )
