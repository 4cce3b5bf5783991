"""A convolutional text classifier in NumPy: hashed word embeddings, filters of several widths, max pooling.

See Kim, "Convolutional Neural Networks for Sentence Classification", EMNLP 2014. Max pooling lets a single phrase
determine the score regardless of text length, and routes each filter's gradient to one window, which keeps training
steps cheap. A word's vector is the sum of its own embedding and those of its stems, so unseen inflections share
embeddings with related words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from landfall.llm.words import mix64, split_terms

_PADDING = 0
_WINDOWS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class ConvNetConfig:
    """Architecture and training hyperparameters. Stems are word prefixes with the byte lengths in ``stem_bytes``."""

    buckets: int = 1 << 20
    dimensions: int = 8
    stem_bytes: tuple[int, ...] = (4, 6, 8)
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    least_steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.03
    seed: int = 0

    @property
    def rows_per_word(self) -> int:
        return 1 + len(self.stem_bytes)


def hash_word_buckets(texts: pa.Array, config: ConvNetConfig) -> list[np.ndarray]:
    """Hash each text's words and their stems to embedding indices, padding every text to fit the widest filter."""
    words = split_terms(texts)
    stems = (
        replace(words, ends=np.minimum(words.ends, words.starts + size))
        for size in config.stem_bytes
    )
    hashes = [
        words.hashes,
        *(
            mix64(stem.hashes + np.uint64(size))
            for stem, size in zip(stems, config.stem_bytes)
        ),
    ]
    indices = (np.column_stack(hashes) % np.uint64(config.buckets - 1)).astype(
        np.int32
    ) + 1
    padding = max(config.widths)
    padded = np.insert(indices, np.repeat(words.offsets[1:], padding), _PADDING, axis=0)
    return np.split(padded, words.offsets[1:] + padding * np.arange(1, len(texts) + 1))[
        :-1
    ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class ConvNet:
    """A convolutional text classifier. Filters share one matrix, zero-padded to equal width by the ``taps`` mask."""

    def __init__(self, config: ConvNetConfig):
        self.design = config
        rng = np.random.default_rng(config.seed)
        widths = np.repeat(config.widths, config.filters_per_width)
        self.reach = np.arange(widths.max())
        self.taps = np.repeat(self.reach < widths[:, None], config.dimensions, axis=1)
        # Initialize embeddings to zero so that words unseen in training are neutral.
        self.embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
        self.filters = (
            self.taps * rng.normal(0, 0.3, self.taps.shape) / widths[:, None]
        ).astype(np.float32)
        self.filter_biases = np.full(len(widths), 0.1, np.float32)
        self.weights = rng.normal(0, 0.1, len(widths)).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def pool(self, text: np.ndarray) -> np.ndarray:
        """Return the embedding indices of the window with the highest activation for each filter."""
        maxima = np.full(len(self.filters), -np.inf, np.float32)
        positions = np.zeros(len(self.filters), np.int64)
        for start in range(0, len(text) - self.reach[-1], _WINDOWS_PER_BATCH):
            chunk = text[start : start + _WINDOWS_PER_BATCH + self.reach[-1]]
            vectors = self.embeddings.take(chunk.T, axis=0).sum(axis=0)
            shape = (len(vectors) - self.reach[-1], self.filters.shape[1])
            activations = (
                self.filters
                @ np.ndarray(shape, np.float32, vectors, strides=vectors.strides)
                .copy()
                .T
            )
            argmax = activations.argmax(axis=1)
            chunk_max = activations[np.arange(len(argmax)), argmax]
            positions = np.where(chunk_max > maxima, start + argmax, positions)
            maxima = np.maximum(chunk_max, maxima)
        return text[positions[:, None] + self.reach]

    def _forward(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
        shape = (
            len(texts),
            len(self.filters),
            len(self.reach),
            self.design.rows_per_word,
        )
        indices = np.array([self.pool(text) for text in texts], np.int32).reshape(shape)
        windows = self.embeddings[indices].sum(axis=3).reshape(-1, *self.filters.shape)
        features = np.maximum(
            (windows * self.filters).sum(axis=2) + self.filter_biases, 0
        )
        return (
            indices,
            windows,
            features,
            sigmoid(
                (features * self.weights).sum(axis=1, dtype=np.float64) + self.bias
            ),
        )

    def scores(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each text encoded by ``hash_word_buckets``."""
        return self._forward(texts)[-1]

    def dense_parameters(self) -> list[np.ndarray]:
        return [self.filters, self.filter_biases, self.weights, self.bias]

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Compute the gradients of the summed log loss.

        Returns the gradients of ``dense_parameters``, the affected embedding indices, and a gradient for each index.
        """
        indices, windows, features, scores = self._forward(texts)
        errors = (scores - labels).astype(np.float32)
        pooled_grads = errors[:, None] * self.weights * (features > 0)
        filter_grads = (pooled_grads[..., None] * windows).sum(axis=0) * self.taps
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            errors @ features,
            errors.sum(),
        ]
        word_grads = (pooled_grads[..., None] * self.filters).reshape(
            -1, self.design.dimensions
        )
        return (
            dense_grads,
            indices.reshape(-1),
            np.repeat(word_grads, indices.shape[-1], axis=0),
        )


def _estimate_bucket_lift(
    texts: Sequence[np.ndarray], labels: np.ndarray, buckets: int
) -> np.ndarray:
    """Conservatively estimate how far the positive rate of texts containing each bucket exceeds the base rate."""
    doc_counts = np.zeros((2, buckets), np.float32)
    for text, label in zip(texts, labels):
        doc_counts[label, text] += 1
    return np.maximum(
        np.maximum(doc_counts[1] - 1, 0) / (doc_counts.sum(axis=0) + 3) - labels.mean(),
        0,
    )


def train(
    texts: Sequence[np.ndarray], labels: np.ndarray, config: ConvNetConfig
) -> ConvNet:
    """Train a model on texts from ``hash_word_buckets`` and 0/1 labels, using Adam plus sparse SGD for embeddings.

    Max pooling only backpropagates through the selected windows, which would rarely be informative under random
    initialization. The first embedding dimension is therefore initialized from per-label word counts. With fewer than
    two classes, every score is the smoothed positive rate.
    """
    model = ConvNet(config)
    rng = np.random.default_rng(config.seed)
    model.bias[:] = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    if labels.all() or not labels.any():
        model.weights[:] = 0
        return model
    model.embeddings[1:, 0] = (
        4
        * _estimate_bucket_lift(texts, labels, config.buckets)[1:]
        / math.sqrt(config.rows_per_word)
    )
    epochs = max(
        config.epochs, math.ceil(config.least_steps * config.batch_size / len(texts))
    )
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
    moments = [
        (np.zeros_like(param), np.zeros_like(param))
        for param in model.dense_parameters()
    ]
    for step, start in enumerate(range(0, len(order), config.batch_size), start=1):
        batch, decay = order[start : start + config.batch_size], 1 - start / len(order)
        dense_grads, indices, sparse_grads = model.gradients(
            [texts[i] for i in batch], labels[batch]
        )
        for param, grad, (first_moment, second_moment) in zip(
            model.dense_parameters(), dense_grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            param -= decay * config.learning_rate * update
        np.subtract.at(
            model.embeddings, indices, decay * config.embedding_rate * sparse_grads
        )
        model.embeddings[_PADDING] = 0
    return model
