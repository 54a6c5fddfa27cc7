"""A small convolutional text classifier (Kim, 2014) in NumPy.

Each word vector is the sum of two hashed embeddings: one for the word and one for its prefix, which inflected
forms share. Only hashes that occur in at least two training texts get an embedding. All others map to the zero
vector, so the long tail of rare words cannot collide with indicative words.

Filters of several kernel widths are convolved over the vectors, followed by k-max pooling and a logistic output
layer. Pooling more than one activation lets the model distinguish an isolated word from sustained use.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from io import BytesIO

import numpy as np
import pandas as pd

from meterflow.llm.words import split_words, sorted_distinct, hash_windows, hash_words

EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
POOL_TOP_K = 3
STEM_BYTES = 5

TRAINING_STEPS = 300
BATCH_SIZE = 32
LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.002

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_NUM_FILTERS = len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH
# All filters are stored at the maximum kernel width, with weights beyond their actual width masked to zero.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM)
    < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None] * EMBEDDING_DIM
)
_OVERLAP_OFFSETS = np.arange(1 - _MAX_KERNEL_WIDTH, _MAX_KERNEL_WIDTH)[:, None]
_PADDING = POOL_TOP_K * len(_OVERLAP_OFFSETS)
# Prior odds that a word is indicative of label 1, and the fraction of such a word's occurrences in label 0 texts.
_INDICATIVE_PRIOR_ODDS = 0.001
_NOISE_FRACTION = 0.01
# Extra weight for a word that occurs more than once in the same text.
_REPEAT_EVIDENCE_WEIGHT = 0.5
_DEDUP_SKETCH_SIZE = 8


def compute_word_keys(text: str) -> np.ndarray:
    """Return two rows of keys: each word's hash, and its prefix bytes packed into an integer."""
    words = split_words(text)
    return np.stack(
        (hash_words(words), np.array(words, f"S{STEM_BYTES}").astype("S8").view("<i8"))
    )


@dataclass(frozen=True)
class TextCnn:
    keys: np.ndarray
    # One row per key, followed by the zero vector for unknown keys and padding.
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def untrained(
        cls, keys: np.ndarray, base_rate: float, rng: np.random.Generator
    ) -> "TextCnn":
        """Initialize a network with embeddings for ``keys`` that scores every text as ``base_rate``."""
        embeddings = np.vstack(
            (rng.normal(0, 0.01, (len(keys), EMBEDDING_DIM)), np.zeros(EMBEDDING_DIM))
        )
        filters = rng.normal(0, 0.3, _KERNEL_MASK.shape) * _KERNEL_MASK
        intercept = np.array([math.log(base_rate / (1 - base_rate))])
        arrays = (
            embeddings,
            filters,
            np.zeros(_NUM_FILTERS),
            np.zeros((POOL_TOP_K, _NUM_FILTERS)),
            intercept,
        )
        return cls(keys, *(array.astype(np.float32) for array in arrays))

    @classmethod
    def fit(
        cls, texts: Sequence[str], labels: Sequence[int], seed: int = 0
    ) -> "TextCnn":
        """Train on class-balanced batches. The result is deterministic for the same examples and seed.

        If either class is missing, training is skipped and every text is scored as the smoothed positive rate.
        """
        rng = np.random.default_rng(seed)
        texts, labels = _deduplicate_texts(texts, labels)
        if len(set(labels)) < 2:
            return cls.untrained(
                np.empty(0, np.int64), (labels.sum() + 1) / (len(labels) + 3), rng
            )

        # Rehash the texts on each pass, because the hashes take several times as much memory as the texts.
        network = cls.untrained(_find_repeated_keys(texts), 0.5, rng)
        examples = [network.rows(compute_word_keys(text)) for text in texts]
        network.embeddings[:-1, 0] = _estimate_indicative_probabilities(
            examples, labels, len(network.keys)
        )
        network._descend(examples, labels, rng)
        return network

    @classmethod
    def from_bytes(cls, data: bytes) -> "TextCnn":
        return cls(**np.load(BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the arrays in NumPy's ``.npz`` format, with no executable code."""
        buffer = BytesIO()
        np.savez(buffer, **asdict(self))
        return buffer.getvalue()

    def score(self, text: str) -> float:
        return self.forward(self.rows(compute_word_keys(text)))[0]

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Map word keys to embedding indices (-1 if unknown), padded so k-max pooling works even on empty text."""
        indices = np.full((2, keys.shape[1] + _PADDING), -1, np.int32)
        indices[:, :-_PADDING] = self._index.get_indexer(keys.ravel()).reshape(
            keys.shape
        )
        return indices

    def forward(self, indices: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the score, each filter's top-k activations in non-overlapping windows, and their start positions."""
        vectors = self.embeddings.take(indices[0], axis=0) + self.embeddings.take(
            indices[1], axis=0
        )
        num_windows = len(vectors) - _MAX_KERNEL_WIDTH + 1
        feature_maps = (
            self.filters
            @ np.hstack(
                [vectors[i : i + num_windows] for i in range(_MAX_KERNEL_WIDTH)]
            ).T
        )
        filter_ids = np.arange(_NUM_FILTERS)
        positions = np.empty(self.weights.shape, int)
        pooled = np.empty_like(self.weights)
        for rank in range(POOL_TOP_K):
            positions[rank] = feature_maps.argmax(axis=1)
            pooled[rank] = np.maximum(
                feature_maps[filter_ids, positions[rank]] + self.biases, 0
            )
            feature_maps[
                filter_ids,
                np.minimum(np.abs(positions[rank] + _OVERLAP_OFFSETS), num_windows - 1),
            ] = -np.inf
        return (
            (
                1
                + math.tanh(
                    float(np.vdot(pooled, self.weights) + self.intercept[0]) / 2
                )
            )
            / 2,
            pooled,
            positions,
        )

    def gradients(
        self, indices: np.ndarray, label: int
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return log loss gradients for ``layers``, the pooled windows' embedding indices, and their gradients."""
        score, pooled, positions = self.forward(indices)
        error = score - label
        conv_grads = error * self.weights * (pooled > 0)
        window_indices = indices[:, positions[..., None] + np.arange(_MAX_KERNEL_WIDTH)]
        windows = self.embeddings[window_indices].sum(axis=0)
        filter_grads = (
            conv_grads[..., None] * windows.reshape(POOL_TOP_K, *_KERNEL_MASK.shape)
        ).sum(axis=0) * _KERNEL_MASK
        layer_grads = [
            filter_grads,
            conv_grads.sum(axis=0),
            error * pooled,
            np.array([error]),
        ]
        return (
            layer_grads,
            window_indices,
            (conv_grads[..., None] * self.filters).reshape(windows.shape),
        )

    @property
    def layers(self) -> list[np.ndarray]:
        return [self.filters, self.biases, self.weights, self.intercept]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def _descend(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Train the layers with Adam. Embeddings use SGD at a low learning rate to avoid overfitting rare words."""
        indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        # Add an empty negative example to every batch so out-of-vocabulary text is not classified as positive.
        empty_example = self.rows(compute_word_keys(""))
        first_moments, second_moments = (
            [np.zeros(layer.shape) for layer in self.layers] for _ in range(2)
        )
        for step in range(1, TRAINING_STEPS + 1):
            batch_indices = np.concatenate(
                [rng.choice(group, BATCH_SIZE // 2) for group in indices_by_label]
            )
            batch = [
                (empty_example, 0),
                *((examples[i], int(labels[i])) for i in batch_indices),
            ]
            layer_grads, window_indices, embedding_grads = zip(
                *(self.gradients(*example) for example in batch)
            )
            flat_indices = np.stack(window_indices, axis=1)[
                ..., None
            ] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
            for indices in flat_indices:
                np.subtract.at(
                    self.embeddings.reshape(-1),
                    indices.ravel(),
                    EMBEDDING_LEARNING_RATE * np.ravel(embedding_grads),
                )
            self.embeddings[-1] = 0
            for layer, m, v, gradients in zip(
                self.layers, first_moments, second_moments, zip(*layer_grads)
            ):
                gradient = np.mean(gradients, axis=0)
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                layer -= (
                    LEARNING_RATE
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                )


def _deduplicate_texts(
    texts: Sequence[str], labels: Sequence[int]
) -> tuple[list[str], np.ndarray]:
    """Drop near-duplicates: texts whose bottom-k shingle hashes were mostly seen before with the same label.

    Otherwise, every rare word in a heavily duplicated text would appear predictive of its label.
    """
    seen, unique_indices = set(), []
    for i, (text, label) in enumerate(zip(texts, labels)):
        shingles = sorted_distinct(
            hash_windows(hash_words(split_words(text)), range(3))
        )
        sketch = set((shingles[:_DEDUP_SKETCH_SIZE] ^ label).tolist())
        if len(sketch & seen) <= len(sketch) // 2:
            unique_indices.append(i)
        seen |= sketch
    return [texts[i] for i in unique_indices], np.array(
        [labels[i] for i in unique_indices], int
    )


def _find_repeated_keys(texts: Sequence[str]) -> np.ndarray:
    buffer = bytearray()
    for text in texts:
        buffer += sorted_distinct(compute_word_keys(text).ravel()).tobytes()
    keys = np.frombuffer(buffer, np.int64)
    keys.sort()
    repeat_mask = keys[1:] == keys[:-1]
    repeat_mask[1:] &= ~repeat_mask[:-1]
    return keys[1:][repeat_mask]


def _estimate_indicative_probabilities(
    examples: Sequence[np.ndarray], labels: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Estimate the probability that each key is indicative of label 1 rather than independent of the label.

    Max pooling propagates gradients to only a few words per text, so with random initialization it rarely finds
    the indicative words among thousands. One embedding dimension is initialized with these probabilities instead.
    """
    weighted_counts = np.zeros((2, vocab_size))
    for example, label in zip(examples, labels):
        indices, counts = np.unique(example[example >= 0], return_counts=True)
        weighted_counts[label, indices] += 1 + _REPEAT_EVIDENCE_WEIGHT * (counts > 1)
    base_rates = (weighted_counts.sum(axis=1) + 1) / (weighted_counts.sum() + 2)
    log_odds = (
        math.log(_INDICATIVE_PRIOR_ODDS)
        + np.log([_NOISE_FRACTION, 1 - _NOISE_FRACTION] / base_rates) @ weighted_counts
    )
    return (1 + np.tanh(log_odds / 2)) / 2
