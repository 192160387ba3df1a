"""A bag-of-subwords text classifier (Joulin et al., 2016; Bojanowski et al., 2017).

Each character n-gram of a word, including the word boundaries, has an embedding. A text is
represented by the mean of its embeddings, which a linear softmax layer maps to class probabilities.
The embeddings and softmax layer are trained jointly. A misspelt word shares most n-grams with the
correct spelling, so the two have similar embeddings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimsieve.llm.arrays import HASH_MULTIPLIERS, lengths_to_offsets, find_runs
from claimsieve.llm.words import CharNormalizer

SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 22

_STEP, _SPREAD = HASH_MULTIPLIERS[:2].astype(np.uint32)

# Shorter texts are padded with zero vectors so one spurious subword cannot dominate the prediction.
_MIN_BAG_SIZE = 800

# Adam hyperparameters: learning rate, beta1 and beta2.
_RATE, _MOMENTUM, _MEMORY = 0.03, 0.9, 0.99


class SubwordBags(NamedTuple):
    """Sparse text-by-subword matrix: row lengths, vocabulary indices and normalised frequencies."""

    sizes: np.ndarray
    subwords: np.ndarray
    shares: np.ndarray

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average the per-subword `values` for each text. Out-of-vocabulary subwords count as 0."""
        terms = np.append(values.take(self.subwords) * self.shares, 0)
        return np.add.reduceat(terms, lengths_to_offsets(self.sizes)[:-1]) * (
            self.sizes > 0
        )

    def spread(self, values: np.ndarray, vocab_size: int) -> np.ndarray:
        """Sum per-text `values` by subword, weighted by frequency (the transpose of `average`)."""
        return np.bincount(
            self.subwords, values.repeat(self.sizes) * self.shares, vocab_size
        )


class Vocabulary:
    """Sorted hash buckets of the subwords that have embeddings, each with an `evidence` score."""

    def __init__(
        self, normalizer: CharNormalizer, buckets: np.ndarray, evidence: np.ndarray
    ) -> None:
        self._alphabet = normalizer
        self._buckets = buckets
        self.evidence = evidence
        self._known = np.zeros(1 << BUCKET_BITS, bool)
        self._known[buckets] = True

    def __len__(self) -> int:
        return len(self._buckets)

    def bags(self, texts: pa.Array) -> SubwordBags:
        """Convert each text to a bag of subwords."""
        chars, starts = self._alphabet.letters(texts)
        totals = np.zeros(len(texts), np.int64)
        packed_pairs = []
        for buckets, is_subword in _iter_ngram_buckets(chars):
            totals += np.add.reduceat(is_subword, starts[:-1] - 1, dtype=np.int32)
            packed_pairs.append(
                _pack_text_buckets(
                    buckets, is_subword & self._known.take(buckets), starts
                )
            )
        text_idx, buckets, counts = _count_text_buckets(packed_pairs)
        frequencies = (counts / np.maximum(totals, _MIN_BAG_SIZE)[text_idx]).astype(
            np.float32
        )
        subwords = self._buckets.searchsorted(buckets).astype(np.int32)
        return SubwordBags(
            np.bincount(text_idx, minlength=len(texts)), subwords, frequencies
        )


class SubwordModel(NamedTuple):
    """Subword embeddings with the weights and biases of a two-class softmax layer."""

    vocabulary: Vocabulary
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the mean subword embedding of each text, or zeros if it has no words."""
        bags = self.vocabulary.bags(texts)
        return np.column_stack(
            [bags.average(dimension) for dimension in self.vectors.T]
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        return _softmax(self.embed(texts) @ self.weights + self.biases)[:, 1]


def distinct_subwords(
    normalizer: CharNormalizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, subword bucket) pairs in `texts`."""
    chars, starts = normalizer.letters(texts)
    return _count_text_buckets(
        [_pack_text_buckets(*ngrams, starts) for ngrams in _iter_ngram_buckets(chars)]
    )[:2]


def train(
    vocabulary: Vocabulary,
    bags: SubwordBags,
    labels: np.ndarray,
    dimensions: int,
    steps: int,
    weight_decay: float,
    seed: int,
) -> SubwordModel:
    """Jointly fit the embeddings and softmax layer with full-batch Adam on cross-entropy loss.

    Each class's total weight is proportional to the square root of its size. Each embedding has
    its own scale factor, so weight decay penalises subwords for weak evidence rather than rarity.
    """
    vocab_size = len(vocabulary)
    class_counts = np.bincount(labels, minlength=2)
    targets = np.eye(2)[labels]
    sample_weights = 1 / (
        np.sqrt(class_counts[labels, None]) * np.sqrt(class_counts).sum()
    )
    relative_evidence = vocab_size * vocabulary.evidence / vocabulary.evidence.sum()
    scales = np.sqrt(
        relative_evidence
        * len(labels)
        / np.bincount(bags.subwords, bags.shares**2, vocab_size)
    )[:, None]

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.001, (vocab_size, dimensions))
    weights = rng.normal(0, 0.1, (dimensions, 2))
    biases = np.log(class_counts + [1.0, 0.5])
    parameters = (vectors, weights, biases)
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for step in range(1, steps + 1 if vocab_size else 0):
        # Averaging commutes with the linear layer, and two logits are cheaper to average.
        subword_logits = (scales * vectors) @ weights
        logits = (
            np.column_stack([bags.average(column) for column in subword_logits.T])
            + biases
        )
        logit_grads = (_softmax(logits) - targets) * sample_weights
        subword_grads = scales * np.column_stack(
            [bags.spread(column, vocab_size) for column in logit_grads.T]
        )
        gradients = (
            subword_grads @ weights.T + weight_decay * vectors,
            vectors.T @ subword_grads + weight_decay * weights,
            logit_grads.sum(axis=0),
        )
        step_size = _RATE * (1 - (step - 1) / steps) / (1 - _MOMENTUM**step)
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
            param -= (
                step_size
                * first_moment
                / (np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-12)
            )
    return SubwordModel(vocabulary, scales * vectors, weights, biases)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _iter_ngram_buckets(chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash bucket at every position and a within-word mask."""
    size = len(chars)
    padded = np.pad(chars, (0, LONGEST))
    hashes = chars + _SPREAD
    is_subword = np.ones(size, bool)
    for offset in range(1, LONGEST):
        next_chars = padded[offset : offset + size]
        hashes *= _STEP
        hashes += next_chars
        if offset + 1 >= SHORTEST:
            yield (hashes * _SPREAD) >> np.uint32(32 - BUCKET_BITS), is_subword
        is_subword = is_subword & (next_chars > 0)


def _pack_text_buckets(
    buckets: np.ndarray, mask: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Pack each bucket selected by `mask` into an integer with its text index in the high bits."""
    positions = np.flatnonzero(mask)
    counts = np.diff(positions.searchsorted(starts - 1))
    return np.repeat(np.arange(len(counts)) << BUCKET_BITS, counts) | buckets.take(
        positions
    )


def _count_text_buckets(
    packed_pairs: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs = np.concatenate(packed_pairs)
    pairs.sort()
    run_starts, counts = find_runs(pairs)
    return *np.divmod(pairs[run_starts], 1 << BUCKET_BITS), counts
