"""Hashed text features and FTRL-Proximal logistic regression over a bounded set of examples.

Based on McMahan et al. (2013), "Ad Click Prediction: a View from the Trenches". Each coordinate has its own
learning rate, which decays as gradients accumulate, and its weight is exactly zero until their sum exceeds the
L1 penalty. Features are hashed to 64 bits and stored in sparse tables, so collisions are negligible.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kinetrace.llm.arrays import HASH_MULTIPLIER, mix64, offsets_to_group_ids, sigmoid
from kinetrace.llm.words import hash_ngrams, hash_spans, tokenize_alphanumeric

# Bias feature, present in every text and exempt from the L1 penalty.
BIAS = np.uint64(0)


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts hashed n-gram and prefix features from text and computes their values."""

    grams: Sequence[Sequence[int]] = ((0,), (0, 1), (0, 2))
    """Word offsets for each n-gram type: unigrams, bigrams and skip-bigrams."""
    stem_bytes: Sequence[int] = (4, 5)
    """Prefix lengths in bytes. Prefix features let unseen inflections share a learned weight."""
    saturation: float = 4.0
    """BM25-style term frequency saturation: the most that repeated occurrences can add to the base value of 1."""

    def values(self, counts: np.ndarray) -> np.ndarray:
        """Convert occurrence counts to saturated feature values."""
        return (counts * (self.saturation + 1) / (counts + self.saturation)).astype(
            np.float32
        )

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and hashes of all occurrences, one pair of arrays per feature type."""
        words = tokenize_alphanumeric(texts)
        hashes = words.hashes()
        text_indices = offsets_to_group_ids(words.bounds)
        yield np.arange(len(texts)), np.full(len(texts), BIAS)
        for offsets in self.grams:
            ngrams = hash_ngrams(hashes, offsets)
            in_same_text = text_indices[: len(ngrams)] == text_indices[offsets[-1] :]
            yield text_indices[: len(ngrams)][in_same_text], ngrams[in_same_text]
        for n_bytes in self.stem_bytes:
            has_prefix = words.length >= n_bytes
            yield text_indices[has_prefix], mix64(
                hash_spans(
                    words.data,
                    words.start[has_prefix],
                    np.full(has_prefix.sum(), n_bytes),
                )
                + HASH_MULTIPLIER
            )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer. Per-coordinate state is ``z`` (adjusted gradient sum) and ``n`` (sum of squared gradients)."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.5
    """The L1 penalty per pass over a shard."""
    l2: float = 0.0

    def weights(self, z: np.ndarray, n: np.ndarray, threshold) -> np.ndarray:
        excess = np.maximum(np.abs(z) - threshold, 0)
        return -np.copysign(excess, z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        active_indices: np.ndarray,
        values: np.ndarray,
        label: int,
        threshold: float,
    ) -> None:
        """Update ``z`` and ``n`` in place from one sparse example. The bias must be first in ``active_indices``."""
        old_z = z[active_indices]
        old_n = n[active_indices]
        weights = self.weights(old_z, old_n, threshold)
        weights[0] = self.weights(old_z[0], old_n[0], 0)
        gradient = (sigmoid((weights * values).sum()) - label) * values
        n[active_indices] = new_n = old_n + gradient**2
        z[active_indices] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


def count_pairs(
    text_indices: np.ndarray, feature_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs and their counts."""
    pairs, counts = np.unique(text_indices << 32 | feature_indices, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
