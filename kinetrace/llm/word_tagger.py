"""A conditional random field for word-level language identification, trained on code-switched sequences."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from kinetrace.llm.arrays import (
    HASH_MULTIPLIER,
    counts_to_offsets,
    offsets_to_group_ids,
    ranges,
)
from kinetrace.llm.crf import forward_backward
from kinetrace.llm.words import Words, sliding_uint64_view

FEATURE_BITS = 18
_AFFIX_BYTES = (1, 2, 4)
_GRAM_BYTES = 3
_LEXICON_COUNT, _LEXICON_GRADES = 3, 4
_RUNS_PER_SEQUENCE, _SEQUENCES_PER_STEP = 4, 64


@dataclass(frozen=True)
class Lexicon:
    """Frequent training words, each with its most common language and that language's bucketed share."""

    hashes: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, labels: np.ndarray, n_labels: int) -> "Lexicon":
        unique_hashes, word_ids = np.unique(hashes, return_inverse=True)
        pairs, counts = np.unique(word_ids * n_labels + labels, return_counts=True)
        count_order = np.argsort(counts, kind="stable")
        top_label, top_count = np.zeros((2, len(unique_hashes)), np.int64)
        top_label[pairs[count_order] // n_labels] = pairs[count_order] % n_labels
        top_count[pairs[count_order] // n_labels] = counts[count_order]
        totals = np.bincount(word_ids, minlength=len(unique_hashes))
        share_bucket = (_LEXICON_GRADES * top_count - 1) // totals
        is_frequent = totals >= _LEXICON_COUNT
        return cls(
            unique_hashes[is_frequent],
            (1 + top_label * _LEXICON_GRADES + share_bucket)[is_frequent],
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the lexicon entry for each word hash, or 0 for unknown words."""
        return np.append(self.entries, 0)[pd.Index(self.hashes).get_indexer(hashes)]


@dataclass(frozen=True)
class WordFeatures:
    """Hashed features, computed once for each distinct word."""

    kinds: np.ndarray
    """The distinct-word index of each word occurrence."""
    fixed: np.ndarray
    """Prefix, suffix, whole-word and lexicon features, with shape (n_templates, n_distinct_words)."""
    grams: np.ndarray
    gram_bounds: np.ndarray
    """Offsets into ``grams`` for each distinct word's character n-grams, which include the surrounding spaces."""

    @classmethod
    def of(cls, words: Words, lexicon: Lexicon) -> "WordFeatures":
        word_ids, hashes = pd.factorize(words.hashes())
        representatives = np.empty(len(hashes), np.int64)
        representatives[word_ids] = np.arange(len(word_ids))
        start = words.start[representatives]
        length = words.length[representatives]
        uint64_view = sliding_uint64_view(words.data)

        def read_bytes(offsets: np.ndarray, n_bytes) -> np.ndarray:
            return uint64_view[offsets] & ~(~np.uint64(0) << np.uint64(8 * n_bytes))

        affix_sizes = [np.minimum(length, n_bytes) for n_bytes in _AFFIX_BYTES]
        templates = [
            *(read_bytes(start, size) for size in affix_sizes),
            *(read_bytes(start + length - size, size) for size in affix_sizes),
            hashes,
            lexicon.look_up(hashes).astype(np.uint64),
        ]
        fixed = np.array(
            [
                _hash_to_buckets(values, template_id)
                for template_id, values in enumerate(templates, 1)
            ]
        )
        return cls(
            word_ids,
            fixed,
            _hash_to_buckets(read_bytes(ranges(start - 1, length), _GRAM_BYTES), 0),
            counts_to_offsets(length),
        )

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Return emission scores (summed feature weights) with shape (n_words, n_labels)."""
        scores = sum(weights.take(template, axis=0) for template in self.fixed)
        for label, column in enumerate(np.ascontiguousarray(weights.T)):
            scores[:, label] += np.add.reduceat(
                column[self.grams], self.gram_bounds[:-1]
            )
        return scores.take(self.kinds, axis=0)

    def listed(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' features as parallel arrays of positions in ``word_indices`` and feature ids."""
        word_ids = self.kinds[word_indices]
        ngram_counts = self.gram_bounds[word_ids + 1] - self.gram_bounds[word_ids]
        positions = np.concatenate(
            [
                np.tile(np.arange(len(word_ids)), len(self.fixed)),
                offsets_to_group_ids(counts_to_offsets(ngram_counts)),
            ]
        )
        ngrams = self.grams[ranges(self.gram_bounds[word_ids], ngram_counts)]
        return positions, np.concatenate([self.fixed[:, word_ids].ravel(), ngrams])


def _hash_to_buckets(values: np.ndarray, template_id: int) -> np.ndarray:
    return (
        (values ^ np.uint64(template_id << 40)) * HASH_MULTIPLIER
        >> np.uint64(64 - FEATURE_BITS)
    ).view(np.int64)


@dataclass(frozen=True)
class WordTagger:
    lexicon: Lexicon
    weights: np.ndarray
    """Emission weights, indexed by hashed feature and label."""
    transitions: np.ndarray
    """Transition weights, indexed by label and next label."""

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal label probabilities given its full text, with shape (n_words, n_labels)."""
        emissions = WordFeatures.of(words, self.lexicon).emissions(self.weights)
        return forward_backward(emissions, words.bounds, self.transitions).labels


def train_tagger(
    runs: Words,
    run_labels: np.ndarray,
    n_labels: int,
    *,
    epochs: int,
    rate: float,
    switch_share: float,
    seed: int
) -> WordTagger:
    """Train with AdaGrad, maximizing the conditional likelihood of sequences built from monolingual word runs."""
    word_labels = np.repeat(run_labels, runs.counts)
    lexicon = Lexicon.of(runs.hashes(), word_labels, n_labels)
    features = WordFeatures.of(runs, lexicon)
    rng = np.random.default_rng(seed)
    weights = np.zeros((1 << FEATURE_BITS, n_labels), np.float32)
    transitions = np.zeros((n_labels, n_labels))
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)

    for _ in range(epochs):
        order = _code_switched_order(run_labels, switch_share, rng)
        for batch_start in range(
            0, len(order), _RUNS_PER_SEQUENCE * _SEQUENCES_PER_STEP
        ):
            batch_runs = order[
                batch_start : batch_start + _RUNS_PER_SEQUENCE * _SEQUENCES_PER_STEP
            ]
            counts = runs.bounds[batch_runs + 1] - runs.bounds[batch_runs]
            word_indices = ranges(runs.bounds[batch_runs], counts)
            bounds = np.append(
                counts_to_offsets(counts)[:-1:_RUNS_PER_SEQUENCE], len(word_indices)
            )
            true_labels = word_labels[word_indices]

            positions, feature_ids = features.listed(word_indices)
            feature_codes, active_features = pd.factorize(feature_ids)
            posterior = forward_backward(
                _sum_by_group(positions, weights[feature_ids], len(word_indices)),
                bounds,
                transitions,
            )
            gradient = _sum_by_group(
                feature_codes,
                (np.eye(n_labels)[true_labels] - posterior.labels)[positions],
                len(active_features),
            )
            weight_accumulator[active_features] += gradient**2
            weights[active_features] += (
                rate * gradient / np.sqrt(weight_accumulator[active_features])
            )

            gradient = -posterior.transitions
            same_sequence = np.diff(offsets_to_group_ids(bounds)) == 0
            np.add.at(
                gradient,
                (true_labels[:-1][same_sequence], true_labels[1:][same_sequence]),
                1,
            )
            transition_accumulator += gradient**2
            # Use a higher learning rate so a transition update matches the combined update of a word's many features.
            transitions += 10 * rate * gradient / np.sqrt(transition_accumulator)
    return WordTagger(lexicon, weights, transitions)


def _code_switched_order(
    run_labels: np.ndarray, switch_share: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random run order that forms monolingual sequences, with a ``switch_share`` fraction of runs swapped."""
    order = np.lexsort([rng.random(len(run_labels)), run_labels])
    is_switched = rng.random(len(order)) < switch_share
    order[is_switched] = rng.permutation(order[is_switched])
    sequence_ids = np.arange(len(order)) // _RUNS_PER_SEQUENCE
    return order[np.argsort(rng.random(len(order))[sequence_ids], kind="stable")]


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(groups, column, n_groups) for column in rows.T]
    ).astype(float)
