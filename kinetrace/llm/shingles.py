"""Shingle sets, MinHash signatures, and exact Jaccard clustering within a bounded group of sets."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kinetrace.llm.arrays import (
    counts_to_offsets,
    is_run_start,
    offsets_to_group_ids,
    ranges,
)
from kinetrace.llm.words import hash_ngrams, tokenize_whitespace


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are near duplicates if their sets of ``shingle_words``-word shingles meet the Jaccard ``threshold``."""

    threshold: float = 0.75
    shingle_words: int = 5

    def __post_init__(self):
        if not 0.5 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be from 0.5 to 1, and shingle_words at least 1"
            )

    def is_reached(self, intersection_size, size, other_size):
        """Check whether two sets meet the Jaccard threshold, using integer arithmetic. Accepts arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return (
            intersection_size * ratio.denominator
            >= (size + other_size - intersection_size) * ratio.numerator
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the offsets that delimit each set.

    A text with at least one word but fewer than ``shingle_size`` yields a single shingle.
    """
    words = tokenize_whitespace(texts)
    word_counts = words.counts
    padded_bounds = counts_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[ranges(padded_bounds[:-1], word_counts)] = words.hashes()

    n_shingles = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    shingles = hash_ngrams(padded, range(shingle_size))[
        ranges(padded_bounds[:-1], n_shingles)
    ]
    bounds = counts_to_offsets(n_shingles)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_distinct = is_run_start(shingles)
    is_distinct[bounds[:-1][n_shingles > 0]] = True
    return shingles[is_distinct], counts_to_offsets(is_distinct)[bounds]


def minhash(
    shingles: np.ndarray, bounds: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Compute each set's MinHash signature, with one 32-bit value per odd multiplier. Empty sets get all zeros."""
    is_nonempty = np.diff(bounds) > 0
    starts = bounds[:-1][is_nonempty]
    signatures = np.zeros((len(is_nonempty), len(multipliers)), np.uint32)
    # Keep the low bits of each minimum: they are as random as the shingle's, while the high bits are mostly zero.
    signatures[is_nonempty] = np.array(
        [np.minimum.reduceat(shingles * factor, starts) for factor in multipliers]
    ).T
    return signatures


def cluster_by_jaccard(
    shingles: np.ndarray, bounds: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Label each set with the lowest index in its connected component of the exact Jaccard similarity graph.

    A pair is skipped if it is already connected, or if either set shares too few shingles with the rest of the group.
    """
    sizes = np.diff(bounds)
    _, shingle_ids, doc_frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    n_shared = np.bincount(
        offsets_to_group_ids(bounds)[is_shared], minlength=len(sizes)
    )
    shared_offsets = counts_to_offsets(n_shared)

    cluster_ids = np.arange(len(sizes))
    in_current_set = np.zeros(len(doc_frequencies), bool)
    unvisited = (sizes > 0) & config.is_reached(n_shared, sizes, n_shared)
    for root in range(len(sizes)):
        frontier, unvisited[root] = [root] if unvisited[root] else [], False
        while frontier:
            current = frontier.pop()
            is_candidate = config.is_reached(
                np.minimum(n_shared, n_shared[current]), sizes, sizes[current]
            )
            candidates = np.flatnonzero(unvisited & is_candidate)
            if not len(candidates):
                continue
            current_shingles = shingle_ids[
                shared_offsets[current] : shared_offsets[current + 1]
            ]
            in_current_set[current_shingles] = True
            hits = in_current_set[
                shingle_ids[ranges(shared_offsets[candidates], n_shared[candidates])]
            ]
            in_current_set[current_shingles] = False
            intersection_sizes = np.add.reduceat(
                hits, counts_to_offsets(n_shared[candidates])[:-1], dtype=np.int64
            )
            neighbors = candidates[
                config.is_reached(intersection_sizes, sizes[candidates], sizes[current])
            ]
            cluster_ids[neighbors], unvisited[neighbors] = root, False
            frontier += neighbors.tolist()
    return cluster_ids
