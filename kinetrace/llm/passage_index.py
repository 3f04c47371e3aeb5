"""Index a bounded set of passages for approximate substring search in other texts."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kinetrace.llm.arrays import BloomFilter, merge_spans, ranges
from kinetrace.llm.edit_embedding import Walks, find_closest_match, calibrate_walks
from kinetrace.llm.words import Words, hash_ngrams, tokenize_alphanumeric

_GRAM_WORDS = 3
_WINDOW_BATCH_SIZE = 512
_SIZE_STEP = 1.25


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item. Texts are compared word by word, ignoring case and punctuation."""

    max_error: float = 0.2
    """Maximum word-level edit distance, as a fraction of the passage's word count."""
    recall: float = 0.99
    """Recall for copies with the maximum number of random edits. Exact copies are always found."""
    min_words: int = 5
    """Shorter items are skipped because they occur in ordinary text by chance."""
    passage_words: int = 80
    """Longer items are split into equal-length passages, and a match on any passage counts."""
    seed: int = 1

    def __post_init__(self):
        if not (
            0 <= self.max_error < 0.5 and 1 <= self.min_words <= self.passage_words
        ):
            raise ValueError(
                "max_error must be from 0 to under 0.5, and min_words from 1 to passage_words"
            )

    def edits_allowed(self, n_words):
        return np.floor(self.max_error * n_words + 1e-9).astype(np.int64)


class _LengthBucket:
    """Hash tables for passages of similar length, which are probed with the same text windows."""

    def __init__(
        self,
        word_hashes: np.ndarray,
        start: np.ndarray,
        length: np.ndarray,
        config: MatchConfig,
    ):
        window_size = int(length.min())
        max_edits = config.edits_allowed(length)
        self.walks: Walks = calibrate_walks(
            window_size, int(max_edits.max()), config.recall, config.seed
        )
        # An edit changes at most _GRAM_WORDS n-grams, so a match has at least `least_grams` intact ones within `reach`.
        self.least_grams = int(
            (length - _GRAM_WORDS + 1 - _GRAM_WORDS * max_edits).min()
        )
        self.reach = int((length + max_edits).max()) - _GRAM_WORDS
        keys = np.hstack(
            [
                self.walks.keys(word_hashes[batch[:, None] + np.arange(window_size)])
                for batch in _iter_window_batches(start)
            ]
        ).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.members = (order % len(start)).astype(np.int32)
        self.sieve = BloomFilter(keys)

    def possible_starts(self, ngram_positions: np.ndarray, n_words: int) -> np.ndarray:
        """Return all candidate match starts, given the positions of benchmark n-grams in the text."""
        if self.least_grams <= 0:
            return np.arange(n_words)
        last = ngram_positions[self.least_grams - 1 :]
        first = ngram_positions[: len(last)]
        is_dense = last - first <= self.reach
        begin, end = merge_spans(
            np.maximum(0, last[is_dense] - self.reach), first[is_dense] + 1
        )
        return ranges(begin, end - begin)

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (member, window) index pairs that share a hash key, as two arrays."""
        keys = self.walks.keys(windows).ravel()
        hits = self.sieve.passing(keys)
        left, right = (
            np.searchsorted(self.keys, keys[hits], side) for side in ("left", "right")
        )
        members = self.members[ranges(left, right - left)].astype(np.int64)
        return np.divmod(
            np.unique(
                members * len(windows) + np.repeat(hits % len(windows), right - left)
            ),
            len(windows),
        )


def _iter_window_batches(starts: np.ndarray) -> Iterator[np.ndarray]:
    return (
        starts[offset : offset + _WINDOW_BATCH_SIZE]
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE)
    )


class PassageIndex:
    """Hash index over the edit-distance embeddings of the items' passages."""

    def __init__(self, items: pa.Array, config: MatchConfig):
        words, passages = tokenize_alphanumeric(items), []
        for item_id, (begin, end) in enumerate(pairwise(words.bounds.tolist())):
            if end - begin >= config.min_words:
                split_points = np.linspace(
                    begin, end, math.ceil((end - begin) / config.passage_words) + 1
                ).round()
                passages += [
                    (item_id, start, stop - start)
                    for start, stop in pairwise(split_points)
                ]
        self.item, self.start, self.length = (
            np.array(passages, np.int64).reshape(-1, 3).T
        )
        self.symbols, self.edits = words.hashes(), config.edits_allowed(self.length)
        self.grams = BloomFilter(hash_ngrams(self.symbols, range(_GRAM_WORDS)))

        bucket_ids = np.floor(np.log(self.length) / math.log(_SIZE_STEP))
        self.classes = [
            (
                members,
                _LengthBucket(
                    self.symbols, self.start[members], self.length[members], config
                ),
            )
            for members in (
                np.flatnonzero(bucket_ids == bucket_id)
                for bucket_id in np.unique(bucket_ids)
            )
        ]

    def search(self, words: Words) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Yield the closest match, if any, of each passage in each text.

        Each result is (text index, item index, passage word count, edit distance, start byte, end byte).
        """
        word_hashes, best_matches = words.hashes(), {}
        for passage_id, text_id, begin, end in self._regions(word_hashes, words.bounds):
            pattern = self.symbols[self.start[passage_id] :][
                : self.length[passage_id]
            ].tolist()
            region = word_hashes[begin:end].tolist()
            # Each passage word missing from the region costs an edit, which gives a lower bound on the distance.
            if len(set(pattern).difference(region)) > self.edits[passage_id]:
                continue
            distance, stop = find_closest_match(pattern, region)
            if distance <= self.edits[passage_id]:
                _, n_matched = find_closest_match(pattern[::-1], region[:stop][::-1])
                match = (distance, begin + stop - n_matched, begin + stop - 1)
                best_matches[text_id, passage_id] = min(
                    match, best_matches.get((text_id, passage_id), match)
                )
        for (text_id, passage_id), (distance, first, last) in best_matches.items():
            span = (
                np.array([words.start[first], words.start[last] + words.length[last]])
                - words.text_start[text_id]
            )
            yield text_id, self.item[passage_id], self.length[
                passage_id
            ], distance, *span

    def _regions(
        self, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (passage index, text index, start word, end word) for candidate regions around hash collisions."""
        ngram_positions = self.grams.passing(
            hash_ngrams(word_hashes, range(_GRAM_WORDS))
        )
        for members, bucket in self.classes:
            for starts in _iter_window_batches(
                bucket.possible_starts(ngram_positions, len(word_hashes))
            ):
                text_ids = np.searchsorted(bounds, starts, "right") - 1
                positions = starts[:, None] + np.arange(bucket.walks.size)
                windows = np.where(
                    positions < bounds[text_ids + 1, None],
                    word_hashes.take(positions, mode="clip"),
                    0,
                )
                member_idx, window_idx = bucket.collisions(windows)
                candidates = defaultdict(list)
                for passage_id, text_id, start in np.column_stack(
                    [members[member_idx], text_ids[window_idx], starts[window_idx]]
                ).tolist():
                    candidates[passage_id, text_id].append(start)
                for (passage_id, text_id), hit_starts in candidates.items():
                    extent = self.length[passage_id] + self.edits[passage_id]
                    spans = np.clip(
                        np.add.outer([-extent, 2 * extent], hit_starts),
                        bounds[text_id],
                        bounds[text_id + 1],
                    )
                    yield from (
                        (passage_id, text_id, begin, end)
                        for begin, end in zip(*merge_spans(*spans))
                    )
