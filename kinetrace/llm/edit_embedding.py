"""Locality-sensitive hashing (LSH) for edit distance, and exact edit distance for verifying candidates.

Uses the CGK embedding of Chakraborty, Goldenberg and Koucký (2016). At each step a random walk emits the current
symbol, and a random bit derived from the step and that symbol decides whether it advances. Walks over two similar
strings diverge at an edit and soon realign, so a small edit distance gives a small Hamming distance. Each LSH key
samples a few steps of a walk, as in Zhang and Zhang (2017), "EmbedJoin".
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from kinetrace.llm.arrays import HASH_MULTIPLIER, mix64

STEPS_PER_KEY = 3
KEYS_PER_WALK = 6
MAX_WALKS = 512
_TRIALS = 1000


@dataclass(frozen=True)
class Walks:
    """Independent random walks over windows of ``size`` symbols, with the steps sampled for their LSH keys."""

    size: int
    coins: np.ndarray
    """Odd multipliers, indexed by (walk, step). The walk advances if the top bit of multiplier * symbol is set."""
    sampled: np.ndarray
    """The steps sampled for each key, one from each segment of the walk, indexed by (walk, key)."""

    @classmethod
    def draw(cls, size: int, n_walks: int, rng: np.random.Generator) -> "Walks":
        # A full walk takes about two steps per symbol. Stop earlier so that keys don't sample only padding.
        segment_length = max(1, size // 2)
        multipliers = (
            rng.integers(
                1 << 64, size=(n_walks, STEPS_PER_KEY * segment_length), dtype=np.uint64
            )
            | 1
        )
        offsets = rng.integers(
            segment_length, size=(n_walks, KEYS_PER_WALK, STEPS_PER_KEY)
        )
        return cls(
            size, multipliers, offsets + segment_length * np.arange(STEPS_PER_KEY)
        )

    def __getitem__(self, walk_slice: slice) -> "Walks":
        return Walks(self.size, self.coins[walk_slice], self.sampled[walk_slice])

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the emitted symbols, indexed by (step, walk, window). Past the window's end a walk stops and emits 0."""
        n_walks, n_steps = self.coins.shape
        padded = np.pad(windows, ((0, 0), (0, 1)))
        positions = np.tile(np.arange(len(windows)) * (self.size + 1), (n_walks, 1))
        embedding = np.empty((n_steps, n_walks, len(windows)), np.uint64)
        for step in range(n_steps):
            embedding[step] = padded.take(positions)
            positions += (embedding[step] * self.coins[:, step, None] >> 63).view(
                np.int64
            )
        return embedding

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH keys, indexed by (repetition, window). Keys are salted so that repetitions don't collide."""
        embedding = self.embed(windows)
        n_walks = len(self.coins)
        keys = (self.coins[:, :1] + np.arange(KEYS_PER_WALK, dtype=np.uint64))[
            :, :, None
        ]
        for steps in self.sampled.transpose(2, 0, 1):
            keys = (
                keys * HASH_MULTIPLIER + embedding[steps, np.arange(n_walks)[:, None]]
            )
        return keys.reshape(n_walks * KEYS_PER_WALK, len(windows))


def calibrate_walks(size: int, n_edits: int, recall: float, seed: int) -> Walks:
    """Return the fewest walks that reach ``recall`` on simulated windows with ``n_edits`` random edits."""
    rng = np.random.default_rng([seed, size])
    walks = Walks.draw(size, MAX_WALKS, rng)
    originals = mix64(np.arange(1, _TRIALS * 2 * size + 1, dtype=np.uint64)).reshape(
        _TRIALS, 2 * size
    )
    edited, positions = originals, np.arange(2 * size)
    for _ in range(n_edits):
        edit_pos = rng.integers(size, size=(_TRIALS, 1))
        shift = rng.integers(-1, 2, size=(_TRIALS, 1))
        edited = np.take_along_axis(
            edited,
            np.clip(positions + shift * (positions >= edit_pos), 0, positions[-1]),
            axis=1,
        )
        edited = np.where(
            (positions == edit_pos) & (shift <= 0),
            mix64(edited + HASH_MULTIPLIER),
            edited,
        )

    missed = np.arange(_TRIALS)
    for n_walks in range(1, MAX_WALKS + 1):
        walk = walks[n_walks - 1 : n_walks]
        missed = missed[
            (
                walk.keys(originals[missed, :size]) != walk.keys(edited[missed, :size])
            ).all(axis=0)
        ]
        if len(missed) <= (1 - recall) * _TRIALS:
            return walks[:n_walks]
    raise ValueError(
        f"a recall of {recall} is out of reach for {n_edits} edits in {size} words"
    )


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and the first such match's end.

    Uses the bit-parallel algorithm of Myers (1999), which encodes each DP column as two bit vectors of deltas.
    """
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (
            (match_or_neg & vert_pos) + vert_pos ^ vert_pos | match_or_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask & ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1
        if distance < best[0]:
            best = (distance, end)
    return best
