"""Front coding and LCP-aware (longest common prefix) k-way merging of sorted suffix runs.

Based on Bingmann, Sanders and Schimek (2020), "Communication-Efficient String Sorting".
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from kinetrace.llm.arrays import counts_to_offsets

_EXHAUSTED = -1
_COMPARISON_BATCH_SIZE = 4096


class FrontCodedRun(NamedTuple):
    """Sorted strings, each stored as its LCP length with the previous string plus the remaining bytes."""

    shared: np.ndarray
    length: np.ndarray
    tails: bytes

    def split_tails(self) -> list[bytes]:
        offsets = counts_to_offsets(self.length - self.shared).tolist()
        tails = self.tails
        return [tails[start:end] for start, end in zip(offsets, offsets[1:])]

    def decode(self) -> list[bytes]:
        previous = b""
        return [
            previous := previous[:lcp] + tail
            for lcp, tail in zip(self.shared.tolist(), self.split_tails())
        ]


def common_prefix_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return each string's LCP length with the previous string, in bytes (0 for the first)."""
    lengths = np.fromiter(map(len, strings), np.int32, len(strings))
    lcps = np.zeros(len(strings), np.int32)
    width = int(lengths.max(initial=0)) + 1
    for start in range(1, len(strings), _COMPARISON_BATCH_SIZE):
        end = start + _COMPARISON_BATCH_SIZE
        padded = (
            np.array(strings[start - 1 : end], f"S{width}")
            .view(np.uint8)
            .reshape(-1, width)
        )
        mismatches = padded[1:] != padded[:-1]
        mismatches[:, -1] = True
        lcps[start:end] = mismatches.argmax(axis=1)
    return np.minimum(lcps, np.minimum(lengths, np.roll(lengths, 1)))


def front_code(strings: Sequence[bytes]) -> FrontCodedRun:
    lcps = common_prefix_lengths(strings)
    tails = b"".join([string[lcp:] for string, lcp in zip(strings, lcps.tolist())])
    return FrontCodedRun(
        lcps, np.fromiter(map(len, strings), np.int32, len(strings)), tails
    )


def merge_runs(runs: Sequence[FrontCodedRun]) -> tuple[np.ndarray, np.ndarray]:
    """Merge non-empty runs with a loser tree, without decoding them.

    Returns the sort order, as indices into the concatenated runs, and the LCP array for that order.

    Each node stores the loser of its last comparison and its LCP length with the winner. Along the path of
    the most recently emitted string, all LCPs are therefore relative to that string, as is the front-coded
    LCP of its successor. The candidate with the longer LCP sorts first, so bytes are compared only on a tie,
    and then only past the common prefix.
    """
    run_offsets = counts_to_offsets([len(run.shared) for run in runs]).tolist()
    tails = [tail for run in runs for tail in run.split_tails()]
    input_lcps = [lcp for run in runs for lcp in run.shared.tolist()]
    to_int = int.from_bytes

    def break_tie(left: int, right: int, lcp: int) -> tuple[int, int, int]:
        """Return the winner, loser and full LCP length of two strings known to share ``lcp`` leading bytes."""
        left_tail = tails[left][lcp - input_lcps[left] :]
        right_tail = tails[right][lcp - input_lcps[right] :]
        if left_tail[:1] == right_tail[:1]:
            min_len = min(len(left_tail), len(right_tail))
            n_matched = min_len - (
                (
                    to_int(left_tail[:min_len]) ^ to_int(right_tail[:min_len])
                ).bit_length()
                + 7
                >> 3
            )
            lcp = lcp + n_matched
            left_tail = left_tail[n_matched:]
            right_tail = right_tail[n_matched:]
        return (left, right, lcp) if left_tail <= right_tail else (right, left, lcp)

    n_leaves = len(runs)
    losers = [0] * n_leaves
    loser_lcps = [0] * n_leaves
    winners = [0] * n_leaves + run_offsets[:-1]
    for node in range(n_leaves - 1, 0, -1):
        winners[node], losers[node], loser_lcps[node] = break_tie(
            winners[2 * node], winners[2 * node + 1], 0
        )

    paths = []
    successor_lcps = input_lcps[1:] + [_EXHAUSTED]
    for leaf, (start, end) in enumerate(zip(run_offsets, run_offsets[1:]), n_leaves):
        paths += [[leaf >> level for level in range(1, leaf.bit_length())]] * (
            end - start
        )
        successor_lcps[end - 1] = _EXHAUSTED

    order, merged_lcps = [], []
    winner, winner_lcp = winners[1] if runs else 0, 0
    for _ in tails:
        order.append(winner)
        merged_lcps.append(winner_lcp)
        path = paths[winner]
        winner_lcp = successor_lcps[winner]
        winner += 1
        for node in path:
            node_lcp = loser_lcps[node]
            if node_lcp < winner_lcp:
                continue
            if node_lcp > winner_lcp:
                winner, losers[node] = losers[node], winner
                winner_lcp, loser_lcps[node] = node_lcp, winner_lcp
            elif winner_lcp != _EXHAUSTED:
                winner, losers[node], loser_lcps[node] = break_tie(
                    winner, losers[node], winner_lcp
                )
    return np.array(order, np.int64), np.array(merged_lcps, np.int32)
