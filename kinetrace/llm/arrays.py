"""NumPy helpers for flattened ragged arrays with many short groups, such as the words in a batch of texts."""

import numpy as np

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of elements that differ from their predecessor. The first element is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def sigmoid(margins):
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class BloomFilter:
    """Single-hash Bloom filter with no false negatives and a false positive rate of about 1%."""

    def __init__(self, hashes: np.ndarray):
        n_bits = max(10, (64 * len(hashes)).bit_length())
        self.shift = np.uint64(64 - n_bits)
        self.bits = np.zeros(1 << n_bits - 3, np.uint8)
        buckets = (hashes >> self.shift).view(np.int64)
        np.bitwise_or.at(self.bits, buckets >> 3, (1 << (buckets & 7)).astype(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        buckets = (hashes >> self.shift).view(np.int64)
        return np.flatnonzero(
            (self.bits[buckets >> 3] >> (buckets & 7).astype(np.uint8) & 1).view(bool)
        )
