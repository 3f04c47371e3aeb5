"""Minimizer-based suffix sampling that finds duplicate substrings with no false negatives.

Each sliding window of ``window`` bytes selects an anchor, or minimizer: the position whose following bytes have
the smallest hash (Roberts et al. 2004). Identical windows select the same offset, so their anchors' suffixes
share a key and sort together. Adjacent windows usually share an anchor. Their union is an anchored substring,
made up of the left context before the anchor and the suffix starting at it.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kinetrace.llm.arrays import HASH_MULTIPLIER, counts_to_offsets, is_run_start
from kinetrace.llm.suffix_runs import common_prefix_lengths
from kinetrace.llm.words import sliding_uint64_view

# Location of an anchored substring. Texts are keyed by document id and checksum, since ids may not be unique.
LOCATION_DTYPE = np.dtype(
    [("owner", "<i8"), ("checksum", "<u4"), ("start", "<i4"), ("end", "<i4")]
)

# A (suffix, left context) pair.
AnchoredSubstring = tuple[bytes, bytes]

_CHUNK_BYTES = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFF)


@dataclass(frozen=True)
class AnchorScheme:
    """Minimizer scheme where each window of ``window`` bytes contains its anchor suffix's first ``key_bytes``."""

    window: int
    key_bytes: int

    @property
    def choices(self) -> int:
        """Number of candidate anchor offsets per window."""
        return self.window - self.key_bytes + 1

    @property
    def growth(self) -> float:
        """Expected expansion factor: bytes of anchored substrings per byte of input text."""
        return 1 + 2 * self.window / (self.choices + 1)

    def anchors(self, data: bytes) -> np.ndarray:
        """Return the anchor position for each sliding window of ``data``, which must be under 16 MB."""
        keys = sliding_uint64_view(data + bytes(7)) << np.uint64(
            8 * max(0, 8 - self.key_bytes)
        )
        hashes = (
            keys + HASH_MULTIPLIER
        ) * HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(len(data), dtype=np.uint64)
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return (hashes[: len(data) - self.window + 1] & _POSITION_MASK).view(np.int64)

    def stretches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[list[AnchoredSubstring], np.ndarray]]:
        """Yield all anchored substrings of the ``content`` column and their locations, in small batches."""
        chunks, origins, buffered_bytes = [], [], 0
        for batch in batches:
            row_origins = zip(
                *(batch[name].to_pylist() for name in ("owner", "checksum", "start"))
            )
            for (owner, checksum, start), scalar in zip(row_origins, batch["content"]):
                content = scalar.as_py()
                for offset in range(0, len(content) - self.window + 1, _CHUNK_BYTES):
                    chunks.append(
                        content[offset : offset + _CHUNK_BYTES + self.window - 1]
                    )
                    origins.append((owner, checksum, start + offset, start + offset))
                    buffered_bytes += len(chunks[-1])
                    if buffered_bytes >= _CHUNK_BYTES:
                        yield self._stretches_of(
                            chunks, np.array(origins, LOCATION_DTYPE)
                        )
                        chunks, origins, buffered_bytes = [], [], 0
        if chunks:
            yield self._stretches_of(chunks, np.array(origins, LOCATION_DTYPE))

    def _stretches_of(
        self, chunks: list[bytes], origins: np.ndarray
    ) -> tuple[list[AnchoredSubstring], np.ndarray]:
        data = b"".join(chunks)
        offsets = counts_to_offsets([len(chunk) for chunk in chunks])
        anchors = self.anchors(data)
        after_last_window = offsets[1:] - self.window + 1
        is_split = np.append(is_run_start(anchors), True)
        is_split[offsets[:-1]] = is_split[after_last_window] = True
        splits = np.flatnonzero(is_split)
        chunk_ids = np.searchsorted(offsets, splits[:-1], "right") - 1
        in_bounds = splits[:-1] < after_last_window[chunk_ids]
        start = splits[:-1][in_bounds]
        end = splits[1:][in_bounds] + self.window - 1
        chunk_ids = chunk_ids[in_bounds]

        locations = origins[chunk_ids]
        locations["start"] += start - offsets[chunk_ids]
        locations["end"] += end - offsets[chunk_ids]
        spans = zip(start.tolist(), anchors[start].tolist(), end.tolist())
        return [
            (data[anchor:hi], data[lo:anchor]) for lo, anchor, hi in spans
        ], locations

    def repeated_parts(
        self, lcp: np.ndarray, left_contexts: Sequence[bytes], locations: np.ndarray
    ) -> np.ndarray:
        """Trim each substring's location to the windows it shares with another substring; drop those with none.

        Inputs must be sorted by suffix, with ``lcp`` holding the longest common prefix lengths. Two windows that
        start ``offset`` bytes before their anchors are equal if and only if their left contexts share the last
        ``offset`` bytes and their suffixes share the first ``window - offset``. All windows of a substring overlap
        at the anchor, so its first and last duplicate windows determine the whole span.
        """
        reversed_contexts = [context[::-1] for context in left_contexts]
        order = np.array(
            sorted(range(len(reversed_contexts)), key=reversed_contexts.__getitem__),
            np.int64,
        )
        context_lcp = common_prefix_lengths(
            [reversed_contexts[index] for index in order.tolist()]
        )
        rank = np.argsort(order)
        upper_bound = np.maximum(context_lcp, np.roll(context_lcp, -1))[rank]
        lower_bound = self.window - np.maximum(lcp, np.roll(lcp, -1))

        min_offset = np.full(len(locations), self.window)
        max_offset = np.full(len(locations), -1)
        for offset in range(self.choices):
            active = np.flatnonzero((lower_bound <= offset) & (offset <= upper_bound))
            keys = (
                np.cumsum(lcp < self.window - offset)[active] << 32
                | np.cumsum(context_lcp < offset)[rank[active]]
            )
            key_order = np.argsort(keys)
            matches_previous = ~is_run_start(keys[key_order])
            duplicates = active[
                key_order[matches_previous | np.roll(matches_previous, -1)]
            ]
            min_offset[duplicates], max_offset[duplicates] = (
                np.minimum(min_offset[duplicates], offset),
                offset,
            )

        has_match = max_offset >= 0
        anchor = locations["start"] + np.fromiter(
            map(len, left_contexts), np.int64, len(left_contexts)
        )
        spans = locations[has_match]
        spans["start"], spans["end"] = (anchor - max_offset)[has_match], (
            anchor - min_offset + self.window
        )[has_match]
        return spans
