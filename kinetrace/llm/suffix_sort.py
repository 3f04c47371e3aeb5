"""Distributed merge sort of anchored suffixes: choose splitters, then sort, shuffle and merge the runs.

With very many ranges, a task would produce only one or two suffixes per range, too few to benefit from front
coding or merging. In that case the shuffle has two stages: runs are first sent to groups of adjacent ranges,
whose tasks combine them and repartition them by final range.
"""

import math
import pickle
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetrace.llm.anchors import LOCATION_DTYPE, AnchorScheme, AnchoredSubstring
from kinetrace.llm.arrays import is_run_start
from kinetrace.llm.batches import Columns, map_batches
from kinetrace.llm.suffix_runs import FrontCodedRun, front_code, merge_runs
from kinetrace.session import parallelism
from kinetrace.storage import materialize_to_parquet

# Limits the number of splitters and hot keys sent to every task. Past this limit, ranges get larger instead.
MAX_RANGES = 1 << 20
SAMPLES_PER_RANGE = 64
STRETCHES_SORTED_AT_ONCE = 120_000
MAX_RANGES_PER_EXCHANGE = 8192


@dataclass(frozen=True)
class KeyRanges:
    """A range partitioning of the keys with similar load per range. Affects load balancing only, not results."""

    anchoring: AnchorScheme
    splitters: list[bytes]
    crowded: frozenset[bytes]
    """Hot keys, each frequent enough to overload a range."""

    @property
    def count(self) -> int:
        return len(self.splitters) + 1

    def targets(
        self,
        substrings: list[AnchoredSubstring],
        group_size: int,
        source_partition: int,
    ) -> np.ndarray:
        """Return each substring's target partition. Those with hot keys are hash-partitioned and offset by ``count``.

        A source partition writes to one partition per group of ranges. The assignment is independent of row
        order, so a retried task sends the same data to each partition.
        """
        key_bytes = self.anchoring.key_bytes
        is_hot = np.zeros(len(substrings), bool)
        range_ids = np.array(
            [
                bisect_right(self.splitters, suffix[:key_bytes])
                for suffix, _ in substrings
            ]
        )
        for index, (suffix, left_context) in enumerate(
            substrings if self.crowded else ()
        ):
            if suffix[:key_bytes] in self.crowded:
                range_ids[index], is_hot[index] = (
                    zlib.crc32(left_context + suffix) % self.count,
                    True,
                )
        group_start = range_ids - range_ids % group_size
        return (
            group_start
            + source_partition % np.minimum(group_size, self.count - group_start)
            + is_hot * self.count
        )


class _Run(NamedTuple):
    """Distinct substrings sorted by suffix, plus the locations of already known duplicates in ``repeated``."""

    suffixes: FrontCodedRun
    preludes: list[bytes]
    places: np.ndarray
    repeated: np.ndarray

    def pack(self, compressor: zstandard.ZstdCompressor) -> bytes:
        lcps, lengths, tails = self.suffixes
        parts = (
            lcps.tolist(),
            lengths.tolist(),
            tails,
            self.preludes,
            _encode_byte_planes(self.places),
            _encode_byte_planes(self.repeated),
        )
        return compressor.compress(pickle.dumps(parts))

    @classmethod
    def unpack(cls, payload: pa.Scalar) -> "_Run":
        lcps, lengths, tails, left_contexts, *locations = pickle.loads(
            zstandard.decompress(payload.as_py())
        )
        return cls(
            FrontCodedRun(np.array(lcps), np.array(lengths), tails),
            left_contexts,
            *map(_decode_byte_planes, locations),
        )

    def stretches(self) -> list[AnchoredSubstring]:
        return list(zip(self.suffixes.decode(), self.preludes))


def plan_ranges(
    texts: DataFrame, anchor_scheme: AnchorScheme, range_bytes: int
) -> KeyRanges:
    """Choose range splitters by sampling the keys of evenly spaced windows."""
    window_size = anchor_scheme.window
    n_windows = texts.agg(F.sum(F.length("content") - window_size + 1)).first()[0] or 0
    estimated_bytes = n_windows * anchor_scheme.growth
    n_ranges = min(
        MAX_RANGES,
        max(parallelism(texts.sparkSession), math.ceil(estimated_bytes / range_bytes)),
    )
    stride = max(1, n_windows // (n_ranges * SAMPLES_PER_RANGE))
    hot_key_threshold = max(
        2,
        max(range_bytes, estimated_bytes / n_ranges) / (stride * anchor_scheme.growth),
    )

    def extract_keys(batches):
        for batch in batches:
            windows = batch["content"].to_pylist()
            yield {
                "key": [
                    sample[anchor_scheme.anchors(sample)[0] :][
                        : anchor_scheme.key_bytes
                    ]
                    for sample in windows
                ]
            }

    def select_splitters(batches):
        n_seen = 0
        for batch in batches:
            counts = batch["count"].to_numpy()
            cumulative = n_seen + np.cumsum(counts)
            is_hot = counts >= hot_key_threshold
            is_splitter = is_hot | (
                cumulative // SAMPLES_PER_RANGE
                > (cumulative - counts) // SAMPLES_PER_RANGE
            )
            n_seen += counts.sum()
            yield {
                "key": batch["key"].filter(is_splitter),
                "crowded": is_hot[is_splitter],
            }

    first_offset = F.pmod(F.xxhash64("owner", "start"), F.lit(stride))
    last_offset = F.length("content") - window_size
    windows = (
        texts.filter(first_offset <= last_offset)
        .select(
            "content",
            F.explode(F.sequence(first_offset, last_offset, F.lit(stride))).alias(
                "offset"
            ),
        )
        .select(
            F.substring("content", F.col("offset") + 1, window_size).alias("content")
        )
    )
    key_counts = materialize_to_parquet(
        map_batches(windows, extract_keys, "key binary").groupBy("key").count(),
        "suffix-keys",
    )
    splitters = map_batches(
        key_counts.orderBy("key"), select_splitters, "key binary, crowded boolean"
    ).toArrow()
    hot_keys = splitters["key"].filter(splitters["crowded"])
    return KeyRanges(
        anchor_scheme,
        sorted(splitters["key"].to_pylist()),
        frozenset(hot_keys.to_pylist()),
    )


def sort_and_match(texts: DataFrame, ranges: KeyRanges) -> DataFrame:
    """Return the locations of repeated windows (null ``content``) and distinct hot-key substrings (with ``content``)."""

    def shuffle_runs(df: DataFrame, build_runs) -> DataFrame:
        return map_batches(
            df, build_runs, "task int, crowded boolean, run binary"
        ).repartitionById(ranges.count, "task")

    group_size = (
        1 if ranges.count <= MAX_RANGES_PER_EXCHANGE else math.isqrt(ranges.count)
    )
    runs = shuffle_runs(
        texts,
        lambda batches: _generate_sorted_runs(
            ranges.anchoring.stretches(batches), ranges, group_size
        ),
    )
    if group_size > 1:
        runs = shuffle_runs(runs, lambda batches: _repartition_runs(batches, ranges))
    schema = "owner bigint, checksum bigint, start int, end int, content binary"
    return map_batches(
        runs, lambda batches: _merge_and_find_repeats(batches, ranges.anchoring), schema
    )


def _generate_sorted_runs(
    chunks: Iterable[tuple[list[AnchoredSubstring], np.ndarray]],
    ranges: KeyRanges,
    group_size: int,
) -> Iterator[Columns]:
    """Buffer and deduplicate substrings up to a size limit, then flush them as sorted runs per target partition."""
    substring_to_id, substring_ids, locations = {}, [], []
    for substrings, chunk_locations in chunks:
        substring_ids += [
            substring_to_id.setdefault(substring, len(substring_to_id))
            for substring in substrings
        ]
        locations.append(chunk_locations)
        if len(substring_ids) >= STRETCHES_SORTED_AT_ONCE:
            yield _partition_into_runs(
                list(substring_to_id),
                np.array(substring_ids),
                np.concatenate(locations),
                ranges,
                group_size,
            )
            substring_to_id, substring_ids, locations = {}, [], []
    if substring_ids:
        yield _partition_into_runs(
            list(substring_to_id),
            np.array(substring_ids),
            np.concatenate(locations),
            ranges,
            group_size,
        )


def _partition_into_runs(
    substrings: list[AnchoredSubstring],
    substring_ids: np.ndarray,
    places: np.ndarray,
    ranges: KeyRanges,
    group_size: int,
) -> Columns:
    """Build one run per target. ``substring_ids`` maps each location in ``places`` to one of the distinct ``substrings``."""
    suffixes = [suffix for suffix, _ in substrings]
    targets = ranges.targets(substrings, group_size, TaskContext.get().partitionId())
    order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__))
    order = order[np.argsort(targets[order], kind="stable")]
    _, first_occurrence, n_occurrences = np.unique(
        substring_ids, return_index=True, return_counts=True
    )
    duplicates = np.flatnonzero(n_occurrences[substring_ids] > 1)
    duplicates = duplicates[
        np.argsort(targets[substring_ids[duplicates]], kind="stable")
    ]

    unique_targets, starts = np.unique(targets[order], return_index=True)
    duplicate_starts = np.searchsorted(
        targets[substring_ids[duplicates]], unique_targets
    )
    compressor = zstandard.ZstdCompressor(3)
    packed = []
    for (start, end), run_duplicates in zip(
        pairwise([*starts, len(order)]), np.split(duplicates, duplicate_starts[1:])
    ):
        indices = order[start:end].tolist()
        encoded = front_code([suffixes[index] for index in indices])
        left_contexts = [substrings[index][1] for index in indices]
        packed.append(
            _Run(
                encoded,
                left_contexts,
                places[first_occurrence[indices]],
                _merge_overlapping_locations(places[run_duplicates]),
            ).pack(compressor)
        )
    return {
        "task": unique_targets % ranges.count,
        "crowded": unique_targets >= ranges.count,
        "run": packed,
    }


def _repartition_runs(
    batches: Iterator[pa.RecordBatch], ranges: KeyRanges
) -> Iterator[Columns]:
    """Repartition the runs received for a group of ranges into runs for the individual ranges."""
    empty_locations = np.empty(0, LOCATION_DTYPE)
    repeated = [empty_locations]

    def decode_runs() -> Iterator[tuple[list[AnchoredSubstring], np.ndarray]]:
        for run in (
            _Run.unpack(payload) for batch in batches for payload in batch["run"]
        ):
            repeated.append(run.repeated)
            yield run.stretches(), run.places

    yield from _generate_sorted_runs(decode_runs(), ranges, group_size=1)
    repeats_run = _Run(
        front_code([]), [], empty_locations, np.concatenate(repeated)
    ).pack(zstandard.ZstdCompressor())
    yield {
        "task": [TaskContext.get().partitionId()],
        "crowded": [False],
        "run": [repeats_run],
    }


def _merge_and_find_repeats(
    batches: Iterator[pa.RecordBatch], anchor_scheme: AnchorScheme
) -> Iterator[Columns]:
    """Merge the runs of one range and find repeats among adjacent suffixes with the same key."""
    runs = []
    for batch in batches:
        batch_runs = [_Run.unpack(payload) for payload in batch["run"]]
        yield _locations_to_columns(
            np.concatenate([run.repeated for run in batch_runs])
        )
        for run, is_hot in zip(batch_runs, batch["crowded"].to_pylist()):
            if is_hot:
                yield _locations_to_columns(
                    run.places,
                    [left_context + suffix for suffix, left_context in run.stretches()],
                )
            elif run.preludes:
                runs.append(run)
    if runs:
        order, lcps = merge_runs([run.suffixes for run in runs])
        shares_key = np.maximum(lcps, np.roll(lcps, -1)) >= anchor_scheme.key_bytes
        left_contexts = [left_context for run in runs for left_context in run.preludes]
        candidate_contexts = [
            left_contexts[index] for index in order[shares_key].tolist()
        ]
        candidate_locations = np.concatenate([run.places for run in runs])[
            order[shares_key]
        ]
        yield _locations_to_columns(
            _merge_overlapping_locations(
                anchor_scheme.repeated_parts(
                    lcps[shares_key], candidate_contexts, candidate_locations
                )
            )
        )


def _encode_byte_planes(places: np.ndarray) -> bytes:
    """Serialize locations as byte planes (all first bytes, then all second bytes, etc.) for better compression."""
    return places.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize).T.tobytes()


def _decode_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(planes, np.uint8)
        .reshape(LOCATION_DTYPE.itemsize, -1)
        .T.tobytes(),
        LOCATION_DTYPE,
    )


def _merge_overlapping_locations(places: np.ndarray) -> np.ndarray:
    """Merge overlapping locations, which periodic text produces every few bytes."""
    if len(places) < 2:
        return places
    places = places[np.lexsort([places["start"], places["checksum"], places["owner"]])]
    is_span_start = (
        is_run_start(places["owner"])
        | is_run_start(places["checksum"])
        | (places["start"] > np.roll(places["end"], 1))
    )
    merged = places[is_span_start]
    merged["end"] = np.maximum.reduceat(places["end"], np.flatnonzero(is_span_start))
    return merged


def _locations_to_columns(
    places: np.ndarray, contents: list[bytes] | None = None
) -> Columns:
    return {name: places[name].copy() for name in LOCATION_DTYPE.names} | {
        "content": contents or pa.nulls(len(places))
    }
