"""Exact substring deduplication across a corpus, using a distributed sparse suffix array.

A byte is repeated if it lies in a substring of length ``min_bytes`` that also occurs at another position, in the
same document or a different one. All occurrences count, and matches never cross document boundaries. Bytes are
compared rather than hashes, so the result is exact. ``anchors`` selects the suffixes, ``suffix_sort`` sorts them
and ``suffix_runs`` merges them.

A hot key that is too frequent for one task, such as a notice on a third of all pages, is not merged. Its distinct
segments are re-sorted with progressively longer keys to separate them, until the key spans the whole window.

Edge cases: null text is treated as empty, and empty input returns an empty result. Long texts are processed in
chunks. Each row is a separate occurrence, so duplicate rows match each other. Null and duplicate ids are
supported. Other columns are ignored, and ``remove_repeats`` passes them through.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetrace.llm.anchors import AnchorScheme
from kinetrace.llm.documents import select_id_and_text, aggregate_for_skew_join
from kinetrace.llm.suffix_sort import plan_ranges, sort_and_match
from kinetrace.storage import materialize_to_parquet

MIN_BYTES = 200
RANGE_BYTES = 32 << 20

# Key length in each sort pass, as a fraction of the window. Short keys need few suffixes; long keys are rarely hot.
_KEY_SHARES = (0.16, 0.64, 0.92, 1.0)

# Merge overlapping spans. Sorting the starts and ends independently preserves every gap between spans.
_SPANS = """
    arrays_zip(
        filter(starts, (start, i) -> i = 0 or start > get(ends, i - 1)),
        filter(ends, (end, i) -> i = size(ends) - 1 or get(starts, i + 1) > end)
    )"""
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _doc_key_columns(docs: DataFrame) -> tuple[Column, Column]:
    text = docs["text"].cast("string")
    return F.coalesce(docs["doc_id"].cast("bigint"), F.xxhash64(text)), F.crc32(
        text.cast("binary")
    )


def _find_repeat_locations(
    texts: DataFrame, min_bytes: int, range_bytes: int
) -> Iterator[DataFrame]:
    for key_bytes in sorted(
        {max(1, round(fraction * min_bytes)) for fraction in _KEY_SHARES}
    ):
        ranges = plan_ranges(texts, AnchorScheme(min_bytes, key_bytes), range_bytes)
        matches = materialize_to_parquet(sort_and_match(texts, ranges), "repeats")
        # A hot key was sampled at least twice, so one that spans the whole window is itself a repeat.
        yield (
            matches if key_bytes == min_bytes else matches.filter("content is null")
        ).drop("content")
        if not ranges.crowded:
            return
        texts = matches.filter("content is not null").drop("end")


def _join_repeated_spans(
    docs: DataFrame, min_bytes: int, range_bytes: int
) -> tuple[DataFrame, Column]:
    """Left-join documents to their repeated spans. Return the result and its spans column (null if no repeats)."""
    if not 1 <= min_bytes <= 4096:
        raise ValueError("min_bytes must be from 1 to 4096")
    doc_key, checksum = _doc_key_columns(docs)
    content = docs["text"].cast("string").cast("binary")
    texts = docs.filter(F.length(content) >= min_bytes).select(
        doc_key.alias("owner"),
        checksum.alias("checksum"),
        F.lit(0).alias("start"),
        content.alias("content"),
    )
    locations = reduce(
        DataFrame.union, _find_repeat_locations(texts, min_bytes, range_bytes)
    )
    spans = (
        aggregate_for_skew_join(
            locations,
            "owner",
            "checksum",
            places=F.collect_set(F.struct("start", "end")),
        )
        .withColumns(
            {"starts": F.sort_array("places.start"), "ends": F.sort_array("places.end")}
        )
        .select("owner", "checksum", F.expr(_SPANS).cast(_SPANS_TYPE).alias("spans"))
        # Use a sort-merge join: the spans grow with the corpus, and their compressed size is a poor guide to memory use.
        .hint("merge")
    )
    return (
        docs.join(
            spans, (doc_key == spans["owner"]) & (checksum == spans["checksum"]), "left"
        ),
        spans["spans"],
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside ``spans``. Only texts that have spans are sent to the Python UDF."""

    def remove_byte_ranges(content: bytes, starts: list[int], ends: list[int]) -> bytes:
        parts = [content[start:end] for start, end in zip([0, *ends], [*starts, None])]
        return b"".join(
            [part.decode(errors="ignore").encode() for part in parts]
            if whole_characters
            else parts
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(
        contents: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        cleaned = [None] * len(contents)
        for row in np.flatnonzero(contents.is_valid()).tolist():
            cleaned[row] = remove_byte_ranges(
                contents[row].as_py(), starts[row].as_py(), ends[row].as_py()
            )
        return pa.array(cleaned, contents.type)

    content = text.cast("string").cast("binary")
    return F.coalesce(
        remove_spans_udf(
            F.when(spans.isNotNull(), content), spans["start"], spans["end"]
        ),
        content,
    )


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal repeated UTF-8 byte ``spans`` and remaining ``kept`` bytes.

    ``range_bytes`` sets how much data each task merges and does not affect the result.
    """
    joined, spans = _join_repeated_spans(
        select_id_and_text(docs), min_bytes, range_bytes
    )
    text = F.coalesce("text", F.lit(""))
    return joined.select(
        "doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        F.coalesce(spans, F.array().cast(_SPANS_TYPE)).alias("spans"),
        _remove_spans(text, spans, whole_characters=False).alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Remove repeated passages from ``text``, leaving all other columns unchanged.

    A character is removed if any of its bytes is repeated. A document is dropped if removal leaves only whitespace.
    """
    joined, spans = _join_repeated_spans(docs, min_bytes, range_bytes)
    text = _remove_spans(docs["text"], spans, whole_characters=True).cast("string")
    deduplicated = joined.select(
        F.struct(docs["*"]).withField("text", text).alias("row"),
        spans.isNull().alias("whole"),
    )
    # Drop rows with a generator, since a filter would be pushed below the projection and evaluate the UDF twice.
    return deduplicated.select(
        F.inline(
            F.when(F.col("whole") | F.col("row.text").rlike(r"\S"), F.array("row"))
        )
    )
