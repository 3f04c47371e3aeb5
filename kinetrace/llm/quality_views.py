"""Feature extraction for the two co-training views of a document: content and page metadata.

Every feature lies in [0, 1] and is quantized to one byte.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kinetrace.llm.arrays import counts_to_offsets, is_run_start, offsets_to_group_ids
from kinetrace.llm.batches import iter_text_slices
from kinetrace.llm.words import hash_ngrams, tokenize_whitespace, encode_utf8

_WORD_BUCKETS = 192
_WORD_LENGTHS = 16
_REPEATED_GRAMS = (1, 2, 4, 8)
_VALUE_BUCKETS, _LEVELS = 64, 20

# Byte classes: one per ASCII punctuation character or space, then a-z, A-Z, digits, control bytes and all others.
_PUNCTUATION_BYTES = [[code] for code in range(0x20, 0x7F) if not chr(code).isalnum()]
_BYTE_CLASS_RANGES = [
    range(0x61, 0x7B),
    range(0x41, 0x5B),
    range(0x30, 0x3A),
    range(0x20),
    range(0x7F, 0x100),
]
_BYTE_CLASS_MATRIX = np.array(
    [
        [code in byte_class for byte_class in _PUNCTUATION_BYTES + _BYTE_CLASS_RANGES]
        for code in range(256)
    ],
    np.float64,
)

N_CONTENT = (
    _WORD_BUCKETS + _WORD_LENGTHS + _BYTE_CLASS_MATRIX.shape[1] + len(_REPEATED_GRAMS)
)
N_FEATURES = N_CONTENT + _VALUE_BUCKETS + 3 * _LEVELS + 3
VIEWS = {"content": slice(0, N_CONTENT), "metadata": slice(N_CONTENT, N_FEATURES)}


def _histograms(
    text_ids: np.ndarray, buckets: np.ndarray, n_texts: int, n_buckets: int
) -> np.ndarray:
    return np.bincount(
        text_ids * n_buckets + buckets, minlength=n_texts * n_buckets
    ).reshape(n_texts, n_buckets)


def _sqrt_frequencies(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))


def _log2_bucket(sizes) -> np.ndarray:
    return np.minimum(np.log2(np.asarray(sizes) + 1).astype(np.int64), _LEVELS - 1)


def _repeated_ngram_fraction(
    hashes: np.ndarray, bounds: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the fraction of each text's word n-grams that duplicate an earlier n-gram in that text."""
    ngrams = hash_ngrams(np.pad(hashes, (0, ngram_size)), range(ngram_size))
    starts = bounds[:-1]
    ends = np.maximum(bounds[:-1], bounds[1:] - ngram_size + 1)
    for start, end in zip(starts.tolist(), ends.tolist()):
        ngrams[start:end].sort()
    cumulative_repeats = counts_to_offsets(~is_run_start(ngrams))
    return (
        cumulative_repeats[ends] - cumulative_repeats[np.minimum(starts + 1, ends)]
    ) / np.maximum(1, ends - starts)


def content_features(texts: pa.Array) -> np.ndarray:
    """Compute hashed word, word length and byte class frequencies, and repeated n-gram fractions."""
    words = tokenize_whitespace(texts)
    hashes = words.hashes()
    text_ids = offsets_to_group_ids(words.bounds)
    buckets = ((hashes >> 32) * _WORD_BUCKETS >> 32).view(np.int64)
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in encode_utf8(texts)
        ]
    )
    return np.column_stack(
        [
            _sqrt_frequencies(
                _histograms(text_ids, buckets, len(texts), _WORD_BUCKETS)
            ),
            _sqrt_frequencies(
                _histograms(
                    text_ids,
                    np.minimum(words.length, _WORD_LENGTHS) - 1,
                    len(texts),
                    _WORD_LENGTHS,
                )
            ),
            _sqrt_frequencies(byte_counts @ _BYTE_CLASS_MATRIX),
            *(
                _repeated_ngram_fraction(hashes, words.bounds, ngram_size)
                for ngram_size in _REPEATED_GRAMS
            ),
        ]
    )


def _count_line_types(lines: list[bytes]) -> tuple[int, int, int]:
    """Count distinct lines, lines that end a sentence, and lines that start with a bullet."""
    n_sentence_ends = sum(line.endswith((b".", b"?", b'"')) for line in lines)
    return len(set(lines)), n_sentence_ends, sum(line[0] in b"-*#" for line in lines)


def metadata_features(texts: pa.Array, metadata_hashes: pa.Array) -> np.ndarray:
    """Compute features from hashed metadata values, page size and line layout. No word features are used."""
    contents = encode_utf8(texts)
    one_hot = np.eye(_LEVELS)
    pages = [
        [line for line in map(bytes.strip, content.split(b"\n")) if line]
        for content in contents
    ]
    n_lines = np.array([len(lines) for lines in pages])
    length_buckets = _log2_bucket([len(line) for lines in pages for line in lines])
    text_ids = offsets_to_group_ids(
        counts_to_offsets(metadata_hashes.value_lengths().to_numpy())
    )
    hash_buckets = metadata_hashes.flatten().to_numpy() % _VALUE_BUCKETS
    return np.column_stack(
        [
            _sqrt_frequencies(
                _histograms(text_ids, hash_buckets, len(texts), _VALUE_BUCKETS)
            ),
            one_hot[_log2_bucket([len(content) for content in contents])],
            one_hot[_log2_bucket(n_lines)],
            _sqrt_frequencies(
                _histograms(
                    offsets_to_group_ids(counts_to_offsets(n_lines)),
                    length_buckets,
                    len(texts),
                    _LEVELS,
                )
            ),
            np.array([_count_line_types(lines) for lines in pages])
            / np.maximum(1, n_lines)[:, None],
        ]
    )


def encode_views(metadata_columns: Sequence[str]) -> Column:
    """Encode both views, computed from ``text`` and the metadata columns, as ``N_FEATURES`` bytes per row."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        encoded = []
        for chunk in iter_text_slices(
            pa.record_batch({"text": texts, "values": metadata_hashes})
        ):
            features = np.hstack(
                [content_features(chunk["text"]), metadata_features(*chunk.columns)]
            )
            encoded += [
                row.tobytes() for row in np.rint(255 * features).astype(np.uint8)
            ]
        return pa.array(encoded, pa.binary())

    hash_columns = [
        F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in metadata_columns
    ]
    return encode(
        F.col("text").cast("string"), F.array(*hash_columns).cast("array<bigint>")
    )


def decode_views(views: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``encode_views`` into a feature matrix with one row per document."""
    return np.frombuffer(b"".join(views.to_pylist()), np.uint8).reshape(
        -1, N_FEATURES
    ) / np.float32(255)
