"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kinetrace.llm.arrays import HASH_MULTIPLIER, counts_to_offsets, mix64, ranges

SPACE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_WHITESPACE_FOLD_TABLE = bytes(
    SPACE if bytes([code]).isspace() else code for code in range(256)
).lower()
_PUNCTUATION_FOLD_TABLE = bytes(
    code if code > 127 or bytes([code]).isalnum() else SPACE for code in range(256)
).lower()


def _fold_two_byte_character(character: str) -> bytes:
    if unicodedata.category(character)[0] not in "LMN":
        return b"  "
    folded = character.casefold().encode()
    return folded if len(folded) == 2 else character.encode()


_TWO_BYTE_FOLD_TABLE = np.frombuffer(
    b"".join(_fold_two_byte_character(chr(code)) for code in range(0x80, 0x800)),
    np.uint8,
).reshape(-1, 2)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_spans(data: bytes, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's full contents. ``data`` must extend eight bytes past the last span."""
    uint64_view = sliding_uint64_view(data)
    hashes = (
        mix64(uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(length, 8)])
        + length.astype(np.uint64) * HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(length > 8)
    block_counts = (length[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, block_counts)
    offsets = 8 * ranges(1, block_counts)
    tail_blocks = (
        uint64_view[start[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(length[span_ids] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_ids,
        mix64(tail_blocks + offsets.astype(np.uint64) * HASH_MULTIPLIER),
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, offsets) -> np.ndarray:
    """Hash the n-gram formed by the ascending ``offsets`` at each position where all offsets are in bounds."""
    count = max(0, len(hashes) - offsets[-1])
    ngram_hashes = np.full(count, offsets[-1], np.uint64)
    for offset in offsets:
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + count]
    return mix64(ngram_hashes)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Normalization preserves byte offsets."""

    data: bytes
    """The normalized texts, concatenated with spaces around each."""
    text_start: np.ndarray
    """The start offset of each text in ``data``."""
    start: np.ndarray
    length: np.ndarray
    bounds: np.ndarray
    """Text ``i`` contains the words from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.length)


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    encoded = encode_utf8(texts)
    return b" ".join([b"", *encoded, b" " * 8]), 1 + counts_to_offsets(
        [len(text) + 1 for text in encoded]
    )


def _split_words(data: bytes, text_bounds: np.ndarray) -> Words:
    in_word = np.frombuffer(data, np.uint8) != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    start = boundaries[::2].copy()
    return Words(
        data,
        text_bounds[:-1],
        start,
        boundaries[1::2] - start,
        np.searchsorted(start, text_bounds),
    )


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and lowercase ASCII letters."""
    data, text_bounds = _concat_texts(texts)
    return _split_words(data.translate(_WHITESPACE_FOLD_TABLE), text_bounds)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into alphanumeric tokens, dropping punctuation and case-folding Latin, Greek and Cyrillic."""
    data, text_bounds = _concat_texts(texts)
    buffer = np.frombuffer(data.translate(_PUNCTUATION_FOLD_TABLE), np.uint8).copy()
    lead_offsets = np.flatnonzero(buffer >= 0xC2)
    lead_offsets = lead_offsets[buffer[lead_offsets + 1] >> 6 == 2]
    first = buffer[lead_offsets].astype(np.int64)
    second = buffer[lead_offsets + 1]

    is_two_byte = first < 0xE0
    two_byte_offsets = lead_offsets[is_two_byte]
    folded = _TWO_BYTE_FOLD_TABLE[
        ((first & 0x1F) << 6 | second & 0x3F)[is_two_byte] - 0x80
    ]
    buffer[two_byte_offsets], buffer[two_byte_offsets + 1] = folded.T
    # U+2000 to U+207F hold dashes, quotes and special spaces; U+3000 to U+303F hold East Asian punctuation.
    punctuation_offsets = lead_offsets[
        (first == 0xE2) & (second <= 0x81) | (first == 0xE3) & (second == 0x80)
    ]
    buffer[punctuation_offsets[:, None] + np.arange(3)] = SPACE
    return _split_words(buffer.tobytes(), text_bounds)
