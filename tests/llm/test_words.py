import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kinetrace.llm.batches import iter_text_slices, rebatch_by_key
from kinetrace.llm.words import tokenize_alphanumeric, tokenize_whitespace

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def listed(words):
    tokens = [
        words.data[start : start + length]
        for start, length in zip(words.start, words.length)
    ]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@deterministic_settings
@given(st.lists(st.none() | st.text("aAbé\0 \n\x0b\xa0", max_size=60), max_size=6))
def test_tokenize_whitespace_splits_on_ascii_whitespace_and_hashes_all_bytes(texts):
    words = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [(text or "").encode().lower().split() for text in texts]
    assert listed(words) == expected
    all_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(all_words))
        == len(set(words.hashes()))
        == len(set(zip(all_words, words.hashes())))
    )


def test_tokenize_alphanumeric_lowercases_strips_punctuation_and_preserves_offsets():
    text = "“ÉTÉ”, l’Été—ΣΟΦΙΑ! ¿Qué? snake_case 日本、語 R2-D2"
    words = tokenize_alphanumeric(pa.array([text]))
    assert [word.decode() for word in listed(words)[0]] == re.findall(
        r"[^\W_]+", text.lower()
    )
    assert (
        text.encode()[words.start[3] - words.text_start[0] :][
            : words.length[3]
        ].decode()
        == "ΣΟΦΙΑ"
    )


def test_text_slices_contain_each_row_exactly_once():
    batch = pa.record_batch({"text": ["a" * 5000, None, "", "b" * 900, "c"] * 3})
    slices = list(iter_text_slices(batch, 2000))
    assert len(slices) > 3
    assert pa.concat_batches(slices) == batch


@deterministic_settings
@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 7))
def test_rebatch_by_key_never_splits_groups(keys, batch_rows):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    rebatched = rebatch_by_key(table.to_batches(batch_rows), "key")
    groups = [
        group.tolist()
        for batch, bounds in rebatched
        for group in np.split(batch["key"].to_numpy(), bounds[1:-1])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]
