import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinetrace.llm import queries
from kinetrace.llm.arrays import mix64
from kinetrace.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from kinetrace.llm.edit_embedding import Walks, find_closest_match
from kinetrace.llm.passage_index import MatchConfig, PassageIndex
from kinetrace.llm.words import tokenize_alphanumeric
from kinetrace.queries.tables import table
from kinetrace.session import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    TYPICAL_TEXT,
    documents,
    prose,
    apply_random_edits,
)
from tests.support import get_executed_plan, read_pandas_table, collect_sorted_tuples

ALL_EDIT_TYPES = ("replace", "insert", "delete")


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    distance, end = find_closest_match(pattern, text)
    assert (
        distance
        == brute_force.min_substring_edit_distance(pattern, text)
        == brute_force.min_substring_edit_distance(pattern, text[:end])
    )


def test_insertion_changes_few_embedding_positions():
    symbols = mix64(np.arange(1, 200, dtype=np.uint64))
    windows = np.array(
        [symbols[:60], np.insert(symbols[:59], 2, symbols[-1]), symbols[60:120]]
    )
    original, shifted, unrelated = (
        Walks.draw(60, 200, np.random.default_rng(0)).embed(windows).transpose(2, 0, 1)
    )
    assert np.median((original != shifted).mean(axis=0)) < 0.15
    assert (original != unrelated).mean() > 0.99


def test_search_meets_recall_at_max_edits_without_false_positives():
    items = [prose(seed, 10 + seed % 70) for seed in range(400)]
    copies = [
        apply_random_edits(item, len(item.split()) // 5, seed, ALL_EDIT_TYPES)
        for seed, item in enumerate(items)
    ]
    heavily_edited = [
        apply_random_edits(item, len(item.split()) // 2, seed, ALL_EDIT_TYPES)
        for seed, item in enumerate(items[:100])
    ]
    texts = [
        f"{prose(f'a{n}', n % 9)} {copy} {prose(f'b{n}', n % 7)}"
        for n, copy in enumerate(copies + heavily_edited)
    ]
    matches = list(
        PassageIndex(pa.array(items), MatchConfig()).search(
            tokenize_alphanumeric(pa.array(texts))
        )
    )
    for text_idx, item_idx, n_words, n_edits, *_ in matches:
        assert (
            n_edits
            == brute_force.min_substring_edit_distance(
                words(items[item_idx]), words(texts[text_idx])
            )
            <= n_words // 5
        )
    assert sum(
        text_idx == item_idx for text_idx, item_idx, *_ in matches
    ) >= 0.99 * len(items)


@pytest.mark.parametrize("index_bytes", [1 << 20, 1000], ids=["one index", "several"])
def test_locates_leaks_ignoring_case_and_punctuation(spark, index_bytes):
    question = "What is the boiling point of water at sea level"
    essay = prose("essay", 200)
    items = benchmark(
        spark,
        [
            (1, question),
            (1, question),
            (None, essay),
            (3, None),
            (4, ""),
            (5, "x"),
            (6, TYPICAL_TEXT),
        ],
    )
    reformatted = "WHAT is the “boiling point” of water,\nat sea-level"
    texts = [
        f"Né: {reformatted}?",
        f"{LONG_TEXT} {question}",
        " ".join(essay.split()[60:140]),
        "What is the boiling point",
    ]
    docs = documents(
        spark, [*texts, "of water at sea level", *EDGE_CASE_ROWS], clashing=True
    )
    leaks = find_leaks(docs, items, index_bytes=index_bytes)
    assert collect_sorted_tuples(leaks, "doc_id", "item_id", "n_edits") == [
        (0, 1, 0),
        (1, 1, 0),
        (2, None, 0),
        *[(9008, 6, 0)] * 2,
    ]
    assert collect_sorted_tuples(leaks.where("doc_id = 0"), "start", "end") == [
        (5, 5 + len(reformatted.encode()))
    ]
    flagged = flag_contaminated(docs, leaks)
    assert flagged.count() == docs.count()
    assert collect_sorted_tuples(
        flagged.where("contaminated"), "doc_id", "n_items"
    ) == [(0, 1), (1, 1), (2, 1), *[(9008, 1)] * 2]


def test_drop_contaminated_preserves_clean_rows_and_schema(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, TYPICAL_TEXT)]))
    assert (clean_docs.dtypes, clean_docs.count()) == (
        docs.dtypes,
        len(EDGE_CASE_ROWS) - 2,
    )
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(EDGE_CASE_ROWS)
    assert (
        drop_contaminated(
            documents(spark, []), benchmark(spark, [(1, TYPICAL_TEXT)])
        ).count()
        == 0
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 400], ids=["one index", "several"])
def test_keeps_clean_row_sharing_id_with_contaminated_row(spark, index_bytes):
    items = [prose(f"item{n}", 30) for n in range(6)]
    clean_rows = [(None, prose(1, 50)), (7, None), (7, prose(2, 50))]
    contaminated_rows = [
        (doc_id, f"{prose(3, 9)} {apply_random_edits(item, 2, 0)}")
        for item in items
        for doc_id in (None, 7)
    ]
    docs = documents(spark, [*contaminated_rows, *clean_rows], clashing=True)
    clean_docs = drop_contaminated(
        docs, benchmark(spark, list(enumerate(items))), index_bytes=index_bytes
    )
    assert (clean_docs.dtypes, collect_sorted_tuples(clean_docs, "doc_id", "text")) == (
        docs.dtypes,
        clean_rows,
    )


def test_drop_contaminated_with_single_index_runs_in_one_pass_without_join(spark):
    plan = get_executed_plan(
        drop_contaminated(
            documents(spark, EDGE_CASE_ROWS), benchmark(spark, [(1, TYPICAL_TEXT)])
        )
    )
    assert plan.count("ArrowEvalPython") == 1
    assert not any(node in plan for node in ("Join", "Exchange"))


def test_contamination_query_matches_substring_search(spark, data_dir):
    items = [
        " ".join(words(text)) for text in read_pandas_table(data_dir, "benchmark").text
    ]
    texts = (
        read_pandas_table(data_dir, "documents")
        .set_index("doc_id")
        .text.map(lambda text: " ".join(words(text)))
    )
    expected = texts.map(lambda text: any(item in text for item in items))
    assert expected.any()
    actual = queries.benchmark_contamination(spark, data_dir)
    assert (
        dict(collect_sorted_tuples(actual, "doc_id", "contaminated"))
        == expected.to_dict()
    )
    clean_docs = drop_contaminated(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    assert collect_sorted_tuples(clean_docs, "doc_id") == collect_sorted_tuples(
        actual.where("not contaminated"), "doc_id"
    )
