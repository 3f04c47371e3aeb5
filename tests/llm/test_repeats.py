import hashlib
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinetrace.llm import queries, repeats, suffix_sort
from kinetrace.llm.repeats import find_repeats, remove_repeats
from kinetrace.llm.suffix_runs import front_code, merge_runs
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import read_pandas_table, collect_sorted_tuples


def assert_matches_brute_force(docs_df, window, **options):
    doc_ids, texts = zip(*docs_df.select("doc_id", "text").collect())
    expected = [
        (doc_id, *result)
        for doc_id, result in zip(doc_ids, brute_force.repeats(texts, window))
    ]
    rows = find_repeats(docs_df, window, **options).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=6).map(str.encode), min_size=1, max_size=8),
        max_size=9,
    )
)
def test_loser_tree_merges_runs_and_computes_lcp_lengths(runs):
    runs = [sorted(run) for run in runs]
    encoded_runs = [front_code(run) for run in runs]
    strings = [string for run in runs for string in run]
    assert [run.decode() for run in encoded_runs] == runs
    order, lcp_lengths = merge_runs(encoded_runs)
    merged = [strings[index] for index in order]
    assert merged == sorted(strings)
    assert sorted(order) == list(range(len(strings)))
    assert lcp_lengths.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def test_finds_repeats_at_length_threshold_within_documents_and_in_edge_cases(spark):
    passage, short_passage, split_passage = (prose(seed, 80) for seed in range(3))
    texts = [
        f"A{passage[:200]}B",
        f"C{passage[:200]}D",
        f"E{short_passage[:199]}F",
        f"G{short_passage[:199]}H",
        split_passage[:150],
        split_passage[150:300],
        split_passage[:300],
        "z" * 200,
        "q" * 201,
        "é" * 90 + prose(4, 60) * 2,
    ]
    assert_matches_brute_force(
        documents(spark, [*texts, *EDGE_CASE_ROWS, (0, prose(5, 90))], clashing=True),
        200,
    )


@pytest.mark.parametrize(
    ("window", "ranges_per_exchange"), [(1, 1000), (23, 1000), (23, 3)]
)
def test_finds_repeats_of_varying_length_in_small_alphabet_text(
    spark, monkeypatch, window, ranges_per_exchange
):
    monkeypatch.setattr(suffix_sort, "MAX_RANGES_PER_EXCHANGE", ranges_per_exchange)
    rng = random.Random(window)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(300))) for _ in range(90)]
    assert_matches_brute_force(
        documents(spark, [*texts, *texts[:9]]).repartition(4), window, range_bytes=5000
    )


def test_skewed_keys_are_sorted_again_with_longer_keys(spark, monkeypatch):
    rng = random.Random(0)
    boilerplate = prose(0, 70)[:260]
    plans = []
    excerpts = [
        boilerplate[rng.randrange(60) : -rng.randrange(1, 60)] for _ in range(150)
    ]
    texts = [
        f"{prose(n, 25)}{excerpt}{prose(-n, 9)}" for n, excerpt in enumerate(excerpts)
    ]

    def plan_ranges_spy(*args):
        plans.append(suffix_sort.plan_ranges(*args))
        return plans[-1]

    monkeypatch.setattr(repeats, "plan_ranges", plan_ranges_spy)
    monkeypatch.setattr(suffix_sort, "STRETCHES_SORTED_AT_ONCE", 50)
    assert_matches_brute_force(
        documents(spark, [*texts, *[boilerplate] * 60]).repartition(5),
        200,
        range_bytes=1500,
    )
    assert [plan.anchoring.key_bytes for plan in plans if plan.crowded] == [
        32,
        128,
        184,
        200,
    ]


def test_remove_repeats_preserves_other_columns_and_utf8_boundaries(spark):
    passage = prose(1, 60)
    texts = [
        f"one é{passage}é two",
        f"three ©{passage}è four",
        f" {passage}\n",
        "",
        None,
    ]
    docs_df = documents(spark, texts, clashing=True)
    trimmed_df = remove_repeats(docs_df)
    assert trimmed_df.dtypes == docs_df.dtypes
    expected = [
        (0, "one  two", "extra"),
        (1, "three  four", "extra"),
        (3, "", "extra"),
        (4, None, "extra"),
    ]
    assert collect_sorted_tuples(trimmed_df, "doc_id", "text", "spans") == expected


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).count() == 0


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    docs_pdf = read_pandas_table(data_dir, "documents").sort_values("doc_id")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, text, (spans, retained_bytes) in zip(
            docs_pdf.doc_id, docs_pdf.text, brute_force.repeats(docs_pdf.text, 200)
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, data_dir).collect()))
        == expected
    )
