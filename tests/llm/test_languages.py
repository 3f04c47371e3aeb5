"""Tests for language identification, using three synthetic languages."""

import itertools
import zlib

import numpy as np
import pytest

from kinetrace.llm import languages, queries
from kinetrace.llm.crf import forward_backward
from kinetrace.llm.languages import fit_language_model
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import read_pandas_table, collect_sorted_tuples

SYLLABLES = {
    "aa": "ba de fi go hu ka le mi no pu",
    "bb": "sch tz ung ei ach st ö le no",
    "cc": "ра то ми но ка же",
}


def generate_language_text(lang, seed, n_words):
    return prose(seed, n_words, SYLLABLES[lang]).replace(".", " ok")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_language_text(lang, doc_id, 300), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 40)
    ]
    return fit_language_model(
        documents(
            spark,
            [*rows, *EDGE_CASE_ROWS, (500, None, "aa"), (501, "12", "dd")],
            clashing=True,
        )
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 3, 3, 4, 9, 12])
    emissions = 3 * rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    label_marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in itertools.pairwise(np.unique(bounds)):
        paths = np.array(list(itertools.product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        weights = np.exp(
            emissions[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            label_marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = forward_backward(emissions, bounds, transitions)
    np.testing.assert_allclose(posterior.labels, label_marginals)
    np.testing.assert_allclose(posterior.transitions, transition_counts)


def test_locates_language_switches_and_labels_shared_word_from_context(spark, model):
    parts = [
        "badefi gohu ok kami pude fiba mika",
        "schtz ungei ok achst tzung",
        "рато мино каже",
    ]
    row = model.identify(documents(spark, [", ".join(parts)])).first()
    text = ", ".join(parts).encode()
    assert [
        (text[span.start : span.end].decode(), span.lang) for span in row.spans
    ] == list(zip(parts, SYLLABLES))
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(7 / 15, abs=0.05))


def test_predictions_stay_aligned_with_rows_across_slices(spark, model, monkeypatch):
    monkeypatch.setattr(languages, "_SLICE_BYTES_TIMES_LANGUAGES", 8000)
    expected = [list(SYLLABLES)[doc_id**2 % 7 % 3] for doc_id in range(90)]
    actual = model.identify(
        documents(
            spark,
            [
                generate_language_text(lang, -doc_id, 12)
                for doc_id, lang in enumerate(expected)
            ],
        )
    )
    assert collect_sorted_tuples(actual, "doc_id", "lang_pred") == list(
        enumerate(expected)
    )


def test_handles_edge_case_rows(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 34 €😀")], clashing=True)
    rows = model.identify(docs).toPandas().set_index("doc_id")
    assert len(rows) == docs.count()
    assert rows.score.between(0, 1).all()
    assert (
        rows.loc[[1, 9001, 9002, 9003], ["lang_pred", "score"]].values.tolist()
        == [["und", 0]] * 4
    )
    assert set(rows.lang_pred[[9004, 9006, 9007]]) <= set(SYLLABLES)
    assert rows.lang_pred[9005] == "aa"


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_sorted_tuples(
        model.identify(documents(spark, ["some words"])), "lang_pred", "score"
    ) == [("und", 0)]
    assert model.identify(documents(spark, [])).count() == 0


def test_languages_query_is_accurate_on_held_out_documents(spark, data_dir):
    rows = (
        queries.document_languages(spark, data_dir)
        .toPandas()
        .merge(read_pandas_table(data_dir, "documents"), "outer")
    )
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert rows.query("held_out").eval("lang == lang_pred").mean() >= 0.98
