import numpy as np

from kinetrace.llm import queries
from kinetrace.llm.co_training import (
    CoTrainingConfig,
    classify_quality,
    fit_quality_model,
)
from kinetrace.queries.tables import table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_labels_df, prose
from tests.support import read_pandas_table, collect_sorted_tuples


def test_content_view_learns_unlabelled_spam_type_from_metadata_view(spark):
    def generate_uppercase_spam(seed):
        return prose(seed, 60).upper().replace(" ", "!! ")

    def generate_numeric_spam(seed):
        return prose(seed, 60, "12 34 56 78 90 /").replace(" ", "; ")

    good_rows = [(n, prose(n, 70), "xx", "journal") for n in range(120)]
    spam_rows = [
        (
            200 + n,
            (generate_uppercase_spam if n < 30 else generate_numeric_spam)(n),
            "xx",
            "spam",
        )
        for n in range(90)
    ]
    labels = create_labels_df(
        spark,
        [*((n, 1) for n in range(30)), *((200 + n, 0) for n in range(30))],
        "quality",
    )
    unseen_docs = documents(
        spark, [(n, generate_numeric_spam(-n), "xx", "unseen") for n in range(1, 20)]
    )
    baseline, co_trained = (
        fit_quality_model(
            documents(spark, good_rows + spam_rows),
            labels,
            CoTrainingConfig(rounds=rounds),
        )
        for rounds in (0, 2)
    )
    assert min(co_trained.n_pseudo_labels.values()) > 0
    before, after = (
        model.score(unseen_docs).toPandas().content_score
        for model in (baseline, co_trained)
    )
    assert after.max() < 0.1
    assert after.mean() < before.mean() / 2


def test_scores_are_accurate_and_calibrated_on_held_out_labels(spark, data_dir):
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    scores = classify_quality(
        docs, labels.where("doc_id % 3 != 0"), CoTrainingConfig(max_labelled=200)
    ).toPandas()
    held_out = scores.merge(read_pandas_table(data_dir, "labels")).query(
        "doc_id % 3 == 0"
    )
    assert (held_out.kept == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
    assert np.mean((held_out.score - held_out.quality) ** 2) < 0.02


def test_handles_edge_case_rows_and_labels(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, "$$$ ### " * 40),
            (2, "%%% ### " * 30),
            (3, prose(3, 90)),
        ],
        clashing=True,
    )
    labels = create_labels_df(
        spark,
        [(9008, 1), (9008, 1), (1, 0), (9004, 0), (9004, 1), (2, None), (None, 0)],
        "quality",
    )
    model = fit_quality_model(docs, labels, CoTrainingConfig(rounds=1))
    scores = model.score(docs).toPandas()
    filtered_docs = model.keep_good(docs)
    assert len(scores) == docs.count()
    assert scores.score.between(0, 1).all()
    assert scores.query("doc_id in (9001, 9002)").score.nunique() == 1
    assert scores.query("doc_id in (2, 3)").sort_values("doc_id").kept.tolist() == [
        False,
        True,
    ]
    assert (filtered_docs.dtypes, filtered_docs.count()) == (
        docs.dtypes,
        scores.kept.sum(),
    )


def test_keeps_all_documents_when_labels_are_empty(spark):
    empty_labels = create_labels_df(spark, [], "quality")
    config = CoTrainingConfig(rounds=1)
    assert (
        collect_sorted_tuples(
            classify_quality(documents(spark, ["a", None]), empty_labels, config),
            "score",
            "kept",
        )
        == [(0.5, True)] * 2
    )
    assert classify_quality(documents(spark, []), empty_labels, config).count() == 0


def test_quality_scores_query_matches_labels(spark, data_dir):
    rows = queries.quality_scores(spark, data_dir).toPandas()
    assert sorted(rows.doc_id) == sorted(
        read_pandas_table(data_dir, "documents").doc_id
    )
    assert (
        rows.merge(read_pandas_table(data_dir, "labels")).eval("kept == quality").mean()
        >= 0.98
    )
