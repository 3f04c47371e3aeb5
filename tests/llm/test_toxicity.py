"""Tests for the toxicity classifier. The toxic phrases are synthetic test data."""

import math
import zlib

import numpy as np

from kinetrace.llm import queries
from kinetrace.llm.ftrl import FtrlOptimizer
from kinetrace.llm.toxicity import ToxicityTrainingConfig, fit_toxicity_model
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_labels_df,
    prose,
)
from tests.support import read_pandas_table, collect_sorted_tuples


def test_ftrl_matches_published_update_rule():
    optimizer = FtrlOptimizer(alpha=0.3, beta=1.0, l2=0.1)
    rng = np.random.default_rng(0)
    z = np.zeros(9)
    n = np.zeros(9)
    expected_z = [0.0] * 9
    expected_n = [0.0] * 9
    for _ in range(200):
        active_features = [0, *rng.choice(np.arange(1, 9), 3, replace=False)]
        label, weights = int(3 in active_features), {}
        values = dict(zip(active_features, [1.0, *rng.uniform(1, 5, 3)]))
        for i in active_features:
            l1 = 0.7 if i else 0
            thresholded_z = (
                0
                if abs(expected_z[i]) <= l1
                else expected_z[i] - math.copysign(l1, expected_z[i])
            )
            weights[i] = -thresholded_z / ((1 + math.sqrt(expected_n[i])) / 0.3 + 0.1)
        error = (
            1 / (1 + math.exp(-sum(weights[i] * values[i] for i in active_features)))
            - label
        )
        for i in active_features:
            gradient = error * values[i]
            expected_z[i] += (
                gradient
                - (math.sqrt(expected_n[i] + gradient**2) - math.sqrt(expected_n[i]))
                / 0.3
                * weights[i]
            )
            expected_n[i] += gradient**2
        optimizer.learn(
            z, n, np.array(active_features), np.array([*values.values()]), label, 0.7
        )
    np.testing.assert_allclose([z, n], [expected_z, expected_n])


def test_sharded_training_learns_sparse_unigram_bigram_and_skip_gram_weights(spark):
    def get_phrase(doc_id):
        toxic_phrases = ["you Snarfwit!", "go rot", f"shut x{doc_id} trap"]
        return [
            *toxic_phrases,
            "go home",
            "dry rot",
            "shut doors",
            "mouse trap",
            "rot go",
            "trap shut",
        ][doc_id % 9]

    texts = [
        f"{prose(n, 20)} {get_phrase(n)} {prose(f'end{n}', 10)}" for n in range(2000)
    ]
    labels_df = create_labels_df(
        spark, [(n, int(n % 9 < 3)) for n in range(1800)], "toxic"
    )
    docs_df = documents(spark, texts)
    config = ToxicityTrainingConfig(max_labelled=1700, shard_bytes=120_000)
    model = fit_toxicity_model(docs_df, labels_df, config)
    held_out_pdf = model.score(docs_df).where("doc_id >= 1800").toPandas()
    assert ((held_out_pdf.score >= 0.5) == (held_out_pdf.doc_id % 9 < 3)).all()
    assert len(model.weights) < 100
    np.testing.assert_allclose(
        fit_toxicity_model(docs_df.repartition(3), labels_df, config).weights,
        model.weights,
    )


def test_distinguishes_repeated_toxic_term_from_single_occurrence(spark):
    texts = [
        " snarfwit ".join(prose(f"{n} {part}", 6) for part in range(5))
        for n in range(600)
    ]
    texts = [
        text if n % 2 else text.replace(" snarfwit ", " ", 3)
        for n, text in enumerate(texts)
    ]
    docs_df = documents(spark, texts)
    labels_df = create_labels_df(spark, [(n, n % 2) for n in range(500)], "toxic")
    held_out_pdf = (
        fit_toxicity_model(docs_df, labels_df)
        .score(docs_df)
        .where("doc_id >= 500")
        .toPandas()
    )
    assert ((held_out_pdf.score >= 0.5) == (held_out_pdf.doc_id % 2)).all()


def test_scores_edge_cases_and_detects_toxic_term_at_end_of_long_text(spark):
    training_rows = [(n, f"w{n} snarfwit" if n % 2 else f"w{n}") for n in range(100)]
    docs_df = documents(
        spark,
        [*training_rows, *EDGE_CASE_ROWS, (500, f"{LONG_TEXT} SNARFWITS")],
        clashing=True,
    )
    labels = [
        *((n, n % 2) for n in range(100)),
        (9001, 0),
        (9008, 0),
        (9004, 0),
        (9004, 1),
        (9005, None),
        (None, 1),
    ]
    scores_pdf = (
        fit_toxicity_model(docs_df, create_labels_df(spark, labels, "toxic"))
        .score(docs_df)
        .toPandas()
    )
    assert len(scores_pdf) == docs_df.count()
    assert scores_pdf.query("not doc_id < 100 and score >= 0.5").doc_id.tolist() == [
        500
    ]
    assert scores_pdf.query("9001 <= doc_id <= 9003").score.nunique() == 1


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_toxicity_model(
        documents(spark, []), create_labels_df(spark, [], "toxic")
    )
    assert collect_sorted_tuples(model.score(documents(spark, ["a b", None]))) == [
        (0, 0.5),
        (1, 0.5),
    ]
    assert model.score(documents(spark, [])).count() == 0


def test_toxicity_scores_query_meets_held_out_auc_and_false_positive_targets(
    spark, data_dir
):
    scores_pdf = queries.toxicity_scores(spark, data_dir).toPandas()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    assert scores_pdf.predicted.tolist() == (scores_pdf.score >= 0.5).tolist()
    held_out_pdf = scores_pdf.merge(read_pandas_table(data_dir, "labels")).query(
        "held_out"
    )
    toxic_scores, non_toxic_scores = (
        held_out_pdf.score[held_out_pdf.toxic == label].to_numpy() for label in (1, 0)
    )
    assert np.greater.outer(toxic_scores, non_toxic_scores).mean() >= 0.85
    assert (non_toxic_scores >= 0.5).mean() <= 0.02
