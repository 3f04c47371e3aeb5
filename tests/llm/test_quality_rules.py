import random
from collections import Counter

import numpy as np
import pytest

from kinetrace.llm import queries, queries_sql
from kinetrace.llm.quality_rules import BAD, fit_label_model, score_by_rules
from kinetrace.llm.text_statistics import text_statistics
from tests.llm import brute_force
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, prose
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    run_sql,
    read_pandas_table,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_text_statistics_match_brute_force_without_udfs_or_shuffle(spark):
    rng = random.Random(0)
    parts = [
        "a ",
        "a ",
        "a ",
        "b ",
        "A",
        "😀",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        " ",
        "|",
        "<#",
    ]
    texts = ["".join(rng.choices(parts[: 4 + n % 11], k=n % 90)) for n in range(400)]
    docs_df = documents(
        spark,
        [*texts, f"{LONG_TEXT} {LONG_TEXT[:300]}", *EDGE_CASE_ROWS],
        clashing=True,
    )
    stats_df = text_statistics(docs_df)
    expected = [
        (row.doc_id, *brute_force.base_statistics(row.text))
        for row in docs_df.collect()
    ]
    assert Counter(
        map(tuple, stats_df.select("doc_id", *BASE_METRICS).collect())
    ) == Counter(expected)
    assert not any(
        node in get_executed_plan(stats_df) for node in ("Python", "Arrow", "Exchange")
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((40_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 5)) < 0.8)
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )


def test_scoring_tolerates_one_failed_rule_but_rejects_low_quality_text(spark):
    high_quality_texts = [prose(seed, 120) for seed in range(80)]
    low_quality_texts = [
        text.replace(" ", filler)
        for text in high_quality_texts[:6]
        for filler in (" | ", "### ", "!! ")
    ]
    docs_df = documents(
        spark,
        [
            high_quality_texts[0].replace(".", ""),
            *high_quality_texts[1:],
            *low_quality_texts,
            *EDGE_CASE_ROWS,
        ],
        clashing=True,
    )
    scored_df, model = score_by_rules(docs_df)
    scored_pdf = scored_df.toPandas().set_index("doc_id")
    assert len(scored_pdf) == docs_df.count()
    assert BAD in scored_pdf.votes[0]
    assert [scored_pdf.quality[doc_id] >= 0.5 for doc_id in range(98)] == [
        True
    ] * 80 + [False] * 18
    assert (
        scored_pdf.quality[9001]
        == scored_pdf.quality[9003]
        == pytest.approx(model.good_share)
    )


def test_empty_input_returns_no_rows(spark):
    assert score_by_rules(documents(spark, []))[0].count() == 0


def test_quality_rule_verdicts_query_matches_reference_sql_and_labels(spark, data_dir):
    verdicts = queries.quality_rule_verdicts(spark, data_dir).toArrow()
    assert_same_rows(
        verdicts.drop_columns(["kept", "quality"]),
        run_sql(data_dir, queries_sql.BASE_TEXT_STATISTICS),
    )
    labelled_pdf = (
        verdicts.drop_columns("quality")
        .to_pandas()
        .merge(read_pandas_table(data_dir, "labels"))
    )
    assert not labelled_pdf.query("base_failed").kept.any()
    retention_rates = (
        labelled_pdf.query("not base_failed").groupby("quality").kept.mean()
    )
    assert retention_rates[0] <= 0.1
    assert retention_rates[1] >= 0.98
