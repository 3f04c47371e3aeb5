"""Tests for skewed or null document IDs: training samples stay bounded, and joins split the hot key."""

import pytest
from pyspark.sql import functions as F

from kinetrace.llm import co_training, languages
from kinetrace.llm.decontamination import flag_contaminated
from kinetrace.llm.repeats import find_repeats
from kinetrace.llm.toxicity import ToxicityTrainingConfig, fit_toxicity_model
from kinetrace.session import create_local_dataframe
from kinetrace.storage import materialize_to_parquet
from tests.llm.corpus import documents, create_labels_df, prose
from tests.support import session_settings

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
}


def test_toxicity_training_deduplicates_by_id(spark):
    rows = [(n, f"w{n} snarfwit" if n % 2 else f"w{n}") for n in range(60)]
    labels = create_labels_df(spark, [(n, n % 2) for n in range(60)], "toxic")
    config = ToxicityTrainingConfig(rounds=1)
    baseline, skewed = (
        fit_toxicity_model(documents(spark, rows + rows[1:2] * n), labels, config)
        for n in (0, 300)
    )
    assert skewed.weights.tolist() == baseline.weights.tolist()


@pytest.mark.parametrize("n_texts", [1, 300])
def test_co_training_collects_at_most_max_labelled_rows(spark, monkeypatch, n_texts):
    sizes = []
    monkeypatch.setattr(
        co_training,
        "_calibrated",
        lambda labelled, *_: sizes.append(len(labelled.labels)),
    )
    docs = documents(spark, [(7, prose(n % n_texts, 30)) for n in range(300)])
    config = co_training.CoTrainingConfig(max_labelled=20, rounds=0)
    co_training.fit_quality_model(
        docs, create_labels_df(spark, [(7, 1)], "quality"), config
    )
    assert sizes == [min(n_texts, 20)]


def test_language_training_samples_null_id_documents_independently(spark):
    docs = documents(spark, [(None, f"word{n}", "en") for n in range(1000)])
    assert (
        50
        <= languages._sample_word_runs(
            docs, languages.LanguageTrainingConfig(docs_per_language=100)
        ).count()
        <= 150
    )


def flag_one_leak(docs):
    leaks = create_local_dataframe(
        docs.sparkSession, [(7, 1, 0)], "doc_id bigint, item_id bigint, n_edits int"
    )
    return flag_contaminated(docs, leaks)


@pytest.mark.parametrize("operator", [find_repeats, flag_one_leak])
def test_skew_join_splits_hot_key_across_tasks(spark, operator):
    docs = spark.range(0, 2000, 1, 8).select(
        F.lit(7).alias("doc_id"), F.lit(prose(1, 60)).alias("text")
    )
    with session_settings(spark, SKEW_JOIN_CONF):
        result = operator(materialize_to_parquet(docs, "hot-id"))
        rows = result.collect()
    assert rows == rows[:1] * 2000
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
