import io
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from kinetrace.models.classifiers import Classifier, RandomForest, Perceptron, fit
from kinetrace.queries.inspection_sql import DROP_INCOMPLETE_ROWS
from kinetrace.schema import ACTIVITIES, WINDOW_FEATURES
from kinetrace.sources.checkpoints import Checkpoints
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_pandas_table,
    collect_sorted_tuples,
)

LABEL_BY_PREFIX = {"wal": "walking", "run": "running", "ska": "skating"}


@pytest.fixture(scope="module")
def windows(data_dir):
    return read_pandas_table(data_dir, "feature_rows").dropna(
        subset=list(WINDOW_FEATURES)
    )


@pytest.fixture
def separable(spark):
    """Return a dataset with classes separable by speed, a noise feature, a constant feature and some null labels."""
    return spark.range(300).selectExpr(
        "id",
        "id % 3 + pmod(hash(id), 50) / 100d as speed",
        "double(pmod(hash(id, 1), 100)) as noise",
        "1d as stuck",
        "if(id % 29 = 0, null, array('walk', 'run', 'skate')[id % 3]) as activity",
    )


@pytest.mark.parametrize(
    "method", [RandomForest(trees=10), Perceptron()], ids=["forest", "perceptron"]
)
def test_save_and_load_preserves_predictions(spark, separable, tmp_path, method):
    fitted = fit(
        method,
        separable.where("id < 200"),
        ["speed", "noise", "stuck"],
        "activity",
        ACTIVITIES,
    )
    checkpoints = Checkpoints(spark, str(tmp_path))
    assert Classifier.load(checkpoints, "model") is None
    fitted.save(checkpoints, "model")
    loaded = Classifier.load(checkpoints, "model")
    assert (loaded.features, loaded.classes) == (
        ["speed", "noise", "stuck"],
        list(ACTIVITIES),
    )
    test_df = separable.where("id >= 200")
    assert_same_rows(
        loaded.predict(test_df, probabilities=True),
        fitted.predict(test_df, probabilities=True),
        0,
    )
    assert loaded.predict(test_df).where("prediction != activity").count() <= 5


def test_trees_reach_depth_required_to_separate_classes(spark):
    bit_columns = [f"bit_{position}" for position in range(12)]
    bit_exprs = [
        f"double(getbit(id, {position})) as {name}"
        for position, name in enumerate(bit_columns)
    ]
    # Separating the all-zero row from the one-hot rows requires a split on each of the twelve bits.
    patterns_df = spark.range(1 << 12).where("bit_count(id) <= 1")
    labelled_df = patterns_df.selectExpr(
        *bit_exprs, "if(id = 0, 'run', 'walk') as activity"
    )
    replicated_df = labelled_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(5)))
    )
    classifier = fit(
        RandomForest(trees=1, features_per_split="all"),
        replicated_df,
        bit_columns,
        "activity",
    )
    assert classifier.model.stages[1].trees[0].depth == 12
    assert classifier.predict(labelled_df).where("prediction != activity").count() == 0


def test_forest_trains_on_bounded_sample_but_predicts_all_rows(separable):
    classifier = fit(
        RandomForest(trees=1, max_rows=20), separable, ["noise"], "activity"
    )
    assert 1 < classifier.model.stages[1].trees[0].numNodes < 2 * 20
    assert classifier.predict(separable).where("prediction is not null").count() == 300


def test_predict_shuffles_only_small_inputs(spark, separable):
    classifier = fit(RandomForest(trees=1), separable, ["speed"], "activity")
    assert "Exchange" in get_executed_plan(classifier.predict(separable))
    assert "Exchange" not in get_executed_plan(
        classifier.predict(spark.range(10**9).selectExpr("double(id) as speed"))
    )


def test_forest_trains_on_rows_with_missing_features(separable):
    df = separable.selectExpr(
        "if(activity = 'run', if(id < 150, double('nan'), null), speed) as speed",
        "activity",
    )
    classifier = fit(RandomForest(trees=5), df, ["speed"], "activity")
    assert (
        classifier.predict(df).where("activity = 'run' and prediction != 'run'").count()
        == 0
    )
    assert set(
        collect_sorted_tuples(
            classifier.predict_complete(df).where("activity = 'run'"), "prediction"
        )
    ) == {(None,)}


@pytest.mark.parametrize(
    "method",
    [RandomForest(trees=3), Perceptron(iterations=5)],
    ids=["forest", "perceptron"],
)
def test_fit_requires_at_least_one_class(separable, method):
    classifier = fit(method, separable.where("id = 1"), ["speed"], "activity")
    assert collect_sorted_tuples(
        classifier.predict(separable).select("prediction").distinct()
    ) == [("run",)]
    with pytest.raises(ValueError, match="classes"):
        fit(method, separable.where("activity is null"), ["speed"], "activity")


@pytest.mark.parametrize(
    "method",
    [RandomForest(trees=3), Perceptron(iterations=5)],
    ids=["forest", "perceptron"],
)
def test_fits_binary_classifier_in_session_with_observed_metrics(separable, method):
    separable.observe(Observation(), F.count("*")).count()
    classifier = fit(
        method, separable.where("activity != 'run'"), ["speed"], "activity"
    )
    assert set(collect_sorted_tuples(classifier.predict(separable), "prediction")) <= {
        ("skate",),
        ("walk",),
    }
