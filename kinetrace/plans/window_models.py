"""Pipelines that classify the activity of a window from its 14 features."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetrace.functions.names import recording_from_segment_name
from kinetrace.functions.numeric import all_finite
from kinetrace.models.classifiers import Classifier, RandomForest, Perceptron, fit
from kinetrace.operators.cleaning import DEFAULT_RULES, CleaningRules
from kinetrace.operators.metrics import predicted_activity
from kinetrace.operators.splits import assign_group_folds, is_held_out
from kinetrace.plans.evaluation import Evaluation, evaluate
from kinetrace.plans.preparation import feature_table
from kinetrace.schema import ACTIVITIES, WINDOW_FEATURES
from kinetrace.session import create_local_dataframe, map_concurrently
from kinetrace.sources.checkpoints import Checkpoints
from kinetrace.sources.headed import read_features, write_features, write_predictions
from kinetrace.sources.outputs import check_replaceable
from kinetrace.storage import checkpointed

VALIDATION_SHARE = 0.3
SPLIT_SEED = 1
METHODS = {"forest": RandomForest(), "mlp": Perceptron()}


def filter_complete_windows(windows: DataFrame) -> DataFrame:
    """Return the windows whose features are all finite. Only these are passed to the models."""
    return windows.filter(all_finite(WINDOW_FEATURES))


def compare_models(
    train: DataFrame,
    test: DataFrame,
    output_folder: str,
    identity: Sequence[str] = ("row_id",),
    estimators: Mapping[str, RandomForest | Perceptron] = METHODS,
) -> Evaluation:
    """Fit each estimator on the same 70% of the labelled ``train`` windows and score all splits.

    Adds ``role`` (train, validation or test), ``model`` and ``prediction`` columns. Overwrites
    ``output_folder`` with the test rows as CSV, partitioned by model and source file.
    """
    labelled_df = filter_complete_windows(train).filter("activity is not null")
    role = F.when(
        is_held_out(labelled_df, identity, VALIDATION_SHARE, SPLIT_SEED), "validation"
    ).otherwise("train")
    windows = labelled_df.withColumn("role", role).unionByName(
        filter_complete_windows(test).withColumn("role", F.lit("test"))
    )

    def fit_and_predict(model_name: str) -> DataFrame:
        classifier = fit(
            estimators[model_name],
            windows.filter("role = 'train'"),
            WINDOW_FEATURES,
            "activity",
        )
        return classifier.predict(windows.withColumn("model", F.lit(model_name)))

    predictions = reduce(
        DataFrame.union,
        map_concurrently(train.sparkSession, fit_and_predict, estimators),
    )
    result = evaluate(predictions, ["model", "role"], "activity", "prediction")
    write_predictions(result.predictions.filter("role = 'test'"), output_folder)
    return result


def compare_feature_folders(
    spark: SparkSession, train_folder: str, test_folder: str, output_folder: str
) -> Evaluation:
    """Run ``compare_models`` on training and test folders of feature CSV files."""
    if not train_folder or not test_folder:
        raise ValueError("both a training folder and a test folder are needed")
    check_replaceable(spark, output_folder)
    train, test = (
        checkpointed(read_features(spark, folder))
        for folder in (train_folder, test_folder)
    )
    return compare_models(train, test, output_folder)


def predict_from_recordings(
    train: DataFrame,
    test: DataFrame,
    output_folder: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> Evaluation:
    """Extract window features from the raw training and test samples separately, then compare the models.

    Writes features to the ``train`` and ``test`` subfolders of ``output_folder``, and results to ``predictions``.
    """
    spark = train.sparkSession
    samples = {"train": train, "test": test}

    def prepare_features(split: str) -> DataFrame:
        write_features(
            feature_table(samples[split], rules),
            f"{output_folder}/{split}",
            ["window_index"],
        )
        features_df = read_features(
            spark, f"{output_folder}/{split}", with_window_index=True
        )
        return checkpointed(features_df.withColumn("folder", F.lit(split)))

    feature_dfs = map_concurrently(spark, prepare_features, samples)
    return compare_models(
        *feature_dfs,
        f"{output_folder}/predictions",
        identity=["filename", "window_index"],
    )


def fit_activity_classifier(
    estimator: RandomForest | Perceptron, train: DataFrame
) -> Classifier:
    """Fit a classifier on all complete windows labelled walk, run or skate."""
    return fit(
        estimator,
        filter_complete_windows(train),
        WINDOW_FEATURES,
        "activity",
        ACTIVITIES,
    )


def predict_with_saved(
    checkpoints: Checkpoints, model_name: str, windows: DataFrame
) -> DataFrame:
    """Score the complete windows with a saved classifier, adding class probabilities and a ``prediction``."""
    classifier = Classifier.load(checkpoints, model_name)
    if classifier is None:
        raise FileNotFoundError(
            f"no model named {model_name!r} in {checkpoints.folder}"
        )
    return classifier.predict(filter_complete_windows(windows), probabilities=True)


def cross_validate_by_recording(
    train: DataFrame, n_folds: int = 5, forest: RandomForest = METHODS["forest"]
) -> Evaluation:
    """Cross-validate a random forest on the labelled windows, with folds grouped by recording to prevent leakage."""
    windows = (
        filter_complete_windows(train)
        .filter("activity is not null")
        .withColumn("recording", recording_from_segment_name())
    )
    windows = windows.withColumn(
        "fold", assign_group_folds(windows, "recording", n_folds, SPLIT_SEED)
    )

    def fit_and_predict(fold: int) -> DataFrame:
        classifier = fit(
            forest, windows.filter(F.col("fold") != fold), WINDOW_FEATURES, "activity"
        )
        return checkpointed(classifier.predict(windows.filter(F.col("fold") == fold)))

    predictions = reduce(
        DataFrame.union,
        map_concurrently(train.sparkSession, fit_and_predict, range(n_folds)),
    )
    return evaluate(predictions, ["fold"], "activity", "prediction")


def feature_importance(
    train: DataFrame, forest: RandomForest = METHODS["forest"]
) -> DataFrame:
    """Rank the 14 features by random forest importance (normalized decrease in Gini impurity)."""
    labelled_df = filter_complete_windows(train).filter("activity is not null")
    importances = fit(forest, labelled_df, WINDOW_FEATURES, "activity").importances()
    n_train = labelled_df.count()
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    rows = [
        (feature, n_train, importances[feature], rank)
        for rank, feature in enumerate(ranked_features, start=1)
    ]
    return create_local_dataframe(
        train.sparkSession,
        rows,
        "feature string, n_train bigint, importance double, place int",
    )


def suggest_activities(classifier: Classifier, windows: DataFrame) -> DataFrame:
    """Count the predictions for each recording's unlabelled windows and select the most frequent activity."""
    vote_counts = {
        f"n_{activity}": F.count_if(F.col("prediction") == activity)
        for activity in ACTIVITIES
    }
    return (
        classifier.predict(filter_complete_windows(windows).filter("activity is null"))
        .groupBy(recording_from_segment_name().alias("recording"))
        .agg(
            F.count("*").alias("n_windows"),
            *(count.alias(name) for name, count in vote_counts.items()),
        )
        .withColumn(
            "prediction", predicted_activity(f"array({', '.join(vote_counts)})")
        )
    )
