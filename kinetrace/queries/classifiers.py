"""Queries for splitting data, and for fitting and scoring with the window and single-sample classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetrace.functions.names import recording_from_segment_name
from kinetrace.operators import splits
from kinetrace.plans import sample_models, scoring, window_models
from kinetrace.plans.window_models import METHODS, SPLIT_SEED, VALIDATION_SHARE
from kinetrace.queries.tables import table
from kinetrace.schema import PROBABILITIES
from kinetrace.sources.checkpoints import Checkpoints
from kinetrace.storage import scratch_path


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the training windows and hold out exactly 30% for validation."""
    windows = table(spark, data_dir, "feature_rows", "train").select(
        "row_id", "activity"
    )
    return splits.holdout_split(windows, ["row_id"], VALIDATION_SHARE, SPLIT_SEED)


def holdout_by_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training windows by holding out 30% of the recordings, so no recording appears in both splits."""
    train = table(spark, data_dir, "feature_rows", "train")
    windows = train.select("row_id", recording_from_segment_name().alias("recording"))
    held_out = splits.group_is_held_out(
        windows, "recording", VALIDATION_SHARE, SPLIT_SEED
    )
    return windows.withColumn("role", F.when(held_out, "validation").otherwise("train"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest and MLP predictions for each window, with the accuracy on its split."""
    train, test = (
        table(spark, data_dir, "feature_rows", folder) for folder in ("train", "test")
    )
    result = window_models.compare_models(
        train, test, scratch_path(spark, "predictions")
    )
    predictions = result.predictions.join(result.accuracies, ["model", "role"])
    return predictions.select(
        "model", "row_id", "role", "activity", "prediction", "accuracy"
    )


def recordings_to_window_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw training and test recordings and return both models' predictions for each window."""
    train, test = (
        table(spark, data_dir, "sensor_samples", folder) for folder in ("train", "test")
    )
    predictions = window_models.predict_from_recordings(
        train, test, scratch_path(spark, "window-workflow")
    ).predictions
    key_cols = ["folder", "filename", "window_index"]
    return predictions.select(
        "model", *key_cols, "role", "activity", "avg_speed", "avg_a_mag", "prediction"
    )


def _fit_save_and_score(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    train, test = (
        table(spark, data_dir, "feature_rows", folder) for folder in ("train", "test")
    )
    checkpoints = Checkpoints(spark, scratch_path(spark, "models"))
    window_models.fit_activity_classifier(METHODS[model_name], train).save(
        checkpoints, model_name
    )
    predictions = window_models.predict_with_saved(checkpoints, model_name, test)
    return predictions.select("row_id", "activity", *PROBABILITIES, "prediction")


def fit_window_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on all training windows, save and reload it, then score the test windows."""
    return _fit_save_and_score(spark, data_dir, "forest")


def fit_window_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an MLP on all training windows, save and reload it, then score the test windows."""
    return _fit_save_and_score(spark, data_dir, "mlp")


def predict_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archived feature files with each model, write copies under the same names and return their lines."""
    train = table(spark, data_dir, "feature_rows", "train")
    archive = table(spark, data_dir, "archive_lines")
    return scoring.predict_files(
        train, archive, scratch_path(spark, "copies")
    ).predictions.drop("activity")


def cross_validate_by_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation grouped by recording to estimate accuracy on unseen recordings."""
    result = window_models.cross_validate_by_recording(
        table(spark, data_dir, "feature_rows", "train")
    )
    predictions = result.predictions.join(
        result.accuracies.withColumnRenamed("accuracy", "fold_accuracy"), "fold"
    )
    return predictions.select(
        "row_id", "recording", "fold", "activity", "prediction", "fold_accuracy"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 14 window features by random forest importance."""
    return window_models.feature_importance(
        table(spark, data_dir, "feature_rows", "train")
    )


def label_unnamed_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each recording that has no activity in its name with its most frequent window prediction."""
    classifier = window_models.fit_activity_classifier(
        METHODS["forest"], table(spark, data_dir, "feature_rows", "train")
    )
    return window_models.suggest_activities(
        classifier, table(spark, data_dir, "feature_rows")
    )


def classify_raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest predictions for the training, holdout and new raw samples, with the holdout accuracy."""
    train, new_samples = (
        table(spark, data_dir, "labelled_samples", folder)
        for folder in ("train", "new")
    )
    result = sample_models.classify_samples(
        train, new_samples, scratch_path(spark, "predictions")
    )
    accuracy = (
        result.accuracies.filter("role = 'holdout'")
        .select("accuracy")
        .scalar()
        .alias("accuracy")
    )
    return result.predictions.select(
        "sample_id", "file_name", "role", "label", "label_predict", accuracy
    )


def label_and_classify_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of the exports labelled by folder, then classify each line with a random forest."""
    result = sample_models.label_and_classify(
        table(spark, data_dir, "export_lines"), scratch_path(spark, "labelled")
    )
    return result.predictions.selectExpr(
        "sample_id as line_id", "role", "label", "label_predict"
    )


def validate_sample_forest_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-sample random forest's predictions with 20% of the files held out entirely."""
    result = sample_models.validate_by_file(
        table(spark, data_dir, "labelled_samples", "train")
    )
    return result.predictions.select(
        "sample_id", "file_name", "role", "label", "label_predict"
    )
