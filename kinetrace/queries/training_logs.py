"""Queries over the training logs of previous classifier runs."""

from pyspark.sql import DataFrame, SparkSession

from kinetrace.models.head import Head, split_scores
from kinetrace.operators import metrics
from kinetrace.plans.fine_tuning import head_learning_curve
from kinetrace.plans.sequence_models import CLASSIFIER
from kinetrace.queries.tables import table
from kinetrace.schema import LATENT_SIZE
from kinetrace.session import create_local_dataframe
from kinetrace.sources.checkpoints import Checkpoints, tensors_to_dataframe
from kinetrace.sources.outputs import write_table
from kinetrace.storage import checkpointed, scratch_path


def sample_latent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible latent sample for each logged frame from its mean and log-variance."""
    return metrics.sample_latent(table(spark, data_dir, "frame_outputs"))


def latent_kl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KL divergence per run, epoch and split to help detect posterior collapse."""
    return metrics.latent_kl(table(spark, data_dir, "frame_outputs"))


def softmax_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class probabilities, predicted activity and cross-entropy for each logged frame."""
    return metrics.softmax_decision(table(spark, data_dir, "frame_outputs"))


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write loss and accuracy per run, epoch and split to Parquet, and return the stored table."""
    batch_totals = metrics.batch_totals(
        metrics.frame_scores(table(spark, data_dir, "frame_outputs"))
    )
    return write_table(
        metrics.epoch_metrics(batch_totals), scratch_path(spark, "histories")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run's last test evaluation."""
    return metrics.confusion_matrix(table(spark, data_dir, "frame_outputs"))


def fit_latent_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a softmax head on the logged latent means, save it, and return its weights and metrics."""
    latents = checkpointed(
        metrics.select_labelled_latents(table(spark, data_dir, "frame_outputs"))
    )
    head = Head.fit(latents.filter("split = 'train'"), LATENT_SIZE)
    Checkpoints(spark, scratch_path(spark, "models")).save(
        CLASSIFIER, tensors_to_dataframe(spark, head.tensors)
    )
    summary = split_scores(latents.withColumn("logits", head.logits())).selectExpr(
        "coalesce(max(n_frames) filter (where split = 'train'), 0) as n_train",
        "coalesce(max(n_frames) filter (where split = 'test'), 0) as n_test",
        "max(loss) filter (where split = 'train') as train_loss",
        "max(accuracy) filter (where split = 'test') as test_accuracy",
    )
    scores = summary.first()
    rows = [
        (label, *head.weight[label], bias, *scores)
        for label, bias in enumerate(head.bias)
    ]
    weights_ddl = ", ".join(f"w_{index} double" for index in range(LATENT_SIZE))
    return create_local_dataframe(
        spark, rows, f"label int, {weights_ddl}, bias double, {summary.schema.toDDL()}"
    )


def classifier_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a head's weights, loss and accuracy after each of 1,000 gradient descent epochs on the logged latents."""
    latents = metrics.select_labelled_latents(table(spark, data_dir, "frame_outputs"))
    return head_learning_curve(latents, scratch_path(spark, "head-history"))
