"""Classifier evaluation: predictions from logits, accuracy, and learning curves from training logs.

A training log has one row per frame seen in an epoch, with its ``label``, its latent ``mu`` and
``logvar``, and its ``logits``. A restarted run emits duplicate rows with the same ``output_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinetrace.functions.draws import standard_normal
from kinetrace.functions.names import class_name
from kinetrace.functions.vectors import (
    cross_entropy,
    argmax,
    is_finite_vector,
    gaussian_kl_divergence,
    softmax,
)
from kinetrace.schema import ACTIVITIES, EPOCH_KEY, LATENT_SIZE, PROBABILITIES

NUM_CLASSES = len(ACTIVITIES)


def accuracy(
    df: DataFrame, by: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    """Compute the labelled row count ``n_labelled`` and the prediction accuracy per group."""
    accuracy_expr = F.expr(f"avg(double({label_col} = {prediction_col})) as accuracy")
    return df.groupBy(*by).agg(F.count(label_col).alias("n_labelled"), accuracy_expr)


def class_probabilities(logits_col: str = "logits") -> list[Column]:
    """Return the softmax probability columns ``p_walk``, ``p_run`` and ``p_skate``."""
    return [
        prob.alias(name)
        for prob, name in zip(
            softmax(logits_col, NUM_CLASSES), PROBABILITIES, strict=True
        )
    ]


def predicted_activity(logits_col: str = "logits") -> Column:
    """Return the activity with the largest logit, breaking ties by lowest class index."""
    return class_name(argmax(logits_col))


def _deduplicate_log(log_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``output_id`` and ``columns``, then deduplicate. Reducing arrays to scalars first shrinks the shuffle."""
    return log_df.select("output_id", *columns).distinct()


def _has_latent_code() -> Column:
    return is_finite_vector("mu", LATENT_SIZE) & is_finite_vector("logvar", LATENT_SIZE)


def _has_label() -> Column:
    return F.col("label").between(0, NUM_CLASSES - 1)


def _is_scorable() -> Column:
    return is_finite_vector("logits", NUM_CLASSES) & _has_label()


def select_labelled_latents(log_df: DataFrame) -> DataFrame:
    """Select the finite, labelled latent means for training a classifier: ``split, label, mu``."""
    return _deduplicate_log(
        log_df.filter(is_finite_vector("mu", LATENT_SIZE) & _has_label()),
        "split",
        "label",
        "mu",
    )


def sample_latent(log_df: DataFrame, seed: int = 42) -> DataFrame:
    """Draw a reproducible sample ``z = mu + sigma * noise`` per logged frame and latent dimension."""
    dimensions = F.posexplode(F.arrays_zip("mu", "logvar")).alias("dimension", "code")
    return (
        _deduplicate_log(log_df.filter(_has_latent_code()), "mu", "logvar")
        .select("output_id", dimensions)
        .selectExpr(
            "output_id",
            "dimension",
            "double(code.mu) as mu",
            "exp(double(code.logvar) / 2) as sigma",
        )
        .withColumn("noise", standard_normal(seed, "output_id", "dimension"))
        .withColumn("z", F.expr("mu + sigma * noise"))
    )


def latent_kl(log_df: DataFrame) -> DataFrame:
    """Summarize the KL divergence of the latent codes from the standard normal prior per run, epoch and split."""
    divergence = F.when(
        _has_latent_code(), gaussian_kl_divergence("mu", "logvar", LATENT_SIZE)
    )
    return (
        _deduplicate_log(log_df, *EPOCH_KEY, divergence.alias("kl"))
        .groupBy(*EPOCH_KEY)
        .agg(
            F.count("kl").alias("n_usable"),
            F.avg("kl").alias("mean_kl"),
            F.max("kl").alias("max_kl"),
        )
    )


def softmax_decision(log_df: DataFrame) -> DataFrame:
    """Compute class probabilities, predicted activity and cross-entropy per logged frame with finite logits."""
    return _deduplicate_log(
        log_df.filter(is_finite_vector("logits", NUM_CLASSES)),
        *class_probabilities(),
        predicted_activity().alias("prediction"),
        cross_entropy("logits", "label", NUM_CLASSES).alias("cross_entropy"),
    )


def frame_scores(log_df: DataFrame) -> DataFrame:
    """Return deduplicated frames with ``loss`` and ``correct``, both null if a frame cannot be scored.

    On a stream, deduplication keeps state for every id, since a duplicate may arrive at any time.
    """
    loss = F.when(_is_scorable(), cross_entropy("logits", "label", NUM_CLASSES))
    is_correct = F.when(_is_scorable(), argmax("logits") == F.col("label"))
    return _deduplicate_log(
        log_df, *EPOCH_KEY, "batch_no", loss.alias("loss"), is_correct.alias("correct")
    )


def batch_totals(scores_df: DataFrame) -> DataFrame:
    """Sum ``frame_scores`` per mini-batch. Partial totals over disjoint frames of a batch can be unioned."""
    return scores_df.groupBy(*EPOCH_KEY, "batch_no").agg(
        F.count("*").alias("n_frames"),
        F.count("loss").alias("n_scored"),
        F.sum("loss").alias("loss_sum"),
        F.count_if("correct").alias("n_correct"),
    )


def epoch_metrics(totals_df: DataFrame) -> DataFrame:
    """Roll ``batch_totals`` up into loss and accuracy per run, epoch and split."""
    return totals_df.groupBy(*EPOCH_KEY).agg(
        F.sum("n_frames").alias("n_frames"),
        F.count_distinct("batch_no").alias("n_batches"),
        F.sum("n_scored").alias("n_scored"),
        F.expr("try_divide(sum(loss_sum), sum(n_scored)) as loss"),
        F.expr("try_divide(sum(n_correct), sum(n_scored)) as accuracy"),
    )


def confusion_matrix(log_df: DataFrame) -> DataFrame:
    """Compute the full confusion matrix and accuracy for each run's latest test evaluation."""
    test_df = log_df.filter(_is_scorable() & (F.col("split") == "test"))
    cell_exprs = [
        F.expr(
            f"struct({label}, {prediction}, count_if(label = {label} and prediction = {prediction}))"
        )
        for label in range(NUM_CLASSES)
        for prediction in range(NUM_CLASSES)
    ]
    matrices_df = (
        _deduplicate_log(
            test_df, "run_id", "epoch_no", "label", argmax("logits").alias("prediction")
        )
        .groupBy("run_id", "epoch_no")
        .agg(F.array(*cell_exprs).alias("cells"))
        .groupBy("run_id")
        .agg(
            F.max("epoch_no").alias("epoch_no"),
            F.max_by("cells", "epoch_no").alias("cells"),
        )
        .select(
            "run_id", "epoch_no", F.inline("cells").alias("label", "prediction", "n")
        )
    )
    run_window = Window.partitionBy("run_id")
    label_window = Window.partitionBy("run_id", "label")
    return matrices_df.withColumns(
        {
            "label_share": F.try_divide("n", F.sum("n").over(label_window)),
            "accuracy": F.expr("sum(if(label = prediction, n, 0))").over(run_window)
            / F.sum("n").over(run_window),
        }
    )
