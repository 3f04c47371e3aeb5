"""Pipelines that train a classifier by gradient descent and record per-epoch metrics."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetrace.models.descent import GradientDescentConfig, run_gradient_descent
from kinetrace.models.embedding import convolve_frames, encode_frames
from kinetrace.models.head import Head, split_scores
from kinetrace.models.network import ENCODER_LAYERS, tensor_names
from kinetrace.operators.metrics import NUM_CLASSES
from kinetrace.plans.evaluation import Evaluation, reported
from kinetrace.plans.sequence_models import AUTOENCODER, CLASSIFIER, training_frames
from kinetrace.schema import FRAME_KEY, LATENT_SIZE
from kinetrace.session import create_local_dataframe
from kinetrace.sources.checkpoints import (
    Checkpoints,
    collect_tensors,
    tensors_to_dataframe,
)
from kinetrace.sources.outputs import write_table
from kinetrace.storage import checkpointed

HEAD_TRAINING_CONFIG = GradientDescentConfig()

# Clip gradients: the latent layers have thousands of inputs, so an unclipped step would badly overshoot.
FINE_TUNING_CONFIG = GradientDescentConfig(max_gradient_norm=1.0, shard_rows=64)

_LATENT_LAYERS = ("mu", "logvar")


def head_learning_curve(
    latents: DataFrame,
    output_folder: str,
    config: GradientDescentConfig = HEAD_TRAINING_CONFIG,
) -> DataFrame:
    """Train a head on ``select_labelled_latents`` output and return weights per epoch and class, with epoch metrics.

    Also overwrites ``output_folder`` with the metrics, one row per epoch.
    """
    inputs_df = checkpointed(latents.withColumnRenamed("mu", "inputs"))
    result = run_gradient_descent(
        inputs_df, ["output_id"], [config.new_head(LATENT_SIZE)], config
    )
    history = write_table(result.history.coalesce(1), output_folder)

    test_count_exprs = [
        F.count_if((F.col("split") == "test") & (F.col("label") == label))
        for label in range(NUM_CLASSES)
    ]
    n_train, *test_class_counts = inputs_df.agg(
        F.count_if(F.col("split") == "train"), *test_count_exprs
    ).first()
    n_test = sum(test_class_counts)
    weights_schema = ", ".join(f"w_{index} double" for index in range(LATENT_SIZE))
    weight_rows = [
        (epoch, label, *row)
        for epoch, head in enumerate(result.heads)
        for label, row in enumerate(head)
    ]
    weights_df = create_local_dataframe(
        latents.sparkSession,
        [(*row, n_train, n_test) for row in weight_rows],
        f"epoch_no int, label int, {weights_schema}, bias double, n_train bigint, n_test bigint",
    )
    majority_share = F.try_divide(F.lit(max(test_class_counts)), F.lit(n_test))
    return weights_df.join(history, "epoch_no").withColumn(
        "majority_share", majority_share
    )


def fine_tune(
    clean_samples: DataFrame,
    weights_df: DataFrame,
    output_folder: str,
    config: GradientDescentConfig = FINE_TUNING_CONFIG,
) -> Evaluation:
    """Fine-tune a pretrained encoder's latent layers with a new head, keeping its convolutional layers frozen.

    Frozen layers are evaluated once per frame. Writes ``classifier_history`` and the checkpoints
    read by ``SequenceModel.load`` to ``output_folder``.
    """
    spark = clean_samples.sparkSession
    encoder = collect_tensors(weights_df, tensor_names(*ENCODER_LAYERS))
    frames = training_frames(clean_samples)
    latent_params = [
        np.column_stack([encoder[name] for name in tensor_names(layer)])
        for layer in _LATENT_LAYERS
    ]
    initial_layers = [
        *map(np.float64, latent_params),
        config.new_head(len(latent_params[0])),
    ]
    result = run_gradient_descent(
        checkpointed(convolve_frames(frames, encoder)),
        FRAME_KEY,
        initial_layers,
        config,
    )

    *latent_params, head = (
        (layer[:, :-1], layer[:, -1]) for layer in map(np.float32, result.layers)
    )
    for layer, tensors in zip(_LATENT_LAYERS, latent_params, strict=True):
        encoder.update(zip(tensor_names(layer), tensors, strict=True))
    head = Head(*head)
    checkpoints = Checkpoints(spark, output_folder)
    checkpoints.save(AUTOENCODER, tensors_to_dataframe(spark, encoder))
    checkpoints.save(CLASSIFIER, tensors_to_dataframe(spark, head.tensors))
    write_table(result.history.coalesce(1), f"{output_folder}/classifier_history")
    scored_df = checkpointed(encode_frames(frames, encoder).drop("logvar")).withColumn(
        "logits", head.logits()
    )
    return Evaluation(scored_df, reported(split_scores(scored_df)))
