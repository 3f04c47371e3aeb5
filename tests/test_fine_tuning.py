from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from kinetrace.models.descent import GradientDescentConfig, gradients
from kinetrace.operators.frames import split_into_frames
from kinetrace.operators.metrics import select_labelled_latents
from kinetrace.plans.fine_tuning import fine_tune, head_learning_curve
from kinetrace.plans.timeline import merge_bouts
from kinetrace.queries.tables import table
from kinetrace.session import create_local_dataframe
from tests.support import collect_sorted_tuples


def cross_entropy(logits, labels):
    return np.mean(
        np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([0, 2, 1, 1])
    layers = [rng.normal(size=shape) / 3 for shape in ((2, 6), (2, 6), (3, 3))]
    inputs = np.c_[rng.normal(size=(4, 5)), np.ones(4)]
    noise = np.random.default_rng(1).standard_normal((4, 2))

    def compute_loss(mu, logvar, head):
        latents = inputs @ mu.T + np.exp(inputs @ logvar.T / 2) * noise
        return cross_entropy(latents @ head[:, :-1].T + head[:, -1], labels)

    grads = gradients(layers, inputs, np.eye(3)[labels], np.random.default_rng(1))
    directions = [rng.normal(size=layer.shape) for layer in layers]
    loss_plus, loss_minus = (
        compute_loss(
            *(layer + eps * direction for layer, direction in zip(layers, directions))
        )
        for eps in (1e-6, -1e-6)
    )
    assert sum(map(np.vdot, grads, directions)) == pytest.approx(
        (loss_plus - loss_minus) / 2e-6
    )


def test_learning_curve_metrics_match_each_epochs_weights(spark, data_dir, tmp_path):
    latents_df = select_labelled_latents(table(spark, data_dir, "frame_outputs"))
    curve = (
        head_learning_curve(latents_df, str(tmp_path), GradientDescentConfig(epochs=31))
        .orderBy("epoch_no", "label")
        .toPandas()
    )
    splits = dict(list(latents_df.toPandas().groupby("split")))
    for epoch, head in curve.groupby("epoch_no"):
        for split, split_pdf in splits.items():
            logits = (
                np.stack(split_pdf.mu) @ head[["w_0", "w_1", "w_2", "w_3"]].to_numpy().T
                + head.bias.to_numpy()
            )
            metrics = [
                cross_entropy(logits, split_pdf.label),
                np.mean(logits.argmax(axis=1) == split_pdf.label),
            ]
            expected = metrics if split == "train" or epoch % 10 == 0 else np.nan
            np.testing.assert_allclose(
                head[[f"{split}_loss", f"{split}_accuracy"]].iloc[0], expected
            )
    assert curve.train_loss.iloc[-1] < curve.train_loss[0]
    assert curve.majority_share[0] == pytest.approx(
        splits["test"].label.value_counts(normalize=True).max()
    )
    assert len(pd.read_parquet(tmp_path)) * 3 == len(curve) == 93


def test_bout_ends_when_prediction_or_segment_changes(spark, any_block_size):
    predictions = {2: "wwwrrwwwww", 10: "wwwwwws"}
    frames = [
        (
            f"a_1_{segment}",
            index,
            label,
            0.5,
            0.25,
            0.25,
            segment * 100.0 + index,
            segment * 100.0 + index + 1,
            2.0,
        )
        for segment, labels in predictions.items()
        for index, label in enumerate(labels)
    ]
    numeric_fields = ", ".join(
        f"{name} double"
        for name in ("p_walk", "p_run", "p_skate", "start_s", "end_s", "metres")
    )
    bouts_df = merge_bouts(
        create_local_dataframe(
            spark,
            frames,
            f"filename string, frame_index long, prediction string, {numeric_fields}",
        )
    )
    assert collect_sorted_tuples(bouts_df) == [
        ("a_1", 0, 2, "w", 3, 200, 203, 6, 0.5),
        ("a_1", 1, 2, "r", 2, 203, 205, 4, 0.5),
        ("a_1", 2, 2, "w", 5, 205, 210, 10, 0.5),
        ("a_1", 3, 10, "w", 6, 1000, 1006, 12, 0.5),
        ("a_1", 4, 10, "s", 1, 1006, 1007, 2, 0.5),
    ]
