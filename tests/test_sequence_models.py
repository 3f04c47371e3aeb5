from dataclasses import replace

import numpy as np
import pytest
from kinetrace.models.network import ForwardPass, normalize_frames, random_weights
from kinetrace.queries import sequences, training_logs
from kinetrace.schema import ACTIVITIES, AXES, CHANNELS, PROBABILITIES
from kinetrace.session import create_local_dataframe
from tests import brute_force
from tests.support import cleaned_samples, run_queries_concurrently, read_pandas_table


@pytest.fixture(scope="module")
def saved_weights(data_dir):
    tensors = read_pandas_table(data_dir, "model_weights")
    return {
        row["tensor_name"]: row["weights"].astype(float).reshape(row["shape"])
        for _, row in tensors.iterrows()
    }


@pytest.fixture(scope="module")
def stored_frames(data_dir):
    return brute_force.build_frames(
        read_pandas_table(data_dir, "cleaned_samples"), CHANNELS
    )


def create_small_frames(spark, n_train, n_test=3):
    """Create frames with two sine-wave channels and one constant channel, each with a random offset."""
    rng = np.random.default_rng(1)
    waves = (
        np.sin(np.arange(16) / 2) * [[1], [-0.5], [0]]
        + rng.normal(size=(n_train + n_test, 3, 1)) * 0.1
    )
    splits = ["train"] * n_train + ["test"] * n_test
    rows = [
        ("walk_0", index, splits[index], wave.tolist())
        for index, wave in enumerate(waves)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "filename string, frame_index bigint, split string, values array<array<float>>",
    )


def test_initial_weight_shapes_match_saved_model(saved_weights):
    weights = random_weights(channels=12, length=512, latent_size=4, seed=0)
    assert sum(tensor.size for tensor in weights.values()) == 124_836
    assert all(
        tensor.shape == saved_weights[name].shape for name, tensor in weights.items()
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: tensor.astype(float)
        for name, tensor in random_weights(3, 16, 2, seed=1).items()
    }
    frames = rng.normal(size=(4, 3, 16))
    noise = rng.normal(size=(4, 2))
    network = ForwardPass(weights)
    network.train(normalize_frames(frames), frames, noise)
    for name, tensor in weights.items():
        direction = rng.normal(size=tensor.shape)
        loss_plus, loss_minus = (
            ForwardPass(weights | {name: tensor + eps * direction}).train(
                normalize_frames(frames), frames, noise
            )
            for eps in (1e-7, -1e-7)
        )
        assert np.sum(network.gradients.get(name, 0) * direction) == pytest.approx(
            (loss_plus - loss_minus) / 2e-7, abs=1e-6
        ), name


def test_saved_autoencoder_matches_reference_implementation(
    spark, data_dir, saved_weights, stored_frames
):
    latents, losses = (
        {row[:2]: row[2:] for row in query(spark, data_dir).collect()}
        for query in (sequences.encode_frames, sequences.reconstruction_loss)
    )
    reconstructions = sequences.reconstruct_frames(spark, data_dir).toPandas()
    decoded = reconstructions.sort_values("step").groupby(["filename", "frame_index"])
    assert (
        latents.keys() == losses.keys() == decoded.groups.keys() == stored_frames.keys()
    )
    for key, frame in stored_frames.items():
        mu, logvar = brute_force.encode(saved_weights, frame)
        output = brute_force.decode(saved_weights, mu)
        mse = np.mean((output - frame) ** 2)
        kl = -0.5 * np.sum(1 + logvar - mu**2 - np.exp(logvar))
        np.testing.assert_allclose(latents[key], [*mu, *logvar], atol=1e-8)
        np.testing.assert_allclose(
            decoded.get_group(key)[list(CHANNELS)].T, output, atol=1e-8
        )
        mse_normalized = np.mean((output - brute_force.normalize(frame)) ** 2)
        np.testing.assert_allclose(losses[key], [mse, mse_normalized, kl, mse + kl])


def test_classifier_head_minimizes_cross_entropy(spark, data_dir):
    head = (
        training_logs.fit_latent_classifier(spark, data_dir).orderBy("label").toPandas()
    )
    outputs = (
        read_pandas_table(data_dir, "frame_outputs")
        .drop_duplicates("output_id")
        .dropna(subset=["mu", "label"])
    )
    outputs = outputs[[np.isfinite(mu).sum() == len(mu) == 4 for mu in outputs.mu]]
    inputs = np.c_[np.stack(outputs.mu), np.ones(len(outputs))]
    targets = np.eye(3)[outputs.label.astype(int)]
    is_train = (outputs.split == "train").to_numpy()
    weights = head[["w_0", "w_1", "w_2", "w_3", "bias"]].to_numpy()
    assert (head.n_train[0], head.n_test[0]) == (is_train.sum(), (~is_train).sum())
    is_correct = (inputs @ weights.T).argmax(axis=1) == outputs.label
    assert head.test_accuracy[0] == pytest.approx(is_correct[~is_train].mean())
    losses = []
    for _ in range(2000):
        exp_logits = np.exp(inputs[is_train] @ weights.T)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        losses.append(-np.log(probs[targets[is_train] == 1]).mean())
        weights = (
            weights
            - 0.3 * (probs - targets[is_train]).T @ inputs[is_train] / is_train.sum()
        )
    assert head.train_loss[0] == pytest.approx(losses[0])
    assert losses[0] - min(losses) < 1e-4


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    training_queries = [
        sequences.recordings_to_frame_predictions,
        sequences.resume_autoencoder_training,
        sequences.fit_frame_autoencoder,
        sequences.classify_sequences,
    ]
    futures = run_queries_concurrently(spark, data_dir, training_queries)
    return lambda query: futures[query].result().to_pandas()


def test_trained_autoencoder_mse_approaches_lower_bound(trained, stored_frames):
    pdf = trained(sequences.fit_frame_autoencoder)
    values = np.stack(
        [stored_frames[key] for key in zip(pdf.filename, pdf.frame_index, strict=True)]
    )
    pdf["floor"] = np.mean((values - values.clip(-1, 1)) ** 2, axis=(1, 2))
    pdf["all_zero"] = np.mean(values**2, axis=(1, 2))
    assert np.isfinite(pdf.select_dtypes("number")).all(axis=None)
    assert (pdf.mse >= pdf.floor).all()
    means = pdf.groupby("split")[["mse", "floor", "all_zero"]].mean()
    assert means.mse["train"] < (means.floor["train"] + means.all_zero["train"]) / 2
    assert means.mse["test"] < means.all_zero["test"]


def test_autoencoder_training_resumes_after_interruption(trained):
    history = trained(sequences.resume_autoencoder_training).sort_values(
        "epoch_no", ignore_index=True
    )
    assert history.attempt.tolist() == [1] * 100 + [2] * 100
    np.testing.assert_allclose(
        history.learning_rate,
        1e-5 + 0.00099 * (1 + np.cos(np.pi * np.arange(200) / 400)) / 2,
    )
    assert history.test_loss.dropna().index.tolist() == list(range(0, 200, 10))
    assert history.train_loss[199] < history.train_loss[100] < history.train_loss[0]


@pytest.mark.parametrize(
    "query", [sequences.classify_sequences, sequences.recordings_to_frame_predictions]
)
def test_sequence_model_beats_class_prior_baseline_on_training_set(trained, query):
    pdf = trained(query)
    probs = pdf[list(PROBABILITIES)].to_numpy()
    train_pdf = pdf[pdf.split == "train"]
    assert len(train_pdf) == 3 * len(pdf) // 5
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    assert pdf.prediction.tolist() == probs.argmax(axis=1).tolist()
    prior = train_pdf.label.value_counts(normalize=True)
    assert (
        -np.log(probs[train_pdf.index, train_pdf.label]).mean()
        < -(prior * np.log(prior)).sum()
    )


@pytest.fixture
def gaits(spark):
    """Return 15 segments whose smoothed axes are sine waves with a per-activity frequency. The raw axes are zero."""
    rows = [
        {
            "filename": f"gait_{segment}",
            "activity": ACTIVITIES[segment % 3],
            "time_s": step / 100,
        }
        | dict.fromkeys(
            CHANNELS[2:11], float(np.sin(np.pi * step * (1 + segment % 3) / 4))
        )
        for segment in range(15)
        for step in range(64)
    ]
    return cleaned_samples(spark, rows).selectExpr(
        "*", *(f"0d as {axis}" for axis in AXES)
    )
