"""Queries that split cleaned samples into frames and run the autoencoder and classifier on them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetrace.functions.vectors import array_sum, argmax, normalize_channels
from kinetrace.models import embedding
from kinetrace.models.network import (
    DECODER_LAYERS,
    ENCODER_LAYERS,
    Weights,
    tensor_names,
)
from kinetrace.models.settings import DEFAULT_SETTINGS
from kinetrace.operators import frames, splits
from kinetrace.operators.metrics import class_probabilities
from kinetrace.plans import experiments, fine_tuning, sequence_models, timeline
from kinetrace.plans.evaluation import Evaluation
from kinetrace.plans.preparation import sample_table
from kinetrace.queries.tables import table
from kinetrace.schema import CHANNELS, FRAME_KEY, LATENT_SIZE
from kinetrace.sources.checkpoints import Checkpoints, collect_tensors
from kinetrace.storage import checkpointed, scratch_path


def _load_cleaned_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "cleaned_samples")


def _load_frame_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.split_into_frames(_load_cleaned_samples(spark, data_dir)).drop(
        "label"
    )


def _load_saved_weights(spark: SparkSession, data_dir: str, *layers: str) -> Weights:
    return collect_tensors(
        table(spark, data_dir, "model_weights"), tensor_names(*layers)
    )


def sequence_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split cleaned segments into labelled frames of 12 channels by 512 samples, with one row per time step."""
    return frames.explode_frame_steps(
        frames.split_into_frames(_load_cleaned_samples(spark, data_dir)),
        "values",
        CHANNELS,
        "label",
    )


def normalize_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each channel by its mean and variance within the frame, as required by the encoder."""
    return frames.explode_frame_steps(
        _load_frame_values(spark, data_dir), normalize_channels("values"), CHANNELS
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frames, full batches and leftover frames in each set of the 60/40 train/test split."""
    return frames.split_sizes(
        frames.frame_counts(_load_cleaned_samples(spark, data_dir))
    )


def persist_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 60/40 split of labelled frames and read each frame back with the sum of its values."""
    stored_df = sequence_models.store_split(
        _load_cleaned_samples(spark, data_dir), scratch_path(spark, "frames")
    )
    return stored_df.select(
        *FRAME_KEY, "label", "split", array_sum(F.flatten("values")).alias("cell_sum")
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the labelled frames for each of 200 epochs and assign them to batches of eight."""
    labelled_df = checkpointed(
        frames.list_frames(_load_cleaned_samples(spark, data_dir)).filter(
            "label is not null"
        )
    )
    settings = DEFAULT_SETTINGS
    return splits.assign_batches(
        labelled_df, FRAME_KEY, settings.epochs, settings.batch_size, settings.seed
    )


def encode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each frame's latent mean and log-variance with the saved encoder."""
    embeddings_df = embedding.encode_frames(
        _load_frame_values(spark, data_dir),
        _load_saved_weights(spark, data_dir, *ENCODER_LAYERS),
    )
    return embeddings_df.select(*FRAME_KEY, *embedding.code_columns(LATENT_SIZE))


def reconstruct_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each frame with the saved autoencoder, returning one row per time step."""
    weights = _load_saved_weights(spark, data_dir, *ENCODER_LAYERS, *DECODER_LAYERS)
    reconstructed_df = embedding.reconstruct_frames(
        _load_frame_values(spark, data_dir), weights
    )
    return frames.explode_frame_steps(reconstructed_df, "reconstruction", CHANNELS)


def reconstruction_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved autoencoder's loss per frame, for model evaluation and anomaly detection."""
    weights = _load_saved_weights(spark, data_dir, *ENCODER_LAYERS, *DECODER_LAYERS)
    return embedding.score_frames(_load_frame_values(spark, data_dir), weights).drop(
        "mu", "logvar"
    )


def classify_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each frame's activity with the saved encoder and classification head."""
    model = sequence_models.SequenceModel.from_table(
        table(spark, data_dir, "model_weights")
    )
    return model.classify(_load_frame_values(spark, data_dir))


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint each model and describe its restored tensors, including a not-found row for an unsaved name."""
    store = Checkpoints(spark, scratch_path(spark, "models"))
    model_names = store.save_all(table(spark, data_dir, "model_weights"))
    return store.describe(sorted({*model_names, "missing"}))


def fit_frame_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an autoencoder on the train split and return each labelled frame's embedding and loss."""
    labelled_df = sequence_models.training_frames(
        _load_cleaned_samples(spark, data_dir)
    )
    training_run = sequence_models.fit_autoencoder(
        labelled_df, scratch_path(spark, "autoencoder")
    )
    scored_df = embedding.score_frames(labelled_df, training_run.weights)
    return scored_df.select(
        *FRAME_KEY, "label", "split", *embedding.code_columns(LATENT_SIZE), "mse", "kl"
    )


def resume_autoencoder_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop training halfway, resume using only the checkpoint, and return the loss history."""
    labelled_df = sequence_models.training_frames(
        _load_cleaned_samples(spark, data_dir)
    )
    checkpoint_dir = scratch_path(spark, "autoencoder")
    settings = replace(DEFAULT_SETTINGS, score_train_every=1)
    sequence_models.fit_autoencoder(
        labelled_df,
        checkpoint_dir,
        settings,
        resumable=True,
        until_epoch=settings.epochs // 2,
    )
    resumed_run = sequence_models.fit_autoencoder(
        labelled_df, checkpoint_dir, settings, resumable=True
    )
    loss_exprs = [f"{split}_loss_after as {split}_loss" for split in ("train", "test")]
    n_train_expr = f"bigint({resumed_run.n_train}) as n_train"
    return resumed_run.history().selectExpr(
        "epoch_no", "attempt", n_train_expr, "learning_rate", *loss_exprs
    )


def _frame_predictions(evaluation: Evaluation) -> DataFrame:
    prediction = argmax("logits").alias("prediction")
    return evaluation.predictions.select(
        *FRAME_KEY, "label", "split", *class_probabilities(), prediction
    )


def classify_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an embedding and a linear head on the train split, then classify every labelled frame."""
    evaluation = sequence_models.classify_sequences(
        _load_cleaned_samples(spark, data_dir), scratch_path(spark, "sequence-model")
    )
    return _frame_predictions(evaluation)


def recordings_to_frame_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw recordings to smoothed samples in JSON Lines, train a model and classify each frame."""
    samples_df = table(spark, data_dir, "sensor_samples")
    return _frame_predictions(
        sequence_models.predict_from_recordings(
            samples_df, scratch_path(spark, "sequence-model")
        )
    )


def fine_tune_frame_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved encoder's latent layers with a new head, then classify every labelled frame."""
    weights_df = table(spark, data_dir, "model_weights")
    model_dir = scratch_path(spark, "tuned-model")
    return _frame_predictions(
        fine_tuning.fine_tune(
            _load_cleaned_samples(spark, data_dir), weights_df, model_dir
        )
    )


def validate_sequence_model_by_recording(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Hold out 40% of the recordings in full and return each labelled frame's prediction with its split's metrics."""
    evaluation = experiments.validate_by_recording(
        _load_cleaned_samples(spark, data_dir)
    )
    prediction_cols = [*class_probabilities(), argmax("logits").alias("prediction")]
    predictions_df = evaluation.predictions.join(evaluation.accuracies, "split")
    return predictions_df.select(
        *FRAME_KEY,
        "recording",
        "label",
        "split",
        *prediction_cols,
        "accuracy",
        "majority_share",
    )


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline of walking, running and skating bouts from raw recordings using the saved model."""
    model = sequence_models.SequenceModel.from_table(
        table(spark, data_dir, "model_weights")
    )
    return timeline.activity_timeline(
        table(spark, data_dir, "sensor_samples"), model, scratch_path(spark, "bouts")
    )


def compare_channel_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sequence model metrics on smoothed and unsmoothed channels to check whether smoothing helps."""
    return experiments.compare_channel_sets(
        sample_table(table(spark, data_dir, "sensor_samples"))
    )


def tune_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank frame length, latent size and batch size configurations by their loss on held-out segments."""
    return experiments.tune_sequence_model(_load_cleaned_samples(spark, data_dir))
