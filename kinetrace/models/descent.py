"""Mini-batch gradient descent for the small classifiers, with every epoch's weights evaluated on all rows.

As with the autoencoder, each shard trains a model replica and the replicas are averaged. An epoch of these models
is far cheaper than a Spark job, so averaging runs every few epochs, at an interval independent of the data size.
Each epoch's model is the average of the replicas at the end of that epoch.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetrace.models.shards import Shards, tree_sum, vector_row
from kinetrace.operators.frames import BATCH_SIZE
from kinetrace.operators.metrics import NUM_CLASSES
from kinetrace.session import create_local_dataframe

# Per-epoch models are buffered until they total this many weights, then evaluated in a single pass.
MAX_UNSCORED_WEIGHTS = 4_000_000
_SCORING_BATCH_SIZE = 256
_HEADS_PER_BATCH = 256
_METRIC_NAMES = ("train_loss", "train_accuracy", "test_loss", "test_accuracy")

# Weight matrices with the bias in the last column: either [head] or [mu, logvar, head].
Layers = Sequence[np.ndarray]

# (shard ID, inputs, one-hot labels)
Shard = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class GradientDescentConfig:
    epochs: int = 1000
    batch_size: int = BATCH_SIZE
    rate: float = 0.01
    max_gradient_norm: float = math.inf
    shard_rows: int = 256
    epochs_per_averaging: int = 25
    score_test_every: int = 10
    seed: int = 42

    def new_head(self, n_inputs: int) -> np.ndarray:
        return np.random.default_rng(self.seed).uniform(
            -1, 1, (NUM_CLASSES, n_inputs + 1)
        ) / math.sqrt(n_inputs)


@dataclass(frozen=True)
class GradientDescentResult:
    """The final layers, the head after each epoch, and each epoch's loss and accuracy without latent noise."""

    layers: Layers
    heads: Sequence[np.ndarray]
    history: DataFrame


def run_gradient_descent(
    df: DataFrame, key: Sequence[str], layers: Layers, config: GradientDescentConfig
) -> GradientDescentResult:
    """Minimize the cross-entropy of ``label`` given ``inputs`` on the train ``split`` of a materialized DataFrame."""
    train_df = df.filter("split = 'train'").select(*key, "inputs", "label")
    shards, heads, unscored, metrics = (
        Shards.deal(train_df, key, config.shard_rows, config.seed),
        [],
        [],
        [],
    )
    for start_epoch in range(0, config.epochs, config.epochs_per_averaging):
        epochs = range(
            start_epoch, min(start_epoch + config.epochs_per_averaging, config.epochs)
        )
        compacted = (
            _train_and_average(shards, layers, epochs, config)
            if shards.n_frames
            else _compact_models([layers] * len(epochs))
        )
        new_heads, linear_models, *layers = compacted
        heads.extend(new_heads)
        unscored.extend(linear_models)
        if (
            epochs.stop == config.epochs
            or len(unscored) * unscored[0].size >= MAX_UNSCORED_WEIGHTS
        ):
            metrics += _evaluate_models(df, np.array(unscored))
            unscored = []
    history = [
        (
            epoch,
            *train_metrics,
            *(test_metrics if epoch % config.score_test_every == 0 else (None, None)),
        )
        for epoch, (train_metrics, test_metrics) in enumerate(metrics)
    ]
    schema = ", ".join(["epoch_no int", *(f"{name} double" for name in _METRIC_NAMES)])
    return GradientDescentResult(
        layers, heads, create_local_dataframe(df.sparkSession, history, schema)
    )


def gradients(
    layers: Layers, inputs: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> Layers:
    """Compute a batch's mean cross-entropy gradients with latent noise. ``inputs`` must end in a column of ones."""
    *latent_layers, head = layers
    head_inputs = inputs
    if latent_layers:
        mu, logvar = (inputs @ layer.T for layer in latent_layers)
        scaled_noise = np.exp(logvar / 2) * rng.standard_normal(mu.shape)
        head_inputs = _add_bias_column(mu + scaled_noise)
    logits = head_inputs @ head.T
    grad_logits = (
        np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)) - targets
    ) / len(inputs)
    if not latent_layers:
        return [grad_logits.T @ head_inputs]
    grad_latent = grad_logits @ head[:, :-1]
    return [
        grad_latent.T @ inputs,
        (grad_latent * scaled_noise / 2).T @ inputs,
        grad_logits.T @ head_inputs,
    ]


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])


def _to_training_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    inputs = batch["inputs"].flatten().to_numpy().reshape(len(batch), -1)
    return _add_bias_column(inputs), np.eye(NUM_CLASSES)[batch["label"].to_numpy()]


def _collapse_layers(layers: Layers) -> np.ndarray:
    """Collapse the layers into one matrix. Without latent noise, the logits are linear in the inputs."""
    *latent_layers, head = layers
    if not latent_layers:
        return head
    combined = head[:, :-1] @ latent_layers[0]
    combined[:, -1] += head[:, -1]
    return combined


def _compact_models(models: Sequence[Layers]) -> list[np.ndarray]:
    """Reduce per-epoch models to their heads, their collapsed linear models and the last model's layers."""
    return [
        np.array([model[-1] for model in models]),
        np.array(list(map(_collapse_layers, models))),
        *models[-1],
    ]


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    def split_by_shard(batch: pa.RecordBatch) -> Iterator[Shard]:
        shard_ids = batch["shard"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(batch)]
        ):
            yield int(shard_ids[start]), *_to_training_arrays(
                batch.slice(start, stop - start)
            )

    for shard_id, chunks in groupby(
        (chunk for batch in batches for chunk in split_by_shard(batch)), itemgetter(0)
    ):
        _, inputs, targets = zip(*chunks, strict=True)
        yield shard_id, np.concatenate(inputs), np.concatenate(targets)


def _train_heads(
    head: np.ndarray,
    shards: Sequence[Shard],
    epochs: range,
    config: GradientDescentConfig,
) -> np.ndarray:
    """Compute the sum of ``_train_replica`` over the shards, weighted by row count, for a head-only model.

    A single head's update is too small to amortize a NumPy call, so replicas are vectorized along the last axis.
    Shards are sorted by descending size, so those with batches remaining always form a prefix.
    """
    shard_ids, inputs, targets = zip(
        *sorted(shards, key=lambda shard: -len(shard[1])), strict=True
    )
    sizes = np.array([len(rows) for rows in inputs])
    batch_size = config.batch_size
    offsets = np.cumsum(sizes) - sizes
    heads = np.repeat(head[:, :, None], len(sizes), axis=2)
    inputs, targets = (
        np.ascontiguousarray(np.concatenate(parts).T) for parts in (inputs, targets)
    )
    steps = [
        (offsets + np.arange(i, i + batch_size)[:, None] % sizes)[:, sizes > i]
        for i in range(0, sizes[0], batch_size)
    ]
    order, snapshots = np.arange(sizes.sum()), []
    shard_orders = np.split(order, offsets[1:])
    for epoch in epochs:
        order[:] = np.arange(len(order))
        for shard_id, shard_order in zip(shard_ids, shard_orders, strict=True):
            np.random.default_rng([config.seed, epoch, shard_id]).shuffle(shard_order)
        for positions in steps:
            batch = order.take(positions)
            active_heads = heads[:, :, : positions.shape[1]]
            batch_inputs = inputs.take(batch, axis=1)
            logits = np.einsum("cis,ibs->cbs", active_heads, batch_inputs)
            exps = np.exp(logits - logits.max(axis=0))
            grads = (
                np.einsum(
                    "cbs,ibs->cis",
                    exps / exps.sum(axis=0) - targets.take(batch, axis=1),
                    batch_inputs,
                )
                / batch_size
            )
            norms = np.sqrt(np.einsum("cis,cis->s", grads, grads))
            active_heads -= (
                config.rate / np.maximum(1, norms / config.max_gradient_norm) * grads
            )
        snapshots.append(heads @ sizes)
    return np.concatenate(snapshots, axis=None)


def _train_replica(
    initial_layers: Layers, shard: Shard, epochs: range, config: GradientDescentConfig
) -> np.ndarray:
    """Train a replica on one shard and return its weights after each epoch, flattened into one vector."""
    shard_id, inputs, targets = shard
    layers = [layer.copy() for layer in initial_layers]
    snapshots = []
    batches_shape = (math.ceil(len(inputs) / config.batch_size), config.batch_size)
    for epoch in epochs:
        rng = np.random.default_rng([config.seed, epoch, shard_id])
        for batch in np.resize(rng.permutation(len(inputs)), batches_shape):
            grads = gradients(layers, inputs[batch], targets[batch], rng)
            norm = math.sqrt(sum(np.vdot(grad, grad) for grad in grads))
            for layer, grad in zip(layers, grads, strict=True):
                layer -= config.rate / max(1, norm / config.max_gradient_norm) * grad
        snapshots.append(np.concatenate(layers, axis=None))
    return np.concatenate(snapshots)


def _train_and_average(
    shards: Shards, layers: Layers, epochs: range, config: GradientDescentConfig
) -> list[np.ndarray]:
    """Train all replicas and return ``_compact_models`` of their per-epoch averages, weighted by row count."""
    n_rows, n_tasks = shards.n_frames, shards.tasks

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum = 0
        shard_id = None
        head_only = len(layers) == 1
        for group in batched(
            _iter_shards(batches), _HEADS_PER_BATCH if head_only else 1
        ):
            shard_id, inputs, _ = group[0]
            if head_only:
                weighted_sum += _train_heads(layers[0], group, epochs, config) / n_rows
            else:
                weighted_sum += (
                    len(inputs)
                    / n_rows
                    * _train_replica(layers, group[0], epochs, config)
                )
        if shard_id is not None:
            yield vector_row(shard_id % n_tasks, weighted_sum)

    def unflatten_and_compact(means: np.ndarray) -> list[np.ndarray]:
        parts = np.split(
            means.reshape(len(epochs), -1),
            np.cumsum([layer.size for layer in layers])[:-1],
            axis=1,
        )
        by_layer = (
            part.reshape(-1, *layer.shape)
            for part, layer in zip(parts, layers, strict=True)
        )
        return _compact_models(list(zip(*by_layer, strict=True)))

    return tree_sum(
        shards.rows.mapInArrow(train_shards, "part bigint, vector binary"),
        n_tasks,
        unflatten_and_compact,
    )


def _evaluate_models(df: DataFrame, models: np.ndarray) -> list[list[tuple]]:
    """Compute each linear model's loss and accuracy on the train and test splits in a single pass."""

    def sum_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, 2, len(models)))
        weights_by_class = np.ascontiguousarray(models.transpose(1, 2, 0))
        for batch in batches:
            for chunk in (
                batch.slice(i, _SCORING_BATCH_SIZE)
                for i in range(0, len(batch), _SCORING_BATCH_SIZE)
            ):
                inputs = _to_training_arrays(chunk)[0]
                labels = chunk["label"].to_numpy()
                splits = chunk["side"].to_numpy()
                for split, label in product(range(2), range(NUM_CLASSES)):
                    logits = (
                        inputs[(splits == split) & (labels == label)] @ weights_by_class
                    )
                    logits -= logits.max(axis=0)
                    below_max = logits[: label + 1] < 0
                    sums[0, split] -= logits[label].sum(axis=0)
                    sums[0, split] += np.log(
                        np.exp(logits, out=logits).sum(axis=0)
                    ).sum(axis=0)
                    sums[1, split] += (
                        below_max[:label].all(axis=0) & ~below_max[label]
                    ).sum(axis=0)
                    sums[2, split] += logits.shape[1]
        split, model = np.indices(sums.shape[1:]).reshape(2, -1)
        yield pa.record_batch(
            [model, split, *sums.reshape(3, -1)],
            ["model", "side", "loss", "correct", "n"],
        )

    eval_df = df.filter("split in ('train', 'test')").selectExpr(
        "inputs", "label", "int(split = 'test') as side"
    )
    sums_df = eval_df.mapInArrow(
        sum_metrics, "model bigint, side bigint, loss double, correct double, n double"
    )
    means_df = sums_df.groupBy("model", "side").agg(
        *(F.try_divide(F.sum(c), F.sum("n")) for c in ("loss", "correct"))
    )
    metrics = {row[:2]: row[2:] for row in means_df.collect()}
    return [
        [metrics.get((model, split), (None, None)) for split in (0, 1)]
        for model in range(len(models))
    ]
