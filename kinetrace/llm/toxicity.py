"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Labelled texts are partitioned into shards of bounded size. In each round, every shard trains for a few epochs
from the shared optimizer state, and Spark averages the states per coordinate. The L1 penalty keeps the model
sparse enough to serialize with the tasks, so scoring is a single scan without a shuffle.

Edge cases: null text is treated as empty and scored on the bias alone. Long texts are not truncated. Every row
is scored independently, with or without an id; training deduplicates by id, keeping a row with the longest
text. Null and conflicting labels are ignored, and without labels every score is 0.5. Empty input produces an
empty result. Extra columns are ignored.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetrace.functions.draws import random_bits
from kinetrace.llm.arrays import BloomFilter, sigmoid
from kinetrace.llm.batches import Columns, map_texts
from kinetrace.llm.documents import (
    binary_labels,
    select_id_and_text,
    deduplicate_by_id,
    filter_by_ids,
)
from kinetrace.llm.ftrl import BIAS, FeatureExtractor, FtrlOptimizer, count_pairs
from kinetrace.operators.splits import bounded_sample
from kinetrace.storage import materialize_to_parquet


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    features: FeatureExtractor = FeatureExtractor()
    rule: FtrlOptimizer = FtrlOptimizer()
    max_labelled: int = 50_000
    """Maximum number of labelled documents to train on, sampled by a hash of ``doc_id``."""
    max_coordinates: int = 500_000
    """Limits the state collected and sent to tasks; coordinates with the smallest ``|z|`` are pruned."""
    shard_bytes: int = 8 << 20
    rounds: int = 2
    passes_per_round: int = 4
    seed: int = 1


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model, stored as sorted feature hashes and their nonzero weights."""

    features: FeatureExtractor
    keys: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the text is toxic, for each row."""
        bloom_filter = BloomFilter(self.keys)
        padded_keys = np.append(self.keys, BIAS)

        def score_texts(texts: pa.Array) -> Columns:
            matches = []
            for text_indices, keys in self.features.of(texts):
                candidates = bloom_filter.passing(keys)
                feature_indices = np.searchsorted(self.keys, keys[candidates])
                in_model = (feature_indices < len(self.keys)) & (
                    padded_keys[feature_indices] == keys[candidates]
                )
                matches.append(
                    (text_indices[candidates[in_model]], feature_indices[in_model])
                )
            text_indices, feature_indices, counts = count_pairs(*np.hstack(matches))
            terms = self.weights[feature_indices] * self.features.values(counts)
            return {"score": sigmoid(np.bincount(text_indices, terms, len(texts)))}

        return map_texts(select_id_and_text(docs), score_texts, "score double")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1."""
    valid_labels = binary_labels(labels, "toxic").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = materialize_to_parquet(
        bounded_sample(
            valid_labels,
            ["doc_id"],
            config.max_labelled,
            config.seed,
            valid_labels.count(),
        ),
        "labels",
    )
    examples = deduplicate_by_id(
        materialize_to_parquet(
            filter_by_ids(select_id_and_text(docs), sampled_labels).join(
                sampled_labels, "doc_id"
            ),
            "toxicity-examples",
        )
    )
    n_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(1, math.ceil(n_bytes / config.shard_bytes))
    shard_id = F.pmod(random_bits(config.seed + 2, "doc_id"), F.lit(n_shards)).cast(
        "int"
    )
    shards = (
        examples.withColumn("shard", shard_id)
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
    )

    keys = np.empty(0, np.uint64)
    z = np.empty(0)
    n = np.empty(0)
    for round_index in range(config.rounds):
        states = shards.applyInArrow(
            _make_shard_trainer(round_index, keys, z, n, config),
            "key bigint, z float, n float",
        )
        means = states.groupBy("key").agg(
            *((F.sum(name) / n_shards).alias(name) for name in ("z", "n"))
        )
        ranked = means.orderBy(F.col("key") != int(BIAS), F.desc(F.abs("z")), "key")
        state = ranked.limit(config.max_coordinates).toArrow()
        order = np.argsort(state["key"].to_numpy().view(np.uint64))
        keys, z, n = (column.to_numpy()[order] for column in state.columns)
        keys = keys.view(np.uint64)

    threshold = config.rule.l1 * config.rounds * config.passes_per_round
    weights = config.rule.weights(z, n, np.where(keys == BIAS, 0, threshold))
    return ToxicityModel(config.features, keys[weights != 0], weights[weights != 0])


def _build_sparse_features(
    texts: pa.Array, extractor: FeatureExtractor, known_keys: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Return the shard's feature hashes (bias first), and each text's feature indices and values.

    New features that occur in only one text are dropped, since they could only overfit to that text.
    """
    all_keys, pairs, values, n_keys = [], [], [], 0
    for text_indices, occurrences in extractor.of(texts):
        keys, feature_indices = np.unique(occurrences, return_inverse=True)
        text_indices, feature_indices, counts = count_pairs(
            text_indices, feature_indices
        )
        keep_mask = (
            (np.bincount(feature_indices) > 1)
            | np.isin(keys, known_keys, assume_unique=True)
            | (keys == BIAS)
        )
        pairs.append(
            np.array(
                [text_indices, n_keys + np.cumsum(keep_mask)[feature_indices] - 1],
                np.int32,
            )[:, keep_mask[feature_indices]]
        )
        values.append(extractor.values(counts[keep_mask[feature_indices]]))
        all_keys.append(keys[keep_mask])
        n_keys += keep_mask.sum()
    text_indices, feature_indices = np.hstack(pairs)
    order = np.argsort(text_indices, kind="stable")
    split_points = np.cumsum(np.bincount(text_indices))[:-1]
    return (
        np.concatenate(all_keys),
        np.split(feature_indices[order], split_points),
        np.split(np.concatenate(values)[order], split_points),
    )


def _make_shard_trainer(
    round_index: int,
    global_keys: np.ndarray,
    global_z: np.ndarray,
    global_n: np.ndarray,
    config: ToxicityTrainingConfig,
):
    def train(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        keys, feature_indices, values = _build_sparse_features(
            examples["text"].combine_chunks(), config.features, global_keys
        )
        z, n = np.zeros((2, len(keys)), np.float32)
        _, local_indices, global_indices = np.intersect1d(
            keys, global_keys, return_indices=True
        )
        z[local_indices], n[local_indices] = (
            global_z[global_indices],
            global_n[global_indices],
        )

        labels = examples["label"].to_pylist()
        rng = np.random.default_rng(
            [config.seed, examples["shard"][0].as_py(), round_index]
        )
        for epoch in range(
            round_index * config.passes_per_round,
            (round_index + 1) * config.passes_per_round,
        ):
            threshold = config.rule.l1 * (epoch + 1)
            for i in rng.permutation(len(labels)).tolist():
                config.rule.learn(
                    z,
                    n,
                    feature_indices[i].astype(np.intp),
                    values[i],
                    labels[i],
                    threshold,
                )
        keep_mask = (np.abs(z) > threshold / 4) | (keys == BIAS)
        return pa.table(
            {
                "key": keys[keep_mask].view(np.int64),
                "z": z[keep_mask],
                "n": n[keep_mask],
            }
        )

    return train
