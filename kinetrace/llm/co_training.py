"""A semi-supervised quality classifier that learns from few labels by co-training (Blum and Mitchell 1998).

One logistic regression is trained on document content and another on page metadata; see ``quality_views``.
In each round both score all unlabelled documents, and a sample of each model's high-confidence predictions
becomes pseudo-labels for the other. Finally, each view is calibrated on held-out labelled rows, and a third
regression stacks the two, so an uninformative view gets a low weight.

Edge cases: null text is treated as empty, and null metadata as a regular value. Long texts are not truncated.
Rows are scored independently, with or without an id, and are deduplicated for training. Null and conflicting
labels are ignored. Without labels every score is 0.5 and every document is kept. Empty input gives an empty
result. Other columns are ignored, and ``QualityModel.keep_good`` preserves them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetrace.functions.draws import uniform
from kinetrace.llm.arrays import sigmoid
from kinetrace.llm.batches import set_default_batch_limit
from kinetrace.llm.documents import binary_labels
from kinetrace.llm.quality_views import N_FEATURES, VIEWS, decode_views, encode_views
from kinetrace.operators.splits import bounded_sample
from kinetrace.storage import materialize_to_parquet

_NEWTON_STEPS = 30
_FOLDS = 3


@dataclass(frozen=True)
class CoTrainingConfig:
    metadata_columns: Sequence[str] = ("source", "lang")
    max_labelled: int = 20_000
    """Maximum number of labelled training rows, sampled by a hash of their id and features."""
    rounds: int = 3
    picks_per_round: int = 500
    """Additional pseudo-labels that each view produces per round, stratified by the labelled class distribution."""
    confidence: float = 0.95
    pseudo_weight: float = 0.25
    """Sample weight of a pseudo-label relative to a true label."""
    penalty: float = 0.03
    seed: int = 1


@dataclass(frozen=True)
class _Examples:
    features: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Examples":
        table = table.sort_by([("views", "ascending"), ("label", "ascending")])
        return cls(decode_views(table["views"]), table["label"].to_numpy())


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    penalty: float,
    prior: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit coefficients (intercept last) with damped Newton steps. The L2 ``penalty`` shrinks them towards ``prior``."""
    design = np.column_stack([features, np.ones(len(features), features.dtype)])
    params = np.zeros(design.shape[1]) + prior

    def loss(coefficients: np.ndarray) -> float:
        margins = (design @ coefficients.astype(design.dtype)).astype(float)
        ridge = penalty * np.sum((coefficients - prior) ** 2) / 2
        return weights @ (np.logaddexp(0, margins) - labels * margins) + ridge

    for _ in range(_NEWTON_STEPS):
        probs = sigmoid((design @ params.astype(design.dtype)).astype(float))
        gradient = (weights * (probs - labels)).astype(
            design.dtype
        ) @ design + penalty * (params - prior)
        scaled = (
            design
            * np.sqrt(weights * probs * (1 - probs)).astype(design.dtype)[:, None]
        )
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(params)), gradient
        )
        if step @ gradient < 1e-2:
            break
        current_loss = loss(params)
        params = next(
            (
                trial
                for trial in (params - step / 2**n for n in range(20))
                if loss(trial) < current_loss
            ),
            params,
        )
    return params


def _margins(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return np.einsum("ij,j->i", features, coefficients[:-1]) + coefficients[-1]


def _probabilities(views: Column, models: dict[str, np.ndarray]) -> Column:
    """Return a struct of predicted probabilities, one field per model. Each model's coefficients span both views."""

    @F.arrow_udf(", ".join(f"{name} double" for name in models))
    def score(encoded: pa.Array) -> pa.Array:
        features = decode_views(encoded)
        scores = [sigmoid(_margins(features, model)) for model in models.values()]
        return pa.StructArray.from_arrays(scores, list(models))

    return score(views)


@dataclass(frozen=True)
class QualityModel:
    """Calibrated coefficients for ``content_score``, ``metadata_score`` and their combination, ``score``."""

    metadata_columns: Sequence[str]
    coefficients: dict[str, np.ndarray]
    n_pseudo_labels: dict[str, int]
    """Number of pseudo-labels that each view received from the other in the last round."""

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, three probabilities of good quality, and ``kept`` (``score >= 0.5``)."""
        return self._score_views(_extract_views(docs, self.metadata_columns))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``score`` marks as kept, preserving all columns. Requires no shuffle."""
        return docs.filter(
            _probabilities(encode_views(self.metadata_columns), self.coefficients)[
                "score"
            ]
            >= 0.5
        )

    def _score_views(self, views: DataFrame) -> DataFrame:
        scored = views.select(
            "doc_id", _probabilities(F.col("views"), self.coefficients).alias("scores")
        )
        return scored.select(
            "doc_id", "scores.*", (F.col("scores.score") >= 0.5).alias("kept")
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train a model on ``docs``. ``labels`` provides a ``quality`` of 0 or 1 for a subset of them."""
    return _co_train(
        materialize_to_parquet(_extract_views(docs, config.metadata_columns), "views"),
        labels,
        config,
    )


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Fit a model and score the same documents, reading their texts only once."""
    views = materialize_to_parquet(
        _extract_views(docs, config.metadata_columns), "views"
    )
    return _co_train(views, labels, config)._score_views(views)


def _extract_views(docs: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    set_default_batch_limit(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("bigint"), encode_views(metadata_columns).alias("views")
    )


def _co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    views = materialize_to_parquet(
        views.join(binary_labels(labels, "quality"), "doc_id", "left"), "labelled-views"
    )
    labelled_views = views.filter("label is not null").distinct()
    unlabelled_views = views.filter("label is null")
    sample = bounded_sample(
        labelled_views,
        ["doc_id", "views"],
        config.max_labelled,
        config.seed,
        labelled_views.count(),
    )
    labelled = _Examples.of(sample.toArrow())

    pseudo_by_view = dict.fromkeys(
        VIEWS, _Examples(labelled.features[:0], labelled.labels[:0])
    )
    positive_rate = (labelled.labels.sum() + 1) / (len(labelled.labels) + 2)
    for round_number in range(1, config.rounds + 1):
        models = {
            view: _fit_view(view, labelled, pseudo_by_view[view], config)
            for view in VIEWS
        }
        quotas = [
            round(round_number * config.picks_per_round * rate)
            for rate in (1 - positive_rate, positive_rate)
        ]
        pseudo_samples = _sample_pseudo_labels(unlabelled_views, models, quotas, config)
        pseudo_by_view = dict(zip(reversed(VIEWS), pseudo_samples))

    n_pseudo_labels = {
        view: len(examples.labels) for view, examples in pseudo_by_view.items()
    }
    return QualityModel(
        config.metadata_columns,
        _calibrated(labelled, pseudo_by_view, config),
        n_pseudo_labels,
    )


def _fit_view(
    view: str, labelled: _Examples, pseudo: _Examples, config: CoTrainingConfig
) -> np.ndarray:
    """Fit one view and return the full coefficient vector, with zeros for the other view's features."""
    features = np.vstack(
        [examples.features[:, VIEWS[view]] for examples in (labelled, pseudo)]
    )
    weights = np.repeat(
        [1, config.pseudo_weight], [len(labelled.labels), len(pseudo.labels)]
    )
    params = fit_logistic(
        features,
        np.concatenate([labelled.labels, pseudo.labels]),
        weights,
        config.penalty,
    )
    coefficients = np.zeros(N_FEATURES + 1)
    coefficients[VIEWS[view]], coefficients[-1] = params[:-1], params[-1]
    return coefficients


def _sample_pseudo_labels(
    unlabelled_views: DataFrame,
    models: dict[str, np.ndarray],
    quotas: Sequence[int],
    config: CoTrainingConfig,
) -> list[_Examples]:
    """Sample about ``quotas[label]`` high-confidence predictions per view and class from all unlabelled rows."""
    scored = unlabelled_views.select(
        "doc_id", "views", _probabilities(F.col("views"), models).alias("good")
    )
    predictions = (
        scored.select(
            "doc_id", "views", F.posexplode(F.array("good.*")).alias("teacher", "good")
        )
        .filter(F.greatest("good", 1 - F.col("good")) >= config.confidence)
        .withColumn("label", (F.col("good") >= 0.5).cast("int"))
    )
    fractions = np.zeros((len(models), len(quotas)))
    for teacher, label, count in (
        predictions.groupBy("teacher", "label").count().collect()
    ):
        fractions[teacher, label] = quotas[label] / count
    is_sampled = (
        uniform(config.seed, "doc_id", "views")
        < F.lit(fractions.tolist())[F.col("teacher")][F.col("label")]
    )
    sample = (
        predictions.filter(is_sampled)
        .select("teacher", "label", "views")
        .distinct()
        .toArrow()
    )
    return [
        _Examples.of(sample.filter(pc.field("teacher") == teacher))
        for teacher in range(len(models))
    ]


def _calibrated(
    labelled: _Examples, pseudo_by_view: dict[str, _Examples], config: CoTrainingConfig
) -> dict[str, np.ndarray]:
    """Platt-scale each view on its out-of-fold margins, then stack the two. Both steps keep the model linear."""
    fold_ids = np.arange(len(labelled.labels)) % _FOLDS
    # A model trained on a single class always misclassifies the other, so its fold gets zero weight.
    weights = np.array(
        [len(set(labelled.labels[fold_ids != fold])) == 2 for fold in range(_FOLDS)],
        float,
    )[fold_ids]
    intercept = np.eye(N_FEATURES + 1)[-1]
    models = {}
    oof_margins = []
    for view in VIEWS:
        margins = np.zeros(len(fold_ids))
        for is_held_out in (fold_ids == fold for fold in range(_FOLDS)):
            train = _Examples(
                labelled.features[~is_held_out], labelled.labels[~is_held_out]
            )
            margins[is_held_out] = _margins(
                labelled.features[is_held_out],
                _fit_view(view, train, pseudo_by_view[view], config),
            )
        scale, shift = fit_logistic(
            margins[:, None], labelled.labels, weights, 1.0, prior=np.array([1.0, 0.0])
        )
        models[f"{view}_score"] = (
            scale * _fit_view(view, labelled, pseudo_by_view[view], config)
            + shift * intercept
        )
        oof_margins.append(scale * margins + shift)
    stacking_params = fit_logistic(
        np.column_stack(oof_margins),
        labelled.labels,
        weights,
        1.0,
        prior=np.array([0.5, 0.5, 0.0]),
    )
    return models | {"score": stacking_params @ np.array([*models.values(), intercept])}
