"""MLlib classifiers over plain numeric columns: a random forest and a small multilayer perceptron."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetrace.functions.draws import uniform
from kinetrace.functions.numeric import all_finite, finite_test
from kinetrace.models.packed_forest import PackedForest
from kinetrace.operators.splits import bounded_sample
from kinetrace.session import repartition_if_small, compute_task_count
from kinetrace.sources.checkpoints import Checkpoints
from kinetrace.storage import checkpointed, materialize_to_parquet

MAX_CLASSES = 1000

# Trees trained on more rows have too many nodes for MLlib, which keeps one object per node on the driver.
MOST_ROWS_FOR_MLLIB_TREES = 25_000

# Training sets up to this size are sorted into a deterministic order by a single task.
MOST_ROWS_IN_ONE_TASK = 25_000

# Sentinel for missing feature values. It is below any valid reading, so a single split can isolate those rows.
MISSING = -1e9

_INPUT_PREFIX = "_input_"
_MODEL_COLUMNS = {
    "labelCol": "_class",
    "predictionCol": "_predicted_class",
    "rawPredictionCol": "_votes",
    "probabilityCol": "_probabilities",
}


@dataclass(frozen=True)
class RandomForest:
    """Random forest settings: Gini impurity, with sqrt(feature count) candidate features per split by default.

    Trees grow until their leaves are pure or they reach MLlib's depth limit of 30. Tree size scales with the
    data and every scoring task receives a copy, so each tree trains on a seeded sample of ``max_rows``
    labelled rows if there are more. Large trees are trained by ``PackedForest``, whose samples together cover the
    table. Split thresholds come from ``bins`` quantile bins per feature; MLlib's default of 32 is too coarse to
    find a narrow margin between two classes.
    """

    trees: int = 100
    max_depth: int = 30
    max_rows: int = 500_000
    features_per_split: str = "sqrt"
    bins: int = 64
    seed: int = 42
    least_rows_per_task: int = 1000

    def estimators(self, features: int, n_classes: int) -> list[Estimator]:
        forest = RandomForestClassifier(
            featuresCol="_features",
            numTrees=self.trees,
            maxDepth=self.max_depth,
            maxBins=self.bins,
            cacheNodeIds=True,
            impurity="gini",
            featureSubsetStrategy=self.features_per_split,
            seed=self.seed,
            **_MODEL_COLUMNS,
        )
        return [forest]


@dataclass(frozen=True)
class Perceptron:
    """Settings for a multilayer perceptron trained with L-BFGS.

    MLlib uses sigmoid activations, which saturate far from zero, so the inputs are centred. Training uses all
    labelled rows, unless ``max_rows`` limits it to a seeded sample.
    """

    hidden: Sequence[int] = (14, 3)
    iterations: int = 200
    max_rows: int | None = None
    tolerance: float = 1e-4
    seed: int = 42
    least_rows_per_task: int = 20_000

    def estimators(self, features: int, n_classes: int) -> list[Estimator]:
        perceptron = MultilayerPerceptronClassifier(
            featuresCol="_centred",
            layers=[features, *self.hidden, n_classes],
            maxIter=self.iterations,
            tol=self.tolerance,
            seed=self.seed,
            **_MODEL_COLUMNS,
        )
        return [
            StandardScaler(
                inputCol="_features", outputCol="_centred", withMean=True, withStd=False
            ),
            perceptron,
        ]


def _with_imputed_inputs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"if({finite_test(name)}, {name}, {MISSING}d) as {_INPUT_PREFIX}{name}"
            for name in features
        ),
    )


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(
        inputCols=[_INPUT_PREFIX + name for name in features], outputCol="_features"
    )


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` column with the imputed feature vector used as classifier input."""
    assembled_df = _build_assembler(features).transform(
        _with_imputed_inputs(df, features)
    )
    return assembled_df.select(*df.columns, F.col("_features").alias("features"))


@dataclass(frozen=True)
class Classifier:
    """A fitted pipeline that exposes its feature order and class labels."""

    model: PipelineModel

    @property
    def features(self) -> list[str]:
        return [
            name.removeprefix(_INPUT_PREFIX)
            for name in self.model.stages[0].getInputCols()
        ]

    @property
    def classes(self) -> list[str]:
        return self.model.stages[-1].getLabels()

    def predict(
        self, df: DataFrame, output_col: str = "prediction", probabilities: bool = False
    ) -> DataFrame:
        """Add the most probable class (the first on ties) as ``output_col``, and optional ``p_<class>`` columns."""
        scored_df = self.model.transform(
            _with_imputed_inputs(repartition_if_small(df), self.features)
        )
        probs = vector_to_array(F.col("_probabilities"))
        prob_cols = [
            probs[index].alias(f"p_{label}")
            for index, label in enumerate(self.classes)
            if probabilities
        ]
        return scored_df.select(
            *df.columns, *prob_cols, F.col("_prediction").alias(output_col)
        )

    def predict_complete(
        self, df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Like ``predict``, but the prediction is null for rows with a missing or non-finite feature."""
        return self.predict(df, output_col).withColumn(
            output_col, F.when(all_finite(self.features), F.col(output_col))
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's normalized Gini importance. Only available for forests."""
        return dict(
            zip(
                self.features,
                self.model.stages[-2].featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    def save(self, checkpoints: Checkpoints, name: str) -> None:
        checkpoints.versions(name).write(self.model.save)

    @classmethod
    def load(cls, checkpoints: Checkpoints, name: str) -> "Classifier | None":
        """Load the latest classifier saved under ``name``, or return None if there is none."""
        path = checkpoints.versions(name).latest()
        return None if path is None else cls(PipelineModel.load(path))


def _partition_training_rows(
    config: RandomForest | Perceptron,
    train_df: DataFrame,
    columns: Sequence[Column | str],
    n_rows: int,
) -> DataFrame:
    """Select ``columns`` and partition the rows for MLlib in a seeded random order, sampling down to ``max_rows``."""
    max_rows = config.max_rows or n_rows
    tasks = compute_task_count(
        train_df.sparkSession, min(n_rows, max_rows), config.least_rows_per_task
    )
    if MOST_ROWS_IN_ONE_TASK < n_rows <= max_rows:
        keyed_df = train_df.select(
            *columns, uniform(config.seed, *train_df.columns).alias("_draw")
        )
        return (
            keyed_df.repartition(tasks, "_draw")
            .sortWithinPartitions("_draw")
            .drop("_draw")
        )
    return (
        bounded_sample(train_df, train_df.columns, max_rows, config.seed, n_rows)
        .select(*columns)
        .repartition(tasks)
    )


def fit(
    config: RandomForest | Perceptron,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: Sequence[str] = (),
) -> Classifier:
    """Fit a classifier on the rows whose ``label`` is in ``classes``, or on all labelled rows by default."""
    labelled_df = df.filter(
        F.col(label).isin(*classes) if classes else F.isnotnull(label)
    )
    class_counts = dict(labelled_df.groupBy(label).count().take(MAX_CLASSES + 1))
    if not 0 < len(class_counts) <= MAX_CLASSES:
        raise ValueError(
            f"{label} must have from 1 to {MAX_CLASSES} classes among the training rows"
        )
    classes = list(classes) or sorted(class_counts)

    label_index = F.array_position(F.lit(classes), F.col(label)).cast("double") - 1
    # Spark 4.1 can't serialize a two-class forest once the session has used an Observation, so declare at least three.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(3, len(classes))}}
    n_rows = sum(class_counts.values())
    assembler = _build_assembler(features)
    columns = [*features, label_index.alias("_class", metadata=label_metadata)]
    if (
        isinstance(config, RandomForest)
        and min(n_rows, config.max_rows) > MOST_ROWS_FOR_MLLIB_TREES
    ):
        train_df = materialize_to_parquet(
            labelled_df.select(
                *columns, uniform(config.seed, *labelled_df.columns).alias("_draw")
            ),
            "examples",
        )
        estimators = [
            PackedForest(config, assembler.getInputCols(), len(classes), n_rows)
        ]
    else:
        train_df = checkpointed(
            _partition_training_rows(config, labelled_df, columns, n_rows)
        )
        estimators = config.estimators(len(features), len(classes))
    decoder = IndexToString(
        inputCol="_predicted_class", outputCol="_prediction", labels=classes
    )
    return Classifier(
        Pipeline(stages=[assembler, *estimators, decoder]).fit(
            _with_imputed_inputs(train_df, features)
        )
    )
