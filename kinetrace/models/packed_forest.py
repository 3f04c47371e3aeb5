"""MLlib pipeline stages for a random forest whose trees have millions of nodes.

MLlib's forest keeps one object per node on the driver, and ships all of them for every tree level it trains
and every scoring job. Here tasks discretize each feature to a bin index, a shuffle distributes the binned rows to
the training tasks, and each trained tree is stored as a compressed blob that only scoring tasks deserialize.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetrace.models.trees import CompiledTree, Tree, grow_tree
from kinetrace.session import create_local_dataframe, parallelism

# Number of rows sampled to compute the quantile bin edges.
ROWS_FOR_EDGES = 20_000

BinEdges = Sequence[Sequence[float]]


def _feature_subset_size(strategy: str, features: int) -> int:
    """Return the number of candidate features per split for an MLlib ``featureSubsetStrategy`` value."""
    sqrt = math.sqrt(features)
    sizes = {
        "all": features,
        "auto": sqrt,
        "sqrt": sqrt,
        "log2": math.log2(features),
        "onethird": features / 3,
    }
    size = sizes.get(strategy.lower())
    if size is None:
        size = int(strategy) if strategy.isdigit() else float(strategy) * features
    return min(features, max(1, math.ceil(size)))


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> list[float]:
    """Return midpoints between adjacent distinct values that form at most ``max_bins`` bins of similar frequency."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < max_bins:
        return midpoints.tolist()
    indices = (
        np.searchsorted(
            np.cumsum(counts) - counts / 2,
            np.arange(1, max_bins) * len(values) / max_bins,
        )
        - 1
    )
    return midpoints[np.unique(indices.clip(0, len(midpoints) - 1))].tolist()


def _bin_features(columns: Sequence[pa.Array], edges: BinEdges) -> np.ndarray:
    bins = [
        np.searchsorted(col_edges, column.to_numpy())
        for column, col_edges in zip(columns, edges, strict=True)
    ]
    return np.column_stack(bins).astype(np.min_scalar_type(max(map(len, edges))))


def _choose_task_count(trees: int, ranges: int, cores: int) -> int:
    """Return the fastest task count that is a multiple of ``ranges``, costing each shuffle read at 1/4 of a tree."""
    return min(
        range(ranges, trees + 1, ranges),
        key=lambda n: math.ceil(n / cores) * (math.ceil(trees / n) + 0.25),
    )


class PackedForest(Estimator):
    """Estimator that predicts ``_class`` from ``inputs``. Expects materialized rows with a uniform random ``_draw``.

    The ``_draw`` values are covered by ranges of about ``max_rows`` rows each, and trees are assigned to ranges
    round-robin. Per-task input therefore stays bounded, and tables of up to ``trees * max_rows`` rows are fully used.
    The trees depend only on the data and the seed, not on the partitioning or the cluster.
    """

    def __init__(self, settings, inputs: Sequence[str], n_classes: int, n_rows: int):
        super().__init__()
        self.settings = settings
        self.inputs = list(inputs)
        self.classes = n_classes
        self.n_rows = n_rows

    def _fit(self, dataset: DataFrame) -> "PackedForestModel":
        sample = (
            dataset.orderBy("_draw")
            .limit(ROWS_FOR_EDGES)
            .select(*self.inputs)
            .toArrow()
        )
        edges = [
            _compute_bin_edges(column.to_numpy(), self.settings.bins)
            for column in sample.columns
        ]
        trees = (
            self._grow(dataset.select(*self.inputs, "_class", "_draw"), edges)
            .toArrow()
            .sort_by("tree")
        )
        importances = np.sum(trees["importances"].to_pylist(), axis=0)
        normalized_importances = (importances / (importances.sum() or 1)).tolist()
        return PackedForestModel(
            self.inputs, edges, normalized_importances, trees["nodes"].to_pylist()
        )

    def _grow(self, train_df: DataFrame, edges: BinEdges) -> DataFrame:
        n_trees = self.settings.trees
        max_depth = self.settings.max_depth
        seed = self.settings.seed
        n_classes = self.classes
        max_features = _feature_subset_size(
            self.settings.features_per_split, len(edges)
        )
        n_ranges = min(n_trees, math.ceil(self.n_rows / self.settings.max_rows))
        range_width = self.settings.max_rows * n_ranges / self.n_rows
        n_tasks = _choose_task_count(
            n_trees, n_ranges, parallelism(train_df.sparkSession)
        )
        block_dtype = np.min_scalar_type(max(self.settings.bins, n_classes))

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *columns, labels, draws = batch.columns
                rows = np.column_stack(
                    [
                        _bin_features(columns, edges),
                        labels.to_numpy().astype(block_dtype),
                    ]
                )
                positions = draws.to_numpy() * n_ranges
                blocks = [
                    rows[(positions - start) % n_ranges <= range_width].tobytes()
                    for start in range(n_ranges)
                ]
                task_blocks = [blocks[task % n_ranges] for task in range(n_tasks)]
                yield pa.record_batch(
                    {"task": np.arange(n_tasks, dtype=np.int32), "block": task_blocks}
                )

        def grow_trees(blocks: pa.Table) -> pa.Table:
            rows = np.frombuffer(
                b"".join(blocks["block"].to_pylist()), block_dtype
            ).reshape(-1, len(edges) + 1)
            rows = rows[np.lexsort(rows.T)]
            binned = np.ascontiguousarray(rows[:, :-1])
            labels = rows[:, -1].astype(np.int64)
            records = []
            for tree_id in range(
                blocks["task"][0].as_py(), n_trees if len(rows) else 0, n_tasks
            ):
                rng = np.random.default_rng([seed % 2**64, tree_id])
                weights = (
                    rng.poisson(1, len(rows)).astype(float)
                    if n_trees > 1
                    else np.ones(len(rows))
                )
                tree, gains = grow_tree(
                    binned, labels, weights, n_classes, max_features, max_depth, rng
                )
                records.append(
                    {
                        "tree": tree_id,
                        "nodes": tree.pack(),
                        "importances": gains / (gains.sum() or 1),
                    }
                )
            return pa.Table.from_pylist(records)

        blocks_df = train_df.mapInArrow(
            build_blocks, "task int, block binary"
        ).repartitionById(n_tasks, F.col("task"))
        return blocks_df.groupBy("task").applyInArrow(
            grow_trees, "tree bigint, nodes binary, importances array<double>"
        )


class PackedForestModel(Model, MLReadable, MLWritable):
    """Adds ``_probabilities`` (leaf class probabilities averaged over all trees) and ``_predicted_class``."""

    def __init__(
        self,
        inputs: Sequence[str],
        edges: BinEdges,
        importances: Sequence[float],
        packed: Sequence[bytes],
    ):
        super().__init__()
        self.inputs = inputs
        self.edges = edges
        self.importances = importances
        self.packed = packed
        self.featureImportances = DenseVector(importances)
        self._shared = SparkSession.active().sparkContext.broadcast(packed)

    def _probabilities(self) -> Column:
        broadcast_trees, edges = self._shared, self.edges

        @F.arrow_udf("array<double>")
        def probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trees = [CompiledTree(Tree.unpack(blob)) for blob in broadcast_trees.value]
            for batch in batches:
                binned = _bin_features(batch.flatten(), edges)
                votes = sum(tree.vote(binned) for tree in trees)
                offsets = np.arange(0, votes.size + 1, votes.shape[1], dtype=np.int32)
                yield pa.ListArray.from_arrays(
                    offsets, (votes / votes.sum(axis=1, keepdims=True)).ravel()
                )

        return probabilities(F.struct(*self.inputs))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        argmax = F.expr("double(array_position(_votes, array_max(_votes)) - 1)")
        scored_df = dataset.withColumn("_votes", self._probabilities())
        return scored_df.withColumns(
            {
                "_probabilities": array_to_vector(F.col("_votes")),
                "_predicted_class": argmax,
            }
        )

    def write(self) -> MLWriter:
        return _PackedForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _PackedForestReader()


class _PackedForestWriter(MLWriter):
    def __init__(self, model: PackedForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        metadata = {
            name: getattr(self.model, name)
            for name in ("inputs", "edges", "importances")
        }
        DefaultParamsWriter.saveMetadata(
            self.model, path, self.sparkSession, {"forest": metadata}
        )
        trees_df = create_local_dataframe(
            self.sparkSession, enumerate(self.model.packed), "tree int, nodes binary"
        )
        trees_df.write.parquet(f"{path}/trees")


class _PackedForestReader(MLReader):
    def load(self, path: str) -> PackedForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)["forest"]
        trees = (
            self.sparkSession.read.parquet(f"{path}/trees").toArrow().sort_by("tree")
        )
        return PackedForestModel(**metadata, packed=trees["nodes"].to_pylist())
