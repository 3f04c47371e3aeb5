"""Named model checkpoints, stored as tensor tables with columns ``tensor_name, shape, weights``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetrace.functions.vectors import array_sum
from kinetrace.session import create_local_dataframe, map_concurrently
from kinetrace.sources.versions import VersionedStore

TENSOR_DDL = "tensor_name string, shape array<int>, weights array<float>"
MAX_MODELS = 1000

Tensors = Mapping[str, np.ndarray]


def tensors_to_dataframe(spark: SparkSession, tensors: Tensors) -> DataFrame:
    """Create a DataFrame with one row per tensor and ``weights`` flattened in row-major order."""
    rows = [
        (name, tensor.shape, tensor.astype(np.float32).ravel())
        for name, tensor in tensors.items()
    ]
    return create_local_dataframe(spark, rows, TENSOR_DDL).coalesce(1)


def collect_tensors(df: DataFrame, names: Sequence[str]) -> dict[str, np.ndarray]:
    """Collect the named tensors to the driver. Their size depends on the model architecture, not the data volume."""
    collected = (
        df.filter(F.col("tensor_name").isin(list(names)))
        .select("tensor_name", "shape", "weights")
        .toArrow()
    )
    tensors = {
        name.as_py(): weights.values.to_numpy().reshape(shape.as_py())
        for name, shape, weights in zip(*collected.columns, strict=True)
    }
    if sorted(collected["tensor_name"].to_pylist()) != sorted(names):
        raise ValueError(
            f"a checkpoint with each of {list(names)} once is needed, not {list(tensors)}"
        )
    return {name: tensors[name] for name in names}


@dataclass(frozen=True)
class Checkpoints:
    """A folder of versioned model checkpoints. Loading a name returns its most recently saved version."""

    spark: SparkSession
    folder: str

    def versions(self, name: str) -> VersionedStore:
        return VersionedStore(self.spark, f"{self.folder}/model-{quote(name, safe='')}")

    def save(self, name: str, tensors: DataFrame) -> None:
        self.versions(name).write(
            tensors.select("tensor_name", "shape", "weights").write.parquet
        )

    def save_all(self, tensors: DataFrame) -> list[str]:
        """Save one checkpoint per ``model_name``, and return the model names."""
        names = [
            name
            for (name,) in tensors.select("model_name").distinct().take(MAX_MODELS + 1)
        ]
        if len(names) > MAX_MODELS:
            raise ValueError(
                f"a table of checkpoints may hold at most {MAX_MODELS} models"
            )
        map_concurrently(
            self.spark,
            lambda name: self.save(name, tensors.filter(F.col("model_name") == name)),
            names,
        )
        return names

    def load(self, name: str) -> DataFrame | None:
        """Return the latest checkpoint's tensors, or None if nothing was saved under ``name``."""
        path = self.versions(name).latest()
        return (
            None if path is None else self.spark.read.schema(TENSOR_DDL).parquet(path)
        )

    def describe(self, names: Sequence[str]) -> DataFrame:
        """Return the shape, size and position-weighted checksum of each saved tensor.

        A missing checkpoint produces one placeholder row.
        """

        def load_or_placeholder(name: str) -> DataFrame:
            saved = self.load(name)
            df = (
                create_local_dataframe(self.spark, [("", None, None)], TENSOR_DDL)
                if saved is None
                else saved
            )
            return df.withColumns(
                {"model_name": F.lit(name), "found": F.lit(saved is not None)}
            )

        checksum_terms = F.transform(
            "weights", lambda weight, index: weight.cast("double") * (index + 1)
        )
        return reduce(DataFrame.union, map(load_or_placeholder, names)).select(
            "model_name",
            "tensor_name",
            "found",
            F.array_join(F.col("shape").cast("array<string>"), "x").alias("shape"),
            F.array_size("weights").cast("bigint").alias("n_values"),
            array_sum(checksum_terms).alias("checksum"),
        )
