"""SparkSession configuration and helpers."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Tuning settings, configurable per session as ``spark.kinetrace.<name>``. They do not affect results.
DEFAULT_SETTINGS = {
    # Groups with more rows than this are sorted and numbered across multiple tasks.
    "blockRows": 65_536,
    # Target rows per sort task. Tables with more rows than this per core use additional tasks.
    "sortRows": 500_000,
    # Maximum number of rows from one segment per smoothing task.
    "smoothingRows": 524_288,
}

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def session_builder(app_name: str = "kinetrace") -> SparkSession.Builder:
    """Return a session builder with recommended settings. The library also works with any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
        .config(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
    )


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a tuning setting from the session config, falling back to ``DEFAULT_SETTINGS``."""
    return int(spark.conf.get(f"spark.kinetrace.{name}", str(DEFAULT_SETTINGS[name])))


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if Spark's size estimate indicates that a scan would leave some idle."""
    n_cores = parallelism(df.sparkSession)
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(n_cores) if estimated_bytes < n_cores * _MIN_SPLIT_BYTES else df
    )


def compute_task_count(
    spark: SparkSession, n_rows: int, min_task_rows: int, max_task_rows: int = 1_000_000
) -> int:
    """Return the task count for an iterative fit, which merges one partial aggregate per task on every pass.

    Targets one task per core, subject to the per-task row limits and a minimum of two tasks.
    """
    return max(
        2, min(parallelism(spark), n_rows // min_task_rows), n_rows // max_task_rows
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame that Spark can evaluate without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 5,
) -> list[Result]:
    """Run the Spark jobs for independent items in a thread pool, and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
