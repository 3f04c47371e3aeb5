"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and fully qualified path for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(jvm_path)


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if it is missing, and return its fully qualified path."""
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return path.toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it doesn't exist. Intended for small folders."""
    file_system, path = hadoop_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    Only local sessions may leave it unset, in which case a temporary directory is created.
    Also sets the directory on the SparkContext if it has none.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="kinetrace-")
        file_system, path = hadoop_path(spark, folder)
        file_system.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


@cache
def _create_app_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory for this application that is deleted on exit."""
    folder = f"{parent.rstrip('/')}/kinetrace-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path on shared storage that is cleaned up when the application exits."""
    return f"{_create_app_temp_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint. Best suited to results that are read back in full."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a temporary Parquet table, and return a DataFrame that reads from it.

    Slower to write than a checkpoint, but later scans benefit from column pruning, and joins
    are planned using the table's actual size.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
