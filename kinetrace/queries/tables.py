"""Load the input tables for queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(
    spark: SparkSession, data_dir: str, name: str, folder: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, optionally filtered to one ``folder``, such as train."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return df if folder is None else df.filter(F.col("folder") == folder)
