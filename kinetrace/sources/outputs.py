"""Writers for output folders that are overwritten on each run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from kinetrace.functions.names import sanitize_filename
from kinetrace.storage import hadoop_path

# Matches every top-level entry that a completed or interrupted Spark write leaves in its folder.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"

# Standard CSV: quotes are doubled rather than backslash-escaped, and whitespace in fields is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` contains anything but Spark output, so a mistyped path can't overwrite recordings."""
    file_system, path = hadoop_path(spark, folder)
    if file_system.exists(path):
        outputs = file_system.listStatus(
            path, spark._jvm.org.apache.hadoop.fs.GlobFilter(_SPARK_OUTPUT_GLOB)
        )
        if len(outputs) < len(file_system.listStatus(path)):
            raise FileExistsError(
                f"{folder} holds files that no job wrote, so it won't be replaced"
            )


def create_overwrite_writer(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrameWriter:
    """Create a writer that overwrites any previous output in ``folder``.

    Output is partitioned by the string columns ``partition_by``, with ``sanitize_filename`` applied to their values.
    Rows in each file are sorted by ``sort_by``; Spark would discard an upstream sort in favour of its own sort
    on the partition columns.
    """
    check_replaceable(df.sparkSession, folder)
    sanitized = df.withColumns({name: sanitize_filename(name) for name in partition_by})
    return (
        (
            sanitized.sortWithinPartitions(*partition_by, *sort_by)
            if sort_by
            else sanitized
        )
        .write.mode("overwrite")
        .partitionBy(*partition_by)
    )


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``folder`` with CSV files that include a header, partitioned by ``partition_by``."""
    create_overwrite_writer(df, folder, partition_by).options(**CSV_OPTIONS).csv(folder)


def write_table(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite ``folder`` with a Parquet table, and return a DataFrame that reads from it."""
    create_overwrite_writer(df, folder, partition_by, sort_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)
