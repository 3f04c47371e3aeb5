"""Read text files into DataFrames with columns ``folder, file_name, line_id, line_text``.

All parsers accept this schema, so they work on batch file reads, file streams and archived lines.
``line_id`` is unique and increases monotonically within a file.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetrace.operators.groups import (
    BEFORE_ROW,
    join_lookup,
    row_count,
    total,
    with_running_aggregates,
)
from kinetrace.storage import hadoop_path, materialize_to_parquet

# Line breaks and the byte order mark map to three Unicode noncharacters, which are reserved for internal use.
_LINE_HAZARDS = "\n\r\ufeff"
_STAND_INS = "\ufdd0\ufdd1\ufdd2"


def with_provenance(text_df: DataFrame) -> DataFrame:
    """Add the source folder and file name to a text scan. Both are URL-encoded, so a space appears as ``%20``.

    Until ``with_line_ids`` is applied, ``line_id`` only identifies the file split that the line was read from.
    """
    return text_df.selectExpr(
        "left(_metadata.file_path, length(_metadata.file_path) - length(_metadata.file_name) - 1) as folder",
        "_metadata.file_name as file_name",
        "value as line_text",
        "struct(_metadata.file_path as path, _metadata.file_block_start as start) as line_id",
    )


def with_line_ids(scanned: DataFrame) -> DataFrame:
    """Materialize freshly scanned rows and assign a sequential ``line_id``, ordered by path and line position.

    Spark's generated IDs depend on the file splits, which vary with the available cores. The IDs are
    generated once during materialization, then offset so that each split continues from the previous one.
    """
    numbered = scanned.withColumns(
        {
            "_path": F.col("line_id.path"),
            "_start": F.col("line_id.start"),
            "line_id": F.monotonically_increasing_id(),
        }
    )
    lines = materialize_to_parquet(numbered, "lines")
    split_key = ["_path", "_start"]
    splits = lines.groupBy(*split_key).agg(
        F.min("line_id").alias("first"), F.count("*").alias("n"), F.lit(0).alias("one")
    )
    running_counts = with_running_aggregates(
        materialize_to_parquet(splits, "splits"),
        ["one"],
        split_key,
        before=total("n").over(BEFORE_ROW),
    )
    offsets = running_counts.selectExpr(
        *split_key, "coalesce(before, 0) - first as _shift"
    )
    renumbered = join_lookup(lines, offsets, split_key, "line_id", "inner").withColumn(
        "line_id", F.expr("line_id + _shift")
    )
    return renumbered.select(scanned.columns)


def relative_folder(spark: SparkSession, root: str) -> Column:
    """Return the URL-encoded ``folder`` relative to ``root``, or an empty string for files directly in it."""
    encoded_root = hadoop_path(spark, root)[1].toUri().getRawPath()
    return F.regexp_replace(
        "folder", rf"^[^/]*(?://[^/]*)?(?:/[^/]*){{0,{encoded_root.count('/')}}}/?", ""
    )


def with_line_numbers(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Add ``line_no``, the 1-based line number within each file."""
    return with_running_aggregates(lines, file_key, ["line_id"], line_no=row_count())


def read_lines(
    spark: SparkSession,
    *paths: str,
    suffix: str = "",
    subfolders: bool = False,
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    extra_globs: Sequence[str] = (),
) -> DataFrame:
    """Read and materialize the lines of files whose names end in ``suffix``. ``paths`` may be files or folders.

    ``parse`` may apply row-wise filters and transformations before materialization. It must preserve ``line_id``.
    ``extra_globs`` lists additional file name patterns to read.
    """
    patterns = ",".join([f"*{suffix}", *extra_globs])
    text_df = spark.read.text(
        list(paths), pathGlobFilter=f"{{{patterns}}}", recursiveFileLookup=subfolders
    )
    return with_line_ids(parse(with_provenance(text_df)))


def _replace_in_columns(
    df: DataFrame, columns: Sequence[str], old: str, new: str
) -> DataFrame:
    def translate_column(name: str) -> Column:
        return F.when(
            F.col(name).rlike(f"[{old}]"), F.translate(name, old, new)
        ).otherwise(F.col(name))

    return df.withColumns({name: translate_column(name) for name in columns})


def escape_line_breaks(df: DataFrame, *columns: str) -> DataFrame:
    """Replace line breaks and byte order marks with placeholders, so each row round-trips as one line of a file."""
    return _replace_in_columns(df, columns, _LINE_HAZARDS, _STAND_INS)


def unescape_line_breaks(df: DataFrame, *columns: str) -> DataFrame:
    """Restore the characters replaced by ``escape_line_breaks``."""
    return _replace_in_columns(df, columns, _STAND_INS, _LINE_HAZARDS)
