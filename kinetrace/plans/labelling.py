"""Labelling: copy manually categorized CSV exports with a label column appended."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetrace.schema import FILE_KEY
from kinetrace.sources.headed import (
    CSV_SUFFIX,
    LABEL_HEADER,
    append_column,
    label_lines,
    parse_exports,
)
from kinetrace.sources.lines import escape_line_breaks, unescape_line_breaks
from kinetrace.sources.named_files import read_files, with_paths, write_files
from kinetrace.storage import checkpointed, materialize_to_parquet


def _label_lines_by_folder(lines: DataFrame) -> DataFrame:
    return with_paths(checkpointed(label_lines(lines, F.col("folder"))), *FILE_KEY)


def label_files_by_folder(lines: DataFrame, output_folder: str) -> DataFrame:
    """Label each ``.csv`` file with its folder name, write it to a subfolder of that name and return its lines."""
    labelled_lines = _label_lines_by_folder(lines)
    write_files(labelled_lines, output_folder)
    return labelled_lines


def label_folder(
    spark: SparkSession, input_folder: str, output_folder: str, label: str
) -> int:
    """Copy each ``.csv`` file under the same name with ``label`` appended to every row, and return the file count."""
    lines = read_files(spark, input_folder, CSV_SUFFIX)
    return write_files(append_column(lines, LABEL_HEADER, F.lit(label)), output_folder)


def label_and_read_back(lines: DataFrame, output_folder: str) -> DataFrame:
    """Like ``label_files_by_folder``, but parse the written copies into labelled samples.

    ``sample_id`` is the ID of the source line. A line with fewer or more fields than its header
    gets its label in the wrong column, resulting in a ``label`` that differs from ``folder``.
    """
    labelled_lines = _label_lines_by_folder(lines)
    write_files(escape_line_breaks(labelled_lines, "line_text"), output_folder)
    reloaded_lines = read_files(
        lines.sparkSession, output_folder, CSV_SUFFIX, subfolders=True
    )
    lines_with_ids = materialize_to_parquet(
        labelled_lines.drop("line_text").join(reloaded_lines, ["path", "line_no"]),
        "copies",
    )
    return parse_exports(
        unescape_line_breaks(lines_with_ids, "line_text")
    ).withColumnRenamed("line_id", "sample_id")
