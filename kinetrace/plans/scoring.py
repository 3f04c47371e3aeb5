"""Batch scoring: copy feature files with each model's predictions added, preserving file names."""

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetrace.functions.cells import quote_cell, split_csv_line, with_csv_fields
from kinetrace.operators.groups import lowest, with_group_aggregates
from kinetrace.plans.evaluation import Evaluation, evaluate
from kinetrace.plans.window_models import METHODS, fit_activity_classifier
from kinetrace.schema import FILE_KEY
from kinetrace.session import map_concurrently
from kinetrace.sources.headed import CSV_SUFFIX, parse_features, read_features
from kinetrace.sources.lines import with_line_numbers
from kinetrace.sources.named_files import read_files, with_paths, write_files
from kinetrace.storage import materialize_to_parquet

PREDICTION_HEADER = "prediction"


def predict_files(train: DataFrame, lines: DataFrame, output_folder: str) -> Evaluation:
    """Fit both window models on ``train`` and write scored copies of the CSV files to ``<model>/<folder>/<name>``.

    Each copy keeps the header, unknown columns and non-empty lines, padded or truncated to the header's width. The
    ``prediction`` column is appended or overwritten, and is empty where a feature is missing. Non-CSV files are skipped.
    """
    lines = lines.filter(F.col("file_name").endswith(CSV_SUFFIX)).select(
        "line_id", *FILE_KEY, "line_text"
    )
    windows = parse_features(lines).withColumnRenamed("source_file", "file_name")
    feature_lines = materialize_to_parquet(
        _prepare_output_lines(lines).join(windows, ["line_id", *FILE_KEY], "left"),
        "feature-lines",
    )

    def fit_and_predict(model_name: str) -> DataFrame:
        scored_df = with_csv_fields(
            fit_activity_classifier(METHODS[model_name], train).predict_complete(
                feature_lines
            )
        )
        line = _line_with_prediction().alias("line_text")
        return scored_df.select(
            F.lit(model_name).alias("model"),
            *FILE_KEY,
            "line_no",
            line,
            "prediction",
            "activity",
        )

    scored_lines = reduce(
        DataFrame.union, map_concurrently(lines.sparkSession, fit_and_predict, METHODS)
    )
    result = evaluate(scored_lines, ["model"], "activity", "prediction")
    write_files(with_paths(result.predictions, "model", *FILE_KEY), output_folder)
    return result


def predict_folder(
    spark: SparkSession, train_folder: str, input_folder: str, output_folder: str
) -> Evaluation:
    """Run ``predict_files`` on the feature files in ``input_folder``, training on those in ``train_folder``."""
    folder = F.lit(posixpath.basename(input_folder.rstrip("/"))).alias("folder")
    files = read_files(spark, input_folder, CSV_SUFFIX)
    lines = files.select(
        F.col("line_no").alias("line_id"),
        folder,
        F.col("path").alias("file_name"),
        "line_text",
    )
    return predict_files(read_features(spark, train_folder), lines, output_folder)


def _prepare_output_lines(lines: DataFrame) -> DataFrame:
    """Number headers and non-empty lines, adding the header's ``width`` and the prediction column index ``place``."""

    def add_header_metadata(files: DataFrame) -> DataFrame:
        headers_df = files.withColumn("header", F.col("header.line_text")).withColumn(
            "names", split_csv_line("header")
        )
        index_expr = f"int(array_position(array_append(names, '{PREDICTION_HEADER}'), '{PREDICTION_HEADER}')) - 1 as place"
        return headers_df.selectExpr("*", "size(names) as width", index_expr).drop(
            "header", "names"
        )

    header_aggs = {
        "header_id": lowest("line_id"),
        "header": lowest(F.struct("line_id", "line_text")),
    }
    lines_with_metadata = with_group_aggregates(
        lines, FILE_KEY, "line_id", header_aggs, add_header_metadata
    )
    return with_line_numbers(
        lines_with_metadata.filter("line_id = header_id or line_text != ''"), FILE_KEY
    )


def _line_with_prediction() -> Column:
    prediction = F.when(F.col("line_no") == 1, PREDICTION_HEADER).otherwise(
        F.col("prediction")
    )

    def format_cell(index: Column) -> Column:
        text = F.when(index == F.col("place"), prediction).otherwise(
            F.get("cells", index)
        )
        return quote_cell(F.coalesce(text, F.lit("")))

    return F.array_join(
        F.transform(F.expr("sequence(0, greatest(width - 1, place))"), format_cell), ","
    )
