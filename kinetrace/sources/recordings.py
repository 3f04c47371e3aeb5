"""Parse raw CSV recordings. The first 13 fields are read by position, regardless of any header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetrace.functions.cells import (
    is_unreadable,
    with_csv_fields,
    with_numeric_columns,
)
from kinetrace.functions.names import activity_from_name, recording_name
from kinetrace.operators.groups import (
    lowest,
    row_count,
    with_group_aggregates,
    with_running_aggregates,
)
from kinetrace.schema import READINGS, get_file_column_name
from kinetrace.sources.lines import read_lines
from kinetrace.storage import materialize_to_parquet

LINE_CLASSES = ("blank", "header", "short", "long", "bad_cell", "good")
MALFORMED_LINE_CLASSES = ("short", "long", "bad_cell")

_COLUMN_POSITIONS = {name: str(index) for index, name in enumerate(READINGS)}
_NUMERIC_LINE_PATTERN = (
    "^" + ",".join([r"-?[0-9]{1,20}+\.?[0-9]*+"] * len(READINGS)) + r"\z"
)


def _is_blank() -> Column:
    return F.trim("line_text") == ""


def parse_readings(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the 13 readings. Blank lines are dropped; invalid or missing fields become null."""
    return with_numeric_columns(
        with_csv_fields(lines.filter(~_is_blank())), _COLUMN_POSITIONS
    ).drop("line_text", "cells")


def parse_indexed_readings(lines: DataFrame, *group_key: str) -> DataFrame:
    """Apply ``parse_readings`` and add a 1-based ``row_index`` within each ``group_key`` group."""
    return parse_readings(
        with_running_aggregates(
            lines.filter(~_is_blank()), group_key, ["line_id"], row_index=row_count()
        )
    )


def scan_recordings(lines: DataFrame) -> DataFrame:
    """Parse lines into typed samples with a recording name, row index and activity derived from the name."""
    readings = parse_indexed_readings(
        lines.select("line_id", recording_name().alias("recording"), "line_text"),
        "recording",
    )
    return readings.select(
        "line_id",
        "recording",
        "row_index",
        activity_from_name().alias("activity"),
        *READINGS,
    )


def parse_raw_samples(lines: DataFrame) -> DataFrame:
    """Parse lines into raw samples for the operators, materializing the result to avoid reparsing the text."""
    return materialize_to_parquet(
        parse_readings(lines).withColumnRenamed("line_id", "sample_id"), "samples"
    )


def read_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw samples from every file in ``folder``."""
    return read_lines(spark, folder, parse=parse_readings).withColumnRenamed(
        "line_id", "sample_id"
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason``, the first matching entry of ``LINE_CLASSES``, and a ``wrong_layout`` flag for headers.

    A header has the wrong layout if the latitude column isn't at the index that positional parsing expects.
    ``line_text`` is set to null for lines that match the plain numeric pattern.
    """
    n_fields = len(READINGS)
    annotated = with_group_aggregates(
        lines, ["file_name"], "line_id", {"first_line": lowest("line_id")}
    )
    # Fast path: most lines are purely numeric and pass a single regex check. Only the rest are split into fields.
    unmatched_text = F.when(
        ~F.col("line_text").rlike(_NUMERIC_LINE_PATTERN), F.col("line_text")
    )
    parsed = with_csv_fields(annotated.withColumn("line_text", unmatched_text))
    is_header = F.expr(
        f"line_id = first_line and startswith(line_text, '{get_file_column_name('time_s')}') is true"
    )
    reason = (
        F.when(F.isnull("line_text"), "good")
        .when(_is_blank(), "blank")
        .when(is_header, "header")
        .when(F.size("cells") < n_fields, "short")
        .when(
            F.expr(f"array_join(slice(cells, {n_fields + 1}, size(cells)), '') != ''"),
            "long",
        )
        .when(F.exists("cells", is_unreadable), "bad_cell")
        .otherwise("good")
    )
    layout_matches = F.get("cells", READINGS.index("latitude")).eqNullSafe(
        get_file_column_name("latitude")
    )
    return parsed.select(
        *lines.columns,
        reason.alias("reason"),
        (is_header & ~layout_matches).alias("wrong_layout"),
    )
