"""Z-score standardization of the axes, using statistics computed from the samples or saved by an earlier run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetrace.functions.numeric import deviation
from kinetrace.schema import AXES

SCALE_MEASUREMENTS = (*AXES, "sampling_interval")


def column_statistics(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str = "measurement",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute count, mean, sample standard deviation and range, with one row per group and column.

    All columns are aggregated in a single pass, and only the result is unpivoted, with each column's
    name stored in ``name_col``. Supports streaming.
    """
    summary_exprs = [
        F.expr(
            f"struct('{column}' as {name_col}, count({column}) as n, count(*) - count({column}) as n_missing,"
            f" avg({column}) as mean, {deviation(column)} as deviation,"
            f" min({column}) as lowest, max({column}) as highest)"
        )
        for column in columns
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*summary_exprs).alias("summaries"))
        .select(*by, F.inline("summaries"))
    )


def scaling_statistics(
    cleaned_df: DataFrame, measurements: Sequence[str] = SCALE_MEASUREMENTS
) -> DataFrame:
    """Compute the global statistics used in preprocessing: ``measurement, n, mean, deviation``."""
    return column_statistics(cleaned_df, measurements).select(
        "measurement", "n", "mean", "deviation"
    )


def _with_scale(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Add ``_scale``, a struct of each axis's mean and standard deviation, using a scalar subquery."""
    field_exprs = [
        f"max({stat}) filter (where measurement = '{axis}') as {stat}_{axis}"
        for axis in AXES
        for stat in ("mean", "deviation")
    ]
    return df.withColumn(
        "_scale", stats_df.selectExpr(f"struct({', '.join(field_exprs)})").scalar()
    )


def center(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Subtract each axis's mean."""
    centered_axes = {axis: F.expr(f"{axis} - _scale.mean_{axis}") for axis in AXES}
    return _with_scale(df, stats_df).withColumns(centered_axes).drop("_scale")


def standardize(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Replace the axes with z-scores. An axis whose standard deviation is zero or missing becomes null."""
    z_scores = {
        axis: F.expr(
            f"try_divide({axis} - _scale.mean_{axis}, _scale.deviation_{axis})"
        )
        for axis in AXES
    }
    return _with_scale(df, stats_df).withColumns(z_scores).drop("_scale")
