"""Data quality and profiling queries for raw samples, cleaned samples and window features."""

from pyspark.sql import DataFrame, SparkSession

from kinetrace.operators import profiles, quality
from kinetrace.plans.preparation import export_series
from kinetrace.queries.tables import table
from kinetrace.schema import FILE_KEY, WIDE_READINGS
from kinetrace.storage import scratch_path


def union_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the narrow-schema and wide-schema recordings by column name."""
    tables = {
        name: table(spark, data_dir, name)
        for name in ("sensor_samples", "labelled_samples")
    }
    return quality.union_recordings(tables).select(
        "source", "sample_id", *FILE_KEY, *WIDE_READINGS, "label"
    )


def recording_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List recordings and their name-derived labels, identifying multi-file recordings and ambiguous names."""
    return quality.recording_catalog(table(spark, data_dir, "sensor_samples"))


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the samples within each recording and flag those logged out of time order."""
    indexed_df = quality.with_row_index(table(spark, data_dir, "sensor_samples"))
    return indexed_df.select("sample_id", "recording", "row_index", "out_of_order")


def time_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (recording, time) keys, distinguishing exact duplicates from conflicting readings."""
    return quality.time_key_conflicts(table(spark, data_dir, "sensor_samples"))


def sampling_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each recording's sampling rate and gaps to validate the gap thresholds and smoothing span."""
    return quality.sampling_rate_profile(table(spark, data_dir, "sensor_samples"))


def approx_axis_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each raw measurement per activity, for choosing outlier thresholds."""
    return profiles.approx_axis_quantiles(table(spark, data_dir, "sensor_samples"))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reading counts per sensor and recording to detect stuck or missing sensors."""
    return profiles.approx_distinct_readings(table(spark, data_dir, "sensor_samples"))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop labelled samples with a missing value in any reading column that contains a zero in the same file."""
    return quality.drop_incomplete_rows(table(spark, data_dir, "labelled_samples"))


def segment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cleaned segments, numbered within each activity for use in plot names."""
    return profiles.segment_catalog(table(spark, data_dir, "cleaned_samples"))


def series_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot readings into one time series per segment and measurement, and export them for plotting."""
    return export_series(
        table(spark, data_dir, "cleaned_samples"), scratch_path(spark, "series")
    )


def duplicate_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned samples with duplicate timestamps, with overall and per-segment counts."""
    duplicates_df = quality.duplicate_rows(table(spark, data_dir, "cleaned_samples"))
    return duplicates_df.select(
        "sample_id", "filename", "time_s", "copies", "copies_in_segment"
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each window feature by folder and activity to check class separation and missing values."""
    return profiles.feature_profile(table(spark, data_dir, "feature_rows"))


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution shift between the separately scaled train and test folders."""
    return profiles.train_test_shift(table(spark, data_dir, "feature_rows"))


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag test recordings that have leaked into the training folder."""
    return profiles.train_test_overlap(table(spark, data_dir, "feature_rows"))
