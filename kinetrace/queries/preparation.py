"""Preparation queries for raw samples: sessionization, windowing, scaling, smoothing and output tables."""

from pyspark.sql import DataFrame, SparkSession

from kinetrace.functions.names import segment_name
from kinetrace.operators import cleaning, features, scaling, segments, smoothing
from kinetrace.plans import preparation
from kinetrace.queries.tables import table
from kinetrace.schema import AXES, MAGNITUDES, SEGMENT_KEY, SMOOTHED_AXES, WINDOW_KEY
from kinetrace.sources.recordings import parse_raw_samples
from kinetrace.storage import checkpointed, scratch_path


def _load_valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_samples(table(spark, data_dir, "sensor_samples"))


def prepare_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled row of 14 motion features per complete minute of movement and write the rows as CSV."""
    return preparation.prepare_samples(
        table(spark, data_dir, "sensor_samples"), scratch_path(spark, "features")
    )


def prepare_clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth and standardize the valid samples and write them as gzipped JSON Lines."""
    samples_df = table(spark, data_dir, "sensor_samples")
    options = preparation.Options(compressed=True)
    return preparation.prepare_samples(
        samples_df, scratch_path(spark, "samples"), as_json=True, options=options
    )


def prepare_features_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build window features from raw recording lines, tolerating malformed input, and write them as CSV."""
    samples_df = parse_raw_samples(table(spark, data_dir, "recording_lines"))
    return preparation.prepare_samples(samples_df, scratch_path(spark, "features"))


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each moving sample to a segment of continuous movement, with its time since the segment start."""
    sessionized_df = segments.sessionize(
        segments.filter_moving_samples(table(spark, data_dir, "sensor_samples"))
    )
    return sessionized_df.select(
        "sample_id",
        *SEGMENT_KEY,
        segment_name().alias("filename"),
        "sampling_interval",
        "segment_time"
    )


def segment_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's duration and whether it is long enough to yield complete windows."""
    return cleaning.segment_durations(table(spark, data_dir, "sensor_samples"))


def assign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled valid samples in complete one-minute windows, with their window indices."""
    return _load_valid_samples(spark, data_dir).select(
        "sample_id", *WINDOW_KEY, "segment_time", "sampling_interval", *AXES, "speed"
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule and the rows retained, per recording."""
    return cleaning.cleaning_funnel(table(spark, data_dir, "sensor_samples"))


def filter_magnitude_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid samples with a raw g-force magnitude between 6 and 8 g."""
    in_range_df = cleaning.filter_by_magnitude(_load_valid_samples(spark, data_dir))
    return in_range_df.select("sample_id", *WINDOW_KEY, "segment_time", "gf_magnitude")


def activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the valid data per activity: recordings, windows, duration, distance and class balance."""
    return cleaning.activity_totals(_load_valid_samples(spark, data_dir))


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows and samples retained per activity for window lengths from 5 to 120 seconds."""
    return cleaning.window_length_sweep(table(spark, data_dir, "sensor_samples"))


def scaling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each axis and the sampling interval, and save them for reuse."""
    return preparation.save_scale(
        _load_valid_samples(spark, data_dir), scratch_path(spark, "scale")
    )


def standardize_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores, sensor magnitudes and step distance for the valid samples, without smoothing."""
    valid_df = checkpointed(
        _load_valid_samples(spark, data_dir).select(
            "sample_id", *AXES, "speed", "sampling_interval"
        )
    )
    scaled_df = features.sample_features(
        valid_df, scaling.scaling_statistics(valid_df, AXES)
    )
    return scaled_df.select("sample_id", *AXES, *MAGNITUDES, "gf_magnitude", "distance")


def apply_saved_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all valid samples using scaling statistics saved from the training folder."""
    valid_df = checkpointed(
        _load_valid_samples(spark, data_dir).select("sample_id", "folder", *AXES)
    )
    train_stats_df = preparation.save_scale(
        valid_df.filter("folder = 'train'"), scratch_path(spark, "scale"), AXES
    )
    return scaling.standardize(valid_df, train_stats_df)


def smooth_lowess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each raw axis per cleaned segment using LOWESS (robust local linear regression)."""
    valid_df = checkpointed(
        _load_valid_samples(spark, data_dir).select(*smoothing.SMOOTHING_INPUTS)
    )
    return smoothing.smooth_axes(valid_df).select("sample_id", *SMOOTHED_AXES)


def approx_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a faster approximation of ``smooth_lowess``, accurate to 1% of each axis's standard deviation."""
    valid_df = checkpointed(
        _load_valid_samples(spark, data_dir).select(*smoothing.SMOOTHING_INPUTS)
    )
    return smoothing.smooth_axes(valid_df, approximate=True).select(
        "sample_id", *SEGMENT_KEY, *SMOOTHED_AXES
    )
