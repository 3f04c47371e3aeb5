"""Queries that run individual pipeline steps over a full table, for debugging unexpected results."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetrace.functions import names, numeric
from kinetrace.models.classifiers import with_feature_vector
from kinetrace.operators import (
    cleaning,
    features,
    frames,
    metrics,
    profiles,
    quality,
    scaling,
    segments,
    splits,
)
from kinetrace.operators.cleaning import DEFAULT_RULES
from kinetrace.plans import preparation, sample_models, window_models
from kinetrace.queries.tables import table
from kinetrace.schema import (
    AXES,
    CHANNELS,
    MAGNITUDES,
    READINGS,
    SEGMENT_KEY,
    WINDOW_FEATURES,
)
from kinetrace.sources import headed, json_samples, lines, named_files
from kinetrace.storage import checkpointed, scratch_path


def _load_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.normalize_raw_samples(table(spark, data_dir, "sensor_samples"))


def _load_sessionized_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.sessionize(
        segments.filter_moving_samples(table(spark, data_dir, "sensor_samples"))
    )


def _load_valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_samples(table(spark, data_dir, "sensor_samples"))


# Files


def scan_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived recordings to files and read each line back with its source file name."""
    archive_df = table(spark, data_dir, "recording_lines")
    output_dir = scratch_path(spark, "recordings")
    named_files.restore_files(archive_df, output_dir)
    restored_df = lines.with_line_numbers(
        lines.read_lines(spark, output_dir), ["file_name"]
    )
    restored_df = lines.unescape_line_breaks(restored_df, "line_text")
    return named_files.with_archived_names(
        restored_df.select("file_name", "line_no", "line_text"), archive_df, "line_no"
    )


def sink_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the well-formed samples from archived folders to one new JSON Lines directory and read them back."""
    output_dir = scratch_path(spark, "samples")
    json_samples.write_clean_samples(
        json_samples.parse_clean_samples(table(spark, data_dir, "archive_lines")),
        output_dir,
    )
    return json_samples.read_clean_samples(spark, output_dir).drop("sample_id")


def project_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project stored windows onto the 16-column feature file schema."""
    return segments.null_non_finite(
        table(spark, data_dir, "feature_rows"), WINDOW_FEATURES
    )[headed.FEATURE_LAYOUT]


def sink_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stored windows as feature CSV files and read them back; empty strings become null."""
    output_dir = scratch_path(spark, "features")
    headed.write_features(table(spark, data_dir, "feature_rows"), output_dir)
    return headed.read_features(spark, output_dir)[headed.FEATURE_LAYOUT]


def add_constant_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``label`` column to each export line, set to its source file's folder name."""
    return table(spark, data_dir, "export_lines").withColumn("label", F.col("folder"))


# Raw samples


def recording_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file name to its recording name."""
    return (
        _load_recordings(spark, data_dir)
        .select("file_name")
        .distinct()
        .withColumn("recording", names.recording_name())
    )


def activity_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the activity from each file name."""
    return recording_name(spark, data_dir).select(
        "file_name", names.activity_from_name().alias("activity")
    )


def raw_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the g-force magnitude of each raw sample."""
    return _load_recordings(spark, data_dir).select(
        "sample_id", numeric.raw_magnitude().alias("gf_magnitude")
    )


def filter_moving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw samples with a non-null timestamp and a positive speed."""
    return segments.filter_moving_samples(
        table(spark, data_dir, "sensor_samples")
    ).select("sample_id", "recording", *READINGS)


# Segments


def sampling_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between each moving sample and the previous one in the same recording."""
    return _load_sessionized_samples(spark, data_dir).select(
        "sample_id", "sampling_interval"
    )


def flag_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each moving sample with 1 if it follows a gap and 0 otherwise."""
    gap_flag = F.when(segments.is_gap("sampling_interval"), 1).otherwise(0)
    return _load_sessionized_samples(spark, data_dir).select(
        "sample_id", gap_flag.alias("gap")
    )


def segment_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name that identifies each segment in the prepared files."""
    durations_df = cleaning.segment_durations(table(spark, data_dir, "sensor_samples"))
    return durations_df.select(*SEGMENT_KEY, names.segment_name().alias("filename"))


def rebase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each moving sample's logged timestamp and its time since the segment start."""
    return _load_sessionized_samples(spark, data_dir).select(
        "sample_id", "time_s", "segment_time"
    )


def segment_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each moving sample's segment, measured in windows."""
    segment_windows = F.col("segment_duration") / DEFAULT_RULES.window_s
    return _load_sessionized_samples(spark, data_dir).select(
        "sample_id", segment_windows.alias("segment_windows")
    )


def filter_long_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of segments longer than one window."""
    durations_df = cleaning.segment_durations(table(spark, data_dir, "sensor_samples"))
    return durations_df.filter("long_enough").select(*SEGMENT_KEY)


def keep_listed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the moving samples to the segments returned by ``filter_long_segments``."""
    filtered_df = cleaning.filter_segments(
        _load_sessionized_samples(spark, data_dir),
        filter_long_segments(spark, data_dir),
    )
    return filtered_df.select("sample_id", *SEGMENT_KEY)


def drop_partial_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving samples, excluding each segment's trailing partial window."""
    return (
        _load_sessionized_samples(spark, data_dir)
        .filter(DEFAULT_RULES.in_whole_window())
        .select("sample_id", "segment_time")
    )


def filter_valid_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving samples whose sampling interval is non-null and below the allowed limit."""
    return sampling_interval(spark, data_dir).filter(DEFAULT_RULES.has_valid_interval())


# Features


def mean_sampling_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sampling interval of all valid samples, which determines the smoothing span."""
    return scaling.scaling_statistics(
        _load_valid_samples(spark, data_dir), ["sampling_interval"]
    ).select("n", "mean")


def step_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance covered by each valid sample, in metres."""
    return _load_valid_samples(spark, data_dir).select(
        "sample_id", numeric.step_distance().alias("distance")
    )


def center_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center each axis of the valid samples by subtracting its mean."""
    valid_df = checkpointed(
        _load_valid_samples(spark, data_dir).select("sample_id", *AXES)
    )
    return scaling.center(valid_df, scaling.scaling_statistics(valid_df, AXES))


def sensor_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the norm of each sensor's three standardized axes for the valid samples."""
    valid_df = checkpointed(
        _load_valid_samples(spark, data_dir).select(
            "sample_id", *AXES, "speed", "sampling_interval"
        )
    )
    return features.sample_features(
        valid_df, scaling.scaling_statistics(valid_df, AXES)
    ).select("sample_id", *MAGNITUDES)


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the window features for all recordings without writing them."""
    return preparation.feature_table(table(spark, data_dir, "sensor_samples"))


# Frames


def select_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cleaned samples that are valid for framing, with their 12 channels cast to 32-bit floats."""
    steps_df = frames.select_valid_steps(table(spark, data_dir, "cleaned_samples"))
    return steps_df.select("sample_id", *frames.DEFAULT_FRAMING.step_fields).toDF(
        "sample_id", *CHANNELS
    )


def group_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned segment's class code, taken from its first valid sample, and its frame count."""
    return frames.frame_counts(table(spark, data_dir, "cleaned_samples"))


def activity_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plot name, such as walk3, for each cleaned segment with a known activity."""
    catalog_df = profiles.segment_catalog(
        table(spark, data_dir, "cleaned_samples")
    ).filter("ordinal is not null")
    return catalog_df.select(
        "filename", F.concat("activity", "ordinal").alias("plot_name")
    )


def frame_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode frames to one row per element, with its indices in the channel-first matrix and flattened vector."""
    return frames.explode_frame_cells(
        frames.split_into_frames(table(spark, data_dir, "cleaned_samples"))
    )


def frame_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled frames to a 60/40 train/test split without materializing their values."""
    return frames.split_frames(
        checkpointed(frames.list_frames(table(spark, data_dir, "cleaned_samples")))
    )


# Classifiers


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stored window's activity as a class code and decode it back to the activity name."""
    encoded_df = table(spark, data_dir, "feature_rows").select(
        "row_id", names.class_code().alias("label")
    )
    return encoded_df.withColumn("activity", names.class_name("label"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each complete window's feature vector and explode it to one row per element."""
    windows_df = window_models.filter_complete_windows(
        table(spark, data_dir, "feature_rows")
    )
    elements = F.posexplode(vector_to_array(F.col("features"))).alias("place", "value")
    return with_feature_vector(windows_df, WINDOW_FEATURES).select("row_id", elements)


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly order the labelled samples using a fixed seed."""
    samples_df = table(spark, data_dir, "labelled_samples").select("sample_id")
    return splits.shuffle(
        samples_df, ["sample_id"], sample_models.SPLIT_SEED, samples_df.count()
    )


def fit_sample_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on all cleaned training samples and predict labels for new raw readings."""
    cleaned_df = quality.drop_incomplete_rows(
        table(spark, data_dir, "labelled_samples")
    )
    classifier = sample_models.fit_sample_forest(cleaned_df.filter("folder = 'train'"))
    return classifier.predict(
        cleaned_df.filter("folder = 'new'"), "label_predict"
    ).select("sample_id", "label_predict")


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the random forest's prediction to each stored test window, or null if a feature is missing."""
    train_df, test_df = (
        table(spark, data_dir, "feature_rows", folder) for folder in ("train", "test")
    )
    return window_models.fit_activity_classifier(
        window_models.METHODS["forest"], train_df
    ).predict_complete(test_df)


def predict_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's confusion matrix: test window counts by actual and predicted activity."""
    return (
        attach_predictions(spark, data_dir)
        .groupBy("activity", "prediction")
        .agg(F.count("*").alias("n_windows"))
    )


def sink_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the test windows and their predictions per model and source file, then read them back."""
    output_dir = scratch_path(spark, "predictions")
    headed.write_predictions(
        attach_predictions(spark, data_dir).withColumn("model", F.lit("forest")),
        output_dir,
    )
    return headed.read_predictions(spark, output_dir)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy over scored frames for each logged run and split."""
    scores_df = metrics.frame_scores(table(spark, data_dir, "frame_outputs"))
    return scores_df.groupBy("run_id", "split").agg(
        F.expr("avg(double(correct)) as accuracy")
    )


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cross-entropy of each logged mini-batch."""
    totals_df = metrics.batch_totals(
        metrics.frame_scores(table(spark, data_dir, "frame_outputs"))
    )
    return totals_df.selectExpr(
        "run_id",
        "epoch_no",
        "split",
        "batch_no",
        "try_divide(loss_sum, n_scored) as loss",
    )
