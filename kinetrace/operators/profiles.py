"""Data profiling: time series for plots, value distributions, and train/test feature comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetrace.functions.names import activity_from_name, recording_from_segment_name
from kinetrace.functions.numeric import all_finite, deviation, raw_magnitude
from kinetrace.operators.groups import (
    WHOLE_GROUP,
    null_safe_left_join,
    row_count,
    total,
    with_running_aggregates,
)
from kinetrace.operators.medians import median, rank_rows
from kinetrace.operators.scaling import column_statistics
from kinetrace.operators.segments import normalize_raw_samples, null_non_finite
from kinetrace.schema import (
    ACTIVITIES,
    AXES,
    POSITION,
    SENSORS,
    SMOOTHED_AXES,
    WINDOW_FEATURES,
)
from kinetrace.storage import checkpointed

PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def segment_catalog(cleaned_df: DataFrame) -> DataFrame:
    """List segments with their row counts, numbered in filename order within each known activity."""
    segments_df = checkpointed(
        cleaned_df.groupBy("filename", "activity").agg(F.count("*").alias("n_rows"))
    )
    numbered_df = with_running_aggregates(
        segments_df, ["activity"], ["filename"], ordinal=row_count()
    )
    ordinal = F.when(F.col("activity").isin(*ACTIVITIES), F.col("ordinal"))
    return numbered_df.select(
        "filename", "activity", ordinal.alias("ordinal"), "n_rows"
    )


def series_long_format(
    cleaned_df: DataFrame, measurements: Sequence[str] = (*SMOOTHED_AXES, "speed")
) -> DataFrame:
    """Unpivot to one row per sample and ``measurement``, keeping rows with a finite time and ``reading``."""
    id_cols = ["sample_id", "filename", "activity"]
    long_df = cleaned_df.unpivot(
        [*id_cols, "time_s"], list(measurements), "measurement", "reading"
    )
    return long_df.filter(all_finite(["time_s", "reading"])).select(
        *id_cols, "measurement", "time_s", "reading"
    )


def select_moving_readings(samples_df: DataFrame) -> DataFrame:
    """Keep raw samples with a positive speed, with or without a timestamp, and add the recording's ``activity``."""
    return (
        normalize_raw_samples(samples_df)
        .filter("speed > 0")
        .withColumn("activity", activity_from_name())
    )


def axis_statistics(samples_df: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation and range of each raw axis per activity. Supports streaming."""
    return column_statistics(
        select_moving_readings(samples_df), AXES, "axis", by=["activity"]
    ).drop("n_missing")


def approx_axis_quantiles(
    samples_df: DataFrame,
    percentiles: Sequence[int] = PERCENTS,
    sketch_size: int = 8192,
) -> DataFrame:
    """Estimate raw measurement percentiles per activity with KLL sketches. The default rank error is about 0.0004."""
    ranks_expr = (
        f"array({', '.join(f'{percentile / 100}d' for percentile in percentiles)})"
    )

    def build_summary_expr(name: str) -> Column:
        quantiles_expr = f"kll_sketch_get_quantile_double(kll_sketch_agg_double({name}, {sketch_size}), {ranks_expr})"
        return F.expr(
            f"struct('{name}', count({name}), if(count({name}) > 0, {quantiles_expr}, null))"
        )

    summary_exprs = map(build_summary_expr, (*AXES, "speed", "gf_magnitude"))
    return (
        select_moving_readings(samples_df)
        .withColumn("gf_magnitude", raw_magnitude())
        .groupBy("activity")
        .agg(F.array(*summary_exprs).alias("summaries"))
        .select(
            "activity", F.inline("summaries").alias("measurement", "n", "estimates")
        )
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percentiles)), "estimates")).alias(
                "percent", "estimate"
            ),
        )
        .select("activity", "measurement", "percent", "n", "estimate")
    )


def approx_distinct_readings(samples_df: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Count complete readings per recording and sensor, and estimate their distinct count with HyperLogLog."""
    sensors = {**SENSORS, "position": POSITION}
    hash_exprs = [
        f"if({' or '.join(f'{name} is null' for name in columns)}, null, xxhash64({', '.join(columns)})) as {sensor}"
        for sensor, columns in sensors.items()
    ]
    summary_exprs = [
        F.expr(
            f"struct('{sensor}', count({sensor}), hll_sketch_estimate(hll_sketch_agg({sensor}, {lg_config_k})))"
        )
        for sensor in sensors
    ]
    return (
        normalize_raw_samples(samples_df)
        .selectExpr("recording", *hash_exprs)
        .groupBy("recording")
        .agg(F.array(*summary_exprs).alias("summaries"))
        .select(
            "recording",
            F.inline("summaries").alias("sensor", "n_readings", "n_distinct"),
        )
        .withColumn("n_distinct", F.least("n_distinct", "n_readings"))
    )


def feature_profile(windows_df: DataFrame) -> DataFrame:
    """Compute exact summary statistics for each window feature per folder and activity."""
    group_cols = ["folder", "activity"]
    keys = [*group_cols, "feature"]
    features_df = null_non_finite(windows_df, WINDOW_FEATURES)
    long_df = features_df.unpivot(
        [*group_cols, "row_id"], list(WINDOW_FEATURES), "feature", "value"
    )
    medians_df = (
        rank_rows(long_df, keys, "value", "row_id")
        .groupBy(*keys)
        .agg(median("value").alias("median"))
    )
    profile_df = null_safe_left_join(
        column_statistics(features_df, WINDOW_FEATURES, "feature", by=group_cols),
        medians_df,
        keys,
    )
    return profile_df.select(
        *keys, "n", "n_missing", "mean", "deviation", "lowest", "median", "highest"
    )


def _compute_ks_distances(features_df: DataFrame) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance between the train and test folders per feature."""
    splits = ("train", "test")
    value_counts_df = (
        features_df.unpivot("folder", list(WINDOW_FEATURES), "feature", "value")
        .filter("value is not null")
        .groupBy("feature", "value")
        .agg(*(F.count_if(F.col("folder") == split).alias(split) for split in splits))
    )
    running_totals = {f"{split}_so_far": total(split) for split in splits}
    group_totals = {
        f"{split}_in_all": total(split).over(WHOLE_GROUP) for split in splits
    }
    cdf_difference = "abs(try_divide(train_so_far, train_in_all) - try_divide(test_so_far, test_in_all))"
    cumulative_df = with_running_aggregates(
        checkpointed(value_counts_df),
        ["feature"],
        ["value"],
        **running_totals,
        **group_totals,
    )
    return cumulative_df.groupBy("feature").agg(
        F.expr(f"max({cdf_difference}) as ks_distance")
    )


def train_test_shift(windows_df: DataFrame) -> DataFrame:
    """Measure each feature's distribution shift from the train folder to the test folder."""
    features_df = null_non_finite(
        windows_df.filter("folder in ('train', 'test')"), WINDOW_FEATURES
    )

    def build_moments_expr(feature: str) -> str:
        train, test = (
            f"if(folder = '{split}', {feature}, null)" for split in ("train", "test")
        )
        return (
            f"struct('{feature}' as feature, count({train}) as n_train, count({test}) as n_test,"
            f" avg({train}) as mean_train, avg({test}) as mean_test,"
            f" try_divide(avg({test}) - avg({train}), {deviation(train)}) as shift)"
        )

    shifts_df = features_df.selectExpr(
        f"array({', '.join(map(build_moments_expr, WINDOW_FEATURES))}) as moments"
    )
    return shifts_df.select(F.inline("moments")).join(
        _compute_ks_distances(features_df), "feature", "left"
    )


def train_test_overlap(windows_df: DataFrame) -> DataFrame:
    """Detect data leakage by reporting each test recording's overlap with the train folder."""
    segments_df = windows_df.groupBy("filename").agg(
        F.expr("count_if(folder = 'test') as test"),
        F.expr("count_if(folder = 'train') as train"),
    )
    recordings_df = segments_df.groupBy(
        recording_from_segment_name().alias("recording")
    ).agg(
        F.sum("test").alias("n_test_rows"),
        F.sum("train").alias("n_train_rows"),
        F.expr("count_if(test > 0 and train > 0) as n_shared_segments"),
    )
    return recordings_df.filter("n_test_rows > 0").withColumn(
        "leaked", F.col("n_train_rows") > 0
    )
