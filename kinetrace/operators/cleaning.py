"""Data cleaning rules for samples, and reports on the rows they keep and drop."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinetrace.functions.names import activity_from_name
from kinetrace.functions.numeric import raw_magnitude, step_distance
from kinetrace.operators.groups import join_lookup
from kinetrace.operators.segments import (
    GAP_S,
    normalize_raw_samples,
    merge_spans,
    aggregate_movement_spans,
    filter_moving_samples,
    sessionize,
)
from kinetrace.schema import SEGMENT_KEY, WINDOW_KEY
from kinetrace.storage import checkpointed


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning thresholds, all in seconds.

    ``window_s`` is both the window length and the duration that a segment must exceed. A gap longer than
    ``gap_s`` starts a new segment. A sample that follows a gap of ``stall_s`` or more is dropped.
    """

    window_s: float = 60
    gap_s: float = GAP_S
    stall_s: float = 0.9

    def __post_init__(self) -> None:
        if min(self.window_s, self.gap_s, self.stall_s) <= 0:
            raise ValueError(f"all thresholds must be positive: {self}")

    def windows_in(self, seconds_col: str) -> Column:
        """Return the number of complete windows in a duration, or the window index of a time offset."""
        return F.expr(f"floor({seconds_col} / {float(self.window_s)}d)")

    def is_long(self, duration_col: str = "segment_duration") -> Column:
        return F.expr(duration_col) > self.window_s

    def in_whole_window(self) -> Column:
        return self.windows_in("segment_time") < self.windows_in("segment_duration")

    def has_valid_interval(self) -> Column:
        return F.col("sampling_interval") < self.stall_s

    def keeps(self) -> Column:
        """Return a predicate that is true for sessionized samples that pass all three rules."""
        return self.is_long() & self.in_whole_window() & self.has_valid_interval()


DEFAULT_RULES = CleaningRules()


def assign_windows(
    sessionized_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Filter sessionized samples by the cleaning rules and add ``window_index``. Values stay in raw units."""
    return sessionized_df.filter(rules.keeps()).withColumn(
        "window_index", rules.windows_in("segment_time")
    )


def clean_samples(
    samples_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Filter raw samples to the moving ones, sessionize them and apply ``assign_windows``."""
    return assign_windows(
        sessionize(filter_moving_samples(samples_df), rules.gap_s), rules
    )


def filter_segments(sessionized_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join samples to ``keys_df`` on ``recording`` and ``segment``. Duplicate keys are allowed."""
    distinct_keys_df = checkpointed(keys_df.select(*SEGMENT_KEY).dropna().distinct())
    return join_lookup(
        sessionized_df, distinct_keys_df, SEGMENT_KEY, "sample_id", "semi"
    ).select(sessionized_df.columns)


def filter_by_magnitude(
    cleaned_df: DataFrame, lower_bound: float = 6, upper_bound: float = 8
) -> DataFrame:
    """Keep samples whose raw ``gf_magnitude`` is within the inclusive bounds. This outlier filter is optional."""
    return cleaned_df.withColumn("gf_magnitude", raw_magnitude()).filter(
        F.col("gf_magnitude").between(lower_bound, upper_bound)
    )


def segment_durations(
    samples_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the start, duration and complete window count of every segment, including short ones."""
    segments_df = merge_spans(
        aggregate_movement_spans(filter_moving_samples(samples_df), rules.gap_s),
        rules.gap_s,
    )
    is_long_enough = rules.is_long("duration_s")
    return segments_df.withColumn("duration_s", F.expr("end_s - start_s")).select(
        *SEGMENT_KEY,
        activity_from_name().alias("activity"),
        "start_s",
        "duration_s",
        "n_rows",
        is_long_enough.alias("long_enough"),
        F.when(is_long_enough, rules.windows_in("duration_s"))
        .otherwise(0)
        .alias("n_windows"),
    )


def cleaning_funnel(
    samples_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count, per recording, the rows dropped by each rule in the order applied and the rows kept."""
    statuses = (
        "unreadable",
        "stationary",
        "short_segment",
        "partial_window",
        "bad_interval",
        "kept",
    )
    status_codes = {name: code for code, name in enumerate(statuses)}
    prefilter_status = F.when(
        F.expr("time_s is null or speed is null"), status_codes["unreadable"]
    ).when(F.col("speed") <= 0, status_codes["stationary"])
    sessionized_status = (
        F.when(~rules.is_long(), status_codes["short_segment"])
        .when(~rules.in_whole_window(), status_codes["partial_window"])
        .when(rules.has_valid_interval(), status_codes["kept"])
        .otherwise(status_codes["bad_interval"])
    )
    excluded_df = (
        normalize_raw_samples(samples_df)
        .select("recording", prefilter_status.alias("fate"))
        .dropna(subset="fate")
    )
    moving_df = sessionize(filter_moving_samples(samples_df), rules.gap_s).select(
        "recording", sessionized_status.alias("fate")
    )
    count_exprs = [
        F.expr(f"count_if(fate = {code}) as n_{name}")
        for name, code in status_codes.items()
    ]
    return (
        excluded_df.union(moving_df)
        .groupBy("recording")
        .agg(F.count("*").alias("n_rows"), *count_exprs)
    )


def _roll_up(
    counts_df: DataFrame,
    keys: Sequence[Column | str],
    count_alias: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Roll up to ``keys``, counting rows as ``count_alias`` and summing ``sum_cols``. Cheaper than distinct counts."""
    return counts_df.groupBy(*keys).agg(
        F.count("*").alias(count_alias), *(F.sum(name).alias(name) for name in sum_cols)
    )


def activity_totals(cleaned_df: DataFrame) -> DataFrame:
    """Return totals of the cleaned data per activity, with each activity's share of all windows."""
    sum_cols = ["n_rows", "seconds", "metres"]
    windows_df = cleaned_df.groupBy(*WINDOW_KEY).agg(
        F.count("*").alias("n_rows"),
        F.sum("sampling_interval").alias("seconds"),
        F.sum(step_distance()).alias("metres"),
    )
    segments_df = _roll_up(windows_df, SEGMENT_KEY, "n_windows", sum_cols)
    recordings_df = _roll_up(
        segments_df, ["recording"], "n_segments", ["n_windows", *sum_cols]
    )
    activity = activity_from_name().alias("activity")
    activities_df = _roll_up(
        recordings_df,
        [activity],
        "n_recordings",
        ["n_segments", "n_windows", *sum_cols],
    )
    global_window = (
        Window.partitionBy()
    )  # Safe to leave unpartitioned: there are at most four rows.
    return activities_df.withColumn(
        "window_share", F.col("n_windows") / F.sum("n_windows").over(global_window)
    )


def window_length_sweep(
    samples_df: DataFrame,
    lengths_s: Sequence[int] = (5, 10, 30, 60, 120),
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the segments, windows and samples that each window length would retain per activity.

    Samples are sessionized once and aggregated once, grouped by their window indices for all lengths.
    """
    rule_variants = {
        f"window_{length}": replace(rules, window_s=length) for length in lengths_s
    }
    window_indices = {
        name: F.when(rule.keeps(), rule.windows_in("segment_time"))
        for name, rule in rule_variants.items()
    }
    stack_args = ", ".join(
        f"{rule.window_s}, {name}" for name, rule in rule_variants.items()
    )
    windows_df = (
        sessionize(filter_moving_samples(samples_df), rules.gap_s)
        .withColumns(window_indices)
        .groupBy(*SEGMENT_KEY, *window_indices)
        .count()
        .selectExpr(
            *SEGMENT_KEY,
            "count",
            f"stack({len(rule_variants)}, {stack_args}) as (window_s, window_index)",
        )
        .dropna(subset="window_index")
        .groupBy("window_s", *WINDOW_KEY)
        .agg(F.sum("count").alias("n_rows"))
    )
    segments_df = _roll_up(
        windows_df, ["window_s", *SEGMENT_KEY], "n_windows", ["n_rows"]
    )
    activity = activity_from_name().alias("activity")
    return _roll_up(
        segments_df, ["window_s", activity], "n_segments", ["n_windows", "n_rows"]
    )
