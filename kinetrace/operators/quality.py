"""Data quality checks on raw and cleaned samples: names, ordering, duplicate timestamps, sampling rates and nulls."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetrace.functions.names import activity_from_name, has_multiple_activities
from kinetrace.functions.numeric import all_finite
from kinetrace.operators.cleaning import DEFAULT_RULES, CleaningRules
from kinetrace.operators.groups import (
    BEFORE_ROW,
    WHOLE_GROUP,
    highest,
    row_count,
    with_group_aggregates,
    with_running_aggregates,
)
from kinetrace.operators.medians import median, rank_tallies
from kinetrace.operators.segments import (
    normalize_raw_samples,
    is_moving,
    filter_moving_samples,
    null_non_finite,
    sessionize,
)
from kinetrace.schema import FILE_KEY, READINGS, WIDE_READINGS


def union_recordings(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union sample tables with different schemas by column name, tagging each with its key as ``source``."""
    tagged_dfs = [
        df.select(F.lit(source).alias("source"), "*")
        for source, df in dfs_by_source.items()
    ]
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return null_non_finite(
        unioned_df, [name for name, dtype in unioned_df.dtypes if dtype == "double"]
    )


def recording_catalog(samples_df: DataFrame) -> DataFrame:
    """Summarize recordings, showing names that span multiple files or match zero or multiple activities."""
    files_df = (
        normalize_raw_samples(samples_df)
        .groupBy("recording", *FILE_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_moving()).alias("n_moving"),
            F.min("time_s").alias("first_s"),
            F.max("time_s").alias("last_s"),
        )
    )
    group_cols = [
        "recording",
        activity_from_name().alias("activity"),
        has_multiple_activities().alias("ambiguous"),
    ]
    return files_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_moving").alias("n_moving"),
        F.min("first_s").alias("first_s"),
        F.max("last_s").alias("last_s"),
    )


def with_row_index(samples_df: DataFrame) -> DataFrame:
    """Number each recording's rows in logged order, and flag rows with out-of-order timestamps."""
    prev_max_time = highest("time_s").over(BEFORE_ROW)
    numbered_df = with_running_aggregates(
        normalize_raw_samples(samples_df),
        ["recording"],
        ["sample_id"],
        row_index=row_count(),
        _latest=prev_max_time,
    )
    return numbered_df.withColumn(
        "out_of_order", F.expr("coalesce(time_s < _latest, false)")
    ).drop("_latest")


def time_key_conflicts(samples_df: DataFrame) -> DataFrame:
    """Find duplicate timestamps within each recording. ``n_versions`` above 1 means that their readings conflict."""
    versions_df = (
        normalize_raw_samples(samples_df)
        .filter("time_s is not null")
        .groupBy("recording", *READINGS)
        .agg(F.min("sample_id").alias("sample_id"), F.count("*").alias("copies"))
    )
    return (
        versions_df.groupBy("recording", "time_s")
        .agg(
            F.min("sample_id").alias("first_sample_id"),
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
        )
        .filter("n_rows > 1")
        .select("first_sample_id", "recording", "time_s", "n_rows", "n_versions")
    )


def duplicate_rows(cleaned_df: DataFrame, column: str = "time_s") -> DataFrame:
    """Return all rows with a duplicated finite value in ``column``, with its overall and per-segment counts."""
    finite_df = cleaned_df.filter(all_finite([column]))
    group_size = row_count().over(WHOLE_GROUP)
    counted_df = with_running_aggregates(
        finite_df, [column, "filename"], ["sample_id"], copies_in_segment=group_size
    )
    return with_running_aggregates(
        counted_df, [column], ["sample_id"], copies=group_size
    ).filter("copies > 1")


def sampling_rate_profile(
    samples_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the intervals between moving samples per recording, counting zero intervals, stalls and gaps."""
    intervals_df = sessionize(
        filter_moving_samples(samples_df), rules.gap_s
    ).withColumnRenamed("sampling_interval", "dt")
    dt = F.col("dt")
    conditions = {
        "n_zero": dt == 0,
        "n_slow": dt.between(rules.stall_s, rules.gap_s),
        "n_gaps": dt > rules.gap_s,
    }
    profile_df = (
        rank_tallies(intervals_df, ["recording"], "dt")
        .groupBy("recording")
        .agg(
            F.sum("tally").alias("n_steps"),
            F.expr("sum(dt * tally) / sum(tally) as mean_dt"),
            median("dt").alias("median_dt"),
            F.max("dt").alias("max_dt"),
            *(
                F.sum(F.when(condition, F.col("tally")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    return profile_df.withColumn("rate_hz", F.expr("try_divide(1, median_dt)"))


def drop_incomplete_rows(
    labelled: DataFrame, columns: Sequence[str] = WIDE_READINGS
) -> DataFrame:
    """Drop rows missing a required value. A column is required in a file if it contains a zero in that file."""
    normalized_df = null_non_finite(labelled, columns)
    required_flags = {
        f"_needs_{name}": highest(F.expr(f"{name} <=> 0")) for name in columns
    }
    is_complete = " and ".join(
        f"({name} is not null or not _needs_{name})" for name in columns
    )
    return (
        with_group_aggregates(normalized_df, FILE_KEY, "sample_id", required_flags)
        .filter(is_complete)
        .select(*labelled.columns)
    )


def drop_rows_with_zeros(
    labelled: DataFrame, columns: Sequence[str] = WIDE_READINGS
) -> DataFrame:
    """Drop rows with a zero in any of ``columns``. A stricter alternative for loggers that write 0 for "no reading"."""
    return null_non_finite(labelled, columns).filter(
        " and ".join(f"not {name} <=> 0" for name in columns)
    )
