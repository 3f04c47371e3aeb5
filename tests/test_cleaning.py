import math

import pytest
from pyspark.sql import functions as F

from kinetrace.functions import names
from kinetrace.operators import cleaning, quality
from kinetrace.operators.cleaning import CleaningRules, filter_segments, clean_samples
from kinetrace.operators.scaling import scaling_statistics, standardize
from kinetrace.operators.segments import filter_moving_samples, sessionize
from kinetrace.session import create_local_dataframe
from tests.support import (
    cleaned_samples,
    get_executed_plan,
    create_raw_samples_df,
    session_settings,
    create_df,
    collect_sorted_tuples,
)

TWO_SECOND_WINDOW_RULES = CleaningRules(window_s=2)

# (time, speed) pairs for a recording that covers every boundary condition of the two-second window rules.
BOUNDARIES = [
    *[
        (0, 0),
        (0.5, 1),
        (1, 1),
        (1.5, 2),
        (2.5, 2),
        (3, 2),
        (3.75, 4),
        (4.5, 1),
        (5, 0),
    ],
    *[(5.75, 1), (6.5, 1), (7.25, 1), (7.75, 1)],
    *[(10, 1), (10.5, 3), (11.25, 1), (12, 1), (12.5, 1)],
]


@pytest.fixture
def boundaries(spark):
    return create_raw_samples_df(
        spark,
        [{"time_s": time, "speed": speed} for time, speed in reversed(BOUNDARIES)],
    )


def test_clean_samples_handles_boundary_conditions(boundaries, any_block_size):
    cleaned_df = clean_samples(boundaries, TWO_SECOND_WINDOW_RULES)
    assert collect_sorted_tuples(
        cleaned_df,
        "time_s",
        "sampling_interval",
        "segment",
        "segment_time",
        "window_index",
    ) == [
        (1, 0.5, 0, 0.5, 0),
        (1.5, 0.5, 0, 1, 0),
        (3, 0.5, 0, 2.5, 1),
        (3.75, 0.75, 0, 3.25, 1),
        (10.5, 0.5, 2, 0.5, 0),
        (11.25, 0.75, 2, 1.25, 0),
    ]


def test_segment_of_exactly_one_window_is_too_short(boundaries, any_block_size):
    durations_df = cleaning.segment_durations(boundaries, TWO_SECOND_WINDOW_RULES)
    assert collect_sorted_tuples(
        durations_df,
        "segment",
        "start_s",
        "duration_s",
        "n_rows",
        "long_enough",
        "n_windows",
    ) == [
        (0, 0.5, 4, 7, True, 2),
        (1, 5.75, 2, 4, False, 0),
        (2, 10, 2.5, 5, True, 1),
    ]


def test_funnel_accounts_for_every_row(boundaries):
    assert collect_sorted_tuples(
        cleaning.cleaning_funnel(boundaries, TWO_SECOND_WINDOW_RULES)
    ) == [("walk", 18, 0, 2, 4, 3, 3, 6)]


@pytest.mark.parametrize("gap_s", [0.3, 0.75, 2.5])
def test_segment_durations_match_sessionized_samples_for_any_gap(
    spark, any_block_size, gap_s
):
    samples_df = create_raw_samples_df(
        spark, [{"time_s": (step * step % 1009) / 10 - 20} for step in range(150)]
    )
    expected_df = (
        sessionize(filter_moving_samples(samples_df), gap_s)
        .groupBy("segment", "segment_duration")
        .count()
    )
    durations_df = cleaning.segment_durations(samples_df, CleaningRules(gap_s=gap_s))
    assert collect_sorted_tuples(
        durations_df, "segment", "duration_s", "n_rows"
    ) == collect_sorted_tuples(expected_df)


def test_tied_timestamps_after_gap_share_segment_in_sample_id_order(
    spark, any_block_size
):
    samples_df = create_raw_samples_df(spark, [{"time_s": 0}] + [{"time_s": 5}] * 9)
    expected = [(0, 0, None), (1, 1, 5)] + [(index, 1, 0) for index in range(2, 10)]
    assert (
        collect_sorted_tuples(
            sessionize(filter_moving_samples(samples_df)),
            "sample_id",
            "segment",
            "sampling_interval",
        )
        == expected
    )


def test_moving_samples_require_finite_time_and_finite_positive_speed(spark):
    invalid_values = [None, math.nan, math.inf, -math.inf]
    rows = [
        {"time_s": 1, "speed": speed} for speed in (0.1, 0, -1, *invalid_values)
    ] + [{"time_s": time} for time in invalid_values]
    assert collect_sorted_tuples(
        filter_moving_samples(create_raw_samples_df(spark, rows)), "sample_id"
    ) == [(0,)]


def test_z_score_is_null_for_constant_or_single_value_columns(spark):
    samples_df = create_raw_samples_df(
        spark,
        [
            {"gfx": 0.1, "gfy": 2.0 * index, "gfz": 3 if index else None}
            for index in (0, 1)
        ],
    )
    constant_df = create_raw_samples_df(spark, [{"gfx": 0.1}] * 999).repartition(7)
    scaled_rows = collect_sorted_tuples(
        standardize(samples_df, scaling_statistics(samples_df, ["gfx", "gfy", "gfz"])),
        "gfy",
        "gfx",
        "gfz",
        "ax",
    )
    assert scaled_rows == [
        (pytest.approx(sign * 0.5**0.5), None, None, None) for sign in (-1, 1)
    ]
    assert scaling_statistics(constant_df, ["gfx"]).first().deviation == 0


def test_magnitude_filter_bounds_are_inclusive(spark):
    samples_df = create_raw_samples_df(
        spark,
        [{"gfx": value, "gfy": 0, "gfz": 0} for value in (5.99, 6, -8, 8.01, None)],
    )
    assert collect_sorted_tuples(
        cleaning.filter_by_magnitude(samples_df), "gf_magnitude"
    ) == [(6,), (8,)]


def test_rules_reject_non_positive_thresholds():
    with pytest.raises(ValueError, match="positive"):
        CleaningRules(window_s=0)


def test_parses_recording_and_activity_from_file_name(spark):
    cases = [
        ("", "", None, False),
        (".csv", "", None, False),
        ("Run.csv", "Run", None, False),
        ("brunch", "brunch", "run", False),
        ("café%20walk.v1.2.çsv", "café%20walk.v1.2", "walk", False),
        ("ends.", "ends", None, False),
        ("skating.run", "skating", None, False),
        ("walk_run_walk.csv", "walk_run_walk", "walk", True),
    ]
    files_df = create_local_dataframe(
        spark, [case[:1] for case in cases], "file_name string"
    )
    parsed_df = files_df.withColumn("recording", names.recording_name()).withColumns(
        {
            "activity": names.activity_from_name(),
            "ambiguous": names.has_multiple_activities(),
        }
    )
    assert collect_sorted_tuples(parsed_df) == cases


def test_recording_from_segment_name_strips_only_last_numeric_suffix(spark):
    cases = [("a_", "a_"), ("a_1_20", "a_1"), ("a_1x", "a_1x")]
    segments_df = create_local_dataframe(
        spark, [case[:1] for case in cases], "filename string"
    )
    assert (
        collect_sorted_tuples(
            segments_df.withColumn("recording", names.recording_from_segment_name())
        )
        == cases
    )


def test_zero_value_makes_column_required_only_within_same_file(spark):
    column_types = {
        "sample_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "a": "double",
        "b": "double",
    }
    rows = [
        {"a": 0, "b": 1},
        {"a": math.nan, "b": 2},
        {"a": 3},
        {"b": 2, "folder": "new"},
    ]
    labelled_df = create_df(
        spark, rows, column_types, {"folder": "train", "file_name": "x.csv"}
    )
    assert collect_sorted_tuples(
        quality.drop_incomplete_rows(labelled_df, ["a", "b"]), "sample_id"
    ) == [(0,), (2,), (3,)]
    assert collect_sorted_tuples(
        quality.drop_rows_with_zeros(labelled_df, ["a", "b"]), "sample_id"
    ) == [(1,), (2,), (3,)]


def test_positive_and_negative_zero_timestamps_are_duplicates(spark, any_block_size):
    samples_df = cleaned_samples(
        spark,
        [{"time_s": time} for time in (0.0, -0.0, math.nan) * 6] + [{"time_s": 1e-300}],
    )
    assert (
        collect_sorted_tuples(
            quality.duplicate_rows(samples_df), "copies", "copies_in_segment"
        )
        == [(12, 12)] * 12
    )


def test_duplicate_rows_broadcast_size_does_not_grow_with_segment_count(
    spark, monkeypatch
):
    column_exprs = [
        "id as sample_id",
        "string(id div 3) as filename",
        "double(id % 3 div 2) as time_s",
    ]
    samples_df = spark.range(6000).selectExpr(*column_exprs)
    original_broadcast = F.broadcast
    broadcast_dfs = []
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    with session_settings(spark, {"spark.kinetrace.blockRows": 200}):
        counts_df = (
            quality.duplicate_rows(samples_df)
            .groupBy("copies", "copies_in_segment")
            .count()
        )
        assert collect_sorted_tuples(counts_df) == [(2000, 1, 2000), (4000, 2, 4000)]
    assert 0 < max(df.count() for df in broadcast_dfs) < 50


def test_filter_segments_keeps_only_matching_keys(spark):
    rows = [
        {"file_name": name, "time_s": time}
        for name in ("walk.csv", "run.csv")
        for time in (0, 1, 5, 9)
    ]
    segment_keys = [("walk", 0), ("walk", 0), ("run", 2), ("run", 7), (None, 1)]
    keys_df = create_local_dataframe(
        spark, segment_keys, "recording string, segment bigint"
    )
    filtered_df = filter_segments(
        sessionize(filter_moving_samples(create_raw_samples_df(spark, rows))), keys_df
    )
    assert collect_sorted_tuples(filtered_df, "sample_id") == [(0,), (1,), (7,)]


def test_recordings_split_into_blocks_are_shuffled_once(spark, data_dir):
    with session_settings(spark, {"spark.kinetrace.blockRows": 1000}):
        plan = get_executed_plan(
            clean_samples(
                spark.read.parquet(f"{data_dir}/sensor_samples.parquet")
            ).select("ax", "segment")
        )
    assert plan.count("REPARTITION_BY_COL") == 1
    assert plan.count("FileScan") == plan.count("GreaterThan(speed,0.0)") == 2
    assert plan.count("ax:double") == 1


def test_cleaning_uses_one_pruned_scan_one_shuffle_and_no_python_udfs(spark, data_dir):
    cleaned_df = clean_samples(spark.read.parquet(f"{data_dir}/sensor_samples.parquet"))
    plan = get_executed_plan(
        cleaned_df.groupBy("recording", "segment", "window_index").agg(F.avg("speed"))
    )
    assert plan.count("Exchange") == plan.count("Sort ") == plan.count("FileScan") == 1
    assert "GreaterThan(speed,0.0)" in plan
    assert "latitude" not in plan
    assert "Python" not in plan
