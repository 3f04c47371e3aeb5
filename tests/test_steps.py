"""Test individual pipeline steps on tables small enough to verify by hand."""

from kinetrace.queries import steps
from tests.support import (
    cleaned_samples,
    create_raw_samples_df,
    create_text_lines_df,
    collect_sorted_tuples,
)


def test_window_features_cover_every_folder(spark, tmp_path):
    files = {"train": ("walk.csv", 1.0), "test": ("run.csv", 3.0)}
    rows = [
        {"folder": folder, "file_name": name, "speed": speed, "time_s": step / 2}
        for folder, (name, speed) in files.items()
        for step in range(130)
    ]
    create_raw_samples_df(spark, rows).write.parquet(
        f"{tmp_path}/sensor_samples.parquet"
    )
    actual = collect_sorted_tuples(
        steps.window_features(spark, str(tmp_path)),
        "filename",
        "avg_speed",
        "avg_distance",
        "activity",
    )
    assert actual == [("run_0", 3, 1.5, "run"), ("walk_0", 1, 0.5, "walk")]


def test_frame_is_flattened_in_channel_major_order(spark, tmp_path):
    rows = [{"time_s": step, "speed": -step} for step in range(600)]
    cleaned_samples(spark, rows).write.parquet(f"{tmp_path}/cleaned_samples.parquet")
    cells = collect_sorted_tuples(
        steps.frame_layout(spark, str(tmp_path)), "cell", "channel", "step", "value"
    )
    assert len(cells) == 6144
    assert [cells[index] for index in (3, 512, 6143)] == [
        (3, 0, 3, 3),
        (512, 1, 0, 1),
        (6143, 11, 511, -511),
    ]


def test_lines_are_labelled_with_folder_name(spark, tmp_path):
    create_text_lines_df(spark, {"a.csv": ["time", "1"]}, "skating").write.parquet(
        f"{tmp_path}/export_lines.parquet"
    )
    actual = collect_sorted_tuples(
        steps.add_constant_label(spark, str(tmp_path)), "line_id", "line_text", "label"
    )
    assert actual == [(0, "time", "skating"), (1, "1", "skating")]
