import math

import numpy as np
import pytest

from kinetrace.operators import frames
from kinetrace.operators.frames import FrameSpec, split_into_frames, list_frames
from kinetrace.queries import sequences, steps
from kinetrace.schema import CHANNELS, FRAME_KEY
from tests import brute_force
from tests.support import cleaned_samples, read_pandas_table, collect_sorted_tuples

SHORT_FRAMING = FrameSpec(channels=("speed", "time_s", "speed"), length=4)


def test_frames_are_complete_and_do_not_span_segments(
    spark, any_block_size, monkeypatch
):
    segment_sizes = {"a": 3, "b": 4, "c": 13}
    rows = [
        {"filename": name, "time_s": -step}
        for name, size in segment_sizes.items()
        for step in range(size)
    ]
    samples_df = cleaned_samples(spark, rows)
    frame_rows = collect_sorted_tuples(split_into_frames(samples_df, SHORT_FRAMING))
    assert [frame[:2] for frame in frame_rows] == [
        ("b", 0),
        ("c", 0),
        ("c", 1),
        ("c", 2),
    ]
    assert frame_rows[2][3] == [[1] * 4, [-8, -7, -6, -5], [1] * 4]
    monkeypatch.setattr(frames, "FRAMES_PER_LISTING", 2)
    assert collect_sorted_tuples(list_frames(samples_df, SHORT_FRAMING)) == [
        frame[:3] for frame in frame_rows
    ]


def test_label_comes_from_first_valid_sample_with_id_tiebreaker(spark, any_block_size):
    invalid_rows = [
        {"time_s": 0, "speed": math.nan, "activity": "skate"},
        {"time_s": -math.inf},
    ]
    rows = [
        *invalid_rows,
        {"speed": 9, "activity": "run"},
        *({"speed": speed, "activity": None} for speed in range(7)),
    ]
    frame_rows = collect_sorted_tuples(
        split_into_frames(cleaned_samples(spark, rows), SHORT_FRAMING),
        "frame_index",
        "label",
        "values",
    )
    assert [(label, values[0]) for _, label, values in frame_rows] == [
        (1, [9, 0, 1, 2]),
        (1, [3, 4, 5, 6]),
    ]


def test_persisted_frames_preserve_values_and_split(spark, data_dir):
    persisted_df = sequences.persist_splits(spark, data_dir)
    expected = brute_force.build_frames(
        read_pandas_table(data_dir, "cleaned_samples"), CHANNELS
    )
    rows = persisted_df.collect()
    assert [row.cell_sum for row in rows] == pytest.approx(
        [expected[row[:2]].sum() for row in rows], rel=1e-12
    )
    assert sum(row.split == "train" for row in rows) == 3 * len(rows) // 5
    assert collect_sorted_tuples(
        persisted_df.drop("cell_sum")
    ) == collect_sorted_tuples(steps.frame_split(spark, data_dir))


def test_every_labelled_frame_is_assigned_once_per_epoch(spark, data_dir):
    assignments = sequences.assign_batches(spark, data_dir).toPandas()
    positions = assignments.pivot(
        index="epoch_no", columns=list(FRAME_KEY), values="shuffle_pos"
    )
    assert positions.index.tolist() == list(range(200))
    assert sorted(positions.columns) == collect_sorted_tuples(
        steps.frame_split(spark, data_dir), *FRAME_KEY
    )
    assert (np.sort(positions, axis=1) == np.arange(positions.shape[1])).all()
    assert not positions.duplicated().any()
