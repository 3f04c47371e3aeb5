"""Check approximate and randomized query results against their error bounds."""

import numpy as np
import pytest

from kinetrace.operators.profiles import approx_distinct_readings
from kinetrace.queries import inspection, training_logs
from kinetrace.schema import AXES, POSITION, SENSORS
from tests.support import (
    create_raw_samples_df,
    read_pandas_table,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def samples(data_dir):
    pdf = read_pandas_table(data_dir, "sensor_samples")
    pdf["recording"] = pdf.file_name.str.rsplit(".", n=1).str[0]
    pdf["activity"] = pdf.recording.str.extract("(run|skate|walk)")[0].fillna("none")
    return pdf.assign(gf_magnitude=np.sqrt(pdf.gfx**2 + pdf.gfy**2 + pdf.gfz**2))


def test_approx_quantiles_are_within_rank_error(spark, data_dir, samples):
    estimates = (
        inspection.approx_axis_quantiles(spark, data_dir).fillna("none").collect()
    )
    moving_by_activity = dict(list(samples[samples.speed > 0].groupby("activity")))
    assert len(estimates) == len(moving_by_activity) * (len(AXES) + 2) * 7
    for row in estimates:
        values = moving_by_activity[row.activity][row.measurement].dropna()
        assert row.n == len(values)
        assert (values < row.estimate).sum() <= (row.percent / 100 + 0.002) * row.n + 1
        assert (values <= row.estimate).sum() >= (row.percent / 100 - 0.002) * row.n - 1


def test_approx_distinct_counts_are_within_ten_percent(spark, data_dir, samples):
    estimates = inspection.approx_distinct_readings(spark, data_dir).collect()
    recordings = dict(list(samples.groupby("recording")))
    assert len(estimates) == 4 * len(recordings)
    for row in estimates:
        readings = recordings[row.recording][
            list(SENSORS.get(row.sensor, POSITION))
        ].dropna()
        assert row.n_readings == len(readings)
        assert row.n_distinct == pytest.approx(len(readings.drop_duplicates()), rel=0.1)


def test_distinct_count_is_one_for_constant_sensor_and_zero_for_missing_sensor(spark):
    df = create_raw_samples_df(
        spark,
        [{"wx": zero, "wy": 0, "wz": 0, "ax": 1, "ay": 2} for zero in (0.0, -0.0, 0.0)],
    )
    actual = collect_sorted_tuples(
        approx_distinct_readings(df), "sensor", "n_readings", "n_distinct"
    )
    assert actual == [("a", 0, 0), ("gf", 0, 0), ("position", 0, 0), ("w", 3, 1)]


def test_latent_noise_is_standard_normal_and_deterministic(spark, data_dir):
    first, second = (
        training_logs.sample_latent(spark, data_dir)
        .orderBy("output_id", "dimension")
        .toPandas()
        for _ in range(2)
    )
    assert first.equals(second)
    assert first.dimension.tolist() == [0, 1, 2, 3] * first.output_id.nunique()
    np.testing.assert_allclose(
        first.z, first.mu + first.sigma * first.noise, equal_nan=False
    )
    standard_error = len(first) ** -0.5
    assert abs(first.noise.mean()) < 5 * standard_error
    assert abs(first.noise.var() - 1) < 8 * standard_error
    assert abs(first.noise.between(-1, 1).mean() - 0.6827) < 3 * standard_error
    assert abs(first.noise.autocorr()) < 5 * standard_error
