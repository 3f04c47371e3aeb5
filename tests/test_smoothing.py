import numpy as np
import pandas as pd
import pytest
from hypothesis import settings
from kinetrace.queries import preparation
from kinetrace.queries.preparation_sql import (
    ASSIGN_WINDOWS,
    CLEAN_SAMPLES_BEFORE_SMOOTHING,
)
from kinetrace.schema import AXES, SMOOTHED_AXES
from tests import brute_force
from tests.support import assert_same_rows, run_sql


def generate_edge_case_signals(size, seed):
    """Generate nine signals, each covering a different smoothing edge case."""
    rng = np.random.default_rng(seed)
    steps = np.arange(size)
    noise = rng.normal(size=(9, size))
    return np.array(
        [
            np.sin(steps / 9) + 0.3 * noise[0],
            np.where(rng.random(size) < 0.3, np.nan, noise[1]),
            np.where((steps > size / 4) & (steps < size * 3 / 4), np.nan, noise[2]),
            np.where(steps % 97 == 0, noise[3], np.nan),
            np.full(size, np.nan),
            np.where(steps == size // 2, 50.0, 0.7),
            2.5 * steps - 3,
            10.0 * (steps > size / 3) + 0.05 * noise[7],
            rng.standard_cauchy(size),
        ]
    )


def create_segments_df(spark, signals):
    segment_pdfs = [
        pd.DataFrame(axes.T, columns=AXES).assign(
            recording="walk", segment=segment, time_s=lambda pdf: pdf.index // 2
        )
        for segment, axes in enumerate(signals)
    ]
    samples_pdf = (
        pd.concat(segment_pdfs, ignore_index=True)
        .assign(sampling_interval=0.0025)
        .reset_index(names="sample_id")
    )
    return spark.createDataFrame(samples_pdf.sample(frac=1, random_state=0)).replace(
        float("nan"), None
    )


@pytest.fixture(scope="module")
def exactly_smoothed(spark, data_dir):
    windowed_pdf = run_sql(data_dir, ASSIGN_WINDOWS).to_pandas()
    smoothed_pdf = preparation.smooth_lowess(spark, data_dir).toPandas()
    assert sorted(smoothed_pdf.sample_id) == sorted(windowed_pdf.sample_id)
    return windowed_pdf.merge(smoothed_pdf).sort_values(["segment_time", "sample_id"])


def test_lowess_span_is_derived_from_mean_sampling_interval(exactly_smoothed):
    span = int(10_000 * exactly_smoothed.sampling_interval.mean())
    for index, (_, segment_pdf) in enumerate(
        exactly_smoothed.groupby(["recording", "segment"])
    ):
        axis = AXES[index % len(AXES)]
        np.testing.assert_allclose(
            segment_pdf[f"{axis}_smoothed"],
            brute_force.lowess(segment_pdf[axis], span),
            rtol=0,
            atol=1e-7,
        )


def test_approx_smoothing_matches_exact_within_tolerance(
    spark, data_dir, exactly_smoothed
):
    approx_pdf = (
        preparation.approx_smoothing(spark, data_dir).toPandas().set_index("sample_id")
    )
    for _, segment_pdf in exactly_smoothed.set_index("sample_id").groupby(
        ["recording", "segment"]
    ):
        exact = segment_pdf[list(SMOOTHED_AXES)]
        approx = approx_pdf.loc[segment_pdf.index, list(SMOOTHED_AXES)]
        assert exact.isna().equals(approx.isna())
        rmse = np.sqrt(((exact - approx) ** 2).mean()).to_numpy()
        assert not np.any(
            rmse > 0.01 * segment_pdf[list(AXES)].std(ddof=0).to_numpy() + 1e-6
        )


def test_cleaned_samples_contain_scaled_and_smoothed_axes(
    spark, data_dir, exactly_smoothed
):
    cleaned_df = preparation.prepare_clean_samples(spark, data_dir)
    assert_same_rows(
        cleaned_df.drop(*SMOOTHED_AXES),
        run_sql(data_dir, CLEAN_SAMPLES_BEFORE_SMOOTHING),
    )
    expected = exactly_smoothed.sort_values("sample_id")[list(SMOOTHED_AXES)]
    np.testing.assert_array_equal(
        cleaned_df.orderBy("sample_id").select(*SMOOTHED_AXES).toPandas(), expected
    )
