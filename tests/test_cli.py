"""End-to-end tests for the CLI jobs, using synthetic recordings."""

import json
import logging

import numpy as np
import pandas as pd
import pytest

from kinetrace.cli import main
from kinetrace.plans.window_models import compare_feature_folders
from kinetrace.streaming.recordings import SampleTable
from tests import brute_force

HEADER = "time,gFx,gFy,gFz,ax,ay,az,wx,wy,wz,Latitude,Longitude,Speed (m/s)"
FEATURE_HEADER = (
    "filename,avg_gFx,avg_gFy,avg_gFz,avg_ax,avg_ay,avg_az,avg_wx,avg_wy,avg_wz,"
    "avg_Speed,avg_gF_mag,avg_a_mag,avg_w_mag,avg_distance,activity"
)
SPEED_BY_ACTIVITY = {"walk": 1.0, "skate": 2.0, "run": 3.0}

pytestmark = pytest.mark.usefixtures("spark")


def run(*arguments):
    main([str(argument) for argument in arguments])


def write_recordings(folder, seed, activities=tuple(SPEED_BY_ACTIVITY)):
    """Write one 130-second, 10 Hz recording per activity. Faster activities have higher sensor variance."""
    rng = np.random.default_rng(seed)
    folder.mkdir()
    for activity in activities:
        rows = rng.normal(size=(1300, 13)) * SPEED_BY_ACTIVITY[activity]
        rows[:, 0], rows[:, 12] = (
            np.arange(1300) / 10,
            SPEED_BY_ACTIVITY[activity] + rng.random(1300) / 2,
        )
        np.savetxt(
            folder / f"{activity} {seed}.csv",
            rows,
            "%.3f",
            ",",
            header=HEADER,
            comments="",
        )
    return folder


def read_csv_folder(folder):
    return pd.concat(
        part
        for part in map(pd.read_csv, sorted(folder.rglob("part-*.csv")))
        if len(part)
    )


def test_window_workflow(tmp_path, caplog):
    train_dir = write_recordings(tmp_path / "train", 1)
    test_dir = write_recordings(tmp_path / "test", 2)
    run("prepare", train_dir)
    minute_features_pdf = read_csv_folder(tmp_path / "train-oput_60s")
    assert ",".join(minute_features_pdf.columns) == FEATURE_HEADER
    assert sorted(minute_features_pdf.filename) == sorted(
        ["run%201_0", "skate%201_0", "walk%201_0"] * 2
    )

    run("prepare", test_dir, "--window", 5, "--output", tmp_path / "train-oput_5s")
    run("prepare", f"{train_dir}/", "--window", 5)
    assert set(read_csv_folder(tmp_path / "train-oput_5s").filename) == set(
        minute_features_pdf.filename
    )
    run("save-scale", train_dir, tmp_path / "scale", "--window", 5)
    run("prepare", test_dir, "--window", 5, "--scale", tmp_path / "scale")
    (tmp_path / "test-oput_5s" / "_by hand.csv").write_text(
        'Note,prediction,x\n"wet, windy",old\n\n"a",b,c,d\n'
    )
    folders = [
        tmp_path / name for name in ("train-oput_5s", "test-oput_5s", "predictions")
    ]
    with caplog.at_level(logging.INFO, "kinetrace"):
        run("compare-models", *folders)
    run("predict-files", *folders[:2], tmp_path / "copies")
    for model in ("forest", "mlp"):
        output_dir = tmp_path / "copies" / model / "test-oput_5s"
        assert (
            output_dir / "_by hand.csv"
        ).read_text() == 'Note,prediction,x\n"wet, windy",,\na,,c\n'
        assert (
            read_csv_folder(output_dir)
            .drop(columns="prediction")
            .equals(read_csv_folder(folders[1]))
        )
        assert read_csv_folder(output_dir).eval("prediction == activity").mean() > 0.9
        predictions_pdf = read_csv_folder(tmp_path / "predictions" / f"model={model}")
        assert ",".join(predictions_pdf.columns) == f"{FEATURE_HEADER},prediction"
        assert len(predictions_pdf) == 75
        assert (predictions_pdf.prediction == predictions_pdf.activity).mean() > 0.9
        assert f"model {model}, role validation, n_labelled 23, accuracy" in caplog.text


def test_prepare_applies_activities_band_and_span_fraction_options(tmp_path):
    raw_dir = write_recordings(tmp_path / "raw", 1, ["walk"])
    run(
        "prepare",
        raw_dir,
        "--json",
        "--activities",
        "run",
        "walk=stroll",
        "--band",
        1,
        2,
        "--span-fraction",
        0.05,
    )
    cleaned_pdf = pd.concat(
        pd.read_json(part, lines=True)
        for part in (tmp_path / "raw-oput_60s").glob("*.json")
    )
    source_pdf = pd.read_csv(raw_dir / "walk 1.csv").query(
        "0 < time < 120 and 1 <= gFx**2 + gFy**2 + gFz**2 <= 4"
    )
    assert set(cleaned_pdf.activity) == {"stroll"}
    expected = brute_force.lowess(source_pdf.ax, int(0.05 * len(source_pdf)))
    np.testing.assert_allclose(
        cleaned_pdf.sort_values("time").ax_smoothed, expected, atol=1e-6
    )


def test_compare_models_requires_both_folders(tmp_path):
    with pytest.raises(SystemExit):
        run("compare-models", tmp_path)


def test_single_sample_workflow(tmp_path):
    for activity in SPEED_BY_ACTIVITY:
        run(
            "label",
            write_recordings(tmp_path / activity, 1, [activity]),
            tmp_path / "labelled",
            f"to {activity}",
        )
    unlabelled_path = write_recordings(tmp_path / "new", 2) / "skate 2.csv"
    run(
        "classify-samples",
        tmp_path / "labelled",
        unlabelled_path,
        tmp_path / "predicted",
    )
    predictions_pdf = read_csv_folder(tmp_path / "predicted")
    assert predictions_pdf.time.tolist() == [step / 10 for step in range(1300)]
    assert set(HEADER.split(",")) < set(predictions_pdf.columns)
    assert (predictions_pdf.label_predict == "to skate").mean() > 0.9
    run(
        "classify-samples",
        tmp_path / "labelled",
        unlabelled_path,
        tmp_path / "predicted",
        "--drop-zeros",
    )
    nonzero_pdf = pd.read_csv(unlabelled_path).replace(0, None).dropna()
    assert (
        read_csv_folder(tmp_path / "predicted").time.tolist()
        == nonzero_pdf.time.tolist()
    )


def test_sequence_workflow(tmp_path, caplog):
    run("prepare", write_recordings(tmp_path / "raw", 1), "--json")
    lines = [
        line
        for part in (tmp_path / "raw-oput_60s").glob("*.json")
        for line in part.read_text().splitlines()
    ]
    assert len(lines) == 3 * 1199
    assert len(json.loads(lines[0])) == 31
    assert {"time", "gFx_smoothed", "Speed", "interval", "gF_magnitude"} < json.loads(
        lines[0]
    ).keys()

    with caplog.at_level(logging.INFO, "kinetrace"):
        run(
            "classify-sequences",
            tmp_path / "raw-oput_60s",
            tmp_path / "out",
            "--epochs",
            3,
            "--resumable",
        )
    assert "3 train frames don't fill whole batches" in caplog.text
    assert "split test, n_frames 3" in caplog.text
    assert len(pd.read_parquet(tmp_path / "out" / "autoencoder_history")) == 3
    run(
        "classify-frames",
        tmp_path / "out",
        tmp_path / "raw-oput_60s",
        tmp_path / "frames",
    )
    frames_pdf = pd.read_parquet(tmp_path / "frames")
    assert len(frames_pdf) == 6
    assert (frames_pdf.filename.str[:3] == frames_pdf.prediction.str[:3]).sum() >= 3
    run("find-bouts", tmp_path / "raw", tmp_path / "out", tmp_path / "bouts")
    bouts_pdf = pd.read_parquet(tmp_path / "bouts")
    assert (
        bouts_pdf.groupby("prediction").n_frames.sum().to_dict()
        == frames_pdf.prediction.value_counts().to_dict()
    )
    summary_pdf = bouts_pdf.groupby("activity").agg(
        {"start_s": "min", "end_s": "max", "metres": "sum"}
    )
    expected_distance = (
        pd.read_csv(tmp_path / "raw" / "walk 1.csv")["Speed (m/s)"][1:1025].sum() / 10
    )
    assert summary_pdf.loc["walk"].tolist() == [
        0.1,
        102.4,
        pytest.approx(expected_distance),
    ]


def test_audit_and_ingest(spark, tmp_path):
    landing_dir = write_recordings(tmp_path / "inbox", 1, ["walk"])
    run("ingest", landing_dir, tmp_path / "table")
    (landing_dir / "cut off.csv").write_text("1,2\n")
    run("ingest", landing_dir, tmp_path / "table")
    assert SampleTable(spark, str(tmp_path / "table")).read().count() == 1302
    run("audit", landing_dir, tmp_path / "quarantine")
    assert pd.read_parquet(tmp_path / "quarantine").reason.tolist() == ["short"]
