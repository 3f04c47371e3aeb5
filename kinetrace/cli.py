"""The jobs as commands: ``python -m kinetrace <job> ...``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from kinetrace.models.settings import DEFAULT_SETTINGS
from kinetrace.operators.cleaning import DEFAULT_RULES, CleaningRules
from kinetrace.operators.quality import drop_incomplete_rows, drop_rows_with_zeros
from kinetrace.plans import (
    fine_tuning,
    labelling,
    preparation,
    sample_models,
    scoring,
    sequence_models,
    timeline,
    window_models,
)
from kinetrace.schema import ACTIVITIES
from kinetrace.session import session_builder
from kinetrace.sources.checkpoints import Checkpoints
from kinetrace.sources.lines import read_lines
from kinetrace.sources.recordings import read_recordings
from kinetrace.streaming.recordings import SampleTable, read_line_stream

log = logging.getLogger(__name__)


def _build_options(args: argparse.Namespace) -> preparation.Options:
    vocabulary = {
        word: activity or word
        for word, _, activity in (entry.partition("=") for entry in args.activities)
    }
    return preparation.Options(vocabulary, args.band, args.span, args.span_fraction)


def prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of raw recordings into window features or cleaned samples."""
    output = preparation.prepare_folder(
        spark,
        args.recordings,
        args.window,
        args.json,
        args.output,
        args.scale,
        _build_options(args),
    )
    log.info("wrote %s", output)


def save_scale(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a folder's scaling statistics, so that other folders can be prepared on the same scale."""
    samples = read_recordings(spark, args.recordings)
    kept = preparation.Options(band=args.band).usable(
        samples, CleaningRules(args.window)
    )
    preparation.save_scale(kept, args.output).show()


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set the damaged lines of raw recordings aside, and show the files that have the most."""
    files = preparation.audit_recordings(
        read_lines(spark, args.recordings), args.quarantine
    )
    files.orderBy((files.n_short + files.n_long + files.n_bad_cell).desc()).show(
        truncate=False
    )


def label(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a folder of CSV exports with a label column appended."""
    log.info(
        "labelled %d files",
        labelling.label_folder(spark, args.exports, args.output, args.label),
    )


def compare_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a forest and a perceptron on a feature folder, and predict the windows of another."""
    window_models.compare_feature_folders(spark, args.train, args.test, args.output)


def predict_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit both window models, and copy each feature file of a folder under its own name with their predictions."""
    scoring.predict_folder(spark, args.train, args.input, args.output)


def classify_samples(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a forest on labelled exports, and label the readings of new ones."""
    clean = drop_rows_with_zeros if args.drop_zeros else drop_incomplete_rows
    sample_models.classify_export_folders(
        spark, args.train, args.new, args.output, clean
    )


def classify_sequences(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn an autoencoder and a classifier from a folder of cleaned samples."""
    settings = replace(
        DEFAULT_SETTINGS, epochs=args.epochs, normalized_target=args.normalized_target
    )
    sequence_models.classify_sample_folder(
        spark, args.samples, args.output, settings, args.resumable
    )


def classify_frames(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the model that classify-sequences saved to another folder of cleaned samples."""
    frames = sequence_models.predict_with_saved(
        spark, args.model, args.samples, args.output
    )
    frames.groupBy("prediction").count().show()


def fine_tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Adapt a saved autoencoder's latent layers and a new head to the labels of a folder of cleaned samples."""
    if (
        saved := Checkpoints(spark, args.model).load(sequence_models.AUTOENCODER)
    ) is None:
        raise FileNotFoundError(f"{args.model} holds no autoencoder")
    fine_tuning.fine_tune(
        sequence_models.read_channels(spark, args.samples), saved, args.output
    )


def find_bouts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of raw recordings into timed bouts of each activity, with a saved sequence model."""
    model = sequence_models.SequenceModel.load(Checkpoints(spark, args.model))
    samples = read_recordings(spark, args.recordings)
    timeline.activity_timeline(
        samples, model, args.output, CleaningRules(args.window), _build_options(args)
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the recording files that have landed in a folder to a sample table, each exactly once."""
    writer = SampleTable(spark, args.table).follow(read_line_stream(spark, args.inbox))
    (
        writer if args.keep_watching else writer.trigger(availableNow=True)
    ).start().awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    arguments = argparse.ArgumentParser(
        prog="kinetrace", description="Prepare motion recordings and classify them."
    )
    commands = arguments.add_subparsers(required=True, metavar="job")

    def command(job, *positional: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for name in positional:
            options.add_argument(name)
        return options

    preparing = command(prepare, "recordings")
    preparing.add_argument(
        "--json",
        action="store_true",
        help="write cleaned samples instead of window features",
    )
    preparing.add_argument("--output", help="by default <recordings>-oput_<window>s")
    preparing.add_argument("--scale", help="a folder written by save-scale")
    finding = command(find_bouts, "recordings", "model", "output")
    for options in (preparing, finding):
        words = {"nargs": "+", "default": ACTIVITIES, "metavar": "WORD[=ACTIVITY]"}
        options.add_argument(
            "--activities", **words, help="what to look for in file names"
        )
        spans = options.add_mutually_exclusive_group()
        spans.add_argument("--span", type=int, help="neighbours per smoothing fit")
        spans.add_argument(
            "--span-fraction",
            type=float,
            help="the same as a share of the segment, or of 10,000 rows",
        )
    for options in (preparing, finding, command(save_scale, "recordings", "output")):
        options.add_argument(
            "--window",
            type=float,
            default=DEFAULT_RULES.window_s,
            help="window length in seconds",
        )
        options.add_argument(
            "--band",
            type=float,
            nargs=2,
            metavar=("LOW", "HIGH"),
            help="keep only these g-forces",
        )
    command(audit, "recordings", "quarantine")
    command(label, "exports", "output", "label")
    command(compare_models, "train", "test", "output")
    command(predict_files, "train", "input", "output")
    labelling_samples = command(classify_samples, "train", "new", "output")
    labelling_samples.add_argument(
        "--drop-zeros", action="store_true", help="drop every row that holds a zero"
    )
    learning = command(classify_sequences, "samples", "output")
    learning.add_argument("--epochs", type=int, default=DEFAULT_SETTINGS.epochs)
    learning.add_argument(
        "--normalized-target", action="store_true", help="reconstruct normalized frames"
    )
    learning.add_argument(
        "--resumable",
        action="store_true",
        help="save progress, and continue from any that exists",
    )
    command(classify_frames, "model", "samples", "output")
    command(fine_tune, "model", "samples", "output")
    command(ingest, "inbox", "table").add_argument(
        "--keep-watching", action="store_true", help="wait for more files"
    )
    return arguments


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kinetrace").setLevel(logging.INFO)
    args.job(session_builder().getOrCreate(), args)
