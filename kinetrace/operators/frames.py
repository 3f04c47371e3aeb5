"""Build frames: fixed-length sequences of consecutive samples used to train the sequence models.

A frame table has ``filename``, ``frame_index``, the class code ``label``, and ``values``, a
channel-first matrix of 32-bit floats.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetrace.functions.names import class_code
from kinetrace.functions.numeric import all_finite
from kinetrace.operators.groups import lowest, row_count, with_running_aggregates
from kinetrace.operators.splits import is_in_training
from kinetrace.schema import CHANNELS, FRAME_KEY, TIME_ORDER

TRAIN_SHARE = 0.6
SPLIT_SEED = 42
BATCH_SIZE = 8

# Frame indices are generated in chunks of this size to spread a very long segment across tasks.
FRAMES_PER_LISTING = 4096


@dataclass(frozen=True)
class FrameSpec:
    """The channel columns of a frame and its length in samples."""

    channels: Sequence[str] = CHANNELS
    length: int = 512

    @property
    def step_fields(self) -> list[str]:
        return [f"channel_{index}" for index in range(len(self.channels))]


DEFAULT_FRAMING = FrameSpec()


def select_valid_steps(
    samples_df: DataFrame,
    spec: FrameSpec = DEFAULT_FRAMING,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Keep cleaned samples whose channels are all finite, and select the frame inputs and ``carried`` columns."""
    channel_exprs = [
        f"float({name}) as {field}"
        for name, field in zip(spec.channels, spec.step_fields, strict=True)
    ]
    valid_df = samples_df.filter(all_finite(spec.channels)).withColumn(
        "label", class_code()
    )
    return valid_df.selectExpr(
        "filename", "label", *TIME_ORDER, *channel_exprs, *carried
    )


def collect_steps(
    steps_df: DataFrame, spec: FrameSpec = DEFAULT_FRAMING, facts: Sequence[Column] = ()
) -> DataFrame:
    """Collect each segment's consecutive steps into one array per frame. The last may be incomplete.

    Rows are grouped by frame, never by whole segment. The label comes from the segment's first step.
    ``facts`` are additional aggregate expressions evaluated per frame.
    """
    first_step = lowest(F.struct(*TIME_ORDER, "label"))
    numbered_df = with_running_aggregates(
        steps_df, ["filename"], TIME_ORDER, position=row_count(), first_step=first_step
    )
    return numbered_df.groupBy(
        "filename", F.expr(f"(position - 1) div {spec.length} as frame_index")
    ).agg(
        F.max("first_step.label").alias("label"),
        F.sort_array(F.collect_list(F.struct(*TIME_ORDER, *spec.step_fields))).alias(
            "steps"
        ),
        *facts,
    )


def build_complete_frames(
    collected_df: DataFrame, spec: FrameSpec = DEFAULT_FRAMING
) -> DataFrame:
    """Convert the complete arrays from ``collect_steps`` into channel-first matrices."""
    values = F.array(*(f"steps.{field}" for field in spec.step_fields))
    return collected_df.filter(F.size("steps") == spec.length).select(
        *FRAME_KEY, "label", values.alias("values")
    )


def split_into_frames(
    samples_df: DataFrame, spec: FrameSpec = DEFAULT_FRAMING
) -> DataFrame:
    """Split each cleaned segment into non-overlapping frames, dropping any incomplete final frame."""
    return build_complete_frames(
        collect_steps(select_valid_steps(samples_df, spec), spec), spec
    )


def frame_counts(samples_df: DataFrame, spec: FrameSpec = DEFAULT_FRAMING) -> DataFrame:
    """Return each segment's ``label`` and ``n_frames``, matching ``split_into_frames`` without shuffling samples."""
    return (
        select_valid_steps(samples_df, spec)
        .groupBy("filename")
        .agg(
            F.min(F.struct(*TIME_ORDER, "label"))["label"].alias("label"),
            F.expr(f"count(*) div {spec.length} as n_frames"),
        )
    )


def list_frames(samples_df: DataFrame, spec: FrameSpec = DEFAULT_FRAMING) -> DataFrame:
    """Return the frame keys and labels that ``split_into_frames`` produces, without the values."""
    chunk_starts = F.expr(f"explode(sequence(0L, n_frames - 1, {FRAMES_PER_LISTING}))")
    frame_indices = F.expr(
        f"explode(sequence(start, least(start + {FRAMES_PER_LISTING}, n_frames) - 1))"
    )
    return (
        frame_counts(samples_df, spec)
        .filter("n_frames > 0")
        .withColumn("start", chunk_starts)
        .repartition("filename", "start")
        .select("filename", frame_indices.alias("frame_index"), "label")
    )


def explode_frame_steps(
    frames_df: DataFrame,
    matrix_col: Column | str,
    channels: Sequence[str],
    *carried: str,
) -> DataFrame:
    """Explode the channel-first ``matrix_col`` into one row per ``step``, with one column per channel."""
    matrices_df = frames_df.select(*FRAME_KEY, *carried, matrix_col).toDF(
        *FRAME_KEY, *carried, "matrix"
    )
    channels_df = matrices_df.selectExpr(
        *FRAME_KEY,
        *carried,
        *(f"matrix[{i}] as {name}" for i, name in enumerate(channels)),
    )
    steps_df = channels_df.select(
        *FRAME_KEY,
        F.posexplode(F.arrays_zip(*channels)).alias("step", "cells"),
        *carried,
    )
    return steps_df.select(*FRAME_KEY, "step", *carried, "cells.*")


def explode_frame_cells(
    frames_df: DataFrame, spec: FrameSpec = DEFAULT_FRAMING
) -> DataFrame:
    """Explode frames into one row per ``value``, with its channel-major index ``cell``, ``channel`` and ``step``."""
    cells_df = frames_df.select(
        *FRAME_KEY, F.posexplode(F.flatten("values")).alias("cell", "value")
    )
    index_exprs = [
        f"int(cell div {spec.length}) as channel",
        f"cell % {spec.length} as step",
    ]
    return cells_df.selectExpr(*FRAME_KEY, "cell", *index_exprs, "value")


def split_frames(
    frames_df: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Return labelled frames with ``split`` set to train for a random ``floor(train_share * n)`` and test for the rest.

    This counts the frames eagerly, so materialize them first.
    """
    labelled_df = frames_df.filter("label is not null")
    is_train = is_in_training(labelled_df, FRAME_KEY, train_share, seed)
    return labelled_df.withColumn("split", F.when(is_train, "train").otherwise("test"))


def split_sizes(
    counts_df: DataFrame, train_share: float = TRAIN_SHARE, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute the number of frames, full batches and leftover frames per split from ``frame_counts``."""
    train_fraction = Fraction(str(train_share))
    n_train_expr = (
        f"labelled * {train_fraction.numerator} div {train_fraction.denominator}"
    )
    stack_expr = f"stack(3, 'train', {n_train_expr}, 'test', labelled - {n_train_expr}, 'unlabelled', unlabelled)"
    return (
        counts_df.selectExpr(
            "coalesce(sum(n_frames) filter (where label is not null), 0) as labelled",
            "coalesce(sum(n_frames) filter (where label is null), 0) as unlabelled",
        )
        .selectExpr(f"{stack_expr} as (split, n_frames)")
        .selectExpr(
            "*",
            f"n_frames div {batch_size} as n_batches",
            f"n_frames % {batch_size} as n_left",
        )
    )
