"""Activity recognition: convert raw recordings into timed bouts of walking, running and skating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetrace.functions.names import lookup_activity, recording_from_segment_name
from kinetrace.operators.cleaning import DEFAULT_RULES, CleaningRules
from kinetrace.operators.frames import (
    collect_steps,
    select_valid_steps,
    build_complete_frames,
)
from kinetrace.operators.groups import BEFORE_ROW, Blocks, highest, total
from kinetrace.plans.preparation import DEFAULT_OPTIONS, Options, traceable_samples
from kinetrace.plans.sequence_models import SequenceModel
from kinetrace.schema import FRAME_KEY, PROBABILITIES
from kinetrace.sources.outputs import check_replaceable, write_table
from kinetrace.storage import checkpointed, materialize_to_parquet


def activity_timeline(
    samples: DataFrame,
    model: SequenceModel,
    output_folder: str,
    rules: CleaningRules = DEFAULT_RULES,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Detect bouts in raw samples and overwrite ``output_folder``. Preprocessing should match that used in training."""
    check_replaceable(samples.sparkSession, output_folder)
    steps = select_valid_steps(
        traceable_samples(samples, rules, None, options),
        carried=["logged_s", "distance"],
    )
    frame_aggs = [
        F.min("logged_s").alias("start_s"),
        F.max("logged_s").alias("end_s"),
        F.sum("distance").alias("metres"),
    ]
    grouped_steps = materialize_to_parquet(
        collect_steps(materialize_to_parquet(steps, "steps"), facts=frame_aggs),
        "frames",
    )
    frames = model.classify(build_complete_frames(grouped_steps)).join(
        grouped_steps.drop("steps", "label"), list(FRAME_KEY)
    )
    bouts = merge_bouts(frames)
    activity = lookup_activity(options.vocabulary).alias("activity")
    return write_table(
        bouts.select(*bouts.columns[:3], activity, *bouts.columns[3:]), output_folder
    )


def merge_bouts(frames: DataFrame) -> DataFrame:
    """Merge a segment's consecutive frames with the same prediction into bouts, numbered per recording."""
    segment = F.substring_index("filename", "_", -1).cast("bigint")
    frames = checkpointed(
        frames.withColumns(
            {"recording": recording_from_segment_name(), "segment": segment}
        )
    )
    blocks = Blocks.plan(frames, ["recording"], ["segment", "frame_index"])
    previous = highest(F.struct(*blocks.order, "prediction")).over(BEFORE_ROW)
    starts_bout = F.expr(
        "if(segment != previous.segment or prediction != previous.prediction, 1, 0)"
    )
    indexed_frames = blocks.accumulate(
        blocks.accumulate(blocks.assign(frames), previous=previous),
        bout_index=total(starts_bout),
    )
    return indexed_frames.groupBy(
        "recording", "bout_index", "segment", "prediction"
    ).agg(
        F.count("*").alias("n_frames"),
        F.min("start_s").alias("start_s"),
        F.max("end_s").alias("end_s"),
        F.sum("metres").alias("metres"),
        F.avg(F.greatest(*PROBABILITIES)).alias("confidence"),
    )
