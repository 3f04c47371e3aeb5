"""Split recordings into continuous movement segments: per sample with ``sessionize``, per segment by merging spans."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinetrace.functions.names import recording_name
from kinetrace.functions.numeric import finite_or_null, finite_test
from kinetrace.operators.groups import (
    BEFORE_ROW,
    UP_TO_ROW,
    WHOLE_GROUP,
    Blocks,
    highest,
    total,
)
from kinetrace.schema import READINGS, SEGMENT_KEY, TIME_ORDER
from kinetrace.storage import checkpointed

GAP_S = 1.0

_BOUNDARY_COLUMNS = ("_time_before", "_gaps_before", "_start_before", "_end_after")


def null_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values with null in ``columns``."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def normalize_raw_samples(samples: DataFrame) -> DataFrame:
    """Add the ``recording`` column to raw samples and replace non-finite readings with null."""
    return null_non_finite(samples, READINGS).withColumn("recording", recording_name())


def is_moving() -> Column:
    """Return a predicate matching samples with a finite time and a finite, positive speed."""
    return F.expr(f"speed > 0 and {finite_test('speed')} and {finite_test('time_s')}")


def filter_moving_samples(samples: DataFrame) -> DataFrame:
    """Apply ``normalize_raw_samples`` to the moving samples. Filtering first allows predicate pushdown."""
    return normalize_raw_samples(samples.filter(is_moving()))


def is_gap(interval_expr: str, gap_s: float = GAP_S) -> Column:
    """Return whether a time interval ends a segment; null for a recording's first row, whose interval is null."""
    return F.expr(f"{interval_expr} > {float(gap_s)}d")


def _time_bucket(gap_s: float) -> Column:
    """Return a time bucket too narrow to contain a gap. Its width is a power of two, so the division is exact."""
    return F.expr(f"rint(time_s / {2.0 ** math.floor(math.log2(gap_s))}d)").alias(
        "_slot"
    )


def _next_non_null(value: Column) -> Column:
    """Return a window function that finds the first non-null value after the current row in linear time."""
    return F.call_function("lead", value, F.lit(1), F.lit(None), F.lit(True))


def sessionize(moving_samples: DataFrame, gap_s: float = GAP_S) -> DataFrame:
    """Split each recording's moving samples into segments at time gaps longer than ``gap_s``.

    Adds ``sampling_interval`` (time since the recording's previous sample), ``segment`` (zero-based),
    ``segment_start``, ``segment_end`` and the columns from ``with_segment_time``. The rows are
    shuffled and sorted once. Long recordings are processed in blocks, each joined with boundary
    values for the segments that extend into neighbouring blocks.
    """
    blocks = Blocks.plan(moving_samples, ["recording"], TIME_ORDER)
    assigned_df = blocks.assign(moving_samples)
    block_window = blocks.within_block
    running_window = block_window.rowsBetween(*UP_TO_ROW)
    starts_segment = is_gap("time_s - _previous", gap_s)
    lagged_df = blocks.spread(assigned_df).withColumn(
        "_previous", F.lag("time_s").over(block_window)
    )
    windowed_df = lagged_df.withColumns(
        {
            "_gaps": F.count_if(starts_segment).over(running_window),
            "_start": F.max(F.when(starts_segment, F.col("time_s"))).over(
                running_window
            ),
            "_end": _next_non_null(F.when(starts_segment, F.col("_previous"))).over(
                block_window
            ),
            "_block_start": F.first("time_s").over(running_window),
            "_block_end": F.last("time_s").over(block_window.rowsBetween(*WHOLE_GROUP)),
        }
    )
    if blocks.cuts is None:
        windowed_df = windowed_df.withColumns(
            dict.fromkeys(_BOUNDARY_COLUMNS, F.lit(None))
        )
    else:
        windowed_df = blocks.attach(
            windowed_df, _compute_block_boundaries(blocks, assigned_df, gap_s)
        )
    segmented_df = windowed_df.selectExpr(
        *moving_samples.columns,
        "time_s - coalesce(_previous, _time_before) as sampling_interval",
        "_gaps + coalesce(_gaps_before, 0) as segment",
        "coalesce(_start, _start_before, _block_start) as segment_start",
        "coalesce(_end, _end_after, _block_end) as segment_end",
    )
    return with_segment_time(segmented_df)


def with_segment_time(df: DataFrame) -> DataFrame:
    """Set ``segment_time`` (time since the segment's start) and ``segment_duration``."""
    return df.withColumns(
        {
            "segment_time": F.expr("time_s - segment_start"),
            "segment_duration": F.expr("segment_end - segment_start"),
        }
    )


def _compute_block_boundaries(
    blocks: Blocks, assigned_df: DataFrame, gap_s: float
) -> DataFrame:
    """Compute each block's preceding sample time, preceding gap count, first segment start and last segment end."""
    starts_segment = is_gap("start_s - previous", gap_s)
    group_window = blocks.across_blocks
    preceding_window = group_window.rowsBetween(*BEFORE_ROW)
    running_window = group_window.rowsBetween(*UP_TO_ROW)
    block_stats = (
        blocks.of_cut_groups(assigned_df)
        .groupBy(*blocks.partition, _time_bucket(gap_s))
        .agg(F.min("time_s").alias("start_s"), F.max("time_s").alias("end_s"))
        .withColumn(
            "previous",
            F.lag("end_s").over(
                Window.partitionBy(*blocks.partition).orderBy("start_s")
            ),
        )
        .groupBy(*blocks.partition)
        .agg(
            F.min("start_s").alias("start_s"),
            F.max("end_s").alias("end_s"),
            F.count_if(starts_segment).alias("inner_gaps"),
            F.max(F.when(starts_segment, F.col("start_s"))).alias("last_inner_start"),
            F.min(F.when(starts_segment, F.col("previous"))).alias("first_inner_end"),
        )
        .withColumns(
            {
                "time_before": F.lag("end_s").over(group_window),
                "time_after": F.lead("start_s").over(group_window),
            }
        )
    )
    gap_before = is_gap("start_s - time_before", gap_s)
    gap_after = is_gap("time_after - end_s", gap_s)
    boundary_start = F.when(gap_before | F.isnull("time_before"), F.col("start_s"))
    boundary_end = F.when(gap_after | F.isnull("time_after"), F.col("end_s"))
    return block_stats.select(
        *blocks.partition,
        "time_before",
        F.count_if(gap_before).over(running_window)
        + F.sum("inner_gaps").over(preceding_window),
        F.coalesce(
            boundary_start,
            F.max(F.coalesce("last_inner_start", boundary_start)).over(
                preceding_window
            ),
        ),
        F.coalesce(
            boundary_end,
            _next_non_null(F.coalesce("first_inner_end", boundary_end)).over(
                group_window
            ),
        ),
    ).toDF(*blocks.partition, *_BOUNDARY_COLUMNS)


# Maps each span column to two SQL expressions: one that aggregates samples and one that merges spans.
_SPAN_AGGREGATE_EXPRS = {
    "start_s": ("min(time_s)", "min(start_s)"),
    "end_s": ("max(time_s)", "max(end_s)"),
    "n_rows": ("count(*)", "sum(n_rows)"),
    "speed_sum": ("sum(speed)", "sum(speed_sum)"),
    "first_sample_id": (
        "min(struct(time_s, sample_id)).sample_id",
        "min(struct(start_s, first_sample_id)).first_sample_id",
    ),
}
SPAN_AGGREGATES = tuple(_SPAN_AGGREGATE_EXPRS)
SPAN_EXTENT = SPAN_AGGREGATES[:3]


def aggregate_movement_spans(
    moving_samples: DataFrame,
    gap_s: float = GAP_S,
    agg_names: Sequence[str] = SPAN_EXTENT,
) -> DataFrame:
    """Pre-aggregate moving samples into short, gap-free spans to avoid sorting individual samples."""
    aggregates = [
        F.expr(f"{_SPAN_AGGREGATE_EXPRS[name][0]} as {name}") for name in agg_names
    ]
    return (
        moving_samples.groupBy("recording", _time_bucket(gap_s))
        .agg(*aggregates)
        .drop("_slot")
    )


def merge_spans(spans: DataFrame, gap_s: float = GAP_S) -> DataFrame:
    """Merge spans that overlap or are at most ``gap_s`` apart into numbered segments.

    A segment is itself a span, so existing segments can be merged incrementally with spans from later uploads.
    """
    spans = checkpointed(spans)
    agg_names = [name for name in SPAN_AGGREGATES if name in spans.columns]
    order_cols = [name for name in ("start_s", "first_sample_id") if name in agg_names]
    blocks = Blocks.plan(spans, ["recording"], order_cols)
    spans_with_max_end = blocks.accumulate(
        blocks.assign(spans), reach=highest("end_s").over(BEFORE_ROW)
    )
    starts_segment = F.when(is_gap("start_s - reach", gap_s), 1).otherwise(0)
    return (
        blocks.accumulate(spans_with_max_end, segment=total(starts_segment))
        .groupBy(*SEGMENT_KEY)
        .agg(
            *(
                F.expr(f"{_SPAN_AGGREGATE_EXPRS[name][1]} as {name}")
                for name in agg_names
            )
        )
    )
