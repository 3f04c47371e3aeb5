"""Streaming tables over incoming recordings. Uploads can be arbitrarily late, so no table uses a watermark."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetrace.operators.cleaning import DEFAULT_RULES, CleaningRules, assign_windows
from kinetrace.operators.features import raw_window_means, window_features
from kinetrace.operators.profiles import axis_statistics
from kinetrace.operators.segments import (
    SPAN_AGGREGATES,
    merge_spans,
    aggregate_movement_spans,
    filter_moving_samples,
    sessionize,
    with_segment_time,
)
from kinetrace.schema import AXES, FILE_KEY, READINGS, TIME_ORDER
from kinetrace.sources.lines import relative_folder, with_line_ids, with_provenance
from kinetrace.sources.recordings import parse_indexed_readings
from kinetrace.storage import checkpointed
from kinetrace.streaming.tables import KeyedTable, LiveTable


def read_line_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines from ``input_dir`` recursively, with ``folder`` relative to it. Files must arrive atomically."""
    lines = with_provenance(spark.readStream.text(input_dir, recursiveFileLookup=True))
    return lines.withColumn("folder", relative_folder(spark, input_dir))


@dataclass(frozen=True)
class SampleTable(LiveTable):
    """Typed samples parsed from ``read_line_stream``, with a row index per file."""

    def rows_to_store(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return parse_indexed_readings(with_line_ids(batch), *FILE_KEY).select(
            *FILE_KEY, "row_index", *READINGS
        )


@dataclass(frozen=True)
class AxisStatisticsTable(LiveTable):
    """Running statistics of each raw axis per activity. The state has one row per activity."""

    output_mode = "complete"
    keeps_stream_state = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        return axis_statistics(stream)

    def rows_to_store(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return batch

    def read(self) -> DataFrame:
        versions = self._versions("rows")
        return versions.read(list(versions.finished())[-1:])


@dataclass(frozen=True)
class SegmentTable(KeyedTable):
    """Segments of raw samples. New segments are merged into existing ones, so each sample is read only once."""

    rules: CleaningRules = DEFAULT_RULES

    key = ("recording",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_moving_samples(stream).select("recording", *TIME_ORDER, "speed")

    def replacements(
        self, batch: DataFrame, affected_keys: DataFrame, batch_id: int
    ) -> DataFrame:
        spans = aggregate_movement_spans(batch, self.rules.gap_s, SPAN_AGGREGATES)
        if self.has_batches():
            spans = spans.union(self.rows_of(affected_keys).select(spans.columns))
        return merge_spans(spans, self.rules.gap_s)

    def read(self) -> DataFrame:
        """Return the current segments, with their mean speed and whether they are long enough for a window."""
        return self.keyed_rows().select(
            "first_sample_id",
            "recording",
            "start_s",
            "end_s",
            "n_rows",
            F.expr("speed_sum / n_rows as avg_speed"),
            self.rules.is_long("end_s - start_s").alias("long_enough"),
        )


@dataclass(frozen=True)
class WindowTable(KeyedTable):
    """Window means of raw samples, in raw units or as model features normalized with a saved ``scale``.

    A late sample can merge two segments and shift every later window of its recording, but never
    an earlier one. Each batch therefore recomputes the affected recordings from the last window that
    ends before their earliest new sample. If uploads arrive in order, old samples are never reread
    and old windows are never rewritten.
    """

    scale: DataFrame | None = None
    rules: CleaningRules = DEFAULT_RULES

    key = ("recording",)
    touch_facts = ("min(time_s) as earliest_s", "max(time_s) as latest_s")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_moving_samples(stream).select(
            "recording", *TIME_ORDER, *AXES, "speed"
        )

    def replacements(
        self, batch: DataFrame, affected_keys: DataFrame, batch_id: int
    ) -> DataFrame:
        # A sentinel window precedes all samples, so a recording with no valid window is fully recomputed.
        anchors = affected_keys.selectExpr(
            "recording",
            "double('-inf') as last_s",
            "0L as segment",
            "-1L as window_index",
            "double(null) as segment_start",
        )
        if self.has_batches():
            anchors = anchors.union(
                self.rows_of(affected_keys)
                .filter(~self.is_outdated())
                .select(anchors.columns)
            )
        return self._windows_after(anchors, batch, batch_id)

    def is_outdated(self) -> Column:
        return self.rules.windows_in("(earliest_s - segment_start)") <= F.col(
            "window_index"
        )

    def _windows_after(
        self, anchors: DataFrame, batch: DataFrame, batch_id: int
    ) -> DataFrame:
        """Compute the windows after each recording's latest anchor, resuming from that anchor's segment."""
        latest_anchors = anchors.groupBy("recording").agg(
            F.max(F.struct(*anchors.columns[1:])).alias("anchor")
        )
        history = self.with_history(
            batch,
            "sample_id",
            checkpointed(latest_anchors),
            batch_id,
            "latest_s >= anchor.last_s",
        )
        sessionized = sessionize(
            history.filter("time_s >= anchor.last_s"), self.rules.gap_s
        ).withColumns(
            {
                "segment": F.expr("anchor.segment + segment"),
                "segment_start": F.expr(
                    "coalesce(if(segment = 0, anchor.segment_start, null), segment_start)"
                ),
            }
        )
        windowed = assign_windows(with_segment_time(sessionized), self.rules)
        windowed = windowed.filter(
            "segment > anchor.segment or window_index > anchor.window_index"
        )
        aggs = [
            F.max("time_s").alias("last_s"),
            F.max("segment_start").alias("segment_start"),
        ]
        return (
            raw_window_means(windowed, *aggs)
            if self.scale is None
            else window_features(windowed, self.scale, *aggs)
        )

    def read(self) -> DataFrame:
        return self.keyed_rows().drop("last_s", "segment_start")

    def upsert(self, samples: DataFrame, batch_id: int) -> None:
        """Upsert a batch of raw samples without a streaming query. Reapplying a batch is a no-op."""
        self.apply(self.prepare(samples), batch_id)
