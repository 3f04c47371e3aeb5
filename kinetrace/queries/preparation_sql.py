"""DuckDB SQL equivalents of the preparation queries."""

from kinetrace.queries.files_sql import SCAN_SENSOR_CSV
from kinetrace.queries.shared_sql import (
    ACTIVITY,
    SEGMENT_NAME,
    WITH_PREPARATION,
    expand_template,
    build_preparation_ctes,
)
from kinetrace.schema import AXES, MAGNITUDES, WINDOW_MEASURES


def build_window_features_sql(relation: str) -> str:
    return f"""
WITH {build_preparation_ctes(relation)}
SELECT {SEGMENT_NAME} AS filename, window_index, {expand_template("avg(@) AS avg_@", WINDOW_MEASURES)}, {ACTIVITY} AS activity
FROM featured GROUP BY recording, segment, window_index
"""


PREPARE_WINDOW_FEATURES = build_window_features_sql("sensor_samples")

PREPARE_FEATURES_FROM_CSV = build_window_features_sql(
    f"""(SELECT * EXCLUDE (recording, activity), line_id AS sample_id
    FROM ({SCAN_SENSOR_CSV}) JOIN recording_lines USING (line_id))"""
)

CLEAN_SAMPLES_BEFORE_SMOOTHING = f"""{WITH_PREPARATION}
SELECT sample_id, {SEGMENT_NAME} AS filename, segment_time AS time_s, {expand_template("@", AXES)}, latitude, longitude, speed,
    {ACTIVITY} AS activity, sampling_interval, window_index, gf_magnitude, {expand_template("@", MAGNITUDES)}, distance
FROM featured
"""

SESSIONIZE = f"""{WITH_PREPARATION}
SELECT sample_id, recording, segment, {SEGMENT_NAME} AS filename, sampling_interval, segment_time FROM timed
"""

SEGMENT_DURATIONS = f"""{WITH_PREPARATION}
SELECT recording, segment, {ACTIVITY} AS activity, min(time_s) AS start_s, duration AS duration_s, count(*) AS n_rows,
    duration > 60 AS long_enough, CASE WHEN duration > 60 THEN floor(duration / 60) ELSE 0 END::BIGINT AS n_windows
FROM timed GROUP BY recording, segment, duration
"""

ASSIGN_WINDOWS = f"""{WITH_PREPARATION}
SELECT sample_id, recording, segment, window_index, segment_time, sampling_interval, {expand_template("@", AXES)}, speed FROM kept
"""

_CLEANING_OUTCOMES = (
    "unreadable",
    "stationary",
    "short_segment",
    "partial_window",
    "bad_interval",
    "kept",
)

CLEANING_FUNNEL = f"""{WITH_PREPARATION},
fates AS (
    SELECT recordings.recording, CASE
        WHEN recordings.time_s IS NULL OR recordings.speed IS NULL THEN 'unreadable'
        WHEN recordings.speed <= 0 THEN 'stationary'
        WHEN duration <= 60 THEN 'short_segment'
        WHEN floor(segment_time / 60) = floor(duration / 60) THEN 'partial_window'
        WHEN sampling_interval IS NULL OR sampling_interval >= 0.9 THEN 'bad_interval'
        ELSE 'kept' END AS fate
    FROM recordings LEFT JOIN timed USING (sample_id)
)
SELECT recording, count(*) AS n_rows, {expand_template("count(*) FILTER (fate = '@') AS n_@", _CLEANING_OUTCOMES)}
FROM fates GROUP BY recording
"""

FILTER_MAGNITUDE_BAND = f"""{WITH_PREPARATION}
SELECT sample_id, recording, segment, window_index, segment_time, gf_magnitude
FROM kept WHERE gf_magnitude BETWEEN 6 AND 8
"""

ACTIVITY_TOTALS = f"""{WITH_PREPARATION},
totals AS (
    SELECT {ACTIVITY} AS activity, count(DISTINCT recording) AS n_recordings,
        count(DISTINCT (recording, segment)) AS n_segments,
        count(DISTINCT (recording, segment, window_index)) AS n_windows,
        count(*) AS n_rows, sum(sampling_interval) AS seconds, sum(distance) AS metres
    FROM kept GROUP BY ALL
)
SELECT *, n_windows / sum(n_windows) OVER () AS window_share FROM totals
"""

WINDOW_LENGTH_SWEEP = f"""{WITH_PREPARATION}
SELECT window_s, {ACTIVITY} AS activity, count(DISTINCT (recording, segment)) AS n_segments,
    count(DISTINCT (recording, segment, floor(segment_time / window_s))) AS n_windows, count(*) AS n_rows
FROM (SELECT *, unnest([5, 10, 30, 60, 120]) AS window_s FROM timed)
WHERE duration > window_s AND floor(segment_time / window_s) < floor(duration / window_s) AND sampling_interval < 0.9
GROUP BY ALL
"""

SCALING_STATISTICS = WITH_PREPARATION + expand_template(
    "SELECT '@' AS measurement, count(@) AS n, avg(@) AS mean, stddev_samp(@) AS deviation FROM kept",
    (*AXES, "sampling_interval"),
    " UNION ALL ",
)

STANDARDIZE_AXES = f"""{WITH_PREPARATION}
SELECT sample_id, {expand_template("@", (*AXES, *MAGNITUDES))}, gf_magnitude, distance FROM featured
"""

TRAIN_SCALED_AXES = expand_template(
    "(@ - avg(@) FILTER (folder = 'train') OVER ()) / nullif(stddev_samp(@) FILTER (folder = 'train') OVER (), 0) AS @",
    AXES,
)

APPLY_SAVED_SCALING = (
    f"{WITH_PREPARATION} SELECT sample_id, folder, {TRAIN_SCALED_AXES} FROM kept"
)
