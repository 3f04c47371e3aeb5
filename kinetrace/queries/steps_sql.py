"""DuckDB SQL equivalents of the individual pipeline steps."""

from kinetrace.queries.files_sql import SCAN_JSONL
from kinetrace.queries.inspection_sql import SEGMENT_CATALOG
from kinetrace.queries.preparation_sql import build_window_features_sql
from kinetrace.queries.shared_sql import (
    ACTIVITY,
    CLASS_CODE,
    FINITE_FEATURES,
    WITH_FRAMES,
    WITH_PREPARATION,
    expand_template,
)
from kinetrace.queries.training_logs_sql import WITH_DECISIONS
from kinetrace.schema import AXES, CHANNELS, MAGNITUDES, READINGS, WINDOW_MEASURES

SCAN_PROVENANCE = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no, line_text FROM recording_lines
"""
SINK_JSONL = f"SELECT * EXCLUDE (line_id) FROM ({SCAN_JSONL})"
PROJECT_OUTPUT = f"SELECT filename, {expand_template('avg_@', WINDOW_MEASURES)}, activity FROM {FINITE_FEATURES}"
SINK_FEATURE_CSV = f"""
SELECT * REPLACE (nullif(filename, '') AS filename, nullif(activity, '') AS activity) FROM ({PROJECT_OUTPUT})
"""
ADD_CONSTANT_LABEL = "SELECT *, folder AS label FROM export_lines"

RECORDING_NAME = (
    f"{WITH_PREPARATION} SELECT DISTINCT file_name, recording FROM recordings"
)
ACTIVITY_FROM_NAME = f"{WITH_PREPARATION} SELECT DISTINCT file_name, {ACTIVITY} AS activity FROM recordings"
RAW_MAGNITUDE = f"""{WITH_PREPARATION}
SELECT sample_id, sqrt(gfx * gfx + gfy * gfy + gfz * gfz) AS gf_magnitude FROM recordings
"""
FILTER_MOVING = f"{WITH_PREPARATION} SELECT sample_id, recording, {expand_template('@', READINGS)} FROM stepped"

SAMPLING_INTERVAL = (
    f"{WITH_PREPARATION} SELECT sample_id, sampling_interval FROM stepped"
)
FLAG_GAPS = f"{WITH_PREPARATION} SELECT sample_id, coalesce(sampling_interval > 1, false)::INTEGER AS gap FROM stepped"
SEGMENT_NAME = f"""{WITH_PREPARATION}
SELECT DISTINCT recording, segment, recording || '_' || segment AS filename FROM segmented
"""
REBASE_TIME = f"{WITH_PREPARATION} SELECT sample_id, time_s, segment_time FROM timed"
SEGMENT_EXTENT = (
    f"{WITH_PREPARATION} SELECT sample_id, duration / 60 AS segment_windows FROM timed"
)
FILTER_LONG_SEGMENTS = f"{WITH_PREPARATION} SELECT DISTINCT recording, segment FROM timed WHERE duration > 60"
KEEP_LISTED_SEGMENTS = f"{WITH_PREPARATION} SELECT sample_id, recording, segment FROM timed WHERE duration > 60"
DROP_PARTIAL_WINDOW = f"""{WITH_PREPARATION}
SELECT sample_id, segment_time FROM timed WHERE segment_time / 60 < floor(duration / 60)
"""
FILTER_VALID_INTERVAL = f"{SAMPLING_INTERVAL} WHERE sampling_interval < 0.9"

MEAN_SAMPLING_INTERVAL = (
    f"{WITH_PREPARATION} SELECT count(*) AS n, avg(sampling_interval) AS mean FROM kept"
)
STEP_DISTANCE = f"{WITH_PREPARATION} SELECT sample_id, distance FROM kept"
CENTER_AXES = f"{WITH_PREPARATION} SELECT sample_id, {expand_template('@ - avg(@) OVER () AS @', AXES)} FROM kept"
SENSOR_MAGNITUDES = f"{WITH_PREPARATION} SELECT sample_id, {expand_template('@', MAGNITUDES)} FROM featured"
WINDOW_FEATURES = build_window_features_sql("sensor_samples")

SELECT_CHANNELS = f"{WITH_FRAMES} SELECT sample_id, {expand_template('@::FLOAT AS @', CHANNELS)} FROM usable"
GROUP_LABEL = f"{WITH_FRAMES} SELECT DISTINCT filename, label, n_frames FROM usable"
ACTIVITY_ORDINAL = f"SELECT filename, activity || ordinal AS plot_name FROM ({SEGMENT_CATALOG}) WHERE ordinal > 0"
FRAME_LAYOUT = f"""{WITH_FRAMES}
SELECT filename, frame_index, channel * 512 + step AS cell, channel, step, value
FROM (SELECT *, unnest(range(12))::INTEGER AS channel, unnest([{expand_template("@", CHANNELS)}]) AS value FROM steps)
"""

ENCODE_LABELS = f"""
SELECT row_id, {CLASS_CODE} AS label, CASE WHEN label IS NOT NULL THEN activity END AS activity FROM feature_rows
"""
ASSEMBLE_FEATURES = f"""
SELECT row_id, unnest(range(14))::INTEGER AS place, unnest([{expand_template("avg_@", WINDOW_MEASURES)}]) AS value
FROM feature_rows WHERE {expand_template("isfinite(avg_@)", WINDOW_MEASURES, " AND ")}
"""
ACCURACY = f"{WITH_DECISIONS} SELECT run_id, split, avg(correct) AS accuracy FROM decided GROUP BY ALL"
CROSS_ENTROPY = f"""{WITH_DECISIONS}
SELECT run_id, epoch_no, split, batch_no, avg(entropy) AS loss FROM decided GROUP BY ALL
"""
