"""DuckDB SQL for the expected contents of the live tables after all input has been processed."""

from kinetrace.queries.files_sql import SCAN_SENSOR_CSV
from kinetrace.queries.preparation_sql import TRAIN_SCALED_AXES
from kinetrace.queries.shared_sql import (
    ACTIVITY,
    WITH_PREPARATION,
    expand_template,
    norm,
)
from kinetrace.queries.training_logs_sql import EPOCH_METRICS
from kinetrace.schema import AXES, READINGS, SENSORS

STREAM_INGEST_RECORDINGS = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS row_index, {expand_template("@", READINGS)}
FROM ({SCAN_SENSOR_CSV}) JOIN recording_lines USING (line_id)
"""

STREAM_SEGMENTS = f"""{WITH_PREPARATION}
SELECT first(sample_id ORDER BY time_s, sample_id) AS first_sample_id, recording, min(time_s) AS start_s,
    max(time_s) AS end_s, count(*) AS n_rows, avg(speed) AS avg_speed, duration > 60 AS long_enough
FROM timed GROUP BY recording, segment, duration
"""

STREAM_WINDOW_FEATURES = f"""{WITH_PREPARATION}
SELECT recording, segment, window_index, {expand_template("avg(@) AS avg_@", (*AXES, "speed"))},
    {", ".join(f"avg({norm(axes)}) AS avg_{sensor}_mag" for sensor, axes in SENSORS.items())},
    avg(distance) AS avg_distance
FROM (SELECT * REPLACE ({TRAIN_SCALED_AXES}) FROM kept) GROUP BY ALL
"""

UPSERT_WINDOW_FEATURES = f"""{WITH_PREPARATION}
SELECT recording, segment, window_index, {ACTIVITY} AS activity, count(*) AS n_rows,
    {expand_template("avg(@) AS avg_@", (*AXES, "speed", "distance"))}
FROM kept GROUP BY ALL
"""

STREAM_AXIS_STATISTICS = WITH_PREPARATION + expand_template(
    f"""SELECT {ACTIVITY} AS activity, '@' AS axis, count(@) AS n, avg(@) AS mean, stddev_samp(@) AS deviation,
        min(@) AS lowest, max(@) AS highest
    FROM recordings WHERE speed > 0 GROUP BY activity""",
    AXES,
    " UNION ALL ",
)

STREAM_EPOCH_METRICS = EPOCH_METRICS
