"""DuckDB SQL fragments shared across query definitions."""

from collections.abc import Iterable

from kinetrace.schema import AXES, CHANNELS, READINGS, SENSORS, WINDOW_FEATURES


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` once per name, replacing every ``@`` with that name, and join with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def null_non_finite_sql(relation: str, columns: Iterable[str]) -> str:
    return f"(SELECT * REPLACE ({expand_template('CASE WHEN isfinite(@) THEN @ END AS @', columns)}) FROM {relation})"


def norm(columns: Iterable[str]) -> str:
    return f"sqrt({expand_template('@ * @', columns, ' + ')})"


RECORDING = r"regexp_replace(file_name, '\.[^.]*$', '')"
ACTIVITY = "nullif(regexp_extract(recording, 'run|skate|walk'), '')"
SEGMENT_NAME = "recording || '_' || segment"
CLASS_CODE = (
    "CASE activity WHEN 'walk' THEN 0 WHEN 'run' THEN 1 WHEN 'skate' THEN 2 END"
)
FINITE_FEATURES = null_non_finite_sql("feature_rows", WINDOW_FEATURES)


def build_preparation_ctes(relation: str) -> str:
    """Build CTEs over the raw samples in ``relation``, including ``recordings``, ``timed``, ``kept`` and ``featured``."""
    return f"""
recordings AS (SELECT *, {RECORDING} AS recording FROM {null_non_finite_sql(relation, READINGS)}),
stepped AS (
    SELECT *, time_s - lag(time_s) OVER (PARTITION BY recording ORDER BY time_s, sample_id) AS sampling_interval
    FROM recordings WHERE speed > 0 AND time_s IS NOT NULL
),
segmented AS (
    SELECT *, count(CASE WHEN sampling_interval > 1 THEN 1 END)
        OVER (PARTITION BY recording ORDER BY time_s, sample_id) AS segment
    FROM stepped
),
timed AS (
    SELECT *, time_s - min(time_s) OVER whole AS segment_time,
        max(time_s) OVER whole - min(time_s) OVER whole AS duration
    FROM segmented WINDOW whole AS (PARTITION BY recording, segment)
),
kept AS (
    SELECT *, floor(segment_time / 60)::BIGINT AS window_index, {norm(SENSORS["gf"])} AS gf_magnitude,
        speed * sampling_interval AS distance
    FROM timed WHERE duration > 60 AND floor(segment_time / 60) < floor(duration / 60) AND sampling_interval < 0.9
),
scaled AS (
    SELECT * REPLACE ({expand_template("(@ - avg(@) OVER ()) / nullif(stddev_samp(@) OVER (), 0) AS @", AXES)}) FROM kept
),
featured AS (SELECT *, {", ".join(f"{norm(axes)} AS {sensor}_mag" for sensor, axes in SENSORS.items())} FROM scaled)
"""


WITH_PREPARATION = f"WITH {build_preparation_ctes('sensor_samples')}"

WITH_FRAMES = f"""
WITH usable AS (
    SELECT *, row_number() OVER in_order - 1 AS place, first_value({CLASS_CODE}) OVER in_order AS label,
        count(*) OVER (PARTITION BY filename) // 512 AS n_frames
    FROM cleaned_samples WHERE {expand_template("isfinite(@)", CHANNELS, " AND ")}
    WINDOW in_order AS (PARTITION BY filename ORDER BY time_s, sample_id)
),
steps AS (
    SELECT filename, place // 512 AS frame_index, (place % 512)::INTEGER AS step, label,
        {expand_template("@::FLOAT AS @", CHANNELS)}
    FROM usable WHERE place // 512 < n_frames
)
"""

# Parse line_text into a list of unquoted CSV fields.
CELLS = """list_transform(
    regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
    lambda cell: CASE WHEN cell LIKE '"%'
        THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(cell, '^"(?:[^"]|"")*"?', '')
        ELSE cell END
)"""


def append_cell_sql(value_expr: str) -> str:
    """Build a SQL expression that appends ``value_expr`` to ``line_text`` as a new CSV field."""
    return f"""array_to_string(list_transform(
        list_append(CASE WHEN line_text = '' THEN [] ELSE {CELLS} END, {value_expr}),
        lambda cell: CASE WHEN regexp_matches(cell, '[,"\\r\\n]')
            THEN '"' || replace(cell, '"', '""') || '"' ELSE cell END
    ), ',')"""
