"""DuckDB SQL equivalents of the inspection queries."""

from kinetrace.queries.shared_sql import (
    ACTIVITY,
    FINITE_FEATURES,
    WITH_PREPARATION,
    expand_template,
    null_non_finite_sql,
)
from kinetrace.schema import (
    ACTIVITIES,
    READINGS,
    SMOOTHED_AXES,
    WIDE_READINGS,
    WINDOW_FEATURES,
)

_COMBINED_SAMPLES = """(
    SELECT 'sensor_samples' AS source, * FROM sensor_samples
    UNION ALL BY NAME SELECT 'labelled_samples' AS source, * FROM labelled_samples
)"""

UNION_RECORDINGS = f"""
SELECT source, sample_id, folder, file_name, {expand_template("@", WIDE_READINGS)}, label
FROM {null_non_finite_sql(_COMBINED_SAMPLES, WIDE_READINGS)}
"""

RECORDING_CATALOG = f"""{WITH_PREPARATION}
SELECT recording, {ACTIVITY} AS activity,
    {expand_template("contains(recording, '@')::INTEGER", ACTIVITIES, " + ")} > 1 AS ambiguous,
    count(DISTINCT (folder, file_name)) AS n_files, count(*) AS n_rows,
    count(time_s) FILTER (speed > 0) AS n_moving, min(time_s) AS first_s, max(time_s) AS last_s
FROM recordings GROUP BY recording
"""

ROW_INDEX = f"""{WITH_PREPARATION}
SELECT sample_id, recording, row_number() OVER as_logged AS row_index,
    coalesce(time_s < max(time_s) OVER as_logged, false) AS out_of_order
FROM recordings WINDOW as_logged AS (PARTITION BY recording ORDER BY sample_id)
"""

TIME_KEY_CONFLICTS = f"""{WITH_PREPARATION}
SELECT min(sample_id) AS first_sample_id, recording, time_s, count(*) AS n_rows,
    count(DISTINCT ({expand_template("@", READINGS)})) AS n_versions
FROM recordings WHERE time_s IS NOT NULL GROUP BY recording, time_s HAVING count(*) > 1
"""

SAMPLING_RATE_PROFILE = f"""{WITH_PREPARATION}
SELECT recording, count(*) AS n_steps, avg(dt) AS mean_dt, median(dt) AS median_dt, max(dt) AS max_dt,
    count(*) FILTER (dt = 0) AS n_zero, count(*) FILTER (dt BETWEEN 0.9 AND 1) AS n_slow,
    count(*) FILTER (dt > 1) AS n_gaps, 1 / nullif(median(dt), 0) AS rate_hz
FROM (SELECT recording, sampling_interval AS dt FROM stepped) WHERE dt IS NOT NULL GROUP BY recording
"""

DROP_INCOMPLETE_ROWS = f"""
SELECT * FROM {null_non_finite_sql("labelled_samples", WIDE_READINGS)}
WINDOW file AS (PARTITION BY folder, file_name)
QUALIFY {expand_template("(@ IS NOT NULL OR count(CASE WHEN @ = 0 THEN 1 END) OVER file = 0)", WIDE_READINGS, " AND ")}
"""

SEGMENT_CATALOG = """
SELECT filename, activity,
    CASE WHEN activity IN ('walk', 'run', 'skate')
        THEN row_number() OVER (PARTITION BY activity ORDER BY filename) END AS ordinal,
    count(*) AS n_rows
FROM cleaned_samples GROUP BY filename, activity
"""

SERIES_LONG_FORMAT = expand_template(
    """SELECT sample_id, filename, activity, '@' AS measurement, time_s, @ AS reading
    FROM cleaned_samples WHERE isfinite(time_s) AND isfinite(@)""",
    (*SMOOTHED_AXES, "speed"),
    " UNION ALL ",
)

DUPLICATE_TIME_ROWS = """
SELECT sample_id, filename, time_s, count(*) OVER (PARTITION BY time_s) AS copies,
    count(*) OVER (PARTITION BY time_s, filename) AS copies_in_segment
FROM cleaned_samples WHERE isfinite(time_s) QUALIFY copies > 1
"""

_FEATURE_VALUES = f"""(
    SELECT folder, activity, unnest([{expand_template("'@'", WINDOW_FEATURES)}]) AS feature,
        unnest([{expand_template("@", WINDOW_FEATURES)}]) AS x
    FROM {FINITE_FEATURES}
)"""

FEATURE_PROFILE = f"""
SELECT folder, activity, feature, count(x) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean,
    stddev_samp(x) AS deviation, min(x) AS lowest, median(x) AS median, max(x) AS highest
FROM {_FEATURE_VALUES} GROUP BY folder, activity, feature
"""

TRAIN_TEST_SHIFT = f"""
WITH sides AS (
    SELECT feature, x, CASE WHEN folder = 'train' THEN x END AS train, CASE WHEN folder = 'test' THEN x END AS test
    FROM {_FEATURE_VALUES}
),
shares AS (
    SELECT *, {expand_template("count(@) OVER up_to_x / nullif(count(@) OVER whole, 0) AS @_share", ("train", "test"))}
    FROM sides WINDOW whole AS (PARTITION BY feature), up_to_x AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(train) AS n_train, count(test) AS n_test, avg(train) AS mean_train, avg(test) AS mean_test,
    (avg(test) - avg(train)) / nullif(stddev_samp(train), 0) AS shift,
    max(abs(train_share - test_share)) AS ks_distance
FROM shares GROUP BY feature
"""

TRAIN_TEST_OVERLAP = """
SELECT regexp_replace(filename, '_[0-9]+$', '') AS recording,
    count(*) FILTER (folder = 'test') AS n_test_rows, count(*) FILTER (folder = 'train') AS n_train_rows,
    count(DISTINCT filename) FILTER (folder = 'test' AND in_train) AS n_shared_segments, n_train_rows > 0 AS leaked
FROM (SELECT *, bool_or(folder = 'train') OVER (PARTITION BY filename) AS in_train FROM feature_rows)
GROUP BY recording HAVING n_test_rows > 0
"""
