"""DuckDB SQL equivalents of the sequence queries that do not run a model."""

from kinetrace.queries.shared_sql import WITH_FRAMES, expand_template
from kinetrace.schema import CHANNELS

SEQUENCE_FRAMES = f"{WITH_FRAMES} SELECT * FROM steps"

NORMALIZE_FRAMES = f"""{WITH_FRAMES}
SELECT filename, frame_index, step,
    {expand_template("(@::DOUBLE - avg(@) OVER frame) / sqrt(var_pop(@) OVER frame + 1e-5) AS @", CHANNELS)}
FROM steps WINDOW frame AS (PARTITION BY filename, frame_index)
"""

SPLIT_SIZES = f"""{WITH_FRAMES},
counted AS (SELECT count(label) AS n, count(*) - count(label) AS unlabelled FROM steps WHERE step = 0),
sizes AS (
    SELECT unnest(['train', 'test', 'unlabelled']) AS split,
        unnest([3 * n // 5, n - 3 * n // 5, unlabelled]) AS n_frames
    FROM counted
)
SELECT *, n_frames // 8 AS n_batches, n_frames % 8 AS n_left FROM sizes
"""

MODEL_ROUND_TRIP = """
SELECT model_name, tensor_name, true AS found, array_to_string(shape, 'x') AS shape, len(weights) AS n_values,
    list_sum(list_transform(weights, lambda weight, place: weight::DOUBLE * place)) AS checksum
FROM model_weights
UNION ALL SELECT 'missing', '', false, NULL, NULL, NULL
"""
