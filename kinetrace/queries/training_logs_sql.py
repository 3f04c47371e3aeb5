"""DuckDB SQL equivalents of the training log queries."""


def _is_finite_vector(column: str, size: int) -> str:
    return f"(len({column}) = {size} AND len(list_filter({column}, lambda x: isfinite(x))) = {size})"


WITH_DECISIONS = f"""
WITH outputs AS (SELECT DISTINCT ON (output_id) * FROM frame_outputs),
shifted AS (
    SELECT output_id, label, list_transform(logits, lambda x: x::DOUBLE - list_max(logits)::DOUBLE) AS below_top
    FROM outputs WHERE {_is_finite_vector("logits", 3)}
),
decisions AS (
    SELECT output_id, below_top, list_sum(list_transform(below_top, lambda x: exp(x))) AS total,
        (list_position(below_top, 0) - 1)::INTEGER AS predicted,
        CASE WHEN label BETWEEN 0 AND 2 THEN ln(total) - below_top[label + 1] END AS entropy,
        CASE WHEN label BETWEEN 0 AND 2 THEN (predicted = label)::DOUBLE END AS correct
    FROM shifted
),
decided AS (SELECT * FROM outputs LEFT JOIN decisions USING (output_id))
"""

LATENT_KL = f"""{WITH_DECISIONS},
divergences AS (
    SELECT *, CASE WHEN {_is_finite_vector("mu", 4)} AND {_is_finite_vector("logvar", 4)} THEN -0.5 * list_sum(
        list_transform(range(1, 5), lambda i: 1 + logvar[i]::DOUBLE - pow(mu[i]::DOUBLE, 2) - exp(logvar[i]::DOUBLE))
    ) END AS kl
    FROM outputs
)
SELECT run_id, epoch_no, split, count(kl) AS n_usable, avg(kl) AS mean_kl, max(kl) AS max_kl
FROM divergences GROUP BY ALL
"""

SOFTMAX_DECISION = f"""{WITH_DECISIONS}
SELECT output_id, exp(below_top[1]) / total AS p_walk, exp(below_top[2]) / total AS p_run,
    exp(below_top[3]) / total AS p_skate, ['walk', 'run', 'skate'][predicted + 1] AS prediction,
    entropy AS cross_entropy
FROM decisions
"""

EPOCH_METRICS = f"""{WITH_DECISIONS}
SELECT run_id, epoch_no, split, count(*) AS n_frames, count(DISTINCT batch_no) AS n_batches,
    count(entropy) AS n_scored, avg(entropy) AS loss, avg(correct) AS accuracy
FROM decided GROUP BY ALL
"""

CONFUSION_MATRIX = f"""{WITH_DECISIONS},
used AS (
    SELECT * FROM decided WHERE split = 'test' AND entropy IS NOT NULL
    QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY run_id)
)
SELECT run_id, epoch_no, (cell // 3)::INTEGER AS label, (cell % 3)::INTEGER AS prediction,
    count(*) FILTER (3 * truth + predicted = cell) AS n,
    n / nullif(count(*) FILTER (truth = cell // 3), 0) AS label_share, avg(correct) AS accuracy
FROM (SELECT run_id, epoch_no, label AS truth, predicted, correct, unnest(range(9)) AS cell FROM used)
GROUP BY run_id, epoch_no, cell
"""
