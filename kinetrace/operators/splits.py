"""Seeded shuffles and exact-size random splits.

``randomSplit`` gives only approximate sizes and depends on the partitioning, and numbering shuffled
rows with a global window runs in a single task. Instead, each row gets a seeded 64-bit hash of its key.
The hashes are uniformly distributed, so a histogram of their leading bits can locate any rank.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinetrace.functions.draws import random_bits, uniform
from kinetrace.operators.groups import UP_TO_ROW

# Hashes are bucketed this many bits at a time, which bounds the rows collected to the driver or ranked in one task.
BUCKET_BITS = 16
ROWS_PER_BUCKET = 1024


def _find_rank_thresholds(
    hashes: DataFrame, get_ranks: Callable[[int], Sequence[int]]
) -> list[int | None]:
    """For each rank ``r``, return a threshold with exactly ``r`` hashes at or below it, or None if ``r`` is 0."""

    def count_by_bucket(df: DataFrame, shift: int) -> tuple[np.ndarray, np.ndarray]:
        counts = (
            df.groupBy(F.shiftright("draw", shift).alias("bucket"))
            .count()
            .toArrow()
            .sort_by("bucket")
        )
        return counts["bucket"].to_numpy(), np.cumsum(
            np.append(0, counts["count"].to_numpy())
        )

    def find_threshold(
        rank: int, shift: int, buckets: np.ndarray, offsets: np.ndarray
    ) -> int:
        index = np.searchsorted(offsets, rank) - 1
        bucket = int(buckets[index])
        if offsets[index + 1] == rank:
            return ((bucket + 1) << shift) - 1
        if shift == 0:
            raise ValueError(
                "rows can't be split exactly because their identities repeat"
            )
        sub_histogram = count_by_bucket(
            hashes.filter(F.shiftright("draw", shift) == bucket), shift - BUCKET_BITS
        )
        return find_threshold(
            rank - offsets[index], shift - BUCKET_BITS, *sub_histogram
        )

    shift = 64 - BUCKET_BITS
    buckets, offsets = count_by_bucket(hashes, shift)
    return [
        find_threshold(rank, shift, buckets, offsets) if rank else None
        for rank in get_ranks(int(offsets[-1]))
    ]


def random_split_index(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int,
    get_boundaries: Callable[[int], Sequence[int]],
) -> Column:
    """Return each key's zero-based split index when ``df`` is randomly ordered and split at ``get_boundaries(n)``.

    The result is a column expression over ``key_cols``, which must uniquely identify the rows of ``df``.
    It can be applied to any DataFrame with those columns, without a shuffle or a join.
    """
    row_hash = random_bits(seed, *key_cols)
    thresholds = _find_rank_thresholds(
        df.select(row_hash.alias("draw")), get_boundaries
    )
    return sum(
        (F.lit(True) if threshold is None else row_hash > threshold).cast("int")
        for threshold in thresholds
    )


def _exact_share(count: int, fraction: float) -> Fraction:
    """Compute ``count * fraction`` exactly, since floating-point error could change the rounded row count."""
    return count * Fraction(str(fraction))


def is_held_out(
    df: DataFrame, key_cols: Sequence[str], fraction: float, seed: int
) -> Column:
    """Return a predicate matching exactly ``ceil(fraction * n)`` of the ``n`` rows, chosen at random."""
    return (
        random_split_index(
            df, key_cols, seed, lambda n: [math.ceil(_exact_share(n, fraction))]
        )
        == 0
    )


def is_in_training(
    df: DataFrame, key_cols: Sequence[str], fraction: float, seed: int
) -> Column:
    """Return a predicate matching exactly ``floor(fraction * n)`` of the ``n`` rows, chosen at random."""
    return (
        random_split_index(
            df, key_cols, seed, lambda n: [math.floor(_exact_share(n, fraction))]
        )
        == 0
    )


def group_is_held_out(
    df: DataFrame, group_col: str, fraction: float, seed: int
) -> Column:
    """Like ``is_held_out``, but select whole groups, each with equal probability regardless of size."""
    return is_held_out(df.select(group_col).distinct(), [group_col], fraction, seed)


def assign_group_folds(
    df: DataFrame, group_col: str, n_folds: int, seed: int
) -> Column:
    """Randomly assign whole groups to folds whose group counts differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"at least two folds are needed, not {n_folds}")
    groups = df.select(group_col).distinct()
    return random_split_index(
        groups,
        [group_col],
        seed,
        lambda n: [-(-n * fold // n_folds) for fold in range(1, n_folds)],
    )


def bounded_sample(
    df: DataFrame, key_cols: Sequence[str], max_rows: int, seed: int, n_rows: int
) -> DataFrame:
    """Randomly sample ``max_rows`` of the ``n_rows`` rows, or all of them if there are fewer, in deterministic order."""
    random_value = uniform(seed, *key_cols)
    return (
        df.filter(random_value * n_rows < 2 * max_rows + 100)
        .orderBy(random_value)
        .limit(max_rows)
    )


def shuffle(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int,
    n_rows: int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add ``shuffle_pos``, the row's zero-based position in a uniform random permutation of its ``per`` group.

    ``n_rows`` is the approximate group size and only affects the number of buckets.
    """
    bits = min(BUCKET_BITS, max(6, (n_rows // ROWS_PER_BUCKET).bit_length()))
    bucket_cols = [*per, "_bucket"]
    hashed_df = df.withColumn("_draw", random_bits(seed, *per, *key_cols))
    hashed_df = hashed_df.withColumn("_bucket", F.shiftright("_draw", 64 - bits))
    # This window runs over one count row per bucket, not the full dataset.
    running_window = Window.partitionBy(*per).orderBy("_bucket").rowsBetween(*UP_TO_ROW)
    counts = hashed_df.groupBy(*bucket_cols).count()
    offsets = counts.select(
        *bucket_cols,
        (F.sum("count").over(running_window) - F.col("count")).alias("_offset"),
    )
    rank = F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy("_draw", *key_cols)
    )
    return hashed_df.join(offsets, bucket_cols).select(
        *df.columns, (F.col("_offset") + rank - 1).alias("shuffle_pos")
    )


def holdout_split(
    df: DataFrame, key_cols: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Shuffle the rows and set ``role`` to validation for the first ``ceil(fraction * n)`` and train for the rest."""
    n_rows = df.count()
    held_out = F.col("shuffle_pos") < math.ceil(_exact_share(n_rows, fraction))
    return shuffle(df, key_cols, seed, n_rows).withColumn(
        "role", F.when(held_out, "validation").otherwise("train")
    )


def assign_batches(
    df: DataFrame, key_cols: Sequence[str], epochs: int, batch_size: int, seed: int
) -> DataFrame:
    """Reshuffle the rows for each ``epoch_no`` and assign them to full batches.

    ``batch_no`` is null for rows in the final incomplete batch, which that epoch skips.
    """
    n_rows = df.count()
    epoch_df = df.select(
        F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch_no"), "*"
    )
    batch_no = F.expr(
        f"if(shuffle_pos < {n_rows - n_rows % batch_size}, shuffle_pos div {batch_size}, null)"
    )
    return shuffle(epoch_df, key_cols, seed, n_rows, per=["epoch_no"]).withColumn(
        "batch_no", batch_no
    )
