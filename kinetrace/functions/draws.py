"""Deterministic pseudorandom values derived only from a seed and a row's key columns.

Unlike ``rand``, they are stable across reruns, task retries and repartitioning.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns into 64 uniformly distributed bits."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *key_cols)


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_bits(seed, *key_cols), 12) + 0.5) / float(2**52)


def standard_normal(seed: int, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(seed, F.lit("radius"), *key_cols)))
    return radius * F.cos(2 * math.pi * uniform(seed, F.lit("angle"), *key_cols))
