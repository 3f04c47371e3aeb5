"""Skew-resistant window aggregates over groups of any size.

One recording, file or segment may hold a large share of a table, and ``Window.partitionBy(key)``
would send all of it to one task. This module splits large groups into blocks processed by many tasks,
then combines only one summary row per block within each group. The results are exact.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kinetrace.functions.draws import uniform
from kinetrace.session import create_local_dataframe, parallelism, get_setting
from kinetrace.storage import materialize_to_parquet

# Approximate cap on block boundaries (cuts); blocks grow with the table to respect it. This bounds the
# collected sample, the broadcast boundaries and the broadcast block summaries regardless of table size.
MAX_CUTS = 32_768
SAMPLES_PER_BLOCK = 32
BLOCK = "_block"

# Lookup tables with more keys than this use a salted join instead of a broadcast join.
MAX_BROADCAST_KEYS = 200_000
SALTS = 4096
IDS_PER_SALT = 65_536

# Window frame bounds for aggregates within a group.
UP_TO_ROW = (Window.unboundedPreceding, Window.currentRow)
BEFORE_ROW = (Window.unboundedPreceding, -1)
WHOLE_GROUP = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Fold:
    """An aggregate whose partial results can be re-aggregated, such as a sum."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[str, str], Column]
    frame: tuple[int, int] = UP_TO_ROW

    def over(self, frame: tuple[int, int]) -> "Fold":
        return replace(self, frame=frame)


def total(value: Column | str) -> Fold:
    return Fold(value, F.sum, lambda a, b: F.expr(f"coalesce({a} + {b}, {a}, {b})"))


def row_count() -> Fold:
    return total(F.lit(1))


def highest(value: Column | str) -> Fold:
    return Fold(value, F.max, F.greatest)


def lowest(value: Column | str) -> Fold:
    return Fold(value, F.min, F.least)


def null_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on ``keys`` using null-safe equality."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " and ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )


def _sample_sort_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_block: int
) -> tuple[pd.DataFrame, int, int]:
    """Return a sorted random sample of sort keys, the samples per block, and the estimated row count.

    If the table is too large for blocks of ``rows_per_block``, the first scan stops early. One full scan then
    materializes the sample, which is downsampled so that it represents larger blocks.
    """
    samples_per_block = min(SAMPLES_PER_BLOCK, rows_per_block)
    max_samples = MAX_CUTS * samples_per_block
    sampled_df = df.where(
        uniform(0, *order) < samples_per_block / rows_per_block
    ).select(F.xxhash64(*keys).alias("_group"), *order)
    sample = sampled_df.limit(max_samples).toArrow()
    n_sampled = sample.num_rows
    if n_sampled == max_samples:
        sampled_df = materialize_to_parquet(sampled_df, "places")
        n_sampled = sampled_df.count()
        sample = (
            sampled_df.where(
                uniform(1, *sampled_df.columns) * n_sampled < max_samples / 2
            )
            .limit(max_samples)
            .toArrow()
        )
    sort_keys_pdf = (
        sample.to_pandas().sort_values(sample.column_names).set_index("_group")
    )
    return (
        sort_keys_pdf,
        samples_per_block,
        n_sampled * rows_per_block // samples_per_block,
    )


@dataclass(frozen=True)
class Blocks:
    """A range partitioning of large groups into contiguous blocks of similar size.

    Boundaries (``cuts``) are sampled from the data and compare all ``order`` columns, so even rows with equal
    timestamps can be split. They only affect load balancing, never the results. ``order`` must be non-null
    and unique within a group. Small groups are not split, and ``cuts`` is None if all groups are small.

    A task sorts all of its blocks together, so for a large table ``tasks`` scales with the row count, regardless
    of the session's shuffle partitions. For a small table it is None, and Spark chooses the partition count.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    tasks: int | None = None

    @classmethod
    def plan(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Blocks":
        """Choose block boundaries from a bounded sample. This eagerly scans the key and order columns."""
        spark = df.sparkSession
        sort_keys_pdf, samples_per_block, n_rows = _sample_sort_keys(
            df, keys, order, get_setting(spark, "blockRows")
        )
        n_waves = math.ceil(
            n_rows / get_setting(spark, "sortRows") / parallelism(spark)
        )
        n_tasks = n_waves * parallelism(spark) if n_waves > 1 else None
        boundaries_pdf = sort_keys_pdf[
            sort_keys_pdf.groupby("_group").cumcount() % samples_per_block
            == samples_per_block - 1
        ]
        boundaries = [
            (group, group_pdf.to_dict("records"))
            for group, group_pdf in boundaries_pdf.groupby("_group")
        ]
        if not boundaries:
            return cls(keys, order, tasks=n_tasks)
        sort_key_type = df.select(*order).schema.simpleString()
        boundaries_df = create_local_dataframe(
            spark, boundaries, f"_group bigint, _cuts array<{sort_key_type}>"
        )
        return cls(
            keys,
            order,
            boundaries_df,
            max(len(group_boundaries) for _, group_boundaries in boundaries),
            n_tasks,
        )

    @property
    def partition(self) -> list[str]:
        """The columns that identify a block."""
        return list(self.keys) if self.cuts is None else [*self.keys, BLOCK]

    @property
    def within_block(self) -> WindowSpec:
        """The ordered window over the rows of one block."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        """The ordered window over the block summaries of one group."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's block index by binary search over its group's boundaries; null for unsplit groups."""
        if self.cuts is None:
            return df
        df = df.join(
            F.broadcast(self.cuts), F.xxhash64(*self.keys) == F.col("_group"), "left"
        )
        df = df.withColumns(
            {
                "_place": F.struct(*self.order),
                BLOCK: F.expr("if(_group is null, null, 0)"),
            }
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            boundary_reached = f"get(_cuts, {BLOCK} + {2**bit - 1}) <= _place"
            df = df.withColumn(
                BLOCK, F.expr(f"{BLOCK} + if({boundary_reached}, {2**bit}, 0)")
            )
        return df.drop("_cuts", "_place")

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition assigned rows by block. A window alone would reuse an existing partitioning by group."""
        if self.tasks:
            return df.repartition(self.tasks, *self.partition)
        return df if self.cuts is None else df.repartition(*self.partition)

    def release(self, df: DataFrame) -> DataFrame:
        """Drop the helper columns added by ``assign``."""
        return df if self.cuts is None else df.drop(BLOCK, "_group")

    def of_cut_groups(self, df: DataFrame) -> DataFrame:
        """Filter assigned rows to groups with multiple blocks, the only ones that need block summaries."""
        return df.where("_group is not null")

    def attach(self, df: DataFrame, block_summaries_df: DataFrame) -> DataFrame:
        """Broadcast join one summary per block onto its rows. The added columns are null for unsplit groups."""
        return null_safe_left_join(df, F.broadcast(block_summaries_df), self.partition)

    def accumulate(self, df: DataFrame, **folds: Fold) -> DataFrame:
        """Add one window aggregate column per fold to the output of ``assign``."""
        block_window = self.within_block
        result_df = self.spread(df).withColumns(
            {
                name: fold.aggregate(fold.value).over(
                    block_window.rowsBetween(*fold.frame)
                )
                for name, fold in folds.items()
            }
        )
        if self.cuts is None:
            return result_df

        cross_block_exprs, merged_exprs = {}, {}
        for name, fold in folds.items():
            frame, merge = (
                (WHOLE_GROUP, F.coalesce)
                if fold.frame == WHOLE_GROUP
                else (BEFORE_ROW, fold.merge)
            )
            cross_block_exprs[f"_carried_{name}"] = fold.aggregate(name).over(
                self.across_blocks.rowsBetween(*frame)
            )
            merged_exprs[name] = merge(f"_carried_{name}", name)
        block_summaries_df = (
            self.of_cut_groups(df)
            .groupBy(*self.partition)
            .agg(
                *(
                    fold.aggregate(fold.value).alias(name)
                    for name, fold in folds.items()
                )
            )
            .withColumns(cross_block_exprs)
            .drop(*folds)
        )
        return (
            self.attach(result_df, block_summaries_df)
            .withColumns(merged_exprs)
            .drop(*cross_block_exprs)
        )


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **folds: Fold
) -> DataFrame:
    """Add running aggregates over each ordered group, such as ``line_no=row_count()``.

    The input is shuffled once but scanned more than once, so materialize it first if it is expensive to compute.
    """
    blocks = Blocks.plan(df, keys, order)
    return blocks.release(blocks.accumulate(blocks.assign(df), **folds))


def _with_salt(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``_salt`` by hashing id ranges, so that a small group gets one or two salts and a large one gets many."""
    return df.withColumn(
        "_salt", F.expr(f"pmod(hash({id_col} div {IDS_PER_SALT}), {SALTS})")
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_col: str, how: str
) -> DataFrame:
    """Join a lookup table without shuffling all rows of a hot key to one partition.

    ``lookup_df`` must be materialized and have one row per non-null key. It is counted, and broadcast if small.
    Otherwise the join is salted: each lookup row is replicated for every salt that its key has in ``df``.
    """
    if lookup_df.count() <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    salted_df = _with_salt(df, id_col)
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    folds: dict[str, Fold],
    finalize: Callable[[DataFrame], DataFrame] = lambda summary_df: summary_df,
) -> DataFrame:
    """Add order-independent aggregates over each row's entire group. Keys must not be null.

    The summaries are materialized first, so Spark knows their actual size and broadcasts them only if
    they are small, which avoids shuffling ``df``. Otherwise salting spreads a large group's join across
    many tasks. ``finalize`` derives additional columns once per summary rather than once per input row.
    """
    salted_df = _with_salt(df, id_col)
    group_window = Window.partitionBy(*keys)
    summary_df = (
        salted_df.groupBy(*keys, "_salt")
        .agg(*(fold.aggregate(fold.value).alias(name) for name, fold in folds.items()))
        .withColumns(
            {
                name: fold.aggregate(name).over(group_window)
                for name, fold in folds.items()
            }
        )
    )
    return salted_df.join(
        materialize_to_parquet(finalize(summary_df), "summaries"), [*keys, "_salt"]
    ).drop("_salt")
