import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinetrace.operators import splits
from kinetrace.queries import classifiers, steps
from tests.support import read_pandas_table, collect_sorted_tuples


@pytest.mark.parametrize(
    ("n", "held_out", "training"), [(0, 0, 0), (1, 1, 0), (10, 3, 6), (19, 6, 11)]
)
def test_split_sizes_are_exact(spark, n, held_out, training):
    df = spark.range(n)
    assert df.where(splits.is_held_out(df, ["id"], 0.3, seed=1)).count() == held_out
    assert df.where(splits.is_in_training(df, ["id"], 0.6, seed=1)).count() == training


def test_split_is_exact_when_many_random_keys_share_leading_bits(spark):
    df = spark.range(1_000_003)
    assert df.where(splits.is_held_out(df, ["id"], 0.2, seed=42)).count() == 200_001


def test_split_rejects_duplicate_keys(spark):
    duplicates_df = spark.range(10).select(F.lit(1).alias("id"))
    with pytest.raises(ValueError, match="identities repeat"):
        splits.is_held_out(duplicates_df, ["id"], 0.3, seed=1)


def test_shuffle_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5000)
    shuffled = collect_sorted_tuples(splits.shuffle(df, ["id"], 1, 5000))
    assert sorted(position for _, position in shuffled) == list(range(5000))
    assert abs(np.corrcoef(np.transpose(shuffled))[0, 1]) < 0.05
    assert (
        collect_sorted_tuples(splits.shuffle(df.repartition(13), ["id"], 1, 10**9))
        == shuffled
    )
    assert collect_sorted_tuples(splits.shuffle(df, ["id"], 2, 5000)) != shuffled


def test_holdout_selects_same_rows_with_and_without_shuffle(spark):
    df = spark.range(777)
    validation_df = splits.holdout_split(df, ["id"], 0.3, seed=1).where(
        "role = 'validation'"
    )
    assert collect_sorted_tuples(validation_df, "id") == collect_sorted_tuples(
        df.where(splits.is_held_out(df, ["id"], 0.3, seed=1))
    )


@pytest.mark.parametrize(("groups", "sizes"), [(23, [4, 4, 5, 5, 5]), (3, [1, 1, 1])])
def test_folds_keep_groups_together_and_differ_by_at_most_one_group(
    spark, groups, sizes
):
    df = spark.range(1000).selectExpr(f"string(if(id < 500, 0, id % {groups})) as name")
    folds_df = df.withColumn(
        "fold", splits.assign_group_folds(df, "name", 5, seed=1)
    ).distinct()
    assert [
        size
        for (size,) in collect_sorted_tuples(folds_df.groupBy("fold").count(), "count")
    ] == sizes


def test_each_epoch_is_reshuffled_into_full_batches(spark):
    assignments = splits.assign_batches(
        spark.range(21), ["id"], epochs=4, batch_size=8, seed=0
    ).toPandas()
    permutations = set()
    for _, epoch_pdf in assignments.sort_values("shuffle_pos").groupby("epoch_no"):
        assert epoch_pdf.shuffle_pos.tolist() == list(range(21))
        assert epoch_pdf.batch_no.fillna(-1).tolist() == [0] * 8 + [1] * 8 + [-1] * 5
        permutations.add(tuple(epoch_pdf.id))
    assert len(permutations) == 4


def test_window_holdout_is_exact_and_uniformly_distributed(spark, data_dir):
    split_pdf = (
        classifiers.holdout_split(spark, data_dir).toPandas().sort_values("row_id")
    )
    assert split_pdf.row_id.tolist() == sorted(
        read_pandas_table(data_dir, "feature_rows").query("folder == 'train'").row_id
    )
    is_validation = (split_pdf.role == "validation").to_numpy()
    assert is_validation.sum() == math.ceil(3 * len(split_pdf) / 10)
    assert all(
        abs(chunk.sum() - 0.3 * len(chunk)) < 4 * len(chunk) ** 0.5
        for chunk in np.array_split(is_validation, 8)
    )


def test_recordings_do_not_leak_across_holdout_split(spark, data_dir):
    recordings = (
        classifiers.holdout_by_recording(spark, data_dir)
        .select("recording", "role")
        .distinct()
        .toPandas()
    )
    assert recordings.recording.is_unique
    assert (recordings.role == "validation").sum() == math.ceil(
        3 * len(recordings) / 10
    )


def test_every_sample_gets_a_unique_shuffle_position(spark, data_dir):
    positions = steps.shuffle_rows(spark, data_dir).toPandas().shuffle_pos
    assert sorted(positions) == list(
        range(len(read_pandas_table(data_dir, "labelled_samples")))
    )
