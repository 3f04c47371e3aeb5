import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kinetrace.operators import groups
from kinetrace.operators.groups import BEFORE_ROW, UP_TO_ROW, WHOLE_GROUP, Blocks
from tests.support import assert_same_rows, get_executed_plan, session_settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share a key and time, 10% have a null key, and some values are null."""
    return spark.range(3000).selectExpr(
        "id",
        "case when id % 2 = 0 then 'hot' when id % 10 != 1 then string(id % 97) end as key",
        "if(id % 2 = 0, 7d, double(pmod(hash(id), 50))) as time",
        "if(id % 7 = 0, null, bigint(pmod(hash(id, 1), 20))) as value",
    )


def test_running_aggregates_match_native_window_functions(skewed, any_block_size):
    aggregates, expected_columns = {}, {}
    for frame_no, frame in enumerate((UP_TO_ROW, BEFORE_ROW, WHOLE_GROUP)):
        window = Window.partitionBy("key").orderBy("time", "id").rowsBetween(*frame)
        for group_agg, spark_agg in (
            (groups.total, F.sum),
            (groups.highest, F.max),
            (groups.lowest, F.min),
        ):
            aggregates[f"{group_agg.__name__}_{frame_no}"] = group_agg("value").over(
                frame
            )
            expected_columns[f"{group_agg.__name__}_{frame_no}"] = spark_agg(
                "value"
            ).over(window)
    assert_same_rows(
        groups.with_running_aggregates(skewed, ["key"], ["time", "id"], **aggregates),
        skewed.withColumns(expected_columns),
    )


def test_hot_key_is_split_into_blocks_despite_identical_timestamps(spark, skewed):
    with session_settings(spark, {"spark.kinetrace.blockRows": 100}):
        blocks = Blocks.plan(skewed, ["key"], ["time", "id"])
    block_sizes = blocks.assign(skewed).groupBy(*blocks.partition).count().toPandas()
    assert block_sizes["count"].max() < 200
    assert len(block_sizes[block_sizes.key == "5"]) == 1


def test_block_size_grows_to_limit_boundary_count(spark, skewed, monkeypatch):
    monkeypatch.setattr(groups, "MAX_CUTS", 20)
    with session_settings(spark, {"spark.kinetrace.blockRows": 32}):
        blocks = Blocks.plan(skewed, ["key"], ["time", "id"])
    assert 0 < blocks.cuts.selectExpr("sum(size(_cuts))").first()[0] <= 20


def test_group_aggregates_are_joined_to_every_row_across_salts(spark, skewed):
    df = skewed.where("key is not null").withColumn("id", F.col("id") * 10_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual_df = groups.with_group_aggregates(
            df, ["key"], "id", {"sum": groups.total("value")}
        )
        expected_df = df.withColumn(
            "sum", F.sum("value").over(Window.partitionBy("key"))
        )
        assert_same_rows(actual_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize("how", ["left", "semi", "anti"])
@pytest.mark.parametrize("most_broadcast", [1000, 3], ids=["broadcast", "salted"])
def test_lookup_is_broadcast_only_when_small(
    spark, skewed, monkeypatch, how, most_broadcast
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_KEYS", most_broadcast)
    lookup_df = spark.range(40).selectExpr(
        "if(id = 0, 'hot', string(id * 3)) as key", "id as found"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = groups.join_lookup(skewed, lookup_df, ["key"], "id * 10000", how)
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == (
            most_broadcast == 1000
        )
        assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_hot_key_is_redistributed_when_input_is_partitioned_by_key(spark, skewed):
    with session_settings(
        spark, {"spark.kinetrace.blockRows": 100, "spark.sql.adaptive.enabled": "false"}
    ):
        numbered_df = groups.with_running_aggregates(
            skewed.repartition("key"), ["key"], ["id"], n=groups.row_count()
        )
        assert (
            numbered_df.where("key = 'hot'")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 1
        )
