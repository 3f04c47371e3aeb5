import pytest
from pyspark.sql import functions as F

from kinetrace.operators import groups
from kinetrace.operators.segments import sessionize
from kinetrace.session import parallelism
from tests.support import assert_same_rows, session_settings


@pytest.mark.parametrize(
    ("recording", "most_cuts"),
    [("id div 10", 32_768), ("id div 10000000", 32_768), ("id div 10", 16)],
    ids=["short recordings", "one long recording", "thinned sample"],
)
def test_rows_per_sort_task_stay_bounded_as_table_grows(
    spark, monkeypatch, recording, most_cuts
):
    monkeypatch.setattr(groups, "MAX_CUTS", most_cuts)
    columns = [
        f"string({recording}) as recording",
        "id as sample_id",
        "id / 8d + 5 * (id div 777) as time_s",
    ]
    for rows_per_core in (2000, 6000):
        samples_df = spark.range(rows_per_core * parallelism(spark)).selectExpr(
            *columns
        )
        with session_settings(
            spark, {"spark.kinetrace.blockRows": 32, "spark.kinetrace.sortRows": 1000}
        ):
            actual = (
                sessionize(samples_df)
                .withColumn("task", F.spark_partition_id())
                .toArrow()
            )
        assert actual["task"].to_pandas().value_counts().max() < 2000
    assert_same_rows(actual.drop_columns("task"), sessionize(samples_df), 0)
