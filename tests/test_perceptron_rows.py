import pytest
from pyspark.sql import functions as F

from kinetrace.models import classifiers
from kinetrace.models.classifiers import Perceptron, fit
from tests.support import get_executed_plan


class TrainingRowsCaptured(Exception):
    """Raised to abort fitting once the training DataFrame has been captured."""


@pytest.fixture
def examples_of(monkeypatch):
    def abort_fit(train_df):
        raise TrainingRowsCaptured(train_df)

    def capture_training_df(estimator, df):
        with pytest.raises(TrainingRowsCaptured) as exc_info:
            fit(
                estimator,
                df.selectExpr("double(id) as speed", "string(id % 3) as activity"),
                ["speed"],
                "activity",
            )
        return exc_info.value.args[0]

    monkeypatch.setattr(classifiers, "checkpointed", abort_fit)
    return capture_training_df


def test_large_training_set_is_ordered_deterministically_without_single_partition(
    spark, examples_of
):
    few_partitions_df, many_partitions_df = (
        examples_of(Perceptron(), spark.range(30_000, numPartitions=n)) for n in (2, 7)
    )
    assert not any(
        node in get_executed_plan(few_partitions_df)
        for node in ("TakeOrdered", "SinglePartition")
    )
    first, second = (
        df.withColumn("task", F.spark_partition_id()).toArrow()
        for df in (few_partitions_df, many_partitions_df)
    )
    assert first.equals(second)
    assert sorted(first["speed"].to_pylist()) == list(range(30_000))


def test_perceptron_trains_on_all_rows_unless_max_rows_is_set(spark, examples_of):
    assert examples_of(Perceptron(), spark.range(2_000_001)).count() == 2_000_001
    assert examples_of(Perceptron(max_rows=50), spark.range(30_000)).count() == 50
