import numpy as np
import pytest

from kinetrace.models.descent import GradientDescentConfig, run_gradient_descent


@pytest.fixture
def collected_bytes(spark, monkeypatch):
    """Record the size in bytes of each Arrow table collected to the driver."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


def test_latent_layers_are_not_collected_for_every_epoch(spark, collected_bytes):
    inputs_expr = "transform(sequence(1, 500), place -> sin(id * place)) as inputs"
    train_df = spark.range(32).selectExpr(
        "id", "'train' as split", "int(id % 3) as label", inputs_expr
    )
    config = GradientDescentConfig(epochs=25, shard_rows=4, max_gradient_norm=1)
    layers = [np.zeros((8, 501)), np.zeros((8, 501)), config.new_head(8)]
    result = run_gradient_descent(train_df, ["id"], layers, config)
    assert len(result.heads) == 25
    assert 0 < sum(collected_bytes) < 25 * sum(layer.nbytes for layer in layers) / 4
