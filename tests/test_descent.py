import math

import numpy as np
import pytest

from kinetrace.models import descent


@pytest.mark.parametrize("most_norm", [math.inf, 0.3])
def test_vectorized_head_training_matches_per_shard_training(most_norm):
    rng = np.random.default_rng(0)
    config = descent.GradientDescentConfig(max_gradient_norm=most_norm)
    epochs = range(3, 7)
    shard_sizes = [3, 40, 8, 17, 1]
    initial_head = config.new_head(4)
    shards = [
        (
            shard_id,
            np.c_[rng.normal(size=(size, 4)), np.ones(size)],
            np.eye(3)[rng.integers(3, size=size)],
        )
        for shard_id, size in enumerate(shard_sizes)
    ]
    expected = sum(
        len(shard[1]) * descent._train_replica([initial_head], shard, epochs, config)
        for shard in shards
    )
    np.testing.assert_allclose(
        descent._train_heads(initial_head, shards, epochs, config), expected, rtol=1e-12
    )
