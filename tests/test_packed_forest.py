import numpy as np
import pytest

from kinetrace.models import classifiers, packed_forest
from kinetrace.models.classifiers import Classifier, RandomForest, fit
from kinetrace.models.trees import CompiledTree, Tree, grow_tree
from kinetrace.sources.checkpoints import Checkpoints
from tests.support import assert_same_rows, collect_sorted_tuples

FEATURES = ["speed", "noise", "stuck"]


def create_noisy_windows_df(spark, n_rows):
    """Create windows where speed predicts activity. Some runs have a null speed, and 5% of labels are random."""
    activities_sql = "array('walk', 'run', 'skate')"
    return spark.range(n_rows).selectExpr(
        "id",
        "if(id % 30 = 1, null, id % 3 + pmod(hash(id), 10) / 20d) as speed",
        "double(hash(id, 1)) as noise",
        "1d as stuck",
        f"{activities_sql}[id % 3] as truth",
        f"{activities_sql}[pmod(if(pmod(hash(id, 2), 20) = 0, hash(id, 3), id), 3)] as activity",
    )


def test_large_forest_is_compact_accurate_and_unchanged_after_reload(spark, tmp_path):
    df = create_noisy_windows_df(spark, 32_000)
    checkpoints = Checkpoints(spark, str(tmp_path))
    fitted = fit(RandomForest(trees=10), df.filter("id < 30000"), FEATURES, "activity")
    test_df = df.filter("id >= 30000")
    packed_trees = fitted.model.stages[1].packed
    assert sum(map(len, packed_trees)) < 10 * sum(
        len(Tree.unpack(packed).feature) for packed in packed_trees
    )
    fitted.save(checkpoints, "forest")
    loaded = Classifier.load(checkpoints, "forest")
    assert (loaded.features, loaded.classes) == (FEATURES, ["run", "skate", "walk"])
    assert_same_rows(
        loaded.predict(test_df, probabilities=True),
        fitted.predict(test_df, probabilities=True),
        0,
    )
    assert loaded.predict(test_df).filter("prediction != truth").count() == 0
    importances = loaded.importances()
    assert importances == fitted.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["speed"] > 0.9 > importances["noise"] > importances["stuck"] == 0


def test_row_limited_trees_cover_all_rows_and_are_independent_of_parallelism(
    spark, monkeypatch
):
    monkeypatch.setattr(classifiers, "MOST_ROWS_FOR_MLLIB_TREES", 0)
    df = spark.range(60).selectExpr("double(id) as place", "string(id) as name")
    forest = RandomForest(max_rows=20)
    classifier = fit(forest, df, ["place"], "name")
    trees = [Tree.unpack(packed) for packed in classifier.model.stages[1].packed]
    assert max(len(tree.shares) for tree in trees) < 30
    assert np.all(sum(tree.shares.sum(axis=0) for tree in trees) > 0)
    monkeypatch.setattr(packed_forest, "parallelism", lambda spark: 3)
    refitted = fit(forest, df.repartition(5), ["place"], "name")
    assert collect_sorted_tuples(
        refitted.predict(df, probabilities=True)
    ) == collect_sorted_tuples(classifier.predict(df, probabilities=True))


def test_split_maximizes_gini_gain():
    rng = np.random.default_rng(0)
    binned = rng.integers(8, size=(200, 4), dtype=np.uint8)
    labels = rng.integers(3, size=200)
    weights = rng.poisson(1, 200).astype(float)

    def weighted_gini(mask):
        counts = np.bincount(labels[mask], weights[mask], 3)
        return counts.sum() * (1 - np.sum((counts / counts.sum()) ** 2))

    left_masks = {
        (feature, threshold): binned[:, feature] <= threshold
        for feature in range(4)
        for threshold in range(7)
    }
    gains = {
        split: weighted_gini(slice(None)) - weighted_gini(left) - weighted_gini(~left)
        for split, left in left_masks.items()
    }
    tree, impurity_decrease = grow_tree(binned, labels, weights, 3, 4, 1, rng)
    assert (tree.feature[0], tree.value[0]) == max(gains, key=gains.get)
    assert (len(tree.feature), impurity_decrease.sum()) == (
        3,
        pytest.approx(max(gains.values())),
    )


def test_deep_tree_fits_training_data_exactly():
    rng = np.random.default_rng(1)
    binned = rng.integers(64, size=(20_000, 8), dtype=np.uint8)
    labels = rng.integers(3, size=20_000)
    tree, _ = grow_tree(binned, labels, np.ones(len(labels)), 3, 8, 200, rng)
    np.testing.assert_array_equal(
        Tree.unpack(tree.pack()).vote(binned), np.eye(3)[labels]
    )


def test_small_nodes_evaluate_only_non_empty_bins(monkeypatch):
    rng = np.random.default_rng(2)
    original_einsum = np.einsum
    operand_sizes = []
    binned = rng.integers(64, size=(3000, 8), dtype=np.uint8)
    labels = rng.integers(3, size=3000)
    monkeypatch.setattr(
        np,
        "einsum",
        lambda subscripts, *operands: operand_sizes.append(operands[0].size)
        or original_einsum(subscripts, *operands),
    )
    tree, _ = grow_tree(binned, labels, np.ones(len(labels)), 3, 4, 30, rng)
    dense_histogram_size = (len(tree.feature) // 2) * 4 * 64 * 3 * 2
    assert 0 < sum(operand_sizes) < dense_histogram_size / 3


@pytest.mark.parametrize("bins", [2, 256, 300])
def test_tree_is_compiled_once_for_all_batches(monkeypatch, bins):
    rng = np.random.default_rng(3)
    binned = rng.integers(bins, size=(2000, 5)).astype(np.min_scalar_type(bins - 1))
    tree, _ = grow_tree(
        binned,
        rng.integers(3, size=2000),
        rng.poisson(1, 2000).astype(float),
        3,
        2,
        30,
        rng,
    )
    compiled_tree = CompiledTree(tree)
    left_child = 2 * np.cumsum(tree.feature >= 0) - 1

    def predict_proba(row, node=0):
        while tree.feature[node] >= 0:
            node = left_child[node] + (row[tree.feature[node]] > tree.value[node])
        return tree.shares[tree.value[node]]

    monkeypatch.setattr(
        np, "cumsum", lambda *_: pytest.fail("the nodes were numbered again")
    )
    for batch in (binned[:0], binned[:1], binned[1:]):
        assert compiled_tree.vote(batch).tolist() == [
            predict_proba(row).tolist() for row in batch
        ]


@pytest.mark.parametrize(
    ("ranges", "cores"),
    [(1, 8), (3, 8), (5, 8), (7, 12), (13, 12), (20, 12), (100, 12)],
)
def test_tree_training_is_balanced_across_cores(ranges, cores):
    n_tasks = packed_forest._choose_task_count(100, ranges, cores)
    assert n_tasks % ranges == 0
    assert np.bincount(np.arange(100) % n_tasks % cores).max() <= 1.2 * 100 / cores
