import random
import tracemalloc

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from panelcast.operators import tree_grids

PLAIN = {"min_child_weight": 1, "gamma": 0.0, "subsample": 1.0, "colsample_bytree": 1.0, "max_depth": 3, "step_size": 0.3}


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: the target bends and jumps with two of three features."""
    rng = random.Random(9)
    data = []
    for position in range(240):
        x = [float(rng.randrange(20)), rng.randrange(25) / 4, float(rng.randrange(6))]
        data.append((position, x[0] ** 1.5 + (7.3 if x[1] > 3 else 0.0) + rng.gauss(0, 1), x))
    return spark.createDataFrame(data, "position long, value double, x_sel array<double>").cache()


def packed(rows, **more):
    return tree_grids.packed_folds([(0, rows.where("position < 160"), rows.where("position >= 160")), (1, rows.where("position < 200"), rows.where("position >= 200"))], **more)


def test_a_candidate_matches_a_single_fit(rows):
    """Without random draws, boosting has one right result."""
    found = tree_grids.boosted_errors(packed(rows), [PLAIN, {**PLAIN, "max_depth": 2, "min_child_weight": 9, "gamma": 0.8}], rounds=12)
    vectors = rows.withColumn("features", array_to_vector("x_sel"))
    for at, (depth, least, gain) in enumerate([(3, 1, 0.0), (2, 9, 0.8)]):
        single = GBTRegressor(labelCol="value", maxIter=12, stepSize=0.3, maxDepth=depth, minInstancesPerNode=least, minInfoGain=gain)
        scored = single.fit(vectors.where("position < 160")).transform(vectors)
        error = scored.groupBy(F.expr("position < 160").alias("train")).agg(F.avg(F.expr("pow(value - prediction, 2)")).alias("e")).collect()
        want = {r.train: r.e for r in error}
        assert found[0, at] == pytest.approx((want[True], want[False]), rel=1e-6)


def test_many_blocks_give_the_same_trees_as_one(rows, monkeypatch):
    """Rows and features are drawn by hashes, so it does not matter where a row lies."""
    monkeypatch.setattr(tree_grids, "KEEP_EVERY", 2)
    monkeypatch.setattr(tree_grids, "TOGETHER", 2)
    grid = [{**PLAIN, "subsample": s, "colsample_bytree": 0.6, "max_depth": d} for s in (0.6, 1.0) for d in (1, 3)][:3]
    one, many = (tree_grids.boosted_errors(packed(rows, block_rows=size), grid, rounds=3) for size in (1000, 90))
    assert one.keys() == many.keys() == {(fold, k) for fold in (0, 1) for k in range(3)}
    assert all(many[k] == pytest.approx(one[k], rel=1e-9) for k in one)


def test_small_forests_are_read_off_a_large_one(rows):
    large, small = tree_grids.forest_errors(packed(rows), 6, 5), tree_grids.forest_errors(packed(rows), 2, 3)
    assert all(large[key] == pytest.approx(small[key]) for key in small)
    assert large[0, 6, 5][0] < large[0, 6, 2][0] < large[0, 6, 0][0]
    assert large[0, 6, 5][1] < 0.2 * large[0, 6, 0][1]
    with pytest.raises(ValueError, match="one block"):
        tree_grids.forest_errors(packed(rows, block_rows=90), 1, 1)


def test_a_fold_without_features_predicts_the_mean(rows):
    none = rows.withColumn("x_sel", F.expr("cast(array() as array<double>)"))
    (train, _), = tree_grids.boosted_errors(tree_grids.packed_folds([(0, none, none)]), [PLAIN], rounds=3).values()
    assert train == pytest.approx(rows.agg(F.var_pop("value")).first()[0])


def test_memory_does_not_grow_with_the_number_of_features(monkeypatch):
    """Splits are sought in a few features at a time; how many makes no difference to the tree."""
    rng = np.random.default_rng(2)
    bins = rng.integers(0, tree_grids.BINS, (3000, 400)).astype(np.uint8)
    value = bins[None, :, 7] + 2.0 * bins[None, :, 399] + rng.normal(size=3000)
    rules = tree_grids.Rules(np.array([8]), np.ones(1), np.zeros(1), np.ones(1), np.ones(1))

    def grow():
        tree = tree_grids.Trees.empty(1, 8)
        for level in range(9):
            tree_grids.choose_splits(tree, level, tree_grids.level_sums(tree, level, bins, value, np.ones((1, 3000))), 400, rules, 1)
        return tree

    tracemalloc.start()
    tree = grow()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6
    monkeypatch.setattr(tree_grids, "CELLS", 50_000)
    assert all(np.array_equal(getattr(tree, name), getattr(grow(), name)) for name in ("feature", "cut", "value"))
