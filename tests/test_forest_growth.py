"""The forest grown over binned rows, against MLlib's own training."""

import random

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from riskscope.operators import forest_growth
from riskscope.operators.forest_growth import grow_forest, grow_forests


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(3)
    made = []
    for _ in range(3000):
        values = [float(draw.randrange(20)), draw.random(), float(draw.randrange(2)), draw.gauss(0, 1)]
        chance = 0.1 + 0.3 * (values[0] > 12) + 0.4 * (values[1] > 0.6) * values[2]
        made.append((Vectors.dense(values), float(draw.random() < chance)))
    return spark.createDataFrame(made, ["features", "label"]).repartition(3).persist()


@pytest.mark.parametrize("impurity,depth", [("gini", 4), ("entropy", 7)])
def test_a_tree_of_all_rows_is_the_tree_of_mllib(rows, impurity, depth):
    settings = RandomForestClassifier(numTrees=1, maxDepth=depth, impurity=impurity, bootstrap=False, seed=5)
    ours, theirs = grow_forest(rows, settings), settings.fit(rows)
    assert ours.toDebugString.splitlines()[1:] == theirs.toDebugString.splitlines()[1:]
    assert ours.featureImportances.toArray() == pytest.approx(theirs.featureImportances.toArray())


def test_a_forest_draws_rows_and_inputs_anew_for_each_tree(rows, monkeypatch):
    settings = RandomForestClassifier(numTrees=30, maxDepth=5, seed=5)
    whole = grow_forest(rows, settings)
    assert len({tree.toDebugString.split("\n", 1)[1] for tree in whole.trees}) == 30
    # With room for few counts, the trees take turns and stay the same.
    monkeypatch.setattr(forest_growth, "_COUNTS", 5000)
    assert grow_forest(rows, settings).toDebugString.splitlines()[1:] == whole.toDebugString.splitlines()[1:]


def test_inputs_counted_two_at_a_time_give_the_same_forest(rows, monkeypatch):
    settings = RandomForestClassifier(numTrees=10, maxDepth=4, seed=5, featureSubsetStrategy="onethird")
    one_by_one = grow_forest(rows, settings)
    monkeypatch.setattr(forest_growth, "_PAIRED_ROWS", 1)
    assert grow_forest(rows, settings).toDebugString.splitlines()[1:] == one_by_one.toDebugString.splitlines()[1:]


def test_forests_of_several_depths_are_grown_as_one(rows, monkeypatch):
    levels, count = [], forest_growth._count_labels
    monkeypatch.setattr(forest_growth, "_count_labels", lambda *args: levels.append(args[3]) or count(*args))
    settings = RandomForestClassifier(numTrees=10, seed=5)
    made = grow_forests(rows, settings, [2, 6])
    assert levels == list(range(6))
    for depth, forest in zip([2, 6], made):
        alone = grow_forest(rows, settings.copy({settings.maxDepth: depth}))
        assert forest.toDebugString.splitlines()[1:] == alone.toDebugString.splitlines()[1:]
        assert forest.getMaxDepth() == depth


def test_a_forest_without_rows_is_refused(rows):
    with pytest.raises(ValueError, match="rows"):
        grow_forest(rows.where("label > 1"), RandomForestClassifier(numTrees=1))
