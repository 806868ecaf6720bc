"""Shapley values of forests, against their definition."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskscope.operators import explain
from riskscope.operators.explain import forest_leaves, forest_nodes, with_contributions
from riskscope.operators.forest import FEATURES_COL, ForestParams, fit_outcome_model


def probability(trees, row, known):
    """The class-1 probability of a row of which only the ``known`` inputs are given."""
    def of(nodes, at):
        node = nodes[at]
        if node["leftChild"] < 0:
            return node["impurityStats"][1] / sum(node["impurityStats"])
        sides, split = (node["leftChild"], node["rightChild"]), node["split"]
        if split["featureIndex"] in known:
            return of(nodes, sides[row[split["featureIndex"]] > split["leftCategoriesOrThreshold"][0]])
        return sum(of(nodes, s) * sum(nodes[s]["impurityStats"]) for s in sides) / sum(node["impurityStats"])
    return sum(of(nodes, 0) for nodes in trees.values()) / len(trees)


def by_definition(trees, row, n):
    value = {s: probability(trees, row, s) for k in range(n + 1) for s in combinations(range(n), k)}
    return [sum(factorial(len(s)) * factorial(n - len(s) - 1) / factorial(n)
                * (value[tuple(sorted((*s, i)))] - value[s]) for s in value if i not in s) for i in range(n)]


@pytest.mark.parametrize("depth", [1, 4, 7])
def test_contributions_equal_all_orders_of_inputs(spark, depth):
    draw = [F.pmod(F.xxhash64("id", F.lit(k)), F.lit(1000)) / 1000 for k in range(5)]
    rows = (spark.range(3000).select(F.col("id").alias("subject_id"), *[d.alias(f"x{k}") for k, d in enumerate(draw[:4])],
                                     F.lit(7).alias("same"), draw[4].alias("u"))
            .withColumn("reoffended", F.when(F.expr("u < x0 * x1 + if(x2 > 0.5, x3, 0) / 2"), "Ja").otherwise("Nee")))
    params = ForestParams(num_trees=4, max_depth=depth, categorical=(), numeric=("x0", "x1", "x2", "x3", "same"))
    model = fit_outcome_model(rows, rows, params)
    trees = forest_nodes(model.forest, spark)
    leaves = forest_leaves(trees, 1, 5)
    some = model.forest.transform(model.encoder.transform(rows.where("subject_id < 6")))
    names = ["a", "b", "c", "d", "e"]
    found = {r.subject_id: r[1:] for r in with_contributions(some, leaves, names, ["subject_id"]).collect()}
    for r in some.select("subject_id", vector_to_array(FEATURES_COL).alias("x"),
                         vector_to_array("probability")[1].alias("p")).collect():
        assert found[r.subject_id] == pytest.approx(by_definition(trees, r.x, 5), abs=1e-12)
        assert leaves.base + sum(found[r.subject_id]) == pytest.approx(r.p, abs=1e-9)
        assert found[r.subject_id][4] == 0
    assert leaves.contributions(np.zeros((0, 5))).shape == (0, 5)


def test_looked_up_contributions_equal_those_of_each_row(monkeypatch):
    draw = np.random.default_rng(4)
    trees = {}
    for tree in range(30):
        side = [[float(n), 40.0 - n] for n in draw.integers(1, 40, 4)]
        both = [np.add(*side[:2]).tolist(), np.add(*side[2:]).tolist()]
        trees[tree] = {i: {"leftChild": 2 * i + 1 if i < 3 else -1, "rightChild": 2 * i + 2, "impurityStats": stats, "split": {
            "featureIndex": int(draw.integers(3)), "leftCategoriesOrThreshold": [draw.integers(1, 8) / 8]}}
            for i, stats in enumerate([np.add(*both).tolist(), *both, *side])}
    rows = draw.integers(0, 9, (300, 3)) / 8  # many values equal a threshold
    rows[:20, 1] = np.nan
    leaves = forest_leaves(trees, 1, 3)
    found = leaves.contributions(rows)
    monkeypatch.setattr(explain, "_TABLE", 0)
    assert found == pytest.approx(leaves.contributions(rows), abs=1e-12)
