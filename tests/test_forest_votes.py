"""Scores of whole batches of rows, against MLlib's own."""

import random

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from riskscope.operators.forest_votes import with_votes


@pytest.mark.parametrize("depth", [0, 5, 9, 13])
def test_probabilities_are_those_of_mllib(spark, depth):
    draw = random.Random(7)
    made = []
    for n in range(1500):
        values = [float(draw.randrange(9)), draw.random(), draw.gauss(0, 1)]
        made.append((n, Vectors.dense(values), float(draw.random() < 0.1 + 0.08 * values[0] * values[1])))
    rows = spark.createDataFrame(made, ["id", "features", "label"])
    forest = RandomForestClassifier(numTrees=12, maxDepth=depth, seed=3).fit(rows)
    odd = spark.createDataFrame([(-1, Vectors.dense([float("nan"), float("inf"), -1e9]), 0.0)], rows.schema)
    rows = rows.unionByName(odd)
    expected = {r.id: r.p for r in forest.transform(rows).select("id", vector_to_array("probability").alias("p")).collect()}
    assert {r.id: r.probability for r in with_votes(rows, forest).collect()} == expected


def test_a_forest_votes_once_for_each_row_however_often_its_result_is_used(spark):
    rows = spark.createDataFrame([(Vectors.dense([float(n)]), float(n > 4)) for n in range(10)], ["features", "label"])
    scored = with_votes(rows, RandomForestClassifier(numTrees=2, seed=3).fit(rows))
    used = scored.selectExpr("probability[0] as a", "probability[1] as b", "probability[1] > 0.5 as c")
    plan = used._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
