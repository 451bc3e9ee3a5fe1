"""Trees grown on counts per bin, against MLlib's own on the same rows."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from riskframe.operators import trees
from riskframe.operators.models import score


def people(spark):
    """Weighted rows with two numbers, one of them with more values than bins, and a category."""
    rng = np.random.default_rng(5)
    days, age, word = rng.integers(0, 60, 3000), rng.integers(1, 14, 3000), rng.integers(0, 6, 3000)
    chance = 1 / (1 + np.exp(2.5 - 0.2 * age - 0.03 * days - np.array([0.0, 1.5, -1.0, 0.7, 2.0, -2.0])[word]))
    label, weight = rng.random(3000) < chance, rng.integers(1, 5, 3000)
    rows = [(float(d), float(a), "abcdef"[w], float(y), float(n)) for d, a, w, y, n in zip(days, age, word, label, weight)]
    df = spark.createDataFrame(rows, "days double, age double, word string, label double, weight double")
    df = StringIndexer(inputCol="word", outputCol="word_idx").fit(df).transform(df)
    return VectorAssembler(inputCols=["days", "age", "word_idx"], outputCol="features").transform(df).repartition(3).persist()


@pytest.mark.parametrize("depth, rounds", [(3, 6), (8, 2)])
def test_boosted_trees_are_those_of_mllib(spark, depth, rounds):
    rows = people(spark)
    settings = dict(maxIter=rounds, maxDepth=depth, stepSize=0.1, seed=1, weightCol="weight")
    both = [score(PipelineModel([kind(**settings).fit(rows)]), rows, ["days", "age", "word", "label", "weight"]).toPandas()
            for kind in (GBTClassifier, trees.BoostedTrees)]
    expected, found = (one.sort_values(["days", "age", "word", "label", "weight"]).probability.to_numpy() for one in both)
    assert np.abs(expected - found).max() < 1e-6


def test_boosting_goes_on_from_renewed_sums(spark, monkeypatch):
    rows = people(spark)
    models = []
    for renewed in (100, 2):
        monkeypatch.setattr(trees, "RENEWED", renewed)
        models.append(trees.BoostedTrees(maxIter=5, maxDepth=2, weightCol="weight").fit(rows))
    a, b = (np.array([row.probability[1] for row in model.transform(rows).select("probability").collect()]) for model in models)
    assert np.abs(a - b).max() < 1e-9


def test_forest_is_calibrated_and_survives_saving(spark, scratch):
    rows = people(spark)
    model = PipelineModel([trees.Forest(numTrees=20, maxDepth=5, minInstancesPerNode=5, seed=1, weightCol="weight").fit(rows)])
    model.write().save(f"{scratch}/model")
    scored, again = (score(m, rows).orderBy("days", "age", "word", "label", "weight").collect() for m in (model, PipelineModel.load(f"{scratch}/model")))
    assert scored == again
    share = F.sum(F.col("weight") * F.col("label")) / F.sum("weight")
    mean = F.sum(F.col("weight") * F.col("probability")) / F.sum("weight")
    for row in score(model, rows).groupBy((F.col("probability") > 0.5).alias("high")).agg(share.alias("share"), mean.alias("mean")).collect():
        assert abs(row.share - row["mean"]) < 0.1


def test_a_node_that_no_split_improves_sends_everyone_left():
    weight, total = np.array([[[4.0, 6.0]]]), np.array([[[2.0, 3.0]]])
    _, right, weights, totals = trees.best_splits(weight, total, np.array([[False]]), 1)
    assert not right.any() and list(weights) == [10.0, 0.0] and list(totals) == [5.0, 0.0]
