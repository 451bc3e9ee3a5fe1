"""Buckets of ordered rows: their number follows the table, their size doesn't, and totals stay exact."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.operators import metrics, ranking


@pytest.mark.parametrize("rows,least", [(100, 1), (20_000, 20), (100_000, 100)])
def test_number_of_buckets_follows_the_rows(spark, rows, least):
    # Most values crowd into a narrow range.
    values = spark.range(rows).select((F.col("id") / rows).alias("v")).withColumn("v", F.when(F.col("v") < 0.9, F.col("v") / 1e6).otherwise(F.col("v")))
    placed = ranking.sketch_buckets(values, "v", rows=1000)
    sizes = placed.groupBy("_bucket").agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).orderBy("_bucket").collect()
    assert len(sizes) == least and max(size.n for size in sizes) <= 1300
    assert all(a.high < b.low for a, b in zip(sizes, sizes[1:]))


def test_totals_are_exact_over_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BUCKET_ROWS", 500)
    rng = np.random.default_rng(3)
    data = pd.DataFrame({"g": rng.integers(0, 3, 60_000), "v": rng.permutation(60_000) / 7, "w": rng.integers(0, 9, 60_000)})
    found = ranking.running_total(spark.createDataFrame(data).repartition(9), ["g"], ["v"], "w", "before", total_col="all").toPandas()
    data = data.sort_values(["g", "v"])
    data["before"] = data.groupby("g").w.cumsum() - data.w
    found = found.sort_values(["g", "v"])
    assert (found.before.to_numpy() == data.before.to_numpy()).all()
    assert (found["all"].to_numpy() == data.groupby("g").w.transform("sum").to_numpy()).all()


def test_empty_tables_and_missing_values(spark):
    rows = spark.createDataFrame([(None, 1), (2.0, 1), (float("nan"), 1)], "v double, w int")
    assert {r.before for r in ranking.running_total(rows, [], ["v"], "w", "before").collect()} == {0, 1, 2}
    assert ranking.running_total(rows.limit(0), [], ["v"], "w", "before").count() == 0
    scores = spark.createDataFrame([], "model_name string, split string, label int, probability double")
    assert metrics.roc_auc(scores).count() == 0
