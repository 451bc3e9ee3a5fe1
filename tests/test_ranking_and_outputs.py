"""Ranking without hot groups, CSV extracts, and results that outlive later runs."""

import os
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from riskframe.operators import metrics
from riskframe.operators.clean import prepare
from riskframe.plans import survey
from riskframe.sources.csv import write_csv
from riskframe.sources.survey import read_survey
from tests.frames import normalise, spark_rows


def tied_scores(spark, rows=3000):
    """Scores of two groups; a third of each group shares one score, and some are missing."""
    rng = np.random.default_rng(4)
    p = np.where(rng.random(rows) < 0.33, 0.25, rng.integers(0, 400, rows) / 400)
    data = pd.DataFrame({"g": rng.integers(0, 2, rows), "response_id": range(rows), "label": rng.integers(0, 2, rows),
                         "probability": np.where(rng.random(rows) < 0.02, None, p)})
    return data, spark.createDataFrame(data.astype({"probability": float})).withColumn(
        "probability", F.nanvl("probability", F.lit(None).cast("double")))


def plain_auc(p, y):
    above, below = p[y == 1][:, None], p[y == 0][None, :]
    return float(((above > below) + 0.5 * (above == below)).mean())


def test_auc_exact_and_binned_with_ties_and_an_unscored_group(spark):
    data, scores = tied_scores(spark)
    scores = scores.unionByName(spark.createDataFrame([(7, -1, 1, None)], "g bigint, response_id bigint, label bigint, probability double"))
    exact = {r.g: r for r in metrics.roc_auc(scores, by=["g"]).collect()}
    binned = {r.g: r for r in metrics.roc_auc_binned(scores, by=["g"]).collect()}
    assert set(exact) == set(binned) == {0, 1, 7}
    assert exact[7].auc is None and binned[7].auc is None and exact[7].positives == 0
    for g, rows in data.dropna().groupby("g"):
        want = plain_auc(rows.probability.to_numpy(float), rows.label.to_numpy())
        assert abs(exact[g].auc - want) < 1e-9 and abs(binned[g].auc - want) <= 0.002
        assert binned[g].positives == exact[g].positives == rows.label.sum()


def test_lift_tiles_match_a_full_sort(spark):
    data, scores = tied_scores(spark)
    found = {(r.g, r.tile): (r.respondents, r.positives) for r in metrics.lift_table(scores, by=["g"]).collect()}
    for g, rows in data.dropna().groupby("g"):
        rows = rows.sort_values(["probability", "response_id"], ascending=[False, True])
        tile = np.arange(len(rows)) * 10 // len(rows) + 1
        assert {t: (int((tile == t).sum()), int(rows.label[tile == t].sum())) for t in range(1, 11)} == {
            t: found[g, t] for t in range(1, 11)}


def test_no_row_is_dealt_by_its_group_alone(spark):
    _, scores = tied_scores(spark, 200)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for table in (metrics.lift_table(scores, by=["g"]), metrics.roc_auc(scores, by=["g"])):
            plan = table._jdf.queryExecution().sparkPlan().toString()
            keys = re.findall(r"Join \[([^\]]*)\]", plan)
            assert keys and all("," in columns for columns in keys), keys
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_prepare_from_a_csv_extract_and_single_file_export(spark, small_dir, scratch):
    lines = survey.survey_table(spark, small_dir)
    path = write_csv(lines, os.path.join(scratch, "extract"), single_file=True)
    assert len([name for name in os.listdir(path) if name.startswith("part-")]) == 1
    got, want = prepare(read_survey(spark, path, fmt="csv")), prepare(lines)
    assert normalise(spark_rows(got, want.columns)) == normalise(spark_rows(want, want.columns))


def test_an_export_outlives_the_next_one(spark, small_dir):
    first = survey.clean_csv_round_trip(spark, small_dir)
    rows = first.count()
    assert survey.clean_csv_round_trip(spark, small_dir).count() == rows == first.count() > 0
