"""The three classifiers, what they predict, and the jobs that choose among them."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.operators import metrics, models
from riskframe.plans import training
from riskframe.sources.models import load_model


def solved(x, y, steps=6000, alpha=0.01, share=0.5):
    """The penalised logistic regression by plain accelerated proximal gradient steps."""
    x = np.column_stack([x, np.ones(len(x))])
    rate = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    w = ahead = np.zeros(x.shape[1])
    l1, l2 = np.full(x.shape[1], alpha * share), np.full(x.shape[1], alpha * (1 - share))
    l1[-1] = l2[-1] = 0
    for k in range(steps):
        gradient = x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) / len(x) + l2 * ahead
        new = ahead - rate * gradient
        new = np.sign(new) * np.maximum(np.abs(new) - rate * l1, 0)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


def test_logistic_coefficients_match_a_direct_solution(spark, small_dir):
    found = {row.term: row.coefficient for row in training.logistic_terms(spark, small_dir).collect()}
    prepared = training.fitting_table(spark, small_dir)
    encoder = models.fit_logistic(prepared, maxIter=1)
    rows = encoder.transform(prepared).select(vector_to_array("features").alias("x"), spec.LABEL).toPandas()
    names = training.encode.slot_names(encoder, "scaled")
    x, y = np.stack(rows.x), rows[spec.LABEL].to_numpy()
    expected = dict(zip([*names, "intercept"], solved(x, y)))
    assert set(found) == set(expected) and len(names) == 36
    for term, value in expected.items():
        assert abs(found[term] - value) <= max(0.001, 0.01 * abs(value)), term


@pytest.mark.parametrize("job", [training.forest_scores, training.boosted_scores])
def test_tree_scores_keep_their_laws(spark, small_dir, job):
    scored = job(spark, small_dir).cache()
    prepared = training.prepared_survey(spark, small_dir).select(*training.KEEP)
    assert scored.select(*training.KEEP).exceptAll(prepared).isEmpty() and prepared.exceptAll(scored.select(*training.KEEP)).isEmpty()
    assert scored.where("probability is null or probability < 0 or probability > 1 or prediction != int(probability > 0.5)").isEmpty()
    # Inputs leave out these answers, so rows that differ only there must agree.
    inputs = [c for c in training.KEEP if c not in (spec.LABEL, "GenHlth", "AnyHealthcare", "NoDocbcCost", "Fruits", "Veggies")]
    same = scored.groupBy(*inputs, F.expr("Fruits + Veggies")).agg(F.count_distinct("probability").alias("n"))
    assert same.where("n > 1").isEmpty()
    assert metrics.roc_auc(scored, by=[], label=spec.LABEL).first().auc >= 0.72


@pytest.mark.parametrize("name, rows", [(models.FOREST, 4), (models.BOOSTED, 3)])
def test_trees_grow_on_one_weighted_row_for_equal_people(spark, monkeypatch, name, rows):
    seen = []

    class Watched(models._ESTIMATORS[name]):
        def _fit(self, dataset):
            seen.append((dataset.count(), dataset.rdd.getNumPartitions(), dataset.agg(F.sum(self.getWeightCol())).first()[0]))
            return super()._fit(dataset)

    monkeypatch.setitem(models._ESTIMATORS, name, Watched)
    inputs = {c: F.lit(1.0) for c in spec.NUMERIC_INPUTS} | {c: F.lit("a") for c in spec.CATEGORICAL_INPUTS}
    # 16 people with label 1; 4 with label 0, of whom two differ in BMI.
    people = spark.range(0, 20, 1, 3 * spark.sparkContext.defaultParallelism).withColumns(inputs)
    people = people.withColumns({spec.LABEL: F.expr("double(id < 16)"), "BMI": F.expr("if(id < 18, 24.3, 30.0)")})
    model = models.FITTERS[name](people, **({"numTrees": 2} if name == models.FOREST else {"maxIter": 2}))
    assert seen == [(rows, spark.sparkContext.defaultParallelism, 20.0)]
    assert models.score(model, people).where("probability between 0 and 1").count() == 20


def test_bmi_steps_send_people_where_thresholds_do(spark):
    inputs = {c: F.lit(1.0) for c in spec.NUMERIC_INPUTS} | {c: F.lit("a") for c in spec.CATEGORICAL_INPUTS}
    people = spark.createDataFrame([(24.25,), (24.26,), (24.75,), (24.8,), (float("nan"),)], "v double").withColumns(inputs)
    steps = models.weighted_rows(people.withColumn("BMI", F.col("v")).withColumn(spec.LABEL, F.lit(0.0)), spec.LABEL)
    found = {str(row.BMI): row.weight for row in steps.collect()}
    assert found == {"24.0": 1.0, "24.5": 2.0, "25.0": 1.0, "nan": 1.0}


def test_saved_model_predicts_class_and_probability_alike(spark, small_dir):
    classes, chances = training.predicted_classes(spark, small_dir), training.predicted_probabilities(spark, small_dir)
    both = classes.join(chances, training.KEEP)
    assert both.count() == classes.count() == chances.count() == training.prepared_survey(spark, small_dir).count()
    assert both.where("prediction is null or probability is null or prediction != int(probability > 0.5)").isEmpty()
    accuracy, majority = classes.agg(F.avg((F.col("prediction") == F.col(spec.LABEL)).cast("int")), F.avg(1 - F.col(spec.LABEL))).first()
    assert accuracy >= majority


def test_tuning_chooses_by_validation_and_keeps_the_released_model(spark, small_dir):
    released = training.best_model_path(spark, small_dir)
    candidates = [(models.LOGISTIC, "regParam", 0.01), (models.LOGISTIC, "regParam", 0.01), (models.FOREST, "maxDepth", 1)]
    rows = training.tune_on_validation(spark, small_dir, candidates).collect()
    assert [(row.candidate, row.model, row.setting) for row in rows] == [(i, name, value) for i, (name, _, value) in enumerate(candidates, 1)]
    chosen = [row for row in rows if row.chosen]
    assert len(chosen) == 1 and chosen[0].val_auc == max(row.val_auc for row in rows) and chosen[0].test_auc is not None
    # Equal candidates: the earlier one wins.
    assert rows[0].val_auc == rows[1].val_auc and not rows[1].chosen
    assert all(row.test_auc is None for row in rows if not row.chosen)
    path = training.tuned_model_path(spark, small_dir)
    assert training.best_model_path(spark, small_dir) == released != path
    assert models.score(load_model(path), training.prepared_survey(spark, small_dir)).count() > 0


def test_yearly_release_keeps_the_better_model(spark, small_dir, monkeypatch):
    few_trees = {"numTrees": 5, "maxDepth": 4, "minInstancesPerNode": 5, "seed": 1}
    few_rounds = {"maxIter": 3, "maxDepth": 3, "seed": 1}
    monkeypatch.setitem(models.PRESETS["default"], models.FOREST, ("indexed", few_trees))
    monkeypatch.setitem(models.PRESETS["default"], models.BOOSTED, ("indexed", few_rounds))
    rows = training.yearly_release(spark, small_dir).collect()
    years = training.survey_table(spark, small_dir).select(F.year("loaded_ts")).distinct().collect()
    assert [row.year for row in rows] == sorted(year for year, in years)[1:]
    assert rows[0].released and rows[0].released_auc is None
    current = None
    for row in rows:
        if current is not None:
            assert row.released == (row.candidate_auc is not None and row.candidate_auc > row.released_auc)
        current = row.year if row.released else current
        assert row.current_year == current and row.candidate_model in models.MODELS and row.trial_rows > 0
