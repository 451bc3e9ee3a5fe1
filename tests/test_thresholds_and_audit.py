"""Threshold choice, error audit, capped BMI and saved models against plain versions."""

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from riskframe.operators import models
from riskframe.plans import intake, scores, survey, training


def f1(y, called):
    hits = int((called & (y == 1)).sum())
    whole = int(called.sum() + (y == 1).sum())
    return 2 * hits / whole if whole else 0.0


def test_thresholds_match_a_full_search(spark, odd_dir):
    data = scores.scores_table(spark, odd_dir).toPandas().dropna(subset=["probability"])
    found = {r.model_name: r for r in scores.threshold_choice(spark, odd_dir).collect()}
    assert set(found) == set(data.model_name)
    for name, rows in data.groupby("model_name"):
        val, test = rows[rows.split == "val"], rows[rows.split == "test"]
        best = max((f1(val.label, val.probability >= t), t) for t in val.probability.unique())
        assert (found[name].val_f1, found[name].threshold) == pytest.approx(best)
        assert found[name].test_f1 == pytest.approx(f1(test.label, test.probability >= best[1]))
        assert found[name].default_test_f1 == pytest.approx(f1(test.label, test.probability > 0.5))


def test_error_audit_adds_up(spark, odd_dir):
    data = scores.scores_table(spark, odd_dir).where("split = 'test'").toPandas()
    found = scores.subgroup_errors(spark, odd_dir).toPandas()
    for name, rows in found.groupby("model_name"):
        total = rows[(rows.sex == "all") & (rows.age_band == "all")].iloc[0]
        single = rows[(rows.sex != "all") & (rows.age_band != "all")]
        mine = data[data.model_name == name]
        assert total.rows == single.rows.sum() == len(mine) and total.positives == (mine.label == 1).sum()
        assert total.miss_rate == pytest.approx((mine.prediction[mine.label == 1] == 0).mean())


def test_capped_bmi_summary(spark, odd_dir):
    rows = survey.capped_bmi_rows(spark, odd_dir).toPandas()
    for r in survey.capped_bmi_summary(spark, odd_dir).collect():
        x = rows[r.column_name].to_numpy()
        assert (r["count"], r["min"], r["max"]) == (len(x), x.min(), x.max())
        assert (r["mean"], r["stddev"]) == pytest.approx((x.mean(), np.std(x, ddof=1)))


@pytest.fixture()
def quick_models(monkeypatch):
    """Fewer and shallower trees, so that the training jobs run in seconds."""
    small = {models.LOGISTIC: {}, models.FOREST: {"numTrees": 3, "maxDepth": 3}, models.BOOSTED: {"maxIter": 2, "maxDepth": 2}}
    quick = {name: lambda train, preset, fit=fit, own=small[name]: fit(train, preset=preset, **own) for name, fit in models.FITTERS.items()}
    monkeypatch.setattr(models, "FITTERS", quick)


def test_each_save_replaces_the_model_and_scores_outlive_later_runs(spark, small_dir, quick_models):
    first = training.saved_best_model(spark, small_dir).first()
    assert 0.5 < first.auc <= 1 and os.path.basename(first.path).startswith("best_model_")
    files = sorted(os.listdir(os.path.join(first.path, "metadata")))
    second = training.saved_best_model(spark, small_dir).first()
    assert sorted(os.listdir(os.path.join(second.path, "metadata"))) != files
    assert PipelineModel.load(second.path).stages

    scored = intake.score_intake_batch(spark, small_dir)
    rows = scored.count()
    assert intake.score_drift(spark, small_dir).count() > 0 and scored.count() == rows > 0
    assert scored.where("is_valid and (prediction = 1) != (probability > 0.5)").count() == 0
    pages = intake.result_pages(spark, small_dir)
    assert pages.count() == pages.select("form_id").distinct().count()
    assert pages.where("is_valid != (advice is not null) or risk_text not rlike '^[0-9]+[.][0-9]%$'").count() == 0
    assert pages.where("(verdict = 'High Risk') != (advice like 'Please consult%')").count() == 0


def test_training_table_chooses_by_test_auc(spark, small_dir, quick_models):
    table = training.train_select_save(spark, small_dir).toPandas()
    assert len(table) == 9 and set(table.split) == {"train", "val", "test"}
    test = table[table.split == "test"].sort_values(["auc", "model_order"], ascending=[False, True])
    assert test.chosen.tolist() == [True, False, False]
    alternate = training.train_alternate(spark, small_dir).toPandas()
    assert alternate[alternate.saved].model.tolist() == [models.BOOSTED] and alternate.auc.between(0, 1).all()
