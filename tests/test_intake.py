"""Intake forms: validity reasons, codes, summaries and end-to-end assessment."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from riskframe import spec
from riskframe.operators import intake
from tests.rows import NAN, form, intake_frame


def test_reasons_are_listed_in_form_order(spark):
    df = intake_frame(spark, [
        form(1), form(2, sex="male", bmi=81.0, ment_days=31), form(3, age_group=" 60-64", smoker=None),
        form(4, bmi=NAN, phys_days=-1), form(5, age_group=None, sex=None, bmi=None, phys_days=None),
        form(5), form(6, bmi=10.0, phys_days=30, ment_days=0),
    ])
    got = {r.form_id: (r.is_valid, r.invalid_fields) for r in intake.validate_intake(df).collect()}
    assert got[1] == (True, None)
    assert got[2] == (False, "sex,bmi,ment_days")
    assert got[3] == (False, "age_group,smoker")
    assert got[4] == (False, "bmi,phys_days")
    assert got[6] == (True, None)


def test_retried_rows_count_once(spark):
    df = intake_frame(spark, [form(1), form(1), form(1, revision=2, bmi=30.0)])
    assert intake.validate_intake(df).count() == 2


def test_defaults_encode_like_the_form(spark):
    row = intake.intake_features(intake_frame(spark, [form(1)])).first()
    assert (row.Age, row.BMI, row.Sex, row.PhysActivity) == (9.0, 24.5, 1.0, 1.0)
    assert (row.AgeGroup, row.AgeBand, row.LifestyleProfile) == ("60-64", "50-64", "Healthy")
    assert row.RiskScore == 0.0 and row.DiseaseCount == 0.0 and row.ObeseFlag == 0.0


def test_summary_uses_raw_values(spark):
    df = intake_frame(spark, [form(1, ment_days=88, phys_days=2, high_bp=True, stroke=True, smoker=True,
                                   active=False, bmi=18.5), form(2, fruits=None)])
    got = {r.form_id: r for r in intake.health_summary(df).collect()}
    assert (got[1].stress_index, got[1].disease_count, got[1].lifestyle_score, got[1].bmi_status) == (
        90, 2, 2, "Normal weight")
    assert got[2].lifestyle_score is None


def tiny_model(spark):
    rows = [(float(a), float(b), float(a > 6)) for a in range(1, 14) for b in range(0, 3)]
    df = spark.createDataFrame(rows, "Age double, DiseaseCount double, label double")
    stages = [VectorAssembler(inputCols=["Age", "DiseaseCount"], outputCol="features"),
              LogisticRegression(labelCol="label", maxIter=50)]
    return Pipeline(stages=stages).fit(df)


def test_assess_keeps_invalid_rows_with_null_scores(spark):
    df = intake_frame(spark, [form(1, age_group="80+"), form(2, age_group="18-24"), form(3, sex="x"), form(3)])
    out = {(r.form_id, r.revision): r for r in intake.assess(tiny_model(spark), df).collect()}
    assert len(out) == 3
    invalid = out[(3, 1)]
    assert invalid.is_valid is False and invalid.prediction is None and invalid.tier is None
    for key in ((1, 1), (2, 1)):
        r = out[key]
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == int(r.probability > 0.5)
        assert r.verdict == ("High Risk" if r.prediction == 1 else "Low Risk")
        assert r.risk_percent == r.probability * 100.0
    assert out[(1, 1)].prediction == 1 and out[(2, 1)].prediction == 0
    assert list(spec.INTAKE_SEXES) == ["Female", "Male"]


def test_tier_edges(spark):
    from riskframe.functions.intake import risk_tier

    df = spark.createDataFrame([(p,) for p in [0.2999, 0.3, 0.6999, 0.7, 1.0, None]], "probability double")
    assert [r[0] for r in df.select(risk_tier()).collect()] == [
        "Low Risk", "Moderate Risk", "Moderate Risk", "High Risk", "High Risk", None]
