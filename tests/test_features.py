"""Derived features on hand-built boundary rows."""

from pyspark.sql import functions as F

from riskframe.functions import features as feat
from tests.rows import NAN, survey_frame


def values(spark, expr, column, inputs):
    df = spark.createDataFrame([(float(x) if x is not None else None,) for x in inputs], f"{column} double")
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_bmi_category_edges_go_up(spark):
    got = values(spark, feat.bmi_category(), "BMI", [18.4, 18.5, 24.9, 25, 29.9, 30, 0, -3, None, NAN])
    assert got == ["Underweight", "Normal", "Normal", "Overweight", "Overweight", "Obese",
                   "Underweight", "Underweight", None, None]


def test_bmi_category_right_closed_edges_go_down(spark):
    got = values(spark, feat.bmi_category_right_closed(), "BMI", [18.5, 18.6, 25, 30, 30.1, 0, -1, None, NAN])
    assert got == ["Underweight", "Normal", "Normal", "Overweight", "Obese", None, None, None, None]


def test_age_group_truncates_and_rejects_out_of_range(spark):
    got = values(spark, feat.age_group(), "Age", [1, 1.9, 12, 13, 0, 14, -1, None, NAN])
    assert got == ["18-24", "18-24", "75-79", "80+", None, None, None, None, None]


def test_age_band_is_open_ended(spark):
    got = values(spark, feat.age_band(), "Age", [0, -2, 3, 4, 6, 7, 9, 10, 11, 12, 14, None, NAN])
    assert got == ["18-34", "18-34", "18-34", "35-49", "35-49", "50-64", "50-64", "65-74", "65-74",
                   "75+", "75+", None, None]


def test_general_health_label(spark):
    got = values(spark, feat.general_health_label(), "GenHlth", [1, 2, 3, 4, 5, 5.7, 0, 7, 9, None, NAN])
    assert got == ["Excellent", "Very Good", "Good", "Fair", "Poor", "Poor", None, None, None, None, None]


def test_scores_and_counts(spark):
    df = survey_frame(spark, [
        dict(Smoker=1.0, HvyAlcoholConsump=1.0, PhysActivity=0.0, Fruits=0.0, Veggies=0.0,
             HighBP=1.0, HighChol=1.0, Stroke=1.0, Diabetes=2.0, AnyHealthcare=0.0, NoDocbcCost=1.0,
             MentHlth=88.0, PhysHlth=2.0, BMI=30.0),
        dict(Smoker=None, Diabetes=NAN, MentHlth=None, BMI=NAN, AnyHealthcare=1.5),
    ])
    out = df.select(*[v.alias(k) for k, v in feat.derived_features().items()]).collect()
    first, second = out
    assert (first.RiskScore, first.LifestyleProfile) == (5, "HighRisk")
    assert first.DiseaseCount == 5
    assert first.HealthcareScore == 0
    assert first.HealthStressIndex == 90.0
    assert first.ObeseFlag == 1 and first.BMI_Category == "Obese"
    assert second.RiskScore is None and second.LifestyleProfile is None
    assert second.DiseaseCount is None and second.HealthStressIndex is None
    assert second.ObeseFlag is None and second.BMI_Category is None
    assert second.HealthcareScore == 2


def test_lifestyle_profile_thresholds(spark):
    df = spark.createDataFrame([(s,) for s in [0, 1, 2, 3, 4, 5, None]], "RiskScore int")
    got = [r[0] for r in df.select(feat.lifestyle_profile()).collect()]
    assert got == ["Healthy", "Healthy", "ModerateRisk", "ModerateRisk", "HighRisk", "HighRisk", None]


def test_features_stay_in_generated_code(spark, small_dir):
    from riskframe.plans.survey import prepared_survey

    plan = prepared_survey(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
