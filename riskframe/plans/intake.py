"""Jobs over intake form submissions: validation, codes, summaries, model inputs, scoring."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions import intake as rules
from riskframe.functions.features import bmi_category
from riskframe.operators import clean, comparison, intake, peers, reasons
from riskframe.operators.latest import current_form, latest_response
from riskframe.sources import survey as schemas
from riskframe.sources.models import load_model
from riskframe.sources.tables import load_table
from riskframe.sources.workspace import run_dir


def intake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "intake_forms", schemas.INTAKE_SCHEMA)


def validated_forms(spark, data_dir):
    return intake.validate_intake(intake_table(spark, data_dir))


def encoded_forms(spark, data_dir):
    return intake.encode_intake(intake_table(spark, data_dir))


def form_summaries(spark, data_dir):
    return intake.health_summary(intake_table(spark, data_dir))


def form_features(spark, data_dir):
    return intake.intake_features(intake_table(spark, data_dir))


def invalid_reasons(spark, data_dir):
    """Invalid submissions per channel and failed field; one count per field failed."""
    subs = intake.distinct_submissions(intake_table(spark, data_dir)).select(
        "channel", rules.invalid_fields().alias("invalid_fields"))
    fields = subs.where(F.col("invalid_fields").isNotNull()).select(
        "channel", F.explode(F.split("invalid_fields", ",")).alias("field"))
    return fields.groupBy("channel", "field").agg(F.count(F.lit(1)).alias("submissions"))


def revision_changes(spark, data_dir):
    """Per form and received revision after the first: which answers changed since the
    previous received revision, to see what people correct before the final score."""
    return intake.revision_changes(intake_table(spark, data_dir))


def score_forms(spark: SparkSession, data_dir: str, model_path: str, out_path: str) -> DataFrame:
    """Score every submission with the model at ``model_path``; write and return the table."""
    scored = intake.assess(load_model(model_path), intake_table(spark, data_dir))
    scored.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def score_intake_batch(spark, data_dir):
    """Every submission scored with the saved best model, written to the work folder."""
    from riskframe.plans.training import best_model_path

    return score_forms(spark, data_dir, best_model_path(spark, data_dir),
                       run_dir(spark, data_dir, "scoring"))


#: What a person is told to do, by verdict.
ADVICE = {
    "High Risk": "Please consult with a healthcare professional for a comprehensive cardiac evaluation.",
    "Low Risk": "Continue maintaining a healthy lifestyle to keep your heart healthy!",
}


def result_pages(spark, data_dir):
    """Each person's result page: the current form's validity and health summary, and for
    valid forms the risk, verdict, advice and tier. Written as a table of its own."""
    from riskframe.plans.training import best_model_path

    forms = current_form(intake_table(spark, data_dir))
    scored = intake.assess(load_model(best_model_path(spark, data_dir)), forms)
    advice = F.when(F.col("verdict") == "High Risk", ADVICE["High Risk"]).when(F.col("verdict") == "Low Risk", ADVICE["Low Risk"])
    risk = F.when(F.col("probability").isNotNull(), F.format_string("%.1f%%", F.col("probability") * 100))
    pages = scored.join(intake.health_summary(forms), intake.KEY).select(
        *intake.KEY, "is_valid", "invalid_fields", "stress_index", "disease_count", "lifestyle_score", "bmi_status",
        "probability", risk.alias("risk_text"), "verdict", advice.alias("advice"), "tier")
    out = run_dir(spark, data_dir, "result_pages")
    pages.write.parquet(out)
    return spark.read.parquet(out)


def score_drift(spark, data_dir):
    """Per week of submission and channel, the share of valid scored forms in each risk
    tier, to watch the scored population drift away from the training survey."""
    from riskframe.plans.training import best_model_path

    model = load_model(best_model_path(spark, data_dir))
    return intake.weekly_tier_shares(intake.assess(model, intake_table(spark, data_dir), keep=["channel", "submitted_ts"]))


def loaded_model_scores(spark, data_dir):
    """The saved best model restored from its folder and applied to valid submissions."""
    from riskframe.operators.models import score
    from riskframe.plans.training import best_model_path

    path = best_model_path(spark, data_dir)
    scored = score(load_model(path), form_features(spark, data_dir), keep=intake.KEY)
    return scored.withColumn("model_folder", F.lit(os.path.basename(path)))


def habit_effects(spark, data_dir):
    """How each person's risk would change if they changed one unhealthy habit."""
    from riskframe.plans.training import best_model_path

    return intake.habit_effects(load_model(best_model_path(spark, data_dir)), intake_table(spark, data_dir))


def training_shift(spark, data_dir):
    """Each model input's distribution in the training survey against that in current valid
    forms, to catch inputs that are coded or distributed differently."""
    from riskframe.plans.survey import prepared_survey

    levels = {name: (F.col(name).cast("double") + 0.0).cast("string") for name in spec.NUMERIC_INPUTS}
    levels |= {"BMI": bmi_category("BMI"), **{name: F.col(name) for name in spec.CATEGORICAL_INPUTS}}
    forms = intake.intake_features(current_form(intake_table(spark, data_dir)))
    shift = comparison.level_shift(prepared_survey(spark, data_dir), forms, levels)
    return shift.select("input", F.col("old_levels").alias("survey_levels"), F.col("new_levels").alias("intake_levels"),
                        F.col("added_levels").alias("new_levels"), "lost_levels", "distance")


def risk_reasons(spark, data_dir):
    """What each person's age, sex, weight, conditions, poor-health days and habits add to or
    take from their risk, by the logistic regression of the training job."""
    from riskframe.plans.training import logistic_on_train_set

    model, train = logistic_on_train_set(spark, data_dir)
    forms = intake.intake_features(current_form(intake_table(spark, data_dir)))
    return reasons.risk_reasons(model, train, forms, "form_id")


def similar_respondents(spark, data_dir):
    """How many surveyed people like each person have heart disease, as evidence beside the model's risk."""
    from riskframe.plans.survey import survey_table

    respondents = clean.filter_range(clean.drop_missing(latest_response(survey_table(spark, data_dir))))
    forms = intake.encode_intake(current_form(intake_table(spark, data_dir)).where(rules.is_valid()))
    return peers.similar_respondents(forms, respondents, "form_id")
