"""Jobs over logged classifier scores: metrics per model and data set, tiers, selection.

Logged scores carry ``model_name, model_order, split, label, prediction, probability``
for each respondent, so every metric is checked exactly without training a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import intake as rules
from riskframe.functions.features import age_band
from riskframe.operators import calibration, comparison, metrics
from riskframe.operators.latest import latest_response
from riskframe.sources import survey as schemas
from riskframe.sources.models import load_model, save_model
from riskframe.sources.tables import load_table
from riskframe.sources.workspace import work_dir


def scores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "model_scores", schemas.SCORES_SCHEMA)


def accuracy_by_model(spark, data_dir):
    return metrics.accuracy(scores_table(spark, data_dir))


def confusion_by_model(spark, data_dir):
    return metrics.confusion_matrix(scores_table(spark, data_dir))


def positive_class_by_model(spark, data_dir):
    return metrics.positive_class_metrics(scores_table(spark, data_dir))


def weighted_by_model(spark, data_dir):
    return metrics.weighted_metrics(scores_table(spark, data_dir))


def auc_by_model(spark, data_dir):
    return metrics.roc_auc(scores_table(spark, data_dir))


def binned_auc_by_model(spark, data_dir):
    return metrics.roc_auc_binned(scores_table(spark, data_dir))


def evaluate_scores(spark, data_dir):
    return metrics.evaluate(scores_table(spark, data_dir))


def test_set_metrics(df: DataFrame, split: str = "test") -> DataFrame:
    """Per model on one set: order, n, AUC, accuracy and weighted metrics."""
    rows = df.where(F.col("split") == split)
    by = ["model_name", "model_order"]
    ev = metrics.evaluate(rows, by=by)
    return ev.select(*by, "n", "auc", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def compare_logged_models(spark, data_dir):
    return test_set_metrics(scores_table(spark, data_dir))


def best_logged_model(spark, data_dir):
    """The logged model with the highest test AUC, ties to the lower model order."""
    rows = scores_table(spark, data_dir).where(F.col("split") == "test")
    auc = metrics.roc_auc(rows, by=["model_name", "model_order"])
    return metrics.best_model(auc.withColumn("split", F.lit("test")))


def logged_verdicts(spark, data_dir):
    s = scores_table(spark, data_dir)
    return s.select("response_id", "model_name", "prediction", rules.risk_verdict().alias("verdict"))


def logged_tiers(spark, data_dir):
    s = scores_table(spark, data_dir)
    return s.select("response_id", "model_name", "probability",
                    rules.risk_percent().alias("risk_percent"), rules.risk_tier().alias("tier"))


def tier_counts(spark, data_dir):
    """Rows per (model, set, tier) and rows whose verdict disagrees with the tier."""
    s = scores_table(spark, data_dir).select(
        "model_name", "split", rules.risk_tier().alias("tier"), rules.risk_verdict().alias("verdict")
    )
    high, low = F.lit("High Risk"), F.lit("Low Risk")
    mismatch = ((F.col("verdict") == high) & F.col("tier").isin("Low Risk", "Moderate Risk")) | (
        (F.col("verdict") == low) & F.col("tier").isin("High Risk", "Moderate Risk"))
    return s.groupBy("model_name", "split", "tier").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(mismatch, F.lit(False))).alias("mismatched")
    )


def auc_by_site(spark, data_dir):
    """Exact test AUC per model and collecting site of each respondent's latest line.

    Both sides grow with the data, so this is a shuffle join on response_id; the latest
    line is reduced to ``(response_id, site_code)`` before the join.
    """
    from riskframe.plans.survey import survey_table

    lines = survey_table(spark, data_dir).select("response_id", "site_code", "loaded_ts", "source_file")
    sites = latest_response(lines).select("response_id", "site_code")
    rows = scores_table(spark, data_dir).where((F.col("split") == "test") & F.col("probability").isNotNull())
    joined = rows.join(sites, "response_id", "inner")
    return metrics.roc_auc(joined, by=["model_name", "site_code"])


def calibration_by_band(spark, data_dir):
    """Observed positive rate against mean logged probability in ten probability bands,
    per model and data set."""
    return metrics.calibration(scores_table(spark, data_dir))


def model_disagreement(spark, data_dir):
    """Respondents per data set on whose predicted class the logged models do not all
    agree, and which model is the odd one out."""
    return metrics.disagreement(scores_table(spark, data_dir))


def lift_by_decile(spark, data_dir):
    """Per model on the test set: positives captured in each tenth of respondents ranked
    by logged probability, the gains table behind a screening cut-off."""
    rows = scores_table(spark, data_dir).where(F.col("split") == "test")
    return metrics.lift_table(rows)


def threshold_choice(spark, data_dir):
    """Each model's best decision threshold on validation scores, and its gain on the test set."""
    return metrics.choose_thresholds(scores_table(spark, data_dir))


def subgroup_errors(spark, data_dir):
    """Test-set errors of each model by sex and age band of the respondent's latest line."""
    from riskframe.plans.survey import survey_table

    lines = survey_table(spark, data_dir).select("response_id", "loaded_ts", "source_file", "Sex", "Age")
    sex = F.when(F.col("Sex") == 0, "Female").when(F.col("Sex") == 1, "Male")
    people = latest_response(lines).select("response_id", sex.alias("sex"), age_band("Age").alias("age_band"))
    rows = scores_table(spark, data_dir).where(F.col("split") == "test").join(people, "response_id", "left")
    return metrics.error_rates_by_group(rows.fillna("unknown", ["sex", "age_band"]))


def auc_leads(spark, data_dir):
    """Whether one model's lead in test AUC over another is more than chance."""
    return comparison.auc_leads(scores_table(spark, data_dir).where(F.col("split") == "test"))


def recalibrated_scores(spark, data_dir):
    """Logged probabilities corrected to the rates observed on the validation set, and their tier.

    The curves are saved, and the newest ones are applied from there; ``load_model`` restores
    them for scores that are logged later.
    """
    logged = scores_table(spark, data_dir)
    curves = calibration.fit_curves(logged.where("split = 'val'"))
    path = save_model(curves, work_dir(spark, data_dir, "calibration"), "Calibration Curves")
    found = load_model(path).transform(logged.select("response_id", "model_name", "probability"))
    return found.select("response_id", "model_name", "probability", "calibrated", rules.risk_tier("calibrated").alias("calibrated_tier"))
