"""Jobs over the raw survey table: typed read, derived features, profiling, cleaning, export.

Every job takes ``(spark, data_dir)`` and reads ``<data_dir>/survey_responses.parquet``
with the declared schema, so no job pays for schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions import features as feat
from riskframe.operators import clean, profiling
from riskframe.sources import survey as schemas
from riskframe.sources.csv import read_csv, write_csv
from riskframe.sources.tables import load_table
from riskframe.sources.workspace import run_dir


def survey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw survey lines with the declared schema."""
    return load_table(spark, data_dir, "survey_responses", schemas.SURVEY_SCHEMA)


def sites_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "survey_sites", schemas.SITES_SCHEMA)


def prepared_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned training table: distinct complete answers inside the day range, with
    capped BMI and the ten derived features."""
    return clean.prepare(survey_table(spark, data_dir))


def typed_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey read with its declared schema instead of an inference pass."""
    return survey_table(spark, data_dir)


def _feature(spark, data_dir, inputs, name, expr) -> DataFrame:
    return survey_table(spark, data_dir).select("response_id", *inputs, expr.alias(name))


def general_health_labels(spark, data_dir):
    """GenHlth as a word."""
    return _feature(spark, data_dir, ["GenHlth"], "GenHlth_Factor", feat.general_health_label())


def bmi_categories(spark, data_dir):
    """Weight class, each class closed at its lower edge."""
    return _feature(spark, data_dir, ["BMI"], "BMI_Category", feat.bmi_category())


def bmi_categories_right_closed(spark, data_dir):
    """Weight class, each class closed at its upper edge."""
    return _feature(spark, data_dir, ["BMI"], "BMI_Category", feat.bmi_category_right_closed())


def age_group_labels(spark, data_dir):
    """Five-year age label of the age code."""
    return _feature(spark, data_dir, ["Age"], "AgeGroup", feat.age_group())


def age_bands(spark, data_dir):
    """Broad age band of the age code."""
    return _feature(spark, data_dir, ["Age"], "AgeBand", feat.age_band())


HABITS = ["Smoker", "HvyAlcoholConsump", "PhysActivity", "Fruits", "Veggies"]


def lifestyle_risk_scores(spark, data_dir):
    """Unhealthy habits counted from 0 to 5."""
    return _feature(spark, data_dir, HABITS, "RiskScore", feat.risk_score())


def disease_counts(spark, data_dir):
    """Diagnosed conditions added up."""
    return _feature(spark, data_dir, ["HighBP", "HighChol", "Diabetes", "Stroke"], "DiseaseCount", feat.disease_count())


def health_stress_indices(spark, data_dir):
    """Poor mental plus physical health days."""
    return _feature(spark, data_dir, ["MentHlth", "PhysHlth"], "HealthStressIndex", feat.health_stress_index())


def healthcare_scores(spark, data_dir):
    """Access to care from 0 to 2."""
    return _feature(spark, data_dir, ["AnyHealthcare", "NoDocbcCost"], "HealthcareScore", feat.healthcare_score())


def obese_flags(spark, data_dir):
    """1 when raw BMI is at least 30."""
    return _feature(spark, data_dir, ["BMI"], "ObeseFlag", feat.obese_flag())


def lifestyle_profiles(spark, data_dir):
    """Healthy, ModerateRisk or HighRisk from the lifestyle risk score."""
    return _feature(spark, data_dir, HABITS, "LifestyleProfile", feat.lifestyle_profile(feat.risk_score()))


def preview_survey(spark, data_dir):
    """The first five raw lines by response_id, loaded_ts and source_file."""
    return profiling.preview(survey_table(spark, data_dir), 5)


def survey_shape(spark, data_dir):
    return profiling.table_shape(survey_table(spark, data_dir))


def survey_schema(spark, data_dir):
    return profiling.schema_report(survey_table(spark, data_dir))


def survey_null_counts(spark, data_dir):
    return profiling.null_counts(survey_table(spark, data_dir))


def describe_survey(spark, data_dir):
    return profiling.describe(survey_table(spark, data_dir))


def describe_survey_quartiles(spark, data_dir):
    return profiling.describe_quartiles(survey_table(spark, data_dir))


def survey_profile(spark, data_dir):
    return profiling.survey_profile_report(survey_table(spark, data_dir))


def survey_duplicates(spark, data_dir):
    return profiling.duplicate_count(survey_table(spark, data_dir))


def survey_class_counts(spark, data_dir):
    return profiling.class_counts(survey_table(spark, data_dir))


def _distinct_complete(spark, data_dir) -> DataFrame:
    return clean.drop_duplicates(clean.drop_missing(survey_table(spark, data_dir)))


def survey_range_violations(spark, data_dir):
    """Day counts above 30 among distinct complete answers."""
    return profiling.range_violations(_distinct_complete(spark, data_dir))


def survey_cleaning_funnel(spark, data_dir):
    return profiling.cleaning_funnel(survey_table(spark, data_dir))


def complete_lines(spark, data_dir):
    """Raw lines without a missing answer, all columns."""
    return clean.drop_missing(survey_table(spark, data_dir))


def distinct_answers(spark, data_dir):
    """Distinct combinations of the 18 answers, missing values included."""
    return clean.drop_duplicates(survey_table(spark, data_dir))


def day_range_lines(spark, data_dir):
    """Raw lines whose poor-health day counts are at most 30."""
    return clean.filter_range(survey_table(spark, data_dir))


def bmi_exact_quantile_row(spark, data_dir):
    """Exact BMI quantiles of the distinct complete answers."""
    probs = (0.01, 0.25, 0.5, 0.75, 0.99)
    return clean.quantile_bounds(_distinct_complete(spark, data_dir), "BMI", probs,
                                 names=("p01", "p25", "p50", "p75", "p99"))


def bmi_approx_quantile_row(spark, data_dir):
    """Sketch BMI quantiles (rank error 1%) of the distinct complete answers."""
    return clean.approx_bounds(_distinct_complete(spark, data_dir), "BMI", spec.WINSOR_PROBS, 0.01)


def capped_bmi_rows(spark, data_dir):
    """Distinct complete answers with BMI clipped to its exact 1st and 99th percentiles."""
    return clean.winsorize(_distinct_complete(spark, data_dir), "BMI")


def capped_bmi_summary(spark, data_dir):
    """Count, mean, spread and extremes of BMI before and after capping."""
    measures = {"count": F.count, "mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    names = ("BMI", "BMI_capped")
    summary = capped_bmi_rows(spark, data_dir).agg(*[
        F.struct(F.lit(c).alias("column_name"), *[f(c).alias(name) for name, f in measures.items()]).alias(c) for c in names])
    return summary.select(F.inline(F.array(*names)))


def model_inputs(spark, data_dir):
    """The label and the 18 model inputs of every prepared row."""
    return clean.select_features(prepared_survey(spark, data_dir))


def band_profile_positive_rates(spark, data_dir):
    """Heart disease prevalence per (AgeBand, LifestyleProfile) among prepared rows."""
    prepared = prepared_survey(spark, data_dir)
    return prepared.groupBy("AgeBand", "LifestyleProfile").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(spec.LABEL) == 1).alias("positives")
    ).withColumn("positive_rate", F.col("positives") / F.col("rows"))


def site_profile(spark, data_dir):
    """Lines, respondents, incomplete and labelled lines per collecting site."""
    return profiling.profile_by_site(survey_table(spark, data_dir))


def region_positive_rates(spark, data_dir):
    """Prevalence per region over each respondent's latest line."""
    from riskframe.operators.latest import latest_response

    lines = survey_table(spark, data_dir).select("response_id", "site_code", "loaded_ts", "source_file", spec.LABEL)
    latest = latest_response(lines)
    sites = sites_table(spark, data_dir).select("site_code", "region")
    # The site list is a fixed reference table of a few dozen rows.
    joined = latest.join(F.broadcast(sites), "site_code", "left").withColumn(
        "region", F.coalesce("region", F.lit("unknown"))
    )
    lab = F.col(spec.LABEL)
    return joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("respondents"), F.count(lab).alias("labelled"),
        F.count_if(lab == 1).alias("positives"),
    ).withColumn("positive_rate", F.try_divide(F.col("positives").cast("double"), F.col("labelled")))


def export_prepared(survey: DataFrame, out_path: str, report_path: str | None = None,
                    single_file: bool = False) -> DataFrame:
    """Clean ``survey``, write the result as CSV with a header, and report the funnel.

    The report holds the row counts raw, without missing answers and distinct, and the
    day-range violations among distinct rows; it is written next to the export when a
    path is given. Returns the export read back from storage.
    """
    write_csv(clean.prepare(survey), out_path, single_file=single_file)
    if report_path is not None:
        funnel = profiling.cleaning_funnel(survey)
        violations = profiling.range_violations(clean.drop_duplicates(clean.drop_missing(survey)))
        v = violations.select(F.struct("*")).scalar()
        funnel.select("*", *[v.getField(c).alias(c) for c in violations.columns]).write.mode(
            "overwrite").parquet(report_path)
    return read_csv(survey.sparkSession, out_path, schema=schemas.PREPARED_SCHEMA)


def prepare_export(spark, data_dir):
    """Clean the raw answers and write the training CSV into the work folder."""
    out = run_dir(spark, data_dir, "export")
    return export_prepared(survey_table(spark, data_dir), f"{out}/survey_clean", f"{out}/cleaning_report")


def clean_csv_round_trip(spark, data_dir):
    """Write the prepared rows as a CSV folder with headers and read them back."""
    out = run_dir(spark, data_dir, "export")
    write_csv(prepared_survey(spark, data_dir), out)
    return read_csv(spark, out, schema=schemas.PREPARED_SCHEMA)


def site_load_delay(spark, data_dir):
    """Per collecting site: late loads, lines with no interview time, median load delay."""
    return profiling.load_delay_by_site(survey_table(spark, data_dir))


# Derived features whose levels are reported; the capped BMI is continuous and left out.
LEVEL_FEATURES = [c for c in spec.DERIVED_COLUMNS if c != "BMI_capped"]


def positive_rate_by_feature_level(spark, data_dir):
    """Heart-disease prevalence at every level of every derived feature of prepared rows."""
    return profiling.positive_rate_by_level(prepared_survey(spark, data_dir), LEVEL_FEATURES)
