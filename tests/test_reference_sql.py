"""Every job with a reference statement returns the same rows as DuckDB, on the small
tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from riskframe.plans import intake, population, scores, sql, survey, training
from riskframe.streaming import intake as intake_streams
from riskframe.streaming import survey_clean, upserts
from tests.frames import differences, duck_connection

CASES = [
    (survey.general_health_labels, sql.GENERAL_HEALTH_LABELS),
    (survey.bmi_categories, sql.BMI_CATEGORIES),
    (survey.bmi_categories_right_closed, sql.BMI_CATEGORIES_RIGHT_CLOSED),
    (survey.age_group_labels, sql.AGE_GROUP_LABELS),
    (survey.age_bands, sql.AGE_BANDS),
    (survey.lifestyle_risk_scores, sql.LIFESTYLE_RISK_SCORES),
    (survey.disease_counts, sql.DISEASE_COUNTS),
    (survey.health_stress_indices, sql.HEALTH_STRESS_INDICES),
    (survey.healthcare_scores, sql.HEALTHCARE_SCORES),
    (survey.obese_flags, sql.OBESE_FLAGS),
    (survey.lifestyle_profiles, sql.LIFESTYLE_PROFILES),
    (survey.typed_survey, sql.TYPED_SURVEY),
    (survey.survey_shape, sql.SURVEY_SHAPE),
    (survey.survey_schema, sql.SURVEY_SCHEMA_REPORT),
    (survey.survey_null_counts, sql.SURVEY_NULL_COUNTS),
    (survey.describe_survey, sql.DESCRIBE_SURVEY),
    (survey.describe_survey_quartiles, sql.DESCRIBE_SURVEY_QUARTILES),
    (survey.survey_profile, sql.SURVEY_PROFILE),
    (survey.survey_duplicates, sql.SURVEY_DUPLICATES),
    (survey.survey_class_counts, sql.SURVEY_CLASS_COUNTS),
    (survey.survey_range_violations, sql.SURVEY_RANGE_VIOLATIONS),
    (survey.survey_cleaning_funnel, sql.SURVEY_CLEANING_FUNNEL),
    (survey.complete_lines, sql.COMPLETE_LINES),
    (survey.distinct_answers, sql.DISTINCT_ANSWERS),
    (survey.day_range_lines, sql.DAY_RANGE_LINES),
    (survey.bmi_exact_quantile_row, sql.BMI_EXACT_QUANTILES),
    (survey.capped_bmi_rows, sql.CAPPED_BMI_ROWS),
    (survey.prepared_survey, sql.PREPARED_SURVEY),
    (survey.prepare_export, sql.PREPARED_SURVEY),
    (survey.clean_csv_round_trip, sql.PREPARED_SURVEY),
    (survey.model_inputs, sql.MODEL_INPUTS),
    (survey.band_profile_positive_rates, sql.BAND_PROFILE_POSITIVE_RATES),
    (survey.site_profile, sql.SITE_PROFILE),
    (survey.region_positive_rates, sql.REGION_POSITIVE_RATES),
    (upserts.survey_load_merge, sql.LATEST_RESPONSES),
    (survey_clean.stream_survey_clean_append, sql.CLEAN_STREAM_ROWS),
    (scores.accuracy_by_model, sql.ACCURACY),
    (scores.confusion_by_model, sql.CONFUSION_MATRIX),
    (scores.positive_class_by_model, sql.POSITIVE_CLASS_METRICS),
    (scores.weighted_by_model, sql.WEIGHTED_METRICS),
    (scores.auc_by_model, sql.ROC_AUC),
    (scores.evaluate_scores, sql.EVALUATE_SCORES),
    (scores.compare_logged_models, sql.COMPARE_MODELS),
    (scores.best_logged_model, sql.BEST_MODEL),
    (scores.logged_verdicts, sql.LOGGED_VERDICTS),
    (scores.logged_tiers, sql.LOGGED_TIERS),
    (scores.tier_counts, sql.TIER_COUNTS),
    (scores.auc_by_site, sql.AUC_BY_SITE),
    (intake.validated_forms, sql.VALIDATED_FORMS),
    (intake.encoded_forms, sql.ENCODED_FORMS),
    (intake.form_summaries, sql.FORM_SUMMARIES),
    (intake.form_features, sql.FORM_FEATURES),
    (intake.invalid_reasons, sql.INVALID_REASONS),
    (upserts.intake_current_forms, sql.CURRENT_FORMS),
    (intake_streams.stream_intake_validation_counts, sql.HOURLY_VALIDATION_COUNTS),
    (training.category_indices, sql.CATEGORY_INDICES),
    (scores.calibration_by_band, sql.CALIBRATION_BY_BAND),
    (scores.model_disagreement, sql.MODEL_DISAGREEMENT),
    (survey.site_load_delay, sql.SITE_LOAD_DELAY),
    (survey.positive_rate_by_feature_level, sql.POSITIVE_RATE_BY_FEATURE_LEVEL),
    (scores.lift_by_decile, sql.LIFT_BY_DECILE),
    (intake.revision_changes, sql.REVISION_CHANGES),
    (intake.similar_respondents, sql.SIMILAR_RESPONDENTS),
    (population.area_disease_rates, sql.AREA_DISEASE_RATES),
    (population.public_use_file, sql.PUBLIC_USE_FILE),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,statement", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    diff = differences(job(spark, data_dir), duck_connection(data_dir), statement)
    assert not diff, "\n".join(diff)


def test_preview_is_the_first_rows_in_key_order(spark, small_dir):
    con = duck_connection(small_dir)
    assert not differences(survey.preview_survey(spark, small_dir), con, sql.PREVIEW_SURVEY)
