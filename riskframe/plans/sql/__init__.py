"""Reference SQL (DuckDB dialect) stating what the jobs compute, over the raw tables
registered as views under their names. Tests run each statement and compare it with the Spark job.

Statements are written independently of the Spark code: plain CASE expressions, window
functions and ``quantile_cont`` instead of the library's column helpers.
"""

from __future__ import annotations

from riskframe import spec

COLS = spec.SURVEY_COLUMNS
COL_LIST = ", ".join(COLS)


def _miss(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))"


def _whole(c: str) -> str:
    return f"(CASE WHEN NOT {_miss(c)} THEN trunc({c})::BIGINT END)"


NO_MISSING = " AND ".join(f"NOT {_miss(c)}" for c in COLS)
ANY_MISSING = " OR ".join(_miss(c) for c in COLS)
IN_RANGE = "MentHlth <= 30 AND PhysHlth <= 30"

GENERAL_HEALTH_EXPR = (
    f"CASE {_whole('GenHlth')} WHEN 1 THEN 'Excellent' WHEN 2 THEN 'Very Good' WHEN 3 THEN 'Good' "
    "WHEN 4 THEN 'Fair' WHEN 5 THEN 'Poor' END"
)
BMI_CATEGORY_EXPR = (
    f"CASE WHEN {_miss('BMI')} THEN NULL WHEN BMI < 18.5 THEN 'Underweight' WHEN BMI < 25 THEN 'Normal' "
    "WHEN BMI < 30 THEN 'Overweight' ELSE 'Obese' END"
)
BMI_CATEGORY_RIGHT_EXPR = (
    f"CASE WHEN {_miss('BMI')} OR BMI <= 0 THEN NULL WHEN BMI <= 18.5 THEN 'Underweight' "
    "WHEN BMI <= 25 THEN 'Normal' WHEN BMI <= 30 THEN 'Overweight' ELSE 'Obese' END"
)
AGE_GROUP_EXPR = (
    f"CASE {_whole('Age')} WHEN 1 THEN '18-24' WHEN 2 THEN '25-29' WHEN 3 THEN '30-34' WHEN 4 THEN '35-39' "
    "WHEN 5 THEN '40-44' WHEN 6 THEN '45-49' WHEN 7 THEN '50-54' WHEN 8 THEN '55-59' WHEN 9 THEN '60-64' "
    "WHEN 10 THEN '65-69' WHEN 11 THEN '70-74' WHEN 12 THEN '75-79' WHEN 13 THEN '80+' END"
)
AGE_BAND_EXPR = (
    f"CASE WHEN {_miss('Age')} THEN NULL WHEN Age <= 3 THEN '18-34' WHEN Age <= 6 THEN '35-49' "
    "WHEN Age <= 9 THEN '50-64' WHEN Age <= 11 THEN '65-74' ELSE '75+' END"
)
RISK_SCORE_EXPR = (
    f"({_whole('Smoker')} + {_whole('HvyAlcoholConsump')} + (1 - {_whole('PhysActivity')}) "
    f"+ (1 - {_whole('Fruits')}) + (1 - {_whole('Veggies')}))::INTEGER"
)
DISEASE_COUNT_EXPR = (
    f"({_whole('HighBP')} + {_whole('HighChol')} + {_whole('Diabetes')} + {_whole('Stroke')})::INTEGER"
)
STRESS_EXPR = f"CASE WHEN {_miss('MentHlth')} OR {_miss('PhysHlth')} THEN NULL ELSE MentHlth + PhysHlth END"
HEALTHCARE_EXPR = f"({_whole('AnyHealthcare')} + (1 - {_whole('NoDocbcCost')}))::INTEGER"
OBESE_EXPR = f"CASE WHEN {_miss('BMI')} THEN NULL WHEN BMI >= 30 THEN 1 ELSE 0 END"
LIFESTYLE_EXPR = (
    f"CASE WHEN {RISK_SCORE_EXPR} IS NULL THEN NULL WHEN {RISK_SCORE_EXPR} <= 1 THEN 'Healthy' "
    f"WHEN {RISK_SCORE_EXPR} <= 3 THEN 'ModerateRisk' ELSE 'HighRisk' END"
)

DERIVED_EXPRS = (
    f"{GENERAL_HEALTH_EXPR} AS GenHlth_Factor, {BMI_CATEGORY_EXPR} AS BMI_Category, "
    f"{AGE_GROUP_EXPR} AS AgeGroup, {AGE_BAND_EXPR} AS AgeBand, {RISK_SCORE_EXPR} AS RiskScore, "
    f"{DISEASE_COUNT_EXPR} AS DiseaseCount, {STRESS_EXPR} AS HealthStressIndex, "
    f"{HEALTHCARE_EXPR} AS HealthcareScore, {OBESE_EXPR} AS ObeseFlag, {LIFESTYLE_EXPR} AS LifestyleProfile"
)

DISTINCT_COMPLETE = f"SELECT DISTINCT {COL_LIST} FROM survey_responses WHERE {NO_MISSING}"

PREPARED_SURVEY = f"""
WITH complete AS ({DISTINCT_COMPLETE}),
bounds AS (SELECT quantile_cont(BMI, 0.01) AS lo, quantile_cont(BMI, 0.99) AS hi FROM complete)
SELECT {COL_LIST},
       CASE WHEN BMI < lo THEN lo WHEN BMI > hi THEN hi ELSE BMI END AS BMI_capped,
       {DERIVED_EXPRS}
FROM complete, bounds
WHERE {IN_RANGE}
"""

CLEAN_STREAM_ROWS = f"SELECT {COL_LIST}, {DERIVED_EXPRS} FROM ({DISTINCT_COMPLETE}) WHERE {IN_RANGE}"


def _feature(inputs: str, expr: str, name: str) -> str:
    return f"SELECT response_id, {inputs}, {expr} AS {name} FROM survey_responses"


HABITS = "Smoker, HvyAlcoholConsump, PhysActivity, Fruits, Veggies"

GENERAL_HEALTH_LABELS = _feature("GenHlth", GENERAL_HEALTH_EXPR, "GenHlth_Factor")
BMI_CATEGORIES = _feature("BMI", BMI_CATEGORY_EXPR, "BMI_Category")
BMI_CATEGORIES_RIGHT_CLOSED = _feature("BMI", BMI_CATEGORY_RIGHT_EXPR, "BMI_Category")
AGE_GROUP_LABELS = _feature("Age", AGE_GROUP_EXPR, "AgeGroup")
AGE_BANDS = _feature("Age", AGE_BAND_EXPR, "AgeBand")
LIFESTYLE_RISK_SCORES = _feature(HABITS, RISK_SCORE_EXPR, "RiskScore")
DISEASE_COUNTS = _feature("HighBP, HighChol, Diabetes, Stroke", DISEASE_COUNT_EXPR, "DiseaseCount")
HEALTH_STRESS_INDICES = _feature("MentHlth, PhysHlth", STRESS_EXPR, "HealthStressIndex")
HEALTHCARE_SCORES = _feature("AnyHealthcare, NoDocbcCost", HEALTHCARE_EXPR, "HealthcareScore")
OBESE_FLAGS = _feature("BMI", OBESE_EXPR, "ObeseFlag")
LIFESTYLE_PROFILES = _feature(HABITS, LIFESTYLE_EXPR, "LifestyleProfile")

TYPED_SURVEY = "SELECT * FROM survey_responses"

PREVIEW_SURVEY = "SELECT * FROM survey_responses ORDER BY response_id, loaded_ts, source_file LIMIT 5"

SURVEY_SHAPE = "SELECT count(*) AS rows, 23::INTEGER AS columns FROM survey_responses"

_ALL = [("response_id", "bigint"), ("site_code", "string"), ("interview_ts", "timestamp"),
        ("loaded_ts", "timestamp"), ("source_file", "string")] + [(c, "double") for c in COLS]


def _per_column(select_for) -> str:
    return "\nUNION ALL\n".join(select_for(i + 1, c, t) for i, (c, t) in enumerate(_ALL))


SURVEY_SCHEMA_REPORT = _per_column(
    lambda i, c, t: f"SELECT {i}::INTEGER AS position, '{c}' AS column_name, '{t}' AS data_type, "
                    f"count({c}) AS non_null FROM survey_responses"
)

SURVEY_NULL_COUNTS = _per_column(
    lambda i, c, t: f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE "
                    f"{_miss(c) if t == 'double' else c + ' IS NULL'}) AS missing FROM survey_responses"
)


def _describe(c: str, quartiles: bool) -> str:
    v = f"(CASE WHEN NOT {_miss(c)} THEN {c} END)"
    q = (f", quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, quantile_cont({v}, 0.75) AS q75"
         if quartiles else "")
    return (f"SELECT '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
            f"min({v}) AS min, max({v}) AS max{q} FROM survey_responses")


DESCRIBE_SURVEY = "\nUNION ALL\n".join(_describe(c, False) for c in COLS)
DESCRIBE_SURVEY_QUARTILES = "\nUNION ALL\n".join(_describe(c, True) for c in COLS)

SURVEY_DUPLICATES = f"""
SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT {COL_LIST} FROM survey_responses)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {COL_LIST} FROM survey_responses)) AS duplicate_rows
FROM survey_responses
"""

SURVEY_PROFILE = f"""
WITH per_col AS ({_per_column(
    lambda i, c, t: f"SELECT '{c}' AS column_name, {i}::INTEGER AS position, '{t}' AS data_type, "
                    f"count({c}) AS non_null, count(*) FILTER (WHERE "
                    f"{_miss(c) if t == 'double' else c + ' IS NULL'}) AS missing FROM survey_responses")}),
totals AS (SELECT count(*) AS total_rows,
                  count(*) FILTER (WHERE HeartDiseaseorAttack = 1) AS label_positive,
                  count(*) FILTER (WHERE HeartDiseaseorAttack = 0) AS label_negative,
                  count(*) FILTER (WHERE HeartDiseaseorAttack IS NULL) AS label_null FROM survey_responses),
dist AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT {COL_LIST} FROM survey_responses))
SELECT column_name, position, data_type, non_null, missing, total_rows, total_rows - distinct_rows AS duplicate_rows,
       label_positive, label_negative, label_null
FROM per_col, totals, dist
"""

SURVEY_CLASS_COUNTS = "SELECT HeartDiseaseorAttack AS label, count(*) AS rows FROM survey_responses GROUP BY 1"

SURVEY_RANGE_VIOLATIONS = f"""
SELECT count(*) FILTER (WHERE MentHlth > 30) AS ment_over_30, count(*) FILTER (WHERE PhysHlth > 30) AS phys_over_30
FROM ({DISTINCT_COMPLETE})
"""

SURVEY_CLEANING_FUNNEL = f"""
SELECT (SELECT count(*) FROM survey_responses) AS raw_rows,
       (SELECT count(*) FROM survey_responses WHERE {NO_MISSING}) AS after_missing,
       (SELECT count(*) FROM ({DISTINCT_COMPLETE})) AS after_distinct,
       (SELECT count(*) FROM ({DISTINCT_COMPLETE}) WHERE {IN_RANGE}) AS after_range
"""

COMPLETE_LINES = f"SELECT * FROM survey_responses WHERE {NO_MISSING}"
DISTINCT_ANSWERS = f"SELECT DISTINCT {COL_LIST} FROM survey_responses"
DAY_RANGE_LINES = f"SELECT * FROM survey_responses WHERE {IN_RANGE} AND NOT isnan(MentHlth) AND NOT isnan(PhysHlth)"

BMI_EXACT_QUANTILES = f"""
SELECT quantile_cont(BMI, 0.01) AS p01, quantile_cont(BMI, 0.25) AS p25, quantile_cont(BMI, 0.5) AS p50,
       quantile_cont(BMI, 0.75) AS p75, quantile_cont(BMI, 0.99) AS p99
FROM ({DISTINCT_COMPLETE})
"""

CAPPED_BMI_ROWS = f"""
WITH complete AS ({DISTINCT_COMPLETE}),
bounds AS (SELECT quantile_cont(BMI, 0.01) AS lo, quantile_cont(BMI, 0.99) AS hi FROM complete)
SELECT {COL_LIST}, CASE WHEN BMI < lo THEN lo WHEN BMI > hi THEN hi ELSE BMI END AS BMI_capped
FROM complete, bounds
"""

MODEL_INPUTS = f"""
SELECT HeartDiseaseorAttack, {", ".join(spec.NUMERIC_INPUTS)}, {", ".join(spec.CATEGORICAL_INPUTS)}
FROM ({PREPARED_SURVEY})
"""

BAND_PROFILE_POSITIVE_RATES = f"""
SELECT AgeBand, LifestyleProfile, count(*) AS rows, count(*) FILTER (WHERE HeartDiseaseorAttack = 1) AS positives,
       (count(*) FILTER (WHERE HeartDiseaseorAttack = 1))::DOUBLE / count(*) AS positive_rate
FROM ({PREPARED_SURVEY}) GROUP BY 1, 2
"""

SITE_PROFILE = f"""
SELECT site_code, count(*) AS lines, count(DISTINCT response_id) AS respondents,
       count(*) FILTER (WHERE {ANY_MISSING}) AS incomplete, count(HeartDiseaseorAttack) AS labelled,
       count(*) FILTER (WHERE HeartDiseaseorAttack = 1) AS positives,
       CASE WHEN count(HeartDiseaseorAttack) > 0
            THEN (count(*) FILTER (WHERE HeartDiseaseorAttack = 1))::DOUBLE / count(HeartDiseaseorAttack) END AS positive_rate
FROM survey_responses GROUP BY site_code
"""

LATEST_RESPONSES = f"""
SELECT * FROM survey_responses
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY loaded_ts DESC, source_file DESC,
                           interview_ts DESC NULLS LAST, {", ".join(c + " DESC NULLS LAST" for c in COLS)}) = 1
"""

QUARTERLY_COMPACTION = """
WITH lines AS (
    SELECT date_trunc('quarter', loaded_ts AT TIME ZONE 'UTC')::DATE AS quarter, response_id FROM survey_responses
), firsts AS (
    SELECT response_id, min(quarter) AS first_quarter FROM lines GROUP BY 1
), counted AS (
    SELECT quarter, count(*) AS lines, count(DISTINCT response_id) FILTER (WHERE quarter = first_quarter) AS inserted,
           count(DISTINCT response_id) FILTER (WHERE quarter > first_quarter) AS updated
    FROM lines JOIN firsts USING (response_id) GROUP BY 1
)
SELECT *, sum(inserted) OVER (ORDER BY quarter) AS respondents, sum(inserted) OVER (ORDER BY quarter) AS stored_rows FROM counted
"""

REGION_POSITIVE_RATES = f"""
SELECT coalesce(s.region, 'unknown') AS region, count(*) AS respondents, count(l.HeartDiseaseorAttack) AS labelled,
       count(*) FILTER (WHERE l.HeartDiseaseorAttack = 1) AS positives,
       CASE WHEN count(l.HeartDiseaseorAttack) > 0
            THEN (count(*) FILTER (WHERE l.HeartDiseaseorAttack = 1))::DOUBLE / count(l.HeartDiseaseorAttack) END AS positive_rate
FROM ({LATEST_RESPONSES}) l LEFT JOIN survey_sites s ON l.site_code = s.site_code
GROUP BY 1
"""

# Logged scores.

CONFUSION = """
SELECT model_name, split, count(*) AS n,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
FROM model_scores GROUP BY 1, 2
"""


def _ratio(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num})::DOUBLE / ({den}) END)"


ACCURACY = f"SELECT model_name, split, n, tp + tn AS correct, {_ratio('tp + tn', 'n')} AS accuracy FROM ({CONFUSION})"

CONFUSION_MATRIX = "SELECT model_name, split, label, prediction, count(*) AS rows FROM model_scores GROUP BY 1, 2, 3, 4"

POSITIVE_CLASS_METRICS = f"""
SELECT model_name, split, tp, fp, fn, tn, {_ratio('tp', 'tp + fp')} AS precision_1, {_ratio('tp', 'tp + fn')} AS recall_1,
       {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1_1
FROM ({CONFUSION})
"""


def _f1(hits: str, predicted: str, actual: str) -> str:
    p, r = _ratio(hits, predicted), _ratio(hits, actual)
    return _ratio(f"2 * {p} * {r}", f"{p} + {r}")


_W1, _W0 = _ratio("tp + fn", "n"), _ratio("tn + fp", "n")

WEIGHTED_COLUMNS = (
    f"{_W1} * {_ratio('tp', 'tp + fp')} + {_W0} * {_ratio('tn', 'tn + fn')} AS weighted_precision, "
    f"{_W1} * {_ratio('tp', 'tp + fn')} + {_W0} * {_ratio('tn', 'tn + fp')} AS weighted_recall, "
    f"{_W1} * {_f1('tp', 'tp + fp', 'tp + fn')} + {_W0} * {_f1('tn', 'tn + fn', 'tn + fp')} AS weighted_f1"
)

WEIGHTED_METRICS = f"SELECT model_name, split, {WEIGHTED_COLUMNS} FROM ({CONFUSION})"


def _auc(source: str, keys: str) -> str:
    return f"""
WITH s AS (SELECT {keys}, probability AS p, label FROM ({source}) WHERE probability IS NOT NULL AND NOT isnan(probability)),
c AS (SELECT {keys}, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {keys} ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM c)
SELECT {keys}, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM r GROUP BY ALL
"""


ROC_AUC = _auc("SELECT * FROM model_scores", "model_name, split")

EVALUATE_SCORES = f"""
SELECT c.model_name, c.split, c.n, a.auc, {_ratio('tp + tn', 'n')} AS accuracy, {WEIGHTED_COLUMNS},
       {_ratio('tp', 'tp + fp')} AS precision_1, {_ratio('tp', 'tp + fn')} AS recall_1,
       {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1_1
FROM ({CONFUSION}) c LEFT JOIN ({ROC_AUC}) a ON c.model_name = a.model_name AND c.split = a.split
"""

COMPARE_MODELS = f"""
WITH o AS (SELECT DISTINCT model_name, model_order FROM model_scores)
SELECT e.model_name, o.model_order, e.n, e.auc, e.accuracy, e.weighted_precision, e.weighted_recall, e.weighted_f1
FROM ({EVALUATE_SCORES}) e JOIN o ON e.model_name = o.model_name WHERE e.split = 'test'
"""

BEST_MODEL = f"""
WITH o AS (SELECT DISTINCT model_name, model_order FROM model_scores)
SELECT a.model_name, o.model_order, a.auc
FROM ({_auc("SELECT * FROM model_scores WHERE split = 'test'", "model_name")}) a JOIN o ON a.model_name = o.model_name
ORDER BY a.auc DESC NULLS LAST, o.model_order LIMIT 1
"""

VERDICT_EXPR = "CASE WHEN prediction = 1 THEN 'High Risk' WHEN prediction = 0 THEN 'Low Risk' END"
TIER_EXPR = ("CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability * 100.0 < 30 THEN 'Low Risk' "
             "WHEN probability * 100.0 < 70 THEN 'Moderate Risk' ELSE 'High Risk' END")

LOGGED_VERDICTS = f"SELECT response_id, model_name, prediction, {VERDICT_EXPR} AS verdict FROM model_scores"
LOGGED_TIERS = (f"SELECT response_id, model_name, probability, probability * 100.0 AS risk_percent, {TIER_EXPR} AS tier "
                "FROM model_scores")

TIER_COUNTS = f"""
SELECT model_name, split, tier, count(*) AS rows,
       count(*) FILTER (WHERE (verdict = 'High Risk' AND tier IN ('Low Risk', 'Moderate Risk'))
                           OR (verdict = 'Low Risk' AND tier IN ('High Risk', 'Moderate Risk'))) AS mismatched
FROM (SELECT model_name, split, {TIER_EXPR} AS tier, {VERDICT_EXPR} AS verdict FROM model_scores)
GROUP BY 1, 2, 3
"""

AUC_BY_SITE = _auc(
    f"SELECT m.*, l.site_code FROM model_scores m JOIN ({LATEST_RESPONSES}) l ON m.response_id = l.response_id "
    "WHERE m.split = 'test'",
    "model_name, site_code",
)

# Intake forms.

_AGE_LABELS = ", ".join(f"'{x}'" for x in spec.AGE_GROUP_LABELS)
_FLAGS = [f for f, _ in spec.INTAKE_FLAGS]
_FAILS = [
    ("age_group", f"NOT coalesce(age_group IN ({_AGE_LABELS}), false)"),
    ("sex", "NOT coalesce(sex IN ('Female', 'Male'), false)"),
    ("bmi", "NOT coalesce(NOT isnan(bmi) AND bmi BETWEEN 10 AND 80, false)"),
    ("phys_days", "NOT coalesce(phys_days BETWEEN 0 AND 30, false)"),
    ("ment_days", "NOT coalesce(ment_days BETWEEN 0 AND 30, false)"),
] + [(f, f"{f} IS NULL") for f in _FLAGS]

INVALID_FIELDS_EXPR = "NULLIF(concat_ws(',', " + ", ".join(f"CASE WHEN {e} THEN '{n}' END" for n, e in _FAILS) + "), '')"
IS_VALID_EXPR = " AND ".join(f"NOT ({e})" for _, e in _FAILS)
SUBMISSIONS = "SELECT DISTINCT * FROM intake_forms"

VALIDATED_FORMS = (f"SELECT form_id, revision, {IS_VALID_EXPR} AS is_valid, {INVALID_FIELDS_EXPR} AS invalid_fields "
                   f"FROM ({SUBMISSIONS})")

_AGE_CODE = f"NULLIF(list_position([{_AGE_LABELS}], age_group), 0)::INTEGER"
_SEX_CODE = "CASE WHEN sex = 'Male' THEN 1 WHEN sex = 'Female' THEN 0 END"
_ENCODED = (f"form_id, revision, {_AGE_CODE} AS Age, {_SEX_CODE} AS Sex, bmi AS BMI, phys_days AS PhysHlth, "
            "ment_days AS MentHlth, " + ", ".join(f"{f}::INTEGER AS {n}" for f, n in spec.INTAKE_FLAGS))

ENCODED_FORMS = f"""
SELECT form_id, revision, Age, Sex, BMI, PhysHlth, MentHlth, HighBP, HighChol, Diabetes, Stroke, Smoker,
       HvyAlcoholConsump, PhysActivity, Fruits, Veggies
FROM (SELECT {_ENCODED} FROM ({SUBMISSIONS}))
"""

FORM_SUMMARIES = f"""
SELECT form_id, revision, (ment_days + phys_days)::INTEGER AS stress_index,
       (high_bp::INTEGER + high_chol::INTEGER + diabetes::INTEGER + stroke::INTEGER) AS disease_count,
       (smoker::INTEGER + heavy_alcohol::INTEGER + (1 - active::INTEGER) + (1 - fruits::INTEGER) + (1 - veggies::INTEGER)) AS lifestyle_score,
       CASE WHEN bmi IS NULL OR isnan(bmi) THEN NULL WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Normal weight'
            WHEN bmi < 30 THEN 'Overweight' ELSE 'Obese' END AS bmi_status
FROM ({SUBMISSIONS})
"""

FORM_FEATURES = f"""
WITH e AS (SELECT {_ENCODED} FROM ({SUBMISSIONS}) WHERE {IS_VALID_EXPR}),
f AS (SELECT *, (HighBP + HighChol + Diabetes + Stroke) AS dc,
             (Smoker + HvyAlcoholConsump + (1 - PhysActivity) + (1 - Fruits) + (1 - Veggies)) AS rs FROM e)
SELECT form_id, revision, Age::DOUBLE AS Age, PhysHlth::DOUBLE AS PhysHlth, MentHlth::DOUBLE AS MentHlth,
       (MentHlth + PhysHlth)::DOUBLE AS HealthStressIndex, dc::DOUBLE AS DiseaseCount,
       (CASE WHEN BMI >= 30 THEN 1 ELSE 0 END)::DOUBLE AS ObeseFlag, rs::DOUBLE AS RiskScore, BMI, Sex::DOUBLE AS Sex,
       HighBP::DOUBLE AS HighBP, HighChol::DOUBLE AS HighChol, Diabetes::DOUBLE AS Diabetes, Stroke::DOUBLE AS Stroke,
       Smoker::DOUBLE AS Smoker, PhysActivity::DOUBLE AS PhysActivity,
       [{_AGE_LABELS}][Age] AS AgeGroup,
       CASE WHEN Age <= 3 THEN '18-34' WHEN Age <= 6 THEN '35-49' WHEN Age <= 9 THEN '50-64' WHEN Age <= 11 THEN '65-74' ELSE '75+' END AS AgeBand,
       CASE WHEN rs <= 1 THEN 'Healthy' WHEN rs <= 3 THEN 'ModerateRisk' ELSE 'HighRisk' END AS LifestyleProfile
FROM f
"""

INVALID_REASONS = f"""
SELECT channel, field, count(*) AS submissions
FROM (SELECT channel, unnest(string_split({INVALID_FIELDS_EXPR}, ',')) AS field FROM ({SUBMISSIONS})
      WHERE NOT ({IS_VALID_EXPR}))
GROUP BY 1, 2
"""

CURRENT_FORMS = """
SELECT * FROM intake_forms QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY revision DESC) = 1
"""

HOURLY_VALIDATION_COUNTS = f"""
SELECT to_timestamp(floor(epoch(submitted_ts) / 3600) * 3600) AS window_start, count(*) AS submissions,
       count(DISTINCT form_id) AS forms, count(*) FILTER (WHERE {IS_VALID_EXPR}) AS valid,
       count(*) FILTER (WHERE NOT ({IS_VALID_EXPR})) AS invalid
FROM ({SUBMISSIONS}) GROUP BY 1
"""

CATEGORY_INDICES = f"""
WITH p AS ({PREPARED_SURVEY}),
c AS (SELECT 'AgeGroup' AS column_name, AgeGroup AS category, count(*) AS rows FROM p GROUP BY 2
      UNION ALL SELECT 'AgeBand', AgeBand, count(*) FROM p GROUP BY 2
      UNION ALL SELECT 'LifestyleProfile', LifestyleProfile, count(*) FROM p GROUP BY 2)
SELECT column_name, category, rows,
       (row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, category ASC) - 1)::INTEGER AS idx
FROM c WHERE category IS NOT NULL
"""

# Query names and the statement stating each one's result.
CALIBRATION_BY_BAND = """
SELECT model_name, split, band, band / 10.0 AS band_low, (band + 1) / 10.0 AS band_high, count(*) AS rows,
       avg(probability) AS mean_probability, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 1) / count(*) AS observed_rate
FROM (SELECT *, least(floor(probability * 10)::INTEGER, 9) AS band FROM model_scores
      WHERE probability IS NOT NULL AND NOT isnan(probability))
GROUP BY model_name, split, band
"""

MODEL_DISAGREEMENT = """
WITH per AS (
  SELECT response_id, split, count(*) AS n, sum(prediction) AS ones,
         max(CASE WHEN prediction = 1 THEN model_name END) AS one_model,
         max(CASE WHEN prediction = 0 THEN model_name END) AS zero_model
  FROM model_scores WHERE prediction IS NOT NULL GROUP BY response_id, split
), labelled AS (
  SELECT split, CASE WHEN ones = 0 OR ones = n THEN NULL
                     WHEN ones = 1 AND n > 2 THEN one_model
                     WHEN ones = n - 1 AND n > 2 THEN zero_model
                     ELSE 'mixed' END AS odd_model
  FROM per
)
SELECT split, odd_model, count(*) AS respondents,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share_of_split
FROM labelled GROUP BY split, odd_model
"""

SITE_LOAD_DELAY = """
SELECT site_code, count(*) AS lines, count(*) FILTER (WHERE delay >= 30) AS late_lines,
       count(*) FILTER (WHERE interview_ts IS NULL) AS no_interview_time,
       quantile_cont(delay, 0.5) AS median_delay_days,
       count(*) FILTER (WHERE delay >= 30) / count(*) AS late_share
FROM (SELECT site_code, interview_ts,
             floor((epoch_us(loaded_ts) - epoch_us(interview_ts)) / 86400000000)::INTEGER AS delay
      FROM survey_responses)
GROUP BY site_code
"""

_LEVEL_FEATURES = [c for c in spec.DERIVED_COLUMNS if c != "BMI_capped"]

POSITIVE_RATE_BY_FEATURE_LEVEL = "WITH prepared AS (" + PREPARED_SURVEY + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS level, count(*) AS rows, "
    f"count(*) FILTER (WHERE HeartDiseaseorAttack = 1) AS positives, "
    f"count(*) FILTER (WHERE HeartDiseaseorAttack = 1) / count(*) AS positive_rate "
    f"FROM prepared GROUP BY 2"
    for c in _LEVEL_FEATURES
)


LIFT_BY_DECILE = """
WITH ranked AS (
  SELECT model_name, split, label, probability,
         row_number() OVER (PARTITION BY model_name, split ORDER BY probability DESC, response_id) - 1 AS pos,
         count(*) OVER (PARTITION BY model_name, split) AS n
  FROM model_scores WHERE split = 'test' AND probability IS NOT NULL AND NOT isnan(probability)
), tiles AS (
  SELECT model_name, split, (floor(pos * 10 / n) + 1)::INTEGER AS tile, count(*) AS respondents,
         count(*) FILTER (WHERE label = 1) AS positives, min(probability) AS min_probability,
         max(probability) AS max_probability
  FROM ranked GROUP BY ALL
), sums AS (
  SELECT *, sum(positives) OVER (PARTITION BY model_name, split ORDER BY tile) AS cumulative_positives,
         sum(respondents) OVER (PARTITION BY model_name, split ORDER BY tile) AS cumulative_respondents,
         sum(positives) OVER (PARTITION BY model_name, split) AS all_positives,
         sum(respondents) OVER (PARTITION BY model_name, split) AS all_respondents
  FROM tiles
)
SELECT model_name, split, tile, respondents, positives, min_probability, max_probability, cumulative_positives,
       cumulative_positives / NULLIF(all_positives, 0) AS captured_share,
       (positives / respondents) / NULLIF(all_positives / all_respondents, 0) AS lift,
       (cumulative_positives / cumulative_respondents) / NULLIF(all_positives / all_respondents, 0) AS cumulative_lift
FROM sums
"""

_REVISION_FIELDS = ["age_group", "sex", "bmi", "phys_days", "ment_days", "high_bp", "high_chol", "diabetes",
                    "stroke", "smoker", "heavy_alcohol", "active", "fruits", "veggies"]


def _as_compared(f: str) -> str:
    return f"lower(regexp_replace({f}, '\\s+', '', 'g'))" if f in ("age_group", "sex") else f


REVISION_CHANGES = f"""
WITH subs AS (SELECT DISTINCT form_id, revision, {", ".join(_as_compared(f) + " AS " + f for f in _REVISION_FIELDS)}
              FROM intake_forms),
paired AS (
  SELECT form_id, revision, lag(revision) OVER w AS from_revision,
         {", ".join(f"{f} IS DISTINCT FROM lag({f}) OVER w AS c_{f}" for f in _REVISION_FIELDS)}
  FROM subs WINDOW w AS (PARTITION BY form_id ORDER BY revision)
)
SELECT form_id, from_revision, revision AS to_revision,
       list_filter([{", ".join(f"CASE WHEN c_{f} THEN '{f}' END" for f in _REVISION_FIELDS)}], lambda x: x IS NOT NULL)
         AS changed_fields,
       ({" + ".join(f"c_{f}::INTEGER" for f in _REVISION_FIELDS)}) AS changed_count
FROM paired WHERE from_revision IS NOT NULL
"""

#: Respondents with a known group and a listed home area.
_AT_HOME = f"""
SELECT l.response_id, l.HeartDiseaseorAttack AS label, l.Age::INTEGER AS age_code, l.Sex::INTEGER AS sex, a.area_id, a.region
FROM ({LATEST_RESPONSES}) l
JOIN (SELECT response_id, area_id FROM home_areas WHERE area_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY reported_ts DESC, area_id DESC) = 1) h USING (response_id)
JOIN postcode_areas a USING (area_id)
WHERE l.Sex IN (0, 1) AND l.Age IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13)
"""

AREA_DISEASE_RATES = f"""
WITH people AS (
    SELECT * FROM ({_AT_HOME}) WHERE label IN (0, 1)
), rates AS (
    SELECT age_code, sex, avg(label) AS r FROM people GROUP BY ALL
), surveyed AS (
    SELECT area_id, count(*) AS respondents, sum(label)::BIGINT AS positives, sum(r) AS expected, sum(r * (1 - r)) AS chance
    FROM people JOIN rates USING (age_code, sex) GROUP BY 1
), living AS (
    SELECT area_id, sum(persons) AS residents, sum(persons * coalesce(r, 0)) AS expected_cases
    FROM area_population LEFT JOIN rates USING (age_code, sex) GROUP BY 1
)
SELECT area_id, area_name, region, coalesce(respondents, 0) AS respondents, coalesce(positives, 0) AS positives, coalesce(expected, 0) AS expected,
       CASE WHEN expected > 0 THEN positives / expected END AS ratio,
       CASE WHEN chance > 0 THEN (positives - expected) / sqrt(chance) END AS z,
       coalesce(residents, 0) AS residents, coalesce(expected_cases, 0) AS expected_cases
FROM postcode_areas LEFT JOIN surveyed USING (area_id) LEFT JOIN living USING (area_id)
"""

_PUBLISHED = [c for c in COLS if c not in ("BMI", "Sex", "Age")]

PUBLIC_USE_FILE = f"""
WITH people AS (
    SELECT coalesce(s.region, 'unknown') AS region, {AGE_GROUP_EXPR} AS AgeGroup, Sex, {BMI_CATEGORY_EXPR} AS BMI_Category, {", ".join(_PUBLISHED)}
    FROM ({LATEST_RESPONSES}) l LEFT JOIN survey_sites s USING (site_code)
), coarser AS (
    SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY region, AgeGroup, Sex, BMI_Category) < 11 THEN '*' ELSE region END AS region) FROM people
)
SELECT * FROM coarser QUALIFY count(*) OVER (PARTITION BY region, AgeGroup, Sex, BMI_Category) >= 11
"""

_LIKE_3 = f"{AGE_BAND_EXPR} AS band, Sex AS sex"
_LIKE_2 = f"Age AS age, Sex AS sex, {BMI_CATEGORY_EXPR} AS weight, HighBP AS bp, HighChol AS chol, Stroke AS stroke, Diabetes > 0 AS diabetes"
_LIKE_1 = f"{_LIKE_2}, Smoker AS smoker, HvyAlcoholConsump AS alcohol, PhysActivity AS active, Fruits AS fruits, Veggies AS veggies"

SIMILAR_RESPONDENTS = f"""
WITH people AS (
    SELECT * FROM ({LATEST_RESPONSES}) WHERE {NO_MISSING} AND {IN_RANGE}
), forms AS (
    SELECT e.* FROM ({ENCODED_FORMS}) e JOIN ({VALIDATED_FORMS}) v USING (form_id, revision)
    WHERE is_valid AND revision = (SELECT max(revision) FROM intake_forms i WHERE i.form_id = e.form_id)
), alike AS (
    SELECT form_id, 1 AS level, count(p.label) AS matched, count(*) FILTER (WHERE p.label = 1) AS positives
    FROM (SELECT form_id, {_LIKE_1} FROM forms) f LEFT JOIN (SELECT HeartDiseaseorAttack AS label, {_LIKE_1} FROM people) p USING (age, sex, weight, bp, chol, stroke, diabetes, smoker, alcohol, active, fruits, veggies)
    GROUP BY 1
    UNION ALL
    SELECT form_id, 2 AS level, count(p.label) AS matched, count(*) FILTER (WHERE p.label = 1) AS positives
    FROM (SELECT form_id, {_LIKE_2} FROM forms) f LEFT JOIN (SELECT HeartDiseaseorAttack AS label, {_LIKE_2} FROM people) p USING (age, sex, weight, bp, chol, stroke, diabetes)
    GROUP BY 1
    UNION ALL
    SELECT form_id, 3 AS level, count(p.label) AS matched, count(*) FILTER (WHERE p.label = 1) AS positives
    FROM (SELECT form_id, {_LIKE_3} FROM forms) f LEFT JOIN (SELECT HeartDiseaseorAttack AS label, {_LIKE_3} FROM people) p USING (band, sex)
    GROUP BY 1
)
SELECT form_id, level AS match_level, matched, positives, CASE WHEN matched > 0 THEN positives / matched END AS positive_rate
FROM alike WHERE level = 3 OR matched >= 50
QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY level) = 1
"""
