"""Names and constants of the survey data model shared by training and scoring."""

LABEL = "HeartDiseaseorAttack"

# The 18 survey answer columns in table order (label first).
SURVEY_COLUMNS = [
    "HeartDiseaseorAttack", "HighBP", "HighChol", "BMI", "Smoker", "Stroke", "Diabetes",
    "PhysActivity", "Fruits", "Veggies", "HvyAlcoholConsump", "AnyHealthcare", "NoDocbcCost",
    "GenHlth", "MentHlth", "PhysHlth", "Sex", "Age",
]

# Metadata columns that precede the answers in the raw survey table.
SURVEY_METADATA = ["response_id", "site_code", "interview_ts", "loaded_ts", "source_file"]

# The eleven derived columns, in the order the cleaned table appends them.
DERIVED_COLUMNS = [
    "BMI_capped", "GenHlth_Factor", "BMI_Category", "AgeGroup", "AgeBand", "RiskScore",
    "DiseaseCount", "HealthStressIndex", "HealthcareScore", "ObeseFlag", "LifestyleProfile",
]

# Model inputs: 15 numeric columns, then 3 categorical ones, in model order.
NUMERIC_INPUTS = [
    "Age", "PhysHlth", "MentHlth", "HealthStressIndex", "DiseaseCount", "ObeseFlag",
    "RiskScore", "BMI", "Sex", "HighBP", "HighChol", "Diabetes", "Stroke", "Smoker",
    "PhysActivity",
]
CATEGORICAL_INPUTS = ["AgeGroup", "AgeBand", "LifestyleProfile"]

# Five-year age labels for age codes 1..13.
AGE_GROUP_LABELS = [
    "18-24", "25-29", "30-34", "35-39", "40-44", "45-49", "50-54",
    "55-59", "60-64", "65-69", "70-74", "75-79", "80+",
]

# General-health codes 1..5 as words.
GENERAL_HEALTH_LABELS = {1: "Excellent", 2: "Very Good", 3: "Good", 4: "Fair", 5: "Poor"}

# Weight classes by BMI edges 18.5, 25 and 30.
BMI_EDGES = [18.5, 25.0, 30.0]
BMI_LABELS = ["Underweight", "Normal", "Overweight", "Obese"]

# Broad age bands: upper age code of each band, then the open-ended last band.
AGE_BAND_UPPER = [(3, "18-34"), (6, "35-49"), (9, "50-64"), (11, "65-74")]
AGE_BAND_LAST = "75+"

# Lifestyle profile by risk score: upper score of each class, then the last class.
LIFESTYLE_UPPER = [(1, "Healthy"), (3, "ModerateRisk")]
LIFESTYLE_LAST = "HighRisk"

# Cleaning parameters.
DAY_LIMIT = 30
WINSOR_PROBS = (0.01, 0.99)

# Risk display: verdict per predicted class, tier by percentage edges 30 and 70.
VERDICT_HIGH = "High Risk"
VERDICT_LOW = "Low Risk"
TIER_EDGES = [(30.0, "Low Risk"), (70.0, "Moderate Risk")]
TIER_LAST = "High Risk"

# Intake form: the form's answer fields in validation order and their survey codes.
INTAKE_SEXES = ["Female", "Male"]
INTAKE_BMI_RANGE = (10.0, 80.0)
INTAKE_DAY_RANGE = (0, 30)
INTAKE_FLAGS = [
    ("high_bp", "HighBP"), ("high_chol", "HighChol"), ("diabetes", "Diabetes"),
    ("stroke", "Stroke"), ("smoker", "Smoker"), ("heavy_alcohol", "HvyAlcoholConsump"),
    ("active", "PhysActivity"), ("fruits", "Fruits"), ("veggies", "Veggies"),
]

# Logged classifiers and their tie-break order.
MODEL_ORDER = {"Logistic Regression": 1, "Random Forest": 2, "Gradient Boosted Trees": 3}

SPLITS = ("train", "val", "test")
SEED = 123
