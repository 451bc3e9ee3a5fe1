"""Rules of the online risk form: validity of answers, survey codes, verdict and risk tier.

The form's widgets only ever produce valid answers; a table of submissions has no such
guard, so every rule here returns NULL or names the failed field instead of assuming one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.missing import col

# Form fields in the order failed names are listed.
VALIDATED_FIELDS = ["age_group", "sex", "bmi", "phys_days", "ment_days"] + [
    field for field, _ in spec.INTAKE_FLAGS
]


def field_failures() -> list[tuple[str, Column]]:
    """(field, failed) pairs; ``failed`` is never NULL."""
    lo_bmi, hi_bmi = spec.INTAKE_BMI_RANGE
    lo_day, hi_day = spec.INTAKE_DAY_RANGE
    bmi = F.col("bmi")
    checks = [
        ("age_group", ~F.coalesce(F.col("age_group").isin(spec.AGE_GROUP_LABELS), F.lit(False))),
        ("sex", ~F.coalesce(F.col("sex").isin(spec.INTAKE_SEXES), F.lit(False))),
        ("bmi", ~F.coalesce(~F.isnan(bmi) & bmi.between(lo_bmi, hi_bmi), F.lit(False))),
        ("phys_days", ~F.coalesce(F.col("phys_days").between(lo_day, hi_day), F.lit(False))),
        ("ment_days", ~F.coalesce(F.col("ment_days").between(lo_day, hi_day), F.lit(False))),
    ]
    checks += [(field, F.col(field).isNull()) for field, _ in spec.INTAKE_FLAGS]
    return checks


def invalid_fields() -> Column:
    """Failed field names joined by ',' in form order; NULL when every field is valid."""
    names = F.concat_ws(",", *[F.when(failed, F.lit(name)) for name, failed in field_failures()])
    return F.when(names != "", names)


def is_valid() -> Column:
    """True exactly when no field fails."""
    ok = F.lit(True)
    for _, failed in field_failures():
        ok = ok & ~failed
    return ok


def age_code(label="age_group") -> Column:
    """1-based position of the label among the 13 age labels (exact match), else NULL."""
    pos = F.array_position(F.array(*[F.lit(x) for x in spec.AGE_GROUP_LABELS]), col(label))
    return F.when(pos > 0, pos.cast("int"))


def sex_code(label="sex") -> Column:
    """1 for 'Male', 0 for 'Female', NULL otherwise."""
    label = col(label)
    return F.when(label == "Male", F.lit(1)).when(label == "Female", F.lit(0))


def flag_code(value) -> Column:
    """true 1, false 0, NULL stays NULL."""
    return col(value).cast("int")


def encoded_answers() -> dict[str, Column]:
    """Form answers as survey-coded columns, named as in the survey table."""
    out = {
        "Age": age_code("age_group"),
        "Sex": sex_code("sex"),
        "BMI": F.col("bmi"),
        "PhysHlth": F.col("phys_days"),
        "MentHlth": F.col("ment_days"),
    }
    for field, name in spec.INTAKE_FLAGS:
        out[name] = flag_code(field)
    return out


def bmi_status(bmi="bmi") -> Column:
    """Weight status shown on the form: 'Normal weight' rather than 'Normal'."""
    from riskframe.functions.features import bmi_category

    labels = ["Underweight", "Normal weight", "Overweight", "Obese"]
    return bmi_category(bmi, labels=labels)


def risk_verdict(prediction="prediction") -> Column:
    """'High Risk' for predicted class 1, 'Low Risk' for 0; independent of the probability."""
    p = col(prediction)
    return F.when(p == 1, F.lit(spec.VERDICT_HIGH)).when(p == 0, F.lit(spec.VERDICT_LOW))


def risk_percent(probability="probability") -> Column:
    """100 x probability, unrounded."""
    return col(probability) * F.lit(100.0)


def risk_tier(probability="probability") -> Column:
    """Tier of the unrounded percentage: < 30 Low, < 70 Moderate, else High Risk."""
    pct = risk_percent(probability)
    expr = None
    for edge, label in spec.TIER_EDGES:
        expr = F.when(pct < edge, label) if expr is None else expr.when(pct < edge, label)
    return F.when(pct.isNotNull() & ~F.isnan(pct), expr.otherwise(spec.TIER_LAST))
