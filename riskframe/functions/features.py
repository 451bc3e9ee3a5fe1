"""Derived risk features of a survey row, each defined once for training and scoring.

Every function returns a ``Column`` built from JVM-side expressions, so the features stay
inside whole-stage code generation. Codes are read as whole numbers by truncating toward
zero (``try_cast`` to int); a NULL or NaN input gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.missing import col, is_missing, null_if_missing


def whole(c) -> Column:
    """The code truncated toward zero to a whole number; NULL for NaN or out of range."""
    c = col(c)
    return F.when(~is_missing(c), c.try_cast("long"))


def recode(code, mapping: dict[int, str]) -> Column:
    """Look a whole-number code up in a literal map; unknown codes give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k).cast("long"), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), whole(code))


def bucket(value, edges, labels, closed: str = "left") -> Column:
    """Label a number by the bins between ``edges``.

    ``closed="left"`` puts an edge in the upper bin (``x < edge``), ``"right"`` in the lower
    one (``x <= edge``). The first and last bins are open-ended.
    """
    value = col(value)
    expr = None
    for edge, label in zip(edges, labels):
        test = value < edge if closed == "left" else value <= edge
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return null_if_missing(expr.otherwise(labels[-1]), value)


def general_health_label(code="GenHlth") -> Column:
    """GenHlth_Factor: 1 Excellent, 2 Very Good, 3 Good, 4 Fair, 5 Poor; other codes NULL."""
    return recode(code, spec.GENERAL_HEALTH_LABELS)


def bmi_category(bmi="BMI", labels=spec.BMI_LABELS) -> Column:
    """BMI_Category with each class closed at its lower edge (18.5 is Normal)."""
    return bucket(bmi, spec.BMI_EDGES, labels, closed="left")


def bmi_category_right_closed(bmi="BMI", labels=spec.BMI_LABELS) -> Column:
    """BMI_Category with each class closed at its upper edge; BMI <= 0 gives NULL."""
    bmi = col(bmi)
    return F.when(bmi > 0, bucket(bmi, spec.BMI_EDGES, labels, closed="right"))


def age_group(code="Age") -> Column:
    """AgeGroup: the five-year label of age code 1..13; other codes NULL."""
    return recode(code, {i + 1: label for i, label in enumerate(spec.AGE_GROUP_LABELS)})


def age_band(code="Age") -> Column:
    """AgeBand: open-ended broad bands of the age code, compared as stored."""
    code = col(code)
    expr = None
    for upper, label in spec.AGE_BAND_UPPER:
        expr = F.when(code <= upper, label) if expr is None else expr.when(code <= upper, label)
    return null_if_missing(expr.otherwise(spec.AGE_BAND_LAST), code)


def additive_score(plus=(), complemented=()) -> Column:
    """Sum of whole-number codes, plus ``1 - code`` for each complemented one.

    Summed as bigint and narrowed to int, so no input can overflow an int sum.
    """
    terms = [whole(c) for c in plus] + [F.lit(1) - whole(c) for c in complemented]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.try_cast("int")


def risk_score() -> Column:
    """RiskScore: unhealthy habits, 0..5 on 0/1 codes."""
    return additive_score(
        plus=("Smoker", "HvyAlcoholConsump"), complemented=("PhysActivity", "Fruits", "Veggies")
    )


def disease_count() -> Column:
    """DiseaseCount: diagnosed conditions; the raw Diabetes code counts (2 adds 2)."""
    return additive_score(plus=("HighBP", "HighChol", "Diabetes", "Stroke"))


def health_stress_index(ment="MentHlth", phys="PhysHlth") -> Column:
    """HealthStressIndex: poor mental plus physical health days, as stored."""
    ment, phys = col(ment), col(phys)
    return null_if_missing((ment + phys).cast("double"), ment, phys)


def healthcare_score() -> Column:
    """HealthcareScore: access to care, AnyHealthcare + (1 - NoDocbcCost)."""
    return additive_score(plus=("AnyHealthcare",), complemented=("NoDocbcCost",))


def obese_flag(bmi="BMI") -> Column:
    """ObeseFlag: 1 when the raw BMI is at least 30, else 0."""
    bmi = col(bmi)
    return null_if_missing((bmi >= 30).cast("int"), bmi)


def lifestyle_profile(score="RiskScore") -> Column:
    """LifestyleProfile: Healthy up to 1, ModerateRisk up to 3, else HighRisk."""
    score = col(score)
    expr = None
    for upper, label in spec.LIFESTYLE_UPPER:
        expr = F.when(score <= upper, label) if expr is None else expr.when(score <= upper, label)
    return F.when(score.isNotNull(), expr.otherwise(spec.LIFESTYLE_LAST))


def derived_features() -> dict[str, Column]:
    """The ten row-wise derived columns of the cleaned table (all but BMI_capped).

    LifestyleProfile is defined on the RiskScore expression itself, so the whole dict
    can go into one ``withColumns``.
    """
    return {
        "GenHlth_Factor": general_health_label("GenHlth"),
        "BMI_Category": bmi_category("BMI"),
        "AgeGroup": age_group("Age"),
        "AgeBand": age_band("Age"),
        "RiskScore": risk_score(),
        "DiseaseCount": disease_count(),
        "HealthStressIndex": health_stress_index(),
        "HealthcareScore": healthcare_score(),
        "ObeseFlag": obese_flag("BMI"),
        "LifestyleProfile": lifestyle_profile(risk_score()),
    }
