"""Intake forms as tables: validation, survey codes, the on-screen summary, model inputs
and end-to-end risk assessment with a fitted pipeline."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions import features as feat
from riskframe.functions import intake as rules
from riskframe.operators.latest import current_form, previous_in_order
from riskframe.operators.models import score

KEY = ["form_id", "revision"]
SCORE_COLUMNS = ["prediction", "probability", "risk_percent", "verdict", "tier"]


def distinct_submissions(df: DataFrame) -> DataFrame:
    """One row per (form_id, revision); rows sharing both are client retries of one row."""
    return df.dropDuplicates(KEY)


def validate_intake(df: DataFrame) -> DataFrame:
    """is_valid and the comma-joined names of failed fields, per submission."""
    return distinct_submissions(df).select(
        *KEY, rules.is_valid().alias("is_valid"), rules.invalid_fields().alias("invalid_fields")
    )


def encode_intake(df: DataFrame) -> DataFrame:
    """Survey codes of every submission, valid or not; raw text columns are not returned."""
    enc = rules.encoded_answers()
    return distinct_submissions(df).select(*KEY, *[v.alias(k) for k, v in enc.items()]).select(
        *KEY, "Age", "Sex", "BMI", "PhysHlth", "MentHlth", "HighBP", "HighChol", "Diabetes", "Stroke",
        "Smoker", "HvyAlcoholConsump", "PhysActivity", "Fruits", "Veggies",
    )


def health_summary(df: DataFrame) -> DataFrame:
    """Stress index, disease count, lifestyle score and weight status shown to the person."""
    def flag(c):
        return F.col(c).cast("int")

    def unset(c):
        return F.lit(1) - flag(c)

    return distinct_submissions(df).select(
        *KEY,
        (F.col("ment_days") + F.col("phys_days")).cast("int").alias("stress_index"),
        (flag("high_bp") + flag("high_chol") + flag("diabetes") + flag("stroke")).alias("disease_count"),
        (flag("smoker") + flag("heavy_alcohol") + unset("active") + unset("fruits") + unset("veggies")).alias("lifestyle_score"),
        rules.bmi_status("bmi").alias("bmi_status"),
    )


def model_inputs(encoded: DataFrame, keep) -> DataFrame:
    """The ``keep`` columns and the 18 model inputs from survey-coded answers, numerics as doubles."""
    derived = {
        "HealthStressIndex": feat.health_stress_index(),
        "DiseaseCount": feat.disease_count(),
        "ObeseFlag": feat.obese_flag("BMI"),
        "RiskScore": feat.risk_score(),
        "AgeGroup": feat.age_group("Age"),
        "AgeBand": feat.age_band("Age"),
        "LifestyleProfile": feat.lifestyle_profile(feat.risk_score()),
    }
    out = encoded.withColumns(derived)
    return out.select(*keep, *[F.col(c).cast("double").alias(c) for c in spec.NUMERIC_INPUTS],
                      *spec.CATEGORICAL_INPUTS)


def intake_features(df: DataFrame) -> DataFrame:
    """Model inputs of the valid submissions; invalid ones are left out."""
    valid = distinct_submissions(df).where(rules.is_valid())
    enc = rules.encoded_answers()
    return model_inputs(valid.select(*KEY, *[v.alias(k) for k, v in enc.items()]), KEY)


def assess(model: PipelineModel, df: DataFrame, keep=()) -> DataFrame:
    """Score every submission: validity, reasons, class, probability, verdict and tier, and
    the submission's columns named in ``keep``.

    Only valid rows reach the model (its assembler rejects missing inputs); invalid rows
    are put back with NULL scores, and no default answer is ever filled in. The model is
    applied row by row inside the tasks, so this adds no shuffle beyond de-duplication.
    """
    subs = distinct_submissions(df).select(
        "*", rules.is_valid().alias("is_valid"), rules.invalid_fields().alias("invalid_fields")
    )
    enc = rules.encoded_answers()
    flags = ["is_valid", "invalid_fields", *keep]
    valid = model_inputs(subs.where("is_valid").select(*KEY, *flags, *[v.alias(k) for k, v in enc.items()]), KEY + flags)
    valid_rows = score(model, valid, keep=KEY + flags).select(
        *KEY, *flags, "prediction", "probability",
        rules.risk_percent("probability").alias("risk_percent"),
        rules.risk_verdict("prediction").alias("verdict"),
        rules.risk_tier("probability").alias("tier"),
    )
    invalid_rows = subs.where(~F.col("is_valid")).select(
        *KEY, *flags,
        F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("probability"),
        F.lit(None).cast("double").alias("risk_percent"), F.lit(None).cast("string").alias("verdict"),
        F.lit(None).cast("string").alias("tier"),
    )
    return valid_rows.unionByName(invalid_rows)


def _comparable(name: str) -> Column:
    """An answer as compared between revisions: text without case or white space, so a
    re-typed ``Female `` is not a change; other answers as stored."""
    c = F.col(name)
    if name in ("age_group", "sex"):
        return F.lower(F.regexp_replace(c, r"\s+", ""))
    return c


def revision_changes(df: DataFrame, fields=rules.VALIDATED_FIELDS) -> DataFrame:
    """Per form and received revision after its first: the previous received revision and
    the answers that differ from it, in form order.

    A null answer differs from a given one; two nulls are equal. Retried copies are
    dropped first. The previous revision is found in blocks of revision numbers (see
    ``previous_in_order``); its answers come from an equi-join on ``(form_id, revision)``,
    a key that is unique, so no form, however busy, lands in one task.
    """
    subs = distinct_submissions(df).select(*KEY, *fields)
    paired = previous_in_order(subs.select(*KEY), "form_id", "revision", "from_revision").where(
        F.col("from_revision").isNotNull())
    before = subs.select(F.col("form_id"), F.col("revision").alias("from_revision"),
                         *[_comparable(f).alias(f"_was_{f}") for f in fields])
    now = subs.select(*KEY, *[_comparable(f).alias(f"_now_{f}") for f in fields])
    joined = paired.join(now, KEY).join(before, ["form_id", "from_revision"])
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_now_{f}").eqNullSafe(F.col(f"_was_{f}")), F.lit(f)) for f in fields
    ]))
    return joined.select(
        "form_id", "from_revision", F.col("revision").alias("to_revision"),
        changed.alias("changed_fields"), F.size(changed).alias("changed_count"),
    )


def weekly_tier_shares(scored: DataFrame, time_col: str = "submitted_ts", by=("channel",)) -> DataFrame:
    """Per week (starting Monday, UTC) and ``by``: valid scored forms in each risk tier and
    the tier's share of that week's valid forms.

    Weeks, channels and tiers form a small domain, so this is one grouped aggregation with
    a partial aggregate in every task; the shares are a window over the aggregated rows.
    """
    by = list(by)
    monday, length = 4 * 86_400, 7 * 86_400  # in seconds since 1970, whatever the session's time zone
    weeks = F.floor((F.unix_seconds(time_col) - monday) / length)
    week = F.timestamp_seconds(weeks * length + monday).alias("week_start")
    counted = scored.where(F.col("is_valid") & F.col("tier").isNotNull()).groupBy(week, *by, "tier").agg(
        F.count(F.lit(1)).alias("forms"))
    total = F.sum("forms").over(Window.partitionBy("week_start", *by))
    return counted.select("week_start", *by, "tier", "forms", (F.col("forms") / total).alias("share_of_week"))


#: Habits asked for in the form, and the answer that is the unhealthy one.
HABITS = {"smoker": True, "heavy_alcohol": True, "active": False, "fruits": False, "veggies": False}


def habit_effects(model: PipelineModel, df: DataFrame) -> DataFrame:
    """For each current valid form and unhealthy habit: the probability of heart disease as
    answered and with this one answer reversed.

    The model scores each form once as it is and once per habit; the window that brings both
    together holds at most six rows.
    """
    unhealthy = [F.col(habit) == bad for habit, bad in HABITS.items()]
    habits = F.array_compact(F.array(*[F.when(bad, F.lit(habit)) for habit, bad in zip(HABITS, unhealthy)]))
    forms = current_form(df).where(rules.is_valid()).withColumn("_habits", habits).where(F.size("_habits") > 0)
    forms = forms.withColumns({"lifestyle_score": F.size("_habits"),
                               "habit": F.explode(F.concat(F.array(F.lit("as answered")), "_habits"))})
    changed = forms.withColumns({habit: F.col(habit) != (F.col("habit") == habit) for habit in HABITS})
    keep = ["form_id", "habit", "lifestyle_score"]
    inputs = model_inputs(changed.select(*keep, *[v.alias(k) for k, v in rules.encoded_answers().items()]), keep)
    now = F.max(F.when(F.col("habit") == "as answered", F.col("probability"))).over(Window.partitionBy("form_id"))
    scored = score(model, inputs, keep=keep).withColumn("probability_now", now).where("habit != 'as answered'")
    return scored.select(
        "form_id", "habit", "lifestyle_score", feat.lifestyle_profile(F.col("lifestyle_score") - 1).alias("profile_after"),
        "probability_now", F.col("probability").alias("probability_after"),
        (F.col("probability") - F.col("probability_now")).alias("change"),
    )
