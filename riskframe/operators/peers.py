"""Surveyed people like a given person, and how many of them have heart disease.

People are alike at three levels, from all answers that matter down to age band and sex. The
survey is counted once per level; a person only looks up the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.features import age_band, bmi_category

CONDITIONS = ["HighBP", "HighChol", "Stroke", "Diabetes"]
HABITS = ["Smoker", "HvyAlcoholConsump", "PhysActivity", "Fruits", "Veggies"]
LEVELS = [["Age", "Sex", "_weight", *CONDITIONS, *HABITS], ["Age", "Sex", "_weight", *CONDITIONS], ["_band", "Sex"]]


def _coded(people: DataFrame) -> DataFrame:
    return people.withColumns({"_weight": bmi_category("BMI"), "_band": age_band("Age"), "Diabetes": (F.col("Diabetes") > 0).cast("int")})


def similar_respondents(persons: DataFrame, respondents: DataFrame, key: str, enough: int = 50) -> DataFrame:
    """For each person the closest level with ``enough`` respondents like them, else the last one.

    Both tables are coded as in the survey, ``persons`` without missing or unknown codes.
    ``matched`` counts the respondents alike, ``positives`` those with heart disease.
    """
    # Codes that no person can have are left out, which bounds the largest table of counts
    # by 13 ages x 2 sexes x 4 weight classes x 2^9 answers, so it can go to every task.
    respondents, found = _coded(respondents), _coded(persons)
    for number, level in enumerate(LEVELS, 1):
        codes = [F.col(name).isin(0, 1) for name in level if name in ("Sex", *CONDITIONS, *HABITS)]
        codes += [F.col("Age").isin(*range(1, len(spec.AGE_GROUP_LABELS) + 1))] if "Age" in level else []
        alike = respondents
        for code in codes:
            alike = alike.where(code)
        counts = alike.groupBy(*level).agg(F.struct(
            F.lit(number).alias("match_level"), F.count("*").alias("matched"), F.count_if(F.col(spec.LABEL) == 1).alias("positives")).alias(f"_level_{number}"))
        found = found.join(F.broadcast(counts), level, "left")
    last = F.coalesce("_level_3", F.struct(F.lit(3).alias("match_level"), F.lit(0).cast("bigint").alias("matched"), F.lit(0).cast("bigint").alias("positives")))
    close = F.when(F.col("_level_1.matched") >= enough, F.col("_level_1")).when(F.col("_level_2.matched") >= enough, F.col("_level_2")).otherwise(last)
    return found.select(key, close.alias("_found")).select(
        key, "_found.*", F.when(F.col("_found.matched") > 0, F.col("_found.positives") / F.col("_found.matched")).alias("positive_rate"))
