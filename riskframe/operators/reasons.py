"""What raises or lowers a person's risk, told from a fitted logistic regression.

The model's log-odds are a sum over its inputs. Inputs that tell of one thing, such as the
age code, age group and age band, are added up as one topic.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.encode import slot_names
from riskframe.operators.models import probability_of_one

TOPICS = {
    "age": ["Age", "AgeGroup", "AgeBand"],
    "sex": ["Sex"],
    "weight": ["BMI", "ObeseFlag"],
    "conditions": ["DiseaseCount", "HighBP", "HighChol", "Diabetes", "Stroke"],
    "poor_days": ["PhysHlth", "MentHlth", "HealthStressIndex"],
    "habits": ["RiskScore", "LifestyleProfile", "Smoker", "PhysActivity"],
}


def _parts(model: PipelineModel) -> dict[str, Column]:
    """What each topic adds to the log-odds, from the array ``_inputs``."""
    weights = model.stages[-1].coefficients.toArray().tolist()
    names = [name.split("=")[0] for name in slot_names(model, "scaled")]
    parts = {}
    for topic, inputs in TOPICS.items():
        part = F.lit(0.0)
        for slot, (name, weight) in enumerate(zip(names, weights)):
            if name in inputs and weight:  # the penalty leaves some inputs without weight
                part = part + F.col("_inputs")[slot] * weight
        parts[topic] = part
    return parts


def risk_reasons(model: PipelineModel, train: DataFrame, people: DataFrame, key: str) -> DataFrame:
    """One row per person and topic: what it adds to or takes from the log-odds of the mean training row.

    ``base`` are the mean log-odds of ``train``; with a person's contributions they add up to
    the log-odds of ``probability``. ``reason_rank`` is 1 for what raises the risk most, ties in
    alphabetical order.
    """
    parts = _parts(model)

    def read(rows: DataFrame, *keep: str) -> DataFrame:
        found = model.transform(rows).select(*keep, vector_to_array("features").alias("_inputs"), probability_of_one().alias("probability"))
        return found.select(*keep, "probability", *[part.alias(topic) for topic, part in parts.items()])

    means = read(train).agg(*[F.avg(topic).alias(topic) for topic in TOPICS]).first().asDict()
    base = model.stages[-1].intercept + sum(mean or 0.0 for mean in means.values())
    reasons = F.array_sort(F.array(*[
        F.struct((F.lit(means[topic] or 0.0) - F.col(topic)).alias("less"), F.lit(topic).alias("topic")) for topic in TOPICS]))
    ranked = read(people, key).select(key, "probability", F.posexplode(reasons).alias("place", "reason"))
    return ranked.select(key, "reason.topic", (-F.col("reason.less")).alias("contribution"), (F.col("place") + 1).alias("reason_rank"),
                         F.lit(base).alias("base"), "probability")
