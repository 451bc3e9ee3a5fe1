"""Curves that turn a model's probabilities into observed rates.

A curve never falls as the probability rises and otherwise comes as close to the labels as
it can (isotonic regression). The curves of all models are one pipeline, so that they are
saved and replaced together.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNKNOWN = "(probability IS NULL OR isnan(probability))"


def fit_curves(scores: DataFrame) -> PipelineModel:
    """Fit one curve for each ``model_name`` on its labelled probabilities.

    The result adds ``calibrated`` to a table with ``model_name`` and ``probability``: null
    where the probability is missing or the model has no curve. Between known probabilities a
    curve is a straight line, and beyond them it stays flat.
    """
    known = scores.where("probability is not null and not isnan(probability) and model_name is not null")
    # Equal probabilities are one point with their mean label.
    points = known.groupBy("model_name", "probability").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("rows"))
    names = sorted(row.model_name for row in points.select("model_name").distinct().collect())
    # The curves read a column that is never missing; what they say of missing values is dropped again.
    stages = [SQLTransformer(statement=f"SELECT *, CASE WHEN {_UNKNOWN} THEN 0D ELSE probability END AS _known FROM __THIS__")]
    choices = [f"WHEN {_UNKNOWN} THEN NULL"]
    for number, name in enumerate(names):
        regression = IsotonicRegression(featuresCol="probability", labelCol="label", weightCol="rows", predictionCol=f"_curve_{number}")
        stages.append(regression.fit(points.where(F.col("model_name") == name)).setFeaturesCol("_known"))
        quoted = name.replace("\\", "\\\\").replace("'", "\\'")
        choices.append(f"WHEN model_name = '{quoted}' THEN _curve_{number}")
    stages.append(SQLTransformer(statement=f"SELECT *, CAST(CASE {' '.join(choices)} END AS DOUBLE) AS calibrated FROM __THIS__"))
    return PipelineModel(stages)
