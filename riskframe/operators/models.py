"""The three heart-disease classifiers as MLlib pipelines, and scoring with them.

Each fitted model is one ``PipelineModel``: the layout's encoders followed by the
classifier, so saving it keeps the encodings with it. Two presets give the settings of the
two training workflows: ``default`` (scaled or indexed layouts, depth-6 boosting) and
``alternate`` (z-scored or one-hot layouts, a penalty that shrinks with the training size,
depth-3 boosting).

Many people give the same answers, and more so the larger the survey. Trees are therefore
grown on one weighted row for all people with equal inputs and label, from counts per bin
(``operators/trees.py``).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.operators.encode import layout_stages
from riskframe.operators.trees import BoostedTrees, Forest

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"
BOOSTED = "Gradient Boosted Trees"
MODELS = (LOGISTIC, FOREST, BOOSTED)

# Estimator settings and input layout per preset and model.
PRESETS = {
    "default": {
        LOGISTIC: ("scaled", dict(maxIter=100, regParam=0.01, elasticNetParam=0.5)),
        FOREST: ("indexed", dict(numTrees=100, maxDepth=10, minInstancesPerNode=5, seed=spec.SEED)),
        BOOSTED: ("indexed", dict(maxIter=100, stepSize=0.1, maxDepth=6, seed=spec.SEED)),
    },
    "alternate": {
        LOGISTIC: ("zscored", dict(maxIter=100, elasticNetParam=0.5, standardization=False)),
        FOREST: ("one_hot", dict(numTrees=100, maxDepth=10, minInstancesPerNode=5, seed=spec.SEED)),
        BOOSTED: ("one_hot", dict(maxIter=100, stepSize=0.1, maxDepth=3, seed=spec.SEED)),
    },
}
_ESTIMATORS = {LOGISTIC: LogisticRegression, FOREST: Forest, BOOSTED: BoostedTrees}

#: Trees tell BMI apart in steps of this size; of the steps they try ``maxBins`` - 1 as thresholds.
BMI_STEP = 0.5
#: A forest draws rows for each tree. More equal people than this are several rows, so that no draw takes or leaves them all.
DRAWN_TOGETHER = 8
#: Rows that one task passes over when trees are grown.
ROWS_PER_TASK = 2_000_000


def weighted_rows(train: DataFrame, label: str, most: int | None = None) -> DataFrame:
    """One row per combination of model inputs and label, with its number of people as ``weight``.

    BMI is rounded to steps, ties down, so that a threshold halfway between two steps sends
    every person the way that their step went. With ``most``, a combination of more people
    becomes several rows of about equal weight.
    """
    step = F.ceil(F.col("BMI") / BMI_STEP - 0.5) * BMI_STEP
    stepped = train.withColumn("BMI", F.when(F.isnan("BMI"), F.col("BMI")).otherwise(step))
    rows = stepped.groupBy(*spec.NUMERIC_INPUTS, *spec.CATEGORICAL_INPUTS, label).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    if most is None:
        return rows
    parts = F.ceil(F.col("weight") / most).cast("int")
    return rows.withColumn("_part", F.explode(F.sequence(F.lit(1), parts))).withColumn("weight", F.col("weight") / parts).drop("_part")


def _grow(model: str, train: DataFrame, label: str, layout: str, settings: dict) -> PipelineModel:
    """Fit the layout's encoders on all rows and the trees on the weighted ones.

    Every task returns the counts of all nodes that are being split, so there are no more
    tasks than cores unless memory asks for them.
    """
    encoders = Pipeline(stages=layout_stages(train, layout)).fit(train)
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, -(-train.count() // ROWS_PER_TASK))
    rows = weighted_rows(train, label, DRAWN_TOGETHER if model == FOREST else None)
    rows = encoders.transform(rows).select("features", label, "weight").repartition(tasks).persist()
    try:
        estimator = _ESTIMATORS[model](featuresCol="features", labelCol=label, weightCol="weight", **settings)
        return PipelineModel(stages=[*encoders.stages, estimator.fit(rows)])
    finally:
        rows.unpersist()


def _fit(model: str, train: DataFrame, preset: str, label: str, layout: str | None, params: dict) -> PipelineModel:
    default_layout, settings = PRESETS[preset][model]
    settings = {**settings, **params}
    if model != LOGISTIC:
        return _grow(model, train, label, layout or default_layout, settings)
    if model == LOGISTIC and preset == "alternate" and "regParam" not in settings:
        # A unit inverse penalty weight on the summed loss is 1 / n on the mean loss.
        settings["regParam"] = 1.0 / max(train.count(), 1)
    estimator = _ESTIMATORS[model](featuresCol="features", labelCol=label, **settings)
    stages = layout_stages(train, layout or default_layout) + [estimator]
    return Pipeline(stages=stages).fit(train)


def fit_logistic(train: DataFrame, preset: str = "default", label: str = spec.LABEL, layout=None, **params) -> PipelineModel:
    """Elastic-net binomial logistic regression."""
    return _fit(LOGISTIC, train, preset, label, layout, params)


def fit_random_forest(train: DataFrame, preset: str = "default", label: str = spec.LABEL, layout=None, **params) -> PipelineModel:
    """Random forest; its probability is the mean over trees of the leaf's class shares."""
    return _fit(FOREST, train, preset, label, layout, params)


def fit_boosted_trees(train: DataFrame, preset: str = "default", label: str = spec.LABEL, layout=None, **params) -> PipelineModel:
    """Gradient-boosted trees with logistic loss."""
    return _fit(BOOSTED, train, preset, label, layout, params)


FITTERS = {LOGISTIC: fit_logistic, FOREST: fit_random_forest, BOOSTED: fit_boosted_trees}


def probability_of_one(col: str = "probability") -> Column:
    """The class-1 entry of a probability vector as a plain double."""
    return vector_to_array(F.col(col))[1]


def score(model: PipelineModel, df: DataFrame, keep=None) -> DataFrame:
    """``df``'s ``keep`` columns (all by default) plus ``probability`` of class 1 and the
    class ``prediction``, 1 exactly when the probability exceeds one half."""
    keep = list(df.columns) if keep is None else list(keep)
    scored = model.transform(df)
    p = probability_of_one("probability")
    return scored.select(*keep, p.alias("_p")).select(
        *keep, (F.col("_p") > 0.5).cast("int").alias("prediction"), F.col("_p").alias("probability")
    )


def predict_class(model: PipelineModel, df: DataFrame, keep=None) -> DataFrame:
    """Append the predicted 0/1 class."""
    return score(model, df, keep).drop("probability")


def predict_probability(model: PipelineModel, df: DataFrame, keep=None) -> DataFrame:
    """Append the probability of class 1 as a double."""
    return score(model, df, keep).drop("prediction")
