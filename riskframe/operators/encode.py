"""Feature encodings and the four model-input layouts, built from stock MLlib stages.

Encoders are fitted on the rows they are given (the training set in a training job) and
stored inside the fitted pipeline, so scoring applies exactly the training encodings and
``PipelineModel.load`` needs no custom class.

Layouts of the assembled ``features`` vector:

- ``scaled``: numeric inputs, then one-hot categories, every slot divided by its sample
  standard deviation (no centring).
- ``indexed``: numeric inputs, then category indices (trees split on them directly).
- ``zscored``: numeric inputs centred and divided by their population standard deviation,
  then unscaled one-hot categories in alphabetical order.
- ``one_hot``: alphabetical one-hot categories first, then raw numeric inputs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe import spec

LAYOUTS = ("scaled", "indexed", "zscored", "one_hot")
ORDER = {"frequency": "frequencyDesc", "alphabet": "alphabetAsc"}


def string_index_counts(df: DataFrame, cols=spec.CATEGORICAL_INPUTS) -> DataFrame:
    """Category indices as a table: most frequent first, ties in binary string order.

    One grouping over the unpivoted columns; only the per-category counts are ordered.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in cols
    ])).alias("_kv")).select("_kv.*").where(F.col("category").isNotNull())
    counts = long.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("category").asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def indexer(cols=spec.CATEGORICAL_INPUTS, order: str = "frequency") -> StringIndexer:
    """Category to index; unseen and NULL categories get index k (one past the last)."""
    return StringIndexer(
        inputCols=list(cols), outputCols=[f"{c}_idx" for c in cols],
        stringOrderType=ORDER[order], handleInvalid="keep",
    )


def one_hot_encoder(cols=spec.CATEGORICAL_INPUTS) -> OneHotEncoder:
    """k slots per column: the slot of the unseen index k is the one dropped, so unseen
    and NULL categories encode as all zeros."""
    return OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_onehot" for c in cols],
                         dropLast=True)


def zscore_transformer(train: DataFrame, cols=spec.NUMERIC_INPUTS, suffix: str = "_z") -> SQLTransformer:
    """Centre and scale by the training mean and population standard deviation.

    The statistics come from one aggregate and are frozen as literals in a SQL stage; a
    zero (or undefined) standard deviation counts as 1.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    stats = train.agg(*aggs).first()
    parts = []
    for c in cols:
        m = stats[f"m_{c}"] if stats[f"m_{c}"] is not None else 0.0
        s = stats[f"s_{c}"]
        s = 1.0 if s is None or s == 0.0 else s
        parts.append(f"(CAST(`{c}` AS DOUBLE) - ({m!r})) / ({s!r}) AS `{c}{suffix}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def layout_stages(train: DataFrame, layout: str, numeric=spec.NUMERIC_INPUTS,
                  categorical=spec.CATEGORICAL_INPUTS, out_col: str = "features") -> list:
    """Unfitted stages that turn input columns into ``out_col`` for one layout."""
    numeric, categorical = list(numeric), list(categorical)
    onehot = [f"{c}_onehot" for c in categorical]
    if layout == "scaled":
        return [
            indexer(categorical, "frequency"), one_hot_encoder(categorical),
            VectorAssembler(inputCols=numeric + onehot, outputCol="_raw_features"),
            StandardScaler(inputCol="_raw_features", outputCol=out_col, withStd=True, withMean=False),
        ]
    if layout == "indexed":
        return [
            indexer(categorical, "frequency"),
            VectorAssembler(inputCols=numeric + [f"{c}_idx" for c in categorical], outputCol=out_col),
        ]
    if layout == "zscored":
        return [
            zscore_transformer(train, numeric), indexer(categorical, "alphabet"), one_hot_encoder(categorical),
            VectorAssembler(inputCols=[f"{c}_z" for c in numeric] + onehot, outputCol=out_col),
        ]
    if layout == "one_hot":
        return [
            indexer(categorical, "alphabet"), one_hot_encoder(categorical),
            VectorAssembler(inputCols=onehot + numeric, outputCol=out_col),
        ]
    raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")


def fit_layout(train: DataFrame, layout: str, **kwargs) -> PipelineModel:
    """Fit the encoders of one layout on ``train``."""
    return Pipeline(stages=layout_stages(train, layout, **kwargs)).fit(train)


def slot_names(model: PipelineModel, layout: str, numeric=spec.NUMERIC_INPUTS,
               categorical=spec.CATEGORICAL_INPUTS) -> list[str]:
    """Names of the feature slots: numeric inputs by name, one-hot slots '<column>=<category>'."""
    idx_model = next(s for s in model.stages if hasattr(s, "labelsArray"))
    onehot = [f"{c}={label}" for c, labels in zip(categorical, idx_model.labelsArray) for label in labels]
    numeric = list(numeric)
    if layout in ("scaled", "zscored"):
        return numeric + onehot
    if layout == "indexed":
        return numeric + [f"{c}_idx" for c in categorical]
    return onehot + numeric
