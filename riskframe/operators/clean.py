"""Cleaning: missing values, duplicates, BMI capping, the day-range filter, and ``prepare``.

Order matters and follows the training workflow: drop rows with a missing answer, keep
one row per distinct answer combination, take the BMI capping bounds from those rows, and
only then apply the day-range filter, so rows it removes still shape the bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.features import derived_features
from riskframe.functions.missing import any_missing, is_missing
from riskframe.operators.ranking import exact_quantiles_long, value_counts_long


def drop_missing(df: DataFrame, cols=spec.SURVEY_COLUMNS) -> DataFrame:
    """Keep rows whose ``cols`` are all neither NULL nor NaN; other columns do not matter."""
    return df.where(~any_missing(cols))


def drop_duplicates(df: DataFrame, cols=spec.SURVEY_COLUMNS, key: str | None = None) -> DataFrame:
    """One row per distinct combination of ``cols`` (NULL equals NULL, NaN equals NaN).

    Without ``key`` only ``cols`` are returned. With a surrogate ``key`` the smallest key of
    each combination is kept alongside. The aggregation is partial, so a combination
    repeated millions of times is collapsed inside each task before the shuffle.
    """
    cols = list(cols)
    if key is None:
        return df.select(*cols).distinct()
    return df.groupBy(*cols).agg(F.min(key).alias(key)).select(key, *cols)


def day_range_ok(upper: int = spec.DAY_LIMIT) -> Column:
    """MentHlth and PhysHlth at most ``upper``; negatives pass, NULL and NaN fail."""
    ok = F.lit(True)
    for c in ("MentHlth", "PhysHlth"):
        ok = ok & F.coalesce((F.col(c) <= upper) & ~F.isnan(c), F.lit(False))
    return ok


def filter_range(df: DataFrame, upper: int = spec.DAY_LIMIT) -> DataFrame:
    """Keep rows whose poor-health day counts are at most ``upper``."""
    return df.where(day_range_ok(upper))


def quantile_bounds(df: DataFrame, col: str = "BMI", probs=spec.WINSOR_PROBS,
                    names=("lo", "hi"), method: str = "counts") -> DataFrame:
    """One row with the exact, linearly interpolated quantiles of ``col`` named ``names``.

    ``method="counts"`` uses Spark's exact ``percentile``, whose partial aggregate keeps
    one counter per distinct value: right for coded answers and one-decimal BMI, whose
    domains stay small at any row count. ``method="ranked"`` ranks value counts through
    running totals instead and suits columns whose distinct values grow with the data.
    """
    if method == "counts":
        x = F.when(~is_missing(col), F.col(col).cast("double"))
        q = F.percentile(x, [float(p) for p in probs])
        return df.agg(q.alias("_q")).select(*[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    counts = value_counts_long(df, [col], name_col="_c", value_col="value")
    long = exact_quantiles_long(counts, ["_c"], "value", "_n", probs)
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("quantile"))).alias(n)
            for p, n in zip(probs, names)]
    # A global aggregate returns exactly one row even when there is no value at all.
    return long.agg(*aggs)


def approx_bounds(df: DataFrame, col: str = "BMI", probs=spec.WINSOR_PROBS,
                  rel_error: float = 0.01, names=("q01", "q99")) -> DataFrame:
    """One row with sketch quantiles of ``col`` whose rank error is at most ``rel_error``·n."""
    q = F.percentile_approx(col, list(probs), int(round(1 / rel_error)))
    return df.where(F.col(col).isNotNull() & ~F.isnan(col)).agg(q.alias("_q")).select(
        *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def winsorize(df: DataFrame, col: str = "BMI", probs=spec.WINSOR_PROBS,
              out_col: str = "BMI_capped", bounds: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: ``col`` clipped to its exact ``probs`` quantiles. No row is dropped.

    The bounds are a one-row aggregate used as a scalar subquery: Spark computes it once
    and passes the two values to every task, with no join.
    """
    if bounds is None:
        bounds = quantile_bounds(df, col, probs)
    b = bounds.select(F.struct("lo", "hi")).scalar()
    lo, hi = b.getField("lo"), b.getField("hi")
    x = F.col(col)
    return df.withColumn(out_col, F.when(x < lo, lo).when(x > hi, hi).otherwise(x))


def prepare(df: DataFrame, cols=spec.SURVEY_COLUMNS, upper: int = spec.DAY_LIMIT) -> DataFrame:
    """The cleaned training table: the 18 answers plus the 11 derived columns.

    Steps: drop missing, distinct, BMI bounds over the distinct rows, day-range filter,
    BMI_capped and the ten row-wise features in one projection.
    """
    distinct = drop_duplicates(drop_missing(df, cols), cols)
    bounds = quantile_bounds(distinct, "BMI")
    kept = filter_range(distinct, upper)
    capped = winsorize(kept, "BMI", bounds=bounds)
    return capped.withColumns(derived_features()).select(*cols, *spec.DERIVED_COLUMNS)


def select_features(df: DataFrame, label: str = spec.LABEL) -> DataFrame:
    """The label, the 15 numeric and the 3 categorical model inputs, in model order."""
    return df.select(label, *spec.NUMERIC_INPUTS, *spec.CATEGORICAL_INPUTS)
