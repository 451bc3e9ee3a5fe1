"""Profiling reports of a raw table: shape, schema, missing values, duplicates, statistics.

Each report is one aggregate over the table (one scan, partial aggregation in every task)
whose single wide row is unpivoted into one row per column. Nothing row-level reaches the
driver; the only driver-side information used is the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.missing import any_missing, is_missing
from riskframe.operators.ranking import exact_quantiles


def _long(row: DataFrame, names, fields: dict[str, str], keep=()) -> DataFrame:
    """Unpivot a one-row frame with columns ``<i>_<field>`` into one row per name; the
    columns in ``keep`` are repeated on every row."""
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            *[F.col(f"`{i}_{f}`").alias(f) for f in fields],
        )
        for i, name in enumerate(names)
    ]
    out = row.select(*keep, F.explode(F.array(*structs)).alias("_r")).select(*keep, "_r.*")
    return out.select("column_name", "position", *[F.col(f).cast(t) for f, t in fields.items()], *keep)


def preview(df: DataFrame, n: int = 5, cols=None, order_by=("response_id", "loaded_ts", "source_file")) -> DataFrame:
    """First ``n`` rows in ``order_by`` order; a top-n sort, no full shuffle."""
    out = df.orderBy(*order_by) if order_by else df
    if cols is not None:
        out = out.select(*cols)
    return out.limit(n)


def table_shape(df: DataFrame) -> DataFrame:
    """Row count (repeats and nulls included) and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns")
    )


def schema_report(df: DataFrame) -> DataFrame:
    """Position, name, Spark type name and non-null count (NaN counts) of every column."""
    fields = df.schema.fields
    row = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"{i}_non_null") for i, f in enumerate(fields)])
    out = _long(row, [f.name for f in fields], {"non_null": "bigint"})
    types = {f.name: f.dataType.simpleString() for f in fields}
    type_col = F.create_map(*[x for k, v in types.items() for x in (F.lit(k), F.lit(v))])
    return out.select(
        F.col("position").cast("int"), "column_name",
        type_col[F.col("column_name")].alias("data_type"), "non_null",
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: NULL, or NaN for floating-point columns."""
    fields = df.schema.fields
    row = df.agg(*[
        F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"{i}_missing")
        for i, f in enumerate(fields)
    ])
    return _long(row, [f.name for f in fields], {"missing": "bigint"}).select("column_name", "missing")


def describe(df: DataFrame, cols=spec.SURVEY_COLUMNS) -> DataFrame:
    """count, mean, sample stddev, min and max per column, over values neither NULL nor NaN.

    Returns numbers (``df.describe()`` returns strings). A column without values has
    count 0 and NULL statistics; stddev is NULL below two values.
    """
    cols = list(cols)
    aggs = []
    for i, c in enumerate(cols):
        v = F.when(~is_missing(c), F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"{i}_count"), F.avg(v).alias(f"{i}_mean"),
            F.stddev_samp(v).alias(f"{i}_stddev"), F.min(v).alias(f"{i}_min"),
            F.max(v).alias(f"{i}_max"),
        ]
    fields = {"count": "bigint", "mean": "double", "stddev": "double", "min": "double", "max": "double"}
    return _long(df.agg(*aggs), cols, fields).drop("position")


def describe_quartiles(df: DataFrame, cols=spec.SURVEY_COLUMNS, probs=(0.25, 0.5, 0.75),
                       names=("q25", "q50", "q75"), method: str = "counts") -> DataFrame:
    """``describe`` plus exact linearly interpolated quantiles per column.

    ``method`` as in ``clean.quantile_bounds``: ``counts`` adds exact ``percentile``
    aggregates to the same single scan; ``ranked`` ranks value counts instead.
    """
    cols = list(cols)
    if method == "ranked":
        stats = describe(df, cols)
        q = exact_quantiles(df, cols, probs)
        wide = q.groupBy("column_name").agg(*[
            F.max(F.when(F.col("p") == float(p), F.col("quantile"))).alias(n) for p, n in zip(probs, names)
        ])
        return stats.join(F.broadcast(wide), "column_name", "left")
    aggs = []
    for i, c in enumerate(cols):
        v = F.when(~is_missing(c), F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"{i}_count"), F.avg(v).alias(f"{i}_mean"),
            F.stddev_samp(v).alias(f"{i}_stddev"), F.min(v).alias(f"{i}_min"),
            F.max(v).alias(f"{i}_max"), F.percentile(v, [float(p) for p in probs]).alias(f"{i}_q"),
        ]
    row = df.agg(*aggs).select("*", *[
        F.col(f"{i}_q")[j].alias(f"{i}_{n}") for i in range(len(cols)) for j, n in enumerate(names)
    ])
    fields = {"count": "bigint", "mean": "double", "stddev": "double", "min": "double", "max": "double"}
    fields.update({n: "double" for n in names})
    return _long(row, cols, fields).drop("position")


def distinct_rows(df: DataFrame, cols=spec.SURVEY_COLUMNS) -> DataFrame:
    """One row per distinct combination of ``cols`` with its number of copies ``_n``.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. Partial aggregation
    collapses repeats inside each task, so a combination held by a third of all rows
    costs no more than any other.
    """
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_count(df: DataFrame, cols=spec.SURVEY_COLUMNS) -> DataFrame:
    """Total rows, distinct combinations of ``cols`` and the difference."""
    groups = distinct_rows(df, cols)
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def class_counts(df: DataFrame, label: str = spec.LABEL) -> DataFrame:
    """Rows per stored label value, one row for NULL."""
    return df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def range_violations(df: DataFrame, upper: int = spec.DAY_LIMIT) -> DataFrame:
    """Rows with MentHlth above ``upper`` and rows with PhysHlth above it."""
    return df.agg(
        F.count_if(F.col("MentHlth") > upper).alias("ment_over_30"),
        F.count_if(F.col("PhysHlth") > upper).alias("phys_over_30"),
    )


def cleaning_funnel(df: DataFrame, cols=spec.SURVEY_COLUMNS, upper: int = spec.DAY_LIMIT) -> DataFrame:
    """Rows raw, without missing answers, distinct, and inside the day range, in one shuffle."""
    from riskframe.operators.clean import day_range_ok

    complete = ~any_missing(cols)
    groups = distinct_rows(df, cols)
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(complete, F.col("_n"))), F.lit(0)).cast("bigint").alias("after_missing"),
        F.count_if(complete).alias("after_distinct"),
        F.count_if(complete & day_range_ok(upper)).alias("after_range"),
    )


def survey_profile_report(df: DataFrame, cols=spec.SURVEY_COLUMNS, label: str = spec.LABEL) -> DataFrame:
    """Per column: position, type, non-null and missing counts; table-wide row, duplicate
    and label counts repeated on every row.

    Two aggregates: one scan for the per-column and label counts, one grouping for the
    distinct combinations. The table-wide counts ride along the unpivot of the first; the
    distinct count is a one-row scalar subquery.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"{i}_non_null"), F.count_if(is_missing(c, f.dataType)).alias(f"{i}_missing")]
    lab = F.col(label)
    aggs += [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(lab == 1).alias("label_positive"),
        F.count_if(lab == 0).alias("label_negative"),
        F.count_if(lab.isNull()).alias("label_null"),
    ]
    row = df.agg(*aggs)
    totals = ["total_rows", "label_positive", "label_negative", "label_null"]
    per_col = _long(row, [f.name for f in fields], {"non_null": "bigint", "missing": "bigint"}, keep=totals)
    types = {f.name: f.dataType.simpleString() for f in fields}
    type_col = F.create_map(*[x for k, v in types.items() for x in (F.lit(k), F.lit(v))])
    distinct = duplicate_count(df, cols).select("distinct_rows").scalar()
    return per_col.select(
        "column_name", F.col("position").cast("int"), type_col[F.col("column_name")].alias("data_type"),
        "non_null", "missing", "total_rows",
        (F.col("total_rows") - distinct).alias("duplicate_rows"),
        "label_positive", "label_negative", "label_null",
    )


def profile_by_site(df: DataFrame, site: str = "site_code", key: str = "response_id",
                    cols=spec.SURVEY_COLUMNS, label: str = spec.LABEL) -> DataFrame:
    """Per site: lines, distinct respondents, incomplete lines, labelled and positive lines.

    The distinct count is planned in two aggregation levels, the first keyed by
    ``(site, key)``, so the busiest site is spread over many tasks.
    """
    lab = F.col(label)
    return df.groupBy(site).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(key).alias("respondents"),
        F.count_if(any_missing(cols)).alias("incomplete"),
        F.count(lab).alias("labelled"),
        F.count_if(lab == 1).alias("positives"),
    ).withColumn("positive_rate", F.try_divide(F.col("positives").cast("double"), F.col("labelled")))


def load_delay_by_site(df: DataFrame, site: str = "site_code", interview: str = "interview_ts",
                       loaded: str = "loaded_ts", late_days: int = 30) -> DataFrame:
    """Per site: lines, lines loaded ``late_days`` or more after the interview, lines with
    no interview time, and the exact median load delay in whole days.

    The delay is counted in whole elapsed days, a small domain, so the exact median's
    partial buffer (one counter per distinct value) stays small even for the busiest site.
    Lines missing either time have no delay and are left out of the median.
    """
    micros = F.unix_micros(F.col(loaded)) - F.unix_micros(F.col(interview))
    delay = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return df.select(site, interview, delay.alias("_delay")).groupBy(site).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_delay") >= late_days).alias("late_lines"),
        F.count_if(F.col(interview).isNull()).alias("no_interview_time"),
        F.percentile("_delay", 0.5).alias("median_delay_days"),
    ).withColumn("late_share", F.col("late_lines") / F.col("lines"))


def positive_rate_by_level(df: DataFrame, features, label: str = spec.LABEL) -> DataFrame:
    """Rows, positives and positive rate at every level of every feature, one long table.

    Each row is turned into one ``(feature, level)`` entry per feature by a generator in the
    same stage as the scan, then one grouped aggregation with partial aggregation counts
    them. Levels are the feature values as text; a null value is its own level.
    """
    entries = F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("string").alias("level"))
        for name in features
    ]))
    lab = F.col(label)
    return df.select(lab, entries.alias("_e")).groupBy(
        F.col("_e.feature").alias("feature"), F.col("_e.level").alias("level")
    ).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(lab == 1).alias("positives"),
    ).withColumn("positive_rate", F.col("positives") / F.col("rows"))
