"""Exact running totals and order statistics without funnelling a group into one task.

A window ``PARTITION BY g ORDER BY v`` sends each group to a single task, which fails when
one group holds a large share of the rows. Here the ordered values of every group are cut
into buckets that are contiguous in the order (from a quantile sketch, or supplied by the
caller). Totals per bucket form a small table whose running sums give each bucket's offset;
rows then only need a running sum inside their ``(g, bucket)`` partition. The result is
exact; the sketch only balances the buckets.

The number of buckets follows the number of rows, so a bucket keeps about one size however
large the table is, up to ``MOST_BUCKETS`` of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a bucket holds on average; a bucket is sorted in one task.
BUCKET_ROWS = 500_000
#: Retained items of the sketch: its ranks are off by about 0.01 % of the rows.
SKETCH_SIZE = 32_768
#: More edges than these would make query plans slow to handle; buckets of larger tables grow.
MOST_BUCKETS = 1000


def _position(edges: Column, value: Column) -> Column:
    """How many of the ascending ``edges`` lie below ``value``, by binary search."""
    steps = F.array(*[F.lit(1 << step) for step in reversed(range(MOST_BUCKETS.bit_length()))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(edges, at + step - 1) < value, step).otherwise(0))
    return F.when(F.size(edges) == 0, 0).otherwise(found)


def sketch_buckets(df: DataFrame, order_col: str, rows: int | None = None, out_col: str = "_bucket") -> DataFrame:
    """Add a bucket number that never falls as ``order_col`` rises; about ``rows`` rows share one.

    Boundaries are approximate quantiles of the order values of all groups together. One set
    of boundaries needs no join, so no row is ever sent to another task by its group alone.
    Rows without a value come first. Equal values share a bucket, so rows should be
    aggregated by the order column where it repeats.
    """
    sketch = F.kll_sketch_agg_double(F.col(order_col).cast("double"), F.lit(SKETCH_SIZE))
    # The sketch takes constant ranks only: cut finely, then keep as many edges as the rows need.
    ranks = F.split(F.lit(",".join(str(i / MOST_BUCKETS) for i in range(1, MOST_BUCKETS))), ",").cast("array<double>")
    buckets = F.least(F.ceil(F.kll_sketch_get_n_double("_sketch") / F.lit(rows or BUCKET_ROWS)), F.lit(MOST_BUCKETS)).cast("int")
    # A fine edge stays where it begins a new bucket. The list is read once, not once per edge.
    fine = F.kll_sketch_get_quantile_double("_sketch", ranks)
    edges = F.filter(fine, lambda edge, i: F.floor((i + 1) * F.col("_buckets") / MOST_BUCKETS) > F.floor(i * F.col("_buckets") / MOST_BUCKETS))
    found = df.agg(sketch.alias("_sketch")).select("_sketch", buckets.alias("_buckets"))
    edges = found.select(F.coalesce(F.when(F.col("_buckets") > 1, edges), F.array().cast("array<double>"))).scalar()
    return df.withColumn("_edges", edges).withColumn(out_col, _position(F.col("_edges"), F.col(order_col).cast("double"))).drop("_edges")


def running_total(df: DataFrame, group_cols, order_cols, weight_col: str, out_col: str,
                  bucket_col: str | None = None, bucket_rows: int | None = None, total_col: str | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``weight_col`` over earlier rows of the same group, and
    ``total_col``, if named: its sum over the whole group.

    Rows are ordered by ``order_cols``; rows are expected to be distinct in
    ``group_cols + order_cols`` (aggregate first). ``bucket_col`` must be non-decreasing
    in that order within a group; without it one is drawn from a sketch of the first
    order column, which must be a number, for about ``bucket_rows`` rows each.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    if bucket_col is None:
        df = sketch_buckets(df, order_cols[0], bucket_rows)
        bucket_col = "_bucket"
    totals = df.groupBy(*group_cols, bucket_col).agg(F.sum(weight_col).alias("_bucket_total"))
    before = Window.partitionBy(*group_cols).orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *group_cols, bucket_col,
        F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"),
        *([F.sum("_bucket_total").over(Window.partitionBy(*group_cols)).alias(total_col)] if total_col else []),
    )
    local = Window.partitionBy(*group_cols, bucket_col).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    out = df.withColumn("_local", F.coalesce(F.sum(weight_col).over(local), F.lit(0)))
    out = out.join(offsets, group_cols + [bucket_col], "left")
    out = out.withColumn(out_col, F.col("_offset") + F.col("_local")).drop("_offset", "_local")
    return out.drop("_bucket") if bucket_col == "_bucket" else out


def value_counts_long(df: DataFrame, cols, name_col: str = "column_name",
                      value_col: str = "value") -> DataFrame:
    """Count each distinct non-missing value per column, in long form.

    One shuffle serves every column: the table is unpivoted to ``(name, value)`` and the
    partial aggregation collapses repeats before anything leaves a task.
    """
    long = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col))
            for c in cols
        ])).alias("_kv")
    ).select("_kv.*")
    long = long.where(F.col(value_col).isNotNull() & ~F.isnan(value_col))
    return long.groupBy(name_col, value_col).agg(F.count(F.lit(1)).alias("_n"))


def exact_quantiles_long(counts: DataFrame, group_cols, value_col: str, count_col: str,
                         probs) -> DataFrame:
    """Linearly interpolated quantiles from ``(group, value, count)`` rows.

    For sorted values x_0..x_(n-1) and h = p(n-1), the p-quantile is
    x_floor(h) + (h - floor(h)) (x_ceil(h) - x_floor(h)). Returns one row per group and p:
    ``group..., p, quantile``; groups with no value are absent.
    """
    group_cols = list(group_cols)
    ranked = running_total(counts, group_cols, [value_col], count_col, "_before")
    sizes = counts.groupBy(*group_cols).agg(F.sum(count_col).alias("_size"))
    wanted = sizes.select(
        *group_cols, "_size",
        F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"),
    ).withColumn("_h", F.col("p") * (F.col("_size") - 1))
    wanted = wanted.withColumn("_lo", F.floor("_h")).withColumn("_hi", F.ceil("_h"))

    def covers(rank):
        return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col(count_col))

    hits = ranked.join(wanted, group_cols, "inner").where(covers(F.col("_lo")) | covers(F.col("_hi")))
    picked = hits.groupBy(*group_cols, "p").agg(
        F.max(F.when(covers(F.col("_lo")), F.col(value_col))).alias("_x_lo"),
        F.max(F.when(covers(F.col("_hi")), F.col(value_col))).alias("_x_hi"),
        F.first("_h").alias("_h"),
    )
    frac = F.col("_h") - F.floor("_h")
    return picked.select(
        *group_cols, "p",
        (F.col("_x_lo") + frac * (F.col("_x_hi") - F.col("_x_lo"))).alias("quantile"),
    )


def exact_quantiles(df: DataFrame, cols, probs, name_col: str = "column_name") -> DataFrame:
    """Exact quantiles of several columns at once: ``column_name, p, quantile`` rows.

    NULL and NaN are left out; repeated values all count.
    """
    counts = value_counts_long(df, cols, name_col=name_col, value_col="value")
    return exact_quantiles_long(counts, [name_col], "value", "_n", probs)
