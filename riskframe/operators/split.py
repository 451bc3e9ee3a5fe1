"""Reproducible train / validation / test assignment.

Membership comes from a seeded 64-bit hash of the row's values (or of a key), never from
row position, so it does not change with partitioning, file order or reruns, and a lost
executor recomputes exactly the same sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.operators.ranking import running_total

_UNIT_BITS = 53


def row_hash(cols, seed: int, purpose: str) -> Column:
    """Seeded xxhash64 of ``cols``; ``purpose`` keeps different draws independent."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *[F.col(c) for c in cols])


def uniform(cols, seed: int, purpose: str = "split") -> Column:
    """A pseudo-random double in [0, 1) that depends only on the values and the seed."""
    h = row_hash(cols, seed, purpose)
    return h.bitwiseAND(F.lit((1 << _UNIT_BITS) - 1)).cast("double") / float(1 << _UNIT_BITS)


def _cuts(weights):
    total = float(sum(weights))
    acc, cuts = 0.0, []
    for w in weights[:-1]:
        acc += w
        cuts.append(acc / total)
    return cuts


def random_split(df: DataFrame, cols=spec.SURVEY_COLUMNS, weights=(8, 1, 1), seed: int = spec.SEED,
                 names=spec.SPLITS, out_col: str = "split") -> DataFrame:
    """Each row goes to ``names[i]`` with probability ``weights[i] / sum(weights)``.

    With the default weights this is the 80 / 20 split followed by halving the 20.
    """
    u = uniform(cols, seed, "split")
    expr = None
    for cut, name in zip(_cuts(weights), names):
        expr = F.when(u < cut, name) if expr is None else expr.when(u < cut, name)
    return df.withColumn(out_col, expr.otherwise(names[-1]))


def stratified_split(df: DataFrame, label: str = spec.LABEL, cols=spec.SURVEY_COLUMNS,
                     weights=(8, 1, 1), seed: int = spec.SEED, names=spec.SPLITS,
                     out_col: str = "split", bucket_bits: int = 16) -> DataFrame:
    """Exact shares inside every label class.

    Rows of a class of n are ranked 1..n by their seeded hash (ties by the values); rank
    r goes to ``names[i]`` for the first cut with ``r * total <= n * cumulative weight``.
    The rank is a running count over hash order: the hash's top ``bucket_bits`` bits cut
    each class into ranges whose sizes are summed in a small table, so no class is ever
    ordered inside a single task, however large.
    """
    cols = list(cols)
    h = row_hash(cols, seed, "stratify")
    keyed = df.withColumn("_h", h).withColumn("_hb", F.shiftright("_h", 64 - bucket_bits)).withColumn("_one", F.lit(1))
    ranked = running_total(keyed, [label], ["_h", *cols], "_one", "_before", bucket_col="_hb")
    sizes = keyed.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    ranked = ranked.join(F.broadcast(sizes), [label], "left")
    r = (F.col("_before") + 1).cast("double")
    n = F.col("_size").cast("double")
    total = float(sum(weights))
    acc, expr = 0.0, None
    for w, name in zip(weights[:-1], names):
        acc += w
        test = r * total <= n * acc
        expr = F.when(test, name) if expr is None else expr.when(test, name)
    out = ranked.withColumn(out_col, expr.otherwise(names[-1]))
    return out.drop("_h", "_hb", "_one", "_before", "_size")


def split_counts(df: DataFrame, split: str = "split", label: str = spec.LABEL) -> DataFrame:
    """Rows and label-1 rows per set."""
    return df.groupBy(split).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("positives")
    )
