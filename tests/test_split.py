"""Seeded splits: reproducible, partition-independent, and exact when stratified."""

import math

from pyspark.sql import functions as F

from riskframe import spec
from riskframe.operators import split
from riskframe.plans.survey import prepared_survey


def assignment(df):
    return {tuple(r[c] for c in spec.SURVEY_COLUMNS): r.split for r in df.collect()}


def test_random_split_ignores_partitioning_and_hits_the_shares(spark, odd_dir):
    prepared = prepared_survey(spark, odd_dir).select(*spec.SURVEY_COLUMNS)
    a = assignment(split.random_split(prepared))
    b = assignment(split.random_split(prepared.repartition(13)))
    assert a == b
    n = len(a)
    for name, p in (("train", 0.8), ("val", 0.1), ("test", 0.1)):
        share = sum(1 for v in a.values() if v == name) / n
        assert abs(share - p) <= 0.002 + 4 * math.sqrt(p * (1 - p) / n)
    other = assignment(split.random_split(prepared, seed=124))
    assert other != a


def test_stratified_split_is_exact_per_class(spark, odd_dir):
    prepared = prepared_survey(spark, odd_dir).select(*spec.SURVEY_COLUMNS)
    out = split.stratified_split(prepared)
    counts = {(r[0], r[1]): r[2] for r in out.groupBy(spec.LABEL, "split").count().collect()}
    for label in (0.0, 1.0):
        n = sum(v for (y, _), v in counts.items() if y == label)
        assert counts[(label, "train")] == math.floor(0.8 * n)
        assert counts[(label, "val")] == math.floor(0.9 * n) - math.floor(0.8 * n)
    assert assignment(out) == assignment(split.stratified_split(prepared.repartition(7)))


def test_split_counts_add_up(spark, small_dir):
    from riskframe.plans.training import random_set_counts

    prepared = prepared_survey(spark, small_dir)
    counts = random_set_counts(spark, small_dir).collect()
    assert sum(r.rows for r in counts) == prepared.count()
    assert sum(r.positives for r in counts) == prepared.where(F.col(spec.LABEL) == 1).count()
