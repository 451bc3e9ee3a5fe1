"""Cleaning steps: missing values, duplicates, quantiles, capping and the day range."""

import numpy as np

from riskframe import spec
from riskframe.operators import clean, profiling
from tests.rows import NAN, survey_frame


def test_drop_missing_counts_nan_and_keeps_metadata_nulls(spark):
    df = survey_frame(spark, [dict(), dict(BMI=NAN), dict(Age=None), dict(interview_ts=None)])
    kept = clean.drop_missing(df)
    assert kept.count() == 2
    assert clean.drop_missing(kept).count() == 2


def test_drop_duplicates_treats_null_and_nan_as_equal(spark):
    df = survey_frame(spark, [dict(BMI=NAN), dict(BMI=NAN), dict(Age=None), dict(Age=None), dict()])
    assert clean.drop_duplicates(df).count() == 3
    assert profiling.duplicate_count(df).first().duplicate_rows == 2


def test_filter_range_keeps_negatives_and_drops_codes(spark):
    df = survey_frame(spark, [dict(MentHlth=-1.0), dict(MentHlth=30.0), dict(MentHlth=31.0),
                              dict(PhysHlth=88.0), dict(PhysHlth=NAN), dict(MentHlth=None)])
    kept = clean.filter_range(df)
    assert sorted(r.MentHlth for r in kept.collect()) == [-1.0, 30.0]
    assert clean.filter_range(kept).count() == 2


def test_exact_bounds_match_numpy_linear_interpolation(spark):
    bmis = [float(x) for x in np.round(np.random.default_rng(3).uniform(12, 70, 997), 1)]
    df = survey_frame(spark, [dict(BMI=b, Age=float(i % 13 + 1), MentHlth=float(i % 29)) for i, b in enumerate(bmis)])
    row = clean.quantile_bounds(df, "BMI", (0.01, 0.5, 0.99), names=("a", "b", "c")).first()
    want = np.quantile(np.array(bmis), [0.01, 0.5, 0.99])
    assert np.allclose([row.a, row.b, row.c], want)
    ranked = clean.quantile_bounds(df, "BMI", (0.01, 0.5, 0.99), names=("a", "b", "c"), method="ranked").first()
    assert np.allclose([ranked.a, ranked.b, ranked.c], want)


def test_sketch_bounds_respect_the_rank_error(spark):
    bmis = [float(x) for x in np.random.default_rng(5).integers(150, 600, 5000) / 10.0]
    df = survey_frame(spark, [dict(BMI=b, MentHlth=float(i % 31), Age=float(i % 13 + 1), Sex=float(i % 2))
                              for i, b in enumerate(bmis)])
    distinct = clean.drop_duplicates(df)
    n = distinct.count()
    got = clean.approx_bounds(distinct, "BMI", (0.01, 0.99), 0.01).first()
    values = sorted(r.BMI for r in distinct.collect())
    for p, q in ((0.01, got.q01), (0.99, got.q99)):
        ranks = [i + 1 for i, v in enumerate(values) if v == q]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n


def test_winsorize_clips_without_dropping(spark):
    df = survey_frame(spark, [dict(BMI=float(b), Age=float(b % 13 + 1)) for b in range(10, 111)])
    capped = clean.winsorize(df, "BMI")
    rows = capped.collect()
    assert len(rows) == 101
    assert min(r.BMI_capped for r in rows) == 11.0 and max(r.BMI_capped for r in rows) == 109.0


def test_prepare_takes_bounds_before_the_day_filter(spark):
    sheets = [dict(BMI=float(b), Age=float(b % 13 + 1)) for b in range(20, 120)]
    sheets += [dict(BMI=500.0, MentHlth=88.0), dict(BMI=500.0, MentHlth=88.0), dict(BMI=None)]
    out = clean.prepare(survey_frame(spark, sheets))
    rows = out.collect()
    assert len(rows) == 100
    assert out.columns == spec.SURVEY_COLUMNS + spec.DERIVED_COLUMNS
    # The dropped 500 still lifted the upper bound above the largest kept BMI.
    assert max(r.BMI_capped for r in rows) == 119.0


def test_funnel_is_monotone(spark, odd_dir):
    from riskframe.plans.survey import survey_cleaning_funnel

    f = survey_cleaning_funnel(spark, odd_dir).first()
    assert f.raw_rows >= f.after_missing >= f.after_distinct >= f.after_range > 0
