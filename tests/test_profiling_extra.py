"""Load delays per site and positive rates per feature level, against brute force."""

import datetime

import pytest

from riskframe.functions import features as feat
from riskframe.operators import clean, profiling
from tests.rows import T0, survey_frame


def test_load_delay_counts_whole_days_and_median(spark):
    day = datetime.timedelta(days=1)
    sheets = [
        dict(site_code="s1", loaded_ts=T0 + 29 * day + datetime.timedelta(hours=23)),  # 29 whole days
        dict(site_code="s1", loaded_ts=T0 + 30 * day),
        dict(site_code="s1", loaded_ts=T0 + 200 * day),
        dict(site_code="s1", interview_ts=None),
        dict(site_code="s2", loaded_ts=T0 + day),
        dict(site_code="s2", loaded_ts=T0 + 2 * day),
    ]
    got = {r.site_code: r for r in profiling.load_delay_by_site(survey_frame(spark, sheets)).collect()}
    assert (got["s1"].lines, got["s1"].late_lines, got["s1"].no_interview_time) == (4, 2, 1)
    assert got["s1"].median_delay_days == 30.0
    assert got["s1"].late_share == 0.5
    assert (got["s2"].late_lines, got["s2"].median_delay_days) == (0, 1.5)


def test_positive_rate_by_level_matches_per_feature_counts(spark):
    sheets = [dict(HeartDiseaseorAttack=float(i % 3 == 0), Age=float(1 + i % 13), BMI=17.0 + i,
                   Smoker=float(i % 2)) for i in range(40)]
    rows = survey_frame(spark, sheets).withColumns(
        {"AgeBand": feat.age_band(), "BMI_Category": feat.bmi_category(), "RiskScore": feat.risk_score()})
    got = profiling.positive_rate_by_level(rows, ["AgeBand", "BMI_Category", "RiskScore"]).collect()
    local = rows.select("HeartDiseaseorAttack", "AgeBand", "BMI_Category", "RiskScore").collect()
    for feature in ("AgeBand", "BMI_Category", "RiskScore"):
        expected = {}
        for r in local:
            key = None if r[feature] is None else str(r[feature])
            n, p = expected.get(key, (0, 0))
            expected[key] = (n + 1, p + int(r.HeartDiseaseorAttack == 1))
        seen = {r.level: (r.rows, r.positives) for r in got if r.feature == feature}
        assert seen == expected
    assert all(r.positive_rate == pytest.approx(r.positives / r.rows) for r in got)
    assert sum(r.rows for r in got) == 3 * len(sheets)


def test_positive_rate_by_level_keeps_null_levels(spark):
    rows = clean.drop_missing(survey_frame(spark, [dict(), dict(Age=14.0)])).withColumn("AgeGroup", feat.age_group())
    got = profiling.positive_rate_by_level(rows, ["AgeGroup"]).collect()
    assert {r.level for r in got} == {"40-44", None}
