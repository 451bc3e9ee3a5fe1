"""Small survey, score and intake tables built inside the tests."""

from __future__ import annotations

import datetime

from riskframe import spec
from riskframe.sources import survey as schemas

NAN = float("nan")
T0 = datetime.datetime(2024, 1, 1, 12, 0, 0)


def answers(**overrides) -> dict:
    """A complete, valid answer sheet; keyword arguments replace single answers."""
    base = dict(HeartDiseaseorAttack=0.0, HighBP=0.0, HighChol=0.0, BMI=24.0, Smoker=0.0, Stroke=0.0,
                Diabetes=0.0, PhysActivity=1.0, Fruits=1.0, Veggies=1.0, HvyAlcoholConsump=0.0,
                AnyHealthcare=1.0, NoDocbcCost=0.0, GenHlth=2.0, MentHlth=0.0, PhysHlth=0.0, Sex=0.0, Age=5.0)
    base.update(overrides)
    return base


def survey_frame(spark, sheets, start_id: int = 1):
    """Raw survey lines from answer dicts, with metadata filled in."""
    rows = []
    for i, a in enumerate(sheets):
        meta = dict(response_id=a.pop("response_id", start_id + i), site_code=a.pop("site_code", "site_001"),
                    interview_ts=a.pop("interview_ts", T0), loaded_ts=a.pop("loaded_ts", T0),
                    source_file=a.pop("source_file", "landing/a.csv"))
        full = answers(**a)
        rows.append(tuple([meta[c] for c in spec.SURVEY_METADATA] + [full[c] for c in spec.SURVEY_COLUMNS]))
    return spark.createDataFrame(rows, schemas.SURVEY_SCHEMA)


def form(form_id=1, revision=1, **overrides) -> dict:
    """A valid intake submission (the form's defaults); keyword arguments replace fields."""
    base = dict(form_id=form_id, revision=revision, submitted_ts=T0, received_ts=T0, channel="web",
                age_group="60-64", sex="Male", bmi=24.5, phys_days=0, ment_days=0, high_bp=False,
                high_chol=False, diabetes=False, stroke=False, smoker=False, heavy_alcohol=False,
                active=True, fruits=True, veggies=True, note=None)
    base.update(overrides)
    return base


def intake_frame(spark, forms):
    names = schemas.INTAKE_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(f[n] for n in names) for f in forms], schemas.INTAKE_SCHEMA)
