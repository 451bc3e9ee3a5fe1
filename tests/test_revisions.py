"""Previous-revision lookup in blocks and answer changes between revisions."""

import random

from riskframe.operators.intake import revision_changes
from riskframe.operators.latest import previous_in_order
from tests.rows import form, intake_frame


def test_previous_in_order_across_blocks_and_gaps(spark):
    rng = random.Random(3)
    # One busy key with many revisions and gaps, and small keys with one to three.
    rows = [(1, r) for r in sorted(rng.sample(range(1, 400), 150))]
    rows += [(k, r) for k in range(2, 40) for r in sorted(rng.sample(range(1, 9), rng.randint(1, 3)))]
    df = spark.createDataFrame(rows, "form_id long, revision int")
    got = {(r.form_id, r.revision): r.prev for r in previous_in_order(df, "form_id", "revision", "prev", block=8).collect()}
    expected = {}
    for k, r in rows:
        earlier = [x for kk, x in rows if kk == k and x < r]
        expected[(k, r)] = max(earlier) if earlier else None
    assert got == expected


def test_revision_changes_names_changed_answers_in_form_order(spark):
    forms = [
        form(1, 1),
        form(1, 1),  # a client retry of the same row
        form(1, 3, sex="Male ", bmi=31.0, smoker=True),
        form(1, 4, sex="Male ", bmi=31.0, smoker=None),
        form(2, 1),
        form(3, 2, age_group=None),
        form(3, 5, age_group=" 60 - 64"),
    ]
    got = {(r.form_id, r.from_revision, r.to_revision): (r.changed_fields, r.changed_count)
           for r in revision_changes(intake_frame(spark, forms)).collect()}
    assert got == {
        (1, 1, 3): (["bmi", "smoker"], 2),
        (1, 3, 4): (["smoker"], 1),
        (3, 2, 5): (["age_group"], 1),
    }


def test_weekly_tier_shares_split_by_week_and_channel(spark):
    import datetime

    from riskframe.operators.intake import weekly_tier_shares

    monday = datetime.datetime(2024, 1, 1, 9)
    rows = [
        (monday, "web", True, "Low Risk"),
        (monday + datetime.timedelta(days=6), "web", True, "High Risk"),
        (monday + datetime.timedelta(days=6), "web", True, "High Risk"),
        (monday + datetime.timedelta(days=7), "web", True, "Low Risk"),
        (monday, "kiosk", True, "Moderate Risk"),
        (monday, "web", False, None),
    ]
    df = spark.createDataFrame(rows, "submitted_ts timestamp, channel string, is_valid boolean, tier string")
    got = {(r.week_start.date().isoformat(), r.channel, r.tier): (r.forms, r.share_of_week)
           for r in weekly_tier_shares(df).collect()}
    assert got == {
        ("2024-01-01", "web", "Low Risk"): (1, 1 / 3),
        ("2024-01-01", "web", "High Risk"): (2, 2 / 3),
        ("2024-01-08", "web", "Low Risk"): (1, 1.0),
        ("2024-01-01", "kiosk", "Moderate Risk"): (1, 1.0),
    }
