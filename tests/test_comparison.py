"""Comparisons of tables, of models and of a model's answers, against direct computations."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.operators import comparison, intake, models
from riskframe.operators.clean import prepare
from tests.rows import form, intake_frame, survey_frame


def test_level_shift_counts_and_distance(spark):
    old = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "x string")
    new = spark.createDataFrame([("a",), ("c",)], "x string")
    row = comparison.level_shift(old, new, {"x": F.col("x")}).first()
    assert tuple(row) == ("x", 3, 2, 1, 2, pytest.approx((0 + 0.25 + 0.25 + 0.5) / 2))
    assert comparison.level_shift(old, old, {"x": F.col("x")}).first().distance == 0
    assert tuple(comparison.level_shift(old, new.limit(0), {"x": F.col("x")}).first()) == ("x", 3, 0, 0, 3, None)
    assert tuple(comparison.level_shift(old.limit(0), new.limit(0), {"x": F.col("x")}).first()) == ("x", 0, 0, 0, 0, None)


def direct_lead(people):
    """AUCs and standard error from (label, score a, score b), pair by pair."""
    def places(k):
        pos, neg = [p for p in people if p[0] == 1], [p for p in people if p[0] == 0]
        share = lambda p, q: (p[k] > q[k]) + (p[k] == q[k]) / 2
        return [sum(share(p, q) for q in neg) / len(neg) for p in pos], [sum(share(p, q) for p in pos) / len(pos) for q in neg]

    (pos_a, neg_a), (pos_b, neg_b) = places(1), places(2)
    variance = [statistics.variance([x - y for x, y in zip(a, b)]) / len(a) for a, b in ((pos_a, pos_b), (neg_a, neg_b))]
    return statistics.mean(pos_a), statistics.mean(pos_b), sum(variance) ** 0.5


def test_auc_leads_match_a_direct_computation(spark):
    rng = random.Random(4)
    people = [(int(rng.random() < 0.3), rng.randint(0, 8) / 8, rng.randint(0, 20) / 20) for _ in range(150)]
    rows = [(i, name, y, s) for i, (y, *scores) in enumerate(people) for name, s in zip(("a", "b"), scores)]
    rows += [rows[0], (900, "a", 1, 0.5), (901, "a", 1, None), (901, "b", 1, 0.1), (902, "a", 0, float("nan")), (902, "b", 0, 0.1)]
    rows += [(i, "same", y, a) for i, (y, a, _) in enumerate(people)]
    found = comparison.auc_leads(spark.createDataFrame(rows, "response_id long, model_name string, label int, probability double"))
    by_pair = {(r.model_a, r.model_b): r for r in found.collect()}
    auc_a, auc_b, error = direct_lead(people)
    lead = by_pair["a", "b"]
    assert (lead.positives, lead.negatives) == (sum(y for y, *_ in people), sum(1 - y for y, *_ in people))
    assert (lead.auc_a, lead.auc_b, lead.std_error, lead.z) == pytest.approx((auc_a, auc_b, error, (auc_a - auc_b) / error))
    assert (by_pair["a", "same"].difference, by_pair["a", "same"].std_error, by_pair["a", "same"].z) == (0, 0, None)
    assert len(by_pair) == 3


def test_auc_leads_without_enough_people(spark):
    kinds = "response_id long, model_name string, label int, probability double"
    one_class = spark.createDataFrame([(i, m, 1, 0.5) for i in range(3) for m in "ab"], kinds)
    row = comparison.auc_leads(one_class).first()
    assert (row.positives, row.negatives, row.auc_a, row.difference, row.std_error, row.z) == (3, 0, None, None, None, None)
    assert comparison.auc_leads(one_class.limit(0)).count() == 0


@pytest.fixture(scope="module")
def people(spark):
    rng = random.Random(2)
    sheets = []
    for _ in range(400):
        age = rng.randint(1, 13)
        sheets.append(dict(Age=float(age), BMI=rng.randint(180, 400) / 10, Sex=float(rng.random() < 0.5), Smoker=float(rng.random() < 0.4),
                           Fruits=float(rng.random() < 0.6), Diabetes=float(rng.choice([0, 0, 2])), MentHlth=float(rng.randint(0, 9)),
                           HeartDiseaseorAttack=float(rng.random() < age / 16)))
    return prepare(survey_frame(spark, sheets)).checkpoint()


@pytest.fixture(scope="module")
def model(people):
    return models.fit_logistic(people, regParam=0.001, maxIter=20)


def test_shuffled_answers_keep_their_values_and_matter(people, model):
    sheets, answers = people.select(*spec.SURVEY_COLUMNS), ["Age", "Fruits"]
    scored = comparison.scored_with_shuffled_answers(model, sheets, answers)
    counts = {r.answer: r["count"] for r in scored.groupBy("answer").count().collect()}
    assert counts == dict.fromkeys([comparison.AS_ANSWERED, *answers], people.count())
    again = comparison.scored_with_shuffled_answers(model, sheets.repartition(5), answers)
    def rounded(rows):
        return Counter((r.answer, r.label, round(r.probability, 9)) for r in rows.collect())

    assert rounded(scored) == rounded(again)
    auc = scored.sparkSession.createDataFrame([(comparison.AS_ANSWERED, 0.8), ("b", 0.7), ("a", 0.7), ("c", 0.81)], "answer string, auc double")
    ranks = {r.answer: (r.importance_rank, round(r.auc_drop, 6)) for r in comparison.importance(auc).collect()}
    assert ranks == {"a": (1, 0.1), "b": (2, 0.1), "c": (3, -0.01)}


def test_habit_effects_follow_the_model(spark, model):
    forms = [form(1, smoker=True, fruits=False, veggies=False), form(2), form(3, smoker=True), form(3, 2, active=False),
             form(4, bmi=None, smoker=True), form(1, smoker=True, fruits=False, veggies=False)]
    rows = {(r.form_id, r.habit): r for r in intake.habit_effects(model, intake_frame(spark, forms)).collect()}
    assert set(rows) == {(1, "smoker"), (1, "fruits"), (1, "veggies"), (3, "active")}
    assert rows[1, "fruits"].probability_after == rows[1, "veggies"].probability_after
    assert {(r.lifestyle_score, r.profile_after) for (i, _), r in rows.items() if i == 1} == {(3, "ModerateRisk")}
    better = intake_frame(spark, [form(1, fruits=False, veggies=False), form(2, smoker=True, fruits=False, veggies=False)])
    after, now = (r.probability for r in intake.assess(model, better).orderBy("form_id").collect())
    found = rows[1, "smoker"]
    assert (found.probability_now, found.probability_after, found.change) == pytest.approx((now, after, after - now))
