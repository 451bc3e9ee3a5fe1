"""Weights, recalibrated probabilities and reasons against their defining properties."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import calibration, disclosure, population, reasons
from riskframe.plans import intake, scores
from riskframe.plans import population as jobs
from riskframe.sources.tables import load_table
from tests.frames import duck_connection


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_weights_add_up_to_the_residents(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.survey_weights(spark, data_dir).toPandas()
    assert len(rows) == rows.response_id.nunique() and (rows.weight >= 0).all()
    # A region's respondents of one group weigh the same, as region factor times group factor.
    cells = rows.groupby(["region", "age_code", "sex"]).weight.agg(["min", "max"])
    assert np.allclose(cells["min"], cells["max"])
    con = duck_connection(data_dir)
    persons = con.sql("SELECT region, age_code, sex, sum(persons)::DOUBLE AS n FROM area_population JOIN postcode_areas USING (area_id) GROUP BY ALL").df()
    persons = persons[persons.region.isin(rows.region)].merge(rows[["age_code", "sex"]].drop_duplicates())
    for margin in (["region"], ["age_code", "sex"]):
        both = rows.groupby(margin).weight.sum().to_frame().join(persons.groupby(margin).n.sum())
        assert len(both) and np.allclose(both.weight, both.n, rtol=1e-5)


def test_impossible_weights_fail():
    across, down, deviation = population.matching_factors(np.array([[1.0, 2], [3, 4]]), np.array([10.0, 20]), np.array([15.0, 15]))
    weighed = np.outer(across, down) * [[1, 2], [3, 4]]
    assert np.allclose(weighed.sum(0), [15, 15]) and np.allclose(weighed.sum(1), [10, 20]) and deviation < 1e-8
    with pytest.raises(ValueError):  # the first region has respondents of the first group only
        population.matching_factors(np.array([[1.0, 0], [1, 1]]), np.array([10.0, 5]), np.array([5.0, 10]), rounds=500)
    with pytest.raises(ValueError):
        population.matching_factors(np.array([[0.0, 0], [1, 1]]), np.array([10.0, 5]), np.array([5.0, 10]))


def pooled(points):
    """Isotonic means of ``(probability, label)`` pairs by merging neighbours that fall."""
    blocks = []
    for value in sorted({p for p, _ in points}):
        labels = [label for p, label in points if p == value]
        blocks.append([sum(labels), len(labels), [value]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return {value: total / n for total, n, values in blocks for value in values}


def test_recalibrated_scores_match_pooled_means(spark, small_dir):
    found = scores.recalibrated_scores(spark, small_dir)
    logged = load_table(spark, small_dir, "model_scores")
    assert found.count() == logged.count()
    both = found.join(logged.select("response_id", "model_name", "split", "label"), ["response_id", "model_name"]).toPandas()
    for _, model in both.groupby("model_name"):
        val = model[(model.split == "val") & model.probability.notna()]
        curve = pooled(list(zip(val.probability, val.label)))
        x, y = np.array(sorted(curve)), np.array([curve[p] for p in sorted(curve)])
        known = model[model.probability.notna()]
        assert np.allclose(known.calibrated.astype(float), np.interp(known.probability, x, y), atol=1e-9)
        assert math.isclose(val.calibrated.mean(), val.label.mean(), abs_tol=1e-9)
        assert model[model.probability.isna()][["calibrated", "calibrated_tier"]].isna().all(axis=None)


def test_curves_of_odd_scores(spark):
    rows = [("it's \\ odd", 0.2, 0), ("it's \\ odd", 0.8, 1), ("it's \\ odd", float("nan"), 1), ("it's \\ odd", None, 0), ("no curve", None, 1), (None, 0.5, 1)]
    table = spark.createDataFrame(rows, "model_name string, probability double, label int")
    found = calibration.fit_curves(table).transform(table).collect()
    assert [row.calibrated for row in found] == [0.0, 1.0, None, None, None, None]
    new = spark.createDataFrame([("it's \\ odd", 0.5), ("it's \\ odd", 0.0), ("new", 0.5)], "model_name string, probability double")
    assert [round(row.calibrated, 9) if row.calibrated is not None else None for row in calibration.fit_curves(table).transform(new).collect()] == [0.5, 0.0, None]
    assert calibration.fit_curves(table.limit(0)).transform(new).where("calibrated is not null").isEmpty()


def test_reasons_add_up_to_the_log_odds(spark, small_dir):
    found = intake.risk_reasons(spark, small_dir).toPandas()
    forms = intake.intake.intake_features(intake.current_form(intake.intake_table(spark, small_dir)))
    assert len(found) == forms.count() * len(reasons.TOPICS) and found.base.nunique() == 1
    for _, form in found.groupby("form_id"):
        odds = form.probability.iloc[0] / (1 - form.probability.iloc[0])
        assert abs(form.base.iloc[0] + form.contribution.sum() - math.log(odds)) < 1e-6
        order = form.sort_values("reason_rank")
        assert list(order.reason_rank) == [1, 2, 3, 4, 5, 6]
        assert list(order.topic) == [topic for _, topic in sorted(zip(-form.contribution, form.topic))]
    ages = found[found.topic == "age"].merge(forms.select("form_id", "Age").toPandas())
    assert (ages.groupby("Age").contribution.nunique() == 1).all()


def test_small_cells_are_published_coarser_or_not_at_all(spark):
    nan = float("nan")
    rows = [("north", None)] * 3 + [("north", nan)] * 2 + [("south", None)] * 1 + [("south", nan)] * 1 + [("south", 1.0)] * 4
    people = spark.createDataFrame(rows, "region string, code double")
    coarser = disclosure.coarsened(people, ["region", "code"], "region", least=3)
    found = disclosure.in_large_cells(coarser, ["region", "code"], least=3)
    counted = {(row.region, str(row.code)): row["count"] for row in found.groupBy("region", "code").count().collect()}
    assert counted == {("north", "None"): 3, ("south", "1.0"): 4, ("*", "nan"): 3}
    assert found.where(F.isnull("region")).isEmpty() and coarser.count() == len(rows)
