"""Metrics on logged scores: worked examples, brute force and MLlib's evaluators."""

import itertools
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from riskframe.operators import metrics

SCHEMA = "model_name string, split string, label int, prediction int, probability double"


def frame(spark, labels, predictions, probabilities=None, model="m", split="test"):
    probabilities = probabilities or [0.5] * len(labels)
    return spark.createDataFrame(
        [(model, split, y, p, s) for y, p, s in zip(labels, predictions, probabilities)], SCHEMA)


def test_worked_example(spark):
    df = frame(spark, [1, 1, 1, 0, 0, 0, 0, 0], [1, 0, 0, 1, 0, 0, 0, 0])
    pc = metrics.positive_class_metrics(df).first()
    assert (pc.precision_1, pc.recall_1, pc.f1_1) == pytest.approx((1 / 2, 1 / 3, 2 / 5))
    w = metrics.weighted_metrics(df).first()
    assert (w.weighted_precision, w.weighted_recall, w.weighted_f1) == pytest.approx((29 / 48, 5 / 8, 133 / 220))
    assert metrics.accuracy(df).first().accuracy == pytest.approx(5 / 8)


def test_zero_denominators_give_zero(spark):
    df = frame(spark, [0, 0, 0], [0, 0, 0])
    pc = metrics.positive_class_metrics(df).first()
    assert (pc.precision_1, pc.recall_1, pc.f1_1) == (0.0, 0.0, 0.0)
    assert metrics.weighted_metrics(df).first().weighted_recall == 1.0


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1 and s is not None]
    neg = [s for y, s in zip(labels, scores) if y == 0 and s is not None]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_exact_auc_matches_pair_counting_with_ties_and_nulls(spark):
    rng = random.Random(7)
    labels = [rng.random() < 0.3 for _ in range(600)]
    labels = [int(y) for y in labels]
    scores = [None if rng.random() < 0.02 else round(rng.random() * 0.5 + 0.4 * y, 2) for y in labels]
    df = frame(spark, labels, [0] * len(labels), scores)
    got = metrics.roc_auc(df).first()
    assert got.auc == pytest.approx(brute_auc(labels, scores), abs=1e-12)
    assert got.positives == sum(1 for y, s in zip(labels, scores) if y == 1 and s is not None)


def test_exact_auc_matches_mllib_unbinned(spark):
    rng = random.Random(11)
    labels = [int(rng.random() < 0.2) for _ in range(2000)]
    scores = [round(min(1.0, rng.random() * 0.7 + 0.3 * y), 3) for y in labels]
    df = frame(spark, labels, [0] * len(labels), scores)
    mllib = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0).evaluate(
        df.selectExpr("cast(label as double) label", "probability"))
    assert metrics.roc_auc(df).first().auc == pytest.approx(mllib, abs=1e-9)


def test_auc_is_null_for_one_class(spark):
    df = frame(spark, [0, 0, 0], [0, 0, 0], [0.1, 0.2, 0.3])
    assert metrics.roc_auc(df).first().auc is None


def test_binned_auc_is_close_to_exact(spark):
    rng = random.Random(13)
    labels = [int(rng.random() < 0.1) for _ in range(20000)]
    scores = [rng.random() * 0.6 + 0.3 * y for y in labels]
    df = frame(spark, labels, [0] * len(labels), scores)
    exact = metrics.roc_auc(df).first().auc
    binned = metrics.roc_auc_binned(df).first()
    assert abs(binned.auc - exact) <= 0.002
    assert binned.positives == sum(labels)


@pytest.mark.parametrize("place", [lambda x: x * 1e-6, lambda x: 1 - x * 1e-6, lambda x: 0.4 + x * 1e-9])
def test_binned_auc_of_crowded_scores(spark, place):
    rng = random.Random(17)
    labels = [int(rng.random() < 0.1) for _ in range(5000)]
    df = frame(spark, labels, [0] * len(labels), [place(rng.random() * 0.6 + 0.3 * y) for y in labels])
    assert abs(metrics.roc_auc_binned(df).first().auc - metrics.roc_auc(df).first().auc) <= 0.002


def test_binned_auc_keeps_a_frequent_score_apart(spark):
    labels = [1] * 4998 + [0] * 2
    df = frame(spark, labels, [0] * len(labels), [0.5] * 4998 + [0.500001, 0.500002])
    assert metrics.roc_auc_binned(df).first().auc == 0


def test_best_model_prefers_earlier_on_ties_and_ranks_null_last(spark):
    rows = [("b", 2, "test", 0.9), ("a", 1, "test", 0.9), ("c", 3, "test", None), ("d", 0, "val", 1.0)]
    table = spark.createDataFrame(rows, "model_name string, model_order int, split string, auc double")
    best = metrics.best_model(table).first()
    assert (best.model_name, best.model_order) == ("a", 1)


def test_calibration_folds_one_into_top_band_and_skips_missing_scores(spark):
    df = frame(spark, [1, 0, 1, 0, 1, 0], [0] * 6, [1.0, 0.95, 0.05, 0.0, None, float("nan")])
    got = {r.band: r for r in metrics.calibration(df).collect()}
    assert set(got) == {0, 9}
    assert (got[9].rows, got[9].positives, got[9].observed_rate) == (2, 1, 0.5)
    assert got[9].mean_probability == pytest.approx(0.975)
    assert (got[9].band_low, got[9].band_high) == pytest.approx((0.9, 1.0))
    assert (got[0].rows, got[0].positives) == (2, 1)


DIS_SCHEMA = "response_id long, model_name string, split string, prediction int"


def brute_disagreement(rows):
    """Odd model per (split, respondent) by looking at every respondent's predictions."""
    per = {}
    for rid, model, split, pred in rows:
        if pred is not None:
            per.setdefault((split, rid), []).append((model, pred))
    counts = {}
    for (split, _), preds in per.items():
        values = [p for _, p in preds]
        minority = [m for m, p in preds if values.count(p) == 1]
        if len(set(values)) == 1:
            odd = None
        elif len(preds) > 2 and len(minority) == 1:
            odd = minority[0]
        else:
            odd = "mixed"
        counts[(split, odd)] = counts.get((split, odd), 0) + 1
    return counts


def test_disagreement_matches_brute_force(spark):
    rng = random.Random(5)
    models = ["a", "b", "c"]
    rows = []
    for rid in range(400):
        split = rng.choice(["train", "test"])
        # Some respondents are scored by only two models, some carry a null prediction.
        for m in models[: rng.choice([2, 3, 3, 3])]:
            rows.append((rid, m, split, None if rng.random() < 0.03 else int(rng.random() < 0.3)))
    got = metrics.disagreement(spark.createDataFrame(rows, DIS_SCHEMA)).collect()
    expected = brute_disagreement(rows)
    assert {(r.split, r.odd_model): r.respondents for r in got} == expected
    for split in ("train", "test"):
        assert sum(r.share_of_split for r in got if r.split == split) == pytest.approx(1.0)


def test_lift_table_matches_sorted_brute_force(spark):
    rng = random.Random(9)
    n = 503
    labels = [int(rng.random() < 0.25) for _ in range(n)]
    probs = [None if rng.random() < 0.02 else round(rng.random() * 0.6 + 0.3 * y, 1) for y in labels]
    schema = "response_id long, model_name string, split string, label int, probability double"
    df = spark.createDataFrame([(i, "m", "test", y, p) for i, (y, p) in enumerate(zip(labels, probs))], schema)
    got = {r.tile: r for r in metrics.lift_table(df).collect()}
    ranked = sorted(((p, i, y) for i, (y, p) in enumerate(zip(labels, probs)) if p is not None),
                    key=lambda t: (-t[0], t[1]))
    total_pos = sum(y for _, _, y in ranked)
    cum = 0
    for tile in range(1, 11):
        members = [t for pos, t in enumerate(ranked) if pos * 10 // len(ranked) + 1 == tile]
        pos = sum(y for _, _, y in members)
        cum += pos
        r = got[tile]
        assert (r.respondents, r.positives, r.cumulative_positives) == (len(members), pos, cum)
        assert r.captured_share == pytest.approx(cum / total_pos)
        assert r.lift == pytest.approx((pos / len(members)) / (total_pos / len(ranked)))
    assert set(got) == set(range(1, 11))
