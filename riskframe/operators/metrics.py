"""Classifier metrics over tables of ``(label, prediction, score)`` rows, per group.

Every metric is grouped by ``by`` (for example model and data set), so all models and sets
are evaluated by a few aggregates instead of one job per metric and model. Counts come
from one grouped aggregate; the exact AUC needs positives and negatives per distinct score
and a running total of negatives, done without sending a whole group to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ranking import running_total

BY = ("model_name", "split")


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double; 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_matrix(df: DataFrame, by=BY, label="label", prediction="prediction") -> DataFrame:
    """Rows per (group, label, prediction) that occur; absent cells are not zero-filled."""
    return df.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("rows"))


def confusion_counts(df: DataFrame, by=BY, label="label", prediction="prediction") -> DataFrame:
    """n, tp, fp, fn and tn per group, counting every row."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def accuracy_of(counts: DataFrame) -> Column:
    return _ratio(F.col("tp") + F.col("tn"), F.col("n"))


def positive_class_columns() -> dict[str, Column]:
    """Precision, recall and F1 of class 1 from confusion counts; 0 on a zero denominator."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "precision_1": _ratio(tp, tp + fp),
        "recall_1": _ratio(tp, tp + fn),
        "f1_1": _ratio(2 * tp, 2 * tp + fp + fn),
    }


def weighted_columns() -> dict[str, Column]:
    """Per-class precision, recall and F1 averaged with weights equal to true-class shares."""
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    classes = [(tp, tp + fp, tp + fn), (tn, tn + fn, tn + fp)]  # (hits, predicted, actual)
    wp = wr = wf = F.lit(0.0)
    for hits, predicted, actual in classes:
        precision = _ratio(hits, predicted)
        recall = _ratio(hits, actual)
        f1 = _ratio(2 * precision * recall, precision + recall)
        weight = _ratio(actual, n)
        wp, wr, wf = wp + weight * precision, wr + weight * recall, wf + weight * f1
    return {"weighted_precision": wp, "weighted_recall": wr, "weighted_f1": wf}


def accuracy(df: DataFrame, by=BY, label="label", prediction="prediction") -> DataFrame:
    """n, correct predictions and their share per group."""
    c = confusion_counts(df, by, label, prediction)
    return c.select(*by, "n", (F.col("tp") + F.col("tn")).alias("correct"), accuracy_of(c).alias("accuracy"))


def positive_class_metrics(df: DataFrame, by=BY, label="label", prediction="prediction") -> DataFrame:
    c = confusion_counts(df, by, label, prediction)
    return c.select(*by, "tp", "fp", "fn", "tn", *[v.alias(k) for k, v in positive_class_columns().items()])


def weighted_metrics(df: DataFrame, by=BY, label="label", prediction="prediction") -> DataFrame:
    c = confusion_counts(df, by, label, prediction)
    return c.select(*by, *[v.alias(k) for k, v in weighted_columns().items()])


def score_counts(df: DataFrame, by=BY, label="label", score="probability") -> DataFrame:
    """Positives and negatives per (group, distinct score). NULL and NaN scores count for
    neither; they share one row, so that a group without any score keeps its place."""
    y, p = F.col(label), F.nanvl(F.col(score).cast("double"), F.lit(None).cast("double"))
    return df.withColumn(score, p).groupBy(*by, score).agg(
        F.count_if((y == 1) & F.col(score).isNotNull()).alias("_pos"),
        F.count_if((y == 0) & F.col(score).isNotNull()).alias("_neg"),
    )


def roc_auc(df: DataFrame, by=BY, label="label", score="probability") -> DataFrame:
    """Exact AUC per group: the share of (positive, negative) pairs ordered correctly, a
    tied score counting one half. NULL when a group lacks positives or negatives.

    AUC = sum over scores s of pos(s) x (negatives below s + neg(s) / 2) / (P x N).
    """
    by = list(by)
    counts = score_counts(df, by, label, score)
    return _auc(running_total(counts, by, [score], "_neg", "_neg_below"), by)


def _auc(ranked: DataFrame, by) -> DataFrame:
    """AUC from positives and negatives per threshold and the negatives below it."""
    pairs = F.col("_pos").cast("double") * (F.col("_neg_below") + F.col("_neg") / 2.0)
    out = ranked.groupBy(*by).agg(
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.sum(pairs).alias("_pairs"),
    )
    total = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return out.select(*by, "positives", "negatives", F.try_divide(F.col("_pairs"), F.when(total > 0, total)).alias("auc"))


def roc_auc_binned(df: DataFrame, by=BY, label="label", score="probability", bins: int = 1000) -> DataFrame:
    """AUC per group from a ROC curve through at most ``bins`` thresholds.

    Rows are counted per distinct score, and the counts are cut into bins by their running
    total, so it doesn't matter where the scores lie. Rows of one bin are treated as tied. A
    score that reaches over the end of its bin gets one of its own, where all rows are tied
    anyway; the error is therefore at most about ``1 / bins``.
    """
    by, cuts = list(by), (bins + 1) // 2
    counts = score_counts(df, by, label, score).withColumn("_rows", F.col("_pos") + F.col("_neg"))
    counts = running_total(counts, by, [score], "_rows", "_before", total_col="_n")

    def bin_of(position):
        return F.floor(position * cuts / F.greatest("_n", F.lit(1)))

    counts = counts.withColumn("_bin", bin_of(F.col("_before")))
    counts = counts.withColumn("_wide", bin_of(F.col("_before") + F.col("_rows") - 1) > F.col("_bin"))
    binned = counts.groupBy(*by, "_bin", "_wide").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    upto = Window.partitionBy(*by).orderBy("_bin", "_wide").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _auc(binned.withColumn("_neg_below", F.sum("_neg").over(upto) - F.col("_neg")), by)


def evaluate(df: DataFrame, by=BY, label="label", prediction="prediction", score="probability") -> DataFrame:
    """n, AUC (NULL scores left out), accuracy, weighted and class-1 metrics per group."""
    by = list(by)
    c = confusion_counts(df, by, label, prediction)
    counts = c.select(
        *by, "n", accuracy_of(c).alias("accuracy"),
        *[v.alias(k) for k, v in weighted_columns().items()],
        *[v.alias(k) for k, v in positive_class_columns().items()],
    )
    auc = roc_auc(df, by, label, score).select(*by, "auc")
    out = counts.join(auc, by, "left")
    return out.select(*by, "n", "auc", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
                      "precision_1", "recall_1", "f1_1")


def best_model(metrics: DataFrame, split: str = "test", model="model_name", order="model_order") -> DataFrame:
    """The model with the highest AUC on ``split``; equal AUC goes to the lower order and a
    NULL AUC ranks last. ``split="val"`` keeps the test set out of the choice."""
    return (metrics.where(F.col("split") == split)
            .orderBy(F.col("auc").desc_nulls_last(), F.col(order).asc())
            .select(model, order, "auc").limit(1))


def calibration(df: DataFrame, by=BY, label="label", score="probability", bands: int = 10) -> DataFrame:
    """Observed positive rate against mean score in ``bands`` equal-width score bands.

    A band is ``floor(score * bands)`` with a score of 1.0 folded into the top band; rows
    with a null or NaN score are left out. The bands are a fixed, small domain, so this is
    one grouped aggregation with a partial aggregate in every task.
    """
    p = F.col(score)
    band = F.least(F.floor(p * bands).cast("int"), F.lit(bands - 1))
    rows = df.where(p.isNotNull() & ~F.isnan(p)).withColumn("band", band)
    return rows.groupBy(*by, "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score).alias("mean_probability"),
        F.count_if(F.col(label) == 1).alias("positives"),
    ).select(
        *by, "band",
        (F.col("band") / F.lit(float(bands))).alias("band_low"),
        ((F.col("band") + 1) / F.lit(float(bands))).alias("band_high"),
        "rows", "mean_probability", "positives",
        (F.col("positives") / F.col("rows")).alias("observed_rate"),
    )


def disagreement(df: DataFrame, key="response_id", by=("split",), model="model_name",
                 prediction="prediction") -> DataFrame:
    """Keys per group by which model, if any, predicts differently from all the others.

    Each key's predictions are reduced to the number of models and of positive predictions
    (one shuffle on the key), so no pairs of models are formed. When exactly one of three or
    more models differs from the rest it is the ``odd_model``; when all agree it is null;
    any other split (including two models that differ) is ``mixed``.
    """
    s = df.where(F.col(prediction).isNotNull())
    per = s.groupBy(key, *by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(prediction).alias("_ones"),
        F.max_by(model, prediction).alias("_top"),
        F.min_by(model, prediction).alias("_bottom"),
    )
    n, ones = F.col("_n"), F.col("_ones")
    odd = (F.when((ones == 0) | (ones == n), F.lit(None).cast("string"))
           .when((ones == 1) & (n > 2), F.col("_top"))
           .when((ones == n - 1) & (n > 2), F.col("_bottom"))
           .otherwise(F.lit("mixed")))
    counted = per.groupBy(*by, odd.alias("odd_model")).agg(F.count(F.lit(1)).alias("respondents"))
    # The share divides by the total of the same group, summed over the few odd_model rows
    # with a window over an already tiny table.
    total = F.sum("respondents").over(Window.partitionBy(*by))
    return counted.select(*by, "odd_model", "respondents",
                          (F.col("respondents") / total).alias("share_of_split"))


def lift_table(df: DataFrame, by=BY, key="response_id", label="label", score="probability",
               tiles: int = 10) -> DataFrame:
    """Gains table: rows ranked by descending score, cut into ``tiles`` equal tiles per
    group, with positives, captured share of all positives and lift per tile.

    Ties in score are broken by ``key`` so every row has one exact position. Rows are counted
    per score first; where all rows of a score fall into one tile, the counts are enough.
    Only rows of the few scores that lie across a tile's edge are ranked one by one.
    Rows with a null or NaN score are left out.
    """
    by = list(by)
    p = F.col(score)
    rows = df.where(p.isNotNull() & ~F.isnan(p)).select(*by, key, label, score, (-p).alias("_neg"), F.lit(1).alias("_one"))
    counts = rows.groupBy(*by, score, "_neg").agg(F.count("*").alias("_rows"), F.count_if(F.col(label) == 1).alias("_pos"))
    counts = running_total(counts, by, ["_neg"], "_rows", "_before", total_col="_n")

    def tile_of(position):
        return (F.floor(position * tiles / F.col("_n")) + 1).cast("int")

    counts = counts.withColumns({"tile": tile_of(F.col("_before")), "_last": tile_of(F.col("_before") + F.col("_rows") - 1)})
    split = counts.where("tile != _last").select(*by, "_neg", "_before", "_n")
    ranked = running_total(rows.join(split, [*by, "_neg"]), [*by, "_neg"], [key], "_one", "_within")
    whole = counts.where("tile = _last").select(*by, "tile", "_rows", "_pos", score)
    single = ranked.select(*by, tile_of(F.col("_before") + F.col("_within")).alias("tile"), F.col("_one").cast("bigint").alias("_rows"),
                           (F.coalesce(F.col(label) == 1, F.lit(False))).cast("bigint").alias("_pos"), score)
    per_tile = whole.unionByName(single).groupBy(*by, "tile").agg(
        F.sum("_rows").alias("respondents"),
        F.sum("_pos").alias("positives"),
        F.min(score).alias("min_probability"),
        F.max(score).alias("max_probability"),
    )
    whole = Window.partitionBy(*by)
    upto = whole.orderBy("tile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_pos, all_n = F.sum("positives").over(whole), F.sum("respondents").over(whole)
    cum_pos, cum_n = F.sum("positives").over(upto), F.sum("respondents").over(upto)
    base_rate = all_pos / all_n
    return per_tile.select(
        *by, "tile", "respondents", "positives", "min_probability", "max_probability",
        cum_pos.alias("cumulative_positives"),
        F.try_divide(cum_pos.cast("double"), all_pos).alias("captured_share"),
        F.try_divide(F.col("positives") / F.col("respondents"), base_rate).alias("lift"),
        F.try_divide(cum_pos / cum_n, base_rate).alias("cumulative_lift"),
    )


def _f1(hits, flagged, positives):
    """F1 of class 1 from true positives, rows called positive and rows that are."""
    return F.coalesce(F.try_divide(2.0 * hits, flagged + positives), F.lit(0.0))


def choose_thresholds(scores: DataFrame, choose_on: str = "val", show_on: str = "test") -> DataFrame:
    """Per model the threshold with the best F1 of class 1 on one data set (ties to the
    greatest), and what it gives on another next to the default of one half.

    A row is called positive if its probability reaches the threshold. Rows are counted per
    score first; the best thresholds, one per model, reach the other rows as a single map.
    """
    p = F.col("probability")
    rows = scores.where(p.isNotNull() & ~F.isnan(p))
    counts = rows.where(F.col("split") == choose_on).groupBy("model_name", "probability", (-p).alias("_down")).agg(
        F.count("*").alias("_rows"), F.count_if(F.col("label") == 1).alias("_pos"))
    counts = running_total(counts, ["model_name"], ["_down"], "_pos", "_pos_above", total_col="_positives")
    counts = running_total(counts, ["model_name"], ["_down"], "_rows", "_rows_above")
    f1 = _f1(F.col("_pos_above") + F.col("_pos"), F.col("_rows_above") + F.col("_rows"), F.col("_positives"))
    best = counts.groupBy("model_name").agg(F.max(F.struct(f1.alias("f1"), p.alias("threshold"))).alias("best"))
    chosen = best.agg(F.map_from_entries(F.collect_list(F.struct("model_name", "best")))).scalar()

    called, default, sick = p >= F.col("_best.threshold"), p > 0.5, F.col("label") == 1
    shown = scores.select("model_name", "split", "label", "probability").withColumn("_chosen", chosen)
    shown = shown.withColumn("_best", F.try_element_at("_chosen", F.col("model_name"))).groupBy("model_name").agg(
        F.first("_best").alias("_best"),
        *[F.count_if((F.col("split") == show_on) & p.isNotNull() & ~F.isnan(p) & condition).alias(name) for name, condition in {
            "_n": F.lit(True), "_positives": sick, "_called": called, "_hits": called & sick,
            "_default": default, "_default_hits": default & sick}.items()])
    known = F.col("_best").isNotNull() & (F.col("_n") > 0)

    def share(whole):
        return F.when(known, F.coalesce(F.try_divide(F.col("_hits").cast("double"), F.col(whole)), F.lit(0.0)))

    return shown.select(
        "model_name", F.col("_best.threshold").alias("threshold"), F.col("_best.f1").alias("val_f1"),
        share("_called").alias("test_precision"), share("_positives").alias("test_recall"),
        F.when(known, _f1(F.col("_hits"), F.col("_called"), F.col("_positives"))).alias("test_f1"),
        F.when(F.col("_n") > 0, _f1(F.col("_default_hits"), F.col("_default"), F.col("_positives"))).alias("default_test_f1"),
    )


def error_rates_by_group(rows: DataFrame, groups=("sex", "age_band"), by=("model_name",)) -> DataFrame:
    """Missed positives and false alarms per ``by`` and group, with totals named ``all``.

    Rows are counted once per combination of groups; totals are added up from those counts.
    """
    counted = {"rows": F.lit(True), "positives": F.col("label") == 1, "flagged": F.col("prediction") == 1,
               "_missed": (F.col("label") == 1) & (F.col("prediction") == 0), "_negatives": F.col("label") == 0,
               "_false": (F.col("label") == 0) & (F.col("prediction") == 1)}
    counts = rows.groupBy(*by, *groups).agg(*[F.count_if(condition).alias(name) for name, condition in counted.items()])
    for group in groups:
        counts = counts.withColumn(group, F.explode(F.array(F.col(group), F.lit("all"))))
    counts = counts.groupBy(*by, *groups).agg(*[F.sum(name).alias(name) for name in counted])
    return counts.select(*by, *groups, "rows", "positives", "flagged",
                         F.try_divide("_missed", "positives").alias("miss_rate"),
                         F.try_divide("_false", "_negatives").alias("false_alarm_rate"))
