"""Comparing two tables input by input, two models on the same people, and a model with and
without one of its answers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.operators.intake import model_inputs
from riskframe.operators.models import score
from riskframe.operators.ranking import running_total


def level_shift(before: DataFrame, after: DataFrame, levels: dict[str, Column]) -> DataFrame:
    """How differently each input is distributed in two tables.

    ``levels`` names each input and gives its level as a string; null is a level too.
    ``distance`` is half the summed difference of the levels' shares: 0 for equal shares, 1
    without a common level, null if a table is empty. Only counts per level are shuffled.
    """
    def counted(df: DataFrame, is_before: int) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("input"), level.alias("level")) for name, level in levels.items()]))
        return df.select(pairs.alias("pair"), F.lit(is_before).alias("old"), F.lit(1 - is_before).alias("new")).select("pair.*", "old", "new")

    # A level without rows keeps the inputs in the result when both tables are empty.
    names = before.sparkSession.createDataFrame([(name, None, 0, 0) for name in levels], "input string, level string, old int, new int")
    counts = counted(before, 1).unionByName(counted(after, 0)).unionByName(names).groupBy("input", "level").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    whole = Window.partitionBy("input")
    shares = counts.withColumns({f"{side}_share": F.try_divide(F.col(side), F.sum(side).over(whole)) for side in ("old", "new")})
    return shares.groupBy("input").agg(
        F.count_if(F.col("old") > 0).alias("old_levels"), F.count_if(F.col("new") > 0).alias("new_levels"),
        F.count_if((F.col("old") == 0) & (F.col("new") > 0)).alias("added_levels"),
        F.count_if((F.col("new") == 0) & (F.col("old") > 0)).alias("lost_levels"),
        (F.sum(F.abs(F.col("old_share") - F.col("new_share"))) / 2).alias("distance"),
    )


def auc_leads(df: DataFrame, person: str = "response_id", model: str = "model_name", label: str = "label",
              probability: str = "probability") -> DataFrame:
    """For each two models the difference of their AUC on the people that both scored, its
    standard error (DeLong's method) and their ratio ``z``.

    A positive's placement is the share of negatives with a lower score, a negative's the
    share of positives with a higher one; ties count half. People with equal scores under
    both models are counted together before placements are looked up.
    """
    p = F.col(probability)
    rows = df.where(p.isNotNull() & ~F.isnan(p) & F.col(label).isin(0, 1)).dropDuplicates([person, model])
    a, b = (rows.select(person, label, F.col(model).alias(f"model_{x}"), p.alias(f"score_{x}")) for x in "ab")
    pair = ["model_a", "model_b"]
    people = a.join(b, [person, label]).where("model_a < model_b").groupBy(*pair, label, "score_a", "score_b").agg(
        F.count("*").alias("people"))

    sides = F.explode(F.array(*[F.struct(F.lit(x).alias("side"), F.col(f"score_{x}").alias("score")) for x in "ab"]))
    by = [*pair, "side"]
    counts = people.select(*pair, label, "people", sides.alias("s")).select(*pair, label, "people", "s.*").groupBy(*by, "score").agg(
        *[F.sum(F.when(F.col(label) == y, F.col("people")).otherwise(0)).alias(name) for y, name in enumerate(("neg", "pos"))])
    ranked = running_total(counts, by, ["score"], "neg", "neg_below", total_col="n")
    ranked = running_total(ranked, by, ["score"], "pos", "pos_below", total_col="m")
    places = ranked.select(
        *by, "score", F.try_divide(F.col("neg_below") + F.col("neg") / 2, "n").alias("above"),
        F.try_divide(F.col("m") - F.col("pos_below") - F.col("pos") / 2, "m").alias("below"))
    for x in "ab":
        side = places.where(F.col("side") == x).select(*pair, F.col("score").alias(f"score_{x}"), F.col("above").alias(f"above_{x}"),
                                                       F.col("below").alias(f"below_{x}"))
        people = people.join(side, [*pair, f"score_{x}"])
    place = {x: F.when(F.col(label) == 1, F.col(f"above_{x}")).otherwise(F.col(f"below_{x}")) for x in "ab"}
    people = people.withColumns({"place_a": place["a"], "place_b": place["b"], "d": place["a"] - place["b"]})

    w, sums = F.col("people"), []
    for y, name in enumerate(("neg", "pos")):
        def among(value: Column) -> Column:
            return F.when(F.col(label) == y, value)

        d = F.col("d")
        sums += [F.coalesce(F.sum(among(w)), F.lit(0)).alias(name), F.sum(among(w * d)).alias(f"{name}_d"), F.sum(among(w * d * d)).alias(f"{name}_dd"),
                 (F.min(among(d)) == F.max(among(d))).alias(f"{name}_same")]
    means = [F.sum(F.when(F.col(label) == 1, w * F.col(f"place_{x}"))).alias(f"sum_{x}") for x in "ab"]
    found = people.groupBy(*pair).agg(*sums, *means)

    def variance(name: str) -> Column:
        n, d = F.col(name), F.col(f"{name}_d")
        return F.when(F.col(f"{name}_same"), 0.0).otherwise(F.greatest(F.lit(0.0), F.try_divide(F.col(f"{name}_dd") - d * d / n, n - 1)))

    error = F.sqrt(variance("pos") / F.col("pos") + variance("neg") / F.col("neg"))
    found = found.select(*pair, F.col("pos").alias("positives"), F.col("neg").alias("negatives"),
                         *[F.try_divide(f"sum_{x}", "pos").alias(f"auc_{x}") for x in "ab"],
                         F.when((F.col("pos") > 1) & (F.col("neg") > 1), error).alias("std_error"))
    difference = F.col("auc_a") - F.col("auc_b")
    return found.select(*pair, "positives", "negatives", "auc_a", "auc_b", difference.alias("difference"), "std_error",
                        F.try_divide(difference, "std_error").alias("z"))


AS_ANSWERED = "as answered"


def scored_with_shuffled_answers(model: PipelineModel, people: DataFrame, answers: list[str], label: str = spec.LABEL) -> DataFrame:
    """``answer, label, probability``: each person scored as answered and once per answer
    with that answer taken from another person.

    People are put in a random order, drawn from their values, and take the answer of the
    one before them, the first that of the last. So each value occurs as often as before,
    and a rerun gives the same rows. ``people`` must be distinct.
    """
    drawn = people.withColumns({"_draw": F.xxhash64(F.lit(spec.SEED), *people.columns), "_one": F.lit(1)})
    placed = running_total(drawn, [], ["_draw", *people.columns], "_one", "_place", total_col="_people")
    donors = placed.select(((F.col("_place") + 1) % F.col("_people")).alias("_place"), F.struct(*answers).alias("_donor"))
    mixed = placed.join(donors, "_place").withColumn("answer", F.explode(F.array(F.lit(AS_ANSWERED), *map(F.lit, answers))))
    mixed = mixed.withColumns({name: F.when(F.col("answer") == name, F.col("_donor")[name]).otherwise(F.col(name)) for name in answers})
    keep = ["answer", label]
    return score(model, model_inputs(mixed, keep), keep=keep).select("answer", F.col(label).cast("int").alias("label"), "probability")


def importance(auc: DataFrame) -> DataFrame:
    """From one AUC per shuffled answer, and one as answered, how much each answer matters."""
    baseline = F.max(F.when(F.col("answer") == AS_ANSWERED, F.col("auc"))).over(Window.partitionBy())
    drops = auc.select("answer", baseline.alias("baseline_auc"), F.col("auc").alias("shuffled_auc")).where(F.col("answer") != AS_ANSWERED)
    drops = drops.withColumn("auc_drop", F.col("baseline_auc") - F.col("shuffled_auc"))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("auc_drop"), "answer"))
    return drops.withColumn("importance_rank", rank)
