"""Training jobs: splits, encodings, model fits, selection and saving, scoring with the
saved model.

The training table is the prepared survey. Data sets come from a seeded hash of each
row's values and are written once to the shared work folder, so every model sees the same
rows and a lost executor never re-draws them. Model folders live under the work folder of
the input data.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.operators import clean, comparison, encode, metrics, models, split
from riskframe.plans.survey import prepared_survey, survey_table
from riskframe.sources.models import current_model, load_model, release_model, save_model, store_model
from riskframe.sources.workspace import run_dir, shared_root, work_dir

KEEP = spec.SURVEY_COLUMNS
#: Fits that run at the same time; each keeps its training rows in the executors' memory.
AT_ONCE = 3


def fitting_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared survey, checkpointed to the shared checkpoint folder.

    Estimators pass over their input several times (indexers, scalers, solver
    iterations); a checkpoint keeps each pass a plain read instead of a rerun of the
    cleaning plan, and a lost executor recomputes from the checkpoint files. Each call
    gets its own checkpoint, so no result still in use is ever overwritten.
    """
    shared_root(spark)
    return prepared_survey(spark, data_dir).checkpoint()


def random_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows assigned 80/10/10 by a seeded draw on their values."""
    return split.random_split(prepared_survey(spark, data_dir).select(*KEEP)).select(*KEEP, "split")


def stratified_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows assigned exactly 80/10/10 inside each label class."""
    return split.stratified_split(prepared_survey(spark, data_dir).select(*KEEP)).select(*KEEP, "split")


def random_set_counts(spark, data_dir):
    return split.split_counts(random_sets(spark, data_dir))


def category_indices(spark, data_dir):
    """Index of every category of the three categorical inputs, most frequent first."""
    return encode.string_index_counts(prepared_survey(spark, data_dir)).select(
        "column_name", "category", "rows", "idx")


def _arrays(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: vector_to_array(F.col(c)) for c in cols})


def one_hot_rows(spark, data_dir):
    """The three categorical inputs one-hot encoded, fitted on all prepared rows."""
    from pyspark.ml import Pipeline

    prepared = fitting_table(spark, data_dir)
    fitted = Pipeline(stages=[encode.indexer(), encode.one_hot_encoder()]).fit(prepared)
    cols = [f"{c}_onehot" for c in spec.CATEGORICAL_INPUTS]
    return _arrays(fitted.transform(prepared), cols).select(*KEEP, *cols)


def assembled_rows(spark, data_dir):
    """Model inputs assembled with one-hot and with indexed categories."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    prepared = fitting_table(spark, data_dir)
    cats = spec.CATEGORICAL_INPUTS
    stages = [
        encode.indexer(), encode.one_hot_encoder(),
        VectorAssembler(inputCols=spec.NUMERIC_INPUTS + [f"{c}_onehot" for c in cats], outputCol="features_onehot"),
        VectorAssembler(inputCols=spec.NUMERIC_INPUTS + [f"{c}_idx" for c in cats], outputCol="features_indexed"),
    ]
    fitted = Pipeline(stages=stages).fit(prepared)
    return _arrays(fitted.transform(prepared), ["features_onehot", "features_indexed"]).select(
        *KEEP, "features_onehot", "features_indexed")


def layout_rows(prepared: DataFrame, layout: str, fit_on: DataFrame | None = None) -> DataFrame:
    """Prepared rows with one layout's ``features`` as an array."""
    fitted = encode.fit_layout(prepared if fit_on is None else fit_on, layout)
    return fitted.transform(prepared).select(*KEEP, vector_to_array("features").alias("features"))


def scaled_rows(spark, data_dir):
    """The one-hot feature array divided slot by slot by its sample standard deviation."""
    return layout_rows(fitting_table(spark, data_dir), "scaled").withColumnRenamed("features", "scaled")


def zscored_rows(spark, data_dir):
    """The 15 numeric inputs centred and divided by their population standard deviation."""
    prepared = fitting_table(spark, data_dir)
    z = encode.zscore_transformer(prepared)
    return z.transform(prepared).select(
        *KEEP, F.array(*[F.col(f"{c}_z") for c in spec.NUMERIC_INPUTS]).alias("zscored"))


def all_layout_rows(spark, data_dir):
    """Every prepared row in each of the four layouts."""
    prepared = fitting_table(spark, data_dir)
    out = None
    for layout in encode.LAYOUTS:
        rows = layout_rows(prepared, layout).select(*KEEP, F.lit(layout).alias("layout"), "features")
        out = rows if out is None else out.unionByName(rows)
    return out


def logistic_terms(spark, data_dir):
    """Elastic-net logistic regression on the scaled layout of all prepared rows: one row
    per term with its coefficient on the scaled slot."""
    prepared = fitting_table(spark, data_dir)
    fitted = models.fit_logistic(prepared)
    lr = fitted.stages[-1]
    names = encode.slot_names(fitted, "scaled")
    coefs = lr.coefficients.toArray().tolist()
    # One row per model term: the size is fixed by the inputs, not the data.
    rows = [("intercept", float(lr.intercept))] + [(n, float(c)) for n, c in zip(names, coefs)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _in_sample(spark, data_dir, fitter) -> DataFrame:
    prepared = fitting_table(spark, data_dir)
    return models.score(fitter(prepared), prepared, keep=KEEP)


def forest_scores(spark, data_dir):
    """Random forest fitted and scored on all prepared rows."""
    return _in_sample(spark, data_dir, models.fit_random_forest)


def boosted_scores(spark, data_dir):
    """Gradient-boosted trees fitted and scored on all prepared rows."""
    return _in_sample(spark, data_dir, models.fit_boosted_trees)


def persist_sets(sets: DataFrame, path: str) -> DataFrame:
    """Write the assigned sets once and read them back, cutting the lineage."""
    sets.write.mode("overwrite").parquet(path)
    return sets.sparkSession.read.parquet(path)


def fit_all(train: DataFrame, wanted: list[tuple[str, dict]]) -> list[PipelineModel]:
    """Fit several models on the same rows at the same time.

    Boosting and forests run many small jobs one after another, which leave executors idle;
    jobs of the other fits fill the gaps.
    """
    spark = train.sparkSession
    with ThreadPoolExecutor(min(len(wanted), AT_ONCE)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(models.FITTERS[name]), train, **settings) for name, settings in wanted]
        return [fit.result() for fit in running]


def fit_and_score_all(sets: DataFrame, preset: str) -> tuple[dict, DataFrame]:
    """Fit the three models on the train set; score every set with each of them."""
    fitted = dict(zip(models.MODELS, fit_all(sets.where(F.col("split") == "train"), [(name, {"preset": preset}) for name in models.MODELS])))
    scored = None
    for order, name in enumerate(models.MODELS, start=1):
        rows = models.score(fitted[name], sets, keep=["split", spec.LABEL]).select(
            F.lit(name).alias("model"), F.lit(order).alias("model_order"), "split",
            F.col(spec.LABEL).cast("int").alias("label"), "prediction", "probability",
        )
        scored = rows if scored is None else scored.unionByName(rows)
    return fitted, scored


def train_and_choose(sets: DataFrame, folder: Callable[[], str], choose_on: str = "test") -> tuple[DataFrame, dict, str]:
    """Fit the three default models and evaluate each on every set.

    Returns the metrics, the fitted models by name, and the name of the model with the
    highest AUC on ``choose_on`` (ties to the earlier model). ``folder`` names a new folder
    at each call; sets, scores and metrics are written there.
    """
    sets = persist_sets(sets, folder())
    fitted, scored = fit_and_score_all(sets, "default")
    ev = metrics.evaluate(persist_sets(scored, folder()), by=["model", "model_order", "split"])
    table = persist_sets(ev.select(
        "model", "model_order", "split", F.col("n").alias("rows"), "auc", "accuracy",
        F.col("weighted_precision").alias("precision"), F.col("weighted_recall").alias("recall"),
        F.col("weighted_f1").alias("f1"),
    ), folder())
    return table, fitted, metrics.best_model(table, split=choose_on, model="model").first()["model"]


def train_select_save(spark: SparkSession, data_dir: str, sets_kind: str = "random",
                      choose_on: str = "test") -> DataFrame:
    """Split, fit the three default models, evaluate each on every set, choose the highest
    AUC on ``choose_on`` (ties to the earlier model), and save the winner.

    ``choose_on="val"`` keeps the test set out of the choice.
    """
    table, fitted, chosen = train_and_choose(_sets_with_inputs(spark, data_dir, sets_kind),
                                             lambda: run_dir(spark, data_dir, "training"), choose_on)
    save_model(fitted[chosen], work_dir(spark, data_dir, "models"), chosen)
    return table.withColumn("chosen", F.col("model") == F.lit(chosen))


def _sets_with_inputs(spark, data_dir, sets_kind: str) -> DataFrame:
    """Prepared rows (all inputs) with their set."""
    prepared = prepared_survey(spark, data_dir)
    if sets_kind == "random":
        return split.random_split(prepared)
    return split.stratified_split(prepared)


def logistic_on_train_set(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The logistic regression that ``train_select_save`` fits, whether chosen or not, and its training rows."""
    train = persist_sets(_sets_with_inputs(spark, data_dir, "random"), run_dir(spark, data_dir, "training")).where("split = 'train'")
    return models.fit_logistic(train), train


def train_alternate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified sets and the alternate settings; test metrics of class 1; the boosted
    model is saved whatever the scores."""
    root = work_dir(spark, data_dir, "models_alternate")
    sets = persist_sets(_sets_with_inputs(spark, data_dir, "stratified"),
                        run_dir(spark, data_dir, "training"))
    fitted, scored = fit_and_score_all(sets, "alternate")
    scored = persist_sets(scored, run_dir(spark, data_dir, "training"))
    save_model(fitted[models.BOOSTED], root, models.BOOSTED)
    ev = metrics.evaluate(scored.where(F.col("split") == "test"), by=["model", "model_order"])
    return ev.orderBy("model_order").select(
        "model", F.col("n").alias("rows"), "auc", "accuracy", F.col("precision_1").alias("precision"),
        F.col("recall_1").alias("recall"), F.col("f1_1").alias("f1"),
        (F.col("model") == F.lit(models.BOOSTED)).alias("saved"),
    )


def best_model_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the model chosen by ``train_select_save``; trains it on first use."""
    root = work_dir(spark, data_dir, "models")
    if current_model(spark, root) is None:
        train_select_save(spark, data_dir)
    return current_model(spark, root)["path"]


def tuned_model_path(spark: SparkSession, data_dir: str) -> str | None:
    """Folder of the model that ``tune_on_validation`` chose last; None before its first run."""
    found = current_model(spark, work_dir(spark, data_dir, "models_tuned"))
    return found and found["path"]


def saved_best_model(spark, data_dir):
    """Fit, choose and save, replacing an older model; the chosen model's name, order, test
    AUC and folder."""
    chosen = train_select_save(spark, data_dir).where("chosen AND split = 'test'")
    return chosen.select("model", "model_order", "auc", F.lit(best_model_path(spark, data_dir)).alias("path"))


def predicted_classes(spark, data_dir):
    """The saved model's class for every prepared row."""
    model = load_model(best_model_path(spark, data_dir))
    return models.predict_class(model, prepared_survey(spark, data_dir), keep=KEEP)


def predicted_probabilities(spark, data_dir):
    """The saved model's probability of heart disease for every prepared row."""
    model = load_model(best_model_path(spark, data_dir))
    return models.predict_probability(model, prepared_survey(spark, data_dir), keep=KEEP)


#: Survey answers that reach the model, directly or through a derived input.
ANSWERS = ["Age", "Sex", "BMI", "PhysHlth", "MentHlth", "HighBP", "HighChol", "Diabetes", "Stroke", "Smoker",
           "HvyAlcoholConsump", "PhysActivity", "Fruits", "Veggies"]


def answer_importance(spark, data_dir):
    """How much the saved model's test AUC falls when one answer is shuffled among people."""
    model = load_model(best_model_path(spark, data_dir))
    people = random_sets(spark, data_dir).where("split = 'test'").drop("split")
    people = persist_sets(people, run_dir(spark, data_dir, "importance"))
    scored = comparison.scored_with_shuffled_answers(model, people, ANSWERS)
    scored = persist_sets(scored, run_dir(spark, data_dir, "importance"))
    return comparison.importance(metrics.roc_auc(scored, by=["answer"]))


#: Settings tried on the validation set, in the order that decides ties.
CANDIDATES = [
    (models.LOGISTIC, "regParam", 0.001), (models.LOGISTIC, "regParam", 0.01), (models.LOGISTIC, "regParam", 0.1),
    (models.FOREST, "maxDepth", 5), (models.FOREST, "maxDepth", 10),
    (models.BOOSTED, "maxDepth", 3), (models.BOOSTED, "maxDepth", 6),
]


def tune_on_validation(spark: SparkSession, data_dir: str, candidates=CANDIDATES) -> DataFrame:
    """Fit every candidate on the training set, choose by validation AUC and save the winner
    in a folder of its own. Only the chosen model ever sees the test set."""
    sets = persist_sets(_sets_with_inputs(spark, data_dir, "random"), run_dir(spark, data_dir, "tuning"))
    train = sets.where("split = 'train'")
    fitted = fit_all(train, [(name, {setting: value}) for name, setting, value in candidates])

    def aucs(rows: DataFrame, numbers) -> DataFrame:
        scored = None
        for number in numbers:
            one = models.score(fitted[number - 1], rows, keep=["split", spec.LABEL]).select(
                F.lit(number).alias("candidate"), "split", F.col(spec.LABEL).cast("int").alias("label"), "probability")
            scored = one if scored is None else scored.unionByName(one)
        scored = persist_sets(scored, run_dir(spark, data_dir, "tuning"))
        return metrics.roc_auc(scored, by=["candidate", "split"])

    # One number per candidate and set.
    found = {(r.candidate, r.split): r.auc for r in aucs(sets.where("split != 'test'"), range(1, len(fitted) + 1)).collect()}
    best = max(range(1, len(fitted) + 1), key=lambda number: (found.get((number, "val")) or 0.0, -number))
    test = aucs(sets.where("split = 'test'"), [best]).first()
    name, setting, value = candidates[best - 1]
    save_model(fitted[best - 1], work_dir(spark, data_dir, "models_tuned"), name, setting=setting, value=value)
    rows = [(number, name, float(value), found.get((number, "train")), found.get((number, "val")), number == best,
             test.auc if test and number == best else None) for number, (name, _, value) in enumerate(candidates, 1)]
    return spark.createDataFrame(
        rows, "candidate int, model string, setting double, train_auc double, val_auc double, chosen boolean, test_auc double")


def yearly_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain before each year, and release the new model only if it does better that year.

    For each calendar year (UTC) of loading, except the first, the model is chosen from all
    lines loaded before. It is tried on the year's new respondents, whom neither it nor the
    released model has seen, and replaces the released model if its AUC there is higher.
    Every candidate is stored as a version of its own; the pointer to the released one is
    switched when the year is decided. Each run keeps its models in a new folder.
    """
    root = run_dir(spark, data_dir, "models_yearly")
    lines = persist_sets(survey_table(spark, data_dir).withColumn("_year", F.year(F.to_utc_timestamp("loaded_ts", F.current_timezone()))),
                         run_dir(spark, data_dir, "training"))
    years = sorted(row[0] for row in lines.select("_year").where("_year is not null").distinct().collect())
    rows = []
    for year in years[1:]:
        earlier = lines.where(F.col("_year") < year)
        _, fitted, name = train_and_choose(split.random_split(clean.prepare(earlier.drop("_year"))), lambda: run_dir(spark, data_dir, "training"))
        path = store_model(fitted[name], root, name)
        new = lines.where(F.col("_year") == year).join(earlier.select("response_id").distinct(), "response_id", "left_anti")
        trial = persist_sets(clean.prepare(new.drop("_year")), run_dir(spark, data_dir, "training"))
        released = current_model(spark, root)

        def auc(model: PipelineModel) -> float | None:
            found = metrics.roc_auc(models.score(model, trial, keep=[spec.LABEL]), by=[], label=spec.LABEL).first()
            return found and found["auc"]

        candidate_auc, released_auc = auc(fitted[name]), auc(load_model(released["path"])) if released else None
        better = released is None or (candidate_auc is not None and released_auc is not None and candidate_auc > released_auc)
        if better:
            release_model(spark, root, path, model=name, year=year)
        rows.append((year, name, trial.count(), candidate_auc, released_auc, better, year if better else released["year"]))
    return spark.createDataFrame(
        rows, "year int, candidate_model string, trial_rows bigint, candidate_auc double, released_auc double, released boolean, current_year int")
