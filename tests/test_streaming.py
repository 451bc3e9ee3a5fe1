"""Streams resume after a stop, never append a combination or key twice, and end with the
same rows as the batch jobs, whatever order the files arrive in."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.operators.clean import prepare
from riskframe.operators.intake import validate_intake
from riskframe.operators.latest import current_form, latest_response
from riskframe.plans.intake import intake_table
from riskframe.plans.survey import survey_table
from riskframe.streaming import intake as intake_streams
from riskframe.streaming import survey_clean, upserts
from riskframe.streaming.batch_log import run_until_caught_up
from tests.frames import normalise, spark_rows


def land_in_parts(source: str, table: str, folder: str, parts: int, order_by: str, which=None):
    """Write a table into ``folder`` as ``parts`` files cut along ``order_by``; only the
    parts numbered in ``which`` (all by default)."""
    os.makedirs(os.path.join(folder, f"{table}.parquet"), exist_ok=True)
    data = pq.read_table(os.path.join(source, f"{table}.parquet")).sort_by(order_by)
    size = -(-data.num_rows // parts)
    for i in range(parts) if which is None else which:
        pq.write_table(data.slice(i * size, size), os.path.join(folder, f"{table}.parquet", f"part-{i:03d}.parquet"))


def same_rows(a, b):
    cols = a.columns
    return normalise(spark_rows(a, cols)) == normalise(spark_rows(b.select(*cols), cols))


def test_respondent_merge_resumes_and_is_order_free(spark, odd_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    root, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    # The newest lines land first; the older ones arrive after a stop.
    land_in_parts(odd_dir, "survey_responses", landing, 4, "loaded_ts", which=[2, 3])
    run_until_caught_up(upserts.merge_survey_lines(spark, landing, root, ckpt, max_files=1))
    land_in_parts(odd_dir, "survey_responses", landing, 4, "loaded_ts", which=[0, 1])
    run_until_caught_up(upserts.merge_survey_lines(spark, landing, root, ckpt, max_files=1))
    got = upserts.respondent_table(spark, root)
    assert same_rows(got, latest_response(survey_table(spark, odd_dir)))
    assert got.count() == got.select("response_id").distinct().count()


def test_single_file_and_folder_give_the_same_rows_and_neighbours_are_ignored(spark, small_dir, scratch):
    data = pq.read_table(os.path.join(small_dir, "survey_responses.parquet"))
    single = os.path.join(scratch, "single")
    os.makedirs(single)
    pq.write_table(data, os.path.join(single, "survey_responses.parquet"))
    parts = os.path.join(scratch, "parts")
    land_in_parts(small_dir, "survey_responses", parts, 3, "loaded_ts")
    want = latest_response(survey_table(spark, small_dir))
    for folder in (single, parts):
        pq.write_table(data.slice(0, 50).set_column(0, "response_id", pa.array(range(-50, 0))),
                       os.path.join(folder, "survey_responses_old.parquet"))
        run_until_caught_up(upserts.merge_survey_lines(spark, folder, f"{folder}-table", f"{folder}-ckpt"))
        got = upserts.respondent_table(spark, f"{folder}-table")
        assert got.count() == want.count() > 0
        assert same_rows(got, want)


def test_clean_stream_appends_each_combination_once_across_restarts(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    parts = os.path.join(landing, "survey_responses.parquet")
    os.makedirs(parts)
    data = pq.read_table(os.path.join(small_dir, "survey_responses.parquet")).sort_by("loaded_ts")
    half = data.num_rows // 2
    pq.write_table(data.slice(0, half), os.path.join(parts, "a.parquet"))
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    run_until_caught_up(survey_clean.append_clean_lines(spark, landing, sink, ckpt))
    # Later file repeats every line of the first one as well as the new lines.
    pq.write_table(data, os.path.join(parts, "b.parquet"))
    run_until_caught_up(survey_clean.append_clean_lines(spark, landing, sink, ckpt))
    got = survey_clean.read_clean_lines(spark, sink)
    want = prepare(survey_table(spark, small_dir)).drop("BMI_capped")
    assert got.count() == want.count()
    assert same_rows(got, want)


def test_intake_streams_match_batch_results_after_restart(spark, odd_dir, scratch):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land_in_parts(odd_dir, "intake_forms", landing, 3, "received_ts")
    train = spark.createDataFrame([(float(a), float(a > 7)) for a in range(1, 14)] * 3, "Age double, label double")
    model_path = os.path.join(scratch, "model")
    Pipeline(stages=[VectorAssembler(inputCols=["Age"], outputCol="features"),
                     LogisticRegression(labelCol="label")]).fit(train).save(model_path)

    scored_root, scored_ckpt = os.path.join(scratch, "scored"), os.path.join(scratch, "scored_ckpt")
    for _ in range(2):
        run_until_caught_up(intake_streams.score_submissions(spark, landing, model_path, scored_root, scored_ckpt,
                                                             max_files=1))
    scored = intake_streams.scored_submissions(spark, scored_root)
    forms = intake_table(spark, odd_dir)
    assert scored.count() == validate_intake(forms).count()
    assert same_rows(scored.select("form_id", "revision", "is_valid", "invalid_fields"), validate_intake(forms))
    assert scored.where("is_valid AND probability IS NULL").count() == 0
    assert scored.where("NOT is_valid AND probability IS NOT NULL").count() == 0

    hourly_root, hourly_ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "hourly_ckpt")
    for _ in range(2):
        run_until_caught_up(intake_streams.count_submissions(spark, landing, hourly_root, hourly_ckpt, max_files=1))
    hourly = intake_streams.hourly_counts(spark, hourly_root).collect()
    assert sum(r.submissions for r in hourly) == validate_intake(forms).count()
    assert all(r.submissions == r.valid + r.invalid and r.forms <= r.submissions for r in hourly)

    forms_root, forms_ckpt = os.path.join(scratch, "forms"), os.path.join(scratch, "forms_ckpt")
    run_until_caught_up(upserts.merge_intake_forms(spark, landing, forms_root, forms_ckpt, max_files=2))
    assert same_rows(upserts.current_forms_table(spark, forms_root), current_form(forms))
