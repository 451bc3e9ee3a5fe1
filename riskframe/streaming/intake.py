"""Streams over intake submissions: scoring each revision once, and hourly validity counts.

A streaming de-duplication on (form_id, revision) keeps every key seen in the checkpointed
state, so a client retry arriving in a later batch adds nothing, and rows arriving days
after submission are still handled: nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions import intake as rules
from riskframe.operators.intake import KEY, assess
from riskframe.sources import survey as schemas
from riskframe.sources.models import load_model
from riskframe.sources.tables import stream_table
from riskframe.sources.workspace import work_dir
from riskframe.streaming.batch_log import BatchLog, run_until_caught_up, start_batches

SCORED_SCHEMA = T.StructType([
    T.StructField("form_id", T.LongType()), T.StructField("revision", T.IntegerType()),
    T.StructField("is_valid", T.BooleanType()), T.StructField("invalid_fields", T.StringType()),
    T.StructField("prediction", T.IntegerType()), T.StructField("probability", T.DoubleType()),
    T.StructField("risk_percent", T.DoubleType()), T.StructField("verdict", T.StringType()),
    T.StructField("tier", T.StringType()),
])

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("form_id", T.LongType()),
    T.StructField("submissions", T.LongType()), T.StructField("valid", T.LongType()),
    T.StructField("invalid", T.LongType()),
])


def new_submissions(spark: SparkSession, source_dir: str, max_files=None) -> DataFrame:
    """Submissions as they arrive, each (form_id, revision) once over the whole stream."""
    forms = stream_table(spark, source_dir, "intake_forms", schemas.INTAKE_SCHEMA, max_files)
    return forms.dropDuplicates(KEY)


def score_submissions(spark: SparkSession, source_dir: str, model_path: str, root: str, checkpoint: str,
                      max_files=None, available_now: bool = True):
    """Score new submissions with the saved model and append them to the log at ``root``."""
    model = load_model(model_path)
    log = BatchLog(root, SCORED_SCHEMA)
    return start_batches(new_submissions(spark, source_dir, max_files),
                         lambda batch, i: log.write(assess(model, batch), i), checkpoint, "score_intake", available_now)


def scored_submissions(spark: SparkSession, root: str) -> DataFrame:
    return BatchLog(root, SCORED_SCHEMA).read(spark)


def stream_score_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    from riskframe.plans.training import best_model_path

    base = work_dir(spark, data_dir, "streams", "intake_scored")
    run_until_caught_up(score_submissions(spark, data_dir, best_model_path(spark, data_dir),
                                          f"{base}/table", f"{base}/checkpoint"))
    return scored_submissions(spark, f"{base}/table")


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Per (hour, form_id) counts of one batch: the hour is a UTC window of submitted_ts."""
    valid = rules.is_valid()
    return batch.select(F.window("submitted_ts", "1 hour").start.alias("window_start"), "form_id",
                        valid.alias("_valid")).groupBy("window_start", "form_id").agg(
        F.count(F.lit(1)).alias("submissions"), F.count_if("_valid").alias("valid"),
        F.count_if(~F.col("_valid")).alias("invalid"),
    )


def count_submissions(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                      max_files=None, available_now: bool = True):
    log = BatchLog(root, HOURLY_SCHEMA)
    return start_batches(new_submissions(spark, source_dir, max_files),
                         lambda batch, i: log.write(hourly_partials(batch), i), checkpoint, "intake_hourly", available_now)


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Submissions, distinct forms, valid and invalid per hour, over every batch so far.

    Late rows land in later batches under their own hour, so summing the partials gives
    each hour its complete count.
    """
    parts = BatchLog(root, HOURLY_SCHEMA).read(spark)
    return parts.groupBy("window_start").agg(
        F.sum("submissions").cast("bigint").alias("submissions"),
        F.count_distinct("form_id").alias("forms"),
        F.sum("valid").cast("bigint").alias("valid"),
        F.sum("invalid").cast("bigint").alias("invalid"),
    )


def stream_intake_validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, data_dir, "streams", "intake_hourly")
    run_until_caught_up(count_submissions(spark, data_dir, f"{base}/table", f"{base}/checkpoint"))
    return hourly_counts(spark, f"{base}/table")
