"""Keyed tables kept current as rows arrive: respondents by their latest delivered line,
intake forms by their highest revision.

Each micro-batch is first reduced to its own latest row per key, inside the batch, and
appended to a batch log. The current table is the latest row per key over the whole log.
Because "latest" is decided by the rows' own values (load time and file, or revision)
and not by arrival, batches may be processed in any order and replayed any number of
times with the same result. Compacting the log keeps the table small and quick to read.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.latest import current_form, latest_response
from riskframe.sources import survey as schemas
from riskframe.sources.tables import load_table, stream_table
from riskframe.sources.workspace import run_dir, work_dir
from riskframe.streaming.batch_log import BatchLog, run_until_caught_up, start_batches
from riskframe.streaming.erasure import without_withdrawn


def upsert_stream(stream: DataFrame, reduce, log: BatchLog, checkpoint: str, name: str, available_now=True):
    """Start a query that appends each batch's latest rows per key to ``log``."""
    return start_batches(stream, lambda batch, i: log.write(reduce(batch), i), checkpoint, name, available_now)


def respondent_log(root: str) -> BatchLog:
    return BatchLog(root, schemas.SURVEY_SCHEMA)


def respondent_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per response_id: the line with the greatest loaded_ts, then source_file."""
    return latest_response(respondent_log(root).read(spark))


def merge_survey_lines(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                       max_files: int | None = None, available_now: bool = True, withdrawn: str | None = None):
    """Merge survey files landing in ``source_dir`` into the respondent table at ``root``.

    ``withdrawn`` is the folder of the list of respondents to leave out (see ``erasure``).
    """
    stream = stream_table(spark, source_dir, "survey_responses", schemas.SURVEY_SCHEMA, max_files)

    def reduce(batch: DataFrame) -> DataFrame:
        return latest_response(batch if withdrawn is None else without_withdrawn(batch, withdrawn))

    return upsert_stream(stream, reduce, respondent_log(root), checkpoint, "survey_load_merge", available_now)


def survey_load_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the respondent table up to date with every landed survey file and return it."""
    base = work_dir(spark, data_dir, "streams", "respondents")
    run_until_caught_up(merge_survey_lines(spark, data_dir, f"{base}/table", f"{base}/checkpoint"))
    return respondent_table(spark, f"{base}/table")


def _quarter_bounds(first: datetime.date) -> tuple[datetime.datetime, datetime.datetime]:
    """Begin and end (exclusive) of the UTC quarter that starts on ``first``."""
    begin = datetime.datetime(first.year, first.month, 1, tzinfo=datetime.timezone.utc)
    return begin, begin.replace(year=first.year + first.month // 10, month=(first.month + 2) % 12 + 1)


def quarterly_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge survey lines quarter by quarter (of loading, UTC) into a respondent table, and
    compact it after each quarter.

    One row per quarter: delivered lines, respondents that are new or updated, and the rows
    that readers get and that are stored for them. Each run builds a table of its own.
    """
    log = respondent_log(run_dir(spark, data_dir, "respondents_by_quarter"))
    lines = load_table(spark, data_dir, "survey_responses", schemas.SURVEY_SCHEMA)
    quarter = F.trunc(F.to_utc_timestamp("loaded_ts", F.current_timezone()), "quarter")
    delivered = lines.where("loaded_ts is not null").groupBy(quarter.alias("quarter")).count().sort("quarter").collect()
    rows = []
    for number, (first, count) in enumerate(delivered):
        begin, end = _quarter_bounds(first)
        known = log.read(spark).select("response_id")
        folder = log.write(latest_response(lines.where((F.col("loaded_ts") >= begin) & (F.col("loaded_ts") < end))), number)
        merged = spark.read.parquet(folder)
        inserted = merged.join(known, "response_id", "left_anti").count()
        updated = merged.count() - inserted
        log.compact(spark, latest_response)
        # Answers don't change how many respondents readers get, so they needn't be shuffled to count them.
        respondents = latest_response(log.read(spark).select("response_id", "loaded_ts")).count()
        rows.append((first, count, inserted, updated, respondents, log.read(spark).count()))
    return spark.createDataFrame(
        rows, "quarter date, lines bigint, inserted bigint, updated bigint, respondents bigint, stored_rows bigint")


def form_log(root: str) -> BatchLog:
    return BatchLog(root, schemas.INTAKE_SCHEMA)


def current_forms_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per form_id: its highest revision."""
    return current_form(form_log(root).read(spark))


def merge_intake_forms(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                       max_files: int | None = None, available_now: bool = True):
    stream = stream_table(spark, source_dir, "intake_forms", schemas.INTAKE_SCHEMA, max_files)
    return upsert_stream(stream, current_form, form_log(root), checkpoint, "intake_current_forms", available_now)


def intake_current_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the current-forms table up to date with every received form and return it."""
    base = work_dir(spark, data_dir, "streams", "current_forms")
    run_until_caught_up(merge_intake_forms(spark, data_dir, f"{base}/table", f"{base}/checkpoint"))
    return current_forms_table(spark, f"{base}/table")
