"""Clean survey lines as they are loaded and append each new distinct answer combination.

Lines with a missing answer or a day count above 30 are dropped; a streaming
de-duplication on the 18 answers keeps the combinations already appended in its state,
so each combination is appended once over the whole stream, across restarts. Capped BMI
is not produced: its bounds need the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe import spec
from riskframe.functions.features import derived_features
from riskframe.operators.clean import drop_missing, filter_range
from riskframe.sources import survey as schemas
from riskframe.sources.tables import stream_table
from riskframe.sources.workspace import work_dir
from riskframe.streaming.batch_log import run_until_caught_up

STREAM_COLUMNS = spec.SURVEY_COLUMNS + spec.DERIVED_COLUMNS[1:]


def clean_stream(lines: DataFrame) -> DataFrame:
    kept = filter_range(drop_missing(lines.select(*spec.SURVEY_COLUMNS)))
    return kept.dropDuplicates(spec.SURVEY_COLUMNS).withColumns(derived_features()).select(*STREAM_COLUMNS)


def append_clean_lines(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                       max_files: int | None = None, available_now: bool = True):
    lines = stream_table(spark, source_dir, "survey_responses", schemas.SURVEY_SCHEMA, max_files)
    writer = (clean_stream(lines).writeStream.queryName("survey_clean_append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_clean_lines(spark: SparkSession, sink: str) -> DataFrame:
    """The appended rows; the sink's commit log hides files of unfinished batches."""
    return spark.read.parquet(sink).select(*STREAM_COLUMNS)


def stream_survey_clean_append(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, data_dir, "streams", "survey_clean")
    run_until_caught_up(append_clean_lines(spark, data_dir, f"{base}/table", f"{base}/checkpoint"))
    return read_clean_lines(spark, f"{base}/table")
