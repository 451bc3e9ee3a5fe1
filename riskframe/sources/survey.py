"""Declared schemas of the raw tables, so reads never run a type-inference pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskframe import spec

# Survey answers are doubles, as a CSV extract writes them (``1.0``); an int schema would
# turn such codes into NULL.
SURVEY_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("interview_ts", T.TimestampType()),
        T.StructField("loaded_ts", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in spec.SURVEY_COLUMNS]
)

INTAKE_SCHEMA = T.StructType(
    [
        T.StructField("form_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("submitted_ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("bmi", T.DoubleType()),
        T.StructField("phys_days", T.IntegerType()),
        T.StructField("ment_days", T.IntegerType()),
    ]
    + [T.StructField(field, T.BooleanType()) for field, _ in spec.INTAKE_FLAGS]
    + [T.StructField("note", T.StringType())]
)

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_order", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("scored_ts", T.TimestampType()),
    ]
)

SITES_SCHEMA = T.StructType(
    [
        T.StructField("site_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("opened_ts", T.TimestampType()),
        T.StructField("closed_ts", T.TimestampType()),
    ]
)

HOME_AREAS_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("area_id", T.LongType()),
        T.StructField("reported_ts", T.TimestampType()),
    ]
)

AREAS_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

POPULATION_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("age_code", T.IntegerType()),
        T.StructField("sex", T.IntegerType()),
        T.StructField("persons", T.LongType()),
    ]
)

# The cleaned table: 18 answers and the 11 derived columns.
PREPARED_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in spec.SURVEY_COLUMNS]
    + [
        T.StructField("BMI_capped", T.DoubleType()),
        T.StructField("GenHlth_Factor", T.StringType()),
        T.StructField("BMI_Category", T.StringType()),
        T.StructField("AgeGroup", T.StringType()),
        T.StructField("AgeBand", T.StringType()),
        T.StructField("RiskScore", T.IntegerType()),
        T.StructField("DiseaseCount", T.IntegerType()),
        T.StructField("HealthStressIndex", T.DoubleType()),
        T.StructField("HealthcareScore", T.IntegerType()),
        T.StructField("ObeseFlag", T.IntegerType()),
        T.StructField("LifestyleProfile", T.StringType()),
    ]
)


def read_survey(spark: SparkSession, path: str, fmt: str = "parquet", schema=SURVEY_SCHEMA) -> DataFrame:
    """Read a survey extract with a declared schema, parquet or CSV with a header.

    Values that do not fit their declared type become NULL (CSV ``PERMISSIVE`` mode).
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    return reader.format(fmt).load(path)
