"""Raw tables stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.workspace import is_folder


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one raw table; a declared ``schema`` skips footer-based schema resolution."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema, max_files=None) -> DataFrame:
    """Read one raw table as a stream.

    A table stored as a folder is streamed part by part, and new parts are picked up as they
    land. Spark streams folders only, so a table stored as a single file is read from its
    parent folder by its exact name. The stream's checkpoint remembers which files it has read.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
