"""Erasing respondents who withdraw their consent from every stored table, for good.

Requests first go to a list of ids, which later deliveries are held against, so nobody comes
back. Then each table is replaced by a version without the people on the list, and its older
versions are removed. Every step can be repeated: a stopped run is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.workspace import exists
from riskframe.streaming.batch_log import BatchLog


def withdrawn_ids(spark: SparkSession, path: str) -> DataFrame:
    """The list of erased respondents in folder ``path``; empty before the first request."""
    return spark.read.parquet(path) if exists(spark, path) else spark.createDataFrame([], "response_id bigint")


def withdraw(requests: DataFrame, path: str) -> None:
    """Add the ``response_id`` of each request to the list; repeats and nulls add nothing."""
    asked = requests.where("response_id is not null").select(F.col("response_id").cast("bigint")).distinct()
    known = withdrawn_ids(requests.sparkSession, path)
    asked.join(known, "response_id", "left_anti").write.mode("append").parquet(path)


def without_withdrawn(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` of a delivery without those of erased respondents; rows without an id stay."""
    return rows.join(withdrawn_ids(rows.sparkSession, path), "response_id", "left_anti").select(*rows.columns)


def erase_withdrawn(spark: SparkSession, tables: dict[str, BatchLog], path: str) -> DataFrame:
    """Erase everybody on the list from each of ``tables``; all other rows stay as they are.

    One row per table: rows before and after, erased rows and respondents, and ``older_folders``:
    folders of older versions that earlier runs wrote. They may still hold erased rows, and as
    this library removes only what the same run wrote, the store's owner must remove them.

    A table is rewritten only if it holds somebody on the list. That folds its batches into
    one base, so a batch from before may be written again only where readers take the latest
    row per key. Run this between two batches, like a compaction.
    """
    found = []
    for name, log in tables.items():
        stored = log.read(spark)
        # Most of a long list was erased by earlier runs; the rewrite needs only who is left.
        people = stored.select("response_id").join(withdrawn_ids(spark, path), "response_id", "left_semi")
        people = people.groupBy("response_id").count().cache()
        rows, respondents = people.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        before = stored.count()
        if rows:
            log.compact(spark, lambda old: old.join(people, "response_id", "left_anti").select(*old.columns))
        people.unpersist()
        older = log.remove_superseded(spark)
        found.append((name, before, rows, respondents, log.read(spark).count(), older))
    return spark.createDataFrame(
        found, "table_name string, rows_before bigint, erased_rows bigint, erased_respondents bigint, "
               "rows_after bigint, older_folders array<string>")
