"""Latest row per key: the newest delivery of a respondent, the last revision of a form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe import spec


def latest_per_key(df: DataFrame, key, order_desc) -> DataFrame:
    """One row per ``key``: the row that sorts first by ``order_desc`` (all descending).

    Rows tied on every ordering column are treated as copies; any one of them is kept.
    The rank filter is planned as a group limit, applied inside each task before the
    shuffle on ``key`` and again after it, so repeated deliveries shrink early.
    """
    key = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order_desc])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_response(df: DataFrame) -> DataFrame:
    """Each respondent's line with the greatest loaded_ts, then the greatest source_file.

    Lines tied on both are expected to be copies; should they differ, the answers
    (descending, missing last) decide, so the kept line never depends on the order in
    which lines were merged. Only columns that ``df`` has are compared, so select the needed
    ones first.
    """
    order = ["loaded_ts", "source_file", "interview_ts", *spec.SURVEY_COLUMNS]
    return latest_per_key(df, "response_id", [c for c in order if c in df.columns])


def current_form(df: DataFrame) -> DataFrame:
    """Each form's highest revision; times do not decide."""
    return latest_per_key(df, "form_id", ["revision"])


def previous_in_order(df: DataFrame, key, order: str, out_col: str, block: int = 1024) -> DataFrame:
    """Add ``out_col``: the greatest ``order`` value below this row's within the same key.

    Rows must be distinct in ``key + [order]`` and ``order`` must be a whole number. A
    window over the whole key would send a key with very many rows to one task, so the
    order values are cut into blocks of ``block`` consecutive numbers: the previous value
    is looked up inside ``(key, block)``, and the first row of a block takes the last value
    of the closest earlier block from a small table with one row per non-empty block.
    """
    key = [key] if isinstance(key, str) else list(key)
    blk = F.floor(F.col(order) / F.lit(block))
    rows = df.withColumn("_block", blk)
    inside = Window.partitionBy(*key, "_block").orderBy(order)
    rows = rows.withColumn("_prev", F.lag(order).over(inside))
    blocks = rows.groupBy(*key, "_block").agg(F.max(order).alias("_last"))
    earlier = Window.partitionBy(*key).orderBy("_block")
    blocks = blocks.select(*key, "_block", F.lag("_last").over(earlier).alias("_block_prev"))
    out = rows.join(blocks, key + ["_block"], "left")
    return out.withColumn(out_col, F.coalesce("_prev", "_block_prev")).drop("_block", "_prev", "_block_prev")
