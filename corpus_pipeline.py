"""Prepare a document table for training: filter, de-duplicate, mask secrets and pack.

``STAGES`` lists the steps in order. Each takes the documents that its predecessor kept and
returns documents with the same columns; the last returns training sequences. ``run``
applies them to the ``documents`` table of a data folder and writes every stage's result as
Parquet to the shared work folder, so that a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import language_id, packing, quality_rules, secret_scan, simhash
from riskframe.llm.queries import tokenizer_file
from riskframe.sources.tables import load_table
from riskframe.sources.workspace import run_dir, work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept, with cutoffs certified on the ``labels`` table.

    Cutoffs are known only when all texts are measured, and measuring costs far more than
    storing, so the documents are written beside their measures and filtered from there.
    """
    folder = run_dir(spark, data_dir, "corpus_measured")
    docs.select(F.struct("*").alias("doc"), quality_rules.measures(F.col("text")).alias("measures")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    measured = stored.select("doc.doc_id", "doc.lang", "measures")
    cutoffs = quality_rules.certified_cutoffs(measured, load_table(spark, data_dir, "labels"))
    return stored.where(quality_rules.verdict(F.col("measures"), F.col("doc.lang"), cutoffs)["kept"]).select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; all of them if no language could be learned."""
    model = language_id.learn_languages(docs)
    if model.model is None:
        return docs
    found = docs.select("*", model.predict(F.col("text")).alias("_found"))
    return found.where("_found.score >= 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, or any if none has an id.

    Rows are numbered and written first, so that each stays itself where ids repeat or are
    missing, also when a lost executor's tasks run again.
    """
    folder = run_dir(spark, data_dir, "corpus_numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    named = stored.select("row", "doc.doc_id", "doc.text")
    groups = simhash.near_duplicates(named, id_col="row", shingle=4, distance=4).join(named.drop("text"), "row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"))
    return stored.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the credentials in their texts masked and ``n_chars`` kept in step."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    spans = secret_scan.find_secrets(docs.select(key.alias("_key"), "text"), id_col="_key")
    spans = spans.where(F.size("spans") > 0).dropDuplicates(["_key"]).withColumnRenamed("spans", "_spans")
    found = docs.withColumn("_key", key).join(spans, "_key", "left")
    text = F.when(F.col("_spans").isNotNull(), secret_scan.masked(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    found = found.withColumn("text", text)
    chars = F.when(F.col("_spans").isNotNull(), F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", chars).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of up to 4096 tokens, one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed training sequences of a data folder's documents; each run has its own folder."""
    folder = work_dir(spark, data_dir, "corpus", uuid.uuid4().hex)
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
