"""Corpus jobs over the ``documents``, ``labels`` and ``embeddings`` tables of a data folder.

Each job applies one operator of this package to a whole table and returns one row per
document, piece or vector, with checksums in place of long contents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (byte_bpe, cotraining, hilbert, language_id, license_scan, near_vectors, packing, personal_data, quality_rules,
                           ranked_search, resampling, secret_scan, simhash)
from riskframe.sources.tables import load_table
from riskframe.sources.workspace import shared_root


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document tokenized and packed into training sequences of up to 4096 tokens."""
    pieces = packing.pack_documents(load_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text encoded by byte-level BPE and decoded again."""
    bpe = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = load_table(spark, data_dir, "documents").select("doc_id", bpe.round_trip(F.col("text")).alias("both"))
    return docs.select(
        "doc_id", (F.octet_length("both.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("both.ids", 256).alias("ids_sha256"), F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot along a Hilbert curve over language, source and length."""
    docs = load_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    light = docs.select("doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = hilbert.shard_by_curve(light, ["lang", "source", "n_chars"], "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text counts, and whether the certified quality rules keep it."""
    shared_root(spark)
    docs = load_table(spark, data_dir, "documents")
    measured = docs.select("doc_id", "lang", quality_rules.measures(F.col("text")).alias("measures")).checkpoint()
    cutoffs = quality_rules.certified_cutoffs(measured, load_table(spark, data_dir, "labels"))
    m = F.col("measures")
    counts = {"n_words": m["words"]["all"], "word_chars": m["word_chars"], "n_symbols": m["symbols"],
              "n_dup_lines": m["lines"]["repeated"], "n_repeat_words": m["words"]["repeated"]}
    verdict = quality_rules.verdict(m, F.col("lang"), cutoffs)
    return measured.select("doc_id", *[count.cast("bigint").alias(name) for name, count in counts.items()],
                           verdict["base_failed"].alias("base_failed"), verdict["kept"].alias("kept"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_summary(found: DataFrame, named: tuple[str, ...]) -> DataFrame:
    """From each document's spans the number of each named kind, a checksum of their places, and all places."""
    own = F.filter("spans", lambda s: s["kind"].isin(*named))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in named]
    return found.select("doc_id", *counts, F.sha2(_listed(own).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def scanned_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials found in every document: counts, and places in code points."""
    return _span_summary(secret_scan.find_secrets(load_table(spark, data_dir, "documents")), secret_scan.STRONG)


def scanned_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document, and the terms that would reveal it: counts, and places in code points."""
    return _span_summary(personal_data.find_personal_data(load_table(spark, data_dir, "documents")), personal_data.IDENTIFIERS)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return ranked_search.search(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank among the quarter drawn by it."""
    return resampling.resample(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(load_table(spark, data_dir, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near vectors and its group; the first of a group is kept."""
    found = near_vectors.near_vectors(load_table(spark, data_dir, "embeddings"), threshold=0.95)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language. A third of the documents, by a checksum of the id,
    is held out from learning, so that the accuracy can be measured on it."""
    docs = load_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def classified_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by content and by metadata, and whether it is kept."""
    docs = load_table(spark, data_dir, "documents")
    model = cotraining.learn_quality(docs, load_table(spark, data_dir, "labels"))
    return model.score(docs)


def scanned_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices found in every document."""
    docs = load_table(spark, data_dir, "documents")
    return license_scan.find_licenses(docs, license_scan.learn_licenses(docs))
