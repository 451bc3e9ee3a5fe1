"""The corpus pipeline on a small made-up table: what goes, what stays and what is masked."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline



@pytest.fixture()
def folder(spark, scratch):
    rng = random.Random(3)

    def prose(n=120):
        return " ".join("".join(rng.choices(["ka", "lo", "mi", "ten", "sha"], k=rng.randint(1, 4))) for _ in range(n))

    copied = prose()
    made_up_secret = f"{prose()} password = abcd1234efgh {prose(20)}"
    texts = [copied, copied, made_up_secret, "too short", None, "one two three " * 80, *[prose() for _ in range(40)]]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_stages(spark, folder):
    docs, columns = spark.read.parquet(f"{folder}/documents.parquet"), None
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, folder).write.parquet(f"{folder}/out/{i}")
        docs = spark.read.parquet(f"{folder}/out/{i}")
        if name != "packing":
            assert docs.columns == columns
    kept = {r.doc_id: r for r in spark.read.parquet(f"{folder}/out/3").collect()}
    assert set(kept) == {0, 2, *range(6, 46)}
    assert "abcd1234" not in kept[2].text and "[secret]" in kept[2].text and kept[2].n_chars == len(kept[2].text)
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == set(kept)


def test_one_row_stays_of_repeated_and_missing_ids(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id in (0, 1, 6, 7, 8)")
    unnamed = docs.where("doc_id in (7, 8)").withColumn("doc_id", F.lit(None).cast("bigint"))
    docs = docs.where("doc_id < 8").union(docs.where("doc_id in (0, 6)")).union(unnamed).union(unnamed)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "6", "7", "None"]


def test_different_texts_under_one_id_all_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id > 5").withColumn("doc_id", F.lit(1).cast("bigint"))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.union(docs), folder)
    assert kept.count() == docs.count() and kept.exceptAll(docs).isEmpty()


def test_run_on_an_empty_table(spark, folder, scratch):
    empty = f"{scratch}/empty"
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
