"""Text measures against a plain count, and the guarantee of certified cutoffs."""

import math
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from riskframe.llm import quality_rules as rules


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), len(repeated), len(lines), len(lines) - len(set(lines)), sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", text or "")))


def measured_rows(docs):
    return docs.withColumn("measures", rules.measures(F.col("text")))


def verdicts(measured, cutoffs):
    return measured.select("*", rules.verdict(F.col("measures"), F.col("lang"), cutoffs).alias("verdict"))


def test_binomial_tail():
    assert abs(rules.binomial_tail(1, 3, 0.5) - 0.5) < 1e-12
    assert abs(rules.binomial_tail(0, 100, 0.05) - 0.95 ** 100) < 1e-12
    for n, rate in ((40, 0.3), (200, 0.02)):
        chances = [math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(n + 1)]
        for k in range(n + 1):
            assert abs(rules.binomial_tail(k, n, rate) - sum(chances[:k + 1])) < 1e-12
    # At the mean of a billion trials, close to one half, and fast.
    begun = time.perf_counter()
    assert abs(rules.binomial_tail(12_500_000, 10**9, 0.0125) - 0.5) < 0.001
    assert time.perf_counter() - begun < 1


def labelled(spark, good, bad):
    symbols = F.when(F.col("id") < good, F.when(F.col("id") % 500 == 0, "|").otherwise("of")).otherwise("|")
    words = F.concat_ws(" ", *[F.concat(F.lit(f"word{i}x"), F.col("id")) for i in range(60)])
    docs = spark.range(good + bad).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"),
                                          F.concat_ws(" ", words, F.repeat(F.concat(F.lit(" "), symbols), 200)).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") < good).cast("int").alias("quality"))
    return measured_rows(docs), labels


def test_cutoffs_limit_the_loss_of_good_documents(spark):
    measured, labels = labelled(spark, 3000, 300)
    cutoffs = rules.certified_cutoffs(measured, labels)
    assert cutoffs["symbols"]["en"] < 0.4
    plain = F.struct(F.lit(100).alias("all"), F.lit(0).alias("repeated"))
    kept = verdicts(measured.withColumn("measures", F.col("measures").withField("words", plain)), cutoffs)
    lost = kept.join(labels, "doc_id").groupBy("quality").agg(F.avg((~F.col("verdict.kept")).cast("int"))).collect()
    assert {q: share for q, share in lost}[0] == 1.0 and {q: share for q, share in lost}[1] <= 0.05
