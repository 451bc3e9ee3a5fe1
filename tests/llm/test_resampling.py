"""Weights, chances and the drawn documents, against a plain version that sorts everything."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from riskframe.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def plain_resample(docs, target):
    """``id, features, weight, score`` of each document, and the drawn ones in order."""
    found = [(doc_id, *buckets(text)) for doc_id, text in docs]
    s, t = Counter(b for _, _, runs in found for b in runs), Counter(b for text in target for b in buckets(text)[1])
    all_s, all_t = s.total(), t.total()
    rows, keys = [], []
    for doc_id, words, runs in found:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in runs]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(runs), weight, score))
        if words >= 20:
            keys.append((-score, doc_id is None, doc_id or 0))
    return rows, sorted(keys)[:len(keys) * 25 // 100]


def check(found, docs, target):
    rows, drawn = plain_resample(docs, target)
    found = found.collect()
    assert sorted((tuple(row)[:4] for row in found), key=str) == sorted(rows, key=str)
    ranked = sorted((row for row in found if row.rank is not None), key=lambda row: row.rank)
    assert [row.rank for row in ranked] == list(range(1, len(drawn) + 1))
    assert [(-row.score, row.doc_id is None, row.doc_id or 0) for row in ranked] == drawn


@pytest.mark.parametrize("rest", [1, 50])
def test_cutoff_among_many_ties(spark, rest):
    rng = random.Random(5)
    keys = [(rng.choice([-5, 0, 3, rng.randint(-100, 100)]), rng.randint(0, 3), i) for i in range(700)]
    table = spark.createDataFrame(keys, "a bigint, b bigint, c bigint").repartition(5)
    resampling.shared_root(spark)
    for count in (1, 2, 349, 350, 699, 700):
        assert resampling.smallest_keys_end(table, count, rest) == sorted(keys)[count - 1]


def test_ranks_go_on_across_tasks(spark):
    resampling.shared_root(spark)
    rows = spark.range(5000).repartition(7)
    assert resampling.ranked(rows, "id").where("rank != id + 1").count() == 0
    assert resampling.ranked(rows.limit(0), "id").count() == 0
