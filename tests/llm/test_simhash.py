"""Fingerprints and groups against plain versions."""

import re
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from riskframe.llm import simhash
from riskframe.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def near_links(values, distance):
    return [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= distance]


def test_no_link_is_lost_within_or_across_blocks(spark):
    rng, values = random.Random(11), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
    start = rng.getrandbits(64)
    values = list(values | {start ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(20)})
    expected = plain_groups(near_links(values, 4), range(len(values)))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame(list(enumerate(signed)), "id bigint, fingerprint bigint").repartition(4)
    for rows in (16, 1024):
        links = simhash.fingerprint_links(prints, 4, block_rows=rows)
        found = {row.node: row.component for row in connected_components(links).collect()}
        assert {n: found.get(n, n) for n in expected} == expected


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1400)] + [(5000, i) for i in range(4000, 4100)]
    links += [(7, 7), (None, 3), (9000, 9000), (1, 0)]
    expected = plain_groups(links[:-4], {n for link in links[:-4] for n in link})
    found = connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()
    assert sorted(map(tuple, found)) == sorted(expected.items())
    assert connected_components(spark.range(0).select("id", F.col("id").alias("other"))).count() == 0
