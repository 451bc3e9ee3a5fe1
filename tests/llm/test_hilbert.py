"""Sharding along the curve: adjacency, equal runs and gapless slots."""

import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.llm import hilbert


@pytest.mark.parametrize("bits, dims", [(1, 3), (2, 2), (4, 3), (2, 4)])
def test_curve_visits_neighbours(bits, dims):
    points = sorted(itertools.product(range(1 << bits), repeat=dims), key=lambda p: hilbert.curve_index(p, bits))
    assert [hilbert.curve_index(p, bits) for p in points] == list(range(len(points)))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(points, points[1:]))


def slots(placed):
    shards = defaultdict(list)
    for row in placed.select("shard", "slot").collect():
        shards[row.shard].append(row.slot)
    for found in shards.values():
        assert sorted(found) == list(range(len(found)))
    return {shard: len(found) for shard, found in shards.items()}


def test_hot_cell_is_cut_and_files_can_be_pruned(spark, monkeypatch, scratch):
    monkeypatch.setattr(hilbert, "BUCKET_ROWS", 50)
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") * 7919 % 1000).alias("x"),
                                    F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") * 104729 % 997).alias("y"))
    placed = hilbert.shard_by_curve(rows, ["x", "y"], "id", shards=16)
    sizes = slots(placed)
    assert set(sizes) == set(range(16)) and set(sizes.values()) == {187, 188}
    ranges = placed.groupBy("shard").agg(*[(F.max(c) - F.min(c)).alias(c) for c in "xy"]).agg(F.avg("x"), F.avg("y")).first()
    assert max(ranges) < 600
    path = scratch + "/shards"
    hilbert.write_shards(placed, path)
    assert spark.read.parquet(path).count() == 3000


def test_shard_times_rows_may_exceed_an_int(spark):
    sizes = slots(hilbert.shard_by_curve(spark.range(30_000), ["id"], "id", shards=100_000))
    assert len(sizes) == 30_000 and max(sizes) * 30_000 > 2**31


def test_strings_with_a_common_beginning_are_told_apart(spark):
    rows = spark.range(3200).select("id", F.format_string("https://example.com/%04d", F.col("id") * 7919 % 3200).alias("url"))
    placed = hilbert.shard_by_curve(rows, ["url"], "id", shards=16)
    page = F.substring("url", -4, 4).cast("int")
    assert placed.groupBy("shard").agg((F.max(page) - F.min(page)).alias("width")).agg(F.max("width")).first()[0] < 250
