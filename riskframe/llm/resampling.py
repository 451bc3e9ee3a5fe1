"""Drawing documents that look like a target set, by importance resampling.

Each document is described by its runs of words, hashed into buckets. A bucket's gain is the
logarithm of how much more frequent it is in the target texts than in the corpus, and a
document's weight is its mean gain. Adding a Gumbel-distributed chance to the weights and
keeping the highest sums draws without replacement, in proportion to the weights.

The exact cutoff among these sums is found without sorting the table: every partition
reports the median of its remaining keys, and the median of these medians, weighted by the
partitions' remaining sizes, always discards at least a quarter of the keys. Only the
documents drawn are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.cotraining import PLAIN
from riskframe.sources.workspace import shared_root

Key = tuple[int, int, int]


def word_runs(text: bytes | None, buckets: int, longest: int = 2) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of each run of up to ``longest`` words."""
    words = (text or b"").translate(PLAIN).split()
    hashes = [list(map(crc32, words))]
    following = [b" " + word for word in words]
    for more in range(1, longest):
        # The checksum of a run goes on from that of the run without its last word.
        hashes.append(list(map(crc32, following[more:], hashes[-1])))
    return len(words), np.fromiter(chain.from_iterable(hashes), np.int64) % buckets


def bucket_totals(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts of a table's only column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                totals += np.bincount(word_runs(text, buckets)[1], minlength=buckets)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["bucket", "n"])

    rows = texts.select(F.col(texts.columns[0]).cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    totals = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of target to corpus frequency, each count raised by one."""
    more = (target + 1.0) * (corpus.sum() + float(len(corpus)))
    less = (corpus + 1.0) * (target.sum() + float(len(target)))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in more / less], np.int64)


def weighed(text: Column, gains: np.ndarray) -> Column:
    """A struct of ``words``, ``features`` and ``weight`` (the mean gain, rounded down; 0 without features)."""

    @F.arrow_udf("words bigint, features bigint, weight bigint")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = [word_runs(text, len(gains)) for text in texts.to_pylist()]
        weights = [int(gains[runs].sum()) // max(1, len(runs)) for _, runs in rows]
        columns = [pa.array(column, pa.int64()) for column in ([n for n, _ in rows], [len(runs) for _, runs in rows], weights)]
        return pa.StructArray.from_arrays(columns, ["words", "features", "weight"])

    # Marked so that the optimizer doesn't run it once per field.
    return weigh.asNondeterministic()(text.cast("binary"))


def chance(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the seed and the key alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _side_medians(keys: DataFrame, pivot: Key | None) -> tuple[list, list]:
    """For the keys below and above ``pivot``, each partition's median and number of keys."""

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [np.stack([column.to_numpy() for column in batch.columns]) for batch in batches if batch.num_rows]
        if not table:
            return
        table = np.hstack(table)
        table = table[:, np.lexsort(table[::-1])]
        cut = same = 0
        if pivot is not None:
            a, b, c = table
            cut = int(((a < pivot[0]) | (a == pivot[0]) & ((b < pivot[1]) | (b == pivot[1]) & (c < pivot[2]))).sum())
            same = int(cut < table.shape[1] and tuple(table[:, cut].tolist()) == pivot)
        rows = [(side, part.shape[1], *part[:, (part.shape[1] - 1) // 2].tolist())
                for side, part in enumerate((table[:, :cut], table[:, cut + same:])) if part.shape[1]]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5,
                                         ["side", "n", "a", "b", "c"])

    found = keys.mapInArrow(medians, "side bigint, n bigint, a bigint, b bigint, c bigint").collect()
    below, above = ([(tuple(row[2:]), row.n) for row in found if row.side == side] for side in (0, 1))
    return below, above


def weighted_median(medians: list[tuple[Key, int]]) -> Key:
    half, total = sum(n for _, n in medians) / 2, 0
    for key, n in sorted(medians):
        total += n
        if total >= half:
            return key
    raise ValueError("no medians")


def smallest_keys_end(keys: DataFrame, count: int, rest: int = 10_000) -> Key:
    """The key at position ``count`` (from 1) in ascending order.

    ``keys`` has three bigint columns that together are never repeated, and at least
    ``count`` rows. Once at most ``rest`` keys are left, they are sorted on the spot.
    """
    _, medians = _side_medians(keys, None)
    left = stored = sum(n for _, n in medians)
    whole = F.struct(*keys.columns)
    while left > rest:
        pivot = weighted_median(medians)
        below, above = _side_medians(keys, pivot)
        smaller = sum(n for _, n in below)
        if count == smaller + 1:
            return pivot
        bound = F.struct(*[F.lit(part).cast("bigint").alias(name) for part, name in zip(pivot, keys.columns)])
        if count <= smaller:
            keys, medians = keys.where(whole < bound), below
        else:
            keys, medians, count = keys.where(whole > bound), above, count - smaller - 1
        left = sum(n for _, n in medians)
        if left * 2 <= stored:  # later rounds read only what is left
            keys, stored = keys.checkpoint(), left
    return tuple(sorted(keys.collect())[count - 1])


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``rank``, from 1 in ascending order, by one sort over many tasks."""
    rows = rows.sort(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", 33)
    # One number per partition of the sorted table.
    sizes, before = sorted(rows.groupBy(part.alias("part")).count().collect()), [0]
    for size in sizes:
        before.append(before[-1] + size["count"])
    starts = F.create_map(*[F.lit(x) for size, start in zip(sizes, before) for x in (size["part"], start)]) if sizes else F.lit(None)
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    rank = F.try_element_at(starts, part) + within + 1 if sizes else F.lit(None)
    return rows.withColumn("rank", rank.cast("bigint")).drop("_place")


def resample(docs: DataFrame, target: DataFrame, share: float = 0.25, min_words: int = 20, seed: int = 7, buckets: int = 10_000,
             id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Draw ``share`` of the documents with at least ``min_words`` words, in proportion to their likeness to ``target``.

    One row per document: its id, ``n_features``, ``weight``, ``score`` (weight and chance)
    and ``rank``, null if it wasn't drawn. Null and empty texts have no features and weight 0.
    Equal scores go to the smaller id, rows without an id last; repeated rows are drawn each for itself. An
    empty table gives no rows; without target texts all target counts are zero; other columns
    are ignored.
    """
    shared_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    gains = bucket_gains(bucket_totals(docs.select("text"), buckets), bucket_totals(target.select(target_text_col), buckets))
    scored = docs.select("id", weighed(F.col("text"), gains).alias("found")).select("id", "found.*")
    scored = scored.withColumn("score", F.col("weight") + chance(F.col("id"), seed))
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    keys = scored.where(F.col("words") >= min_words).select(
        (-F.col("score")).alias("down"), F.coalesce("id", F.lit((1 << 63) - 1)).alias("id"), "row")
    count = math.floor(keys.count() * share)
    drawn = keys.limit(0)
    if count:
        last = smallest_keys_end(keys, count)
        bound = F.struct(*[F.lit(part).cast("bigint").alias(name) for part, name in zip(last, keys.columns)])
        drawn = keys.where(F.struct(*keys.columns) <= bound)
    places = ranked(drawn, "down", "id", "row").select("row", "rank")
    return scored.join(places, "row", "left").select(F.col("id").alias(id_col), F.col("features").alias("n_features"), "weight", "score", "rank")
