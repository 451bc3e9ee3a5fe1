"""Ranked lexical search over whole document tables, with a length-stratified index.

A term counts more the rarer it is among the documents, and less the longer the document.
The length enters the score only through a whole number, the normaliser, so documents with
one normaliser form a stratum. Within a stratum a term's share of the score (its impact)
depends on its frequency alone; it is computed once per frequency, and each term's documents
are listed from the highest frequency down. The first entries of these lists bound the
scores in a stratum. Strata are visited from the highest bound down, until no bound reaches
the last place of the results so far.

Each task indexes and searches the documents of its own partition in blocks of bounded size,
so that no posting is shuffled; only its best documents per item leave it. Items are taken
in batches, each searched in all documents.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.cotraining import PLAIN
from riskframe.sources.workspace import shared_root

LAST = np.iinfo(np.int64).max


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and all other characters beyond ASCII; A-Z lower-cased."""
    return (text or b"").translate(PLAIN).split()


def normaliser(length: int, documents: int, all_terms: int) -> int:
    """100 for a document of average length, a quarter of that for a very short one."""
    return 100 - 75 + 75 * length * documents // all_terms


class Strata:
    """The index of a block of documents.

    ``ends`` gives for each document where its entries in ``numbers`` (terms) and ``times``
    (their frequencies) end.
    """

    def __init__(self, ids: np.ndarray, measures: np.ndarray, ends: np.ndarray, numbers: np.ndarray, times: np.ndarray) -> None:
        self.ids = ids
        self.measures, strata = np.unique(measures, return_inverse=True)
        sizes = np.diff(ends, prepend=0)
        stratum = np.repeat(strata, sizes)
        most = int(times.max()) + 1
        levels, level = np.unique(stratum * most + times, return_inverse=True)
        at, often = np.divmod(levels, most)
        impacts = 1_000_000_000 * often // (1000 * often + 8 * self.measures[at])

        key = numbers.astype(np.int64) * len(self.measures) + stratum
        order = np.lexsort((-times, key))
        key = key[order]
        self.document = np.repeat(np.arange(len(ids)), sizes)[order]
        self.impact = impacts[level[order]]
        # One list for each term and stratum; its first entry has the highest impact.
        self.first = np.flatnonzero(np.diff(key, prepend=-1))
        self.size = np.diff(self.first, append=len(key))
        self.term, self.stratum = np.divmod(key[self.first], len(self.measures))

    def search(self, wanted: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best scores and document ids among those in ``best`` and in this block."""
        begin, end = np.searchsorted(self.term, wanted), np.searchsorted(self.term, wanted, "right")
        lists = _ranges(begin, end - begin)
        weight = np.repeat(weights, end - begin)
        bounds = np.zeros(len(self.measures), np.int64)
        np.add.at(bounds, self.stratum[lists], weight * self.impact[self.first[lists]])
        order, seen, some = np.argsort(-bounds, kind="stable"), 0, 8
        while seen < len(order):
            # A document that only equals the last place may still have a smaller id.
            least = best[0][-1] if len(best[0]) == k else 1
            visited = order[seen:seen + some]
            visited = visited[bounds[visited] >= least]
            if not len(visited):
                break
            here = np.zeros(len(self.measures), bool)
            here[visited] = True
            here = here[self.stratum[lists]]
            chosen = lists[here]
            entries = _ranges(self.first[chosen], self.size[chosen])
            scores = np.zeros(len(self.ids), np.int64)
            np.add.at(scores, self.document[entries], self.impact[entries] * np.repeat(weight[here], self.size[chosen]))
            found = np.flatnonzero(scores >= least)
            scores, ids = np.concatenate([best[0], scores[found]]), np.concatenate([best[1], self.ids[found]])
            first = np.lexsort((ids, -scores))[:k]
            best, seen, some = (scores[first], ids[first]), seen + some, some * 2
        return best


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that start at ``begin``, one after the other."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each ``id, text`` how many terms the text has, and how often each in the vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1).to_pylist():
                words = terms(text)
                lengths.append(len(words))
                found.append(Counter(filter(vocabulary.__contains__, words)))
            numbers = pa.array([[vocabulary[term] for term in one] for one in found], pa.list_(pa.int32()))
            times = pa.array([list(one.values()) for one in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), numbers, times],
                                             ["id", "length", "numbers", "times"])

    return docs.mapInArrow(count, "id bigint, length bigint, numbers array<int>, times array<int>")


def _search_batch(docs: DataFrame, texts: list[bytes | None], k: int, block_postings: int) -> DataFrame:
    """``item`` (position in ``texts``), ``id`` and ``score`` of the best documents of each partition."""
    asked = [Counter(terms(text)) for text in texts]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*asked)))}
    counted = _counted(docs, vocabulary).checkpoint()
    documents, all_terms = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("numbers").alias("number")).groupBy("number").count().collect())
    # A term that no document holds finds nothing.
    weight = {number: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[number] + 1))) for number in holding}
    queries = []
    for item, counts in enumerate(asked):
        known = [(vocabulary[term], times * weight[vocabulary[term]]) for term, times in counts.items() if vocabulary[term] in weight]
        if known:
            queries.append((item, *np.array(sorted(known), np.int64).T))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.int64)
        best = {item: (nothing, nothing) for item, _, _ in queries}
        block, postings = [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                block.append(batch)
                postings += len(batch["numbers"].flatten())
            if postings >= (block_postings if batch is not None else 1):
                rows = pa.Table.from_batches(block).combine_chunks()
                ids, lengths, numbers, times = (column.combine_chunks() for column in rows.columns)
                ends = numbers.value_lengths().to_numpy().cumsum()
                measures = np.array([normaliser(length, documents, all_terms) for length in lengths.to_pylist()], np.int64)
                strata = Strata(ids.fill_null(LAST).to_numpy(), measures, ends, numbers.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64))
                for item, wanted, weights in queries:
                    best[item] = strata.search(wanted, weights, best[item], k)
                block, postings = [], 0
        for item, (scores, ids) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item), pa.int64()), pa.array(ids, mask=ids == LAST), pa.array(scores)],
                                             ["item", "id", "score"])

    return counted.where(F.size("numbers") > 0).mapInArrow(search, "item bigint, id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
           item_text_col: str = "text", batch_items: int = 5000, block_postings: int = 1 << 21) -> DataFrame:
    """For each item its ``k`` best documents: ``item_col, rank, id_col, score``.

    Documents that share no weighted term with an item are left out, so an item can have
    fewer than ``k``, and one with an empty or null text has none. Equal scores go to the
    smaller id, rows without an id last. Repeated documents are ranked each for itself,
    repeated items once. Empty tables give no rows; other columns are ignored.
    ``batch_items`` and ``block_postings`` bound what is held in memory at once.
    """
    spark = docs.sparkSession
    shared_root(spark)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = items.schema[item_col].dataType
    rows = items.select(F.col(item_col), F.col(item_text_col).cast("binary")).distinct().toLocalIterator()
    names = T.StructType([T.StructField("item", T.LongType()), T.StructField("name", kind)])
    kinds = {item_col: kind, "rank": T.IntegerType(), id_col: T.LongType(), "score": T.LongType()}
    out = spark.createDataFrame([], T.StructType([T.StructField(name, one) for name, one in kinds.items()]))
    while batch := list(itertools.islice(rows, batch_items)):
        found = _search_batch(docs, [None if text is None else bytes(text) for _, text in batch], k, block_postings)
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id")))
        found = found.withColumn("rank", place).where(F.col("rank") <= k)
        known = spark.createDataFrame([(number, name) for number, (name, _) in enumerate(batch)], names)
        out = out.unionByName(found.join(known, "item").select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
    return out
