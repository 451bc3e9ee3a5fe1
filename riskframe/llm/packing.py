"""Hierarchical packing of tokenized documents into training sequences.

Documents are routed to context tiers (512, 1024, 2048 and 4096 tokens by default): each
sequence is opened by the longest document left, in the smallest tier that holds it, and
the room behind that document is filled with the longest shorter documents that fit. Only
the last gap of a sequence is closed by cutting a document, whose rest returns to its own
tier. Every sequence is therefore exactly as long as its tier and holds no padding.

Each task tokenizes and packs the rows of its own input partition, block by block, so no
token is shuffled and a lost task can be redone from its input alone. A partition's last
few tokens, fewer than the smallest tier, go into sequences of smaller powers of two.
"""

from __future__ import annotations

import heapq
import struct
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tokens import WordTokenizer

TIERS = (512, 1024, 2048, 4096)
PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, context int, step_group bigint"
)


class _Pool:
    """Pieces of documents by length; finds the longest piece within a limit in one step."""

    def __init__(self) -> None:
        self._by_length: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._lengths = 0  # bit n is set while a piece of n tokens is there
        self.tokens = 0

    def put(self, doc: int, start: int, length: int) -> None:
        self._by_length[length].append((doc, start))
        self._lengths |= 1 << length
        self.tokens += length

    def take(self, length: int) -> tuple[int, int]:
        found = self._by_length[length]
        piece = found.pop()
        if not found:
            self._lengths ^= 1 << length
        self.tokens -= length
        return piece

    def longest(self, limit: int) -> int:
        return max(0, (self._lengths & ((2 << limit) - 1)).bit_length() - 1)

    def shortest(self) -> int:
        return (self._lengths & -self._lengths).bit_length() - 1

    def pieces(self) -> Iterator[tuple[int, int, int]]:
        for length, found in self._by_length.items():
            for doc, start in found:
                yield doc, start, length


def pack_pool(pool: _Pool, tiers=TIERS, last: bool = True) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Yield ``(context, [(doc, start, length), ...])`` until the pool is used up.

    Without ``last``, packing stops when less than one window of the largest tier is left,
    so that the rest can be packed together with the next block.
    """
    while pool.tokens >= (1 if last else tiers[-1]):
        opener = pool.longest(tiers[-1])
        context = next(t for t in tiers if t >= opener)
        if context > pool.tokens:
            context = 1 << (pool.tokens.bit_length() - 1)
        room, sequence = context, []
        while room:
            length = pool.longest(room)
            if length:
                sequence.append((*pool.take(length), length))
            else:
                whole = pool.shortest()
                doc, start = pool.take(whole)
                pool.put(doc, start + room, whole - room)
                sequence.append((doc, start, room))
                length = room
            room -= length
        yield context, sequence


def balanced_groups(contexts: list[int], step_tokens: int) -> list[int]:
    """A step group for each sequence, so that all groups hold nearly the same tokens.

    Sequences are dealt from the longest to the group with the fewest tokens so far.
    """
    groups = [(0, g) for g in range(max(1, round(sum(contexts) / step_tokens)))]
    out = [0] * len(contexts)
    for i in sorted(range(len(contexts)), key=lambda i: -contexts[i]):
        tokens, group = groups[0]
        out[i] = group
        heapq.heapreplace(groups, (tokens + contexts[i], group))
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   tiers=TIERS, end_id: int = 2, step_tokens: int = 1 << 18,
                   block_tokens: int = 1 << 23) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and pack all tokens.

    One row per piece of a document: where it starts in the document's ids, its ``ids`` as
    little-endian unsigned 32-bit integers, and its place in a sequence of ``context``
    tokens. Sequences of one ``step_group`` together hold about ``step_tokens``.

    A null or empty text is one ``end_id``; repeated rows are packed each for itself; a null
    id stays null; an empty table gives no rows; other columns are ignored. ``block_tokens``
    bounds what a task holds in memory, besides its longest document.
    """
    tokenizer = WordTokenizer(tokenizer_file)
    tiers = tuple(sorted(tiers))
    window = tiers[-1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 40
        end = struct.pack("<I", end_id)
        docs: list[tuple[int | None, bytes]] = []
        pool, made, groups = _Pool(), 0, 0

        def emit(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal docs, pool, made, groups
            packed = list(pack_pool(pool, tiers, last))
            if packed:
                steps = balanced_groups([context for context, _ in packed], step_tokens)
                rows = []
                for (context, sequence), step in zip(packed, steps):
                    offset = 0
                    for doc, start, length in sequence:
                        doc_id, ids = docs[doc]
                        rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)],
                                     len(ids) // 4, task + made, offset, context, task + groups + step))
                        offset += length
                    made += 1
                groups += max(steps) + 1
                for i in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*rows[i:i + 10_000]), kinds)], names
                    )
            rest, kept, docs_left, places = _Pool(), pool.pieces(), [], {}
            for doc, start, length in kept:
                if doc not in places:
                    places[doc] = len(docs_left)
                    docs_left.append(docs[doc])
                rest.put(places[doc], start, length)
            docs, pool = docs_left, rest

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for doc_id, tokens in zip(ids, tokenizer.encode(batch.column(1).to_pylist())):
                tokens += end
                docs.append((doc_id, tokens))
                length = len(tokens) // 4
                for start in range(0, length, window):
                    pool.put(len(docs) - 1, start, min(window, length - start))
                if pool.tokens >= block_tokens:
                    yield from emit(last=False)
        yield from emit(last=True)

    names = [field.split()[0] for field in PIECES.split(", ")]
    kinds = [{"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[field.split()[1]]
             for field in PIECES.split(", ")]
    source = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
    return source.mapInArrow(pack, PIECES)
