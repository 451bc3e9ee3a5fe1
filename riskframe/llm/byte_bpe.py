"""Byte-level BPE by a ranked vocabulary: texts to token ids and back.

A text is split by the vocabulary's pattern; each distinct piece is encoded once per Python
worker by folding ranked merges over its bytes: of all neighbouring parts whose join has a
rank, the lowest-ranked (leftmost of equals) is joined, until none is left. A text's ids are
the ids of its pieces in order. Decoding joins the bytes of each id.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are split before encoding, for vocabularies of this family.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CACHED_PIECES = 500_000


def merge_ranked(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece. The heap holds every join by rank; stale joins are skipped."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    ends = list(range(1, size + 1))  # where the part that starts here ends; 0 once it is joined
    starts = list(range(-1, size))  # where the part that ends here starts, by its end
    joins = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(joins)
    while joins:
        _, start, end = heapq.heappop(joins)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        if start:
            before = starts[start]
            if (rank := ranks.get(piece[before:end])) is not None:
                heapq.heappush(joins, (rank, before, end))
        if end < size:
            after = ends[end]
            if (rank := ranks.get(piece[start:after])) is not None:
                heapq.heappush(joins, (rank, start, after))
    out, start = [], 0
    while start < size:
        out.append(ranks[piece[start:ends[start]]])
        start = ends[start]
    return out


@lru_cache(maxsize=2)
def _loaded(definition: bytes, pattern: str):
    import regex

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines())}
    return ranks, {rank: token for token, rank in ranks.items()}, regex.compile(pattern), {}


class ByteBpe:
    """A ranked vocabulary file (``base64 rank`` lines) as column functions.

    The file is read once where the job is planned and travels with the job. Ids are kept as
    little-endian unsigned 32-bit integers in one binary. A null or empty text has no ids,
    and null ids stand for an empty text.
    """

    def __init__(self, path: str, pattern: str = SPLIT) -> None:
        with open(path, "rb") as file:
            self.definition = file.read()
        self.pattern = pattern

    def _encoded(self, texts: list[str | None]) -> list[bytes]:
        ranks, _, split, cache = _loaded(self.definition, self.pattern)
        out = []
        for i in range(0, len(texts), 500):
            if len(cache) > CACHED_PIECES:
                cache.clear()
            pieces = [split.findall(text) if text else [] for text in texts[i:i + 500]]
            for piece in set().union(*pieces).difference(cache):
                cache[piece] = array("I", merge_ranked(piece.encode(), ranks)).tobytes()
            out += [b"".join(map(cache.__getitem__, found)) for found in pieces]
        return out

    def _decoded(self, rows: list[bytes | None]) -> list[bytes]:
        tokens = _loaded(self.definition, self.pattern)[1]
        return [b"".join(map(tokens.__getitem__, array("I", row or b""))) for row in rows]

    def encode(self, text: Column) -> Column:
        """The ids of each text."""

        @F.arrow_udf("binary")
        def encoded(texts: pa.Array) -> pa.Array:
            return pa.array(self._encoded(texts.to_pylist()), pa.binary())

        return encoded(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """The UTF-8 bytes of each text from its ids."""

        @F.arrow_udf("binary")
        def decoded(rows: pa.Array) -> pa.Array:
            return pa.array(self._decoded(rows.to_pylist()), pa.binary())

        return decoded(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of ``ids`` and of the bytes ``decoded`` from them, in one pass by one worker."""

        @F.arrow_udf("ids binary, decoded binary")
        def both(texts: pa.Array) -> pa.Array:
            ids = self._encoded(texts.to_pylist())
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(self._decoded(ids), pa.binary())], ["ids", "decoded"])

        # Spark runs a deterministic function again for every use of its result.
        return both.asNondeterministic()(text.cast("string"))
