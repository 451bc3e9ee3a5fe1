"""Near-duplicate documents by SimHash, with pigeonring filtering of fingerprint pairs.

A fingerprint has 64 bits: bit b is set if it is set in over half of the hashes of the
text's word shingles, repeats included. Fingerprints link if they differ in few bits.

Candidates come from a ring of segments. If two fingerprints differ in at most d bits over
m segments, then from some segment on, every chain of l consecutive segments differs in at
most l * d / m bits (the pigeonring principle). With m = d + 1 the first segment of that
chain is equal, the second differs in at most one bit, and the second and third together in
at most two. So either the second is equal too, or one half of it and one half of the third
are. The equal parts are the key under which fingerprints meet: about 25 bits for a distance
of 4, so that few others share it in a table of billions. Longer chains are checked there,
before all 64 bits are compared.

Equal fingerprints count once. Only the links that join the parts of a bucket leave its
task, and a bucket with many fingerprints is compared in blocks by many tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.blocks import Forest, deal_blocks
from riskframe.llm.components import connected_components
from riskframe.sources.workspace import shared_root

BITS = 64
KEYS_A_SEGMENT = 5


def text_fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """Lower-cases A-Z, splits at ASCII white space and sums the bits of all shingle hashes."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    shingle = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - shingle + 1].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1:].tolist())),
                         np.uint64, len(starts))
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i:i + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The fingerprint as a signed bigint; 0 for a null text or one without words."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([text_fingerprint(text, shingle) for text in texts.to_pylist()], np.uint64)
        return pa.array(found.view(np.int64))

    return fingerprints(text.cast("binary"))


def segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each of ``distance + 1`` segments that cover all bits."""
    cuts = [BITS * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def chain_keys(value: Column, distance: int) -> Column:
    """An array of keys, of which two fingerprints within ``distance`` share at least one."""

    def bits(first: int, width: int) -> Column:
        return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))

    def halves(first: int, width: int) -> list[tuple[int, int]]:
        return [(first, width // 2), (first + width // 2, width - width // 2)]

    ring, keys = segments(distance), []
    for i, (first, width) in enumerate(ring):
        second, third = (halves(*ring[(i + step) % len(ring)]) for step in (1, 2))
        for parts in [second, *itertools.product(second, third)]:
            key = bits(first, width)
            for part in parts:
                key = F.shiftleft(key, part[1]).bitwiseOR(bits(*part))
            keys.append(F.shiftleft(key, 8).bitwiseOR(F.lit(len(keys))))
    return F.array(*keys)


def chain_masks(distance: int) -> np.ndarray:
    """For each chain length (less one) and first segment, the bits that the chain covers."""
    ring = [((1 << width) - 1) << first for first, width in segments(distance)]
    return np.array([[sum(ring[(i + k) % len(ring)] for k in range(length)) for i in range(len(ring))]
                     for length in range(1, len(ring) + 1)], np.uint64)


def link_runs(keys: np.ndarray, blocks: np.ndarray, values: np.ndarray,
              distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``a, b`` of links that connect all near fingerprints of each run of equal keys and blocks.

    Fingerprints are compared with those 1, 2, ... places on in their run. A pair is dropped
    at the first chain from its equal segment on that exceeds its budget.
    """
    masks, forest = chain_masks(distance), Forest(len(keys))
    start = (keys & 255) // KEYS_A_SEGMENT
    at, step = np.arange(len(keys)), 0
    while len(at):
        step += 1
        at = at[at + step < len(keys)]
        at = at[(keys[at] == keys[at + step]) & (blocks[at] == blocks[at + step])]
        near, differ = at, values[at] ^ values[at + step]
        for length, mask in enumerate(masks, 1):
            kept = np.bitwise_count(differ & mask[start[near]]) <= length * distance // len(masks)
            near, differ = near[kept], differ[kept]
        forest.join(near, near + step)
    return forest.links()


def fingerprint_links(prints: DataFrame, distance: int = 4, block_rows: int = 1024) -> DataFrame:
    """``a, b``: ids whose links connect all fingerprints within ``distance`` of each other,
    directly or over other links. ``prints`` has one ``id`` for each ``fingerprint``."""
    keyed = prints.withColumn("key", F.explode(chain_keys(F.col("fingerprint"), distance)))
    dealt = deal_blocks(keyed, "key", "fingerprint", block_rows).repartition("key", "block")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((4, 0), np.int64)  # the last run so far, which may go on in the next batch
        for batch in itertools.chain(batches, [None]):
            if batch is None:
                ready = rest
            else:
                rows = np.hstack([rest, np.stack([column.to_numpy() for column in batch.columns])])
                last = (rows[2:] == rows[2:, -1:]).all(axis=0).argmax() if rows.size else 0
                ready, rest = rows[:, :last], rows[:, last:]
            ids, values, keys, blocks = ready
            a, b = link_runs(keys, blocks, values.view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return dealt.sortWithinPartitions("key", "block").select("id", "fingerprint", "key", "block").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` (smallest id of the group) of each row.

    Texts that are null or hold no words have fingerprint zero and link like any other.
    Repeated rows come back as often as they are there. A row with a null id joins the group
    of its fingerprint, and has a null group if no other row has that fingerprint. An empty
    table gives no rows; other columns are ignored.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"),
                       fingerprint(F.col(text_col), shingle).alias("fingerprint")).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("id"))
    groups = connected_components(fingerprint_links(prints.where("id is not null"), distance))
    # Written first, so that Spark can split the join at a fingerprint with very many rows.
    classes = prints.join(groups, prints.id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")).checkpoint()
    return rows.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
