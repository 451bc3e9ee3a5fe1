"""All pairs of embeddings above a cosine threshold, by PCA-ordered tiled comparison.

Vectors are rotated to their principal axes, so that the leading dimensions carry most of
each product. They are sorted into tiles along the first axis, and two tiles are compared
only if they lie close enough there for any pair to reach the threshold. Within a pair of
tiles, products are summed over the leading dimensions first; the rest of a product is at
most the product of the two suffix norms, and a pair is dropped as soon as its sum plus
that bound is below the threshold. The pairs left get their full product.

Equal vectors count as one with a weight. Of the links only their number per vector and the
few that join the parts of a tile pair leave a task, so a dense cluster is no burden. The
number of tile pairs grows with the square of the table where the first axis does not
separate it: that is the price of an exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.blocks import Forest
from riskframe.llm.components import connected_components
from riskframe.sources.workspace import shared_root

SLACK = 1e-5  # for rounding in the first, single-precision bound


def unit_rows(column: pa.Array) -> np.ndarray:
    """The vectors as rows of length one; the largest component goes first, so nothing overflows."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(members: DataFrame, dims: int) -> np.ndarray:
    """Axes by falling share of the squared length, from a sum over all vectors."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            rows = unit_rows(batch["v"])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims)), pa.array(list(total))], ["i", "row"])

    parts = members.select("v").mapInArrow(moments, "i bigint, row array<double>")
    sums = parts.select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).collect()
    total = np.zeros((dims, dims))
    for i, j, x in sums:
        total[i, j] = x
    return np.linalg.eigh(total)[1][:, ::-1]


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs whose product is at least ``threshold``, for rows of length one."""
    dims = left.shape[1]
    first, *later = sorted({max(1, dims // 4), max(1, dims // 2), dims})
    # One more column holds the suffix norms: each product is then the sum so far plus its bound.
    lead = [np.column_stack([side[:, :first], np.linalg.norm(side[:, first:], axis=1)]).astype(np.float32) for side in (left, right)]
    a, b = np.nonzero(lead[0] @ lead[1].T >= threshold - SLACK)
    for end in later or [dims]:
        part = np.einsum("ij,ij->i", left[a, :end], right[b, :end])
        if end < dims:
            part += np.linalg.norm(left[a, end:], axis=1) * np.linalg.norm(right[b, end:], axis=1) + SLACK
        kept = part >= threshold
        a, b = a[kept], b[kept]
    return a, b


def tile_partners(edges: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """For each tile between ``edges`` the first and last tile with values within ``reach``."""
    low, high = np.concatenate(([-np.inf], edges)), np.concatenate((edges, [np.inf]))
    return np.searchsorted(high, low - reach), np.searchsorted(low, high + reach, side="right") - 1


def tile_links(members: DataFrame, axes: np.ndarray, edges: np.ndarray, threshold: float) -> DataFrame:
    """``id, n, root``: links of a vector within one pair of tiles, and the part it belongs to there."""
    first, last = tile_partners(edges, float(np.sqrt(2 - 2 * threshold)) + SLACK)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit_rows(batch["v"]) @ axes
            # Edges repeat where many vectors share a value; these are dealt to all tiles that end there.
            tile, most = (np.searchsorted(edges, rows[:, 0], side) for side in ("left", "right"))
            tile += batch["id"].to_numpy() % (most - tile + 1)
            for other in range(len(edges) + 1):
                at = np.nonzero((first[tile] <= other) & (other <= last[tile]))[0]
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.minimum(tile[at], other)), pa.array(np.maximum(tile[at], other)), pa.array(tile[at]),
                         batch["id"].take(pa.array(at)), batch["copies"].take(pa.array(at)), pa.array(list(rows[at]))],
                        ["low", "high", "tile", "id", "copies", "v"])

    def compare(table: pa.Table) -> pa.Table:
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        table = table.sort_by("tile")
        rows, ids, copies = (table[name].combine_chunks() for name in ("v", "id", "copies"))
        rows = rows.flatten().to_numpy().reshape(len(rows), -1)
        ids, copies = ids.to_numpy(), copies.to_numpy()
        split = 0 if low == high else int(np.searchsorted(table["tile"].to_numpy(), high))
        forest, found = Forest(len(rows)), np.zeros(len(rows), np.int64)
        for start in range(0, split or len(rows), 512):
            end = min(start + 512, split or len(rows))
            a, b = close_pairs(rows[start:end], rows[split or start:], threshold)
            a, b = a + start, b + (split or start)
            a, b = a[a < b], b[a < b]
            np.add.at(found, a, copies[b])
            np.add.at(found, b, copies[a])
            forest.join(a, b)
        linked = found > 0
        return pa.table({"id": ids[linked], "n": found[linked], "root": ids[forest.root[linked]]})

    dealt = members.mapInArrow(deal, "low bigint, high bigint, tile bigint, id bigint, copies bigint, v array<double>")
    return dealt.groupBy("low", "high").applyInArrow(compare, "id bigint, n bigint, root bigint")


def leading_edges(members: DataFrame, axes: np.ndarray, tiles: int) -> np.ndarray:
    """Values on the first axis that cut the vectors into tiles of about equal size."""

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(unit_rows(batch["v"]) @ axes[:, 0])], ["x"])

    if tiles < 2:
        return np.empty(0)
    cuts = F.percentile_approx("x", [i / tiles for i in range(1, tiles)], 100 * tiles)
    return np.array(members.select("v").mapInArrow(leading, "x double").agg(cuts).first()[0])


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95,
                 tile_bytes: int = 16 << 20, least_tiles: int = 8) -> DataFrame:
    """``id_col``, ``n_links`` (other vectors with a cosine of at least ``threshold``) and
    ``component_id`` (smallest id reachable over links) of each row.

    A vector links with nothing if it is null or zero, holds null or non-finite components,
    or has a null id. Only vectors of equal length are compared. Repeated rows count as
    vectors of their own. An empty table gives no rows; other columns are ignored.

    A task holds two tiles of ``tile_bytes``. Each vector is copied once for every tile it may
    have links in, so larger tiles mean less to shuffle; ``least_tiles`` keeps tasks busy
    where the table is small.
    """
    shared_root(table.sparkSession)
    rows = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("v", F.when(sound & F.col("id").isNotNull(), F.col("v")))
    # Two hashes of a vector stand for it in the join that brings results back to its copies.
    rows = rows.withColumns({"k1": F.xxhash64("v"), "k2": F.xxhash64(F.lit("second"), "v")})
    members = rows.where("v is not null").groupBy("k1", "k2").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v")).checkpoint()

    links = members.sparkSession.createDataFrame([], "id bigint, n bigint, root bigint")
    for dims, count in members.groupBy(F.size("v")).count().where("count > 1").collect():
        alike = members.where(F.size("v") == dims)
        axes = principal_axes(alike, dims)
        edges = leading_edges(alike, axes, min(count, max(least_tiles, -(-count * dims * 8 // tile_bytes))))
        links = links.union(tile_links(alike.select("id", "copies", "v"), axes, edges, threshold))
    links = links.checkpoint()
    groups = connected_components(links.select("id", "root"))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    classes = members.drop("v").join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "k1", "k2", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")).checkpoint()
    found = rows.select("id", *[F.when(F.col("v").isNotNull(), F.col(k)).alias(k) for k in ("k1", "k2")])
    return found.join(classes, ["k1", "k2"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
