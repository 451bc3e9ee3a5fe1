"""Comparing all members of a group with each other, in blocks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_blocks(members: DataFrame, key: str, member: str, rows: int) -> DataFrame:
    """Copy each member to blocks (column ``block``) so that any two members of a key meet.

    A key with up to ``rows`` members is one block. A larger one is split by a hash of the
    member into parts of about half as many, and each two parts are one block.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("_size")).where(F.col("_size") > rows)
    split = sizes.select(key, F.ceil(F.col("_size") * 2 / rows).cast("int").alias("_parts")).checkpoint()
    dealt = members.join(split, key, "left")
    parts = F.coalesce("_parts", F.lit(1))
    part = F.pmod(F.xxhash64(member), parts).cast("int")
    dealt = dealt.withColumns({"_parts": parts, "_part": part})
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    dealt = dealt.where("_parts = 1 or _part != _other")
    block = F.least("_part", "_other") * F.col("_parts").cast("bigint") + F.greatest("_part", "_other")
    return dealt.withColumn("block", block).drop("_parts", "_part", "_other")


class Forest:
    """Disjoint sets over positions 0..size-1, joined by whole arrays of pairs."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while ((above := self.root[self.root]) != self.root).any():
                self.root = above

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each position that is not a root, and its root."""
        member = np.nonzero(self.root != np.arange(len(self.root)))[0]
        return member, self.root[member]
