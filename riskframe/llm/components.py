"""Connected components of a link table, by alternating star operations.

Each round points every node's larger neighbours at the smallest node it knows (large
star), then does the same among its smaller neighbours (small star). Links only ever get
shorter, so long chains close in a few rounds. Each round is a grouped minimum and a join,
written to the shared checkpoint folder; no component is gathered in one task. The minima
are written before they are joined, so that Spark can split the join at a node with very
many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.sources.workspace import shared_root


def _stars(links: DataFrame) -> DataFrame:
    """One large star and one small star over links from a larger node ``a`` to a smaller ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "b").checkpoint()
    large = links.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    ends = F.explode(F.array("a", "b")).alias("a")
    return large.join(least, "a").select(ends, F.col("least").alias("b")).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node; component is the smallest node it can reach.

    ``links`` has two columns of node ids of one type. Links with a null end and links of a
    node to itself are ignored; repeated links do no harm; without links there are no rows.
    """
    shared_root(links.sparkSession)
    links = links.toDF("x", "y").where("x != y")
    links = links.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().checkpoint()
    before, now = None, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    while now[0] and now != before:
        links = _stars(links).checkpoint()
        before, now = now, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.toDF("node", "component").unionByName(roots)
