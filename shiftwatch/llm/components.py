"""Connected components of a link table, found with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import freeze


def connect(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b: long) but the roots; a root is its component's smallest node.

    Alternates two steps until nothing changes: every node hangs its larger neighbours on the
    smallest node it knows, then its smaller ones. Links never grow in number, and the rounds grow
    with the logarithm of the nodes. Links of a node with itself are ignored.
    """
    edges = freeze(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct())
    state = None
    while True:
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if summary == state or not summary[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = summary
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = freeze(small.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct())
