"""Connected components of a graph given as an edge table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (two long columns ``a``, ``b``) with its component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Paths
    shrink to stars within a few passes. Minima are aggregated before they
    move, and joins with a much-linked node are ones that adaptive execution
    can split. Returns ``node``, ``root``; nodes without an edge are absent.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v")
    links, seen = cut_lineage(links.distinct()), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("v"))
        other = larger.join(least.withColumnRenamed("v", "m"), "u").where("v > m")
        links = cut_lineage(other.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
        seen = state
