"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import look_up, save


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node, component.

    links has two long columns, a and b. Rounds of two steps turn every component into a star
    around its smallest node: first each node hands its larger neighbours the smallest node that it
    knows, then its smaller ones. Every round is a few joins and grouped minima, saved to shared
    storage, with nodes of many links looked up by broadcast; the number of rounds grows with the logarithm of the longest path. Null ends and loops
    are ignored, and a node without links has no row.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"), (F.col("a") == F.col("b")).alias("loop"))
    edges = save(spark, edges.where(~F.col("loop")).select("u", "v").distinct(), "links")
    mark = _mark(edges)
    while mark[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = save(spark, both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count("*").alias("n")), "nearest")
        edges = look_up(both.where("v > u"), nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        edges = save(spark, edges, "links")
        nearest = save(spark, edges.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")), "nearest")
        moved = look_up(edges, nearest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = save(spark, moved.union(nearest.select("u", "m")).distinct(), "links")
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _mark(edges: DataFrame) -> tuple[int, int]:
    """A count and checksum that stay the same once a round changes nothing."""
    checksum = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    row = edges.agg(F.count("*"), F.coalesce(checksum, F.lit(0))).first()
    return int(row[0]), int(row[1])
