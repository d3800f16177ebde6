"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.tables import written


def connected_components(edges: DataFrame, label: str) -> DataFrame:
    """(node, component) for every node with an edge in ``edges`` (a, b); a component is named by its smallest node.

    Every round links each node's larger neighbours, then its smaller ones, to its
    smallest neighbour, until all components are stars. Minima are combined before
    the shuffle and joined back, so a node with very many edges can be split. Each
    round is written to the shared folder, which also cuts the lineage.
    """
    links = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), label)
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("at"), F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "at")
        joined = larger.join(least, F.col("a") == F.col("at"))
        smaller = joined.select("a", F.col("low").alias("b")).union(joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = written(smaller.distinct(), label)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31)), F.countDistinct("a")).first()
        if now == state and now[0] == now[2] and links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        state = now
