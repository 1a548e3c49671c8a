"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import fresh_path


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to its smallest neighbour: the larger ones, or itself and the smaller ones."""
    if large:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
    linked = edges.join(least, "a")
    if large:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``edges`` (a, b) but the roots.

    Nodes are longs. Each step links nodes to smaller ones and is written to the shared folder; steps end
    when nothing changes, after a number that grows with the logarithm of the longest path.
    """
    spark = edges.sparkSession
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        path = fresh_path(spark, "components")
        _star(_star(edges, True), False).write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(mark).first()[0]
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
