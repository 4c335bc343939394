"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.sources.tables import work_dir


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    path = work_dir(links.sparkSession, "links")
    links.distinct().write.parquet(path)
    links = links.sparkSession.read.parquet(path)
    return links, tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); the component is its smallest node.

    Each round links every node's larger neighbours to its smallest one, then its smaller
    ones, until each component is a star around its smallest node. Rounds grow with the
    logarithm of a component's width. Every round is a written table.
    """
    ordered = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = _stored(ordered)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links, now = _stored(smaller.unionByName(least.select("a", F.col("least").alias("b"))))
        if now == before:
            break
        before = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
