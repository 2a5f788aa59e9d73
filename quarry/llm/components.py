"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that the links ``a``, ``b`` (both long) name: ``id`` and the smallest id it reaches.

    Alternates two steps until the links stop changing: each node hands its larger neighbours, then its smaller ones,
    to the smallest node it knows.  Every step is a grouped minimum joined back to the links, so a node with very many
    links is summed before the shuffle and its part of the join can be split.  Each round is written to the shared
    folder: a lost executor costs at most one round.  Links with a null end, and of a node with itself, are ignored.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "components")
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, rounds = None, 0
    while True:
        path = f"{folder}/{rounds}"
        links.write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before, rounds = now, rounds + 1
        both = links.union(links.select("b", "a")).toDF("node", "other")
        larger = (_with_least(both).filter("other > node")
                  .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        smaller = _with_least(larger)
        links = (smaller.select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("other").alias("node"), "least")))
                                .alias("x")).select(F.col("x.node").alias("a"), F.col("x.least").alias("b"))
                 .filter("a <> b").distinct())


def _with_least(pairs: DataFrame) -> DataFrame:
    """Each (node, other) with the smallest other of its node."""
    return pairs.join(pairs.groupBy("node").agg(F.min("other").alias("least")), "node")
