"""Totals along chains of rows that point at one another, however long the chains are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import run_dir


def chain_totals(links: DataFrame) -> DataFrame:
    """For each row, the number of rows on its chain (``length``) and the largest ``value`` among them (``most``).

    ``links`` has a unique ``id``, the ``next`` row's id (null, or an id of this table) and a ``value``.  A chain starts with
    the row itself, follows ``next`` and stops where there is none or where it would meet a row again.

    Pointer doubling: each round a row takes over the totals of the row it points at and points where that one pointed, so
    chains of n rows take about log2(n) rounds.  Every round is a join on unique ids, written to the shared folder.
    """
    folder = run_dir(links.sparkSession, "chains")
    open_ended, left = _follow(_start(links), f"{folder}/chains")
    if not left:
        return open_ended.select("id", "length", "most")
    # What still points somewhere runs into a circle.
    looping = links.join(open_ended.filter("next is not null").select("id"), "id", "left_semi")
    around = _start(looping)
    for turn in range(left.bit_length()):  # far enough to enter the circle and to go all the way round it
        around = _stored(_doubled(around), f"{folder}/circles/{turn}")
    inside = around.select(F.col("next").alias("id")).distinct()
    circles = around.join(inside, "id", "left_semi")
    sizes = circles.groupBy("least").agg(F.count("*").alias("length"))
    closed = circles.drop("length").join(sizes, "least").withColumn("next", F.lit(None).cast("long"))
    tails = _start(looping.join(inside, "id", "left_anti"))
    found, _ = _follow(tails.unionByName(closed), f"{folder}/tails")
    return open_ended.filter("next is null").unionByName(found).select("id", "length", "most")


def _start(links: DataFrame) -> DataFrame:
    return links.select("id", "next", F.lit(1).cast("long").alias("length"), F.col("value").alias("most"),
                        F.col("id").alias("least"))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _doubled(rows: DataFrame) -> DataFrame:
    """Every row that points at another takes over its totals and its pointer."""
    ahead = rows.select(F.col("id").alias("_id"), F.col("next").alias("_next"), F.col("length").alias("_length"),
                        F.col("most").alias("_most"), F.col("least").alias("_least"))
    moved = rows.filter("next is not null").join(ahead, F.col("next") == F.col("_id")).select(
        "id", F.col("_next").alias("next"), (F.col("length") + F.col("_length")).alias("length"),
        F.greatest("most", "_most").alias("most"), F.least("least", "_least").alias("least"))
    return moved.unionByName(rows.filter("next is null"))


def _follow(rows: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Double until no row points on, or until a round ends no chain; also the number of rows that still point on."""
    before, turn = None, 0
    while True:
        rows = _stored(rows, f"{folder}/{turn}")
        left = rows.filter("next is not null").count()
        if left in (0, before):
            return rows, left
        before, turn, rows = left, turn + 1, _doubled(rows)
