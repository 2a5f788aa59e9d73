"""Seeded, partitioning-independent splits, folds, orders and draws.

Every choice here is a function of a seed and the row's own content (or key),
never of partition layout or arrival order, so reruns and repartitioning give
the same assignment.  Dense 0-based orders are computed without a global
window: rows are hashed into buckets, each bucket is ordered on its own, and
bucket offsets come from a table of at most ``buckets`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_RESOLUTION = 1_000_000


def seeded_hash(seed: int, cols: Sequence[Column | str]) -> Column:
    """64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def unit_draw(seed: int, cols: Sequence[Column | str]) -> Column:
    """A number in [0, 1) fixed by the seed and the columns."""
    return F.pmod(seeded_hash(seed, cols), F.lit(SPLIT_RESOLUTION)).cast("double") / F.lit(float(SPLIT_RESOLUTION))


def split_label(seed: int, cols: Sequence[Column | str], held_out: float, held_label: str, kept_label: str) -> Column:
    """``held_label`` for about ``held_out`` of the rows, else ``kept_label``."""
    return F.when(unit_draw(seed, cols) < F.lit(held_out), F.lit(held_label)).otherwise(F.lit(kept_label))


def hash_index(df: DataFrame, seed: int, cols: Sequence[str], buckets: int = 1024, name: str = "index",
               copies: int = 10_000) -> DataFrame:
    """Add a dense 0-based order (a seeded shuffle) of the rows.

    Rows are ordered by a hash of seed and ``cols``, then by their content.
    Equal rows are counted first and numbered as runs of at most ``copies``,
    each with a hash of its own, so a row that fills much of the table is
    spread over the tasks.  Runs fall into ``buckets`` hash buckets, get their
    places inside each bucket by a window partitioned on the bucket, and are
    shifted by the rows of the smaller buckets (a table of at most ``buckets``
    rows).
    """
    runs = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows")).withColumn(
        "_run", F.explode(F.sequence(F.lit(0), F.floor((F.col("_rows") - 1) / copies))))
    h = seeded_hash(seed, cols)
    tagged = runs.withColumns({
        "_h": F.when(F.col("_run") == 0, h).otherwise(F.xxhash64(h, "_run")),
        "_size": F.least(F.col("_rows") - F.col("_run") * copies, F.lit(copies))}).withColumn("_bucket", F.pmod("_h", F.lit(buckets)))
    sizes = tagged.groupBy("_bucket").agg(F.sum("_size").alias("_in_bucket"))
    # At most `buckets` rows: the running total needs no partitioning.
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_in_bucket").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy("_h", *cols, *[c for c in df.columns if c not in cols], "_run")
    placed = tagged.withColumn("_end", F.sum("_size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    end = F.col("_offset") + F.col("_end")
    return placed.join(F.broadcast(offsets), "_bucket").select(
        *df.columns, F.explode(F.sequence(end - F.col("_size"), end - 1)).alias(name))


def assign_folds(df: DataFrame, seed: int, cols: Sequence[str], folds: int = 10, name: str = "fold") -> DataFrame:
    """Folds 1..``folds`` of near-equal size from the seeded order; none is empty when rows >= folds."""
    indexed = hash_index(df, seed, cols, name="_idx")
    return indexed.withColumn(name, (F.pmod(F.col("_idx"), F.lit(folds)) + 1).cast("int")).drop("_idx")


def seeded_top_k(df: DataFrame, group: str, k: int, seed: int, cols: Sequence[str]) -> DataFrame:
    """At most ``k`` rows per ``group``: the ``k`` smallest seeded hashes, whatever the partitioning.

    Only rows whose hash lies below a per-group threshold, sized to leave
    k + 10 sqrt(k) + 20 expected candidates, are ranked; the k smallest
    hashes of a group are always among them unless the group falls short,
    and a group that falls short is ranked again without a threshold.  So
    no task ranks more than about k rows of a group, and the result is exact.
    """
    h = seeded_hash(seed, [group, *cols])
    hashed = df.withColumn("_h", h)
    # (h + 2^63) / 2^64 maps the signed hash monotonically onto [0, 1).
    unit = (F.col("_h").cast("double") + F.lit(9.223372036854775808e18)) / F.lit(1.8446744073709552e19)
    sizes = hashed.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    margin = k + 10.0 * k ** 0.5 + 20.0
    keep = F.least(F.lit(1.0), F.lit(margin) / F.col("_n"))
    cand = hashed.join(sizes, group).filter(unit < keep)
    order = Window.partitionBy(group).orderBy("_h", *cols)
    ranked = cand.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") <= k)
    got = ranked.groupBy(group).agg(F.count(F.lit(1)).alias("_got")).join(sizes, group)
    short = [r[group] for r in got.filter(F.col("_got") < F.least(F.col("_n"), F.lit(k))).select(group).collect()]
    if short:
        redo = hashed.filter(F.col(group).isin(short)).withColumn("_rn", F.row_number().over(order)).filter(
            F.col("_rn") <= k)
        ranked = ranked.filter(~F.col(group).isin(short)).drop("_n").unionByName(redo)
    return ranked.drop("_rn", "_h", "_n")
