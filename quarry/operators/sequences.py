"""Ordered-sequence operators that never sort a whole group in one task.

"Next row by key" and "running total by key" within a group are usually a
window partitioned by the group; when one group holds a large share of the
rows, that window runs in one task.  These versions split each group into at
most ``buckets`` equal-width ranges of the ordering key, work inside each
range with a window partitioned by (group, range), and connect the ranges
through a table of at most ``buckets`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def _with_range(df: DataFrame, group: str, key: str, buckets: int) -> DataFrame:
    """Adds ``_r``: the equal-width range of ``key`` within its group (0..buckets-1)."""
    bounds = df.groupBy(group).agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo") + F.lit(1)).cast("double") / F.lit(float(buckets))
    r = F.least(F.floor((F.col(key) - F.col("_lo")).cast("double") / width).cast("int"), F.lit(buckets - 1))
    return df.join(bounds, group).withColumn("_r", r).drop("_lo", "_hi")


def next_in_order(df: DataFrame, group: str, key: str, carry: Sequence[str], prefix: str = "next_",
                  buckets: int = BUCKETS) -> DataFrame:
    """Adds ``prefix + c`` for ``key`` and every ``carry`` column: the values of the next row by ``key``.

    The last row of a group gets nulls.  Keys are assumed unique within a
    group.
    """
    ranged = _with_range(df, group, key, buckets)
    within = Window.partitionBy(group, "_r").orderBy(key)
    cols = [key, *carry]
    local = ranged.withColumns({prefix + c: F.lead(c).over(within) for c in cols})
    firsts = ranged.groupBy(group, "_r").agg(F.min_by(F.struct(*cols), F.col(key)).alias("_first"))
    # At most `buckets` rows per group: the next non-empty range is a small window.
    after = Window.partitionBy(group).orderBy("_r")
    linked = firsts.select(group, "_r", F.lead("_first").over(after).alias("_after"))
    joined = local.join(linked, [group, "_r"])
    filled = joined.withColumns({prefix + c: F.when(F.col(prefix + key).isNull(), F.col("_after")[c])
                                 .otherwise(F.col(prefix + c)) for c in cols})
    return filled.drop("_r", "_after")


def running_total_before(df: DataFrame, group: str, key: str, value: str, out: str,
                         buckets: int = BUCKETS) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of the group with a smaller ``key`` (0 for the first)."""
    ranged = _with_range(df, group, key, buckets)
    within = Window.partitionBy(group, "_r").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0.0)))
    sums = ranged.groupBy(group, "_r").agg(F.sum(value).alias("_range_sum"))
    # At most `buckets` rows per group: the totals of earlier ranges are a small window.
    earlier = Window.partitionBy(group).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, "_r", F.coalesce(F.sum("_range_sum").over(earlier), F.lit(0.0)).alias("_before"))
    joined = local.join(offsets, [group, "_r"])
    return joined.withColumn(out, F.col("_before") + F.col("_local")).drop("_r", "_local", "_before")
