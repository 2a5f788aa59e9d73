"""Exploratory statistics: quantiles, shares, histograms, correlation, density.

All operators return small result tables and keep the heavy work in Spark
aggregations with map-side partial aggregation.  Exact quantiles count equal
values first and never hold a whole group in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import run_dir

BROADCAST_GROUPS = 100_000
SERIES_TERMS = 24  # of the density's power series: its relative error stays below 1e-12 up to 20 bandwidths from a value


def _q_name(q: float) -> str:
    return "q" + format(q, ".6f").replace(".", "_").rstrip("0")


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], keys: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``keys`` group.

    The result has the keys, ``n`` (non-null values) and one column per q
    named by ``_q_name`` (use ``quantile_columns`` to map them).  For n values
    sorted x[0..n-1] and h = q (n - 1), the quantile is
    x[floor h] + (h - floor h) (x[floor h + 1] - x[floor h]).  Groups without
    values, null keys among them, have null quantiles.

    Equal values are counted first, so ties cost one row.  The counts are cut
    into ranges of about equally many distinct values and stored; totals per
    range tell which ranges hold the wanted ranks, and only these are sorted.
    """
    keys = list(keys)
    names = {k: f"_k{i}" for i, k in enumerate(keys)}
    counted = df.groupBy(*[F.col(f"`{k}`").alias(names[k]) for k in keys], F.col(f"`{value}`").alias("_v")).agg(
        F.count(F.col(f"`{value}`")).alias("_c"))
    folder = run_dir(df.sparkSession, "quantiles")
    counted.repartitionByRange(*names.values(), "_v").withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    counted = df.sparkSession.read.parquet(folder)

    group = list(names.values())
    totals = counted.groupBy(*group, "_range").agg(F.sum("_c").alias("_total"))
    whole = Window.partitionBy(*group)
    totals = totals.select(*group, "_range", "_total", F.sum("_total").over(whole).alias("n"),
                           (F.sum("_total").over(whole.orderBy("_range")) - F.col("_total")).alias("_before"))
    lower = [F.floor(F.lit(float(q)) * (F.col("n") - 1)) for q in qs]
    reached = F.lit(False)
    for k in lower:
        reached = reached | ((k + 1 >= F.col("_before")) & (k < F.col("_before") + F.col("_total")))
    wanted = totals.filter(reached | (F.col("n") == 0)).select(
        *[F.col(g).alias(f"{g}_") for g in group], F.col("_range").alias("_range_"), "n", "_before")
    same = F.col("_range") == F.col("_range_")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"{g}_"))
    ends = F.col("_before") + F.sum("_c").over(Window.partitionBy(*group, "_range").orderBy("_v"))
    placed = counted.join(wanted, same).select(*group, "n", "_v", (ends - F.col("_c")).alias("_from"), ends.alias("_to"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_from") <= rank) & (rank < F.col("_to")), F.col("_v")))

    picked = placed.groupBy(*group).agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"),
        *[at(k).alias(f"_a{i}") for i, k in enumerate(lower)], *[at(k + 1).alias(f"_b{i}") for i, k in enumerate(lower)])
    outs = []
    for i, q in enumerate(qs):
        part = F.lit(float(q)) * (F.col("n") - 1) - lower[i]
        low, high = F.col(f"_a{i}"), F.col(f"_b{i}")
        outs.append(F.when(part > 0, low + part * (high - low)).otherwise(low).cast("double").alias(_q_name(q)))
    return picked.select(*[F.col(names[k]).alias(k) for k in keys], "n", *outs)


def quantile_columns(qs: Sequence[float]) -> dict[float, str]:
    return {q: _q_name(q) for q in qs}


def exact_quantile_value(df: DataFrame, value: str, q: float) -> DataFrame:
    """One-row table with ``n`` and the exact interpolated ``quantile`` of ``value``."""
    out = exact_quantiles(df, value, [q])
    return out.select("n", F.col(_q_name(q)).alias("quantile"))


def level_distance(df: DataFrame, keys: Sequence[str], value: str, side: str) -> DataFrame:
    """How differently the rows with ``side`` true and false are spread over the levels of ``value``, per ``keys`` group.

    ``distance`` is half the sum of the absolute differences between their shares: 0 if alike, 1 if no level is shared.  A
    null is a level.  It is null if one side has no rows.
    """
    counts = _both_sides(df, [*keys, value], side)
    totals = counts.groupBy(*keys).agg(F.sum("_a").alias("_all_a"), F.sum("_b").alias("_all_b"))
    gap = F.abs(F.try_divide("_a", "_all_a") - F.try_divide("_b", "_all_b"))
    return counts.join(F.broadcast(totals), list(keys)).groupBy(*keys).agg((F.sum(gap) / 2).alias("distance"))


def cumulative_distance(df: DataFrame, keys: Sequence[str], value: str, side: str) -> DataFrame:
    """Largest difference between the shares of both sides' values at or below any value, per ``keys`` group.

    ``side`` and nulls as in ``level_distance``; rows with a null ``value`` don't count.  Values are counted, cut into ranges
    of about equally many distinct ones and stored.  Each range is sorted by itself and starts from the totals of the lower
    ones, so no task sorts all values of a group.
    """
    keys = list(keys)
    folder = run_dir(df.sparkSession, "cumulative_distance")
    counts = _both_sides(df.filter(F.col(value).isNotNull()), [*keys, value], side)
    counts.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    counts = df.sparkSession.read.parquet(folder)
    group, lower = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_a").alias("_in_a"), F.sum("_b").alias("_in_b")).select(
        *keys, "_range", *[F.sum(f"_in_{s}").over(group).alias(f"_all_{s}") for s in "ab"],
        *[F.coalesce(F.sum(f"_in_{s}").over(lower), F.lit(0)).alias(f"_before_{s}") for s in "ab"])
    rising = Window.partitionBy(*keys, "_range").orderBy(value)
    share = [F.try_divide(F.col(f"_before_{s}") + F.col(f"_up_to_{s}"), F.col(f"_all_{s}")) for s in "ab"]
    placed = counts.withColumns({f"_up_to_{s}": F.sum(f"_{s}").over(rising) for s in "ab"})
    return placed.join(ranges, [*keys, "_range"]).groupBy(*keys).agg(F.max(F.abs(share[0] - share[1])).alias("distance"))


def _both_sides(df: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count_if(F.col(side)).alias("_a"), F.count_if(~F.col(side)).alias("_b"))


def shares(df: DataFrame, keys: Sequence[str], within: Sequence[str] = (), count_name: str = "rows",
           share_name: str = "share") -> DataFrame:
    """Row counts per ``keys`` and their percentage of the rows of each ``within`` group.

    Counts are aggregated first; the totals are a second small aggregate
    joined on ``within`` (or a single literal when there is no grouping).
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    if within:
        totals = counts.groupBy(*within).agg(F.sum(count_name).alias("_total"))
        joined = counts.join(totals, list(within))
        return joined.withColumn(share_name, F.lit(100.0) * F.col(count_name) / F.col("_total")).drop("_total")
    total = counts.agg(F.sum(count_name)).first()[0] or 0
    return counts.withColumn(share_name, F.lit(100.0) * F.col(count_name) / F.lit(float(total)))


def fixed_width_bins(value: Column, width: float) -> Column:
    """Start of the fixed-width bin holding ``value``: floor(value / width) * width."""
    return (F.floor(value / F.lit(width)) * F.lit(width)).cast("double")


def equal_width_histogram(df: DataFrame, value: str, keys: Sequence[str], bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins per group, from its minimum to its maximum, empty bins included.

    Bins are closed below and open above except the last, which is closed.  A
    group whose minimum equals its maximum puts every value in bin 1.  Equal
    values are counted before they meet their group's range, so a large group
    costs a row per distinct value.
    """
    keys = list(keys)
    v = F.col(value)
    counts = df.filter(v.isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranges = counts.groupBy(*keys).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw_bin = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((v - F.col("_lo")) / width).cast("int") + 1, F.lit(bins)))
    counted = counts.join(ranges, keys).groupBy(*keys, raw_bin.alias("bin")).agg(F.sum("_c").alias("texts"))
    grid = ranges.select(*keys, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))

    def edge(b: Column) -> Column:
        return F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (b - 1) / F.lit(float(bins))

    out = grid.join(counted, keys + ["bin"], "left").select(
        *keys, "bin", edge(F.col("bin")).alias("bin_low"), edge(F.col("bin") + 1).alias("bin_high"),
        F.coalesce(F.col("texts"), F.lit(0)).cast("bigint").alias("texts"))
    return out


def _pair_moments(columns: Sequence[str], shift: Sequence[float]):
    """Per-partition pairwise moment matrices, as one row per partition.

    For columns a and b over the rows where both are present: count,
    sum of shifted a, sum of squared shifted a, sum of products, min and
    max of a, and the same of b.  Matrices are flattened row-major (index a * p + b).
    """
    import numpy as np

    p = len(columns)
    centre = np.asarray(shift, dtype=float)

    def partial(batches):
        n = np.zeros((p, p))
        s1 = np.zeros((p, p))
        s2 = np.zeros((p, p))
        sab = np.zeros((p, p))
        lo = np.full((p, p), np.inf)
        hi = np.full((p, p), -np.inf)
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(x)
            m = present.astype(float)
            z = np.where(present, x - centre, 0.0)
            n += m.T @ m
            s1 += z.T @ m
            s2 += (z * z).T @ m
            sab += z.T @ z
            for b in range(p):
                rows = present[:, b]
                if rows.any():
                    xb = x[rows]
                    lo[:, b] = np.minimum(lo[:, b], np.where(present[rows], xb, np.inf).min(axis=0))
                    hi[:, b] = np.maximum(hi[:, b], np.where(present[rows], xb, -np.inf).max(axis=0))
        import pandas as pd
        yield pd.DataFrame({"n": [n.ravel()], "s1": [s1.ravel()], "s2": [s2.ravel()], "sab": [sab.ravel()],
                            "lo": [lo.ravel()], "hi": [hi.ravel()], "t1": [s1.T.ravel()], "t2": [s2.T.ravel()],
                            "tlo": [lo.T.ravel()], "thi": [hi.T.ravel()]})

    return partial


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns``, over rows where both are present.

    Each partition reduces its rows to p x p moment matrices with NumPy
    (counts, shifted sums, squares, cross products, min and max); Spark sums
    them cell by cell, so the work is one scan and a p^2-row aggregation.
    Values are shifted by the column means first, which keeps the sums well
    conditioned.  r is null below two rows or when either column is constant
    over the pair's rows.
    """
    cols = list(columns)
    p = len(cols)
    data = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    means = data.agg(*[F.avg(f"c{i}").alias(f"c{i}") for i in range(p)]).first()
    shift = [float(means[i]) if means[i] is not None else 0.0 for i in range(p)]
    moments = ("n", "s1", "s2", "sab", "lo", "hi", "t1", "t2", "tlo", "thi")
    partials = data.mapInPandas(_pair_moments(cols, shift), ", ".join(f"{m} array<double>" for m in moments))
    cells = partials.select(F.posexplode(F.arrays_zip(*moments)).alias("pos", "m"))
    combine = {"lo": F.min, "tlo": F.min, "hi": F.max, "thi": F.max}
    summed = cells.groupBy("pos").agg(*[combine.get(m, F.sum)(f"m.{m}").alias(m) for m in moments])
    j = summed.withColumns({"a": F.floor(F.col("pos") / p).cast("int"), "b": (F.col("pos") % p).cast("int")})
    n = F.col("n")
    cov = F.col("sab") - F.col("s1") * F.col("t1") / n
    va = F.col("s2") - F.col("s1") * F.col("s1") / n
    vb = F.col("t2") - F.col("t1") * F.col("t1") / n
    varying = (F.col("hi") > F.col("lo")) & (F.col("thi") > F.col("tlo"))
    r = F.when((n >= 2) & varying & (va > 0) & (vb > 0),
               F.least(F.greatest(cov / F.sqrt(va * vb), F.lit(-1.0)), F.lit(1.0)))
    names = F.array(*[F.lit(c) for c in cols])
    return j.select(F.get(names, F.col("a")).alias("column_a"), F.get(names, F.col("b")).alias("column_b"),
                    n.cast("bigint").alias("rows"), r.alias("r"))


def gaussian_density(df: DataFrame, value: str, key: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per ``key`` group on a shared grid of ``points``.

    Bandwidth h = s * n^(-1/5) (s the sample deviation).  The grid spans the
    smallest to the largest value over all groups.  Groups with s = 0 or fewer
    than two values give no rows.

    Values are summed up in cells a quarter of h wide.  With u and t the
    distances of a value and a grid point from the cell's centre, in units of
    h * sqrt(2), the kernel is exp(-t^2) * exp(-u^2) * exp(2 t u).  The last
    factor's power series needs only the cell's sums of exp(-u^2) * u^k, so no
    value is copied to the grid's points.  Values are stored first, as they may
    be costly to work out and are needed for the bandwidths too.
    """
    folder = run_dir(df.sparkSession, "density")
    df.select(key, F.col(value).cast("double").alias("_v")).write.parquet(folder)
    vals = df.sparkSession.read.parquet(folder).filter("_v is not null")
    groups = vals.groupBy(key).agg(F.count("_v").alias("_n"), F.stddev_samp("_v").alias("_s"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    lo, hi, found = groups.agg(F.min("_lo"), F.max("_hi"), F.count(F.lit(1))).first()
    if not found:
        return vals.select(key, F.lit(0).alias("point"), F.lit(0.0).alias("x"), F.lit(0.0).alias("density")).limit(0)
    groups = groups.filter((F.col("_n") >= 2) & (F.col("_s") > 0)).select(
        key, "_n", (F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).alias("_h"))
    if found <= BROADCAST_GROUPS:
        groups = F.broadcast(groups)

    width, unit = F.col("_h") / 4, F.col("_h") * math.sqrt(2)
    centre = F.lit(lo) + (F.col("_cell") + 0.5) * width
    placed = vals.join(groups, key).withColumn("_cell", F.floor((F.col("_v") - lo) / width)).select(
        key, "_n", "_h", "_cell", ((F.col("_v") - centre) / unit).alias("_u"))
    cells = placed.groupBy(key, "_n", "_h", "_cell").agg(
        *[F.sum(F.exp(-F.col("_u") * F.col("_u")) * F.pow("_u", F.lit(float(k)))).alias(f"_m{k}") for k in range(SERIES_TERMS)])

    x = F.lit(lo) + F.col("point").cast("double") * F.lit((hi - lo) / float(points - 1))
    near = cells.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn("_t", (x - centre) / unit)
    series = F.lit(0.0)
    for k in reversed(range(SERIES_TERMS)):
        series = series * 2 * F.col("_t") + F.col(f"_m{k}") / float(math.factorial(k))
    # exp(-t^2) is zero in double precision from 28 on.
    kernel = F.when(F.abs("_t") < 28, F.exp(-F.col("_t") * F.col("_t")) * series).otherwise(0.0)
    return near.groupBy(key, "point", "_n", "_h").agg(F.sum(kernel).alias("_k")).select(
        key, "point", x.alias("x"), (F.col("_k") / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))).alias("density"))
