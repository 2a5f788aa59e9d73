"""Profiling: shapes, null counts, numeric summaries and most frequent values.

Wide tables are profiled in one aggregation pass each: per-column aggregates
are computed side by side and only then unpivoted into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.stats import exact_quantiles, quantile_columns

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def q(name: str) -> Column:
    """A column by name, quoted so that names like ``like`` or ``7-Day`` work."""
    return F.col(f"`{name}`")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def shape(df: DataFrame) -> tuple[int, int]:
    """Row and top-level column counts."""
    return df.count(), len(df.columns)


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count and fraction per column, ranked most incomplete first (ties by position)."""
    cols = list(columns or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(q(c).isNull()).alias(f"_n{i}")
                                                       for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(i).alias("position"),
                                 F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])
    long = wide.select("_rows", F.explode(entries).alias("e")).select("_rows", "e.*")
    ranked = long.select(
        "column", "position", F.col("nulls").cast("bigint").alias("nulls"),
        F.try_divide(F.col("nulls").cast("double"), F.col("_rows").cast("double")).alias("null_fraction"))
    # One row per column of the input: ranking this bounded table needs no partitioning.
    by_nulls = Window.orderBy(F.desc("nulls"), F.asc("position"))
    return ranked.select("column", "nulls", "null_fraction", F.row_number().over(by_nulls).alias("rank"))


def unpivot_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long table (column, position, value) of the numeric ``columns`` as doubles."""
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(i).alias("position"),
                                 q(c).cast("double").alias("value")) for i, c in enumerate(columns)])
    return df.select(F.explode(entries).alias("e")).select("e.*")


DESCRIBE_QS = (0.25, 0.5, 0.75)


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per numeric column.

    Columns without values get null statistics.  No task holds a whole column.
    """
    cols = list(columns or numeric_columns(df))
    long = unpivot_numeric(df, cols)
    v = F.col("value")
    moments = long.groupBy("column", "position").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    quarts = exact_quantiles(long, "value", DESCRIBE_QS, keys=["column"])
    names = quantile_columns(DESCRIBE_QS)
    out = moments.join(quarts.drop("n"), "column", "left")
    return out.select(
        "column", "position", F.col("count").cast("bigint").alias("count"), "mean", "std", "min",
        F.col(names[0.25]).alias("q25"), F.col(names[0.5]).alias("median"), F.col(names[0.75]).alias("q75"), "max")


def top_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-null count, distinct values, the most frequent value and its count.

    Ties go to the smallest value in code-point order (Spark compares strings
    as UTF-8 bytes, which is code-point order).  Counting is one aggregation
    over (column, value); the pick per column is a ``min_by`` over the key
    (-count, value), so no window or sort spans a column.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), q(c).cast("string").alias("value"))
                                         for c in columns])).alias("e")).select("e.*")
    counts = long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))
    best = counts.groupBy("column").agg(
        F.sum("freq").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct("value", "freq"), F.struct(F.negative("freq"), F.col("value"))).alias("b"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, position int")
    out = names.join(best, "column", "left")
    return out.select("column", "position", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                      F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
                      F.col("b.value").alias("top"), F.col("b.freq").cast("bigint").alias("freq"))


def column_info(df: DataFrame) -> DataFrame:
    """Name, Spark type and non-null count of every column, in one aggregation pass."""
    fields = df.schema.fields
    wide = df.agg(*[F.count(q(f.name)).alias(f"_n{i}") for i, f in enumerate(fields)])
    entries = F.array(*[F.struct(F.lit(f.name).alias("column"), F.lit(i).alias("position"),
                                 F.lit(f.dataType.simpleString()).alias("type"),
                                 F.col(f"_n{i}").cast("bigint").alias("non_null")) for i, f in enumerate(fields)])
    return wide.select(F.explode(entries).alias("e")).select("e.*")
