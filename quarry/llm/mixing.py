"""Mixing sources of documents to target weights, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import run_dir

_SEEDS = 32


def count_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source_size``, ``weight``): what the mix takes of each.

    Targets share ``share`` times all sizes by weight.  None is above ``most_repeats`` times its source's size; what a
    capped source leaves is shared again by weight among the others until none is above.  Only sums reach the driver.
    """
    cap = most_repeats * F.col("source_size")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0
    while True:
        full = cap <= level * F.col("weight")
        capped, weight = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (capped or 0.0)) / weight if weight else level
        if higher <= level:
            return sources.withColumn("target", F.least(cap, level * F.col("weight")).cast("double"))
        level = higher


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the distinct ``source`` values, in code point order and null last, the ``weights`` in turn.

    The table has one row per source, so one task can number it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def _chance(seed: Column | int, key: Column) -> Column:
    """A number from 0 to 1, spread evenly and fixed by ``key`` and ``seed``."""
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    return F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(2**53))


def _sizes_and_rates(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
                     most_repeats: float = 2.0, id_column: str = "doc_id", source_column: str = "source",
                     text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """The size of every document, and one row per source that says how often its documents are taken.

    Both are kept as narrow tables, so that texts are read once and Spark knows how small the second one is.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "mixing")
    (docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                 _key(id_column, text_column).alias("key"), count_words(F.col(text_column)).alias("size")).write.parquet(f"{folder}/sizes"))
    sizes = spark.read.parquet(f"{folder}/sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = (target_sizes(cycled_weights(sources, weights), share, most_repeats)
             .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
    rates = rates.withColumn("whole", F.floor("rate")).withColumn("fraction", F.col("rate") - F.col("whole"))
    totals = _by_source(sizes, rates).groupBy("source").agg(*[
        F.sum(F.when(_chance(seed, F.col("key")) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"s{seed}")
        for seed in range(_SEEDS)])
    offs = F.array(*[F.struct(F.abs(F.col(f"s{seed}") - F.col("fraction") * F.col("source_size")).alias("off"),
                              F.lit(seed).alias("seed")) for seed in range(_SEEDS)])
    (_by_source(rates, totals).withColumn("seed", F.array_min(offs)["seed"])
     .select("source", "source_size", "target", "whole", "fraction", "seed").write.parquet(f"{folder}/rates"))
    return sizes, spark.read.parquet(f"{folder}/rates")


def _key(id_column: str, text_column: str) -> Column:
    """What a document's chance depends on: its id, or its text if it has none."""
    return F.when(F.col(id_column).isNull(), F.xxhash64(text_column)).otherwise(F.xxhash64(id_column))


def _copies() -> Column:
    return F.col("whole") + (_chance(F.col("seed"), F.col("key")) < F.col("fraction")).cast("long")


def mix_sizes(docs: DataFrame, **options) -> DataFrame:
    """How often the mix takes each document so that every source comes near its target size in words.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of its source), ``copies`` and ``taken`` (words, repeats
    counted).  The rate of a source is its target over its size.  Each document is taken ``floor(rate)`` times, and once
    more if a number hashed from its id and a seed is below the rate's fraction.  Of 32 seeds, each source uses the one
    whose words come nearest its target, so that a few long documents cannot pull a small source off.

    ``options``: ``weights`` that sources take in turn (5, 2, 1), ``share`` of all sizes to take (1.5), ``most_repeats`` of
    a source (2), and ``id_column``, ``source_column`` and ``text_column``.  A null source is a source of its own; a null or
    empty text has size 0.  Documents that share an id share its fate; those without one go by their text.  Reruns agree, in whatever order rows come.
    """
    sizes, rates = _sizes_and_rates(docs, **options)
    return (_by_source(sizes, rates).withColumn("copies", _copies())
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select("doc_id", "size", "source_size", "target", "copies", "taken"))


def _by_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``source``, where null equals null; ``right`` has one row per source."""
    right = right.withColumnRenamed("source", "right_source")
    return left.join(right, left["source"].eqNullSafe(right["right_source"])).drop("right_source")


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
                    **options) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sizes`` takes it, with their columns unchanged."""
    _, rates = _sizes_and_rates(docs, id_column=id_column, source_column=source_column, text_column=text_column, **options)
    rows = docs.select(F.struct(*docs.columns).alias("row"), _key(id_column, text_column).alias("key"), F.col(source_column).alias("source"))
    return _by_source(rows, rates).select(F.inline(F.array_repeat("row", _copies().cast("int"))))
