from pyspark.sql import functions as F

from quarry.operators.sampling import assign_folds, hash_index, seeded_top_k


def test_hash_index_is_dense_and_stable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "key")
    a = {r["key"]: r["index"] for r in hash_index(df, 3, ["key"], buckets=16).collect()}
    b = {r["key"]: r["index"] for r in hash_index(df.repartition(11), 3, ["key"], buckets=16).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(5000))
    c = {r["key"]: r["index"] for r in hash_index(df, 4, ["key"], buckets=16).collect()}
    assert c != a


def test_folds_are_balanced_and_non_empty(spark):
    df = spark.range(0, 23).withColumnRenamed("id", "key")
    sizes = {r["fold"]: r["count"] for r in assign_folds(df, 1, ["key"], folds=10).groupBy("fold").count().collect()}
    assert sorted(sizes) == list(range(1, 11)) and max(sizes.values()) - min(sizes.values()) <= 1


def test_seeded_top_k_keeps_all_small_groups(spark):
    df = spark.range(0, 300).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    df = df.filter((F.col("g") != 2) | (F.col("v") < 20))
    out = seeded_top_k(df, "g", 50, 0, ["v"])
    sizes = {r["g"]: r["count"] for r in out.groupBy("g").count().collect()}
    assert sizes == {0: 50, 1: 50, 2: 6}
    assert sorted(out.collect()) == sorted(seeded_top_k(df.repartition(5), "g", 50, 0, ["v"]).collect())


def test_a_row_that_fills_the_table_is_numbered_by_many_tasks(spark):
    rows = spark.range(0, 60_000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"), F.lit("x").alias("other"))
    indexed = hash_index(rows, 3, ["key"], copies=100)
    assert sorted(r["index"] for r in indexed.collect()) == list(range(60_000))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # small partitions would be put together
    try:
        repeated = indexed.filter("key is null").groupBy(F.spark_partition_id()).count().toPandas()["count"]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert repeated.sum() == 20_000 and repeated.max() < 10_000
