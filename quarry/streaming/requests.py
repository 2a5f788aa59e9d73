"""Price requests as a stream: exactly-once pricing and hourly volumes.

Requests are read with Structured Streaming from the request table's files.
A retried request repeats its row exactly, and arrivals may be late by days,
so no watermark is used (it would drop late requests).  Duplicates are
removed by Spark's streaming ``dropDuplicates`` on request_id: the ids seen
so far live in the query's state store, partitioned by key across the
executors and saved with the checkpoint, so each micro-batch only probes its
own keys.  (For very large id sets use the RocksDB state store provider,
which ``quarry.session.build_session`` sets.)

Priced requests go to Spark's file sink, whose log names the files of each
finished micro-batch: a batch replayed after a failure counts once, so the sink
holds each request exactly once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml.registry import model_exists
from quarry.plans import pricing
from quarry.session import run_dir
from quarry.sources.tables import newest_version, next_version, table_path


def request_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files: int | None = None
                   ) -> DataFrame:
    """The request files of ``folder`` matching ``glob`` as a stream, oldest files first, retries removed."""
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.option("pathGlobFilter", glob).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder).dropDuplicates(["request_id"])


def request_files(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Folder and file pattern of the request table, which is one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, "price_requests"))
    whole = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    return (path.toString(), "*.parquet") if whole else (tables_dir, path.getName())


def run_request_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                       transform: Callable[[DataFrame], DataFrame], glob: str = "*.parquet",
                       max_files: int | None = None) -> None:
    """Process all available request files once, then stop; a rerun resumes from ``checkpoint``."""
    query = (transform(request_stream(spark, folder, glob, max_files)).writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)


def pricing_transform(spark: SparkSession, model_path: str) -> Callable[[DataFrame], DataFrame]:
    """Conform and price first arrivals with the saved model (loaded once, here)."""
    model, _, _ = pricing.load_model(spark, model_path)

    def price(batch: DataFrame) -> DataFrame:
        scored = model.transform(pricing.conform_requests(batch))
        return scored.select("request_id", "received_at", "valid",
                             F.when(F.col("valid"), F.col("prediction")).alias("prediction"))

    return price


def price_request_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Price requests continuously as they arrive; the final sink holds each request once.

    The stream reads the request table's files, prices each micro-batch with
    the saved price model and appends to a sink in the folder ``work`` (a new
    one by default), with its checkpoint beside it.  It processes everything
    available and stops; a later run with the same folder goes on from there.
    """
    path = pricing.model_path(spark, tables_dir)
    if not model_exists(spark, path):
        pricing.price_model_training(spark, tables_dir)
    work = work or run_dir(spark, "price_request_stream")
    folder, glob = request_files(spark, tables_dir)
    run_request_stream(spark, folder, f"{work}/sink", f"{work}/checkpoint", pricing_transform(spark, path), glob=glob)
    return read_sink(spark, f"{work}/sink")


def hourly_volume(requests: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Requests per sending hour and how many first arrived more than an hour after sending."""
    hour = F.date_trunc("hour", "sent_at")
    late = (F.unix_micros("received_at") - F.unix_micros("sent_at")) > F.lit(late_after_seconds * 1_000_000)
    return requests.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(late).alias("late_requests"))


def run_hourly_volume(spark: SparkSession, folder: str, table: str, checkpoint: str, glob: str = "*.parquet",
                      max_files: int | None = None) -> None:
    """Maintain the hourly volume table from the request stream; each batch writes a new, complete version of it.

    The aggregation state holds one row per hour, so it grows with the time
    span only; the state store restores it on restart, so nothing is counted
    twice.
    """
    counts = hourly_volume(request_stream(spark, folder, glob, max_files))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(next_version(batch.sparkSession, table))

    query = (counts.writeStream.outputMode("complete").foreachBatch(replace)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def request_volume_by_hour(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Requests per hour of sending time over the request stream, late arrivals included.

    The table and its checkpoint stand in the folder ``work``, a new one by default; a later run goes on from there.
    """
    work = work or run_dir(spark, "request_volume_by_hour")
    folder, glob = request_files(spark, tables_dir)
    run_hourly_volume(spark, folder, f"{work}/hourly", f"{work}/checkpoint", glob=glob)
    return spark.read.parquet(newest_version(spark, f"{work}/hourly"))


REQUEST_VOLUME_BY_HOUR_SQL = """
WITH f AS (SELECT request_id, min(sent_at) AS sent_at, min(received_at) AS first_received_at
           FROM price_requests GROUP BY request_id)
SELECT CAST(date_trunc('hour', sent_at) AS TIMESTAMP) AS hour_start, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE epoch_us(first_received_at) - epoch_us(sent_at) > 3600000000) AS BIGINT) AS late_requests
FROM f GROUP BY 1
"""
