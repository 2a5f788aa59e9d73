"""CSV files whose records span lines, read in parallel.

Spark reads such a file in one task, since only the quotes before a line tell whether the line begins a record.  Here every
block of a file is scanned by its own task for quotes and line ends; the blocks' totals, a small table, then say how each
block begins.  Records that stand on one line are parsed where they are read, and only lines of the others are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LINE = "file string, block bigint, line bigint, text string, quotes bigint, even bigint, odd bigint"


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line's number in its block, the quotes before it, and how many lines up to it had an even or odd number before."""
    carried, where = np.zeros(4, np.int64), None  # lines, quotes, even, odd of the current block so far
    for batch in batches:
        if not batch.num_rows:
            continue
        names, blocks = batch.column("file"), np.asarray(batch.column("block"))
        codes = np.asarray(names.dictionary_encode().indices)
        fresh = np.ones(len(blocks), bool)
        fresh[1:] = (np.diff(blocks) != 0) | (np.diff(codes) != 0)
        fresh[0] = (names[0].as_py(), blocks[0]) != where
        start = np.maximum.accumulate(np.where(fresh, np.arange(len(blocks)), -1))
        first = np.maximum(start, 0)

        def running(each: np.ndarray, place: int) -> np.ndarray:
            """Sum before each line of its block, going on from the last batch."""
            before = np.cumsum(each) - each
            return before - before[first] + np.where(start < 0, carried[place], 0)

        marks = np.asarray(pc.count_substring(batch.column("text"), '"'), np.int64)
        quotes = running(marks, 1)
        is_odd = quotes % 2
        counts = [running(np.ones(len(blocks), np.int64), 0), quotes, running(1 - is_odd, 2), running(is_odd, 3)]
        yield pa.record_batch([names, batch.column("block"), counts[0], batch.column("text"), quotes + marks,
                               counts[2] + 1 - is_odd, counts[3] + is_odd],
                              ["file", "block", "line", "text", "quotes", "even", "odd"])
        carried = np.array([counts[0][-1] + 1, quotes[-1] + marks[-1], counts[2][-1] + 1 - is_odd[-1], counts[3][-1] + is_odd[-1]])
        where = names[-1].as_py(), blocks[-1]


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records of the UTF-8 CSV files at ``path``, with the columns of ``schema`` in the files' order.

    Fields are separated by commas and may be quoted; a quote inside a quoted field is doubled, and such a field may hold line
    breaks.  Text is kept to the character, white space and backslashes included.  An empty field is null.  Each file starts
    with a header, which is skipped.  Lines end with a line feed, alone or after a carriage return; empty lines between
    records are skipped.  A field that doesn't fit its type is null.
    """
    source = spark.read.option("lineSep", "\n").text(path)
    lines = source.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                          F.col("value").alias("text")).mapInArrow(_numbered, _LINE)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "block").agg(F.max("quotes").alias("quotes"), F.max("even").alias("even"), F.max("odd").alias("odd"))
              .withColumn("flipped", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
              .withColumn("passed", F.coalesce(F.sum(F.when(F.col("flipped"), F.col("odd")).otherwise(F.col("even"))).over(earlier), F.lit(0)))
              .select("file", "block", "flipped", "passed"))
    # Lines that begin a record have an even number of quotes before them; the record's number is how many have begun so far.
    own = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    begins = ((F.col("quotes") - own) % 2 == 1) == F.col("flipped")
    ends = (F.col("quotes") % 2 == 1) == F.col("flipped")
    # One row for each block of 128 MB, so about a millionth of the input is broadcast.
    placed = lines.join(F.broadcast(blocks), ["file", "block"]).select(
        "file", "block", "line", "text", (F.col("passed") + F.when(F.col("flipped"), F.col("odd")).otherwise(F.col("even"))).alias("record"),
        (begins & ends).alias("whole"))
    whole = placed.filter("whole").select("record", "text")
    parts = placed.filter("not whole").groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("block", "line", "text"))).alias("lines"))
    joined = parts.select("record", F.array_join(F.transform("lines", lambda x: x["text"]), "\n").alias("text"))
    records = whole.unionByName(joined).filter("record > 1").select(F.regexp_replace("text", r"\r\z", "").alias("text")).filter("text <> ''")
    options = {"quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1", "mode": "PERMISSIVE"}
    parsed = records.select(F.from_csv("text", schema.toDDL(), options).alias("r")).select("r.*")
    return parsed.select(*[F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                           else F.col(f"`{f.name}`") for f in schema.fields])
