"""Conversations rebuilt from messages that quote each other, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import run_dir

ATTRIBUTION = r"(?i)^[\s>]*on\b.*\bwrote:\s*$"


def quote_level(line: Column) -> Column:
    """How many ``>`` marks stand before the first other character of a line, spaces between them allowed."""
    return F.length(F.regexp_replace(F.regexp_extract(line, r"^[\s>]*", 0), r"[^>]", ""))


def normal_passage(line: Column) -> Column:
    """A line without quote marks, case, punctuation and repeated spaces, as mail programs change these."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def own_text(text: Column) -> Column:
    """A message without quoted lines and the lines that introduce them."""
    lines = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(r"^\s*>") & ~line.rlike(ATTRIBUTION))
    return F.trim(F.array_join(lines, "\n"), F.lit(" \t\r\n"))


def _pieces(messages: DataFrame) -> DataFrame:
    """What each message writes and quotes, as hashes: its passages (``depth`` 0) and whole texts (``depth`` from 1 on).

    A whole text of depth 1 is all that stands at one quote level; each further depth adds what that text quotes in turn.
    So a short answer that many people give is told apart by what it answers.
    """
    lines = F.transform(F.filter(F.split("text", "\n"), lambda line: ~line.rlike(ATTRIBUTION)),
                        lambda line, place: F.struct(quote_level(line).alias("level"), place.alias("place"), normal_passage(line).alias("passage")))
    # Exploding an array of one keeps the parsed lines from being parsed again in each expression that reads them.
    parsed = messages.select("id", "sent", F.explode(F.array(F.array_sort(F.filter(lines, lambda line: line["passage"] != "")))).alias("lines"))
    parsed = parsed.withColumn("quotes", F.filter("lines", lambda line: line["level"] > 0))

    def passages(of: Column) -> Column:
        return F.transform(of, lambda line: F.struct(
            (line["level"] == 0).alias("written"), F.lit(0).alias("depth"), line["level"].alias("level"),
            F.length(line["passage"]).alias("letters"), F.xxhash64(line["passage"], F.length(line["passage"])).alias("hash")))

    def whole_texts(of: Column, written: bool) -> Column:
        levels = F.array_distinct(F.transform(of, lambda line: line["level"] - of[0]["level"]))
        return F.transform(levels, lambda top, place: F.struct(
            F.lit(written).alias("written"), (place + 1).alias("depth"), F.lit(0).alias("level"), F.lit(1).alias("letters"),
            F.xxhash64(F.transform(F.filter(of, lambda line: line["level"] - of[0]["level"] <= top),
                                   lambda line: F.struct(line["level"] - of[0]["level"], line["passage"])), F.lit("whole")).alias("hash")))

    own = F.when(F.get("lines", F.lit(0))["level"] == 0, F.col("lines")).otherwise(F.slice("lines", 1, 0))
    parsed = parsed.select("id", "sent", "lines", "quotes", F.explode(F.array(own)).alias("own"))
    return parsed.select("id", "sent", F.inline(F.array_distinct(F.concat(
        passages(F.col("lines")), whole_texts(F.col("own"), True), whole_texts(F.col("quotes"), False)))))


def _latest_writers(pieces: DataFrame, folder: str) -> DataFrame:
    """For each ``hash`` and time ``sent`` of a quotation: the latest earlier writer (``source``) and how many there were.

    Times are sorted within ranges of hash and time, so a passage that very many messages write is spread over tasks; a
    table with one row per range and hash connects the ranges.
    """
    spark = pieces.sparkSession
    (pieces.groupBy("hash", "sent").agg(F.max(F.when(F.col("written"), F.struct("sent", "id"))).alias("writer"),
                                        F.count_if("written").alias("writers"), F.bool_or(~F.col("written")).alias("quoted"))
     .repartitionByRange("hash", "sent").withColumn("range", F.spark_partition_id()).write.parquet(f"{folder}/times"))
    times = spark.read.parquet(f"{folder}/times")
    before = Window.partitionBy("hash", "range").orderBy("sent").rowsBetween(Window.unboundedPreceding, -1)
    ranges_before = Window.partitionBy("hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (times.groupBy("hash", "range").agg(F.max("writer").alias("writer"), F.sum("writers").alias("writers"))
              .select("hash", "range", F.max("writer").over(ranges_before).alias("range_source"),
                      F.sum("writers").over(ranges_before).alias("range_writers")).filter("range_source is not null"))
    return (times.withColumn("source", F.max("writer").over(before)).withColumn("earlier", F.sum("writers").over(before))
            .filter("quoted").join(ranges, ["hash", "range"], "left")
            .select("hash", "sent", F.coalesce("source", "range_source").alias("source"),
                    (F.coalesce("earlier", F.lit(0)) + F.coalesce("range_writers", F.lit(0))).alias("writers"))
            .filter("source is not null"))


def reply_links(messages: DataFrame, folder: str) -> DataFrame:
    """The message that each message of ``messages`` (``id``, ``sent``, ``text``) replies to: ``id`` and ``parent_id``.

    A quotation belongs to the latest message that wrote it unquoted before.  The parent is the message whose whole text is
    quoted, if there is one, and of several the one that also quotes the same texts in turn.  Otherwise every line is a
    passage, and of the messages found at the lowest quote level, which a reply quotes directly, the one with the most
    quoted letters is the parent, a later one on a tie.  Letters of a passage that several messages wrote before count
    for each only in part, so common phrases do not outweigh what one message alone says.

    Intermediate tables are written to ``folder``.
    """
    _pieces(messages).write.parquet(f"{folder}/pieces")
    pieces = messages.sparkSession.read.parquet(f"{folder}/pieces")
    return (pieces.filter("not written").join(_latest_writers(pieces, folder), ["hash", "sent"]).filter("source.id <> id")
            .groupBy("id", "depth", "level", "source").agg(F.sum(F.col("letters") / F.col("writers")).alias("letters"))
            .groupBy("id").agg(F.max_by("source.id", F.struct("depth", -F.col("level"), "letters", "source")).alias("parent_id")))


def first_messages(links: DataFrame, folder: str) -> DataFrame:
    """For every reply in ``links``: ``parent_id``, the first message of its conversation and the replies from there.

    Each round doubles how far every message sees, so a chain of a million replies takes some twenty rounds.  A message that
    sees the first one is done and takes no part in further rounds.  Each is written to ``folder``.
    """
    spark, rounds = links.sparkSession, 0
    links.select("id", "parent_id", F.col("parent_id").alias("first_id"), F.lit(1).cast("long").alias("turn"),
                 F.lit(False).alias("done")).write.parquet(f"{folder}/0")
    while True:
        done = spark.read.parquet(*(f"{folder}/{r}" for r in range(rounds + 1))).filter("done")
        left = spark.read.parquet(f"{folder}/{rounds}").filter("not done")
        if left.isEmpty():
            return done.drop("done")
        further = done.unionByName(left).select(F.col("id").alias("first_id"), F.col("first_id").alias("next_id"),
                                                F.col("turn").alias("more"), F.col("done").alias("next_done"))
        rounds += 1
        left.join(further, "first_id", "left").select(
            "id", "parent_id", F.coalesce("next_id", "first_id").alias("first_id"),
            (F.col("turn") + F.coalesce("more", F.lit(0))).alias("turn"),
            F.coalesce("next_done", F.lit(True)).alias("done")).write.parquet(f"{folder}/{rounds}")


def conversations(messages: DataFrame, id_column: str = "message_id", sent_column: str = "sent", role_column: str = "role",
                  text_column: str = "text") -> DataFrame:
    """Link quotations to the messages they come from and lay out each conversation without them.

    Returns one row per message: ``conversation_id`` (its first message), ``turn`` (replies since then), ``message_id``,
    ``parent_id`` (null for a first message), ``role`` and ``text`` without quotes.  Rows are sorted by conversation, turn
    and time sent, so every reply follows what it answers, and a conversation of any length needs no single task.

    ``sent`` is any type that sorts by time.  A message that quotes nothing known, or whose time is null, begins a
    conversation.  A null text stays null.  Rows that share an id share their links.  Other columns are ignored.
    """
    rows = messages.select(F.col(id_column).alias("id"), F.col(sent_column).alias("sent"), F.col(role_column).alias("role"),
                           F.col(text_column).alias("text"))
    folder = run_dir(messages.sparkSession, "conversations")
    links = reply_links(rows.filter("id is not null and sent is not null and text is not null"), folder)
    placed = first_messages(links, folder)
    return (rows.withColumn("text", own_text(F.col("text"))).join(placed, "id", "left")
            .withColumn("conversation_id", F.coalesce("first_id", "id")).withColumn("turn", F.coalesce("turn", F.lit(0)))
            .orderBy("conversation_id", "turn", "sent", "id")
            .select("conversation_id", "turn", F.col("id").alias("message_id"), "parent_id", "role", "text"))
