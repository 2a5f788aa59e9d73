"""Near-duplicate documents by SimHash fingerprints, found around the anchor points of a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import run_dir

_SMALL_GROUP = 64
_SALT_ROWS = 50_000


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """SimHash of every whole text: ``doc_id`` and ``fingerprint``, 64 bits in a long.

    Texts are lower-cased (A to Z) and cut at ASCII white space into words; each run of ``shingle_words`` words is
    hashed with XXH64 (seed 42), repeats included.  A bit is 1 if it is set in more than half of the hashes.  A text
    with fewer words is one shingle; one without words, or null, has fingerprint 0.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((_simhash(text, shingle_words) for text in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.record_batch({"doc_id": batch.column("id"), "fingerprint": prints.view(np.int64)})

    return (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
            .mapInArrow(sketch, "doc_id long, fingerprint long"))


def _simhash(text: pa.BinaryScalar, shingle_words: int) -> int:
    words = (text.as_py() or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def _error_patterns() -> np.ndarray:
    """By syndrome, the changes of at most two of 32 bits that lead to an anchor.

    Anchors are the words of the Hamming code on bits 0 to 30 with bit 31 free: every 32-bit value is within one bit of
    an anchor.  The first pattern of a syndrome leads to that nearest anchor.  Short rows repeat it.
    """
    table = np.zeros((32, 17), np.uint64)
    for syndrome in range(32):
        near = 1 << (syndrome - 1) if syndrome else 0
        pairs = [1 << (i - 1) | 1 << ((i ^ syndrome) - 1) for i in range(1, 32) if i < i ^ syndrome and i != syndrome]
        found = [near, near | 1 << 31, *(pairs if syndrome else [])]
        table[syndrome] = found + [near] * (17 - len(found))
    return table


def _anchored(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every fingerprint at all anchors within two bits of either half: fingerprint, anchor, and if it is the nearest."""
    patterns, out = _error_patterns(), []
    for half in (0, 32):
        part = (prints >> np.uint64(half)) & np.uint64(2**32 - 1)
        syndrome = np.zeros(len(prints), np.uint64)
        for bit in range(31):
            syndrome ^= ((part >> np.uint64(bit)) & np.uint64(1)) * np.uint64(bit + 1)
        changes = patterns[syndrome.astype(np.int64)]
        home = np.zeros(changes.shape, bool)
        home[:, 0] = True
        real = home | (changes != changes[:, :1])
        anchors = (part[:, None] ^ changes) | np.uint64(half << 32)
        out.append((np.broadcast_to(prints[:, None], real.shape)[real], anchors[real], home[real]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _links_of_group(prints: np.ndarray, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what the group's fingerprints within ``distance`` bits join, at most one for each fingerprint."""
    prints, at = np.unique(prints, return_inverse=True)
    label = np.arange(len(prints))
    for own in np.unique(at[home]):
        near = np.flatnonzero(np.bitwise_count(prints ^ prints[own]) <= distance)
        found = np.unique(label[near])
        if len(found) > 1:
            label[np.isin(label, found)] = found[0]
    moved = np.flatnonzero(label != np.arange(len(prints)))
    return prints[moved], prints[label[moved]]


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``fingerprint`` values that join all values within ``distance`` bits.

    Two values that differ in at most three bits differ in at most one bit in one of their halves.  There, the anchor
    nearest to one lies within two bits of the other, so both stand at that anchor, where values are compared with the
    ones it is nearest to.  The values of a crowded anchor are cut into parts, and each two parts meet in a task.  Values at the same
    anchor that are joined by links already found add no further rows, so a dense group gives as many links as values.
    """
    if distance > 3:
        raise ValueError("anchors within two bits of each half only find values that differ in at most 3 bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, anchor, home = _anchored(np.asarray(batch.column("fingerprint")).view(np.uint64))
            yield pa.record_batch({"anchor": anchor.view(np.int64), "value": value.view(np.int64), "home": home})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values, home in _whole_groups(batches):
            first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
            size = np.diff(np.append(first, len(keys)))
            found = [_links_of_group(values[a:a + n], home[a:a + n], distance)
                     for a, n in zip(first[size > _SMALL_GROUP], size[size > _SMALL_GROUP])]
            small = size <= _SMALL_GROUP
            begin, count = np.repeat(first, size), np.repeat(np.where(small, size, 0), size)
            own = np.flatnonzero(home & (count > 1))
            left = np.repeat(own, count[own])
            right = np.arange(len(left)) - np.repeat(np.cumsum(count[own]) - count[own] - begin[own], count[own])
            near = (np.bitwise_count(values[left] ^ values[right]) <= distance) & (values[left] != values[right])
            found.append((values[left[near]], values[right[near]]))
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
            yield pa.record_batch({"a": a, "b": b})

    placed = prints.select("fingerprint").mapInArrow(spread, "anchor long, value long, home boolean")
    crowded = (placed.groupBy("anchor").count().filter(F.col("count") > _SALT_ROWS)
               .select("anchor", F.ceil(F.col("count") / _SALT_ROWS).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("value"), "parts").cast("int")
    places = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(
        (i * F.col("parts") + own).alias("part"), (F.col("home") & (i == own)).alias("home")))
    as_home = F.transform(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.col("home") & (i != own)),
                          lambda i: F.struct((own * F.col("parts") + i).alias("part"), F.lit(True).alias("home")))
    dealt = (placed.join(crowded, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .select("anchor", "value", F.explode(F.concat(places, as_home)).alias("at"))
             .select("anchor", "at.part", "value", "at.home"))
    return (dealt.repartition("anchor", "part")
            .sortWithinPartitions("anchor", "part").mapInArrow(compare, "a long, b long").distinct())


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows sorted by anchor and part, in runs that never cut a group."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        keys = np.stack([np.asarray(batch.column("anchor")), np.asarray(batch.column("part"), np.int64)], 1)
        rows = keys, np.asarray(batch.column("value")).view(np.uint64), np.asarray(batch.column("home").cast("uint8"), bool)
        last = np.flatnonzero((keys != keys[-1]).any(1)) if len(keys) else []
        cut = int(last[-1]) + 1 if len(last) else 0
        if cut or held and (held[-1][0][-1] != keys[0]).any():
            yield tuple(np.concatenate(x) for x in zip(*held, [x[:cut] for x in rows]))
            held = []
        held.append(tuple(x[cut:] for x in rows))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Every document's ``fingerprint`` and ``component_id``: the smallest id reachable over fingerprints within
    ``distance`` bits, itself included.

    One row per input row.  Documents without words share fingerprint 0 and link like any others.  Copies count once in
    the search, whatever their number.  Other columns are ignored; an empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "simhash")
    fingerprints(docs, shingle_words, id_column, text_column).write.parquet(folder)
    prints = spark.read.parquet(folder)
    values = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(values, distance)
    named = (links.join(values.toDF("a", "first_a"), "a").join(values.toDF("b", "first_b"), "b")
             .select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    components = connected_components(named).withColumnRenamed("id", "first_id")
    classes = values.join(components, "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
