"""Removal of passages that occur more than once, by Rabin-Karp hashes of every window of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Words, find_words, mixed, range_hashes, text_slices, word_hashes
from quarry.session import run_dir

_SLICE_BYTES = (4 << 20) - 1
_BUCKET_BYTES = 16 << 20  # text whose windows share a bucket
_SECOND_HASH = 0x5851F42D4C957F2D


def _windows(words: Words, length: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every window of ``length`` words within one text: its first word, text, hash and bucket.

    The bucket comes from a second hash, so that windows are only taken for equal if both agree.
    """
    count = np.maximum(0, np.diff(words.first) - length + 1)
    text = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(text)) + np.repeat(words.first[:-1] - (np.cumsum(count) - count), count)
    values = word_hashes(words)
    hashes = mixed(range_hashes(values, start, start + length))
    other = mixed(range_hashes(mixed(values, _SECOND_HASH), start, start + length)) >> np.uint64(32)
    return start, text, hashes, ((other * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(bits: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=count).astype(bool)


def repeated_windows(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Which windows of the texts in ``docs`` (``id``, ``row_key``, ``text``) occur elsewhere too.

    Returns ``id``, ``row_key`` and ``repeated``: a bit per window, ordered by bucket and then by place, for documents
    with at least one such window.

    A task sends each hash of its slice of texts once, so a passage that many documents share is summed before the
    shuffle; windows that occur twice within a slice are known at once.  Each bucket finds the hashes that several
    slices sent and answers with a bit per window, which is regrouped by slice and cut into documents.  With each bucket
    go only the texts that have windows in it, so a slice costs the same however many buckets there are.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                _, text, hashes, bucket = _windows(find_words(part.column("text")), length, buckets)
                if not len(hashes):
                    continue
                order = np.argsort(hashes)
                new = np.append(True, hashes[order[1:]] != hashes[order[:-1]])
                once = new & np.append(new[1:], True)
                sent, known = np.empty(len(order), bool), np.empty(len(order), bool)
                sent[order], known[order] = new, ~once
                order = np.argsort(bucket, kind="stable")
                used, starts = np.unique(bucket[order], return_index=True)
                rows = list(zip(used.tolist(), np.split(order, starts[1:])))
                yield pa.record_batch({
                    "chunk": np.full(len(rows), chunk), "bucket": np.array([b for b, _ in rows], np.int32),
                    "windows": np.array([len(at) for _, at in rows]),
                    "known": pa.array([_bits(known[at]) for _, at in rows], pa.binary()),
                    "sent": pa.array([_bits(sent[at]) for _, at in rows], pa.binary()),
                    "hashes": pa.array([hashes[at[sent[at]]].tobytes() for _, at in rows], pa.binary()),
                    "texts": pa.array([np.stack(np.unique(text[at], return_counts=True)).astype(np.int32).tobytes()
                                       for _, at in rows], pa.binary()),
                    "ids": pa.array([np.stack([np.asarray(part.column(c)) for c in ("id", "row_key")]).tobytes()]
                                    + [None] * (len(rows) - 1), pa.binary())})
                chunk += 1

    def answer(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        ordered = np.sort(np.concatenate(lists))
        repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        out = []
        for hashes, known, sent, count in zip(lists, *(table[c].to_pylist() for c in ("known", "sent", "windows"))):
            flags = _flags(known, count)
            if len(repeated):
                flags[_flags(sent, count)] |= repeated[np.searchsorted(repeated[:-1], hashes)] == hashes
            out.append(_bits(flags))
        return table.select(["chunk", "bucket", "texts", "ids"]).append_column("flags", pa.array(out, pa.binary()))

    def regroup(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["bucket"])
        ids, keys = np.frombuffer(next(r["ids"] for r in rows if r["ids"]), np.int64).reshape(2, -1)
        text = [np.repeat(*np.frombuffer(r["texts"], np.int32).reshape(2, -1)) for r in rows]
        flags = np.concatenate([_flags(r["flags"], len(t)) for r, t in zip(rows, text)])
        text = np.concatenate(text)
        flags = flags[np.argsort(text, kind="stable")]
        ends = np.cumsum(np.bincount(text, minlength=len(ids)))
        parts = np.split(flags, ends[:-1])
        some = [i for i, part in enumerate(parts) if part.any()]
        return pa.table({"id": ids[some], "row_key": keys[some], "repeated": pa.array([_bits(parts[i]) for i in some], pa.binary())})

    sent = docs.mapInArrow(send, "chunk long, bucket int, windows long, known binary, sent binary, hashes binary, "
                                 "texts binary, ids binary")
    answered = sent.groupBy("bucket").applyInArrow(answer, "chunk long, bucket int, texts binary, ids binary, flags binary")
    return answered.groupBy("chunk").applyInArrow(regroup, "id long, row_key long, repeated binary")


def without_repeated_passages(docs: DataFrame, length: int = 35, id_column: str = "doc_id",
                              text_column: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts anywhere else.

    Returns one row per input row: its id, ``n_words``, ``n_removed`` and ``kept_text``, the words that stay joined by
    single spaces.  Windows lie within one document but are compared over all of them, the same one included, as the
    texts came in, so every copy of a repeated passage goes.  A text that is null or has fewer words than a window loses
    nothing.  Copies of a whole row count as different places.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(id_column, text_column).alias("row_key"),
                       F.col(text_column).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // _BUCKET_BYTES
    path = run_dir(docs.sparkSession, "repeated_passages")
    repeated_windows(rows.filter("text is not null").fillna(0, ["id"]), length, buckets).write.parquet(path)
    found = docs.sparkSession.read.parquet(path).dropDuplicates(["id", "row_key"]).toDF("found_id", "found_key", "repeated")
    same_row = (F.coalesce("id", F.lit(0)) == F.col("found_id")) & (F.col("row_key") == F.col("found_key"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                words = find_words(part.column("text"))
                covered = np.zeros(len(words.starts), bool)
                marked = [(i, bits) for i, bits in enumerate(part.column("repeated").to_pylist()) if bits]
                if marked:
                    start, text, _, bucket = _windows(words, length, buckets)
                    order = np.lexsort((bucket, text))
                    ends = np.searchsorted(text, np.arange(part.num_rows + 1))
                    flags = np.zeros(len(start), bool)
                    for i, bits in marked:
                        flags[order[ends[i]:ends[i + 1]]] = _flags(bits, ends[i + 1] - ends[i])
                    change = np.zeros(len(words.starts) + length + 1, np.int64)
                    change[start[flags]] += 1
                    change[start[flags] + length] -= 1
                    covered = np.cumsum(change)[:len(covered)] > 0
                data, kept = words.data.tobytes(), []
                starts, ends = words.starts.tolist(), words.ends.tolist()
                for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                    if covered[a:b].any():
                        kept.append(b" ".join([data[starts[k]:ends[k]] for k in (np.flatnonzero(~covered[a:b]) + a).tolist()]))
                    else:
                        kept.append(b" ".join(data[starts[a]:ends[b - 1]].split()) if a < b else b"")
                removed = np.concatenate([[0], np.cumsum(covered)])[words.first]
                yield pa.record_batch({"id": part.column("id"), "n_words": np.diff(words.first).astype(np.int64),
                                       "n_removed": np.diff(removed), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return (rows.join(found, same_row, "left").select("id", "text", "repeated")
            .mapInArrow(remove, "id long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_column))
