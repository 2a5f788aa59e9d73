"""Finding passages of test items in training documents with one FM-index per shard of documents.

A word is a run of ASCII letters and digits and of all characters beyond ASCII; letters A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.phrase_index import PhraseIndex
from quarry.llm.words import Words, text_bytes, text_slices, word_hashes
from quarry.session import run_dir

_SHARD_WORDS = 1 << 16  # indexes of under half a megabyte, which are easy on the heap
_BLOCK_WORDS = 1 << 21  # test words sent to all tasks at once: 16 MB
_PIECE_BYTES = 1 << 19
_SLICE_BYTES = 2 << 20
_GROUP_BYTES = 16 << 20

_FOLDED = np.zeros(256, np.uint8)  # what each byte counts as; 0 is a gap
for _low, _high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _FOLDED[_low : _high + 1] = np.arange(_low, _high + 1)
_FOLDED[0x41:0x5B] = _FOLDED[0x61:0x7B]


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the number of words of each text; a null text has none.

    The bytes are worked through in pieces that end between words, so a very long text needs no more room than others.
    """
    data, offsets = text_bytes(texts)
    hashes, sizes, at = [np.zeros(0, np.uint64)], np.zeros(len(texts), np.int64), 0
    while at < len(data):
        to = min(at + _PIECE_BYTES, len(data))
        next_text = offsets[np.searchsorted(offsets, to)]
        while to < next_text and _FOLDED[data[to]]:
            to += 1
        folded = _FOLDED[data[at:to]]
        inside = folded != 0
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, to)] - at
        opens[edges], closes[edges - 1] = inside[edges], inside[edges - 1]
        starts = np.flatnonzero(opens)
        hashes.append(word_hashes(Words(folded, starts, np.flatnonzero(closes) + 1, starts)))
        first = np.searchsorted(offsets, at, "right") - 1
        owners = np.searchsorted(offsets[first:], at + starts, "right") - 1
        sizes[first : first + owners.max(initial=-1) + 1] += np.bincount(owners)
        at = to
    return np.concatenate(hashes), sizes


def index_documents(docs: DataFrame, folder: str, window: int, id_column: str, text_column: str) -> DataFrame:
    """Write an FM-index for every few megabytes of text (``_SHARD_WORDS`` words at most), with the documents that begin in it, to ``folder``.

    A document that crosses the end of a shard is indexed there ``window - 1`` words further, so no passage is cut.
    ``row`` tells documents apart that share an id.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in (part for whole in batches for part in text_slices(whole, "text", _SLICE_BYTES)):
            words, sizes = hashed_words(batch.column("text"))
            ends = np.cumsum(sizes)
            starts, rows = ends - sizes, row + np.arange(len(sizes))
            row += len(sizes)
            cuts = np.append(np.arange(0, max(1, len(words)), _SHARD_WORDS), len(words) + 1)
            for at, to in zip(cuts[:-1], cuts[1:], strict=True):
                first, last = np.searchsorted(ends, at, "right"), np.searchsorted(starts, to)
                begin, end = np.maximum(starts[first:last], at), np.minimum(ends[first:last], to + window - 1)
                index = PhraseIndex.build(words[begin[0] : end[-1]] if len(begin) else words[:0], end - begin)
                new = slice(*np.searchsorted(starts, [at, to]))
                listed = pa.StructArray.from_arrays(
                    [pa.array(rows[new]), batch.column("id")[new], pa.array(sizes[new])], ["row", "id", "n_words"])
                yield pa.record_batch({
                    "documents": pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), listed),
                    "index": pa.array([index.to_bytes(rows=rows[first:last], skipped=begin - starts[first:last])], pa.binary())})

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shards = source.mapInArrow(build, f"documents array<struct<row:bigint,id:{id_type},n_words:bigint>>, index binary")
    shards.write.option("parquet.block.size", _GROUP_BYTES).parquet(folder)  # a writer holds a whole row group in memory
    return docs.sparkSession.read.parquet(folder)


def _item_blocks(items: DataFrame, window: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Test items in blocks of about ``_BLOCK_WORDS`` words: ids, word hashes and sizes; long items come in parts."""
    id_type = items.schema["id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sizes = hashed_words(batch.column("text"))
            ends = np.cumsum(sizes)
            for i in np.flatnonzero(sizes).tolist():
                for at in range(ends[i] - sizes[i], max(ends[i] - window, ends[i] - sizes[i]) + 1, _BLOCK_WORDS):
                    part = words[at : min(at + _BLOCK_WORDS + window - 1, ends[i])]
                    yield pa.record_batch({"id": batch.column("id")[i : i + 1], "words": pa.array([part.tobytes()], pa.binary())})

    ids, parts, held = [], [], 0
    for row in items.mapInArrow(hashed, f"id {id_type}, words binary").toLocalIterator():
        ids.append(row["id"])
        parts.append(np.frombuffer(row["words"], np.uint64))
        held += len(parts[-1])
        if held >= _BLOCK_WORDS:
            yield ids, np.concatenate(parts), np.array([len(x) for x in parts])
            ids, parts, held = [], [], 0
    if ids:
        yield ids, np.concatenate(parts), np.array([len(x) for x in parts])


def _expand(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges that begin at ``starts``, and which range each belongs to."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return starts[owner] + np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner], owner


def merged_spans(group: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each group joined where they overlap or touch, by group and start."""
    order = np.lexsort((start, group))
    group, start, end = group[order], start[order], end[order]
    far = int(end.max(initial=0)) + 1
    reach = np.maximum.accumulate(end + group * far)
    first = np.ones(len(group), bool)
    first[1:] = start[1:] + group[1:] * far > reach[:-1]
    last = np.append(first[1:], True)[: len(first)]
    return group[first], start[first], reach[last] - group[first] * far


def find_in_index(index: PhraseIndex, words: np.ndarray, sizes: np.ndarray,
                  window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where windows of the items ``words`` occur: text, start and end of merged spans; and each (text, item) found."""
    ends = np.cumsum(sizes)
    long = np.minimum(sizes, window)
    place, item = _expand(ends - sizes + long, sizes - long + 1)
    low, high = index.search(words, place, long[item])
    found = np.flatnonzero(high > low)
    # Equal phrases have the same range: each is located once and then counts for all of its items.
    phrases, which = np.unique(np.stack([low[found], high[found], long[item[found]]]), axis=1, return_inverse=True)
    rows, phrase = _expand(phrases[0], phrases[1] - phrases[0])
    text, at = index.locate(rows)
    spans = merged_spans(text, at, at + phrases[2][phrase])
    pairs = np.unique(np.stack([phrase, text]), axis=1)  # by phrase
    owners = np.unique(np.stack([which.ravel(), item[found]]), axis=1)
    first, last = np.searchsorted(pairs[0], owners[0]), np.searchsorted(pairs[0], owners[0], "right")
    pair, owner = _expand(first, last - first)
    return *spans, *np.unique(np.stack([pairs[1][pair], owners[1][owner]]), axis=1)


def find_test_items(docs: DataFrame, items: DataFrame, window: int = 10, id_column: str = "doc_id", text_column: str = "text",
                    item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Passages of ``window`` words that each document shares with test items.

    Items with fewer words, but at least one, must occur whole.  Returns one row per document row: its id, ``n_words``,
    ``spans`` (word numbers from 0, end exclusive, merged and rising) to remove, and ``items``, the distinct ids of items
    that occur.  Null and empty texts have no words and give empty lists; documents with a null or shared id stay apart;
    other columns are not used.  Items that share an id count as one; those without an id are listed as one null.  Words
    are compared by 64-bit hashes.

    The indexes are written to the shared folder once.  Items are searched in blocks of bounded size, each sent to all
    tasks, so any number of items works.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "contamination")
    shards = index_documents(docs, f"{folder}/index", window, id_column, text_column)
    items = items.select(F.col(item_id_column).alias("id"), F.col(item_text_column).alias("text"))
    found_type = f"row bigint, starts array<bigint>, ends array<bigint>, items array<{items.schema['id'].dataType.simpleString()}>"
    spark.createDataFrame([], found_type).write.parquet(f"{folder}/found/block=-1")
    for number, block in enumerate(_item_blocks(items, window)):
        sent = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, words, sizes = sent.value
            ids = pa.array(ids)
            for batch in batches:
                for data in batch.column("index"):
                    index = PhraseIndex.from_bytes(data.as_py())
                    text, start, end, holder, item = find_in_index(index, words, sizes, window)
                    hit, skipped = np.unique(text), index.arrays["skipped"]
                    per_span, per_item = (np.append(np.searchsorted(x, hit), len(x)).astype(np.int32) for x in (text, holder))
                    yield pa.record_batch({
                        "row": index.arrays["rows"][hit],
                        "starts": pa.ListArray.from_arrays(per_span, start + skipped[text]),
                        "ends": pa.ListArray.from_arrays(per_span, end + skipped[text]),
                        "items": pa.ListArray.from_arrays(per_item, ids.take(pa.array(item)))})

        shards.select("index").mapInArrow(search, found_type).write.parquet(f"{folder}/found/block={number}")
        sent.destroy()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("starts")
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets))
            row, start, end = merged_spans(row, np.asarray(lists.flatten()), np.asarray(batch.column("ends").flatten()))
            spans = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
            cuts = pa.array(np.searchsorted(row, np.arange(len(lists) + 1)).astype(np.int32))
            yield pa.record_batch({"row": batch.column("row"), "spans": pa.ListArray.from_arrays(cuts, spans),
                                   "items": batch.column("items")})

    # A document has several rows here only if it crosses shards or items came in several blocks.
    together = [F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends")]
    spans_type = "array<struct<start:bigint,end:bigint>>"
    hits = (spark.read.schema(found_type).parquet(f"{folder}/found").groupBy("row")
            .agg(*together, F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
            .mapInArrow(merge, f"row bigint, spans {spans_type}, items {found_type.rsplit(' ', 1)[1]}"))
    listed = shards.select(F.inline("documents"))
    return listed.join(hits, "row", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("spans", F.array().cast(spans_type)).alias("spans"),
        F.coalesce("items", F.array().cast(found_type.rsplit(" ", 1)[1])).alias("items"))
