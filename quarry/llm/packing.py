"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import encoder
from quarry.llm.words import text_slices

_SLICE_BYTES = 2 << 20
_GROUP_DOCS = 20_000  # documents packed together, and below it the bytes of their texts
_GROUP_BYTES = 128 << 20


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, length: int, id_column: str = "doc_id",
               text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode every whole text, end it with ``end_id``, and cut what is longer than ``length`` into pieces.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers) and, on request, ``ids``: little-endian unsigned integers of 16 bits if the tokenizer's vocabulary fits in
    them, else of 32.  A null text is empty: a piece with the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                tokens, offsets = encode.encode(part.column("text"))
                data = memoryview(np.insert(tokens, offsets[1:], end_id).astype("<u4").tobytes())
                offsets = offsets + np.arange(len(offsets))
                counts = -(-np.diff(offsets) // length)
                doc = np.repeat(np.arange(part.num_rows), counts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * length
                begin = offsets[doc] + start
                size = np.minimum(length, offsets[doc + 1] - begin)
                rows = [data[4 * a:4 * (a + n)] for a, n in zip(begin.tolist(), size.tolist())]
                out = {"doc_id": part.column("id").take(pa.array(doc)), "piece": piece.astype(np.int32), "start": start,
                       "length": size, "ids_crc32": np.array([zlib.crc32(x) for x in rows], np.int64)}
                if with_ids:
                    out["ids"] = pa.array([np.frombuffer(x, "<u4").astype(encode.id_type).tobytes() for x in rows], pa.binary())
                yield pa.record_batch(out)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(cut, schema))


def pack_pieces(pieces: DataFrame, length: int, groups: int) -> DataFrame:
    """Place every piece in a sequence of at most ``length`` ids; adds ``sequence_id`` and ``offset``.

    Pieces are dealt into ``groups`` by a hash of id, piece and content, and each group is packed on its own: best fit by
    falling size, then exchanges between sequences (see ``fill_bins``).  A group wastes less than one sequence more
    than a packing of everything at once, so groups of thousands of pieces cost next to nothing.  Rows that are equal
    are packed as often as they occur.  An empty table gives an empty result.
    """

    def pack(group: pa.Table) -> pa.Table:
        doc, piece, sizes = (np.asarray(group[c]) for c in ("doc_id", "piece", "length"))
        order = np.lexsort((piece, doc, -sizes))
        bins = np.empty(len(order), np.int64)
        bins[order] = fill_bins(sizes[order].tolist(), length)
        order = order[np.argsort(bins[order], kind="stable")]
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.flatnonzero(np.diff(bins[order], prepend=-1))
        offset = np.empty(len(order), np.int64)
        offset[order] = before - np.repeat(before[first], np.diff(np.append(first, len(order))))
        sequence = (np.asarray(group["bin_group"]) << 32) + bins
        return group.drop_columns(["bin_group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    grouped = pieces.withColumn("bin_group", F.pmod(F.xxhash64("doc_id", "piece", "length", "ids_crc32"), F.lit(groups)).cast("long"))
    return grouped.groupBy("bin_group").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048, id_column: str = "doc_id",
                   text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``length`` ids as exchanges between sequences can reach."""
    count, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text_column)), F.lit(0))).first()
    groups = max(1, -(-count // _GROUP_DOCS), -(-size // _GROUP_BYTES))
    return pack_pieces(cut_pieces(docs, tokenizer_file, end_id, length, id_column, text_column, with_ids), length, groups)


def fill_bins(sizes: list[int], room: int) -> np.ndarray:
    """Bin of each size, for sizes in falling order and bins that hold ``room``.

    Starts from best fit and then improves it by local search: an item moves to, or one or two items change places with
    a smaller one of, another underfull bin whenever that raises the sum of squared fills, so that fuller bins get full
    and emptier ones empty.  The search ends when no exchange helps or when no packing can have fewer bins.
    """
    bins: list[list[int]] = []
    fill: list[int] = []
    open_bins: dict[int, list[int]] = defaultdict(list)
    slack_mask = 0  # bit s is set while a bin has exactly s left
    for item, size in enumerate(sizes):
        fitting = slack_mask >> size
        if fitting:
            slack = size + (fitting & -fitting).bit_length() - 1
            at = open_bins[slack].pop()
            if not open_bins[slack]:
                slack_mask &= ~(1 << slack)
            bins[at].append(item)
            fill[at] += size
        else:
            at = len(bins)
            bins.append([item])
            fill.append(size)
        left = room - fill[at]
        if left:
            open_bins[left].append(at)
            slack_mask |= 1 << left
    _Exchange(bins, fill, sizes, room).run()
    out = np.empty(len(sizes), np.int64)
    for at, items in enumerate(bins):
        out[items] = at
    return out


class _Exchange:
    """Local search over underfull bins, with an index from item size to the bins with most room that hold one."""

    def __init__(self, bins: list[list[int]], fill: list[int], sizes: list[int], room: int):
        self.bins, self.fill, self.sizes, self.room = bins, fill, sizes, room
        self.heaps: list[list[tuple[int, int, int]]] = [[] for _ in range(room + 1)]  # by size; 0 is "take nothing"
        self.most = np.zeros(room + 1, np.int64)  # room left in the best bin of each heap
        for at in range(len(bins)):
            self._enter(at)

    def run(self) -> None:
        least, used = -(-sum(self.fill) // self.room), len(self.bins)
        changed = True
        while changed and used > least:
            changed = False
            for source in sorted((at for at, f in enumerate(self.fill) if 0 < f < self.room), key=self.fill.__getitem__):
                while self.fill[source] and self._step(source):
                    changed = True
                used -= not self.fill[source]
                if used <= least:
                    return

    def _enter(self, at: int) -> None:
        left = self.room - self.fill[at]
        if left and self.fill[at]:
            for item in (-1, *self.bins[at]):
                size = self.sizes[item] if item >= 0 else 0
                heappush(self.heaps[size], (-left, at, item))
                self.most[size] = max(self.most[size], left)

    def _best(self, size: int, source: int) -> tuple[int, int, int] | None:
        """The bin with most room that holds an item of ``size`` and is not ``source``: room, bin and item."""
        heap, own = self.heaps[size], []
        while heap:
            left, at, item = heap[0]
            if self.room - self.fill[at] != -left or item >= 0 and item not in self.bins[at]:
                heappop(heap)  # the bin has changed since
            elif at == source:
                own.append(heappop(heap))
            else:
                break
        found = heap[0] if heap else None
        for entry in own:
            heappush(heap, entry)
        self.most[size] = -heap[0][0] if heap else 0
        return (-found[0], found[1], found[2]) if found else None

    def _step(self, source: int) -> bool:
        """Make the exchange that takes most out of ``source``, if one raises the sum of squared fills."""
        own = self.bins[source]
        gifts = {self.sizes[i]: (i,) for i in own}
        gifts |= {self.sizes[i] + self.sizes[j]: (i, j) for i, j in combinations(own, 2)} if len(own) <= 64 else {}
        best, found = 0, None
        for given, items in gifts.items():
            if given > self.room or given <= best:
                continue
            taken = np.arange(given - best)
            for size in taken[self.most[taken] >= given - taken].tolist():
                other = self._best(size, source)
                if other and other[0] >= given - size and self.fill[other[1]] > self.fill[source] - (given - size):
                    best, found = given - size, (items, other)
                    break
        if not found:
            return False
        items, (_, target, taken) = found
        back = [taken] if taken >= 0 else []
        self.bins[source] = [i for i in own if i not in items] + back
        self.bins[target] = [i for i in self.bins[target] if i not in back] + list(items)
        self.fill[source] -= best
        self.fill[target] += best
        self._enter(source)
        self._enter(target)
        return True
