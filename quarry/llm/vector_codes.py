"""Product quantisation: vectors as a few one-byte codes, with codebooks fitted by Lloyd's method on all rows.

Each vector is cut into equal parts and each part position has a codebook.  While the codebooks are fitted, a part lives in
a partition that owns its codebook entry.  Owners sum up the parts they hold; a round then shuffles only parts whose nearest
entry has changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.vectors import as_matrix
from quarry.session import shared_dir

_AT_ONCE = 8192  # parts compared with a codebook in one step
_PARTITION_BYTES = 32 << 20

Block = tuple[int, np.ndarray, np.ndarray]  # part position, each part's entry, the parts


def _whole(batch: pa.RecordBatch, width: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors as ``floor(scale * x)``, filled up with zeros to ``width``, and their rows in ``batch``."""
    matrix, at = as_matrix(batch.column("vector"))
    return np.floor(scale * np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))), at


def _small(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in two bytes each if they fit, else in four or eight."""
    most = np.abs(values).max(initial=0)
    return values.astype(np.int16 if most < 2**15 else np.int32 if most < 2**31 else np.float64)


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the nearest entry of ``book``, ties to the lower one, and the squared distance to it."""
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(parts), _AT_ONCE):
        found.append(((book * book).sum(1) - 2 * (parts[at : at + _AT_ONCE].astype(float) @ book.T)).argmin(1))
    entry = np.concatenate(found)
    return entry, ((parts - book[entry]) ** 2).sum(1)


def _own(partition: int) -> int:
    return partition


def _joined(blocks: Iterator[Block], positions: int) -> Iterator[Block]:
    """The same parts in fewer blocks, each of ``_AT_ONCE`` parts or what is left."""
    held: list[list[Block]] = [[] for _ in range(positions)]
    for block in blocks:
        mine = held[block[0]]
        mine.append(block)
        if sum(len(x[1]) for x in mine) >= _AT_ONCE:
            yield block[0], *[np.concatenate(x) for x in list(zip(*mine, strict=True))[1:]]
            mine.clear()
    for position, mine in enumerate(held):
        if mine:
            yield position, *[np.concatenate(x) for x in list(zip(*mine, strict=True))[1:]]


def _judge(books: np.ndarray, partitions: int):
    """Find each part's nearest entry: parts that keep theirs stay, others are addressed to an owner of the new one.

    The owners of an entry are a quarter of all partitions if there are four positions; which of them gets a part depends
    on where it comes from.  So equal parts spread even if all vectors are copies.
    """
    positions, entries = books.shape[:2]
    owners = max(1, partitions // positions)

    def judge(partition: int, placed: Iterator[tuple[int, Block]]) -> Iterator[tuple[bool, int, Block]]:
        salt = partition
        for position, old, parts in _joined((block for _, block in placed), positions):
            new, _ = nearest_entries(parts, books[position])
            stays = new == old
            if stays.any():
                yield False, partition, (position, new[stays], parts[stays])
            salt += 1
            address = (position * owners + new * partitions // entries + salt % owners) % partitions
            address[stays] = -1
            order = np.argsort(address, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(address[order])) + 1):
                if address[group[0]] >= 0:
                    yield True, int(address[group[0]]), (position, new[group], parts[group])

    return judge


def _sums(shape: tuple[int, int, int]):
    """Number and sum of the parts of each entry that live in a partition."""
    def add(placed: Iterator[tuple[int, Block]]) -> Iterator[np.ndarray]:
        total = np.zeros((shape[0], shape[1], shape[2] + 1))
        for _, (position, entry, parts) in placed:
            order = np.argsort(entry, kind="stable")
            starts = np.flatnonzero(np.diff(entry[order], prepend=-1))
            here = entry[order][starts]
            total[position, here, 0] += np.diff(np.append(starts, len(entry)))
            total[position, here, 1:] += np.add.reduceat(parts[order].astype(float), starts, axis=0)
        yield total

    return add


def fit_codebooks(vectors: DataFrame, positions: int = 4, entries: int = 256, rounds: int = 4, scale: float = 1024.0,
                  id_column: str = "vec_id", vector_column: str = "embedding") -> np.ndarray:
    """Codebooks of whole numbers, by part position, entry and place within the part.

    The vectors with the smallest ids give the first entries (fewer vectors than ``entries`` give fewer).  Each round
    assigns every part to its nearest entry, then moves each entry to the rounded-down mean of its parts; entries without
    parts stay.  Components become ``floor(scale * x)``; results are exact while sums stay below 2**53.  Unusable vectors
    are left out as in ``encode_vectors``.
    """
    spark = vectors.sparkSession
    shared_dir(spark)  # sets the folder for checkpoints
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    usable = rows.filter(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))))
    count, longest = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    part_width = -(-(longest or 0) // positions)
    width = part_width * positions
    if not width:
        return np.zeros((positions, 0, 0))
    first = usable.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    start = np.array([row["vector"] + [0.0] * (width - len(row["vector"])) for row in first], float)
    books = np.floor(scale * start).reshape(len(first), positions, part_width).transpose(1, 0, 2)
    partitions = max(spark.sparkContext.defaultParallelism, -(-count * width * 2 // _PARTITION_BYTES))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _small(_whole(batch, width, scale)[0])
            yield pa.record_batch({"type": [whole.dtype.str], "values": pa.array([whole.tobytes()], pa.binary())})

    def blocks(row) -> Iterator[tuple[int, Block]]:
        whole = np.frombuffer(row["values"], row["type"]).reshape(-1, positions, part_width)
        for position in range(positions):
            yield 0, (position, np.full(len(whole), -1), whole[:, position])

    placed: RDD = rows.mapInArrow(cut, "type string, values binary").rdd.flatMap(blocks)
    kept = None
    for number in range(rounds):
        judged = placed.mapPartitionsWithIndex(_judge(books, partitions), preservesPartitioning=True).persist()
        judged.checkpoint()
        moved = judged.filter(lambda x: x[0]).map(lambda x: x[1:]).partitionBy(partitions, _own)
        stayed = judged.filter(lambda x: not x[0]).mapPartitions(lambda found: (x[1:] for x in found), preservesPartitioning=True)
        # Both sides are partitioned alike from the second round on, so their union leaves what stayed where it is.
        placed = stayed.union(moved) if number else moved
        total = placed.mapPartitions(_sums(books.shape)).treeReduce(np.add)
        used = total[:, :, :1] > 0
        books = np.where(used, np.floor_divide(total[:, :, 1:], np.maximum(total[:, :, :1], 1)), books)
        if kept is not None:
            kept.unpersist()
        kept = judged
    if kept is not None:
        kept.unpersist()
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, keep: list[str], scale: float = 1024.0,
                   vector_column: str = "embedding") -> DataFrame:
    """The columns ``keep`` of every usable vector, its ``code`` (one byte a part) and its squared ``error``.

    Vectors that are null or hold null or non-finite components are left out; shorter ones are filled up with zeros.  Rows
    with a null or shared id each give a row.
    """
    width = books.shape[0] * books.shape[2]
    names = [f"kept_{i}" for i in range(len(keep))]
    source = vectors.select(*[F.col(c).alias(n) for c, n in zip(keep, names, strict=True)], F.col(vector_column).alias("vector"))
    fields = "".join(f"{n} {source.schema[n].dataType.simpleString()}, " for n in names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, at = _whole(batch, width, scale)
            parts = whole.reshape(len(whole), *books.shape[::2])
            found = [nearest_entries(parts[:, i], book) for i, book in enumerate(books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.record_batch([*(batch.column(n).take(pa.array(at)) for n in names),
                                   pa.array([x.tobytes() for x in codes], pa.binary()),
                                   pa.array(sum(error for _, error in found).astype(np.int64))], [*names, "code", "error"])

    source = source if width else source.limit(0)
    return source.mapInArrow(encode, f"{fields}code binary, error bigint").toDF(*keep, "code", "error")
