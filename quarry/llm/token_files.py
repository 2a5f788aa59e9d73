"""Token ids of a corpus as flat binary files that training jobs map into memory.

A folder of token files holds, for each shard:

* ``ids-<shard>.bin``: the ids of all its documents in a row, little-endian
  unsigned integers of the width that ``format.json`` names;
* ``docs-<shard>.bin``: a signed 64-bit id per document;
* ``offsets-<shard>.bin``: 64-bit offsets, one per document and one more for
  the end, counted in ids from the start of the whole corpus.

Shards follow each other in ascending document id.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import encoder
from quarry.llm.words import text_slices

_SLICE_BYTES = 2 << 20


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there; local files are mapped into memory."""
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), folder
    system, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


def _replace(system: fs.FileSystem, path: str, write) -> None:
    """Write a file under a name of its own, then rename it, so that a task run twice leaves one whole file."""
    part = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        write(out)
    system.move(part, path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` to each, and write the token files of the corpus to ``folder``.

    Returns one row per shard: ``shard``, ``n_docs``, ``n_tokens`` and ``base``, the ids in all shards before it.

    A null text is empty and so gives the end id alone.  Rows that share an id stand next to each other, ordered by
    text.  An empty table gives a folder without shards.  Other columns are ignored.  ``folder`` must be reachable
    from every executor; rerunning a lost task replaces its own files only.
    """
    spark = docs.sparkSession
    system, path = _open(folder)
    system.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, encode = TaskContext.get().partitionId(), encoder(tokenizer_file)
        here, root = _open(folder)
        ids, sizes = [], []

        def stream(out) -> None:
            for batch in batches:
                for part in text_slices(batch, "text", _SLICE_BYTES):
                    tokens, offsets = encode.encode(part.column("text"))
                    out.write(np.insert(tokens, offsets[1:], end_id).astype(encode.id_type).tobytes())
                    sizes.append(np.diff(offsets) + 1)
                    ids.append(np.asarray(part.column("id"), np.int64))

        _replace(here, f"{root}/ids-{shard:05d}.bin", stream)
        if not ids:
            here.delete_file(f"{root}/ids-{shard:05d}.bin")
            return
        counts = np.concatenate(sizes)
        _replace(here, f"{root}/docs-{shard:05d}.bin", lambda out: out.write(np.concatenate(ids).tobytes()))
        _replace(here, f"{root}/sizes-{shard:05d}.bin", lambda out: out.write(counts.tobytes()))
        yield pa.record_batch({"shard": [shard], "n_docs": [len(counts)], "n_tokens": [int(counts.sum())]})

    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    shards = ordered.mapInArrow(write, "shard long, n_docs long, n_tokens long").toPandas().sort_values("shard")
    shards["base"] = shards["n_tokens"].cumsum() - shards["n_tokens"]
    id_type = np.dtype(encoder(tokenizer_file).id_type).name
    _replace(system, f"{path}/format.json", lambda out: out.write(json.dumps(
        {"id_type": id_type, "shards": shards["shard"].tolist()}).encode()))
    shards = _as_frame(spark, shards.to_dict("list"), "shard long, n_docs long, n_tokens long, base long")

    def offset(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, root = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(_read(here, f"{root}/sizes-{row['shard']:05d}.bin"), np.int64)
                ends = np.concatenate([[0], np.cumsum(counts)]) + row["base"]
                _replace(here, f"{root}/offsets-{row['shard']:05d}.bin", lambda out, ends=ends: out.write(ends.tobytes()))
            yield batch

    shards.mapInArrow(offset, shards.schema).write.format("noop").mode("overwrite").save()
    return shards


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the token files in ``folder``: ``doc_id``, ``start`` and its ``ids`` as little-endian
    unsigned 32-bit integers."""
    system, path = _open(folder)
    layout = json.loads(_read(system, f"{path}/format.json").to_pybytes())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, root = _open(folder)
        for batch in batches:
            for shard in batch.column("shard").to_pylist():
                ids = np.frombuffer(_read(here, f"{root}/ids-{shard:05d}.bin"), layout["id_type"])
                docs = np.frombuffer(_read(here, f"{root}/docs-{shard:05d}.bin"), np.int64)
                offsets = np.frombuffer(_read(here, f"{root}/offsets-{shard:05d}.bin"), np.int64)
                for at in range(0, len(docs), 1024):
                    ends = offsets[at:at + 1025] - offsets[0]
                    rows = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:])]
                    yield pa.record_batch({"doc_id": docs[at:at + 1024], "start": offsets[at:at + len(rows)],
                                           "ids": pa.array(rows, pa.binary())})

    shards = _as_frame(spark, {"shard": layout["shards"]}, "shard long")
    return shards.mapInArrow(read, "doc_id long, start long, ids binary")


def _as_frame(spark: SparkSession, columns: dict[str, list], schema: str) -> DataFrame:
    """One row per shard, each in a partition of its own."""
    rows = list(zip(*columns.values()))
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, max(1, len(rows))), schema)


def _read(system: fs.FileSystem, path: str) -> pa.Buffer:
    if not system.get_file_info(path).size:
        return pa.py_buffer(b"")
    with system.open_input_file(path) as file:
        return file.read_buffer()


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
