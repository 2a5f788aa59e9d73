"""Exact top-k search by inner product over quantised vectors, block at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.vectors import as_matrix, same_width

_RANGE_ROWS = 16_384
_QUERY_ROWS = 4096
_BLOCK_ROWS = 256


def _best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's ``k`` best rows, its own excluded; missing ones have score minus infinity.

    Rows are taken in blocks of neighbours in ``rows``.  A block's maximum and minimum of every component give an upper
    bound of its scores; each query takes the blocks by falling bound and stops once the bound is below its k-th score.
    """
    blocks = [slice(a, a + _BLOCK_ROWS) for a in range(0, len(rows), _BLOCK_ROWS)]
    highest, lowest = (np.stack([f(rows[b], axis=0) for b in blocks]) for f in (np.max, np.min))
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), -np.inf)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(len(blocks)):
        active = active[bounds[active, order[active, turn]] >= scores[active, -1]]
        for block in np.unique(order[active, turn]).tolist():
            own = active[order[active, turn] == block]
            found = queries[own] @ rows[blocks[block]].T
            found[query_ids[own, None] == row_ids[blocks[block]]] = -np.inf
            better = found.max(1) >= scores[own, -1]
            own, found = own[better], found[better]
            names = np.broadcast_to(row_ids[blocks[block]], found.shape)
            scores[own], ids[own] = _best_rows(np.hstack([scores[own], found]), np.hstack([ids[own], names]), k)
    return scores, ids


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` holds for, the ``k`` other rows with the highest integer inner product.

    Components are turned into ``floor(scale * x)``.  Returns ``query_id``, ``rank`` from 1, the found row's id and its
    ``score``; ties go to the smaller id, and fewer than ``k`` other rows give all of them.  Vectors that are null or
    hold a null or non-finite component take no part.  Products are exact while they stay below 2**53.

    Rows are cut into ranges of ids, queries into blocks; each range meets each query block in one task, and a query's
    best rows of all ranges are merged at the end.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).filter("id is not null and vector is not null")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    ranges, query_blocks = max(1, -(-total // _RANGE_ROWS)), max(1, -(-asking // _QUERY_ROWS))
    cuts = np.array(rows.approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else [])

    def quantise(batches):
        for batch in batches:
            matrix, at = as_matrix(batch.column("vector"))
            kept = batch.take(pa.array(at))
            ids = np.asarray(kept.column("id"))
            whole = np.floor(scale * matrix)
            yield pa.record_batch({"id": ids, "asks": kept.column("asks"), "part": np.searchsorted(cuts, ids, "right").astype(np.int32),
                                   "whole": pa.array([x.tobytes() for x in whole], pa.binary())})

    whole = rows.mapInArrow(quantise, "id long, asks boolean, part int, whole binary")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    offered = whole.select("id", "whole", "part", every(query_blocks).alias("asked"))
    queries = (whole.filter("asks").withColumn("asked", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
               .select("id", "whole", every(ranges).alias("part"), "asked"))

    def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by("id")
        parts = [np.frombuffer(x) for x in table["whole"].to_pylist()]
        width = max(map(len, parts), default=0)
        return np.asarray(table["id"]), np.array([np.pad(x, (0, width - len(x))) for x in parts]).reshape(len(parts), width)

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        (query_ids, left), (row_ids, right) = unpack(asked), unpack(offered)
        if not len(query_ids) or not len(row_ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        left, right = same_width(left, right)
        scores, ids = search_blocks(left, query_ids, right, row_ids, k)
        found = scores > -np.inf
        return pa.table({"query_id": np.repeat(query_ids, found.sum(1)), "id": ids[found], "score": scores[found].astype(np.int64)})

    found = (queries.groupBy("part", "asked").cogroup(offered.groupBy("part", "asked"))
             .applyInArrow(search, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
