"""Near-duplicate vectors by cosine, found with cover trees that are traversed in pairs."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.components import connected_components
from quarry.llm.vectors import as_matrix, same_width
from quarry.session import run_dir

_TREE_ROWS = 4096
_PIVOTS = 256
_RADII = (1.0, 0.5, 0.25, 0.125)
_SLACK = 1e-9  # covers rounding in the bounds; links themselves are decided by the cosine
_CHUNK = 512


class Level(NamedTuple):
    """One level of a cover tree: the point at the centre of each node, how far its points reach, each point's node."""

    centres: np.ndarray
    reach: np.ndarray
    node: np.ndarray


def cover_tree(unit: np.ndarray) -> list[Level]:
    """Nested levels over unit vectors, coarsest first.

    Each level's centres cover all points within its radius, lie further apart than that, and include the centres of
    the level above; radii halve from level to level.  A level with more than half as many nodes as the next finer one
    is left out, since it would hardly save comparisons there; so nodes that hold the same points appear once.
    """
    levels: list[Level] = []
    centres = np.zeros(0, np.int64)
    for radius in _RADII:
        order = np.concatenate([centres, np.setdiff1d(np.arange(len(unit)), centres)])
        node, found = np.full(len(unit), -1), []
        for at in range(0, len(order), _CHUNK):
            rows = order[at:at + _CHUNK]
            rows = rows[node[rows] < 0]
            near = unit[rows] @ unit.T >= 1 - radius * radius / 2
            for i, covered in zip(rows.tolist(), near):
                if node[i] < 0:
                    node[covered & (node < 0)] = len(found)
                    node[i] = len(found)
                    found.append(i)
        centres = np.array(found)
        levels.append(Level(centres, np.zeros(0), node))
    kept = levels[-1:]
    for level in reversed(levels[:-1]):
        if 2 * len(level.centres) <= len(kept[0].centres):
            kept.insert(0, level)
    for k in range(len(kept) - 1, -1, -1):
        centres, _, node = kept[k]
        if k < len(kept) - 1:
            node = node[kept[k + 1].centres][kept[k + 1].node]  # a node's points are those of its children
        reach = np.zeros(len(centres))
        np.maximum.at(reach, node, np.linalg.norm(unit - unit[centres][node], axis=1))
        kept[k] = Level(centres, reach, node)
    return kept


def _in_reach(a: np.ndarray, tree_a: list[Level], b: np.ndarray, tree_b: list[Level], distance: float) -> tuple[np.ndarray, np.ndarray]:
    """Points of either tree in nodes that may hold a point within ``distance`` of the other tree's points.

    Descends both trees together.  A pair of nodes is dropped when its centres are further apart than both reaches and
    the distance; only nodes of pairs that remain are looked at on the next level.
    """
    left, right = np.arange(len(a)), np.arange(len(b))
    for k in range(max(len(tree_a), len(tree_b))):
        one, two = tree_a[min(k, len(tree_a) - 1)], tree_b[min(k, len(tree_b) - 1)]
        nodes_a, nodes_b = np.unique(one.node[left]), np.unique(two.node[right])
        reach_a, reach_b = one.reach[nodes_a], two.reach[nodes_b]
        products = a[one.centres[nodes_a]] @ b[two.centres[nodes_b]].T
        widest = reach_a.max(initial=0) + reach_b.max(initial=0) + distance + _SLACK
        i, j = np.nonzero(products >= 1 - widest * widest / 2 - _SLACK)
        apart = np.sqrt(np.maximum(0, 2 - 2 * products[i, j]))
        near = apart <= reach_a[i] + reach_b[j] + distance + _SLACK
        left = left[np.isin(one.node[left], nodes_a[i[near]])]
        right = right[np.isin(two.node[right], nodes_b[j[near]])]
    return left, right


def _linked(a: np.ndarray, ids_a: np.ndarray, b: np.ndarray, ids_b: np.ndarray, cosine: float, same: bool):
    """Of each point with a link: its id, its number of links here, and the smallest id that these links lead to."""
    count_a, count_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    ids = np.concatenate([ids_a, ids_b])
    label = np.arange(len(ids))
    for at in range(0, len(a), _CHUNK):
        near = a[at:at + _CHUNK] @ b.T >= cosine
        if same:
            near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        count_a[at:at + _CHUNK] = near.sum(1)
        count_b += near.sum(0)
        for i in np.flatnonzero(near.any(1)).tolist():
            found = np.unique(label[np.append(np.flatnonzero(near[i]) + len(a), at + i)])
            if len(found) > 1:
                label[np.isin(label, found)] = found[0]
    if same:
        for i in range(len(a)):
            if label[i] != label[i + len(a)] and count_a[i]:
                both = label[i], label[i + len(a)]
                label[label == max(both)] = min(both)
        count_b[:] = 0
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, label, ids)
    count = np.concatenate([count_a, count_b])
    linked = count > 0
    return ids[linked], count[linked], least[label[linked]]


def _unit(stored: np.ndarray) -> np.ndarray:
    """Rows as doubles of length one."""
    whole = stored.astype(np.float64)
    return whole / np.linalg.norm(whole, axis=1, keepdims=True)


def block_pairs(blocks: DataFrame) -> DataFrame:
    """Every two rows of ``blocks`` once, each with itself included, as the structs ``one`` and ``two``.

    Tasks read the blocks where they are stored, so pairs take no disk: shuffling them would copy each block once for
    every other one.
    """
    row = F.struct(*blocks.columns)
    return (blocks.select(row.alias("one")).hint("shuffle_replicate_nl")
            .join(blocks.select(row.alias("two")), F.col("one.block") <= F.col("two.block")))


def near_vectors(vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """Links between vectors whose cosine, in double precision, is at least ``cosine``.

    Returns per row of ``vectors``: its id, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    id reachable by links, itself included) and ``kept``, true for the row that stands for its component.  Vectors that
    are null, zero or hold a null or non-finite component link with nothing.  Ids are taken as unique: rows that share
    one also share its links.

    Vectors are dealt into blocks by the nearest of a few pivots, so that like vectors share a block; a cover tree is
    built over each block and stored with it, and every two blocks meet once in a task that descends both trees.  Work
    grows with the square of the rows, stored and shuffled bytes with the rows.  A dense group so returns
    counts and one link per vector, never its pairs.  The pivots are at most 256 rows; they only shape the blocks.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "near_vectors")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    pivots, _ = as_matrix(pa.array(
        [r.vector for r in rows.filter("vector is not null").orderBy(F.xxhash64("id"), "id").limit(_PIVOTS).collect()],
        pa.list_(pa.float64())))
    kind = np.float32 if rows.schema["vector"].dataType.elementType == T.FloatType() else np.float64  # as exact as the input

    def place(batches):
        for batch in batches:
            matrix, at = as_matrix(batch.column("vector"))
            some = np.linalg.norm(matrix, axis=1) > 0
            matrix, at = matrix[some], at[some]
            left, right = same_width(_unit(matrix), pivots)
            pivot = (left @ right.T).argmax(1) if len(pivots) else np.zeros(len(at), int)
            yield pa.record_batch({"id": batch.column("id").take(pa.array(at)), "pivot": pivot.astype(np.int32),
                                   "stored": pa.array([x.tobytes() for x in matrix.astype(kind)], pa.binary())})

    rows.mapInArrow(place, "id long, pivot int, stored binary").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed").filter("id is not null")
    blocks, first, parts, room = 0, [0] * _PIVOTS, [1] * _PIVOTS, 0
    for pivot, count in sorted(tuple(r) for r in placed.groupBy("pivot").count().collect()):
        if count > room:
            parts[pivot] = -(-count // _TREE_ROWS)
            blocks, room = blocks + parts[pivot], _TREE_ROWS * parts[pivot]
        first[pivot], room = blocks - parts[pivot], (room - count if parts[pivot] == 1 else 0)
    at = F.col("pivot") + 1
    block = F.element_at(F.lit(first), at) + F.pmod(F.xxhash64("id"), F.element_at(F.lit(parts), at))

    def grow(table: pa.Table) -> pa.Table:
        stored = [np.frombuffer(x, kind) for x in table["stored"].to_pylist()]
        width = max(map(len, stored))
        stored = np.stack([np.pad(x, (0, width - len(x))) for x in stored])
        tree = [x for level in cover_tree(_unit(stored)) for x in (level.centres, level.reach, level.node)]
        return pa.table({"block": table["block"][:1].cast(pa.int32()), "ids": pa.array([np.asarray(table["id"]).tobytes()]),
                         "width": pa.array([width], pa.int32()), "stored": pa.array([stored.tobytes()]),
                         "tree": pa.array([[x.astype(float).tobytes() for x in tree]], pa.list_(pa.binary()))})

    (placed.select(block.cast("int").alias("block"), "id", "stored").repartition(max(1, blocks), "block").groupBy("block")
     .applyInArrow(grow, "block int, ids binary, width int, stored binary, tree array<binary>")
     .write.parquet(f"{folder}/blocks"))

    def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, list[Level]]:
        flat = [np.frombuffer(x) for x in row["tree"]]
        tree = [Level(flat[k].astype(int), flat[k + 1], flat[k + 2].astype(int)) for k in range(0, len(flat), 3)]
        return np.frombuffer(row["ids"], np.int64), _unit(np.frombuffer(row["stored"], kind).reshape(-1, row["width"])), tree

    def meet(batches):
        for batch in batches:
            for at in range(len(batch)):
                one, two = batch.column("one")[at].as_py(), batch.column("two")[at].as_py()
                same = one["block"] == two["block"]
                (ids_a, a, tree_a), (ids_b, b, tree_b) = unpack(one), unpack(two)
                a, b = same_width(a, b)
                left, right = _in_reach(a, tree_a, b, tree_b, math.sqrt(max(0, 2 - 2 * cosine)))
                if same:
                    left = right = np.union1d(left, right)
                ids, links, least = _linked(a[left], ids_a[left], b[right], ids_b[right], cosine, same)
                yield pa.record_batch({"id": ids, "links": links, "least": least})

    (block_pairs(spark.read.parquet(f"{folder}/blocks")).mapInArrow(meet, "id long, links long, least long")
     .write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    return (rows.select("id").join(counts, "id", "left").join(components, "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))
