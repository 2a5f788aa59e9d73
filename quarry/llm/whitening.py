"""Whitening of vectors by the eigenvectors of their covariance, found vector by vector and then refined."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.spectra import Spectrum
from quarry.llm.vectors import as_matrix
from quarry.session import run_dir

_MERGED_AT_ONCE = 16


class Whitening(NamedTuple):
    """Size and exact sums of the fitted vectors, and the wanted components, widest first."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray  # one column a component
    total_variance: float


def _whole(batch: pa.RecordBatch, width: int, scale: float, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors as ``floor(scale * x) + shift``, filled up to ``width``, and their rows in ``batch``."""
    matrix, at = as_matrix(batch.column("vector"))
    return np.floor(scale * np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))) + shift, at


def _merged(states: DataFrame, folder: str, merge: Callable[[list[list[np.ndarray]]], list[np.ndarray]]) -> list[np.ndarray]:
    """Merge the tasks' states, up to ``_MERGED_AT_ONCE`` in one task, until one is left.

    ``states`` has a number for each task, ``part``, and its arrays as bytes.  The first states are written before they are
    merged: they hold the work.
    """
    states.write.parquet(folder)
    states = states.sparkSession.read.parquet(folder)
    parts = (states.agg(F.max("part")).first()[0] or 0) + 1

    def unite(group: pa.Table) -> pa.Table:
        arrays = merge([[np.frombuffer(x) for x in row] for row in group.sort_by("part")["arrays"].to_pylist()])
        return pa.table({"part": [group["part"][0].as_py() // _MERGED_AT_ONCE], "arrays": [[x.tobytes() for x in arrays]]},
                        pa.schema([("part", pa.int64()), ("arrays", pa.list_(pa.binary()))]))

    while True:
        states = states.groupBy(F.floor(F.col("part") / _MERGED_AT_ONCE)).applyInArrow(unite, "part bigint, arrays array<binary>")
        parts = -(-parts // _MERGED_AT_ONCE)
        if parts == 1:
            return [np.frombuffer(x) for x in states.first()["arrays"]]


def _per_task(vectors: DataFrame, summarise: Callable[[Iterator[pa.RecordBatch]], list[np.ndarray]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        arrays = [np.ascontiguousarray(x, float).tobytes() for x in summarise(batches)]
        yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()], pa.int64()),
                               "arrays": pa.array([arrays], pa.list_(pa.binary()))})

    return vectors.mapInArrow(run, "part bigint, arrays array<binary>")


def _moments(vectors: DataFrame, folder: str, project: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """Covariance (divisor n) of what ``project`` makes of the vectors, which must lie around 0."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        count, sums, products = 0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            rows = project(batch)
            count, sums, products = count + len(rows), sums + rows.sum(0), products + rows.T @ rows
        return [np.array([count]), sums, products]

    count, sums, products = _merged(_per_task(vectors, summarise), folder, lambda states: [sum(x) for x in zip(*states, strict=True)])
    mean = sums / count
    return products.reshape(size, size) / count - np.outer(mean, mean)


def fit_whitening(vectors: DataFrame, width: int, components: int, scale: float, shift: int) -> Whitening | None:
    """Fit on all usable rows of column ``vector``; nothing if there are none.

    Each task follows its vectors with one centred rank-one update of an eigendecomposition a vector.  The tasks' spectra
    are merged by further updates, a few in one task.  A last pass takes the covariance in the basis found (Rayleigh-Ritz),
    which brings the components to double precision.  The driver holds matrices of ``width`` squared numbers.
    """
    folder = run_dir(vectors.sparkSession, "whitening")

    def follow(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        seen = Spectrum.empty(width)
        for batch in batches:
            for row in _whole(batch, width, scale, shift)[0]:
                seen.add(row)
        return _as_arrays(seen)

    def unite(states: list[list[np.ndarray]]) -> list[np.ndarray]:
        first, *others = [Spectrum(x[0][0], x[1], x[2], x[3].reshape(width, width)) for x in states]
        for other in others:
            first.merge(other)
        return _as_arrays(first)

    count, sums, _, basis = _merged(_per_task(vectors, follow), f"{folder}/spectra", unite)
    count, basis = int(count[0]), basis.reshape(width, width)
    if not count:
        return None
    small = _moments(vectors, f"{folder}/refinement", lambda batch: (_whole(batch, width, scale, shift)[0] - sums / count) @ basis, width)
    variances, turned = np.linalg.eigh((small + small.T) / 2)
    total, best = variances.sum(), np.argsort(-variances)[:components]
    best = best[variances[best] > width * np.finfo(float).eps * max(variances.max(), 0)]
    return Whitening(count, sums, variances[best], basis @ turned[:, best], float(total))


def _as_arrays(spectrum: Spectrum) -> list[np.ndarray]:
    return [np.array([spectrum.count]), spectrum.sums, spectrum.values, spectrum.vectors]


def whiten(vectors: DataFrame, components: int = 32, scale: float = 64.0, shift: int = 0, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Every usable vector along the widest components of all of them, each scaled to variance 1.

    Components become ``floor(scale * x) + shift``.  Returns one row per vector: its id, ``n`` (vectors fitted),
    ``deviation`` (sum over dimensions of ``(n * x - sum of x) ** 2``, exact; null if 64 bits can't hold it), ``whitened``
    and ``explained`` (share of all variance), both by component, and ``identity_error``, the largest absolute entry of the
    whitened values' covariance minus the identity.

    Vectors that are null or hold null or non-finite components are left out; shorter ones are filled up with zeros.  Rows
    with a null or shared id each give a row.  Components without variance are left out, so equal vectors have none.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    fit = fit_whitening(rows.select("vector"), width, components, scale, shift) if width > 0 else None
    id_type = vectors.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, deviation bigint, whitened array<double>"
    if fit is None:
        out, fit, error = rows.sparkSession.createDataFrame([], schema), Whitening(0, *[np.zeros(0)] * 3, 0.0), 0.0
    else:
        count, sums, scaled = fit.count, fit.sums, fit.directions / np.sqrt(fit.variances)
        kept = scaled.shape[1]

        def project(batch: pa.RecordBatch) -> np.ndarray:
            return (_whole(batch, width, scale, shift)[0] - sums / count) @ scaled

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                whole, at = _whole(batch, width, scale, shift)
                apart = count * whole - sums
                fits = (apart * apart).sum(1) < 2**63
                whole_numbers = np.where(fits[:, None], apart, 0).astype(np.int64)
                yield pa.record_batch({
                    "id": batch.column("id").take(pa.array(at)),
                    "deviation": pa.array((whole_numbers * whole_numbers).sum(1), mask=~fits),
                    "whitened": pa.FixedSizeListArray.from_arrays(project(batch).ravel(), kept).cast(pa.list_(pa.float64()))
                    if kept else pa.array([[]] * len(at), pa.list_(pa.float64()))})

        error = 0.0
        if kept:
            spread = _moments(rows.select("vector"), run_dir(rows.sparkSession, "whitening"), project, kept)
            error = float(np.abs(spread - np.eye(kept)).max())
        out = rows.mapInArrow(describe, schema)
    explained = [F.lit(float(x / fit.total_variance)) for x in fit.variances]
    return out.select(F.col("id").alias(id_column), F.lit(fit.count).cast("long").alias("n"), "deviation", "whitened",
                      F.array(*explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
