"""Columns of number arrays as NumPy matrices, for code that runs inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors as rows of doubles, and which rows of ``column`` they are.

    A vector is usable if neither it nor a component is null and every component is finite.  Shorter vectors are
    filled up with zeros, which changes neither products nor lengths.
    """
    sizes = np.asarray(pc.fill_null(pc.list_value_length(column), 0), np.int64)
    flat = column.flatten()
    values = np.asarray(pc.fill_null(flat.cast(pa.float64()), float("nan")))
    row = np.repeat(np.arange(len(column)), sizes)
    usable = np.asarray(column.is_valid()).astype(bool)
    usable[row[~np.isfinite(values)]] = False
    matrix = np.zeros((len(column), int(sizes.max(initial=0))))
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return matrix[usable], np.flatnonzero(usable)


def same_width(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices filled up with zero columns to the wider one's width."""
    width = max(left.shape[1], right.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (left, right))
