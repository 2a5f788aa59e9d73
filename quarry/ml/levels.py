"""Linear models in which one column has very many levels, such as a store or a car model.

Each level of that column is a 0/1 feature, so a matrix of all features would grow with the square of the levels.  Here only
sums per level are kept.  For given other coefficients every level's coefficient follows from its own sums; put into the
equations, that leaves a system as small as the other features.  The driver holds a few numbers for each level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.ml.encoding import Design
from quarry.ml.linear import Stats, lasso_minimiser, sufficient_stats

_FLAT = 2.0**40  # steps after which a line counts as flat


class LevelModel(NamedTuple):
    """Intercept, coefficients of the other features, and those of the levels (0 for the first, which has no feature)."""

    intercept: float
    weights: np.ndarray
    levels: np.ndarray


@dataclass
class LevelStats:
    """Sums over a set of rows: moments of the other features and the label, and each level's rows, features and labels."""

    rest: Stats
    rows: np.ndarray
    features: np.ndarray
    labels: np.ndarray

    def __add__(self, other: LevelStats) -> LevelStats:
        return LevelStats(self.rest + other.rest, self.rows + other.rows, self.features + other.features, self.labels + other.labels)

    def __sub__(self, other: LevelStats) -> LevelStats:
        return LevelStats(self.rest - other.rest, self.rows - other.rows, self.features - other.features, self.labels - other.labels)

    @property
    def n(self) -> float:
        return self.rest.n

    def equations(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Products of (1, other features) with themselves and with the label, and their sums per level."""
        s = self.rest
        products = np.block([[np.array([[s.n]]), s.sx[None]], [s.sx[:, None], s.xtx]])
        return products, np.append(s.sy, s.xty), np.column_stack([self.rows, self.features])

    def counted(self) -> np.ndarray:
        """Levels that have a coefficient here: not the first, not without rows, and not holding all of them."""
        found = (self.rows > 0) & (self.rows < self.n)
        found[:1] = False
        return found


def level_stats(df: DataFrame, features: Sequence[Column], column: str, levels: Sequence, label: Column,
                group: Column | None = None, shift: float = 0.0) -> dict[str, LevelStats]:
    """Per ``group``, the sums over its rows; ``levels`` lists the values of ``column``.  Rows with a null feature are skipped.

    A level with a large share of the rows is summed in every task before it is shuffled.
    """
    group = (group if group is not None else F.lit("all")).cast("string")
    names = [f"x{i}" for i in range(len(features))]
    data = df.select(group.alias("g"), F.col(column).alias("level"), (label.cast("double") - F.lit(shift)).alias("y"),
                     *[f.cast("double").alias(n) for f, n in zip(features, names, strict=True)]).dropna(subset=["y", *names])
    rest = sufficient_stats(data, [F.col(n) for n in names], F.col("y"), F.col("g"))
    place = {level: i for i, level in enumerate(levels)}
    size = len(place)
    found = {g: LevelStats(s, np.zeros(size), np.zeros((size, len(names))), np.zeros(size)) for g, s in rest.items()}
    for stats in found.values():
        stats.rest.shift = shift
    for g, level, rows, labels, *sums in data.groupBy("g", "level").agg(F.count("*"), F.sum("y"), *map(F.sum, names)).collect():
        at, stats = place[level], found[g]
        stats.rows[at], stats.labels[at], stats.features[at] = rows, labels, sums
    return found


def fit_ridge(s: LevelStats, alpha: float = 0.0) -> LevelModel:
    """Minimise SSE + ``alpha`` * |b|^2, the intercept unpenalised; without a penalty the smallest b that minimises SSE."""
    products, with_label, sums = s.equations()
    here = s.counted()
    sums, labels, share = sums[here], s.labels[here], 1 / (s.rows[here] + alpha)
    penalised = np.diag(np.append(0.0, np.ones(len(with_label) - 1)))
    matrix = products + alpha * penalised - sums.T @ (sums * share[:, None])
    right = with_label - sums.T @ (labels * share)
    size = np.sqrt(np.diag(products))
    size[size == 0] = 1.0
    values, vectors = np.linalg.eigh((matrix + matrix.T) / 2 / np.outer(size, size))
    vectors = vectors / size[:, None]
    fixed = values > 1e-11
    found = vectors[:, fixed] @ ((vectors[:, fixed].T @ right) / values[fixed])
    if not fixed.all():  # other coefficients fit as well: take the shortest
        free = vectors[:, ~fixed]
        length = penalised + sums.T @ (sums * share[:, None] ** 2)
        pull = sums.T @ (labels * share**2) - length @ found
        found = found + free @ np.linalg.lstsq(free.T @ length @ free, free.T @ pull, rcond=None)[0]
    levels = np.zeros(len(s.rows))
    levels[here] = (labels - sums @ found) * share
    return LevelModel(float(found[0] + s.rest.shift), found[1:], levels)


def fit_lasso(s: LevelStats, alpha: float) -> LevelModel:
    """Minimise SSE / (2n) + ``alpha`` * |b|_1 over features centred and scaled to length 1; b is on the features' own scale.

    For given other coefficients a level's best one is its residual sum, shrunk towards 0.  Which levels are not 0, and their
    signs, make a small lasso problem for the others; the two take turns until nothing changes.
    """
    if alpha == 0:
        return fit_ridge(s)
    products, with_label, sums = s.equations()
    here = s.counted()
    sums, labels, rows = sums[here], s.labels[here], s.rows[here]
    norms = np.sqrt(np.maximum(np.diag(products)[1:] - products[0, 1:] ** 2 / s.n, 0))
    live = norms > 1e-9 * np.sqrt(np.maximum(np.diag(products)[1:], 1e-300))
    norms = np.where(live, norms, 1.0)
    limit = s.n * alpha
    limits = limit * np.sqrt(rows * (1 - rows / s.n))

    def shrunk(found: np.ndarray) -> np.ndarray:
        left = labels - sums @ found
        return np.sign(left) * np.maximum(np.abs(left) - limits, 0)

    def rising(found: np.ndarray, step: np.ndarray) -> bool:
        """Whether the loss grows from here on along ``step``."""
        signs = np.where(found[1:] != 0, np.sign(found[1:]) * step[1:], np.abs(step[1:]))
        terms = [(products @ found) * step, -with_label * step, (sums.T @ (shrunk(found) / rows)) * step, limit * norms * signs]
        terms = np.concatenate(terms)
        return terms.sum() > -1e-13 * np.abs(terms).sum()

    sizes = np.append(np.sqrt(s.n), norms)
    steady = 1e-9 * np.maximum(np.diag(products), 1e-300)  # keeps each step bounded where levels explain another feature
    found = np.append(with_label[0] / s.n, np.zeros(len(norms)))
    for _ in range(1000):
        left = shrunk(found)
        on = left != 0
        chosen, share = sums[on], 1 / rows[on]
        matrix = products + np.diag(steady) - chosen.T @ (chosen * share[:, None])
        right = with_label + steady * found - chosen.T @ ((labels[on] - limits[on] * np.sign(left[on])) * share)
        across = matrix[1:, 0] / matrix[0, 0]
        small, aim = matrix[1:, 1:] - np.outer(across, matrix[0, 1:]), right[1:] - across * right[0]
        weights = lasso_minimiser(small / np.outer(norms, norms), aim / norms, limit, live) / norms
        step = np.append((right[0] - matrix[0, 1:] @ weights) / matrix[0, 0], weights) - found
        if rising(found, step):
            break
        low, high = 0.0, 1.0
        while high < _FLAT and not rising(found + high * step, step):
            low, high = high, 2 * high
        if high == _FLAT:  # nothing changes along this line
            high = 1.0
        else:
            for _ in range(60):
                middle = (low + high) / 2
                low, high = (low, middle) if rising(found + middle * step, step) else (middle, high)
        found = found + high * step
        if np.abs(high * step * sizes).max() <= 1e-11 * np.abs(found * sizes).max():
            break
    else:
        raise ArithmeticError("the lasso did not settle")
    levels = np.zeros(len(s.rows))
    levels[here] = shrunk(found) / rows
    return LevelModel(float(found[0] + s.rest.shift), found[1:], levels)


def r2_score(s: LevelStats, model: LevelModel) -> float:
    """1 - SSE / SST of the model on the summed rows; NaN if all labels are equal."""
    products, with_label, sums = s.equations()
    found = np.append(model.intercept - s.rest.shift, model.weights)
    error = s.rest.yty - 2 * with_label @ found + found @ products @ found
    error += (model.levels * (s.rows * model.levels - 2 * (s.labels - sums @ found))).sum()
    spread = s.rest.yty - s.rest.sy**2 / s.n
    return float(1 - error / spread) if spread > 0 else float("nan")


def predicted(df: DataFrame, design: Design, model: LevelModel, name: str) -> DataFrame:
    """``df`` with the model's value in column ``name``; null where a number is null.  An unknown level adds nothing.

    The levels' coefficients are joined as a table, so the plan doesn't grow with their number.
    """
    value = F.lit(model.intercept)
    for feature, weight in zip(design.narrow_features(), model.weights, strict=True):
        value = value + F.lit(float(weight)) * feature
    wide = design.widest()
    level_type = df.schema[wide["column"]].dataType.simpleString()
    levels = [(level, float(weight)) for level, weight in zip(wide["levels"], model.levels, strict=True)]
    table = df.sparkSession.createDataFrame(levels, f"_level {level_type}, _weight double")
    joined = df.join(table, F.col(f"`{wide['column']}`").eqNullSafe(F.col("_level")), "left")
    return joined.withColumn(name, value + F.coalesce("_weight", F.lit(0.0))).drop("_level", "_weight")
