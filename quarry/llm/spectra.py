"""Eigendecompositions that follow one more vector at a time, for code that runs inside Spark tasks."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x))``, one above each pole, and every pole minus every root.

    ``poles`` rise strictly and ``weights`` are above 0.  Each root is followed as its distance from the nearer pole beside
    it, so that differences keep their digits.  A step solves the equation in which the poles on either side are replaced by
    one each with the same value and slope; where that leaves the interval known to hold the root, the interval is halved.
    """
    size = len(poles)
    at = np.arange(size)
    width = np.append(np.diff(poles), 1.01 * weights.sum())
    middle = 1 + (weights[:, None] / (poles[:, None] - (poles + width / 2))).sum(0)
    upper = (middle < 0) & (at < size - 1)  # the root lies nearer to the next pole
    origin = np.where(upper, at + 1, at)
    gaps = poles[:, None] - poles[origin]
    low, high = np.where(upper, -width / 2, 0.0), np.where(upper, 0.0, np.where(at < size - 1, width / 2, width))
    root = np.clip(np.where(upper, -np.append(weights[1:], 0), weights), low + width * 1e-3, high - width * 1e-3)
    root = np.where((root > low) & (root < high), root, (low + high) / 2)
    below = (at[:, None] <= at).astype(float)
    ones = np.ones(size)
    for _ in range(100):
        away = gaps - root
        terms = weights[:, None] / away
        slopes = terms / away
        from_below, slope_left = ones @ (terms * below), ones @ (slopes * below)  # all at most 0, all at least 0
        from_above = ones @ terms - from_below
        slope_right = ones @ slopes - slope_left
        value = 1 + from_below + from_above
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        error = np.abs(value) / (1 + from_above - from_below)
        left, right = away[at, at], np.append(away[at[:-1] + 1, at[:-1]], 0)
        rest = value - slope_left * left - slope_right * right
        linear = (left + right) * value - left * right * (slope_left + slope_right)
        constant = left * right * value
        spread = np.sqrt(np.maximum(linear * linear - 4 * constant * rest, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(linear <= 0, (linear - spread) / (2 * rest), 2 * constant / (linear + spread))
            step[-1] = left[-1] + slope_left[-1] * left[-1] ** 2 / rest[-1]
        moved = root + step
        moved = np.where((moved > low) & (moved < high), moved, (low + high) / 2)
        root = np.where(error > 8 * _EPS * size, moved, root)
        if error.max() < 1e-8:  # each step squares the error
            break
    return poles[origin] + root, gaps - root


def add_outer(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors after ``added`` times its transpose is added to the matrix they describe.

    Eigenpairs that ``added`` hardly touches stay, and of equal eigenvalues all but one are turned out of its way; only the
    others take part in the secular equation.
    """
    parts = added @ vectors
    norm = np.sqrt(parts @ parts)
    if norm == 0:
        return values, vectors
    tiny = 8 * _EPS * max(values[-1], norm * norm)
    near = np.flatnonzero(np.diff(values) <= tiny)
    if len(near):
        vectors = vectors.copy()
        for i in near.tolist():
            length = np.hypot(parts[i], parts[i + 1])
            if length:
                c, s = parts[i + 1] / length, parts[i] / length
                vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                parts[i], parts[i + 1] = 0.0, length
    taking = np.flatnonzero(np.abs(parts) * norm > tiny)
    if not len(taking):
        return values, vectors
    poles = values[taking]
    roots, away = _secular_roots(poles, parts[taking] ** 2)
    # Weights for which these roots are exact: they keep the new vectors at right angles.
    size = len(taking)
    between = poles - poles[:, None]
    below = np.tri(size, size - 1, -1, dtype=bool)
    ratios = -away
    ratios[:, :-1] /= np.where(below, between[:, :-1], between[:, 1:])
    turned = np.copysign(np.sqrt(np.abs(ratios.prod(1))), parts[taking])[:, None] / away
    turned /= np.sqrt((turned * turned).sum(0))
    values, vectors = values.copy(), vectors.copy()
    values[taking], vectors[:, taking] = roots, vectors[:, taking] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number of vectors, their sums, and the eigendecomposition of their scatter around the mean."""

    def __init__(self, count: float, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.count, self.sums, self.values, self.vectors = count, sums, values, vectors

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0.0, np.zeros(width), np.zeros(width), np.eye(width))

    def add(self, vector: np.ndarray) -> None:
        if self.count:
            centred = (vector - self.sums / self.count) * np.sqrt(self.count / (self.count + 1))
            self.values, self.vectors = add_outer(self.values, self.vectors, centred)
        self.count += 1
        self.sums = self.sums + vector

    def merge(self, other: Spectrum) -> None:
        """Take in ``other``: one update for each of its eigenpairs and one for the distance between the means."""
        if self.count and other.count:
            shift = self.sums / self.count - other.sums / other.count
            spread = other.vectors * np.sqrt(np.maximum(other.values, 0))
            apart = shift * np.sqrt(self.count * other.count / (self.count + other.count))
            for added in np.vstack([spread.T, apart]):
                self.values, self.vectors = add_outer(self.values, self.vectors, added)
        elif other.count:
            self.values, self.vectors = other.values, other.vectors
        self.count += other.count
        self.sums = self.sums + other.sums
