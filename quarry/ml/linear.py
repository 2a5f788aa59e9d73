"""Linear models from distributed sufficient statistics.

One Spark pass reduces the rows of each group (a fold, a split) to
n, sum x, sum y, X'X, X'y and y'y: every partition computes its part with
NumPy and Spark sums the parts per group.  Least squares, ridge and lasso
fits, their cross-validation and R^2 scores then need only these p x p
statistics, which the driver solves directly; the training rows never leave
the executors and cross-validation costs one scan instead of one per fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Stats:
    """Sufficient statistics of a set of rows, with y shifted by ``shift``."""

    n: float
    sx: np.ndarray
    sy: float
    xtx: np.ndarray
    xty: np.ndarray
    yty: float
    shift: float = 0.0

    def __add__(self, other: Stats) -> Stats:
        return Stats(self.n + other.n, self.sx + other.sx, self.sy + other.sy, self.xtx + other.xtx,
                     self.xty + other.xty, self.yty + other.yty, self.shift)

    def __sub__(self, other: Stats) -> Stats:
        return Stats(self.n - other.n, self.sx - other.sx, self.sy - other.sy, self.xtx - other.xtx,
                     self.xty - other.xty, self.yty - other.yty, self.shift)

    def centred(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Centred Gram matrix, centred X'y, mean x and mean (shifted) y."""
        mx = self.sx / self.n
        my = self.sy / self.n
        sxx = self.xtx - self.n * np.outer(mx, mx)
        sxy = self.xty - self.n * mx * my
        return (sxx + sxx.T) / 2.0, sxy, mx, my


def _partial_stats(p: int):
    import pandas as pd

    def partial(batches):
        acc: dict = {}
        for pdf in batches:
            for g, part in pdf.groupby("g", sort=False, dropna=False):
                x = part[[f"x{i}" for i in range(p)]].to_numpy(dtype=float, na_value=np.nan)
                y = part["y"].to_numpy(dtype=float, na_value=np.nan)
                ok = ~np.isnan(y) & ~np.isnan(x).any(axis=1)
                x, y = x[ok], y[ok]
                if len(y) == 0:
                    continue
                cur = acc.setdefault(g, [0.0, np.zeros(p), 0.0, np.zeros((p, p)), np.zeros(p), 0.0])
                cur[0] += len(y)
                cur[1] += x.sum(axis=0)
                cur[2] += y.sum()
                cur[3] += x.T @ x
                cur[4] += x.T @ y
                cur[5] += y @ y
        rows = [{"g": g, "n": v[0], "sx": v[1].tolist(), "sy": v[2], "xtx": v[3].ravel().tolist(),
                 "xty": v[4].tolist(), "yty": v[5]} for g, v in acc.items()]
        yield pd.DataFrame(rows, columns=["g", "n", "sx", "sy", "xtx", "xty", "yty"])

    return partial


def sufficient_stats(df: DataFrame, features: Sequence[Column], label: Column, group: Column | None = None,
                     shift: float = 0.0) -> dict:
    """Per-group statistics of (features, label - shift); rows with a null are skipped.

    The result size is groups x p^2 numbers, independent of the row count.
    """
    p = len(features)
    g = (group if group is not None else F.lit("all")).cast("string")
    data = df.select(g.alias("g"), *[f.cast("double").alias(f"x{i}") for i, f in enumerate(features)],
                     (label.cast("double") - F.lit(shift)).alias("y"))
    schema = "g string, n double, sx array<double>, sy double, xtx array<double>, xty array<double>, yty double"
    partials = data.mapInPandas(_partial_stats(p), schema)
    if p == 0:
        partials = partials.withColumn("sx", F.array(F.lit(0.0))).withColumn("xty", F.array(F.lit(0.0))) \
            .withColumn("xtx", F.array(F.lit(0.0)))
    reduced = partials.groupBy("g").agg(
        F.sum("n").alias("n"), F.sum("sy").alias("sy"), F.sum("yty").alias("yty"),
        Summarizer.sum(array_to_vector("sx")).alias("sx"), Summarizer.sum(array_to_vector("xtx")).alias("xtx"),
        Summarizer.sum(array_to_vector("xty")).alias("xty"))
    out = {}
    for r in reduced.collect():
        k = max(p, 1)
        out[r["g"]] = Stats(r["n"], r["sx"].toArray()[:p], r["sy"], r["xtx"].toArray().reshape(k, k)[:p, :p],
                            r["xty"].toArray()[:p], r["yty"], shift)
    return out


def total(stats: dict, keys: Sequence | None = None) -> Stats:
    keys = list(stats) if keys is None else list(keys)
    out = stats[keys[0]]
    for k in keys[1:]:
        out = out + stats[k]
    return out


def fit_least_squares(s: Stats, rcond: float = 1e-12) -> tuple[float, np.ndarray]:
    """Least squares with an intercept; the least-norm solution when several minimise the error."""
    sxx, sxy, mx, my = s.centred()
    if len(sxy) == 0:
        return my + s.shift, np.zeros(0)
    scale = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
    keep = scale > 1e-12 * max(1.0, scale.max(initial=0.0))
    b = np.zeros(len(sxy))
    if keep.any():
        sub = sxx[np.ix_(keep, keep)]
        b[keep] = np.linalg.pinv(sub, rcond=rcond, hermitian=True) @ sxy[keep]
    return float(my - mx @ b + s.shift), b


def fit_ridge(s: Stats, alpha: float) -> tuple[float, np.ndarray]:
    """Minimise SSE + alpha * |b|^2, intercept unpenalised."""
    if alpha == 0:
        return fit_least_squares(s)
    sxx, sxy, mx, my = s.centred()
    b = np.linalg.solve(sxx + alpha * np.eye(len(sxy)), sxy)
    return float(my - mx @ b + s.shift), b


def _lasso_cd(g: np.ndarray, c: np.ndarray, lam: float, beta: np.ndarray, live: np.ndarray, sweeps: int,
              tol: float) -> np.ndarray:
    """Cyclic coordinate descent on 0.5 b'Gb - c'b + lam |b|_1."""
    resid = c - g @ beta
    for _ in range(sweeps):
        biggest = 0.0
        for j in np.flatnonzero(live):
            gjj = g[j, j]
            rho = resid[j] + gjj * beta[j]
            new = np.sign(rho) * max(abs(rho) - lam, 0.0) / gjj
            delta = new - beta[j]
            if delta != 0.0:
                resid -= g[:, j] * delta
                beta[j] = new
                biggest = max(biggest, abs(delta))
        if biggest <= tol * max(1.0, np.abs(beta).max(initial=0.0)):
            break
    return beta


def _lasso_objective(g: np.ndarray, c: np.ndarray, lam: float, x: np.ndarray) -> float:
    return float(0.5 * x @ g @ x - c @ x + lam * np.abs(x).sum())


def lasso_minimiser(g: np.ndarray, c: np.ndarray, lam: float, live: np.ndarray) -> np.ndarray:
    """Exact minimiser of 0.5 b'Gb - c'b + lam |b|_1 by feature-sign search.

    A short coordinate-descent run gives a starting support.  Each step then
    solves the optimality conditions on the current support with fixed signs,
    G_AA b_A = c_A - lam s_A, and moves towards that solution only as far as
    the lowest objective along the segment (stopping where a coefficient
    changes sign and leaves the support).  When the support is optimal, the
    most violating zero coefficient (|c_j - (G b)_j| > lam) joins it.  The
    objective falls at every step, so the search ends after finitely many.
    """
    p = len(c)
    x = _lasso_cd(g, c, lam, np.zeros(p), live, 200, 1e-9)
    scale = max(np.abs(c).max(initial=0.0), lam, 1e-300)
    tol = 1e-11 * scale
    for _ in range(20 * p + 100):
        grad = g @ x - c
        active = np.flatnonzero(x != 0.0)
        theta = np.sign(x)
        nonzero_ok = np.all(np.abs(grad[active] + lam * theta[active]) <= tol) if len(active) else True
        if nonzero_ok:
            inactive = np.flatnonzero(live & (x == 0.0))
            if len(inactive) == 0:
                return x
            viol = np.abs(grad[inactive])
            worst = int(np.argmax(viol))
            if viol[worst] <= lam + tol:
                return x
            j = inactive[worst]
            theta[j] = -np.sign(grad[j])
            active = np.append(active, j)
        sub = g[np.ix_(active, active)]
        target = np.zeros(p)
        try:
            target[active] = np.linalg.solve(sub, c[active] - lam * theta[active])
        except np.linalg.LinAlgError:
            target[active] = np.linalg.lstsq(sub, c[active] - lam * theta[active], rcond=None)[0]
        # Candidates: the full step and every point where an active coefficient crosses zero.
        cands = [target]
        d = target - x
        for k in active:
            if x[k] != 0.0 and np.sign(target[k]) != np.sign(x[k]) and d[k] != 0.0:
                t = -x[k] / d[k]
                if 0.0 < t < 1.0:
                    pt = x + t * d
                    pt[k] = 0.0
                    cands.append(pt)
        best = min(cands, key=lambda z: _lasso_objective(g, c, lam, z))
        if _lasso_objective(g, c, lam, best) >= _lasso_objective(g, c, lam, x) - 1e-15 * scale and nonzero_ok:
            return x
        best[np.abs(best) < 1e-300] = 0.0
        x = best
    return x


def fit_lasso_normalised(s: Stats, alpha: float) -> tuple[float, np.ndarray]:
    """Lasso on design columns centred and scaled to unit Euclidean norm.

    Minimises (1/(2n)) SSE + alpha * |beta|_1 over the normalised columns,
    using only their Gram matrix; coefficients are returned divided back by
    the column norms.  alpha = 0 is least squares.
    """
    if alpha == 0:
        return fit_least_squares(s)
    sxx, sxy, mx, my = s.centred()
    norms = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
    live = norms > 1e-12 * max(1.0, norms.max(initial=0.0))
    d = np.where(live, norms, 1.0)
    g = sxx / np.outer(d, d)
    c = sxy / d
    beta = lasso_minimiser(g, c, s.n * alpha, live)
    b = np.where(live, beta / d, 0.0)
    return float(my - mx @ b + s.shift), b


def ranked_terms(names: Sequence[str], intercept: float, b: np.ndarray) -> list[tuple[str, float, int | None]]:
    """(term, coefficient, rank) rows: rank 1 for the largest |coefficient|, ties by name; intercept unranked."""
    order = sorted(range(len(names)), key=lambda i: (-abs(b[i]), names[i]))
    rank = {i: k + 1 for k, i in enumerate(order)}
    return [(names[i], float(b[i]), rank[i]) for i in range(len(names))] + [("intercept", float(intercept), None)]
