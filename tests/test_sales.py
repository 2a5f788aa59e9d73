import numpy as np
import pandas as pd
import pytest

from quarry.ml.linear import Stats, fit_lasso_normalised, fit_least_squares, fit_ridge


def test_lasso_meets_optimality_conditions():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 12))
    x[:, 3] = x[:, 2] + 0.01 * rng.normal(size=300)
    y = x @ rng.normal(size=12) + rng.normal(size=300)
    s = Stats(300, x.sum(0), y.sum(), x.T @ x, x.T @ y, y @ y)
    for alpha in (0.01, 0.05, 0.2):
        _, b = fit_lasso_normalised(s, alpha)
        xc = x - x.mean(0)
        norms = np.sqrt((xc ** 2).sum(0))
        xn, beta = xc / norms, b * norms
        grad = xn.T @ (y - y.mean() - xn @ beta) / 300
        active = beta != 0
        assert np.allclose(grad[active], alpha * np.sign(beta[active]), atol=1e-8)
        assert (np.abs(grad[~active]) <= alpha + 1e-8).all()


def test_least_squares_min_norm_on_rank_deficient_design():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 3))
    x = np.column_stack([x, x[:, 0] + x[:, 1], np.zeros(50)])
    y = x[:, 0] * 2 + rng.normal(size=50)
    s = Stats(50, x.sum(0), y.sum(), x.T @ x, x.T @ y, y @ y)
    _, b = fit_least_squares(s)
    ref = np.linalg.pinv(x - x.mean(0)) @ (y - y.mean())
    assert np.allclose(b, ref, atol=1e-9)
    assert fit_ridge(s, 0.0)[1].tolist() == b.tolist()
