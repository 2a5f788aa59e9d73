"""Linear models with many levels against NumPy on the full design."""

import numpy as np
import pandas as pd
import pytest

from quarry.ml.levels import LevelStats, fit_lasso, fit_ridge, r2_score
from quarry.ml.linear import Stats
from quarry.plans import pricing as P


def summed(z, level, y, size):
    per_level = np.stack([np.bincount(level, x, size) for x in z.T], axis=1)
    rest = Stats(len(y), z.sum(0), y.sum(), z.T @ z, z.T @ y, y @ y)
    return LevelStats(rest, np.bincount(level, minlength=size).astype(float), per_level, np.bincount(level, y, size))


@pytest.mark.parametrize("seed", range(12))
def test_fits_equal_the_full_design(seed):
    """Also where features depend on one another, the first level is missing or a level holds every row."""
    random = np.random.default_rng(seed)
    n, size = int(random.integers(5, 150)), int(random.integers(2, 12))
    z = random.normal(size=(n, 4))
    level = random.integers(seed % 2, size if seed % 5 else seed % 2 + 1, n)
    z[:, 1] = [z[:, 1], level * 2.0, z[:, 0], np.zeros(n)][seed % 4]
    y = 10 * random.normal(size=n) + 7 * level
    stats = summed(z, level, y, size)
    full = np.column_stack([z, *[(level == i).astype(float) for i in range(1, size)]])
    centred, aim = full - full.mean(0), y - y.mean()
    for alpha, want in ((0.0, np.linalg.pinv(centred, rcond=1e-9) @ aim),
                        (1.0, np.linalg.solve(centred.T @ centred + np.eye(full.shape[1]), centred.T @ aim))):
        model = fit_ridge(stats, alpha)
        assert np.allclose([*model.weights, *model.levels[1:]], want, atol=1e-7)
        error = aim - centred @ want
        assert r2_score(stats, model) == pytest.approx(1 - error @ error / (aim @ aim))
    for alpha in (0.01, 0.5):
        model = fit_lasso(stats, alpha)
        b, norms = np.array([*model.weights, *model.levels[1:]]), np.sqrt((centred**2).sum(0))
        live = norms > 1e-9
        pull = (centred.T @ (aim - centred @ b))[live] / norms[live] / n
        b = b[live]
        assert (np.abs(pull) <= alpha + 1e-7).all() and np.allclose(pull[b != 0], alpha * np.sign(b[b != 0]), atol=1e-7)


def test_twenty_thousand_levels_meet_the_lasso_conditions():
    random = np.random.default_rng(1)
    size, n = 20_000, 100_000
    level, z = random.integers(0, size, n), random.normal(size=(n, 3))
    y = z @ [1.0, 2.0, 0.0] + 3 * random.normal(size=size)[level] + random.normal(size=n)
    model = fit_lasso(summed(z, level, y, size), 3e-5)
    error = y - model.intercept - z @ model.weights - model.levels[level]
    rows = np.bincount(level, minlength=size)[1:]
    pull, b = np.bincount(level, error, size)[1:] / np.sqrt(np.maximum(rows * (1 - rows / n), 1e-9)) / n, model.levels[1:]
    assert abs(error.mean()) < 1e-9 and 0.1 < (b != 0).mean() < 0.9
    assert (np.abs(pull) <= 3e-5 * (1 + 1e-7)).all() and np.allclose(pull[b != 0], 3e-5 * np.sign(b[b != 0]))


def test_many_car_models(spark, sf0001, tmp_path):
    listings = pd.read_parquet(f"{sf0001}/car_listings.parquet")
    listings = listings.loc[np.arange(30_000) % len(listings)].reset_index(drop=True)
    listings["listing_id"], listings["model_key"] = np.arange(30_000), [f"m{i * 7 % 20_000}" for i in range(30_000)]
    listings.to_parquet(tmp_path / "car_listings.parquet")
    gaps = P.listing_price_gaps(spark, str(tmp_path)).toPandas()
    assert len(gaps) == 30_000 and gaps["expected_price"].mean() == pytest.approx(listings["rental_price_per_day"].mean())
