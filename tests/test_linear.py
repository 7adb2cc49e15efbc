"""Exact least squares and Lasso from sufficient statistics, checked against NumPy."""

import numpy as np
import pytest

from panelcast.operators import linear


def frame(spark, x, y):
    return spark.createDataFrame([(list(map(float, r)), float(v)) for r, v in zip(x, y)], "x array<double>, value double")


def test_least_squares_is_minimum_norm(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 4))
    x = np.column_stack([x, x[:, 0] + x[:, 1]])  # rank deficient
    y = x @ np.array([1.0, -2.0, 0.5, 0.0, 0.0]) + 3 + rng.normal(scale=0.1, size=60)
    m = linear.LeastSquares().fit(frame(spark, x, y))
    xc = x - x.mean(axis=0)
    w_ref = np.linalg.lstsq(xc, y - y.mean(), rcond=None)[0]
    assert np.allclose(m.getOrDefault("coefficients"), w_ref, atol=1e-8)
    assert m.getOrDefault("intercept") == pytest.approx(y.mean() - x.mean(axis=0) @ w_ref, abs=1e-8)
    pred = np.array([r["prediction"] for r in m.transform(frame(spark, x, y)).collect()])
    assert abs((y - pred).sum()) < 1e-8


def test_lasso_one_feature_closed_form(spark):
    rng = np.random.default_rng(1)
    z = rng.normal(size=200)
    z = (z - z.mean()) / z.std()
    y = 4 * z + rng.normal(size=200) + 10
    alpha = 0.7
    m = linear.Lasso(alpha=alpha).fit(frame(spark, z[:, None], y))
    c = np.mean(z * y) - z.mean() * y.mean()
    assert m.getOrDefault("coefficients")[0] == pytest.approx(np.sign(c) * max(abs(c) - alpha, 0), abs=1e-10)
    assert m.getOrDefault("intercept") == pytest.approx(y.mean(), abs=1e-10)


def test_lasso_optimality_conditions(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(150, 12))
    y = x[:, :3] @ np.array([3.0, -2.0, 1.0]) + rng.normal(size=150)
    m = linear.Lasso(alpha=0.3).fit(frame(spark, x, y))
    w, b = np.array(m.getOrDefault("coefficients")), m.getOrDefault("intercept")
    r = y - b - x @ w
    g = x.T @ r / len(y)
    assert np.all(np.abs(g) <= 0.3 + 1e-6)
    nz = w != 0
    assert np.allclose(g[nz], 0.3 * np.sign(w[nz]), atol=1e-6)


def test_selector_rejects_empty_selection(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 3))
    with pytest.raises(ValueError, match="kept no feature"):
        linear.LassoSelector(alpha=1e6).fit(frame(spark, x, rng.normal(size=40)))
