"""Quantiles by ranges against those of whole sorted columns; the values are made up."""

import numpy as np
import pytest

from panelcast.operators.ranks import exact_quantiles

WANTED = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.mark.parametrize("accuracy", [50, 10_000])
def test_equals_the_quantiles_of_sorted_columns(spark, accuracy):
    """With a low accuracy the ranges are narrow for these sizes, so both ways are taken."""
    rng = np.random.default_rng(3)
    columns = {
        "normal": rng.normal(size=5000),
        "heavy": np.exp(rng.normal(size=4001) * 40),
        "ties": rng.integers(0, 4, 3000).astype(float),
        "same": np.full(2500, 7.0),
        "mostly_one": np.append(np.zeros(4000), rng.normal(size=50)),
        "pair": np.array([1.0, 2.0]),
        "one": np.array([-3.5]),
        "wide": np.array([-1.7e308, -np.inf, 0.0, 5e-324, 1.7e308] * 100),
    }
    rows = [(c, float(v)) for c, values in columns.items() for v in values] + [("one", None), ("none", None)]
    long = spark.createDataFrame(rows, "column string, v double").repartition(7)
    got = {r.column: r for r in exact_quantiles(long, WANTED, accuracy).collect()}
    assert set(got) == set(columns)
    for name, values in columns.items():
        assert got[name].n == len(values)
        assert got[name].q == pytest.approx([float(x) for x in np.quantile(np.sort(values), WANTED)] if name != "wide" else [-np.inf, -1.7e308, 0.0, 5e-324, 1.7e308, 1.7e308], rel=1e-12)
    assert exact_quantiles(long.limit(0), WANTED).count() == 0
