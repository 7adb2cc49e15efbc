"""Fold bounds, objectives and ranks."""

import statistics

from pyspark.sql import functions as F

from panelcast.operators import tuning


def test_row_fold_bounds():
    b = tuning.row_fold_bounds(20, 5)
    assert [(f.train_end, f.test_end) for f in b] == [(5, 8), (8, 11), (11, 14), (14, 17), (17, 20)]


def test_year_folds(spark):
    df = spark.createDataFrame([(y,) for y in range(2000, 2012)], "year int")
    tests = [r["year"] for r in tuning.year_folds(df, 3).filter("role = 'test'").orderBy("fold").collect()]
    assert tests == [2003, 2004, 2005]


def test_positions_follow_order(spark):
    rows = [("b", 2001, 1.0), ("a", 2001, None), ("a", 2000, 3.0), ("c", 2000, 2.0)]
    df = spark.createDataFrame(rows, "county string, year int, value double")
    got = [(r["county"], r["year"]) for r in tuning.with_positions(df).orderBy("position").collect()]
    assert got == [("a", 2000), ("c", 2000), ("a", 2001), ("b", 2001)]


def test_objective_and_ranks():
    assert tuning.objective([1.0, 2.0, 9.0]) == 2.0
    assert tuning.objective([1.0, None]) is None
    assert tuning.mean_or_none([-1.0, -2.0, -3.0]) == -2.0
    assert round(tuning.pstd_or_none([-1.0, -2.0, -3.0]), 4) == 0.8165
    assert tuning.rank_scores([-2.0, None, -1.0, -2.0]) == [2, 4, 1, 2]


def panel(spark, rows):
    """Made-up training rows (county, year, value, rain) in order, with their positions."""
    full = [(i, c, y, v, 41.0, -93.0, 300.0, v, {"rain": r}) for i, (c, y, v, r) in enumerate(rows)]
    return spark.createDataFrame(
        full, "position long, county string, year int, value double, lat double, lon double, elev double, lag_value double, features map<string,double>"
    )


def test_county_first_seen_in_a_test_fold(spark):
    seen = [(c, 2000 + y, 100.0 + 10 * y + bonus, float(y)) for y in range(4) for c, bonus in (("a", 0.0), ("b", 5.0))]
    rows = panel(spark, [*seen, ("a", 2004, 140.0, 4.0), ("late", 2004, 141.0, 4.0)])
    bounds = [tuning.Fold(0, 8, 10)]
    assert tuning.prepare_folds(rows, bounds, ["rain"])[0].train is None
    folds = tuning.prepare_folds(rows, bounds, ["rain"], lenient=True)
    late = folds[0].test.where("county = 'late'").first()
    assert late.x[:2] == [0.0, 0.0]
    res = tuning.grid_search(folds, "lasso", [{"alpha": 0.01}, {"alpha": 100.0}])
    assert res.best == 0 and res.ranks == [1, 2]
    assert res.mean_test[0] > res.mean_test[1]


def test_fold_without_features_predicts_the_training_mean(spark):
    rows = panel(spark, [("a", 2000, 9.5, 1.0), ("a", 2001, 10.5, 1.0), ("a", 2002, 12.0, 1.0)])
    folds = tuning.prepare_folds(rows, [tuning.Fold(0, 2, 3)], ["rain"], lenient=True)
    score = tuning.score_candidate(folds, "forest", {})[0]
    assert (score.test_mse, score.train_mse) == (4.0, 0.25)
