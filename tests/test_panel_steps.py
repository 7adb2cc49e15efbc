"""Station choice, panel assembly and diagnostics on small rows whose results are worked out by hand."""

import datetime as dt

import pytest

from panelcast import config
from panelcast.operators import diagnostics as dg
from panelcast.operators import observations as obs
from panelcast.operators import panel as pn
from panelcast.operators import profiling
from panelcast.operators import seasons as ss
from panelcast.operators import stations as st

ACTIVE = "stid string, lat double, lon double, elev double, county string, countyfp long"


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_every_county_appears_with_its_stations(spark):
    square = lambda x: [[(x, 0.0), (x, 1000.0), (x + 1000.0, 1000.0), (x + 1000.0, 0.0), (x, 0.0)]]
    shapes = spark.createDataFrame([(88001, "A", square(0.0)), (88003, "B", square(1000.0))], "fips_int long, county_name string, rings array<array<struct<x double, y double>>>")
    codes = spark.createDataFrame([(1, "A County", "KV", 88, "H1"), (3, "B County", "KV", 88, "H1")], "countyfp long, countyname string, state string, statefp int, classfp string")
    listed = [("s1", 0.004, 0.004), ("s1", 0.004, 0.004), ("s2", 0.001, 0.002), ("far", 0.5, 0.5)]
    stations = spark.createDataFrame([(*s, 9.0, None, None) for s in listed], "stid string, lat double, lon double, elev double, begints timestamp_ntz, endts timestamp_ntz")
    got = st.attach_region_codes(stations, shapes, codes)
    assert rows(got, "stid", "county", "countyfp") == [("s1", "A", 1), ("s2", "A", 1), (None, "B", 3)]

    active = spark.createDataFrame([("s2", 1.0, 2.0, 3.0, "A", 1), ("s1", 4.0, 5.0, None, "A", 1)], ACTIVE)
    assert rows(st.one_station_per_region(active)) == [(1, "A", "s1", 4.0, 5.0, None)]
    centres = spark.createDataFrame([(3, 0.013, 0.004), (3, 0.013, 0.004), (1, 0.0, 0.0)], "countyfp long, lon double, lat double")
    assert rows(st.uncovered_regions(codes, active, centres)) == [(3, "B", 0.013, 0.004)]
    assert rows(st.uncovered_regions(codes, active.limit(0), centres.limit(0))) == [(1, "A", None, None), (3, "B", None, None)]


def test_a_shared_station_serves_each_of_its_counties(spark):
    assigned = spark.createDataFrame([("s1", 1.0, 2.0, None, "A", 1), ("s1", 1.0, 2.0, None, "B", 3), ("s2", 0.0, 0.0, 0.0, "C", 5)], ACTIVE)
    measures = ", ".join(f"{m} double" for m in config.MEASURES)
    day = spark.createDataFrame([("s1", dt.date(2020, 5, 1), *[7.0] * len(config.MEASURES)), ("gone", dt.date(2020, 5, 1), *[1.0] * len(config.MEASURES))], f"station string, day date, {measures}")
    assert rows(obs.attach_station_meta(day, assigned), "station", "high", "elev", "county") == [("s1", 7.0, None, "A"), ("s1", 7.0, None, "B")]

    pivoted = spark.createDataFrame([("s1", 2020, {"high_mean_1": 5.0, "low_min_1": None}), ("s2", 2020, {"high_mean_1": 6.0, "low_min_1": 1.0})], "station string, season int, features map<string,double>")
    listed = ss.feature_completeness(pivoted)
    assert rows(listed) == [("high_mean_1", "high", "mean", "1", 0, True), ("low_min_1", "low", "min", "1", 1, False)]
    static = pn.attach_static(pivoted, ss.kept_features(listed), assigned)
    assert rows(static, "county", "station", "features") == [("A", "s1", {"high_mean_1": 5.0}), ("B", "s1", {"high_mean_1": 5.0}), ("C", "s2", {"high_mean_1": 6.0})]

    yields = spark.createDataFrame([(1, 2020, 150.0), (1, 2020, 150.0), (3, 2020, None), (5, 2019, 99.0), (None, 2020, 1.0)], "county_ansi long, year int, value double")
    assert rows(pn.join_target(static, yields), "year", "county", "value") == [(2020, "A", 150.0), (2020, "B", None)]


def test_weeks_become_named_features(spark):
    names = [f"{m}__{s}" for m in config.MEASURES for s in config.STATS]
    stats = spark.createDataFrame([("s1", 2020, w, *[w + i / 100 for i in range(len(names))]) for w in (1, 12)], f"station string, season int, week int, {', '.join(n + ' double' for n in names)}")
    (row,) = ss.pivot_periods(stats).collect()
    assert row.features == {f"{n.replace('__', '_')}_{w}": w + i / 100 for w in (1, 12) for i, n in enumerate(names)}


def test_rows_with_a_gap_are_dropped(spark):
    full = (2020, "A", 1.0, 2.0, 3.0, 150.0, 140.0, {"a": 1.0, "b": 2.0})
    gaps = [full[:i] + (None,) + full[i + 1 :] for i in range(7)]
    gaps += [full[:7] + (f,) for f in ({"a": 1.0}, {"a": 1.0, "b": None}, {"a": 1.0, "c": 2.0})]
    df = spark.createDataFrame([full, *gaps], "year int, county string, lat double, lon double, elev double, value double, lag_value double, features map<string,double>")
    assert rows(pn.complete_rows(df, ["a", "b"])) == [full]
    assert pn.complete_rows(df, []).count() == 4


@pytest.fixture(scope="module")
def errors(spark):
    scored = [("A", 2020, 10.0, 8.0, "test"), ("A", 2021, 10.0, 14.0, "test"), ("B", 2021, 5.0, 6.0, "test"), ("B", 2019, 5.0, 0.0, "train")]
    return dg.residuals(spark.createDataFrame(scored, "county string, year int, value double, prediction double, split string"))


def test_residual_reports(errors):
    assert rows(errors) == [("A", 2020, 10.0, 8.0, 2.0), ("A", 2021, 10.0, 14.0, -4.0), ("B", 2021, 5.0, 6.0, -1.0)]
    assert rows(dg.residual_matrix(errors, [2020, 2021])) == [("A", 2020, 2.0), ("A", 2021, -4.0), ("B", 2020, None), ("B", 2021, -1.0)]
    assert [tuple(r) for r in dg.mse_by_region(errors).collect()] == [("B", 1, 1.0), ("A", 2, 10.0)]
    assert [tuple(r) for r in dg.mse_by_year(errors).collect()] == [(2020, 1, 4.0), (2021, 2, 8.5)]
    a, b = dg.residual_spread(errors).collect()
    assert tuple(a) == ("A", 2, -1.0, pytest.approx(18**0.5), -4.0) and tuple(b) == ("B", 1, -1.0, None, -1.0)


def test_group_mean_and_preview(spark):
    df = spark.createDataFrame([("B", 2020, 4.0, None), ("A", 2021, 1.0, 3.0), ("A", 2020, 3.0, None), ("A", 2022, None, 1.0)], "county string, year int, value double, lag_value double")
    assert rows(profiling.attach_group_mean(df)) == [("A", 2020, 3.0, 2.0), ("A", 2021, 1.0, 2.0), ("A", 2022, None, 2.0), ("B", 2020, 4.0, 4.0)]
    assert [tuple(r) for r in profiling.ordered_preview(df, 3).collect()] == [(1, "A", 2020, 3.0, None), (2, "B", 2020, 4.0, None), (3, "A", 2021, 1.0, 3.0)]
