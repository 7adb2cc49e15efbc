"""Hand-computed cases for the column builders and small operators."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from panelcast.functions import calendar as cal
from panelcast.functions import geo
from panelcast.operators import panel as pn
from panelcast.operators import regions, seasons, stations

R = 6378137.0


def merc(lon, lat):
    return {"x": R * math.radians(lon), "y": R * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))}


def shapes_df(spark, polys):
    rows = [(88000 + code, name, [[merc(*p) for p in ring] for ring in rings]) for code, name, rings in polys]
    return spark.createDataFrame(rows, "fips_int bigint, county_name string, rings array<array<struct<x:double,y:double>>>")


L_SHAPE = [(0, 0), (4, 0), (4, 2), (2, 2), (2, 4), (0, 4), (0, 0)]


def test_mercator_inverse(spark):
    df = spark.createDataFrame([([[{"x": -10352712.643774442, "y": 5160979.444049783}]],)],
                               "rings array<array<struct<x:double,y:double>>>")
    p = df.select(geo.mercator_to_lonlat(F.col("rings"))[0][0].alias("p")).first()["p"]
    assert p["lon"] == pytest.approx(-93.0, abs=1e-9)
    assert p["lat"] == pytest.approx(42.0, abs=1e-9)


def test_l_shape_centroid(spark):
    c = regions.region_centroids(shapes_df(spark, [(1, "L", [L_SHAPE])])).first()
    # Reprojection is exact up to rounding, so the planar centroid in degrees is (5/3, 5/3).
    assert c["lon"] == pytest.approx(5 / 3, abs=1e-9)
    assert c["lat"] == pytest.approx(5 / 3, abs=1e-9)
    assert c["countyfp"] == 1


def test_centroid_ignores_orientation_and_counts_islands(spark):
    square = [(10, 10), (11, 10), (11, 11), (10, 11), (10, 10)]
    rev = list(reversed(L_SHAPE))
    c = regions.region_centroids(shapes_df(spark, [(3, "X", [rev, list(reversed(square))])])).first()
    # Area-weighted mean of the L (area 12, centre 5/3) and the unit square (centre 10.5).
    assert c["lon"] == pytest.approx((12 * 5 / 3 + 10.5) / 13, abs=1e-9)


def test_point_in_polygon(spark):
    shapes = shapes_df(spark, [(1, "L", [L_SHAPE])])
    st = spark.createDataFrame(
        [("a", 1.0, 1.0), ("b", 3.0, 1.0), ("c", 3.0, 3.0), ("d", 1.0, 5.0), ("a", 1.0, 1.0)],
        "stid string, lat double, lon double",
    )
    got = {r["stid"]: r["countyfp"] for r in regions.assign_region(st, shapes).collect()}
    # (lon, lat) = (1, 1) and (1, 3) inside; (3, 3) in the notch; (5, 1) outside.
    assert got == {"a": 1, "b": 1, "c": None, "d": None}


def test_haversine(spark):
    df = spark.createDataFrame([(42.0, -93.0, 43.0, -93.0), (42.0, -93.0, 42.0, -94.0)], "a double, b double, c double, d double")
    d = [r[0] for r in df.select(geo.haversine_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert d[0] == pytest.approx(69.0934, abs=1e-4)
    assert d[1] == pytest.approx(51.3461, abs=1e-4)


def test_active_period(spark):
    ts = lambda y, m, d: dt.datetime(y, m, d)
    df = spark.createDataFrame(
        [("k", ts(1951, 1, 1), None, 1), ("s", ts(1950, 1, 1), ts(2024, 8, 4), 1), ("n", None, None, 1)],
        "stid string, begints timestamp_ntz, endts timestamp_ntz, countyfp bigint",
    ).withColumns({"lat": F.lit(0.0), "lon": F.lit(0.0), "elev": F.lit(0.0), "county": F.lit("c")})
    assert [r["stid"] for r in stations.active_stations(df).collect()] == ["k"]


def test_day_parsing(spark):
    df = spark.createDataFrame([("1951/1/2",), ("2024/07/31",), ("2024/08/01",), ("2011/02/30",), ("2011/1/001",)], "d string")
    got = [r[0] for r in df.select(cal.parse_day(F.col("d"))).collect()]
    assert got == [dt.date(1951, 1, 2), dt.date(2024, 7, 31), dt.date(2024, 8, 1), None, None]


def test_week_and_season(spark):
    df = spark.createDataFrame([(dt.date(2019, 12, 30),), (dt.date(2021, 1, 1),)], "day date")
    got = df.select(cal.season(F.col("day")), cal.iso_week(F.col("day")), cal.month_label(F.col("day"))).collect()
    assert [tuple(r) for r in got] == [(2020, 1, "12_prev"), (2021, 53, "1")]


def test_season_window(spark):
    days = [dt.date(2020, 8, 31), dt.date(2020, 9, 1), dt.date(2020, 11, 30), dt.date(2020, 12, 1), dt.date(2024, 8, 1)]
    df = spark.createDataFrame([(d,) for d in days], "day date")
    got = [r[0] for r in df.select(cal.in_season_window(F.col("day"))).collect()]
    assert got == [True, False, False, True, False]


def test_stats_count_a_shared_station_once(spark):
    sel = spark.createDataFrame(
        [("s", dt.date(2020, 6, d), float(v)) for d, v in ((1, 1), (2, 2), (3, 3))], "station string, day date, high double"
    )
    for m in ("gdd_50_86", "low", "precip", "era5land_srad", "era5land_soilt4_avg", "era5land_soilm4_avg"):
        sel = sel.withColumn(m, F.lit(None).cast("double"))
    r = seasons.period_stats(sel, "week").filter("measure = 'high'").first()
    assert (r["n"], r["mean"], r["std"], r["min"], r["max"]) == (3, 2.0, 1.0, 1.0, 3.0)
    single = seasons.period_stats(sel.limit(1), "week").filter("measure = 'high'").first()
    assert single["std"] is None


def test_completeness_drops_any_null(spark):
    df = spark.createDataFrame(
        [("a", 2020, {"x_mean_1": 1.0, "x_std_1": None}), ("b", 2020, {"x_mean_1": 2.0, "x_std_1": 1.0, "x_max_2": 3.0})],
        "station string, season int, features map<string,double>",
    )
    got = {r["feature"]: (r["missing_rows"], r["kept"], r["period"]) for r in seasons.feature_completeness(df).collect()}
    assert got == {"x_mean_1": (0, True, "1"), "x_std_1": (1, False, "1"), "x_max_2": (1, False, "2")}


def test_lags(spark):
    df = spark.createDataFrame([("c", 2000, 10.0), ("c", 2001, 20.0), ("c", 2003, 30.0)], "county string, year int, value double")
    lag = [r["lag_value"] for r in pn.add_lag(df).orderBy("year").collect()]
    strict = [r["lag_value"] for r in pn.add_lag_strict(df).orderBy("year").collect()]
    assert lag == [None, 10.0, 20.0]
    assert strict == [None, 10.0, None]


def test_year_splits(spark):
    df = spark.createDataFrame([("c", y) for y in range(2000, 2010)], "county string, year int")
    got = {r["year"]: r["split"] for r in pn.holdout_split(df, 5).collect()}
    assert all(got[y] == "train" for y in range(2000, 2005)) and all(got[y] == "test" for y in range(2005, 2010))
    df = spark.createDataFrame([("c", y) for y in range(2000, 2015)], "county string, year int")
    got = {r["year"]: r["split"] for r in pn.train_val_test_split(df).collect()}
    assert got[2004] == "train" and got[2005] == "validation" and got[2009] == "validation" and got[2010] == "test"


def test_region_codes(spark):
    df = spark.createDataFrame([(1, "O'Roscroft County"), (3, "Lac qui Pelmont County"), (5, "Countyville")],
                               "countyfp bigint, countyname string")
    assert [r["county"] for r in regions.region_codes(df).orderBy("countyfp").collect()] == [
        "O'Roscroft", "Lac qui Pelmont", "Countyville"]


def test_fill_coverage_keeps_every_borrower(spark):
    first = spark.createDataFrame([(1, "A", "s1", 0.0, 0.0, 1.0)], "countyfp bigint, county string, stid string, lat double, lon double, elev double")
    nearest = spark.createDataFrame([(2, "B", "s1", 5.0), (3, "C", "s1", 7.0)], "countyfp bigint, county string, stid string, distance_miles double")
    active = first.select("stid", "lat", "lon", "elev", "county", "countyfp")
    got = stations.fill_coverage(first, nearest, active).orderBy("countyfp").collect()
    assert [(r["countyfp"], r["stid"], r["is_borrowed"]) for r in got] == [(1, "s1", False), (2, "s1", True), (3, "s1", True)]


def test_nearest_station_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    st = [(f"s{i:03d}", 40 + rnd.random() * 4, -96 + rnd.random() * 6) for i in range(60)]
    cs = [(i, f"c{i}", -96 + rnd.random() * 6, 40 + rnd.random() * 4) for i in range(25)]
    # Odd rows: a county on the far side of the globe (resolved only once the cell spans the
    # sphere), one near Hawaii (several doublings), and two stations at one spot (tie to the
    # smaller id).
    cs += [(100, "antipode", 84.0, -42.0), (101, "islands", -157.8, 21.3)]
    st += [("t2", 41.0, -90.0), ("t1", 41.0, -90.0)]
    cs += [(102, "tie", -90.0, 41.0)]
    act = spark.createDataFrame(st, "stid string, lat double, lon double")
    unc = spark.createDataFrame(cs, "countyfp bigint, county string, lon double, lat double")
    got = {r["countyfp"]: r["stid"] for r in stations.nearest_station(unc, act).collect()}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 3958.7613 * math.asin(math.sqrt(h))

    want = {c: min(st, key=lambda s: (hav(lat, lon, s[1], s[2]), s[0]))[0] for c, _, lon, lat in cs}
    assert got == want and got[102] == "t1"


def test_nearest_station_skips_counties_without_centre(spark):
    act = spark.createDataFrame([("s1", 41.0, -90.0)], "stid string, lat double, lon double")
    unc = spark.createDataFrame([(1, "a", -91.0, 41.0), (2, "no shape", None, None)], "countyfp bigint, county string, lon double, lat double")
    assert [(r["countyfp"], r["stid"]) for r in stations.nearest_station(unc, act).collect()] == [(1, "s1")]
