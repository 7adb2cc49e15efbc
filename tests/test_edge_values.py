"""Values on edges: bin borders, white space, time zones, commas in names and map shapes."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from panelcast.functions import text
from panelcast.operators import profiling, seasons, stations
from panelcast.sources.sinks import write_geojson_lines


def test_values_lie_within_the_edges_of_their_bin(spark):
    values = [k / 10 for k in range(0, 31)] + [0.7, 2.1]
    long = spark.createDataFrame([("c", v) for v in values], "column string, v double")
    bins = profiling.histogram(long).orderBy("bin").collect()
    for b in bins:
        last = b["bin"] == 10
        assert b["count"] == sum(b["lower"] <= v and (v < b["upper"] or last) for v in values)


def test_numbers_are_trimmed_of_all_white_space(spark):
    df = spark.createDataFrame([("\t12.5\r\n",), (" M\t",), ("12,5",)], "raw string")
    got = df.select(text.measure_from_text(F.col("raw")), text.is_bad_text(F.col("raw"))).collect()
    assert [tuple(r) for r in got] == [(12.5, False), (None, False), (None, True)]


def test_active_period_does_not_depend_on_the_time_zone(spark):
    row = ("k", dt.datetime(1951, 1, 1), None, 1, 0.0, 0.0, 0.0, "c")
    df = spark.createDataFrame([row], "stid string, begints timestamp_ntz, endts timestamp_ntz, countyfp bigint, lat double, lon double, elev double, county string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/Chicago", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert stations.active_stations(df).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_names_may_hold_commas(spark):
    assert spark.range(1).select(seasons.name_array(["Lake, North", "b"])).first()[0] == ["Lake, North", "b"]


def test_map_features_are_in_degrees_with_islands_apart(spark, tmp_path):
    r = 6378137.0
    ring = lambda lon: [(math.radians(lon), 0.0), (math.radians(lon + 1), 0.0), (math.radians(lon), 0.5), (math.radians(lon), 0.0)]
    rings = [[(x * r, y) for x, y in ring(lon)] for lon in (-93, -90)]
    df = spark.createDataFrame([("a", rings), ("b", None)], "county string, rings array<array<struct<x: double, y: double>>>")
    write_geojson_lines(df, f"{tmp_path}/map", "rings", ["county"])
    shapes = {f["properties"]["county"]: f["geometry"] for f in map(json.loads, (r[0] for r in spark.read.text(f"{tmp_path}/map").collect()))}
    assert shapes["b"] is None
    assert shapes["a"]["type"] == "MultiPolygon" and len(shapes["a"]["coordinates"]) == 2
    assert shapes["a"]["coordinates"][1][0][0] == pytest.approx([-90, 0])
