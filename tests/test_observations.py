"""The merge of feed and downloads for chosen stations, on small made-up records."""

import datetime as dt

from panelcast.operators import observations

FEED = "station string, day string, gdd_50_86 double, high double, low double, precip double, era5land_srad string, era5land_soilt4_avg string, era5land_soilm4_avg string, received_at timestamp"
FILE = "station string, day date, gdd_50_86 double, high double, low double, precip double, era5land_srad double, era5land_soilt4_avg double, era5land_soilm4_avg double, received_at timestamp, file_id long, line_no int"


def test_latest_record_of_chosen_stations(spark):
    early, late = dt.datetime(2020, 5, 2), dt.datetime(2020, 5, 3)
    day = dt.date(2020, 5, 1)
    feed = spark.createDataFrame(
        [
            ("A", "2020/5/1", 1.0, 70.0, 50.0, 0.1, "M", "60", "0.3", early),
            ("A", "2020/05/01", 2.0, float("nan"), 51.0, 0.2, " 12.5 ", "61", "0.3", late),
            ("B", "2020/05/01", 3.0, 71.0, 52.0, 0.3, "11", "62", "0.3", late),
            ("C", "2020/05/01", 4.0, 72.0, 53.0, 0.4, "11", "63", "0.3", late),
        ],
        FEED,
    )
    lines = [("B", day, float(k), 80.0, 55.0, 0.0, 10.0, 64.0, 0.3, at, k, 1) for k, at in ((7, late), (8, late), (9, early))]
    assigned = spark.createDataFrame([("A", "x"), ("A", "y"), ("B", "z")], "stid string, county string")
    got = observations.select_observations(feed, spark.createDataFrame(lines, FILE), assigned).orderBy("station").collect()
    assert [(r.station, r.day, r.gdd_50_86, r.high, r.era5land_srad) for r in got] == [("A", day, 2.0, None, 12.5), ("B", day, 8.0, 80.0, 10.0)]
    outside = observations.select_observations(feed, None, assigned, start=dt.date(2021, 1, 1))
    assert outside.count() == 0
