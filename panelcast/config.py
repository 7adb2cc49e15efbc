"""Constants shared by the jobs: measures, periods, parsing tokens and geodesy figures."""

from __future__ import annotations

import datetime as dt

# The seven daily measures of an observation, in file order.
MEASURES = (
    "gdd_50_86",
    "high",
    "low",
    "precip",
    "era5land_srad",
    "era5land_soilt4_avg",
    "era5land_soilm4_avg",
)
# Measures delivered as numbers in the feed, and the three delivered as text.
NUMERIC_FEED_MEASURES = MEASURES[:4]
TEXT_FEED_MEASURES = MEASURES[4:]

# Statistics computed per period, in feature-name order.
STATS = ("mean", "std", "min", "max")

# Header row of a landed CSV download.
LANDED_HEADER = "station,day," + ",".join(MEASURES)

# Station request period (both ends included), the daily cutoff (exclusive) and the
# harvest months left out of every season.
REQUEST_START = dt.date(1951, 1, 1)
REQUEST_END = dt.date(2024, 8, 5)
DAILY_CUTOFF = dt.date(2024, 8, 1)
HARVEST_MONTHS = (9, 10, 11)

# Months carried into the next season, and the label they get.
CARRIED_MONTH = 12
CARRIED_LABEL = "12_prev"

# Spherical Web Mercator radius (metres) and mean Earth radius (miles, 6371.009 km).
MERCATOR_RADIUS_M = 6378137.0
EARTH_RADIUS_MILES = 3958.7613

# Suffix stripped from county names in the code list.
COUNTY_SUFFIX = " County"

# Label and key columns of the panel.
LABEL = "value"
STATIC_NUMERIC = ("year", "lat", "lon", "elev", "lag_value")
