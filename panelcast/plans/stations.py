"""Station-location and coverage jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import regions, stations
from panelcast.plans import inputs
from panelcast.plans.inputs import table
from panelcast.plans.published import Published


# County list with one trailing ' County' removed and the name trimmed.
REGION_CODES_SQL = """
SELECT countyfp,
       trim(CASE WHEN suffix(countyname, ' County')
                 THEN left(countyname, length(countyname) - 7)
                 ELSE countyname END) AS county
FROM county_codes
"""


def read_region_codes(spark: SparkSession, base: str) -> DataFrame:
    """County code list with names stripped of the trailing ' County'."""
    return regions.region_codes(table(spark, base, "county_codes"))


def to_lonlat(spark: SparkSession, base: str) -> DataFrame:
    """County boundaries in degrees."""
    return regions.to_lonlat(table(spark, base, "county_shapes"))


def region_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Area centroid of every county, in degrees."""
    return inputs.centroids(spark, base)


def assign_region(spark: SparkSession, base: str) -> DataFrame:
    """County containing each station, null outside every county."""
    return regions.assign_region(table(spark, base, "station_meta"), table(spark, base, "county_shapes"))


def attach_region_codes(spark: SparkSession, base: str) -> DataFrame:
    """Located stations plus every county without a station."""
    return inputs.located(spark, base)


def locate_stations(spark: SparkSession, base: str) -> DataFrame:
    """Station-location job: locate, attach codes and publish the table that later jobs read."""
    return Published(spark, base).located.table


def active_stations(spark: SparkSession, base: str) -> DataFrame:
    """Located stations covering the whole request period."""
    return inputs.active(spark, base)


def one_station_per_region(spark: SparkSession, base: str) -> DataFrame:
    """First active station (smallest id) of each county."""
    return stations.one_station_per_region(inputs.active(spark, base))


def uncovered_regions(spark: SparkSession, base: str) -> DataFrame:
    """Counties without an active station, with their centroids."""
    return stations.uncovered_regions(
        table(spark, base, "county_codes"), inputs.active(spark, base), inputs.centroids(spark, base)
    )


def station_distances(spark: SparkSession, base: str) -> DataFrame:
    """Miles from every county centre to every active station."""
    return stations.station_distances(inputs.centroids(spark, base), inputs.active(spark, base))


def nearest_station(spark: SparkSession, base: str) -> DataFrame:
    """Nearest active station for each county without one."""
    act = inputs.active(spark, base)
    unc = stations.uncovered_regions(table(spark, base, "county_codes"), act, inputs.centroids(spark, base))
    return stations.nearest_station(unc, act)


def fill_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Station assignment that covers every county (mode 'Nearest')."""
    return inputs.assignment(spark, base, "Nearest")
