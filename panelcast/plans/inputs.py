"""Shared job inputs: raw tables and the derived tables most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import observations as obs
from panelcast.operators import regions, stations
from panelcast.sources import landed
from panelcast.sources.tables import read_table, table_path


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def input_paths(base: str) -> tuple[str, ...]:
    """Locations jobs must never write into."""
    return (base, *(table_path(base, n) for n in ("daily_obs", "landed_files", "station_meta")))


def located(spark: SparkSession, base: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return stations.locate(
        table(spark, base, "station_meta"), table(spark, base, "county_shapes"),
        table(spark, base, "county_codes"), extra,
    )


def centroids(spark: SparkSession, base: str) -> DataFrame:
    return regions.region_centroids(table(spark, base, "county_shapes"))


def active(spark: SparkSession, base: str) -> DataFrame:
    return stations.active_stations(located(spark, base))


def assignment(spark: SparkSession, base: str, mode: str = "Nearest") -> DataFrame:
    return stations.station_assignment(
        located(spark, base), centroids(spark, base), table(spark, base, "county_codes"), mode
    )


def landed_rows(spark: SparkSession, base: str) -> DataFrame:
    return landed.ingest_landed(table(spark, base, "landed_files"))


def selected(spark: SparkSession, base: str, assigned: DataFrame) -> DataFrame:
    return obs.select_observations(table(spark, base, "daily_obs"), landed_rows(spark, base), assigned)
