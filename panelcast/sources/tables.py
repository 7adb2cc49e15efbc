"""Explicit schemas for the raw tables, and a reader that applies them.

Every job reads its inputs through ``read_table`` so that a schema drift in the landed files
fails at scan time instead of producing silently retyped columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(POINT))

SCHEMAS: dict[str, T.StructType] = {
    "county_codes": T.StructType(
        [
            T.StructField("countyfp", T.LongType()),
            T.StructField("countyname", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("statefp", T.IntegerType()),
            T.StructField("classfp", T.StringType()),
        ]
    ),
    "county_shapes": T.StructType(
        [
            T.StructField("fips_int", T.LongType()),
            T.StructField("county_name", T.StringType()),
            T.StructField("rings", RINGS),
        ]
    ),
    "county_yields": T.StructType(
        [
            T.StructField("year", T.IntegerType()),
            T.StructField("state_ansi", T.IntegerType()),
            T.StructField("ag_district_code", T.IntegerType()),
            T.StructField("county", T.StringType()),
            T.StructField("county_ansi", T.LongType()),
            T.StructField("data_item", T.StringType()),
            T.StructField("value", T.DoubleType()),
        ]
    ),
    "station_meta": T.StructType(
        [
            T.StructField("stid", T.StringType()),
            T.StructField("station_name", T.StringType()),
            T.StructField("network", T.StringType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("elev", T.DoubleType()),
            T.StructField("begints", T.TimestampNTZType()),
            T.StructField("endts", T.TimestampNTZType()),
        ]
    ),
    "daily_obs": T.StructType(
        [
            T.StructField("station", T.StringType()),
            T.StructField("day", T.StringType()),
            T.StructField("gdd_50_86", T.DoubleType()),
            T.StructField("high", T.DoubleType()),
            T.StructField("low", T.DoubleType()),
            T.StructField("precip", T.DoubleType()),
            T.StructField("era5land_srad", T.StringType()),
            T.StructField("era5land_soilt4_avg", T.StringType()),
            T.StructField("era5land_soilm4_avg", T.StringType()),
            T.StructField("received_at", T.TimestampNTZType()),
        ]
    ),
    "landed_files": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("content", T.StringType()),
        ]
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (one Parquet file or folder per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
