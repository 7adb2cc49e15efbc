"""Writers for job outputs. Every write replaces the target and never touches an input path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.geo import mercator_to_lonlat


def _guard(path: str, inputs: tuple[str, ...]) -> None:
    norm = path.rstrip("/")
    for src in inputs:
        s = src.rstrip("/")
        if norm == s or norm.startswith(s + "/"):
            raise ValueError(f"refusing to write {path!r} inside input location {src!r}")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    inputs: tuple[str, ...] = (),
    fmt: str = "parquet",
) -> str:
    """Replace the table at ``path`` (Parquet by default), optionally partitioned."""
    _guard(path, inputs)
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w = w.option("header", True)
    w.save(path)
    return path


def read_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def write_geojson_lines(df: DataFrame, path: str, geometry: str, properties: list[str], inputs=()) -> str:
    """Line-delimited GeoJSON: one Feature per row, each ring a polygon of its own as [lon, lat] pairs.

    The rings come in Web Mercator metres, as GeoJSON needs degrees. A row without a shape keeps a null geometry.
    """
    _guard(path, inputs)
    coords = F.transform(
        mercator_to_lonlat(F.col(geometry)), lambda ring: F.array(F.transform(ring, lambda p: F.array(p["lon"], p["lat"])))
    )
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(*[F.col(c) for c in properties]).alias("properties"),
            F.when(
                F.col(geometry).isNotNull(),
                F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")),
            ).alias("geometry"),
        ),
        {"ignoreNullFields": "false"},
    )
    df.select(feature.alias("value")).write.mode("overwrite").text(path)
    return path

