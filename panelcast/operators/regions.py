"""County boundaries: reprojection, centroids, code lists and point-in-polygon lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import config
from panelcast.functions import geo
from panelcast.session import bounded_broadcast

# County codes are the last three digits of the five-digit state+county FIPS code.
FIPS_COUNTY_MODULUS = 1000
# Latitude band height (degrees) used to pair stations with the boundary edges they may cross.
DEFAULT_BAND_DEG = 0.05
# Boundary edges are a dimension of the county set; broadcast them only below this count.
MAX_BROADCAST_EDGES = 5_000_000


def region_codes(codes: DataFrame) -> DataFrame:
    """County code list with one trailing ' County' removed from each name, then trimmed."""
    suffix = config.COUNTY_SUFFIX
    name = F.col("countyname")
    stripped = F.when(
        name.endswith(suffix), F.expr(f"substring(countyname, 1, length(countyname) - {len(suffix)})")
    ).otherwise(name)
    return codes.select(F.col("countyfp"), F.trim(stripped).alias("county"))


def to_lonlat(shapes: DataFrame) -> DataFrame:
    """Boundary rings reprojected from Web Mercator metres to degrees."""
    return shapes.select(
        "fips_int", "county_name", geo.mercator_to_lonlat(F.col("rings")).alias("rings")
    )


def region_centroids(shapes: DataFrame) -> DataFrame:
    """Planar area centroid of each county in degrees, taken after reprojection."""
    ll = to_lonlat(shapes)
    c = geo.area_centroid(F.col("rings"))
    return ll.select(
        "fips_int",
        (F.col("fips_int") % FIPS_COUNTY_MODULUS).alias("countyfp"),
        "county_name",
        c["lon"].alias("lon"),
        c["lat"].alias("lat"),
    )


def boundary_edges(shapes: DataFrame, band_deg: float = DEFAULT_BAND_DEG) -> DataFrame:
    """One row per (county, boundary edge, latitude band the edge spans)."""
    ll = to_lonlat(shapes)
    edges = ll.select(
        (F.col("fips_int") % FIPS_COUNTY_MODULUS).alias("countyfp"),
        F.explode(geo.ring_edges(F.col("rings"))).alias("e"),
    ).select("countyfp", "e.*")
    edges = edges.filter(F.col("y1") != F.col("y2"))  # horizontal edges never straddle a ray
    lo = F.floor(F.least("y1", "y2") / band_deg)
    hi = F.floor(F.greatest("y1", "y2") / band_deg)
    return edges.withColumn("band", F.explode(F.sequence(lo, hi)))


def assign_region(stations: DataFrame, shapes: DataFrame, band_deg: float = DEFAULT_BAND_DEG) -> DataFrame:
    """County containing each distinct station (even-odd rule), null when none does.

    Stations and boundary edges meet on an equi-join by latitude band; an eastward ray from the
    station crosses an edge when the edge straddles the station's latitude (half-open, so a
    shared vertex is counted once) and meets the ray east of the station. An odd crossing count
    per county means inside; island rings count naturally.
    """
    pts = stations.select("stid", "lat", "lon").dropDuplicates(["stid"])
    edges = bounded_broadcast(boundary_edges(shapes, band_deg), MAX_BROADCAST_EDGES)
    cand = pts.withColumn("band", F.floor(F.col("lat") / band_deg)).join(edges, "band")
    straddles = (F.col("y1") > F.col("lat")) != (F.col("y2") > F.col("lat"))
    x_cross = F.col("x1") + (F.col("lat") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (
        F.col("y2") - F.col("y1")
    )
    crossings = (
        cand.filter(straddles & (F.col("lon") < x_cross))
        .groupBy("stid", "countyfp")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") % 2 == 1)
        .groupBy("stid")
        .agg(F.min("countyfp").alias("countyfp"))
    )
    return pts.join(crossings, "stid", "left").select("stid", "lat", "lon", "countyfp")
