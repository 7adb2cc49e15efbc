"""Geometry as Catalyst expressions over ``rings: array<array<struct>>`` columns.

Rings stay nested arrays on their county row; reprojection and centroid sums use
higher-order functions, so no geometry is exploded or shuffled for them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast import config


def mercator_to_lonlat(rings: Column) -> Column:
    """Spherical Web Mercator metres to degrees, keeping ring and point order."""
    r = config.MERCATOR_RADIUS_M
    return F.transform(
        rings,
        lambda ring: F.transform(
            ring,
            lambda p: F.struct(
                F.degrees(p["x"] / F.lit(r)).alias("lon"),
                F.degrees(F.atan(F.sinh(p["y"] / F.lit(r)))).alias("lat"),
            ),
        ),
    )


def _ring_sums(ring: Column) -> Column:
    """(sum of cross terms, sum of (x_i + x_j) * cross, sum of (y_i + y_j) * cross) of one ring.

    The edge from the last point back to the first is included; for a closed ring it has zero
    length and adds nothing.
    """
    n = F.size(ring)
    zero = F.struct(
        F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy")
    )

    def step(acc: Column, i: Column) -> Column:
        p = F.element_at(ring, i + 1)
        q = F.element_at(ring, F.pmod(i + 1, n) + 1)
        cross = p["lon"] * q["lat"] - q["lon"] * p["lat"]
        return F.struct(
            (acc["a2"] + cross).alias("a2"),
            (acc["cx"] + (p["lon"] + q["lon"]) * cross).alias("cx"),
            (acc["cy"] + (p["lat"] + q["lat"]) * cross).alias("cy"),
        )

    return F.when(n == 0, zero).otherwise(F.aggregate(F.sequence(F.lit(0), n - 1), zero, step))


def area_centroid(lonlat_rings: Column) -> Column:
    """Area-weighted centroid ``struct(lon, lat)`` of all rings, with signed ring areas.

    Each ring contributes A_r * C_r = (sum (p_i + p_j) cross_ij) / 6 and A_r = (sum cross_ij) / 2,
    so the county centroid is sum((p_i + p_j) cross_ij) / (3 sum cross_ij) over every edge.
    """
    zero = F.struct(
        F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy")
    )
    total = F.aggregate(
        F.transform(lonlat_rings, _ring_sums),
        zero,
        lambda acc, s: F.struct(
            (acc["a2"] + s["a2"]).alias("a2"),
            (acc["cx"] + s["cx"]).alias("cx"),
            (acc["cy"] + s["cy"]).alias("cy"),
        ),
    )
    return F.struct(
        (total["cx"] / (F.lit(3.0) * total["a2"])).alias("lon"),
        (total["cy"] / (F.lit(3.0) * total["a2"])).alias("lat"),
    )


def ring_edges(lonlat_rings: Column) -> Column:
    """All edges of all rings as ``array<struct<x1, y1, x2, y2>>`` (closing edge included)."""
    def edges(ring: Column) -> Column:
        n = F.size(ring)
        return F.transform(
            F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
            lambda i: F.struct(
                F.element_at(ring, i + 1)["lon"].alias("x1"),
                F.element_at(ring, i + 1)["lat"].alias("y1"),
                F.element_at(ring, F.pmod(i + 1, n) + 1)["lon"].alias("x2"),
                F.element_at(ring, F.pmod(i + 1, n) + 1)["lat"].alias("y2"),
            ),
        )

    nonempty = F.filter(lonlat_rings, lambda r: F.size(r) > 0)
    return F.flatten(F.transform(nonempty, edges))


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in miles (mean Earth radius 6371.009 km)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * config.EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def chord_from_miles(miles: float) -> float:
    """Straight-line distance on the unit sphere for a great-circle distance in miles."""
    return 2.0 * math.sin(min(miles / config.EARTH_RADIUS_MILES, math.pi) / 2.0)
