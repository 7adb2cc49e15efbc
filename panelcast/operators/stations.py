"""Station coverage: locate stations, pick active ones, and borrow the nearest where a county has none."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast import config
from panelcast.functions import geo
from panelcast.operators.regions import assign_region, region_codes
from panelcast.session import bounded_broadcast, materialize, persist_small

LOCATED_COLUMNS = ["stid", "lat", "lon", "elev", "begints", "endts", "county", "countyfp"]

# Coverage modes: each county's first active station only, that plus the nearest borrowed
# station for counties without one, or every active station.
MODES = ("Ignore", "Nearest", "all")

# Fallback grid cell edge (miles) for the nearest-station search when no station density is
# known.
NEAREST_CELL_MILES = 30.0
# County centroid tables are broadcast for the all-pairs distance table only below this count.
MAX_BROADCAST_CENTROIDS = 100_000


def locate(stations: DataFrame, shapes: DataFrame, codes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Stations with their county name and code, plus one row per county holding no station.

    A right join on the county code: stations outside every county drop out, and each listed
    county appears at least once. Repeated station rows count once.
    """
    distinct = stations.dropDuplicates(["stid"])
    where = assign_region(distinct, shapes).select("stid", "countyfp")
    cols = ["stid", *extra, "lat", "lon", "elev", "begints", "endts"]
    located = distinct.select(*cols).join(where, "stid").filter(F.col("countyfp").isNotNull())
    joined = located.join(region_codes(codes), "countyfp", "right")
    order = ["stid", *extra, "lat", "lon", "elev", "begints", "endts", "county", "countyfp"]
    return joined.select(*order)


def attach_region_codes(stations: DataFrame, shapes: DataFrame, codes: DataFrame) -> DataFrame:
    return locate(stations, shapes, codes)


def active_stations(
    located: DataFrame, start: dt.date = config.REQUEST_START, end: dt.date = config.REQUEST_END
) -> DataFrame:
    """Located stations whose record covers the whole period; a null start makes a station inactive."""
    # from text, since a Python datetime would be read in the session's time zone
    s, e = (F.lit(f"{day.isoformat()} 00:00:00").cast(T.TimestampNTZType()) for day in (start, end))
    keep = (
        F.col("stid").isNotNull()
        & (F.col("begints") <= s)
        & (F.col("endts").isNull() | (F.col("endts") >= e))
    )
    return located.filter(keep).select(*LOCATED_COLUMNS)


def one_station_per_region(active: DataFrame) -> DataFrame:
    """The active station with the smallest id in each county (an aggregate, combined map-side)."""
    best = F.min_by(F.struct("stid", "lat", "lon", "elev", "county"), F.col("stid"))
    return (
        active.groupBy("countyfp")
        .agg(best.alias("s"))
        .select("countyfp", "s.county", "s.stid", "s.lat", "s.lon", "s.elev")
    )


def uncovered_regions(codes: DataFrame, active: DataFrame, centroids: DataFrame) -> DataFrame:
    """Counties of the code list with no active station, with their centroid (null without a shape)."""
    counties = region_codes(codes)
    missing = counties.join(active.select("countyfp").distinct(), "countyfp", "left_anti")
    cen = centroids.select("countyfp", "lon", "lat").dropDuplicates(["countyfp"])
    return missing.join(cen, "countyfp", "left").select("countyfp", "county", "lon", "lat")


def station_distances(centroids: DataFrame, active: DataFrame) -> DataFrame:
    """Great-circle miles between every county centre and every active station.

    The output is the full pair table by definition; the county side is a bounded dimension and
    is broadcast after a size check, so the cost is linear in the station count.
    """
    cen = bounded_broadcast(
        centroids.select("countyfp", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon")),
        MAX_BROADCAST_CENTROIDS,
    )
    st = active.select("stid", "lat", "lon")
    pairs = st.crossJoin(cen)
    return pairs.select(
        "countyfp",
        "stid",
        geo.haversine_miles(F.col("c_lat"), F.col("c_lon"), F.col("lat"), F.col("lon")).alias("distance_miles"),
    )


def _with_cell(df: DataFrame, lat: str, lon: str, h: float, prefix: str) -> DataFrame:
    u = geo.unit_vector(F.col(lat), F.col(lon))
    cols = {f"{prefix}u{a}": u[i] for i, a in enumerate("xyz")}
    df = df.withColumns(cols)
    return df.withColumns({f"{prefix}i{a}": F.floor(F.col(f"{prefix}u{a}") / h) for a in "xyz"})


def _cell_from_density(pts: DataFrame) -> float:
    """Cell edge (unit-sphere chord) about twice the mean station spacing over their bounding box,
    so that most counties resolve in the first probe."""
    u = geo.unit_vector(F.col("lat"), F.col("lon"))
    row = pts.agg(
        F.count(F.lit(1)).alias("n"),
        *[(F.max(c) - F.min(c)).alias(f"d{i}") for i, c in enumerate(u)],
    ).first()
    n = row["n"] or 0
    if n == 0:
        return geo.chord_from_miles(NEAREST_CELL_MILES)
    spans = sorted(float(row[f"d{i}"] or 0.0) for i in range(3))
    area = max(spans[1] * spans[2], 1e-12)
    return min(max(2.0 * (area / n) ** 0.5, geo.chord_from_miles(1.0)), 2.0)


def nearest_station(uncovered: DataFrame, active: DataFrame, cell_miles: float | None = None) -> DataFrame:
    """The nearest active station to each uncovered county centre (ties to the smaller id).

    Exact multi-level grid search in 3-D unit-vector space. At cell edge ``h`` stations are keyed
    by cube cell and each county probes the 27 cells around its own through an equi-join; any
    station outside that block is more than ``h`` away in straight-line distance, so a best
    candidate within ``h`` is final. Unresolved counties retry with the edge doubled; once the
    edge reaches the sphere's diameter the block holds every station, so every county resolves.
    Each level joins 27 probes per pending county with one row per station: no pair table.
    """
    pts = persist_small(active.select("stid", "lat", "lon").dropDuplicates(["stid"]))
    h = geo.chord_from_miles(cell_miles) if cell_miles else _cell_from_density(pts)
    st = _with_cell(pts, "lat", "lon", 1.0, "s_")
    pending = _with_cell(
        uncovered.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
            "countyfp", "county", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon")
        ),
        "c_lat",
        "c_lon",
        1.0,
        "c_",
    )
    dist = geo.haversine_miles(F.col("c_lat"), F.col("c_lon"), F.col("lat"), F.col("lon"))
    chord = F.sqrt(sum(F.pow(F.col(f"c_u{a}") - F.col(f"s_u{a}"), 2) for a in "xyz"))
    best = F.min_by(F.struct("stid", "distance_miles", "chord"), F.struct("distance_miles", "stid"))
    offsets = F.sequence(F.lit(-1), F.lit(1))

    found: list[DataFrame] = []
    st = persist_small(st)
    pending = persist_small(pending)
    left = pending.count()
    while left:
        whole_sphere = h >= 2.0
        keyed = st.withColumns({f"k{a}": F.floor(F.col(f"s_u{a}") / h) for a in "xyz"})
        probes = pending
        for a in "xyz":
            probes = probes.withColumn("off", F.explode(offsets))
            probes = probes.withColumn(f"k{a}", F.floor(F.col(f"c_u{a}") / h) + F.col("off")).drop("off")
        cand = probes.join(keyed, ["kx", "ky", "kz"])
        res = (
            cand.withColumn("distance_miles", dist)
            .withColumn("chord", chord)
            .groupBy("countyfp", "county")
            .agg(best.alias("b"))
            .select("countyfp", "county", "b.stid", "b.distance_miles", "b.chord")
        )
        if not whole_sphere:
            res = res.filter(F.col("chord") <= F.lit(h * (1 - 1e-12)))
        res = persist_small(res)
        found.append(res.drop("chord"))
        if whole_sphere:
            break
        # Written and read back: each level's pending set would otherwise carry the plans of all
        # earlier levels, a tree that doubles per level.
        pending = materialize(pending.join(res.select("countyfp"), "countyfp", "left_anti"))
        left = pending.count()
        h *= 2
    if not found:
        spark = uncovered.sparkSession
        return spark.createDataFrame([], "countyfp bigint, county string, stid string, distance_miles double")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.select("countyfp", "county", "stid", "distance_miles")


def fill_coverage(first: DataFrame, nearest: DataFrame | None, active: DataFrame) -> DataFrame:
    """Station assignment covering every county: own first station, else the nearest borrowed one.

    A station nearest to several uncovered counties serves each of them.
    """
    own = first.select(
        "countyfp", "county", "stid", "lat", "lon", "elev",
        F.lit(False).alias("is_borrowed"), F.lit(None).cast("double").alias("distance_miles"),
    )
    if nearest is None:
        return own
    pos = active.select("stid", "lat", "lon", "elev").dropDuplicates(["stid"])
    borrowed = nearest.join(pos, "stid").select(
        "countyfp", "county", "stid", "lat", "lon", "elev",
        F.lit(True).alias("is_borrowed"), "distance_miles",
    )
    return own.unionByName(borrowed)


def station_assignment(located: DataFrame, centroids: DataFrame, codes: DataFrame, mode: str = "Nearest") -> DataFrame:
    """Assignment table for a coverage mode (see ``MODES``), persisted.

    The located-station, centroid and active-station tables are dimension-sized and read by
    several of the steps below, so they are persisted for the duration of the build.
    """
    if mode not in MODES:
        raise ValueError(f"unknown coverage mode {mode!r}; expected one of {MODES}")
    held = [persist_small(located)]
    active = persist_small(active_stations(held[0]))
    held.append(active)
    if mode == "all":
        out = active.select(
            "countyfp", "county", "stid", "lat", "lon", "elev",
            F.lit(False).alias("is_borrowed"), F.lit(None).cast("double").alias("distance_miles"),
        )
    else:
        first = one_station_per_region(active)
        if mode == "Ignore":
            out = fill_coverage(first, None, active)
        else:
            cen = persist_small(centroids)
            held.append(cen)
            nearest = nearest_station(uncovered_regions(codes, active, cen), active)
            out = fill_coverage(first, nearest, active)
    out = persist_small(out)
    for h in held:
        h.unpersist()
    return out
