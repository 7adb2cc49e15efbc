"""Daily observations: parse and type the feed, merge it with downloads, and select and enrich."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast import config
from panelcast.functions.calendar import parse_day
from panelcast.functions.text import is_bad_text, measure_from_text, nan_to_null
from panelcast.session import bounded_broadcast
from panelcast.sources.keyed import KeyedTable

# Station assignments are bounded by the county count; broadcast them below this size.
MAX_BROADCAST_ASSIGNMENT = 1_000_000
# Source rank used on a receipt-time tie: a downloaded line beats a feed row.
SOURCE_RANK = {"feed": 0, "file": 1}


def parse_and_cutoff(feed: DataFrame, cutoff: dt.date | None = config.DAILY_CUTOFF) -> DataFrame:
    """Feed rows whose day text parses, with ``day`` as a date, before the cutoff when given."""
    out = feed.withColumn("day", parse_day(F.col("day"))).filter(F.col("day").isNotNull())
    if cutoff is not None:
        out = out.filter(F.col("day") < F.lit(cutoff))
    return out


def typed_measures() -> list:
    """Measure columns of a feed row as doubles: NaN and missing tokens become null."""
    cols = [nan_to_null(F.col(m)).alias(m) for m in config.NUMERIC_FEED_MEASURES]
    cols += [measure_from_text(F.col(m)).alias(m) for m in config.TEXT_FEED_MEASURES]
    return cols


def cast_columns(feed: DataFrame) -> DataFrame:
    """Feed rows with all seven measures as doubles and a count of fields holding bad text."""
    bad = sum(F.when(is_bad_text(F.col(m)), 1).otherwise(0) for m in config.TEXT_FEED_MEASURES)
    return feed.select("station", "day", *typed_measures(), "received_at", bad.cast("int").alias("bad_fields"))


def quarantine_bad_values(feed: DataFrame) -> DataFrame:
    """One row per feed row and text measure whose text is neither a number nor a missing token."""
    entries = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("raw_value")) for m in config.TEXT_FEED_MEASURES]
    )
    return (
        feed.select("station", "day", "received_at", F.explode(entries).alias("e"))
        .filter(is_bad_text(F.col("e.raw_value")))
        .select("station", "day", "received_at", "e.measure", "e.raw_value")
    )


def feed_candidates(feed: DataFrame) -> DataFrame:
    """Feed rows as merge candidates: parsed day (no cutoff), typed measures, source 'feed'."""
    return parse_and_cutoff(feed, cutoff=None).select(
        "station", "day", *typed_measures(), "received_at",
        F.lit("feed").alias("source"), F.lit(None).cast("long").alias("file_id"),
        F.lit(None).cast("int").alias("line_no"),
    )


def file_candidates(landed_rows: DataFrame) -> DataFrame:
    """Parsed download lines as merge candidates, source 'file'."""
    return landed_rows.select(
        "station", "day", *config.MEASURES, "received_at", F.lit("file").alias("source"),
        "file_id", "line_no",
    )


def receipt_order() -> Column:
    """What decides between candidates for one key: the later receipt; then a file line, its file and its line."""
    rank = F.when(F.col("source") == "file", SOURCE_RANK["file"]).otherwise(SOURCE_RANK["feed"])
    return F.struct(
        F.col("received_at").alias("r"),
        rank.alias("s"),
        F.coalesce(F.col("file_id"), F.lit(-1).cast("long")).alias("f"),
        F.coalesce(F.col("line_no"), F.lit(-1)).alias("l"),
    )


def observation_table(spark: SparkSession, root: str) -> KeyedTable:
    """The lasting table of current observations under `root`, partitioned by year."""
    measures = ", ".join(f"{m} double" for m in config.MEASURES)
    schema = T.StructType.fromDDL(f"station string, day date, {measures}, received_at timestamp_ntz, source string, file_id long, line_no int")
    return KeyedTable(spark, root, schema, ("station", "day"), receipt_order, lambda: F.year("day"))


def latest_per_key(candidates: DataFrame, keys=("station", "day")) -> DataFrame:
    """Keep, per key, the candidate with the greatest receipt; ties go to a file line, then the
    greater file id, then the greater line number.

    Written as one ``max`` over an ordering struct, which Spark combines map-side, so a station
    that sends many summaries per day (a hot key) is reduced before the shuffle.
    """
    order = F.struct(receipt_order().alias("o"), F.struct(*config.MEASURES, "received_at", "source").alias("v"))
    return (
        candidates.groupBy(*keys)
        .agg(F.max(order).alias("m"))
        .select(*keys, *[F.col(f"m.v.{c}").alias(c) for c in (*config.MEASURES, "received_at", "source")])
    )


def current_observations(feed: DataFrame, landed_rows: DataFrame | None, stations: DataFrame | None = None) -> DataFrame:
    """One current record per station and day from the feed and parsed downloads.

    With ``stations`` (a column ``station``), records of all others are left out before the merge.
    """
    cand = feed_candidates(feed)
    if landed_rows is not None:
        cand = cand.unionByName(file_candidates(landed_rows))
    if stations is not None:
        cand = cand.join(stations, "station", "left_semi")
    return latest_per_key(cand)


def select_observations(
    feed: DataFrame,
    landed_rows: DataFrame | None,
    assignment: DataFrame,
    start: dt.date = config.REQUEST_START,
    end: dt.date = config.REQUEST_END,
) -> DataFrame:
    """Current observations of the assigned stations within the period, once per station and day."""
    chosen = bounded_broadcast(
        assignment.select(F.col("stid").alias("station")).distinct(), MAX_BROADCAST_ASSIGNMENT
    )
    current = current_observations(feed, landed_rows, chosen)
    return current.filter(F.col("day").between(F.lit(start), F.lit(end))).select("station", "day", *config.MEASURES)


def attach_station_meta(selected: DataFrame, assignment: DataFrame) -> DataFrame:
    """Each observation joined to every county its station serves, with the station's position."""
    meta = bounded_broadcast(
        assignment.select(
            F.col("stid").alias("station"), "lat", "lon", "elev", "county", "countyfp"
        ),
        MAX_BROADCAST_ASSIGNMENT,
    )
    return selected.join(meta, "station").select(
        "station", "day", *config.MEASURES, "lat", "lon", "elev", "county", "countyfp"
    )
