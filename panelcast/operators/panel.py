"""Static attributes, the yield label, the lag and the time-ordered splits of the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.seasons import name_array, restrict_features
from panelcast.session import bounded_broadcast

MAX_BROADCAST_ASSIGNMENT = 1_000_000
OTHER_COUNTIES = "OTHER (COMBINED) COUNTIES"


def attach_static(pivoted: DataFrame, kept: list[str], assignment: DataFrame) -> DataFrame:
    """Station-season features (kept names only) fanned out to every county the station serves."""
    meta = bounded_broadcast(
        assignment.select("countyfp", "county", F.col("stid").alias("station"), "lat", "lon", "elev"),
        MAX_BROADCAST_ASSIGNMENT,
    )
    return restrict_features(pivoted, kept).join(meta, "station").select(
        "countyfp", "county", "station", "season", "lat", "lon", "elev", "features"
    )


def target_table(yields: DataFrame) -> DataFrame:
    """Published yields keyed by county code and year; repeated identical rows count once."""
    return (
        yields.filter(F.col("county_ansi").isNotNull())
        .select(F.col("county_ansi").alias("countyfp"), F.col("year").alias("season"), "value")
        .distinct()
    )


def join_target(static: DataFrame, yields: DataFrame) -> DataFrame:
    """Label each county season with its yield; seasons without a yield drop out."""
    return static.join(target_table(yields), ["countyfp", "season"]).select(
        F.col("season").alias("year"), "county", "lat", "lon", "elev", "value", "features"
    )


def add_lag(panel: DataFrame) -> DataFrame:
    """``lag_value``: the county's previous row's value in (year, value nulls first) order."""
    w = Window.partitionBy("county").orderBy(F.col("year"), F.col("value").asc_nulls_first())
    return panel.withColumn("lag_value", F.lag("value").over(w))


def add_lag_strict(panel: DataFrame) -> DataFrame:
    """``lag_value``: the county's value for exactly year - 1; null when absent or ambiguous."""
    w = Window.partitionBy("county").orderBy("year").rangeBetween(-1, -1)
    n = F.count(F.lit(1)).over(w)
    return panel.withColumn("lag_value", F.when(n == 1, F.max("value").over(w)))


REQUIRED = ("value", "lag_value", "lat", "lon", "elev", "county", "year")


def complete_rows(lagged: DataFrame, kept: list[str], required: tuple[str, ...] = REQUIRED) -> DataFrame:
    """Rows with no missing field: label, lag, position, county, year and every kept feature."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    # One size test instead of a term per feature keeps the filter small enough for whole-stage
    # code generation, and the intersection hashes the names, so a row costs one look at each.
    present = F.array_intersect(F.map_keys(F.map_filter("features", lambda k, v: v.isNotNull())), name_array(kept))
    return lagged.filter(cond & (F.size(present) == len(kept)))


def _with_max_year(df: DataFrame) -> DataFrame:
    top = df.agg(F.max("year").alias("max_year"))
    return df.crossJoin(F.broadcast(top))


def holdout_split(rows: DataFrame, test_years: int = 5) -> DataFrame:
    """'test' for the last ``test_years`` calendar years up to the latest year, else 'train'."""
    return _with_max_year(rows).withColumn(
        "split", F.when(F.col("year") > F.col("max_year") - test_years, "test").otherwise("train")
    ).drop("max_year")


def train_val_test_split(rows: DataFrame, val_years: int = 5, test_years: int = 5) -> DataFrame:
    y, top = F.col("year"), F.col("max_year")
    return _with_max_year(rows).withColumn(
        "split",
        F.when(y > top - test_years, "test")
        .when(y > top - test_years - val_years, "validation")
        .otherwise("train"),
    ).drop("max_year")
