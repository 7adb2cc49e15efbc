"""Calendar parts, season assignment, per-period statistics, the feature pivot and the
completeness rule that decides which features survive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import config
from panelcast.functions import calendar as cal

# Period columns: ISO week, or month label with December carried as '12_prev'.
PERIODS = {"week": cal.iso_week, "month_label": cal.month_label}
FEATURE_PATTERN = r"^(.+)_(mean|std|min|max)_([0-9]+|12_prev)$"


def calendar_parts(enriched: DataFrame) -> DataFrame:
    d = F.col("day")
    return enriched.select(
        "countyfp", "station", "day",
        F.year(d).alias("year"), F.month(d).alias("month"),
        cal.iso_week(d).alias("week"), F.dayofmonth(d).alias("day_of_month"),
    )


def season_year(parts: DataFrame) -> DataFrame:
    d = F.col("day")
    return parts.select(
        "countyfp", "day", cal.season(d).alias("season"), cal.month_label(d).alias("month_label"), "week"
    )


def exclude_months(seasonal: DataFrame) -> DataFrame:
    return seasonal.filter(cal.in_season_window(F.col("day")))


def period_stats_wide(selected: DataFrame, period: str = "week") -> DataFrame:
    """One row per station, season and period with n, mean, std, min and max of every measure.

    Daily rows are reduced by one hash aggregate (partial aggregation runs before the shuffle).
    Input rows are one per station and day, so a station serving several counties counts once.
    """
    d = F.col("day")
    days = selected.filter(cal.in_season_window(d)).select(
        "station", cal.season(d).alias("season"), PERIODS[period](d).alias(period), *config.MEASURES
    )
    aggs = []
    for m in config.MEASURES:
        aggs += [
            F.count(m).alias(f"{m}__n"),
            F.avg(m).alias(f"{m}__mean"),
            F.stddev_samp(m).alias(f"{m}__std"),
            F.min(m).alias(f"{m}__min"),
            F.max(m).alias(f"{m}__max"),
        ]
    return days.groupBy("station", "season", period).agg(*aggs)


def period_stats(selected: DataFrame, period: str = "week") -> DataFrame:
    """Long form: one row per station, season, period and measure."""
    wide = period_stats_wide(selected, period)
    entries = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}__n").alias("n"),
                F.col(f"{m}__mean").alias("mean"),
                F.col(f"{m}__std").alias("std"),
                F.col(f"{m}__min").alias("min"),
                F.col(f"{m}__max").alias("max"),
            )
            for m in config.MEASURES
        ]
    )
    return wide.select("station", "season", period, F.explode(entries).alias("e")).select(
        "station", "season", period, "e.*"
    )


def pivot_periods(wide_stats: DataFrame, period: str = "week") -> DataFrame:
    """One row per station and season; ``features`` maps '<measure>_<stat>_<period>' to its value.

    The map of one station-season is bounded by the calendar (at most 53 weeks x 28 entries).
    """
    p = F.col(period).cast("string")
    entries = F.array(
        *[
            F.struct(F.concat(F.lit(f"{m}_{s}_"), p).alias("k"), F.col(f"{m}__{s}").alias("v"))
            for m in config.MEASURES
            for s in config.STATS
        ]
    )
    return (
        wide_stats.select("station", "season", entries.alias("e"))
        .groupBy("station", "season")
        .agg(F.map_from_entries(F.flatten(F.collect_list("e"))).alias("features"))
    )


def feature_completeness(pivoted: DataFrame) -> DataFrame:
    """Per feature name seen anywhere: how many station-season rows lack a value, and whether kept.

    The reference rule: a feature is kept only when no row misses it.
    """
    total = pivoted.agg(F.count(F.lit(1)).alias("rows"))
    present = (
        pivoted.select(F.explode("features").alias("feature", "v"))
        .groupBy("feature")
        .agg(F.count("v").alias("present"))
    )
    out = present.crossJoin(F.broadcast(total)).select(
        "feature", (F.col("rows") - F.col("present")).alias("missing_rows")
    )
    return out.select(
        "feature",
        F.regexp_extract("feature", FEATURE_PATTERN, 1).alias("measure"),
        F.regexp_extract("feature", FEATURE_PATTERN, 2).alias("stat"),
        F.regexp_extract("feature", FEATURE_PATTERN, 3).alias("period"),
        "missing_rows",
        (F.col("missing_rows") == 0).alias("kept"),
    )


def kept_features(completeness: DataFrame) -> list[str]:
    """The kept feature names, sorted; fitted state that scoring reuses (bounded by the calendar)."""
    return sorted(r[0] for r in completeness.filter("kept").select("feature").collect())


def name_array(names: list[str]):
    """A constant array of names, folded to one literal."""
    return F.lit(names) if names else F.array().cast("array<string>")


def restrict_features(df: DataFrame, kept: list[str]) -> DataFrame:
    keep = name_array(kept)
    return df.withColumn("features", F.map_filter("features", lambda k, v: F.array_contains(keep, k)))


def feature_values(features, kept: list[str]):
    """Values of the kept features as an array in ``kept`` (sorted) order.

    Rows of a built panel hold exactly the kept keys, so sorting the entries by key lines the
    values up with the names without a per-name map lookup; a row that breaks the invariant fails.
    """
    entries = F.array_sort(F.map_entries(features))
    keys = F.transform(entries, lambda e: e["key"])
    vals = F.transform(entries, lambda e: e["value"])
    return F.when(keys == name_array(kept), vals).otherwise(
        F.raise_error(F.lit("feature map does not hold exactly the kept features")).cast("array<double>")
    )
