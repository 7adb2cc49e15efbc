"""Calendar columns: day parsing, ISO week and the growing-season assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast import config

# Day text: four-digit year, then one- or two-digit month and day, separated by '/'.
DAY_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"


def parse_day(text: Column) -> Column:
    """Date of a 'yyyy/M/d' day text; null when the shape is wrong or the date is not real."""
    return F.when(text.rlike(DAY_PATTERN), F.try_to_date(text, "yyyy/M/d"))


def iso_week(day: Column) -> Column:
    """ISO-8601 week number (1..53); not paired with the ISO week-year."""
    return F.weekofyear(day)


def season(day: Column) -> Column:
    """Growing season: a carried month (December) counts toward the next year."""
    return F.when(F.month(day) == config.CARRIED_MONTH, F.year(day) + 1).otherwise(F.year(day))


def month_label(day: Column) -> Column:
    """'12_prev' for a carried December, else the month number without padding."""
    return F.when(F.month(day) == config.CARRIED_MONTH, F.lit(config.CARRIED_LABEL)).otherwise(
        F.month(day).cast("string")
    )


def in_season_window(day: Column) -> Column:
    """Days before the daily cutoff and outside the harvest months."""
    return (day < F.lit(config.DAILY_CUTOFF)) & ~F.month(day).isin(*config.HARVEST_MONTHS)
