"""Parsing rules for measure text: missing-value tokens and decimal numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point and fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


WHITE_SPACE = " \t\n\r\v\f"


def is_missing_token(trimmed: Column) -> Column:
    """True for the feed's missing-value tokens: empty, 'M' or 'NaN' in any case."""
    return (trimmed == F.lit("")) | (F.upper(trimmed).isin("M", "NAN"))


def is_decimal(trimmed: Column) -> Column:
    return trimmed.rlike(DECIMAL_PATTERN)


def measure_from_text(raw: Column) -> Column:
    """Double value of a text measure; null for missing tokens and for bad text."""
    t = F.btrim(raw, F.lit(WHITE_SPACE))
    return F.when(is_decimal(t), t.cast("double"))


def is_bad_text(raw: Column) -> Column:
    """True when non-null text is neither a missing-value token nor a decimal number."""
    t = F.btrim(raw, F.lit(WHITE_SPACE))
    return raw.isNotNull() & ~is_missing_token(t) & ~is_decimal(t)


def nan_to_null(c: Column) -> Column:
    """NaN becomes SQL null so that aggregates skip it."""
    return F.when(~F.isnan(c), c)
