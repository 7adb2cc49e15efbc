"""Raw CSV downloads stored whole in a table: split, find the header, validate and quarantine.

Each file is one row and is parsed inside that row with higher-order functions, so the work
is map-only: no shuffle, and a file of any length is handled by one task without driver help.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast import config
from panelcast.functions.calendar import parse_day
from panelcast.functions.text import is_decimal

N_FIELDS = len(config.MEASURES) + 2
# Quarantine reasons, in the order they are tested.
REASONS = ("partial", "field_count", "empty_station", "bad_day", "bad_value")


def _drop_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _measure_ok(text: Column) -> Column:
    t = F.trim(text)
    return (t == F.lit("")) | (t == F.lit("M")) | is_decimal(t)


def _measure_value(text: Column) -> Column:
    t = F.trim(text)
    return F.when(is_decimal(t), t.cast("double"))


def _line_struct(line: Column, line_no: Column, is_partial: Column) -> Column:
    fields = F.split(line, ",", -1)
    station = F.trim(F.element_at(fields, 1))
    day_text = F.trim(F.element_at(fields, 2))
    measures = [F.element_at(fields, i + 3) for i in range(len(config.MEASURES))]
    nine = F.size(fields) == N_FIELDS
    values_ok = F.lit(True)
    for m in measures:
        values_ok = values_ok & _measure_ok(m)
    reason = (
        F.when(is_partial, F.lit("partial"))
        .when(~nine, F.lit("field_count"))
        .when(station == F.lit(""), F.lit("empty_station"))
        .when(parse_day(day_text).isNull(), F.lit("bad_day"))
        .when(~values_ok, F.lit("bad_value"))
    )
    return F.struct(
        line_no.alias("line_no"),
        line.alias("line"),
        fields.alias("fields"),
        reason.alias("reason"),
    )


def parse_landed(files: DataFrame) -> DataFrame:
    """One row per file with its status and an array of its data lines, each with a reason or null.

    Lines split at LF with one trailing CR dropped; ``line_no`` counts all lines from 1. Lines up to
    the first header line are preamble; later blank lines are skipped. Without a final line break
    the last line is partial.
    """
    raw = F.split(F.col("content"), "\n", -1)
    ends_lf = F.col("content").endswith("\n")
    lines = F.when(ends_lf, F.slice(raw, 1, F.size(raw) - 1)).otherwise(raw)
    lines = F.transform(lines, _drop_cr)
    header_at = F.array_position(F.transform(F.col("lines"), lambda l: F.trim(l)), config.LANDED_HEADER)
    n_lines = F.size(F.col("lines"))

    def per_line(l: Column, i: Column) -> Column:
        line_no = i + 1
        partial = ~F.col("ends_lf") & (line_no == n_lines)
        return _line_struct(l, line_no, partial)

    data = F.filter(
        F.transform(F.col("lines"), per_line),
        lambda s: (s["line_no"] > F.col("header_at")) & (F.trim(s["line"]) != F.lit("")),
    )
    usable = F.col("header_at") > 0
    staged = files.select(
        "file_id", "file_name", "fetched_at",
        lines.alias("lines"), ends_lf.alias("ends_lf"),
    ).withColumn("header_at", header_at)
    return staged.select(
        "file_id", "file_name", "fetched_at",
        F.when(~usable, F.lit("error"))
        .when(~F.col("ends_lf"), F.lit("truncated"))
        .otherwise(F.lit("ok")).alias("status"),
        F.when(usable, data).otherwise(F.slice(data, 1, 0)).alias("data"),
    )


def landed_file_report(files: DataFrame) -> DataFrame:
    """One status row per download: ok, truncated or error, with data, valid and bad line counts."""
    p = parse_landed(files)
    data_lines = F.size("data").cast("long")
    valid = F.size(F.filter("data", lambda s: s["reason"].isNull())).cast("long")
    return p.select(
        "file_id", "file_name", "status",
        data_lines.alias("data_lines"), valid.alias("valid_lines"), (data_lines - valid).alias("bad_lines"),
    )


def _data_lines(files: DataFrame) -> DataFrame:
    return parse_landed(files).select(
        "file_id", "fetched_at", F.explode("data").alias("d")
    ).select("file_id", "fetched_at", "d.*")


def landed_quarantine(files: DataFrame) -> DataFrame:
    """Every data line of a usable file that cannot be loaded, with the first reason that applies."""
    return _data_lines(files).filter(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "line", "reason"
    )


def read_with_preamble(files: DataFrame) -> DataFrame:
    """Data lines with exactly nine fields, as untrimmed text (a partial last line included)."""
    d = _data_lines(files).filter(F.size("fields") == N_FIELDS)
    names = ["station", "day", *config.MEASURES]
    return d.select(
        "file_id", "line_no", *[F.element_at("fields", i + 1).alias(n) for i, n in enumerate(names)]
    )


def ingest_landed(files: DataFrame) -> DataFrame:
    """Typed observation rows from every valid data line; received_at is the fetch time."""
    d = _data_lines(files).filter(F.col("reason").isNull())
    f = F.col("fields")
    return d.select(
        "file_id",
        "line_no",
        F.trim(F.element_at(f, 1)).alias("station"),
        parse_day(F.trim(F.element_at(f, 2))).alias("day"),
        *[_measure_value(F.element_at(f, i + 3)).alias(m) for i, m in enumerate(config.MEASURES)],
        F.col("fetched_at").alias("received_at"),
    )
