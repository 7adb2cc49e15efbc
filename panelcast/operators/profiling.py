"""Exploration tables: column summaries, distributions, correlations and the yield map layer.

Wide tables are profiled in long form (one row per row and column), so any number of feature
columns is one grouped aggregate instead of hundreds of generated expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.ranks import exact_quantiles
from panelcast.operators.seasons import feature_values, name_array
from panelcast.session import bounded_broadcast

STATIC_NUMERIC = ("year", "lat", "lon", "elev", "lag_value", "value")
QUARTILES = [0.25, 0.5, 0.75]
N_BINS = 10
# Per-column statistics tables hold one row per column; broadcast them below this size.
MAX_BROADCAST_COLUMNS = 1_000_000


def numeric_columns(kept: list[str]) -> list[str]:
    return [*STATIC_NUMERIC, *kept]


def numeric_long(rows: DataFrame, kept: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row and numeric column: ``column``, ``v`` (non-null values only)."""
    names = numeric_columns(kept)
    vals = F.concat(
        F.array(*[F.col(c).cast("double") for c in STATIC_NUMERIC]),
        feature_values(F.col("features"), kept) if kept else F.array().cast("array<double>"),
    )
    return (
        rows.select(*keep, F.arrays_zip(name_array(names).alias("column"), vals.alias("v")).alias("z"))
        .select(*keep, F.explode("z").alias("e"))
        .select(*keep, "e.column", "e.v")
        .filter(F.col("v").isNotNull())
    )


def describe(long: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column.

    Exact quartiles interpolate between order statistics; the approximate form uses
    ``percentile_approx`` with rank error at most 1 / ``accuracy`` and reads the column once.
    """
    approximate = [] if exact else [F.percentile_approx(F.col("v"), QUARTILES, accuracy).alias("q")]
    out = long.groupBy("column").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"), *approximate,
    )
    if exact:
        out = out.join(exact_quantiles(long, QUARTILES, accuracy).select("column", "q"), "column", "left")
    return out.select(
        "column", "count", "mean", "std", "min",
        F.col("q")[0].cast("double").alias("p25"), F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p75"), "max",
    )


def skewness(long: DataFrame) -> DataFrame:
    """Bias-adjusted skewness (m3 / m2^1.5 * sqrt(n(n-1)) / (n-2)) to two decimals."""
    agg = long.groupBy("column").agg(
        F.count("v").alias("n"), F.var_pop("v").alias("m2"), F.skewness("v").alias("g1")
    )
    n = F.col("n").cast("double")
    adj = F.sqrt(n * (n - 1)) / (n - 2)
    skew = F.when(F.col("n") < 3, F.lit(None)).when(F.col("m2") == 0, F.lit(0.0)).otherwise(F.col("g1") * adj)
    return agg.select("column", "n", F.round(skew, 2).alias("skew"))


def _range_stats(long: DataFrame) -> DataFrame:
    s = long.groupBy("column").agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    lo = F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0"))
    hi = F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0"))
    return s.select("column", lo.alias("lo"), hi.alias("hi")).withColumn("w", (F.col("hi") - F.col("lo")) / N_BINS)


def _bin(v, lo, w):
    """The bin whose printed edges hold the value: the division may land one bin off, the comparison settles it."""
    near = F.floor((v - lo) / w).cast("int") + 1
    moved = near + (v >= lo + near * w).cast("int") - (v < lo + (near - 1) * w).cast("int")
    return F.greatest(F.least(moved, F.lit(N_BINS)), F.lit(1))


def histogram(long: DataFrame) -> DataFrame:
    """Ten equal-width bins per column, the last one closed; empty bins kept with count 0."""
    stats = bounded_broadcast(_range_stats(long), MAX_BROADCAST_COLUMNS)
    counts = (
        long.join(stats, "column")
        .withColumn("bin", _bin(F.col("v"), F.col("lo"), F.col("w")))
        .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    )
    bins = stats.select(
        "column", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(N_BINS))).alias("bin")
    )
    return bins.join(counts, ["column", "bin"], "left").select(
        "column", "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def box_stats(long: DataFrame) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR of the box, and the outlier count."""
    q = exact_quantiles(long, QUARTILES).select(
        "column", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    q = bounded_broadcast(q, MAX_BROADCAST_COLUMNS)
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col("v")
    agg = long.join(q, "column").groupBy("column", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count(F.when((v < lo) | (v > hi), 1)).alias("n_outliers"),
    )
    return agg.select("column", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers")


def _comoment_partials(names: list[str]):
    p = len(names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((p, p))
        sa, saa, sab = np.zeros((p, p)), np.zeros((p, p)), np.zeros((p, p))
        seen = False
        for b in batches:
            if len(b) == 0:
                continue
            seen = True
            x = np.vstack([np.asarray(r, dtype=float) for r in b["vals"]])
            m = (~np.isnan(x)).astype(float)
            x0 = np.nan_to_num(x)
            n += m.T @ m
            sa += x0.T @ m
            saa += (x0 * x0).T @ m
            sab += x0.T @ x0
        if seen:
            ia, ib = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
            yield pd.DataFrame({
                "a": ia.ravel().astype("int32"), "b": ib.ravel().astype("int32"),
                "n": n.ravel(), "sa": sa.ravel(), "sb": sa.T.ravel(),
                "saa": saa.ravel(), "sbb": saa.T.ravel(), "sab": sab.ravel(),
            })

    return run


def correlation_matrix(rows: DataFrame, kept: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are present.

    Each partition reduces its rows to pairwise co-moment sums with NumPy; the sums are added
    by a grouped aggregate, so the work is linear in rows and quadratic only in columns.
    Null when fewer than two rows or either column is constant over the pair's rows.
    """
    names = numeric_columns(kept)
    vals = F.concat(
        F.array(*[F.col(c).cast("double") for c in STATIC_NUMERIC]),
        feature_values(F.col("features"), kept) if kept else F.array().cast("array<double>"),
    )
    nan_filled = F.transform(vals, lambda v: F.coalesce(v, F.lit(float("nan"))))
    parts = rows.select(nan_filled.alias("vals")).mapInPandas(
        _comoment_partials(names),
        "a int, b int, n double, sa double, sb double, saa double, sbb double, sab double",
    )
    s = parts.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    tiny = 1e-12
    ok = (n >= 2) & (va > tiny * n * F.col("saa")) & (vb > tiny * n * F.col("sbb"))
    corr = F.when(ok, F.greatest(F.least(cov / F.sqrt(va * vb), F.lit(1.0)), F.lit(-1.0)))
    lit_names = name_array(names)
    return s.select(
        F.element_at(lit_names, F.col("a") + 1).alias("col_a"),
        F.element_at(lit_names, F.col("b") + 1).alias("col_b"),
        n.cast("long").alias("n"),
        corr.alias("corr"),
    )


def pair_density(rows: DataFrame, kept: list[str], label: str = "value") -> DataFrame:
    """Counts on a 10 x 10 grid of each numeric column against the label, non-empty cells only."""
    long = numeric_long(rows, kept, keep=(label,)).withColumnRenamed(label, "_y")
    stats = bounded_broadcast(_range_stats(numeric_long(rows, kept)), MAX_BROADCAST_COLUMNS)
    ystats = stats.filter(F.col("column") == label).select(
        F.col("lo").alias("ylo"), F.col("w").alias("yw")
    )
    cells = (
        long.filter((F.col("column") != label) & F.col("_y").isNotNull())
        .join(stats, "column")
        .crossJoin(F.broadcast(ystats))
        .select(
            "column",
            _bin(F.col("v"), F.col("lo"), F.col("w")).alias("x_bin"),
            _bin(F.col("_y"), F.col("ylo"), F.col("yw")).alias("y_bin"),
        )
    )
    return cells.groupBy("column", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("count"))


def column_profile(rows: DataFrame, kept: list[str]) -> DataFrame:
    """Stored type, kind, non-null and distinct counts of every training-set column."""
    num = numeric_long(rows, kept).groupBy("column").agg(
        F.count("v").alias("non_null"), F.countDistinct("v").alias("distinct")
    )
    types = {"year": "int", **{c: "double" for c in ("lat", "lon", "elev", "lag_value", "value", *kept)}}
    typ = rows.sparkSession.createDataFrame(list(types.items()), "column string, data_type string")
    num = typ.join(num, "column", "left").select(
        "column", "data_type", F.lit("numeric").alias("kind"),
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
    )
    text = rows.select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).alias("t")) for c in ("county", "split")]
    )).alias("e")).select("e.*").groupBy("column").agg(
        F.count("t").alias("non_null"), F.countDistinct("t").alias("distinct")
    ).select("column", F.lit("string").alias("data_type"), F.lit("categorical").alias("kind"),
             F.col("non_null").cast("long"), F.col("distinct").cast("long"))
    return num.unionByName(text)


def name_key(c):
    """County name key: lower case without apostrophes."""
    return F.regexp_replace(F.lower(c), "'", "")


def join_boundaries(rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """Attach boundary rings to each row by normalised name; rows without a shape keep nulls."""
    sh = bounded_broadcast(
        shapes.select(name_key(F.col("county_name")).alias("county"), "fips_int", "rings"), MAX_BROADCAST_COLUMNS
    )
    return rows.select(name_key(F.col("county")).alias("county"), "year", "value").join(sh, "county", "left")


def yield_map_layer(rows: DataFrame, shapes: DataFrame, year: int | None = None) -> DataFrame:
    """Average yield per normalised county (all years, or one year) with its boundary."""
    src = rows if year is None else rows.filter(F.col("year") == year)
    avg = src.groupBy(name_key(F.col("county")).alias("county")).agg(F.avg("value").alias("avg_yield"))
    sh = shapes.select(name_key(F.col("county_name")).alias("county"), "fips_int", "rings")
    return avg.join(bounded_broadcast(sh, MAX_BROADCAST_COLUMNS), "county", "left").select(
        "county", "avg_yield", "fips_int", "rings"
    )


def attach_group_mean(rows: DataFrame) -> DataFrame:
    return rows.withColumn("avg_yield", F.avg("value").over(Window.partitionBy("county"))).select(
        "county", "year", "value", "avg_yield"
    )


def ordered_preview(rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in (year, county, value nulls first) order, numbered from 1."""
    order = [F.col("year"), F.col("county"), F.col("value").asc_nulls_first()]
    top = rows.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "county", "year", "value", "lag_value"
    )
