"""Exploration and diagnostics jobs over the training sets and the fitted least-squares model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import diagnostics as dg
from panelcast.operators import models
from panelcast.operators import profiling as pf
from panelcast.plans.inputs import table
from panelcast.plans.modeling import Training
from panelcast.session import materialize, work_dir
from panelcast.sources.sinks import write_geojson_lines, write_table

COMBINED = ["county", "year", "value", "lag_value", "split", "lat", "lon", "elev", "features"]


def _combined(t: Training) -> DataFrame:
    return t.train.unionByName(t.test).select(*COMBINED)


def combine_splits(spark: SparkSession, base: str) -> DataFrame:
    """Train and test rows stacked back together, duplicates kept."""
    return _combined(Training(spark, base))


def _residuals(t: Training) -> DataFrame:
    model = t.fit("linear", {"fit_intercept": True})
    return materialize(dg.residuals(models.scored(model, t.rows)))


def residuals(spark: SparkSession, base: str) -> DataFrame:
    return _residuals(Training(spark, base))


def residual_matrix(spark: SparkSession, base: str) -> DataFrame:
    res = _residuals(Training(spark, base))
    years = sorted(r[0] for r in res.select("year").distinct().collect())
    return dg.residual_matrix(res, years)


def mse_by_region(spark: SparkSession, base: str) -> DataFrame:
    return dg.mse_by_region(_residuals(Training(spark, base)))


def residual_spread(spark: SparkSession, base: str) -> DataFrame:
    return dg.residual_spread(_residuals(Training(spark, base)))


def mse_by_year(spark: SparkSession, base: str) -> DataFrame:
    return dg.mse_by_year(_residuals(Training(spark, base)))


def _long(t: Training) -> DataFrame:
    return pf.numeric_long(_combined(t), t.kept)


def describe(spark: SparkSession, base: str) -> DataFrame:
    return pf.describe(_long(Training(spark, base)))


def approx_describe(spark: SparkSession, base: str) -> DataFrame:
    return pf.describe(_long(Training(spark, base)), exact=False)


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    t = Training(spark, base)
    return pf.column_profile(_combined(t), t.kept)


def skewness(spark: SparkSession, base: str) -> DataFrame:
    return pf.skewness(_long(Training(spark, base)))


def histogram(spark: SparkSession, base: str) -> DataFrame:
    return pf.histogram(_long(Training(spark, base)))


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    return pf.box_stats(_long(Training(spark, base)))


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    t = Training(spark, base)
    return pf.correlation_matrix(_combined(t), t.kept)


def pair_density(spark: SparkSession, base: str) -> DataFrame:
    t = Training(spark, base)
    return pf.pair_density(_combined(t), t.kept)


def mean_by_year(spark: SparkSession, base: str) -> DataFrame:
    return _combined(Training(spark, base)).groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value")
    )


def mean_by_region(spark: SparkSession, base: str) -> DataFrame:
    return _combined(Training(spark, base)).groupBy("county").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value")
    )


def attach_group_mean(spark: SparkSession, base: str) -> DataFrame:
    return pf.attach_group_mean(_combined(Training(spark, base)))


def join_boundaries(spark: SparkSession, base: str) -> DataFrame:
    return pf.join_boundaries(_combined(Training(spark, base)), table(spark, base, "county_shapes"))


def yield_map_layer(spark: SparkSession, base: str) -> DataFrame:
    """All-years map layer, written as line-delimited GeoJSON and as a table."""
    layer = pf.yield_map_layer(_combined(Training(spark, base)), table(spark, base, "county_shapes"))
    out = work_dir(spark, "yield_map")
    write_table(layer, f"{out}/table")
    written = spark.read.parquet(f"{out}/table")
    write_geojson_lines(written, f"{out}/geojson", "rings", ["county", "avg_yield"])
    return written


def ordered_preview(spark: SparkSession, base: str) -> DataFrame:
    return pf.ordered_preview(_combined(Training(spark, base)))
