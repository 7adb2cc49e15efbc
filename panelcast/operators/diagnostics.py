"""Residual diagnostics: the tables behind the residual charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _squared():
    return F.pow(F.col("residuals"), 2)


def residuals(predictions: DataFrame, split: str = "test") -> DataFrame:
    """True value, prediction and residual per scored row of one split."""
    return predictions.filter(F.col("split") == split).select(
        "county", "year", F.col("value").alias("y_true"), F.col("prediction").alias("y_pred"),
        (F.col("value") - F.col("prediction")).alias("residuals"),
    )


def residual_matrix_wide(res: DataFrame, years: list[int]) -> DataFrame:
    """County x year grid of mean residuals; one column per year, null for an empty cell."""
    return res.groupBy("county").pivot("year", years).agg(F.avg("residuals"))


def residual_matrix(res: DataFrame, years: list[int]) -> DataFrame:
    """The full county x year grid in long form (empty cells kept as null)."""
    wide = residual_matrix_wide(res, years).select("county", *[F.col(str(y)).alias(f"y{y}") for y in years])
    long = wide.unpivot("county", [f"y{y}" for y in years], "year_label", "residual")
    return long.select("county", F.expr("cast(substring(year_label, 2) as int)").alias("year"), "residual")


def mse_by_region(res: DataFrame) -> DataFrame:
    return res.groupBy("county").agg(F.count(F.lit(1)).alias("n"), F.avg(_squared()).alias("mse")).orderBy("mse")


def residual_spread(res: DataFrame) -> DataFrame:
    return (
        res.groupBy("county")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("residuals").alias("mean_residual"),
            F.stddev_samp("residuals").alias("std_residual"),
            F.min("residuals").alias("min_residual"),
        )
        .orderBy("min_residual")
    )


def mse_by_year(res: DataFrame) -> DataFrame:
    return res.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.avg(_squared()).alias("mse")).orderBy("year")
