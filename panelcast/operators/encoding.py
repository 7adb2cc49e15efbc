"""Design-matrix encoding as a pyspark.ml Estimator: a sorted one-hot county block followed by
numeric columns z-scored with the training mean and population standard deviation.

The design matrix is an ``array<double>`` column built by Catalyst expressions, so encoding
stays inside the JVM for any number of features; learned state (categories, means, scales) is
stored as Params and saved with the model.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast import config
from panelcast.operators.seasons import feature_values, name_array

ONEHOT_PREFIX = "onehot__county_"
STD_PREFIX = "std__"


def double_array(values: list[float]) -> Column:
    """A constant array<double>; one SQL text, since a call for each of thousands of values takes seconds."""
    if not values:
        return F.array().cast("array<double>")
    return F.expr("array(" + ", ".join(f"double('{float(v)!r}')" for v in values) + ")")


class _EncoderParams(Params):
    categoryCol = Param(Params._dummy(), "categoryCol", "categorical column", TypeConverters.toString)
    staticCols = Param(Params._dummy(), "staticCols", "numeric row columns", TypeConverters.toListString)
    mapCol = Param(Params._dummy(), "mapCol", "map of named features", TypeConverters.toString)
    mapKeys = Param(Params._dummy(), "mapKeys", "kept feature names, sorted", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "design array column", TypeConverters.toString)
    unseen = Param(Params._dummy(), "unseen", "a category not learned is an 'error' or all 'zero'", TypeConverters.toString)

    def _numeric_names(self) -> list[str]:
        return [*self.getOrDefault(self.staticCols), *self.getOrDefault(self.mapKeys)]

    def _raw_numeric(self) -> Column:
        static = F.array(*[F.col(c).cast("double") for c in self.getOrDefault(self.staticCols)])
        keys = self.getOrDefault(self.mapKeys)
        if not keys:
            return static
        return F.concat(static, feature_values(F.col(self.getOrDefault(self.mapCol)), keys))


class FeatureEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the sorted categories and the numeric means and population standard deviations."""

    @keyword_only
    def __init__(self, *, categoryCol="county", staticCols=None, mapCol="features", mapKeys=None, outputCol="x",
                 unseen="error"):
        super().__init__()
        self._setDefault(categoryCol="county", staticCols=list(config.STATIC_NUMERIC), mapCol="features",
                         mapKeys=[], outputCol="x", unseen="error")
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "FeatureEncoderModel":
        cat = self.getOrDefault(self.categoryCol)
        cats = sorted(r[0] for r in df.select(cat).distinct().collect() if r[0] is not None)
        names = self._numeric_names()
        long = df.select(F.posexplode(self._raw_numeric()).alias("i", "v"))
        stats = {
            r["i"]: (r["m"], r["s"])
            for r in long.groupBy("i").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).collect()
        }
        means = [float(stats[i][0]) if stats.get(i, (None,))[0] is not None else 0.0 for i in range(len(names))]
        stds = [float(stats[i][1]) if stats.get(i, (None, None))[1] is not None else 0.0 for i in range(len(names))]
        scales = [s if s != 0.0 else 1.0 for s in stds]
        model = FeatureEncoderModel(
            categories=cats, means=means, stds=stds, scales=scales,
            categoryCol=cat, staticCols=self.getOrDefault(self.staticCols),
            mapCol=self.getOrDefault(self.mapCol), mapKeys=self.getOrDefault(self.mapKeys),
            outputCol=self.getOrDefault(self.outputCol), unseen=self.getOrDefault(self.unseen),
        )
        return model


class FeatureEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    categories = Param(Params._dummy(), "categories", "sorted categories", TypeConverters.toListString)
    means = Param(Params._dummy(), "means", "training means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "training population std", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "std, or 1 when std is 0", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, categories=None, means=None, stds=None, scales=None, categoryCol="county",
                 staticCols=None, mapCol="features", mapKeys=None, outputCol="x", unseen="error"):
        super().__init__()
        self._setDefault(categoryCol="county", staticCols=list(config.STATIC_NUMERIC), mapCol="features",
                         mapKeys=[], outputCol="x", unseen="error", categories=[], means=[], stds=[], scales=[])
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def feature_names(self) -> list[str]:
        cats = self.getOrDefault(self.categories)
        return [ONEHOT_PREFIX + c for c in cats] + [STD_PREFIX + n for n in self._numeric_names()]

    def onehot(self) -> Column:
        cat = F.col(self.getOrDefault(self.categoryCol))
        cats = self.getOrDefault(self.categories)
        known = name_array(cats)
        if self.getOrDefault(self.unseen) == "zero":
            return F.transform(known, lambda c: F.when(c == cat, 1.0).otherwise(0.0))
        checked = F.when(
            ~F.array_contains(known, cat),
            F.raise_error(F.concat(F.lit("county not seen in training: "), F.coalesce(cat, F.lit("<null>")))),
        )
        return F.transform(known, lambda c: F.coalesce(checked.cast("double"), F.when(c == cat, 1.0).otherwise(0.0)))

    def scaled(self) -> Column:
        means = double_array(self.getOrDefault(self.means))
        scales = double_array(self.getOrDefault(self.scales))
        raw = self._raw_numeric()
        return F.transform(raw, lambda v, i: (v - F.element_at(means, i + 1)) / F.element_at(scales, i + 1))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOrDefault(self.outputCol), F.concat(self.onehot(), self.scaled()))
