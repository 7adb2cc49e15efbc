"""Model pipelines: encoder and Lasso selector fitted on the training rows, then a regressor."""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.encoding import FeatureEncoder, FeatureEncoderModel
from panelcast.operators.linear import ArrayToVector, Lasso, LassoSelector, LeastSquares, SelectorModel

ALGORITHMS = ("linear", "lasso", "forest", "boosted")
DEFAULT_SEED = 42

# Defaults of each model family.
FOREST_DEFAULTS = {"n_estimators": 50, "max_depth": 10}
BOOSTED_DEFAULTS = {
    "n_rounds": 100, "step_size": 0.3, "max_depth": 4, "min_child_weight": 1,
    "gamma": 0.0, "subsample": 0.8, "colsample_bytree": 0.8,
}


def params_json(params: dict) -> str:
    """Parameters as sorted-key JSON, the form reported in results."""
    return json.dumps(params, sort_keys=True)


def preprocessing(kept: list[str], selection_alpha: float = 1.0, lenient: bool = False) -> list:
    """Encoder and selector. With `lenient`, an unseen county is all zeros and no feature need be kept."""
    return [
        FeatureEncoder(mapKeys=kept, unseen="zero" if lenient else "error"),
        LassoSelector(alpha=selection_alpha, mayBeEmpty=lenient),
    ]


def _subset(share: float) -> str:
    return "all" if float(share) >= 1.0 else str(float(share))


def regressor_stages(algo: str, params: dict | None = None, seed: int = DEFAULT_SEED) -> list:
    """Stages that fit ``algo`` on the selected design column ``x_sel``."""
    p = dict(params or {})
    if algo == "linear":
        return [LeastSquares(fitIntercept=bool(p.get("fit_intercept", True)), featuresCol="x_sel")]
    if algo == "lasso":
        return [Lasso(alpha=float(p.get("alpha", 0.1)), featuresCol="x_sel")]
    if algo == "forest":
        q = {**FOREST_DEFAULTS, **p}
        return [
            ArrayToVector(inputCol="x_sel", outputCol="features_vec"),
            RandomForestRegressor(
                featuresCol="features_vec", labelCol="value", numTrees=int(q["n_estimators"]),
                maxDepth=int(q["max_depth"]), featureSubsetStrategy="all", bootstrap=True, seed=seed,
            ),
        ]
    if algo == "boosted":
        q = {**BOOSTED_DEFAULTS, **p}
        return [
            ArrayToVector(inputCol="x_sel", outputCol="features_vec"),
            GBTRegressor(
                featuresCol="features_vec", labelCol="value", lossType="squared",
                maxIter=int(q["n_rounds"]), stepSize=float(q["step_size"]), maxDepth=int(q["max_depth"]),
                minInstancesPerNode=int(q["min_child_weight"]), minInfoGain=float(q["gamma"]),
                subsamplingRate=float(q["subsample"]), featureSubsetStrategy=_subset(q["colsample_bytree"]),
                seed=seed,
            ),
        ]
    raise ValueError(f"unknown algorithm {algo!r}; expected one of {ALGORITHMS}")


def make_pipeline(algo: str, kept: list[str], params: dict | None = None, seed: int = DEFAULT_SEED) -> Pipeline:
    return Pipeline(stages=[*preprocessing(kept), *regressor_stages(algo, params, seed)])


def fit(algo: str, train: DataFrame, kept: list[str], params: dict | None = None, seed: int = DEFAULT_SEED) -> PipelineModel:
    """Fit preprocessing, persist the encoded design once, then fit the regressor on it.

    Iterative learners read their input many times; without the persisted design every pass
    would re-evaluate the encoding expressions.
    """
    prep = Pipeline(stages=preprocessing(kept)).fit(train)
    design = prep.transform(train).select("county", "year", "value", "x_sel").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reg = Pipeline(stages=regressor_stages(algo, params, seed)).fit(design)
    finally:
        design.unpersist()
    return PipelineModel(stages=[*prep.stages, *reg.stages])


def encoder_of(model: PipelineModel) -> FeatureEncoderModel:
    return next(s for s in model.stages if isinstance(s, FeatureEncoderModel))


def selector_of(model: PipelineModel) -> SelectorModel:
    return next(s for s in model.stages if isinstance(s, SelectorModel))


def selected_names(model: PipelineModel) -> list[str]:
    names = encoder_of(model).feature_names()
    return [names[i] for i in selector_of(model).getOrDefault("indices")]


def scored(model: PipelineModel, df: DataFrame, keys=("county", "year", "value", "split")) -> DataFrame:
    """Predictions with the row keys kept."""
    return model.transform(df).select(*keys, F.col("prediction").cast("double").alias("prediction"))
