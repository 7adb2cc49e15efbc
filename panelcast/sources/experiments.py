"""Experiment store: a fitted pipeline, its cross-validation table and fitted state, by number."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame


def _dir(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/experiment_{int(number)}"


def save(model: PipelineModel, root: str, number: int, cv_results: DataFrame | None = None,
         kept: list[str] | None = None) -> str:
    """Save ``model`` (replacing an older save) with its results under the experiment number."""
    d = _dir(root, number)
    model.write().overwrite().save(f"{d}/model")
    if cv_results is not None:
        cv_results.write.mode("overwrite").parquet(f"{d}/cv_results")
    if kept is not None:
        from pyspark.sql import SparkSession

        s = SparkSession.getActiveSession()
        s.createDataFrame([(json.dumps(kept),)], "kept string").write.mode("overwrite").parquet(f"{d}/kept")
    return d


def load(root: str, number: int) -> PipelineModel:
    """Load a saved experiment; an unknown number is an error."""
    d = _dir(root, number)
    try:
        return PipelineModel.load(f"{d}/model")
    except Exception as e:  # the reader raises several error types for a missing path
        raise FileNotFoundError(f"no saved experiment {number} under {root}") from e


def load_kept(root: str, number: int) -> list[str]:
    from pyspark.sql import SparkSession

    s = SparkSession.getActiveSession()
    return json.loads(s.read.parquet(f"{_dir(root, number)}/kept").first()[0])
