"""Least squares, Lasso and the Lasso feature selector, fitted from sufficient statistics.

Each fit makes one distributed pass: every partition reduces its rows to ``X'X``, ``X'y``,
column sums and the row count with NumPy (``mapInArrow``), and ``Summarizer.sum`` adds the
partition blocks inside the JVM. Only this p x p system, bounded by the feature count and not
by the row count, reaches the driver, where the small solve runs: the minimum-norm least-squares
solution, or coordinate descent for the L1 penalty iterated to a tight tolerance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.encoding import double_array


class Moments:
    """Centred second moments of a design ``X`` and label ``y`` over n rows."""

    def __init__(self, n: int, sx: np.ndarray, sy: float, xtx: np.ndarray, xty: np.ndarray, yty: float):
        self.n = n
        self.xbar = sx / n
        self.ybar = sy / n
        self.sxx = xtx / n - np.outer(self.xbar, self.xbar)
        self.sxy = xty / n - self.xbar * self.ybar
        self.syy = yty / n - self.ybar**2
        self.xtx, self.xty = xtx / n, xty / n


def _partition_sums(p: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sx, sy = 0, np.zeros(p), 0.0
        xtx, xty, yty = np.zeros((p, p)), np.zeros(p), 0.0
        for b in batches:
            if b.num_rows == 0:
                continue
            # a view of the batch: wide rows are not copied
            x = b.column(0).flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, p)
            y = b.column(1).to_numpy(zero_copy_only=False).astype(float)
            n += b.num_rows
            sx += x.sum(axis=0)
            sy += y.sum()
            xtx += x.T @ x
            xty += x.T @ y
            yty += float(y @ y)
        if n:
            iu = np.triu_indices(p)
            out = np.concatenate([[float(n)], sx, [sy], xtx[iu], xty, [yty]])
            yield pa.RecordBatch.from_arrays([pa.array([out], pa.list_(pa.float64()))], ["s"])

    return run


def moments(df: DataFrame, x_col: str, y_col: str, p: int) -> Moments:
    """One pass over ``df`` for the sufficient statistics of a linear fit on ``p`` features."""
    parts = df.select(x_col, y_col).mapInArrow(_partition_sums(p), "s array<double>")
    total = parts.select(Summarizer.sum(array_to_vector("s")).alias("t")).first()
    if total is None or total["t"] is None:
        raise ValueError("cannot fit a linear model on zero rows")
    v = total["t"].toArray()
    n = int(round(v[0]))
    if n == 0:
        raise ValueError("cannot fit a linear model on zero rows")
    k = p * (p + 1) // 2
    sx, sy = v[1 : 1 + p], v[1 + p]
    xtx = np.zeros((p, p))
    xtx[np.triu_indices(p)] = v[2 + p : 2 + p + k]
    xtx = xtx + np.triu(xtx, 1).T
    xty, yty = v[2 + p + k : 2 + 2 * p + k], v[2 + 2 * p + k]
    return Moments(n, sx, float(sy), xtx, xty, float(yty))


def min_norm_solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimum-norm solution of the symmetric positive semi-definite system ``a w = b``."""
    if a.size == 0:
        return np.zeros(0)
    vals, vecs = np.linalg.eigh(a)
    tol = max(vals.max(initial=0.0), 0.0) * a.shape[0] * 1e-12
    inv = np.where(vals > tol, 1.0 / np.where(vals > tol, vals, 1.0), 0.0)
    return vecs @ (inv * (vecs.T @ b))


def lasso_coordinate_descent(sxx: np.ndarray, sxy: np.ndarray, alpha: float, tol: float = 1e-13,
                             max_iter: int = 100_000) -> np.ndarray:
    """Minimise 1/2 w'Sxx w - Sxy'w + alpha |w|_1 (the centred Lasso objective) by coordinate descent.

    Active-set strategy: full sweeps alternate with sweeps over the non-zero coordinates until
    those converge; the solve ends when a full sweep changes nothing beyond ``tol``.
    """
    p = len(sxy)
    w = np.zeros(p)
    diag = np.diag(sxx).copy()
    grad = sxy.copy()  # sxy - sxx w, kept up to date

    def sweep(idx) -> float:
        biggest = 0.0
        for j in idx:
            if diag[j] <= 0.0:
                continue
            rho = grad[j] + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / diag[j]
            delta = new - w[j]
            if delta != 0.0:
                grad[:] -= sxx[:, j] * delta
                w[j] = new
                biggest = max(biggest, abs(delta))
        return biggest

    everything = range(p)
    for _ in range(max_iter):
        if sweep(everything) < tol:
            break
        active = np.flatnonzero(w)
        for _ in range(max_iter):
            if sweep(active) < tol:
                break
    return w


def linear_prediction(x_col: str, coefficients: list[float], intercept: float) -> Column:
    w = double_array(coefficients)
    dot = F.aggregate(F.zip_with(F.col(x_col), w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return F.lit(float(intercept)) + dot


class _LinearParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "design array column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction column", TypeConverters.toString)
    numFeatures = Param(Params._dummy(), "numFeatures", "design width", TypeConverters.toInt)

    def _width(self, df: DataFrame) -> int:
        if self.isSet(self.numFeatures):
            return self.getOrDefault(self.numFeatures)
        first = df.select(F.size(self.getOrDefault(self.featuresCol))).first()
        return int(first[0]) if first else 0


class LinearModel(Model, _LinearParams, DefaultParamsReadable, DefaultParamsWritable):
    coefficients = Param(Params._dummy(), "coefficients", "weights", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, coefficients=None, intercept=0.0, featuresCol="x", labelCol="value",
                 predictionCol="prediction", numFeatures=None):
        super().__init__()
        self._setDefault(featuresCol="x", labelCol="value", predictionCol="prediction", coefficients=[], intercept=0.0)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.getOrDefault(self.predictionCol),
            linear_prediction(self.getOrDefault(self.featuresCol), self.getOrDefault(self.coefficients),
                              self.getOrDefault(self.intercept)),
        )


class LeastSquares(Estimator, _LinearParams, DefaultParamsReadable, DefaultParamsWritable):
    """Ordinary least squares; the minimum-norm solution when the design is rank deficient."""

    fitIntercept = Param(Params._dummy(), "fitIntercept", "fit an intercept", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, fitIntercept=True, featuresCol="x", labelCol="value", predictionCol="prediction",
                 numFeatures=None):
        super().__init__()
        self._setDefault(fitIntercept=True, featuresCol="x", labelCol="value", predictionCol="prediction")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> LinearModel:
        x, y = self.getOrDefault(self.featuresCol), self.getOrDefault(self.labelCol)
        m = moments(df, x, y, self._width(df))
        if self.getOrDefault(self.fitIntercept):
            w = min_norm_solve(m.sxx, m.sxy)
            b = m.ybar - float(m.xbar @ w)
        else:
            w = min_norm_solve(m.xtx, m.xty)
            b = 0.0
        return LinearModel(coefficients=[float(v) for v in w], intercept=float(b), featuresCol=x, labelCol=y,
                           predictionCol=self.getOrDefault(self.predictionCol))


class Lasso(Estimator, _LinearParams, DefaultParamsReadable, DefaultParamsWritable):
    """L1-penalised least squares: minimise (1/2n) |y - b - Xw|^2 + alpha |w|_1, b unpenalised."""

    alpha = Param(Params._dummy(), "alpha", "L1 penalty", TypeConverters.toFloat)
    tol = Param(Params._dummy(), "tol", "coordinate descent tolerance", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, alpha=1.0, tol=1e-13, featuresCol="x", labelCol="value", predictionCol="prediction",
                 numFeatures=None):
        super().__init__()
        self._setDefault(alpha=1.0, tol=1e-13, featuresCol="x", labelCol="value", predictionCol="prediction")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def fit_moments(self, m: Moments) -> tuple[np.ndarray, float]:
        w = lasso_coordinate_descent(m.sxx, m.sxy, self.getOrDefault(self.alpha), self.getOrDefault(self.tol))
        return w, m.ybar - float(m.xbar @ w)

    def _fit(self, df: DataFrame) -> LinearModel:
        x, y = self.getOrDefault(self.featuresCol), self.getOrDefault(self.labelCol)
        w, b = self.fit_moments(moments(df, x, y, self._width(df)))
        return LinearModel(coefficients=[float(v) for v in w], intercept=float(b), featuresCol=x, labelCol=y,
                           predictionCol=self.getOrDefault(self.predictionCol))


class LassoSelector(Estimator, _LinearParams, DefaultParamsReadable, DefaultParamsWritable):
    """Keep the design columns whose Lasso coefficient (alpha 1 by default) is at least 1e-5 in size."""

    alpha = Param(Params._dummy(), "alpha", "L1 penalty", TypeConverters.toFloat)
    threshold = Param(Params._dummy(), "threshold", "smallest kept |coefficient|", TypeConverters.toFloat)
    outputCol = Param(Params._dummy(), "outputCol", "selected design column", TypeConverters.toString)
    mayBeEmpty = Param(Params._dummy(), "mayBeEmpty", "accept that no column is kept", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, alpha=1.0, threshold=1e-5, featuresCol="x", labelCol="value", outputCol="x_sel",
                 numFeatures=None, mayBeEmpty=False):
        super().__init__()
        self._setDefault(alpha=1.0, threshold=1e-5, featuresCol="x", labelCol="value", outputCol="x_sel", mayBeEmpty=False,
                         predictionCol="prediction")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> "SelectorModel":
        x, y = self.getOrDefault(self.featuresCol), self.getOrDefault(self.labelCol)
        m = moments(df, x, y, self._width(df))
        w, _ = Lasso(alpha=self.getOrDefault(self.alpha)).fit_moments(m)
        keep = [i for i, v in enumerate(w) if abs(v) >= self.getOrDefault(self.threshold)]
        if not keep and not self.getOrDefault(self.mayBeEmpty):
            raise ValueError(
                f"Lasso selection with alpha={self.getOrDefault(self.alpha)} kept no feature; lower alpha"
            )
        return SelectorModel(indices=keep, coefficients=[float(v) for v in w], featuresCol=x,
                             outputCol=self.getOrDefault(self.outputCol))


class SelectorModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    featuresCol = Param(Params._dummy(), "featuresCol", "design array column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "selected design column", TypeConverters.toString)
    indices = Param(Params._dummy(), "indices", "kept positions", TypeConverters.toListInt)
    coefficients = Param(Params._dummy(), "coefficients", "selection Lasso weights", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, indices=None, coefficients=None, featuresCol="x", outputCol="x_sel"):
        super().__init__()
        self._setDefault(featuresCol="x", outputCol="x_sel", indices=[], coefficients=[])
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, df: DataFrame) -> DataFrame:
        # One element_at per kept position, outside any lambda: the design column is then
        # referenced many times, so the optimizer computes it once instead of inlining the
        # whole encoding into a per-element lambda.
        src = F.col(self.getOrDefault(self.featuresCol))
        picked = F.array(*[F.element_at(src, int(i) + 1) for i in self.getOrDefault(self.indices)]).cast("array<double>")
        return df.withColumn(self.getOrDefault(self.outputCol), picked)


class ArrayToVector(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Expose a design array as an ML vector for MLlib learners."""

    inputCol = Param(Params._dummy(), "inputCol", "array column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "vector column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol="x_sel", outputCol="features_vec"):
        super().__init__()
        self._setDefault(inputCol="x_sel", outputCol="features_vec")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOrDefault(self.outputCol), array_to_vector(F.col(self.getOrDefault(self.inputCol))))
