"""Time-ordered validation: row and year folds, cross-validation, grid and adaptive search.

Folds are bounds on an ordering, never row copies. Preprocessing (encoder and Lasso selector) is
fitted once per fold and its output persisted, because the searched grids tune only the final
regressor; every regressor fit and score is a Spark job.
"""

from __future__ import annotations

import math
import statistics
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import models, tree_grids
from panelcast.operators.linear import LinearModel
from panelcast.session import persist_small

PARALLEL_FITS = 5  # fits that run at the same time; each is a series of small jobs


def in_parallel(spark: SparkSession, fit: Callable, each: list) -> list:
    """fit(x) for each x, in order, several at a time."""
    with ThreadPool(PARALLEL_FITS) as pool:
        return pool.map(inheritable_thread_target(spark)(fit), each)


def with_positions(train: DataFrame) -> DataFrame:
    """Add ``position`` 0..n-1 in (year, county, value nulls first) order without a global sort:
    a row number within each year plus the count of rows in earlier years."""
    per_year = train.groupBy("year").agg(F.count(F.lit(1)).alias("c"))
    offsets = per_year.select(
        "year", (F.sum("c").over(Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1))).alias("off")
    ).fillna(0, ["off"])
    w = Window.partitionBy("year").orderBy(F.col("county"), F.col("value").asc_nulls_first())
    ranked = train.withColumn("rn", F.row_number().over(w))
    return ranked.join(F.broadcast(offsets), "year").withColumn(
        "position", (F.col("off") + F.col("rn") - 1).cast("long")
    ).drop("off", "rn")


@dataclass
class Fold:
    fold: int
    train_end: int  # train positions are [0, train_end)
    test_end: int   # test positions are [train_end, test_end)


def row_fold_bounds(n: int, k: int = 5) -> list[Fold]:
    """Expanding folds: with t = n // (k + 1), fold i tests [n - (k - i) t, n - (k - i - 1) t)."""
    t = n // (k + 1)
    if t == 0:
        raise ValueError(f"{n} rows are too few for {k} folds")
    return [Fold(i, n - (k - i) * t, n - (k - i - 1) * t) for i in range(k)]


def row_folds(positioned: DataFrame, bounds: list[Fold]) -> DataFrame:
    """One row per fold and position in that fold's train or test part."""
    spark = positioned.sparkSession
    b = spark.createDataFrame([(f.fold, f.train_end, f.test_end) for f in bounds], "fold int, tr long, te long")
    pos = F.col("position")
    return (
        positioned.join(F.broadcast(b), pos < F.col("te"))
        .withColumn("role", F.when(pos < F.col("tr"), "train").otherwise("test"))
        .select("fold", "position", "county", "year", "value", "role")
    )


def year_folds(train: DataFrame, k: int = 5) -> DataFrame:
    """Fold i trains on the first s + i distinct years and tests year s + i (0-based)."""
    years = train.select("year").distinct()
    ranked = years.withColumn("r", F.dense_rank().over(Window.orderBy("year")) - 1)
    m = years.count()
    if k >= m:
        raise ValueError(f"{k} folds need more than {k} distinct years; found {m}")
    s = m // (k + 1)
    folds = ranked.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    role = F.when(F.col("r") < s + F.col("fold"), "train").when(F.col("r") == s + F.col("fold"), "test")
    return folds.withColumn("role", role).filter(F.col("role").isNotNull()).select(
        F.col("fold").cast("int"), "year", "role"
    )


@dataclass
class PreparedFold:
    """A fold's rows after preprocessing fitted on its training part (None when the fold fails)."""

    fold: int
    n_train: int
    n_test: int
    train: DataFrame | None
    test: DataFrame | None
    prep: PipelineModel | None
    error: str | None = None


def prepare_folds(positioned: DataFrame, bounds: list[Fold], kept: list[str], lenient: bool = False) -> list[PreparedFold]:
    """Fit preprocessing on each fold's training rows and persist the encoded train and test rows.

    A fold fails, without fitting, when its test rows hold a county absent from its train rows.
    With `lenient` such rows have 0 in every county indicator and are scored like any other.
    """

    def prepare(f: Fold) -> PreparedFold:
        tr = positioned.filter(F.col("position") < f.train_end)
        te = positioned.filter((F.col("position") >= f.train_end) & (F.col("position") < f.test_end))
        unseen = te.select("county").distinct().join(tr.select("county").distinct(), "county", "left_anti")
        n_tr, n_te = f.train_end, f.test_end - f.train_end
        if not lenient and unseen.limit(1).count() > 0:
            return PreparedFold(f.fold, n_tr, n_te, None, None, None, "test county absent from training")
        prep = Pipeline(stages=models.preprocessing(kept, lenient=lenient)).fit(tr)
        return PreparedFold(f.fold, n_tr, n_te, persist_small(prep.transform(tr)), persist_small(prep.transform(te)), prep)

    return in_parallel(positioned.sparkSession, prepare, bounds)


def mse_of(model: PipelineModel, df: DataFrame) -> float:
    r = model.transform(df).agg(F.avg(F.pow(F.col("value") - F.col("prediction"), 2))).first()[0]
    return float(r)


@dataclass
class FoldScore:
    fold: int
    n_train: int
    n_test: int
    test_mse: float | None
    train_mse: float | None
    fit_time: float = 0.0
    score_time: float = 0.0


def score_candidate(folds: list[PreparedFold], algo: str, params: dict, seed: int = models.DEFAULT_SEED) -> list[FoldScore]:
    """Fit and score one candidate on every fold; a fold without features predicts its mean training value."""
    scores = []
    for pf in folds:
        if pf.train is None:
            scores.append(FoldScore(pf.fold, pf.n_train, pf.n_test, None, None))
            continue
        t0 = time.time()
        stages = models.regressor_stages(algo, params, seed)
        if not models.selector_of(pf.prep).getOrDefault("indices"):
            stages = [LinearModel(intercept=float(pf.train.agg(F.avg("value")).first()[0]), featuresCol="x_sel")]
        reg = Pipeline(stages=stages).fit(pf.train)
        t1 = time.time()
        te = mse_of(reg, pf.test)
        t2 = time.time()
        scores.append(FoldScore(pf.fold, pf.n_train, pf.n_test, te, mse_of(reg, pf.train), t1 - t0, t2 - t1))
    return scores


def objective(test_mses: list[float | None]) -> float | None:
    """min(mean, median) of the fold MSEs; null when any fold failed."""
    if not test_mses or any(v is None or math.isnan(v) for v in test_mses):
        return None
    return min(statistics.fmean(test_mses), statistics.median(test_mses))


def mean_or_none(values: list[float | None]) -> float | None:
    if not values or any(v is None for v in values):
        return None
    return statistics.fmean(values)


def pstd_or_none(values: list[float | None]) -> float | None:
    if not values or any(v is None for v in values):
        return None
    return statistics.pstdev(values)


def rank_scores(means: list[float | None]) -> list[int]:
    """Rank 1 for the highest mean; equal means share the lowest rank; null means rank last."""
    valid = [m for m in means if m is not None]
    ranks = []
    for m in means:
        if m is None:
            ranks.append(len(valid) + 1)
        else:
            ranks.append(1 + sum(1 for v in valid if v > m))
    return ranks


@dataclass
class GridResult:
    algo: str
    candidates: list[dict]
    scores: list[list[FoldScore]]
    mean_test: list[float | None] = field(default_factory=list)
    ranks: list[int] = field(default_factory=list)
    best: int = 0


def require_all_folds(folds: list[PreparedFold], what: str) -> None:
    """A failed fold makes every candidate's mean null, so a search over such folds fails at once."""
    bad = [pf.fold for pf in folds if pf.train is None]
    if bad:
        raise RuntimeError(
            f"every {what} candidate fails cross-validation: fold(s) {bad} test counties absent from their training rows"
        )


def grid_search(folds: list[PreparedFold], algo: str, grid: list[dict], seed: int = models.DEFAULT_SEED,
                keep_failed: bool = False) -> GridResult:
    """Score every candidate by mean negative fold MSE; the best is rank 1, earliest on ties.

    With ``keep_failed`` the per-fold scores of every candidate are computed even when a fold
    failed (for the cross-validation table); otherwise such a search fails before fitting.
    """
    if not keep_failed:
        require_all_folds(folds, algo)
    score = lambda p: score_candidate(folds, algo, p, seed)
    return ranked(algo, grid, in_parallel(SparkSession.active(), score, grid), keep_failed)


def ranked(algo: str, grid: list[dict], scores: list[list[FoldScore]], keep_failed: bool = False) -> GridResult:
    """The candidates with their mean scores and ranks, and the best of them."""
    means = [mean_or_none([None if s.test_mse is None else -s.test_mse for s in sc]) for sc in scores]
    if all(m is None for m in means) and not keep_failed:
        raise RuntimeError(f"every {algo} candidate failed cross-validation")
    ranks = rank_scores(means)
    best = min(range(len(grid)), key=lambda i: (ranks[i], i))
    return GridResult(algo, grid, scores, means, ranks, best)


class TreeScores:
    """Scores of boosted trees and forests on prepared folds, many candidates from one growth of trees."""

    def __init__(self, folds: list[PreparedFold], largest_forest: tuple[int, int], seed: int = models.DEFAULT_SEED):
        require_all_folds(folds, "tree")
        self.folds, self.seed, self.largest = folds, seed, largest_forest
        self.blocks = tree_grids.packed_folds([(f.fold, f.train, f.test) for f in folds])

    @cached_property
    def forests(self) -> dict[tuple[int, int, int], tuple[float, float]] | None:
        """Errors of all forests up to the largest; None if a fold is too large to grow them in one task."""
        if self.blocks.groupBy("fold").count().where("count > 1").count():
            return None
        return tree_grids.forest_errors(self.blocks, *self.largest, seed=self.seed)

    def forest(self, params: dict) -> list[FoldScore]:
        if self.forests is None:
            return score_candidate(self.folds, "forest", params, self.seed)
        return self._scores(lambda fold: self.forests[fold, params["n_estimators"], params["max_depth"]])

    def boosted(self, grid: list[dict]) -> list[list[FoldScore]]:
        full, start = [{**models.BOOSTED_DEFAULTS, **p} for p in grid], time.time()
        errors = tree_grids.boosted_errors(self.blocks, full, models.BOOSTED_DEFAULTS["n_rounds"], self.seed)
        each = (time.time() - start) / (len(grid) * len(self.folds))
        return [self._scores(lambda fold, k=k: errors[fold, k], each) for k in range(len(grid))]

    def _scores(self, errors: Callable, fit_time: float = 0.0) -> list[FoldScore]:
        return [FoldScore(f.fold, f.n_train, f.n_test, *reversed(errors(f.fold)), fit_time) for f in self.folds]

    def grid_search(self, algo: str, grid: list[dict]) -> GridResult:
        return ranked(algo, grid, self.boosted(grid) if algo == "boosted" else [self.forest(p) for p in grid])


def cv_results_rows(res: GridResult) -> list[tuple]:
    rows = []
    for i, (p, sc) in enumerate(zip(res.candidates, res.scores)):
        test = [None if s.test_mse is None else -s.test_mse for s in sc]
        train = [None if s.train_mse is None else -s.train_mse for s in sc]
        ok = [s for s in sc if s.test_mse is not None]
        rows.append((
            models.params_json(p), test, train, mean_or_none(test), pstd_or_none(test), mean_or_none(train),
            pstd_or_none(train), res.ranks[i],
            statistics.fmean([s.fit_time for s in ok]) if ok else None,
            statistics.fmean([s.score_time for s in ok]) if ok else None,
        ))
    return rows


CV_RESULTS_SCHEMA = (
    "params string, split_test_scores array<double>, split_train_scores array<double>, "
    "mean_test_score double, std_test_score double, mean_train_score double, std_train_score double, "
    "rank_test_score int, mean_fit_time double, mean_score_time double"
)


def propose_tpe(space: list[tuple[int, ...]], trials: list[tuple[tuple[int, ...], float | None]],
                rng: np.random.Generator, bounds: list[tuple[int, int]], gamma: float = 0.25) -> tuple[int, ...]:
    """Tree-structured Parzen proposal over a small discrete space (Bergstra et al. 2011).

    Trials are split into the best ``gamma`` share and the rest; each candidate is scored by the
    ratio of Gaussian kernel densities around good and bad trials (parameters scaled to [0, 1]).
    Already tried points are skipped; ties are broken by a seeded random draw.
    """
    done = {t for t, _ in trials}
    ok = sorted([(v, t) for t, v in trials if v is not None])
    if len(ok) < 2:
        left = [c for c in space if c not in done] or space
        return left[int(rng.integers(len(left)))]
    n_good = max(1, int(math.ceil(gamma * len(ok))))
    scale = np.array([max(hi - lo, 1) for lo, hi in bounds], dtype=float)
    lo = np.array([b[0] for b in bounds], dtype=float)
    norm = lambda pts: (np.asarray(pts, dtype=float) - lo) / scale
    good = norm([t for _, t in ok[:n_good]])
    bad = norm([t for _, t in ok[n_good:]] or [t for _, t in ok])
    cand = [c for c in space if c not in done] or space
    c = norm(cand)
    bw = 0.2

    def density(points: np.ndarray) -> np.ndarray:
        d2 = ((c[:, None, :] - points[None, :, :]) ** 2).sum(axis=2)
        return np.exp(-d2 / (2 * bw * bw)).mean(axis=1) + 1e-12

    ratio = density(good) / density(bad)
    jitter = rng.random(len(cand)) * 1e-9
    return cand[int(np.argmax(ratio + jitter))]
