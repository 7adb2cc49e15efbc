"""Modelling jobs over the training sets: encoding, selection, regressors, validation and tuning."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import config
from panelcast.operators import models, tuning
from panelcast.operators.encoding import FeatureEncoder, ONEHOT_PREFIX, STD_PREFIX
from panelcast.operators.models import params_json
from panelcast.operators.panel import REQUIRED, complete_rows
from panelcast.operators.seasons import name_array
from panelcast.plans import panel as pp
from panelcast.session import materialize, work_dir
from panelcast.sources import experiments
from panelcast.sources.sinks import read_written, write_table

PRED_KEYS = ("county", "year", "value", "split")
# Grids searched by the training job, one per model family.
LINEAR_GRID = [{"fit_intercept": True}, {"fit_intercept": False}]
FOREST_GRID = [{"n_estimators": n, "max_depth": d} for n in (10, 50, 100) for d in (5, 10)]
LASSO_GRID = [{"alpha": a} for a in (0.01, 0.1, 1.0, 10.0, 100.0)]
BOOSTED_GRID = [
    {"min_child_weight": mcw, "gamma": g, "subsample": s, "colsample_bytree": c, "max_depth": d}
    for mcw in (1, 5, 10)
    for g in (0.5, 1, 1.5, 2, 5)
    for s in (0.6, 0.8, 1.0)
    for c in (0.6, 0.8, 1.0)
    for d in (3, 4, 5)
]
N_FOLDS = 5
ADAPTIVE_TRIALS = 20
ADAPTIVE_STARTUP = 5
ADAPTIVE_BOUNDS = [(10, 100), (5, 10)]  # n_estimators, max_depth
LARGEST_FOREST = (100, 10)  # holds every forest of the grid and of the adaptive search


class Training:
    """Training sets of one base folder, materialised once and shared by the modelling steps."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.build = pp.build_panel(spark, base)
        self.kept = self.build.kept
        self.sets = pp.published_training_sets(self.build)
        self.rows = self.sets.table.select(*pp.TRAINING_COLUMNS)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")

    def fit(self, algo: str, params: dict | None = None, rows: DataFrame | None = None) -> PipelineModel:
        return models.fit(algo, self.train if rows is None else rows, self.kept, params)

    def predictions(self, algo: str, params: dict | None = None) -> DataFrame:
        return models.scored(self.fit(algo, params), self.rows)

    def positioned_train(self) -> DataFrame:
        return materialize(tuning.with_positions(self.train))

    def folds(self, lenient: bool = False) -> list[tuning.PreparedFold]:
        pos = self.positioned_train()
        n = pos.count()
        return tuning.prepare_folds(pos, tuning.row_fold_bounds(n, N_FOLDS), self.kept, lenient)


def one_hot(spark: SparkSession, base: str) -> DataFrame:
    """County indicators with categories learned on the training split; an unseen county fails."""
    t = Training(spark, base)
    enc = FeatureEncoder(mapKeys=t.kept).fit(t.train)
    cats = enc.getOrDefault("categories")
    names = F.array(*[F.lit(ONEHOT_PREFIX + c) for c in cats])
    df = t.rows.withColumn("oh", enc.onehot())
    return df.select("county", "year", "value", F.arrays_zip(names.alias("feature"), F.col("oh").alias("indicator")).alias("z")) \
        .select("county", "year", "value", F.explode("z").alias("e")) \
        .select("county", "year", "value", "e.feature", "e.indicator")


def standardize(spark: SparkSession, base: str) -> DataFrame:
    """Training mean, population std and scale of every numeric feature."""
    t = Training(spark, base)
    enc = FeatureEncoder(mapKeys=t.kept).fit(t.train)
    names = enc._numeric_names()
    rows = list(zip(names, enc.getOrDefault("means"), enc.getOrDefault("stds"), enc.getOrDefault("scales")))
    return spark.createDataFrame(rows, "feature string, mean double, std double, scale double")


def encode_features(spark: SparkSession, base: str) -> DataFrame:
    """The design matrix in long form: one row per training-set row and encoded feature."""
    t = Training(spark, base)
    enc = FeatureEncoder(mapKeys=t.kept).fit(t.train)
    names = enc.feature_names()
    lit_names = name_array(names)
    df = enc.transform(t.rows)
    return df.select(*PRED_KEYS, F.posexplode("x").alias("i", "x")).select(
        *PRED_KEYS, F.element_at(lit_names, F.col("i") + 1).alias("feature"), "x"
    )


def _prep(t: Training) -> PipelineModel:
    return Pipeline(stages=models.preprocessing(t.kept)).fit(t.train)


def lasso_select(spark: SparkSession, base: str) -> DataFrame:
    """Coefficient of every encoded feature in the alpha 1 Lasso fit, and whether it is kept."""
    t = Training(spark, base)
    prep = _prep(t)
    names = models.encoder_of(prep).feature_names()
    sel = models.selector_of(prep)
    coef = sel.getOrDefault("coefficients")
    keep = set(sel.getOrDefault("indices"))
    rows = [(n, float(c), i in keep) for i, (n, c) in enumerate(zip(names, coef))]
    return spark.createDataFrame(rows, "feature string, coefficient double, selected boolean")


def source_column(feature: str) -> str:
    if feature.startswith(ONEHOT_PREFIX):
        return "county"
    if feature.startswith(STD_PREFIX):
        return feature[len(STD_PREFIX):]
    raise ValueError(f"unknown encoded feature {feature!r}")


def select_source_columns(spark: SparkSession, base: str) -> DataFrame:
    """Table columns behind the selected encoded features; county and year always listed."""
    t = Training(spark, base)
    chosen = models.selected_names(_prep(t))
    counts: dict[str, int] = {"county": 0, "year": 0}
    for f in chosen:
        col = source_column(f)
        counts[col] = counts.get(col, 0) + 1
    return spark.createDataFrame(sorted(counts.items()), "column string, n_selected int")


def linear_regression(spark: SparkSession, base: str) -> DataFrame:
    return Training(spark, base).predictions("linear", {"fit_intercept": True})


def lasso_regression(spark: SparkSession, base: str) -> DataFrame:
    return Training(spark, base).predictions("lasso", {"alpha": 0.1})


def random_forest(spark: SparkSession, base: str) -> DataFrame:
    return Training(spark, base).predictions("forest", dict(models.FOREST_DEFAULTS))


def boosted_trees(spark: SparkSession, base: str) -> DataFrame:
    return Training(spark, base).predictions("boosted", {})


def voting_ensemble(spark: SparkSession, base: str) -> DataFrame:
    """Equal-weight average of the four model families, each refit on the training split."""
    t = Training(spark, base)
    members = [("linear", {"fit_intercept": True}), ("lasso", {"alpha": 0.1}),
               ("forest", dict(models.FOREST_DEFAULTS)), ("boosted", {})]
    out = t.rows.select(*PRED_KEYS)
    cols = []
    for algo, p in members:
        name = f"pred_{algo}"
        pred = models.scored(t.fit(algo, p), t.rows).withColumnRenamed("prediction", name)
        out = out.join(pred, list(PRED_KEYS))
        cols.append(name)
    return out.select(*PRED_KEYS, *cols, (sum(F.col(c) for c in cols) / F.lit(len(cols))).alias("prediction"))


def _split_mse(pred: DataFrame) -> DataFrame:
    return pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col("value") - F.col("prediction"), 2)).alias("mse")
    )


def mse(spark: SparkSession, base: str) -> DataFrame:
    return _split_mse(linear_regression(spark, base))


def row_folds(spark: SparkSession, base: str) -> DataFrame:
    t = Training(spark, base)
    pos = t.positioned_train()
    return tuning.row_folds(pos, tuning.row_fold_bounds(pos.count(), N_FOLDS))


def year_folds(spark: SparkSession, base: str) -> DataFrame:
    return tuning.year_folds(Training(spark, base).train, N_FOLDS)


def cross_validate(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares pipeline refit per row fold; objective = min(mean, median) of fold MSEs."""
    t = Training(spark, base)
    scores = tuning.score_candidate(t.folds(), "linear", {"fit_intercept": True})
    obj = tuning.objective([s.test_mse for s in scores])
    rows = [(s.fold, s.n_train, s.n_test, s.test_mse, obj) for s in scores]
    return spark.createDataFrame(rows, "fold int, n_train bigint, n_test bigint, mse double, objective double")


def _grid(t: Training, algo: str, grid: list[dict]) -> tuning.GridResult:
    return tuning.grid_search(t.folds(lenient=True), algo, grid)


def grid_search(spark: SparkSession, base: str) -> DataFrame:
    """Lasso penalty grid; the best candidate is refit on all train rows and the results written.

    A county that a fold's training rows lack has 0 in every indicator and does not fail the fold.
    """
    t = Training(spark, base)
    res = _grid(t, "lasso", LASSO_GRID)
    best = t.fit("lasso", LASSO_GRID[res.best])
    out = work_dir(spark, "grid_search")
    experiments.save(best, out, 3, spark.createDataFrame(tuning.cv_results_rows(res), tuning.CV_RESULTS_SCHEMA))
    rows = [(float(p["alpha"]), m, r, i == res.best) for i, (p, m, r) in enumerate(zip(res.candidates, res.mean_test, res.ranks))]
    return spark.createDataFrame(rows, "alpha double, mean_test_score double, rank_test_score int, is_best boolean")


def cv_results(spark: SparkSession, base: str) -> DataFrame:
    """Per-candidate fold scores of the least-squares grid (fit_intercept true / false)."""
    t = Training(spark, base)
    res = tuning.grid_search(t.folds(), "linear", LINEAR_GRID, keep_failed=True)
    return spark.createDataFrame(tuning.cv_results_rows(res), tuning.CV_RESULTS_SCHEMA)


def _adaptive(folds: list[tuning.PreparedFold], trees: tuning.TreeScores | None = None, seed: int = models.DEFAULT_SEED):
    doomed = any(pf.train is None for pf in folds)  # then no trial can get an objective, so none is fitted
    trees = trees or (None if doomed else tuning.TreeScores(folds, LARGEST_FOREST, seed))
    rng = np.random.default_rng(seed)
    space = [(n, d) for n in range(ADAPTIVE_BOUNDS[0][0], ADAPTIVE_BOUNDS[0][1] + 1)
             for d in range(ADAPTIVE_BOUNDS[1][0], ADAPTIVE_BOUNDS[1][1] + 1)]
    trials: list[tuple[tuple[int, int], float | None]] = []
    for i in range(ADAPTIVE_TRIALS):
        if i < ADAPTIVE_STARTUP:
            left = [c for c in space if c not in {x for x, _ in trials}]
            cand = left[int(rng.integers(len(left)))]
        else:
            cand = tuning.propose_tpe(space, trials, rng, ADAPTIVE_BOUNDS)
        sc = [] if doomed else trees.forest({"n_estimators": cand[0], "max_depth": cand[1]})
        trials.append((cand, tuning.objective([s.test_mse for s in sc])))
    ok = [(v, i) for i, (_, v) in enumerate(trials) if v is not None]
    return trials, min(ok)[1] if ok else None


def adaptive_search(spark: SparkSession, base: str) -> DataFrame:
    """20 seeded trials over forest size and depth; the best is refit and saved as experiment 10.

    A trial fails, with a null objective, if a fold tests a county that its training rows lack. If all fail, none is saved.
    """
    t = Training(spark, base)
    trials, best = _adaptive(t.folds())
    if best is not None:
        n, d = trials[best][0]
        model = t.fit("forest", {"n_estimators": n, "max_depth": d})
        experiments.save(model, work_dir(spark, "adaptive_search"), 10)
    rows = [(i, c[0], c[1], v, i == best) for i, (c, v) in enumerate(trials)]
    return spark.createDataFrame(rows, "trial int, n_estimators int, max_depth int, objective double, is_best boolean")


def train_test_report(spark: SparkSession, base: str) -> DataFrame:
    """Both-split MSE of the lasso pipeline with the penalty chosen by grid search."""
    t = Training(spark, base)
    res = _grid(t, "lasso", LASSO_GRID)
    return _split_mse(models.scored(t.fit("lasso", LASSO_GRID[res.best]), t.rows))


def walk_forward_backtest(spark: SparkSession, base: str) -> DataFrame:
    """For each test year, refit the forest on every earlier year and score that year."""
    t = Training(spark, base)
    years = sorted(r[0] for r in t.test.select("year").distinct().collect())
    rows = []
    for y in years:
        past = t.rows.filter(F.col("year") < y)
        now = t.rows.filter(F.col("year") == y)
        model = t.fit("forest", dict(models.FOREST_DEFAULTS), rows=past)
        tr = models.scored(model, past).agg(F.count(F.lit(1)), F.avg(F.pow(F.col("value") - F.col("prediction"), 2))).first()
        te = models.scored(model, now).agg(F.count(F.lit(1)), F.avg(F.pow(F.col("value") - F.col("prediction"), 2))).first()
        rows.append((int(y), int(tr[0]), int(te[0]), float(tr[1]), float(te[1])))
    return spark.createDataFrame(
        rows, "test_year int, n_train bigint, n_test bigint, train_mse double, test_mse double"
    )


def save_experiment(spark: SparkSession, base: str) -> DataFrame:
    """Refit the rank-1 least-squares candidate, save it as experiment 0, reload and compare."""
    t = Training(spark, base)
    res = tuning.grid_search(t.folds(), "linear", LINEAR_GRID, keep_failed=True)
    model = t.fit("linear", LINEAR_GRID[res.best])
    root = work_dir(spark, "experiments")
    experiments.save(model, root, 0, spark.createDataFrame(tuning.cv_results_rows(res), tuning.CV_RESULTS_SCHEMA))
    loaded = experiments.load(root, 0)
    keys = ["county", "year", "value"]
    a = model.transform(t.rows).select(*keys, F.col("prediction").alias("prediction_saved"))
    b = loaded.transform(t.rows).select(*keys, F.col("prediction").alias("prediction_loaded"))
    return a.join(b, keys).select(F.lit(0).alias("experiment"), *keys, "prediction_saved", "prediction_loaded")


# Search of each numbered experiment: a grid, or None for the adaptive search.
EXPERIMENTS = {
    0: ("linear", LINEAR_GRID), 1: ("forest", FOREST_GRID), 2: ("boosted", BOOSTED_GRID), 3: ("lasso", LASSO_GRID),
    10: ("forest", None),
}


def _experiments(spark: SparkSession, base: str, numbers: list[int]) -> DataFrame:
    """Tune, refit, save and score the numbered experiments; one row each.

    All share the same folds, in which a county not seen in training has 0 in every indicator.
    """
    if unknown := set(numbers) - set(EXPERIMENTS):
        raise ValueError(f"no search is defined for experiment(s) {sorted(unknown)}")
    t = Training(spark, base)
    folds = t.folds(lenient=True)
    trees = tuning.TreeScores(folds, LARGEST_FOREST) if any(EXPERIMENTS[n][0] in ("forest", "boosted") for n in numbers) else None
    root = work_dir(spark, "experiments")
    chosen = []
    for number in numbers:
        algo, grid = EXPERIMENTS[number]
        if grid is None:
            trials, best = _adaptive(folds, trees)
            (n, d), score = trials[best]
            chosen.append((number, algo, {"n_estimators": n, "max_depth": d}, score, None))
        else:
            res = trees.grid_search(algo, grid) if algo in ("forest", "boosted") else tuning.grid_search(folds, algo, grid)
            cv = spark.createDataFrame(tuning.cv_results_rows(res), tuning.CV_RESULTS_SCHEMA)
            chosen.append((number, algo, grid[res.best], res.mean_test[res.best], cv))

    def finish(experiment: tuple) -> tuple:
        number, algo, params, score, cv = experiment
        model = t.fit(algo, params)
        experiments.save(model, root, number, cv)
        pred = models.scored(model, t.rows).select(
            "county", "year", "split", F.col("value").alias("y_true"), F.col("prediction").alias("y_pred"), (F.col("value") - F.col("prediction")).alias("residuals")
        )
        scored = read_written(spark, write_table(pred, f"{root}/experiment_{number}/scored"))
        m = {r["split"]: r["mse"] for r in scored.groupBy("split").agg(F.avg(F.pow("residuals", F.lit(2))).alias("mse")).collect()}
        return number, algo, params_json(params), score, m.get("train"), m.get("test")

    return spark.createDataFrame(
        tuning.in_parallel(spark, finish, chosen),
        "experiment int, algorithm string, best_params string, best_score double, train_mse double, test_mse double",
    )


def run_experiment(spark: SparkSession, base: str) -> DataFrame:
    """Training job: tune every model family by time-ordered CV, refit, save and evaluate on both splits."""
    return _experiments(spark, base, list(EXPERIMENTS))


def tune_linear_models(spark: SparkSession, base: str) -> DataFrame:
    """The training job for the two linear families only."""
    return _experiments(spark, base, [0, 3])


def tune_forest(spark: SparkSession, base: str) -> DataFrame:
    """The training job for the random forest grid only."""
    return _experiments(spark, base, [1])


def forecast_current_season(spark: SparkSession, base: str) -> DataFrame:
    """Forecast every county's 2024 yield with the least-squares pipeline refit on all labelled rows.

    The fitted pipeline and kept feature list are saved, then loaded back to score the season.
    """
    t = Training(spark, base)
    season = config.DAILY_CUTOFF.year
    model = t.fit("linear", {"fit_intercept": True}, rows=t.rows)
    root = work_dir(spark, "forecast")
    experiments.save(model, root, 0, kept=t.kept)
    loaded, kept = experiments.load(root, 0), experiments.load_kept(root, 0)
    latest = t.rows.groupBy("county").agg(F.max_by("value", F.struct("year", "value")).alias("lag_value"))
    scoring = (
        t.build.static.filter(F.col("season") == season)
        .select("county", F.col("season").alias("year"), "lat", "lon", "elev", "features")
        .join(latest, "county")
    )
    scoring = complete_rows(scoring, kept, tuple(c for c in REQUIRED if c != "value"))
    out = loaded.transform(scoring).select("county", F.col("year").cast("int"), "lag_value", "prediction")
    write_table(out, f"{root}/forecast")
    return spark.read.parquet(f"{root}/forecast")


def refresh_all_stages(spark: SparkSession, base: str) -> DataFrame:
    """The yearly run: every stage from station list to forecast, and what its published table holds.

    Stages whose inputs did not change are kept.
    """
    t = Training(spark, base)
    stages = t.build.stages
    forecast = stages.store.publish("forecast", [t.sets.version, t.build.published.version], lambda: forecast_current_season(spark, base))
    found = {
        "located_stations": stages.located, "station_observations": stages.observations, "season_panel": t.build.published,
        "training_sets": t.sets, "forecast": forecast,
    }
    rows = [(step, name, *stage.table.agg(F.count(F.lit(1)), F.count_distinct("county")).first()) for step, (name, stage) in enumerate(found.items(), 1)]
    return spark.createDataFrame(rows, "step int, stage string, n_rows bigint, n_counties bigint")


def shapley_importance(spark: SparkSession, base: str) -> DataFrame:
    """Rank the forest's selected features by mean absolute Shapley attribution over test rows.

    Preprocessing fitted on the train split is reused; the background is the encoded train rows.
    """
    from panelcast.operators import explain

    t = Training(spark, base)
    model = t.fit("forest", dict(models.FOREST_DEFAULTS))
    n_prep = 2
    prep = PipelineModel(stages=model.stages[:n_prep])
    scorer = PipelineModel(stages=model.stages[n_prep:])
    names = models.selected_names(model)
    keys = ["year", "county", "value", "x_sel"]
    background = materialize(prep.transform(t.train).select(*keys))
    test = prep.transform(t.test).select(*keys)
    phi = materialize(explain.shapley_values(scorer, test, background, names))
    return explain.importance(phi)
