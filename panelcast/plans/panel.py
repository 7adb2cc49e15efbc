"""Panel jobs: seasonal statistics, the wide feature panel, lags and the training sets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import config
from panelcast.operators import observations as obs
from panelcast.operators import panel as pn
from panelcast.operators import seasons as ss
from panelcast.plans import inputs
from panelcast.plans.published import Published
from panelcast.session import persist_small, work_dir
from panelcast.sources.delimited import read_delimited, write_delimited
from panelcast.sources.sinks import read_written, write_table
from panelcast.sources.stages import Stage

TRAINING_COLUMNS = ["county", "year", "value", "lag_value", "split", "lat", "lon", "elev", "features"]


@dataclass
class PanelBuild:
    """A built panel with the fitted state needed to score new seasons."""

    stages: Published
    assignment: DataFrame
    pivoted: DataFrame
    completeness: DataFrame
    kept: list[str]
    static: DataFrame
    published: Stage

    @property
    def panel(self) -> DataFrame:
        return self.published.table


def enriched(spark: SparkSession, base: str, mode: str = "Nearest") -> DataFrame:
    assign = persist_small(inputs.assignment(spark, base, mode))
    return obs.attach_station_meta(inputs.selected(spark, base, assign), assign)


def build_panel(spark: SparkSession, base: str, period: str = "week", mode: str = "Nearest") -> PanelBuild:
    """The panel job up to the labelled panel. Each step reads the published table of the step before,
    and is computed only if its inputs changed."""
    stages = Published(spark, base, mode)
    features = stages.features(period)
    lists = stages.feature_lists(features, period)
    kept = ss.kept_features(lists.table)
    seasons = stages.county_seasons(features, kept, period)
    panel = stages.panel(seasons, period)
    return PanelBuild(stages, stages.assignment.table, features.table, lists.table, kept, seasons.table, panel)


def calendar_parts(spark: SparkSession, base: str) -> DataFrame:
    return ss.calendar_parts(enriched(spark, base))


def season_year(spark: SparkSession, base: str) -> DataFrame:
    return ss.season_year(ss.calendar_parts(enriched(spark, base)))


def exclude_months(spark: SparkSession, base: str) -> DataFrame:
    return ss.exclude_months(ss.season_year(ss.calendar_parts(enriched(spark, base))))


def _stats(spark: SparkSession, base: str, period: str) -> DataFrame:
    assign = persist_small(inputs.assignment(spark, base, "Nearest"))
    return ss.period_stats(inputs.selected(spark, base, assign), period)


def period_stats(spark: SparkSession, base: str) -> DataFrame:
    return _stats(spark, base, "week")


def period_stats_monthly(spark: SparkSession, base: str) -> DataFrame:
    return _stats(spark, base, "month_label")


def pivot_periods(spark: SparkSession, base: str) -> DataFrame:
    assign = persist_small(inputs.assignment(spark, base, "Nearest"))
    return ss.pivot_periods(ss.period_stats_wide(inputs.selected(spark, base, assign), "week"), "week")


def drop_incomplete_columns(spark: SparkSession, base: str) -> DataFrame:
    b = build_panel(spark, base)
    return b.completeness.select(
        "feature", "measure", "stat", F.col("period").cast("int").alias("week"), "missing_rows", "kept"
    )


def attach_static(spark: SparkSession, base: str) -> DataFrame:
    return build_panel(spark, base).static


def join_target(spark: SparkSession, base: str) -> DataFrame:
    return build_panel(spark, base).panel


def wide_panel(b: PanelBuild) -> DataFrame:
    """The panel with one column per kept feature and the label as ``Value``."""
    vals = b.panel.withColumn("_v", ss.feature_values(F.col("features"), b.kept))
    return vals.select(
        "year", *[F.col("_v")[i].alias(k) for i, k in enumerate(b.kept)], "lat", "lon", "elev", "county",
        F.col("value").alias("Value"),
    )


def write_panel(spark: SparkSession, base: str, b: PanelBuild, name: str) -> str:
    """Write the wide panel (one column per kept feature, label as ``Value``) and the feature lists."""
    out = work_dir(spark, name)
    guard = inputs.input_paths(base)
    write_table(wide_panel(b), f"{out}/wide", inputs=guard)
    write_table(b.completeness, f"{out}/feature_lists", inputs=guard)
    write_table(b.panel, f"{out}/panel", inputs=guard)
    return out


def _panel_job(spark: SparkSession, base: str, period: str, name: str) -> DataFrame:
    b = build_panel(spark, base, period)
    out = write_panel(spark, base, b, name)
    return read_written(spark, f"{out}/panel")


def season_panel(spark: SparkSession, base: str) -> DataFrame:
    """Weekly panel job: features, static attributes and yield label, written wide."""
    return _panel_job(spark, base, "week", "season_panel")


def season_panel_monthly(spark: SparkSession, base: str) -> DataFrame:
    """The same panel from monthly periods, December carried as '12_prev'."""
    return _panel_job(spark, base, "month_label", "season_panel_monthly")


def exchange_panel_csv(spark: SparkSession, base: str) -> DataFrame:
    """Hand the wide panel on as comma-separated text with a header, and return what reading it gives.

    Other tools read the text; the typed rows that come back prove that nothing was lost in it.
    """
    b = build_panel(spark, base)
    wide = wide_panel(b)
    path = f"{work_dir(spark, 'panel_text')}/panel"
    write_delimited(wide, path)
    back = read_delimited(spark, path, wide.schema)
    names = F.array(*(F.lit(k) for k in b.kept)).cast("array<string>")
    values = F.array(*(F.col(f"`{k}`") for k in b.kept)).cast("array<double>")
    return back.select("year", "county", "lat", "lon", "elev", F.col("Value").alias("value"), F.map_from_arrays(names, values).alias("features"))


def _lag_columns(df: DataFrame) -> DataFrame:
    return df.select("county", "year", "value", "lag_value")


def add_lag(spark: SparkSession, base: str) -> DataFrame:
    return _lag_columns(pn.add_lag(build_panel(spark, base).panel))


def add_lag_strict(spark: SparkSession, base: str) -> DataFrame:
    return _lag_columns(pn.add_lag_strict(build_panel(spark, base).panel))


def complete_panel(b: PanelBuild) -> DataFrame:
    return pn.complete_rows(pn.add_lag(b.panel), b.kept)


def drop_incomplete_rows(spark: SparkSession, base: str) -> DataFrame:
    return _lag_columns(complete_panel(build_panel(spark, base)))


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    return pn.holdout_split(complete_panel(build_panel(spark, base))).select(
        "county", "year", "value", "lag_value", "split"
    )


def train_val_test_split(spark: SparkSession, base: str) -> DataFrame:
    return pn.train_val_test_split(complete_panel(build_panel(spark, base))).select(
        "county", "year", "value", "lag_value", "split"
    )


def features_and_label(spark: SparkSession, base: str) -> DataFrame:
    """The model inputs: county (categorical), the numeric static columns and each kept feature."""
    b = build_panel(spark, base)
    rows = [("county", "categorical")] + [(c, "numeric") for c in (*config.STATIC_NUMERIC, *b.kept)]
    return spark.createDataFrame(rows, "feature string, kind string")


def published_training_sets(b: PanelBuild) -> Stage:
    """The lagged, complete and split rows, as one table partitioned by split. The rows before the split are published too."""
    lagged = b.stages.store.publish("complete_rows", [b.published.version], lambda: complete_panel(b))
    return b.stages.store.publish("training_sets", [lagged.version], lambda: pn.holdout_split(lagged.table).select(*TRAINING_COLUMNS), ("split",))


def training_sets(spark: SparkSession, base: str) -> DataFrame:
    """Preprocessing job: lag, drop incomplete rows, split off the last five years, publish the sets."""
    return published_training_sets(build_panel(spark, base)).table.select(*TRAINING_COLUMNS)


def load_splits(spark: SparkSession, base: str) -> DataFrame:
    """Reload the published sets, the train and test parts read separately and stacked."""
    sets = training_sets(spark, base)
    return sets.where("split = 'train'").unionByName(sets.where("split = 'test'"))
