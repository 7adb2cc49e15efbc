"""The published stages from station list to panel; each reads the table that the one before it wrote."""

from __future__ import annotations

import hashlib
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import observations as obs
from panelcast.operators import panel as pn
from panelcast.operators import seasons as ss
from panelcast.operators import stations
from panelcast.plans import inputs
from panelcast.plans.inputs import table
from panelcast.session import checkpoint_root
from panelcast.sources.stages import Stage, StageTables, file_fingerprint


class Published:
    """Stage tables of one base folder. What changed is decided once, when an object is made and used."""

    def __init__(self, spark: SparkSession, base: str, mode: str = "Nearest"):
        place = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16]
        self.spark, self.base, self.mode = spark, base, mode
        self.store = StageTables(spark, f"{checkpoint_root(spark)}/panelcast/stages/{place}", inputs.input_paths(base))
        self.raw = cache(lambda name: f"{name}={file_fingerprint(table(spark, base, name))}")

    @cached_property
    def located(self) -> Stage:
        needs = [self.raw(name) for name in ("station_meta", "county_shapes", "county_codes")]
        return self.store.publish("located_stations", needs, lambda: inputs.located(self.spark, self.base, ("station_name", "network")))

    @cached_property
    def assignment(self) -> Stage:
        make = lambda: stations.station_assignment(
            self.located.table.drop("station_name", "network"), inputs.centroids(self.spark, self.base), table(self.spark, self.base, "county_codes"), self.mode
        )
        return self.store.publish(f"assignment_{self.mode}", [self.located.version], make)

    @cached_property
    def observations(self) -> Stage:
        """Daily records of the assigned stations for every county that they serve, partitioned by year."""

        def make() -> DataFrame:
            assigned = self.assignment.table
            if assigned.isEmpty():
                raise RuntimeError("no station is active over the requested period")
            daily = obs.attach_station_meta(inputs.selected(self.spark, self.base, assigned), assigned)
            return daily.withColumn("year", F.year("day"))

        needs = [self.raw("daily_obs"), self.raw("landed_files"), self.assignment.version]
        return self.store.publish(f"station_observations_{self.mode}", needs, make, ("year",))

    def features(self, period: str) -> Stage:
        """Every station-season with its statistics by period; a station that serves several counties counts once."""

        def make() -> DataFrame:
            one = self.assignment.table.groupBy(F.col("stid").alias("station")).agg(F.min("countyfp").alias("countyfp"))
            return ss.pivot_periods(ss.period_stats_wide(self.observations.table.join(one, ["station", "countyfp"], "left_semi"), period), period)

        return self.store.publish(f"season_features_{self.mode}_{period}", [self.observations.version], make)

    def feature_lists(self, features: Stage, period: str) -> Stage:
        """Which features are kept: the fitted state that later seasons are scored with."""
        return self.store.publish(f"feature_lists_{self.mode}_{period}", [features.version], lambda: ss.feature_completeness(features.table))

    def county_seasons(self, features: Stage, kept: list[str], period: str) -> Stage:
        make = lambda: pn.attach_static(features.table, kept, self.assignment.table)
        return self.store.publish(f"county_seasons_{self.mode}_{period}", [features.version, self.assignment.version], make)

    def panel(self, seasons: Stage, period: str) -> Stage:
        make = lambda: pn.join_target(seasons.table, table(self.spark, self.base, "county_yields"))
        return self.store.publish(f"season_panel_{self.mode}_{period}", [seasons.version, self.raw("county_yields")], make)
