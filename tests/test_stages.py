import pytest
from pyspark.sql import functions as F

from panelcast.operators import panel as pn
from panelcast.operators import seasons as ss
from panelcast.plans import inputs, modeling, panel
from panelcast.sources.stages import StageTables, file_fingerprint


def test_a_stage_is_built_again_only_for_new_inputs(spark, tmp_path):
    store, built = StageTables(spark, str(tmp_path)), []

    def make(value):
        built.append(value)
        return spark.range(3).withColumn("value", F.lit(value))

    first = store.publish("t", ["a"], lambda: make(1))
    again = store.publish("t", ["a"], lambda: make(2))
    assert built == [1] and again.version == first.version

    def stops():
        """Fails while its rows are written."""
        return make(3).withColumn("value", F.raise_error(F.lit("stopped")).cast("int"))

    with pytest.raises(Exception, match="stopped"):
        store.publish("t", ["b"], stops)
    assert store.publish("t", ["a"], lambda: make(4)).version == first.version
    changed = store.publish("t", ["b"], lambda: make(5))
    assert {r.value for r in changed.table.collect()} == {5}
    assert {r.value for r in first.table.collect()} == {1}  # an earlier reader keeps its version


def test_fingerprints_follow_the_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5).write.parquet(path)
    before = file_fingerprint(spark.read.parquet(path))
    assert before == file_fingerprint(spark.read.parquet(path))
    spark.range(1).write.mode("append").parquet(path)
    assert before != file_fingerprint(spark.read.parquet(path))


def test_published_panel_equals_one_computed_from_raw_tables(spark, data_root):
    base = f"{data_root}/sf0.001"
    assigned = inputs.assignment(spark, base)
    pivoted = ss.pivot_periods(ss.period_stats_wide(inputs.selected(spark, base, assigned)))
    kept = ss.kept_features(ss.feature_completeness(pivoted))
    want = pn.join_target(pn.attach_static(pivoted, kept, assigned), inputs.table(spark, base, "county_yields"))
    as_rows = lambda df: sorted((r.year, r.county, str(r.value), r.lat, sorted((k, round(v, 6)) for k, v in r.features.items())) for r in df.collect())
    assert as_rows(panel.build_panel(spark, base).panel) == as_rows(want)


def test_a_second_refresh_keeps_every_stage(spark, data_root):
    base = f"{data_root}/sf0.001"
    first = modeling.refresh_all_stages(spark, base).collect()
    version = modeling.Training(spark, base).sets.version
    assert modeling.refresh_all_stages(spark, base).collect() == first
    assert modeling.Training(spark, base).sets.version == version
    assert [r.stage for r in first] == ["located_stations", "station_observations", "season_panel", "training_sets", "forecast"]
    assert first[0].n_counties == 99 and all(r.n_rows > 0 for r in first[:4])
