"""Upserts into a partitioned table of observations; the small rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast import config
from panelcast.operators import observations as obs
from panelcast.plans import ingest, inputs

MEASURES = ", ".join(f"{m} double" for m in config.MEASURES)


def record(day, value, received, source="feed", file_id=None, line_no=None):
    return ("s1", dt.date.fromisoformat(day), *[value] * len(config.MEASURES), dt.datetime.fromisoformat(received), source, file_id, line_no)


@pytest.fixture
def table(spark, tmp_path):
    return obs.observation_table(spark, str(tmp_path / "t"))


def test_only_years_with_news_are_rewritten(spark, table):
    changes = lambda *rows: spark.createDataFrame(rows, table.schema)
    held = lambda: {str(r.day): (r.high, r.source) for r in table.read().collect()}
    assert table.read().count() == 0 and table.upsert(changes()) == []
    first = changes(record("2019-05-01", 1.0, "2019-05-02"), record("2019-05-01", 2.0, "2019-05-03"), record("2020-05-01", 3.0, "2020-05-02"))
    assert table.upsert(first) == ["2019", "2020"]
    assert held() == {"2019-05-01": (2.0, "feed"), "2020-05-01": (3.0, "feed")}

    version = table.newest()
    assert table.upsert(first) == [] and table.upsert(changes(record("2019-05-01", 9.0, "2019-05-01"))) == []
    assert table.newest() == version

    late = changes(record("2019-05-01", 4.0, "2019-05-03", "file", 7, 1), record("2019-05-01", 5.0, "2019-05-03", "file", 7, 2), record("2019-06-01", None, "2021-01-01"))
    assert table.upsert(late) == ["2019"]
    assert held() == {"2019-05-01": (5.0, "file"), "2019-06-01": (None, "feed"), "2020-05-01": (3.0, "feed")}
    assert table.newest()[1]["2020"] == version[1]["2020"]


def test_a_stopped_upsert_leaves_the_table_and_can_run_again(spark, table, monkeypatch):
    table.upsert(spark.createDataFrame([record("2019-05-01", 1.0, "2019-05-02")], table.schema))
    news = spark.createDataFrame([record("2019-05-01", 2.0, "2019-05-04"), record("2020-05-01", 3.0, "2020-05-02")], table.schema)
    whole = table._last
    calls = []

    def stops(rows):
        """Fails while the merged partitions are written."""
        calls.append(1)
        return whole(rows) if len(calls) == 1 else whole(rows).withColumn("source", F.raise_error(F.lit("stopped")).cast("string"))

    monkeypatch.setattr(table, "_last", stops)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(news)
    monkeypatch.undo()
    assert [r.high for r in table.read().collect()] == [1.0]
    assert table.upsert(news) == ["2019", "2020"]
    assert sorted(r.high for r in table.read().collect()) == [2.0, 3.0]


def test_job_equals_one_merge_of_everything(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    got = ingest.update_observations(spark, base, str(tmp_path / "t"))
    want = obs.current_observations(inputs.table(spark, base, "daily_obs"), inputs.landed_rows(spark, base))
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    before = obs.observation_table(spark, str(tmp_path / "t")).newest()
    ingest.update_observations(spark, base, str(tmp_path / "t"))
    assert obs.observation_table(spark, str(tmp_path / "t")).newest() == before
