"""Column summaries on small known inputs."""

import pytest

from panelcast.operators import profiling as pf


def long_of(spark, values, column="c"):
    return spark.createDataFrame([(column, float(v)) for v in values], "column string, v double")


def test_describe_quartiles_and_skew(spark):
    d = pf.describe(long_of(spark, [1, 2, 3, 4, 10])).first()
    assert (d["p25"], d["p50"], d["p75"]) == (2.0, 3.0, 4.0)
    s = pf.skewness(long_of(spark, [1, 2, 3, 4, 10])).first()
    assert s["skew"] == 1.70
    assert pf.skewness(long_of(spark, [5, 5, 5])).first()["skew"] == 0.0
    assert pf.skewness(long_of(spark, [1, 2])).first()["skew"] is None


def test_box_stats(spark):
    b = pf.box_stats(long_of(spark, [1, 2, 3, 4, 10])).first()
    assert (b["lower_whisker"], b["upper_whisker"], b["n_outliers"]) == (1.0, 4.0, 1)


def test_histogram_closes_last_bin(spark):
    h = pf.histogram(long_of(spark, [0, 1, 2, 10])).orderBy("bin").collect()
    # Width 1: 0, 1 and 2 fall in bins 1-3; the maximum 10 falls in the closed last bin.
    assert len(h) == 10 and [r["count"] for r in h] == [1, 1, 1, 0, 0, 0, 0, 0, 0, 1]
    c = pf.histogram(long_of(spark, [3, 3])).orderBy("bin").collect()
    assert c[0]["lower"] == 2.5 and c[-1]["upper"] == pytest.approx(3.5) and sum(r["count"] for r in c) == 2


def test_name_key(spark):
    df = spark.createDataFrame([("O'Brien",), ("OBRIEN",), ("Obrien",)], "n string")
    assert {r[0] for r in df.select(pf.name_key(df["n"])).collect()} == {"obrien"}
