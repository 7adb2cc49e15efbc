"""Round trips through comma-separated text; all rows are made up for the tests."""

import math

import pytest

from panelcast.plans import panel
from panelcast.sources.delimited import read_delimited, write_delimited

ODD = ["", " both ends ", 'say "hi"', '"', '""', "a,b", "two\nlines", "dos\r\nline", "\r", "Ægir é", "back\\slash\\", "\\\"", "#note", "null", "\t", None]
NUMBERS = [0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, math.inf, -math.inf, math.nan, 1 / 3, None]


def test_every_value_survives(spark, tmp_path):
    rows = [(i, text, NUMBERS[i % len(NUMBERS)], 2**62 + i, i % 2 == 0) for i, text in enumerate(ODD)] + [(None,) * 5]
    df = spark.createDataFrame(rows, "id int, `na me` string, x double, big long, flag boolean")
    write_delimited(df, str(tmp_path / "t"), rows_per_file=3)
    back = read_delimited(spark, str(tmp_path / "t"), df.schema)
    assert back.schema == df.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "t.csv").write_text('b,extra,a\n"x",9,1\n,,2\n')
    schema = spark.createDataFrame([], "a int, b string").schema
    assert [tuple(r) for r in read_delimited(spark, str(tmp_path / "t.csv"), schema).collect()] == [(1, "x"), (2, None)]
    with pytest.raises(ValueError, match="no column c"):
        read_delimited(spark, str(tmp_path / "t.csv"), spark.createDataFrame([], "c int").schema)


@pytest.mark.parametrize("line", ["1.5,2", "x,2", "1,2d", "1, 2", "99999999999,2", '"",2', "1", "1,2,3"])
def test_text_that_does_not_fit_is_an_error(spark, tmp_path, line):
    (tmp_path / "t.csv").write_text(f"a,b\n1,2\n{line}\n")
    with pytest.raises(Exception, match="holds text that is no|MALFORMED|alformed"):
        read_delimited(spark, str(tmp_path / "t.csv"), spark.createDataFrame([], "a int, b double").schema).collect()


def test_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "a int, b string")
    write_delimited(df, str(tmp_path / "t"))
    assert read_delimited(spark, str(tmp_path / "t"), df.schema).collect() == []


def test_panel_returns_unchanged(spark, data_root):
    base = f"{data_root}/sf0.001"
    as_rows = lambda df: sorted(repr((r.year, r.county, r.value, r.lat, r.lon, r.elev, sorted(r.features.items()))) for r in df.collect())
    assert as_rows(panel.exchange_panel_csv(spark, base)) == as_rows(panel.build_panel(spark, base).panel)
