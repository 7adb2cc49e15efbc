"""Queries with an exact SQL statement, compared with DuckDB over the same tables."""

import math

import duckdb
import pytest

from panelcast.plans import ingest, stations
from panelcast.streaming import current

TABLES = ["county_codes", "county_shapes", "county_yields", "station_meta", "daily_obs", "landed_files"]
CASES = [
    (stations.read_region_codes, stations.REGION_CODES_SQL),
    (ingest.parse_and_cutoff, ingest.PARSED_DAYS_SQL),
    (ingest.cast_columns, ingest.TYPED_FEED_SQL),
    (ingest.quarantine_bad_values, ingest.BAD_FEED_VALUES_SQL),
    (current.stream_current_observations, current.CURRENT_FEED_SQL),
]


def _norm(rows):
    def fix(v):
        if v is None:
            return "NULL"
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        return v

    return sorted((tuple(fix(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, scale, job, sql):
    base = f"{data_root}/{scale}"
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    want = _norm(con.sql(sql).fetchall())
    got = _norm(tuple(r) for r in job(spark, base).collect())
    assert got == want
