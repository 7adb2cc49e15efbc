"""The landed-download parser against a plain Python reading of the same rules.

The file contents below are made up for the test: a clean file, CRLF line ends, an error body,
a file cut off mid-line, and lines with bad fields, days and values.
"""

import datetime as dt
import re

from panelcast.sources import landed

HEADER = "station,day,gdd_50_86,high,low,precip,era5land_srad,era5land_soilt4_avg,era5land_soilm4_avg"
PRE = "# export\n# generated\n# units\n# missing values are written as M\n"
FILES = [
    (1, "a.csv", PRE + HEADER + "\nK1,2024/05/01,8,65,42,0.00,23.6,55.0,0.32\nK1,2024/5/2,M,,42,0.00,1e2,55.0,0.32\n\n"),
    (2, "b.csv", (PRE + HEADER + "\nK2,2024/05/01,8,65,42,0.00,23.6,55.0,0.32\n").replace("\n", "\r\n")),
    (3, "c.csv", "ERROR: the request timed out.\n"),
    (4, "d.csv", PRE + HEADER + "\nK3,2024/05/01,8,65,42,0.00,23.6,55.0,0.32\nK3,2024/05/02,8,65,42,0.0"),
    (5, "e.csv", PRE + HEADER + "\nK4,01/05/2024,8,65,42,0,1,1,1\nK4,2024/05/03,8,n/a,42,0,1,1,1\n,2024/05/03,1,1,1,1,1,1,1\n"
     "K4,2024/05/04,1,1,1\nK4,2024/02/30,1,1,1,1,1,1,1\n K5 ,2024/05/05, 1 ,M,,1,1,1,1\n"),
]
NUM = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def py_parse(content):
    ends = content.endswith("\n")
    lines = content.split("\n")
    if ends:
        lines = lines[:-1]
    lines = [l[:-1] if l.endswith("\r") else l for l in lines]
    hdr = next((i + 1 for i, l in enumerate(lines) if l.strip() == HEADER), 0)
    if not hdr:
        return "error", []
    out = []
    for i, l in enumerate(lines, start=1):
        if i <= hdr or not l.strip():
            continue
        partial = (not ends) and i == len(lines)
        f = l.split(",")
        reason = None
        if partial:
            reason = "partial"
        elif len(f) != 9:
            reason = "field_count"
        elif not f[0].strip():
            reason = "empty_station"
        else:
            m = re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", f[1].strip())
            ok = False
            if m:
                try:
                    dt.date(int(m[1]), int(m[2]), int(m[3]))
                    ok = True
                except ValueError:
                    ok = False
            if not ok:
                reason = "bad_day"
            elif not all(v.strip() in ("", "M") or NUM.match(v.strip()) for v in f[2:]):
                reason = "bad_value"
        out.append((i, l, reason))
    return ("truncated" if not ends else "ok"), out


def files_df(spark):
    return spark.createDataFrame(
        [(i, n, dt.datetime(2024, 6, 1), c) for i, n, c in FILES],
        "file_id bigint, file_name string, fetched_at timestamp_ntz, content string",
    )


def test_report_and_quarantine_match_python(spark):
    df = files_df(spark)
    report = {r["file_id"]: (r["status"], r["data_lines"], r["valid_lines"], r["bad_lines"])
              for r in landed.landed_file_report(df).collect()}
    quarantine = {(r["file_id"], r["line_no"]): (r["line"], r["reason"]) for r in landed.landed_quarantine(df).collect()}
    want_q = {}
    for fid, _, content in FILES:
        status, lines = py_parse(content)
        valid = sum(1 for _, _, r in lines if r is None)
        assert report[fid] == (status, len(lines), valid, len(lines) - valid)
        for i, l, r in lines:
            if r is not None:
                want_q[(fid, i)] = (l, r)
    assert quarantine == want_q
    assert {v[1] for v in want_q.values()} == {"partial", "field_count", "empty_station", "bad_day", "bad_value"}


def test_ingest_types_and_trims(spark):
    rows = {(r["file_id"], r["line_no"]): r for r in landed.ingest_landed(files_df(spark)).collect()}
    r = rows[(1, 7)]
    assert (r["station"], r["day"], r["gdd_50_86"], r["high"], r["era5land_srad"]) == ("K1", dt.date(2024, 5, 2), None, None, 100.0)
    assert rows[(5, 11)]["station"] == "K5" and rows[(5, 11)]["gdd_50_86"] == 1.0
    assert (2, 6) in rows and (4, 7) not in rows


def test_read_with_preamble_keeps_text(spark):
    got = {(r["file_id"], r["line_no"]): r for r in landed.read_with_preamble(files_df(spark)).collect()}
    assert got[(5, 11)]["station"] == " K5 " and got[(5, 11)]["high"] == "M" and got[(5, 11)]["low"] == ""
    assert (5, 9) not in got  # four fields
