"""Month lists, run plans and the file manifest.

The request rows here are made up for the test.
"""

import datetime as dt

import pytest

from triplake.sources.requests import InvalidMonths, parse_months, run_plan, source_manifest

SCHEMA = "request_id bigint, requested_at timestamp, step string, start_from string, months_text string"
T = dt.datetime(2023, 6, 1)


def test_parse_months():
    assert parse_months(" 2023-02, 2023-01,2023-02 ") == ["2023-01", "2023-02"]
    assert parse_months(None)[0] == "2023-01"
    for bad in ("2023-1", "2023/03", "2023-13", "May 2023", "2023-01,", ";", ""):
        with pytest.raises(InvalidMonths):
            parse_months(bad)


def test_run_plan(spark):
    reqs = spark.createDataFrame([
        (1, T, None, None, None), (2, T, " Silver", "gold", "2023-02,2023-01"), (3, T, None, "GOLD", "2023-04"),
        (4, T, "platinum", None, "2023-01"), (5, T, "", None, None), (6, T, "silver,gold", None, None),
        (7, T, None, "bronze", "2023-01,,2023-02"), (8, T, "bronze", None, "2023/03"),
        (9, T, None, "staging", "bad"), (10, T, None, None, " 2023-03,  2023-03 "),
    ], SCHEMA)
    got = {r.request_id: (r.steps, r.months, r.status) for r in run_plan(reqs).collect()}
    assert got[1] == (["landing", "bronze", "silver", "gold"],
                      ["2023-01", "2023-02", "2023-03", "2023-04", "2023-05"], "ok")
    assert got[2] == (["silver"], ["2023-01", "2023-02"], "ok")
    assert got[3] == (["gold"], ["2023-04"], "ok")
    assert [got[i][2] for i in (4, 5, 6, 7, 8, 9)] == ["invalid_step", "invalid_step", "invalid_step",
                                                       "invalid_months", "invalid_months", "invalid_step"]
    assert got[10] == (["landing", "bronze", "silver", "gold"], ["2023-03"], "ok")


def test_source_manifest(spark):
    reqs = spark.createDataFrame([(1, T, None, None, "2023-02, 2023-02"), (2, T, None, None, "2023-02,"),
                                  (2, T, None, None, "2023-03")], SCHEMA)
    rows = source_manifest(reqs, "https://host/path//", "/landing/").collect()
    ok = [r for r in rows if r.status == "ok"]
    assert sorted((r.request_id, r.taxi_color) for r in ok) == [(1, "green"), (1, "yellow"), (2, "green"),
                                                                (2, "yellow")]
    y = next(r for r in ok if r.request_id == 1 and r.taxi_color == "yellow")
    assert y.url == "https://host/path/yellow_tripdata_2023-02.parquet"
    assert y.landing_path == "/landing/yellow_tripdata_2023-02.parquet"
    bad = [r for r in rows if r.status == "invalid_months"]
    assert len(bad) == 1 and bad[0].taxi_color is None and bad[0].url is None
