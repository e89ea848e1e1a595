"""Replays against running every request by itself. The request rows here are made up for the test."""

import datetime as dt

import pytest

from triplake.contracts import JOURNAL, LAYER_TABLES, SILVER
from triplake.plans import replay as replays
from triplake.plans.layers import MissingLandingFile
from triplake.plans.replay import replay
from triplake.plans.runs import backfill_request
from triplake.sources.lake import Lake

SCHEMA = "request_id bigint, requested_at timestamp, step string, start_from string, months_text string"


def at(day):
    return dt.datetime(2023, 6, day)


REQUESTS = [
    (9, at(1), None, "silver", "2023-01,2023-02"),  # before any bronze: empty months
    (1, at(2), "bronze", None, "2023-01"),
    (2, at(2), "gold", None, "2023-01"),  # silver is still empty
    (3, at(3), "bronze", None, "2023-02,2022-12"),  # fails, 2022-12 isn't landed
    (4, at(4), " Silver", None, "2023-01"),
    (5, at(5), "platinum", None, "2023-01"),
    (7, at(6), "bronze", None, "2023-01"),
    (6, at(6), "gold", None, "2024-01"),
]


def contents(lake):
    return {(c.name, r[0]): r[1] for c in LAYER_TABLES for r in lake.read(c).groupBy(c.partition).count().collect()}


def one_by_one(spark, folder, requests):
    """Rows per table and month after every request has run by itself, with its writes and the last request."""
    lake, writes = Lake.private(spark, "t"), {}
    frame = spark.createDataFrame(requests, SCHEMA)
    for request in sorted(requests, key=lambda r: (r[1], r[0])):
        try:
            for row in backfill_request(spark, folder, lake, frame, request[0]).collect():
                writes.setdefault((row.table_name, row.month), []).append(request[0])
        except MissingLandingFile:
            pass
    held = contents(lake)
    return {(*key, len(ids), ids[-1], held.get(key, 0)) for key, ids in writes.items()}


def test_replay_equals_single_runs_and_resumes(spark, sf0001, monkeypatch):
    expected = one_by_one(spark, sf0001, REQUESTS)
    requests = spark.createDataFrame(REQUESTS, SCHEMA)
    lake, load = Lake.private(spark, "t"), replays._load

    def stops_before_gold(*args):
        if args[3] == "gold" or (args[3] == "silver" and args[4]):
            load(*args)
            raise RuntimeError("stopped")
        load(*args)

    monkeypatch.setattr(replays, "_load", stops_before_gold)
    with pytest.raises(RuntimeError):  # after silver is loaded, before that is journaled
        replay(spark, sf0001, lake, requests)
    monkeypatch.setattr(replays, "_load", load)
    assert {tuple(r) for r in replay(spark, sf0001, lake, requests).collect()} == expected

    before = contents(lake)
    monkeypatch.setattr(replays, "_load", lambda *args: pytest.fail("nothing is left to load"))
    assert {tuple(r) for r in replay(spark, sf0001, lake, requests).collect()} == expected
    assert contents(lake) == before


def test_lake_outlives_its_catalog(spark, sf0001):
    lake = Lake.private(spark, "t")
    requests = spark.createDataFrame([(1, at(1), None, None, "2023-01")], SCHEMA)
    report = {tuple(r) for r in replay(spark, sf0001, lake, requests).collect()}
    held = contents(lake)
    for contract in (*LAYER_TABLES, JOURNAL):
        spark.sql(f"DROP TABLE {lake.table(contract)}")
    again = Lake(spark, lake.root, lake.prefix)  # as a new session opens it
    assert {tuple(r) for r in replay(spark, sf0001, again, requests).collect()} == report
    assert contents(again) == held

    spark.sql(f"DROP TABLE {lake.table(SILVER)}")
    listed = [r.table_name for r in again.layer_tables().collect()]
    assert len(listed) == 5 and SILVER.name not in listed
    assert [r.table_name for r in again.create_layer_tables().collect()] == [c.name for c in LAYER_TABLES]
    assert contents(again) == held
