"""Builders of small trip frames for unit tests."""

from __future__ import annotations

import datetime as dt
import uuid

from triplake.contracts import GREEN, YELLOW

BASE = dict(VendorID=2, pickup=dt.datetime(2023, 5, 10, 10, 0, 0), dropoff=dt.datetime(2023, 5, 10, 10, 15, 0),
            passenger_count=1, trip_distance=3.0, total_amount=20.0, year_month_file="2023-05")


def trips(spark, rows, fleet=YELLOW):
    """A landing-shaped frame of ``fleet`` from dicts that override the base row."""
    cols = fleet.landing.columns
    out = []
    for r in rows:
        v = dict(BASE, **r)
        rec = []
        for name, _ in cols:
            if name == fleet.pickup:
                rec.append(v["pickup"])
            elif name == fleet.dropoff:
                rec.append(v["dropoff"])
            else:
                rec.append(v.get(name))
        out.append(tuple(rec))
    return spark.createDataFrame(out, ", ".join(f"`{n}` {t}" for n, t in cols))


def harmonized(spark, rows, fleet=YELLOW):
    from triplake.operators.conform import harmonize_fleet
    return harmonize_fleet(trips(spark, rows, fleet), fleet, rename_vendor=False)


def sorts_at(monkeypatch, spark, owner, method):
    """A list that gets, at every call of ``owner.method``, whether a partitioned write would then sort its rows."""
    name, seen, original = f"sorts_{uuid.uuid4().hex[:10]}", [], getattr(owner, method)
    spark.sql(f"CREATE TABLE {name} (a BIGINT, p BIGINT) USING parquet PARTITIONED BY (p)")

    def called(self, *args, **kwargs):
        plan = spark.sql(f"EXPLAIN INSERT INTO {name} SELECT id, id % 3 FROM range(9)").first()[0]
        seen.append("Sort" in plan)
        return original(self, *args, **kwargs)

    monkeypatch.setattr(owner, method, called)
    return seen


__all__ = ["BASE", "GREEN", "YELLOW", "trips", "harmonized", "sorts_at"]
