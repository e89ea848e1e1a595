"""Random trips against a plain-Python restatement of the rules and the mart measures."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings, strategies as st

from triplake.contracts import GREEN, YELLOW
from triplake.operators import marts
from triplake.operators.rules import rule_survivors, with_seconds
from triplake.plans.cleaning import to_silver
from tests.helpers import harmonized

START = dt.datetime(2023, 4, 28)

trip = st.fixed_dictionaries({
    "pickup": st.one_of(st.none(), st.integers(0, 6 * 86400).map(lambda s: START + dt.timedelta(seconds=s))),
    "secs": st.one_of(st.none(), st.sampled_from([-60, 0, 59, 60, 61, 86399, 86400, 172799, 172800]),
                      st.integers(-100, 200000)),
    "passenger_count": st.one_of(st.none(), st.integers(-1, 9)),
    "trip_distance": st.one_of(st.none(), st.sampled_from([0.0, 0.01, 3.0, 250.0])),
    "total_amount": st.one_of(st.none(), st.sampled_from([-20.0, 0.0, 0.01, 19.99, 20.0, 1000.0])),
    "year_month_file": st.sampled_from(["2023-04", "2023-05"]),
})


def _row(t):
    r = dict(t)
    r["dropoff"] = None if t["pickup"] is None or t["secs"] is None else t["pickup"] + dt.timedelta(seconds=t["secs"])
    return r


def _keep(r, cap):
    if None in (r["pickup"], r["dropoff"], r["total_amount"], r["trip_distance"]):
        return False
    secs = int((r["dropoff"] - r["pickup"]).total_seconds())
    return (r["total_amount"] > 0 and secs >= 60 and r["trip_distance"] > 0 and secs < cap
            and r["dropoff"].strftime("%Y-%m") == r["year_month_file"]
            and (r["passenger_count"] is None or r["passenger_count"] <= 6))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=1, max_size=30), st.sampled_from([YELLOW, GREEN]))
def test_rules_match_brute_force(spark, trips, fleet):
    rows = [_row(t) for t in trips]
    got = rule_survivors(harmonized(spark, rows, fleet), fleet).count()
    assert got == sum(_keep(r, fleet.max_duration_seconds) for r in rows)


def _round2(num, den):
    return float((Decimal(num) / Decimal(den)).quantize(Decimal("0.01"), ROUND_HALF_UP))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 47), st.one_of(st.none(), st.integers(-1, 6)),
                          st.integers(1, 200000)), min_size=1, max_size=40))
def test_hourly_mart_matches_brute_force(spark, rows):
    base = dt.datetime(2023, 5, 10)
    trips = [{"pickup": base + dt.timedelta(minutes=30 * h), "dropoff": base + dt.timedelta(minutes=30 * h + 10),
              "passenger_count": p, "total_amount": c / 100} for h, p, c in rows]
    silver = to_silver(with_seconds(harmonized(spark, trips)).drop("secs"))
    got = {r.dropoff_time_hour: r for r in marts.gold_hourly(silver).collect()}
    groups = defaultdict(list)
    for t, (_, p, c) in zip(trips, rows):
        groups[t["dropoff"].hour].append((p, c))
    assert set(got) == set(groups)
    for hour, g in groups.items():
        r = got[hour]
        cents = [c for _, c in g]
        pax = [p for p, _ in g if p is not None]
        rec = [p for p, _ in g if p is not None and p > 0]
        assert r.total_trips == len(g)
        assert r.total_amount_sum == sum(cents) / 100
        assert r.avg_amount == _round2(sum(cents), len(cents) * 100)
        assert r.total_passengers == (sum(pax) if pax else None)
        assert r.avg_passengers_count_all_data == (_round2(sum(pax), len(pax)) if pax else None)
        assert r.avg_passengers_count_with_recorded_data == (_round2(sum(rec), len(rec)) if rec else None)
