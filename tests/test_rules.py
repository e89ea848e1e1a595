"""Row rules on both sides of every boundary, and the passenger flags."""

import datetime as dt

import pytest

from triplake.contracts import GREEN, YELLOW
from triplake.functions import passenger_missing_flag, passenger_recorded_flag
from triplake.operators.rules import rule_survivors, trial_survivors
from tests.helpers import harmonized

D = dt.datetime
START = D(2023, 5, 10, 10, 0, 0)


def kept(spark, row, fleet=YELLOW):
    return rule_survivors(harmonized(spark, [row], fleet), fleet).count() == 1


@pytest.mark.parametrize("row,expected", [
    ({"total_amount": -20.0}, False), ({"total_amount": 0.0}, False), ({"total_amount": None}, False),
    ({"total_amount": 0.01}, True),
    ({"dropoff": START - dt.timedelta(seconds=1)}, False), ({"dropoff": START}, False),
    ({"dropoff": START + dt.timedelta(seconds=59)}, False), ({"dropoff": START + dt.timedelta(seconds=60)}, True),
    ({"trip_distance": 0.0}, False), ({"trip_distance": None}, False), ({"trip_distance": 0.01}, True),
    ({"pickup": D(2023, 5, 8, 10, 0), "dropoff": D(2023, 5, 10, 10, 0)}, False),
    ({"pickup": D(2023, 5, 8, 10, 0, 1), "dropoff": D(2023, 5, 10, 10, 0)}, True),
    ({"pickup": D(2023, 5, 31, 23, 55), "dropoff": D(2023, 6, 1, 0, 10)}, False),
    ({"pickup": D(2023, 4, 30, 23, 55), "dropoff": D(2023, 5, 1, 0, 10)}, True),
    ({"pickup": None}, False), ({"dropoff": None}, False),
    ({"passenger_count": None}, True), ({"passenger_count": 0}, True), ({"passenger_count": -1}, True),
    ({"passenger_count": 6}, True), ({"passenger_count": 7}, False),
])
def test_yellow_rule_boundaries(spark, row, expected):
    assert kept(spark, row) is expected


def test_green_duration_cap_is_one_day(spark):
    assert not kept(spark, {"pickup": D(2023, 5, 9, 10, 0), "dropoff": D(2023, 5, 10, 10, 0)}, GREEN)
    assert kept(spark, {"pickup": D(2023, 5, 9, 10, 0, 1), "dropoff": D(2023, 5, 10, 10, 0)}, GREEN)


def test_green_midnight_trip_kept_by_pipeline_dropped_by_trial(spark):
    row = {"pickup": D(2023, 5, 10, 23, 55), "dropoff": D(2023, 5, 11, 0, 10)}
    assert kept(spark, row, GREEN)
    assert trial_survivors(harmonized(spark, [row], GREEN), GREEN).count() == 0


def test_passenger_flags_are_never_null(spark):
    df = spark.createDataFrame([(None,), (0,), (-1,), (1,), (6,)], "p int")
    rows = df.select(passenger_recorded_flag("p"), passenger_missing_flag("p")).collect()
    assert [tuple(r) for r in rows] == [(False, 1), (False, 1), (False, 1), (True, 0), (True, 0)]
